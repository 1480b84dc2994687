"""Tell rows apart by their id and text, so that repeated and missing ids do no harm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_keys(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """``docs`` with two more columns that are equal only in rows of equal ``doc_id`` and text, and their names.

    The first one is the ``doc_id``, or a hash of the text where that is missing;
    the second one is another hash of the text.
    """
    document, version = "__document", "__version"
    while {document, version} & {c.lower() for c in docs.columns}:
        document, version = document + "_", version + "_"
    return (docs.select("*", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias(document), F.hash("text").alias(version)),
            document, version)
