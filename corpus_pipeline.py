"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written to the shared folder and read again before the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchframe.llm import hosts, leaks, lines, packing, simhash
from matchframe.session import new_output_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules themselves and come from a source that does."""
    return hosts.keep_good_documents(docs, host="source")


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return lines.drop_shared_lines(docs, documents=10).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, size=3, distance=3)


def unseen_in_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2,048 tokens; TOKENIZER_DIR names the tokenizer's folder."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near dedup", one_of_each),
    ("decontamination", unseen_in_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        out = new_output_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
