"""Drop lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from matchframe.llm.arrays import runs, text_bytes
from matchframe.llm.repeats import with_keys
from matchframe.session import checkpoint_dir

_BLANK = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FOUND = "document long, version int, line int, key long, check int, state int"
DROPPED, OPEN, SHARED = 0, 1, 2


def _found(rows: list[np.ndarray], which: np.ndarray | slice, state: int) -> Iterator[pa.RecordBatch]:
    columns = [pa.array(x[which]) for x in rows]
    if len(columns[0]):
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(columns[0]), state, np.int32))],
                                         names=["document", "version", "line", "key", "check", "state"])


def _without_repeats(rows: list[np.ndarray]) -> list[np.ndarray]:
    new = np.ones(len(rows[0]), bool)
    new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in rows])
    return [x[new] for x in rows]


def _shared_lines(documents: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stream lines sorted by key, document and position; give those whose key ``documents`` documents have.

    A partition's first and last key may go on in its neighbours.  Their lines
    leave as ``OPEN`` until enough documents have come; a ``SHARED`` row then
    tells the neighbours.  No more than one key's lines of fewer than
    ``documents`` documents are held at a time.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        shared = None  # the last key, once enough documents have it
        first = True
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            if shared is not None:
                more = (rows[3] == shared[0]) & (rows[4] == shared[1])
                yield from _found(rows, more, DROPPED)
                rows = [x[~more] for x in rows]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
            if not len(rows[0]):
                continue
            doc, _, _, key, check = rows
            starts = np.ones(len(key), bool)
            starts[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
            new = starts.copy()
            new[1:] |= doc[1:] != doc[:-1]
            begin = np.flatnonzero(starts)
            enough = np.add.reduceat(new.astype(np.int64), begin) >= documents
            yield from _found(rows, np.repeat(enough, np.diff(np.append(begin, len(key)))), DROPPED)
            ends = {0, len(begin) - 1} if first else {len(begin) - 1}
            yield from _found(rows, begin[[i for i in ends if enough[i]]], SHARED)
            if first and len(begin) > 1:
                if not enough[0]:
                    yield from _found(rows, slice(0, begin[1]), OPEN)
                first = False
            tail = slice(begin[-1], None)
            shared, held = ((key[-1], check[-1]), None) if enough[-1] else (None, _without_repeats([x[tail] for x in rows]))
            first = first and shared is None
        if held is not None:
            yield from _found(held, slice(None), OPEN)

    return stream


@F.arrow_udf(BinaryType())
def _bitmap(dropped: pa.Array) -> pa.Array:
    """One bit for each line up to the last dropped one, set if the line goes; compressed."""
    out = []
    for lines in dropped:
        at = lines.values.to_numpy()
        gone = np.zeros(at.max() + 1, bool)
        gone[at] = True
        out.append(zlib.compress(np.packbits(gone).tobytes()))
    return pa.array(out, pa.binary())


@F.arrow_udf(StringType())
def _kept_lines(text: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines that their bitmap marks; only a small range of them is decoded at a time."""
    _, starts = text_bytes(text)
    done = [pa.array([], pa.string())]
    for first, last in runs(starts):
        out = text[first:last].to_pylist()
        for i, bits in enumerate(dropped[first:last].to_pylist()):
            if bits is not None:
                lines = (out[i] or "").split("\n")
                gone = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=len(lines))
                out[i] = "\n".join(x for x, y in zip(lines, gone.tolist(), strict=True) if not y)
        done.append(pa.array(out, pa.string()))
    return pa.concat_arrays(done)


def shared_line_bitmaps(docs: DataFrame, documents: int = 10, characters: int = 1) -> DataFrame:
    """Which lines of each document go, when lines that ``documents`` documents have are dropped everywhere.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; lines shorter than ``characters`` code points after that
    always stay.  Line keys are range-partitioned with document and position as
    further sort keys, so a line that a third of all documents have is spread
    over many tasks, and each task streams its range.

    Rows that share a ``doc_id`` count as one document, whether their texts are
    equal or not.  Rows without an id are one document where their texts are equal.

    Returns ``document`` and ``version`` (see :func:`with_keys`), ``n_dropped`` and
    ``dropped`` (a zlib-compressed bitmap, first line in the highest bit, that ends with
    the last dropped line) of the texts that lose lines.
    """
    checkpoint_dir(docs.sparkSession)
    order = ["key", "check", "document", "version", "line"]
    line = F.translate(F.btrim("text", F.lit(_BLANK)), _UPPER, _UPPER.lower())
    keyed, document, version = with_keys(docs.select("doc_id", "text"))
    lines = (keyed.select(F.col(document).alias("document"), F.col(version).alias("version"), "text")
             .select("document", "version", F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .select("document", "version", "line", line.alias("text")).where(F.char_length("text") >= characters)
             .select("document", "version", "line", F.xxhash64("text").alias("key"), F.hash("text").alias("check")))
    found = (lines.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_shared_lines(documents), _FOUND).checkpoint())
    cut = found.where(F.col("state") != DROPPED)
    shared = (cut.groupBy("key", "check").agg(F.max("state").alias("most"), F.count_distinct("document").alias("docs"))
              .where((F.col("most") == SHARED) | (F.col("docs") >= documents)).select("key", "check"))
    dropped = (found.where(F.col("state") == DROPPED).select("document", "version", "line")
               .unionAll(cut.where(F.col("state") == OPEN).join(shared, ["key", "check"]).select("document", "version", "line")))
    return (dropped.groupBy("document", "version").agg(F.collect_set("line").alias("dropped"))
            .select("document", "version", F.size("dropped").alias("n_dropped"), _bitmap("dropped").alias("dropped")))


def drop_shared_lines(docs: DataFrame, documents: int = 10, characters: int = 1) -> DataFrame:
    """``docs`` with the lines taken out that :func:`shared_line_bitmaps` marks, and the column ``n_dropped``.

    Each row gives one row, also if it is repeated.  A text that loses all its
    lines becomes empty; null texts stay null.  Other columns pass unchanged,
    except one that is already called ``n_dropped``.
    """
    marks = shared_line_bitmaps(docs, documents, characters).select(
        F.col("document").alias("__of"), F.col("version").alias("__in"), F.col("n_dropped").alias("__n"), "dropped")
    keyed, document, version = with_keys(docs)
    others = [keyed[c] for c in docs.columns if c not in ("text", "n_dropped")]
    return (keyed.join(marks, (keyed[document] == marks["__of"]) & (keyed[version] == marks["__in"]), "left")
            .select(*others, _kept_lines(keyed["text"], marks["dropped"]).alias("text"),
                    F.coalesce(marks["__n"], F.lit(0)).cast("long").alias("n_dropped")))
