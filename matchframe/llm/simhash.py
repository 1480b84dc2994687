"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from matchframe.llm.arrays import LOWER, SPACE, runs, text_bytes, word_bounds, xxh64
from matchframe.llm.components import components
from matchframe.llm.repeats import with_keys
from matchframe.session import checkpoint_dir, new_output_dir

BITS = 64
BANDS = 3


def _fingerprints(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    begin, end, counts = word_bounds(data, starts)
    # Words joined by single spaces: every word's bytes and the place after it.
    solid = ~SPACE[data]
    length = end - begin
    to = np.append(0, np.cumsum(length + 1))
    joined = np.full(to[-1], 32, np.uint8)
    joined[np.arange(int(length.sum())) + np.repeat(np.arange(len(length)), length)] = LOWER[data[solid]]
    edges = np.append(0, np.cumsum(counts))
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(text)) - np.repeat(np.append(0, np.cumsum(shingles))[:-1], shingles) + edges[text]
    last = np.minimum(first + size, edges[text + 1])
    hashes = xxh64(joined, to[first], to[last] - 1)
    out = np.zeros(len(counts), np.uint64)
    some = shingles > 0
    out[some] = _majority(hashes, shingles[some])
    return out


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits that are set in over half of them.

    Eight one-byte counters share a 64-bit number, so runs are added up in
    pieces of 255 at most.
    """
    if not len(hashes):
        return np.zeros(0, np.uint64)
    pieces = -(-counts // 255)
    first = np.append(0, np.cumsum(pieces))[:-1]
    within = np.arange(int(pieces.sum())) - np.repeat(first, pieces)
    begin = np.repeat(np.append(0, np.cumsum(counts))[:-1], pieces) + 255 * within
    ones = np.empty((len(counts), 8, 8), np.uint8)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), begin)
        total = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        ones[:, :, bit] = 2 * total > counts[:, None]
    return np.packbits(ones, axis=2, bitorder="little").reshape(-1).view(np.uint64)


def fingerprint(text: Column | str, size: int = 3) -> Column:
    """The 64-bit SimHash of a text's shingles of ``size`` lower-cased words, as a signed number.

    A bit is set if it is set in over half the shingles' XXH64 hashes, repeats
    included.  A text of fewer words is one shingle; a text without words, or a
    null one, has fingerprint zero.
    """

    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        parts = [_fingerprints(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], size) for a, b in runs(starts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return simhash(text)


def _flips(positions: list[int], most: int) -> Column:
    """All ways to flip up to ``most`` of the given bits, as an array of masks."""
    ways = [(0, 0, -1)]
    for mask, n, last in ways:
        if n < most:
            ways += [(mask | 1 << p, n + 1, i) for i, p in enumerate(positions) if i > last]
    return F.array(*[_bits(mask) for mask, _, _ in ways])


def _bits(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def close_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` at ``distance`` or fewer differing bits.

    Meet in the middle: every fingerprint emits all variants within half the
    distance, and two close fingerprints share one.  An odd distance leaves a
    bit over.  Then one of three bands of bits is left out in turn, and only
    fingerprints that meet another one there emit the band's variants too.

    Each fingerprint reaches a variant by a known number of flips, and two of
    them differ by no more than their flips together.  So all that meet are
    linked to the one with the fewest flips, where the sum allows it: as many
    links as members instead of all pairs, with none missed and none too far.
    ``prints`` holds distinct values.
    """
    half, odd = divmod(distance, 2)
    everyone = range(BITS)
    if not odd:
        met = prints.select("fp", F.explode(_flips(list(everyone), half)).alias("mask"))
        met = met.select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    else:
        met = None
        for i in range(BANDS):
            band = list(range(i * BITS // BANDS, (i + 1) * BITS // BANDS))
            outside = _bits((1 << BITS) - 1 - sum(1 << p for p in band))
            emitted = (prints.select("fp", F.explode(_flips([p for p in everyone if p not in band], half)).alias("mask"))
                       .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).bitwiseAND(outside).alias("variant")))
            same = Window.partitionBy("variant")
            shared = (emitted.select("fp", "variant", F.min("fp").over(same).alias("lo"), F.max("fp").over(same).alias("hi"))
                      .where("lo <> hi").select("fp", "variant", F.explode(_flips(band, half + 1)).alias("mask"))
                      .select("fp", F.col("fp").bitwiseAND(F.bitwise_not(outside)).bitwiseOR(F.col("variant"))
                              .bitwiseXOR(F.col("mask")).alias("variant")))
            met = shared if met is None else met.unionAll(shared)
    flips = F.bit_count(F.col("fp").bitwiseXOR(F.col("variant")))
    met = met.withColumn("flips", flips).where(F.col("flips") <= half + odd).distinct()
    nearest = F.min(F.struct("flips", "fp")).over(Window.partitionBy("variant"))
    return (met.withColumn("nearest", nearest)
            .where((F.col("nearest.flips") + F.col("flips") <= distance) & (F.col("nearest.fp") != F.col("fp")))
            .select(F.col("fp").alias("a"), F.col("nearest.fp").alias("b")).distinct())


def _first_of_groups(marked: DataFrame, by: str, distance: int) -> DataFrame:
    """For each fingerprint ``fp``, the smallest value ``least`` of the column ``by`` in its group."""
    first = marked.groupBy("fp").agg(F.min(by).alias("first")).checkpoint()
    groups = components(close_links(first.select("fp"), distance))
    linked = first.join(groups, first["fp"] == groups["node"]).select("fp", "component", "first")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    linked = linked.join(least, "component").select("fp", "least")
    return first.join(linked, "fp", "left").select("fp", F.coalesce("least", "first").alias("least"))


def near_duplicates(docs: DataFrame, size: int = 3, distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of ``distance`` or fewer bits.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Texts without words
    share fingerprint zero and so one group.  Rows without an id are grouped
    too; a group in which no row has one has no ``component_id``.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint("text", size).alias("fp")).checkpoint()
    of = _first_of_groups(marked, "doc_id", distance)
    return marked.join(of, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                        F.col("least").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near duplicates, unchanged: the one with the smallest ``doc_id``.

    Rows without an id come after all others.  Of rows that repeat both id and
    text, any one stays.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    keyed, document, version = with_keys(docs)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col(document).alias("document"), F.col(version).alias("version"))
    marked = keyed.select(row.alias("row"), fingerprint("text", size).alias("fp")).checkpoint()
    rows = marked.join(_first_of_groups(marked, "row", distance), "fp").groupBy("row", "least").count()
    # Spark knows the size of a written table, so it need not shuffle the texts to join a few rows.
    out = new_output_dir(spark, "copies")
    (rows.where("row <> least or count > 1")
     .select(F.col("row.document").alias("__of"), F.col("row.version").alias("__in"), F.expr("row = least").alias("first")).write.parquet(out))
    fates = spark.read.parquet(out)

    def among(some: DataFrame) -> Column:
        return (keyed[document] == some["__of"]) & (keyed[version] == some["__in"])

    once = keyed.join(fates, among(fates), "left_anti")
    repeated = fates.where("first")
    if not repeated.isEmpty():
        once = once.unionAll(keyed.join(repeated, among(repeated), "left_semi").dropDuplicates([document, version]))
    return once.drop(document, version)
