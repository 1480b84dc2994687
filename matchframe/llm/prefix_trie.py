"""The trie of all beginnings that conversations share.

A conversation is the sequence of hashes of its beginnings, so that two of them
share a beginning exactly if they hold the same hash.  Tasks gather their
conversations in a z-fast trie: nodes on an unbranched path are one edge, and a
table finds an edge by the hash at one of its depths, the one that a power of
two divides best.  A conversation of n turns then finds the edge where it leaves
the trie in about log n steps.  The edges of all tasks are spread out again into
nodes and added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.ordered import dealt_anew, running_aggregates
from matchframe.session import checkpoint_dir

#: Longer conversations enter tries in parts of so many turns.
PART = 512
#: Hashes that a trie holds before its edges are handed on and a new one begins.
MOST_HASHES = 400_000
NODE = ["one", "two"]


def fattest(low: int, high: int) -> int:
    """The number over ``low`` and up to ``high`` that the greatest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class Edge:
    """The nodes ``path[start:end]``, the conversations that end at its last node, and the smallest id of those below."""

    __slots__ = ("path", "start", "end", "above", "count", "least")

    def __init__(self, path: list, start: int, end: int, above: Edge | None, least: int):
        self.path, self.start, self.end, self.above, self.count, self.least = path, start, end, above, 0, least


class Trie:
    """A z-fast trie of paths, each a list of hashes of all its beginnings."""

    def __init__(self):
        self.by_handle: dict = {}
        self.by_first: dict = {}
        self.hashes = 0

    def _register(self, edge: Edge) -> None:
        self.by_first[edge.path[edge.start]] = edge
        self.by_handle[edge.path[fattest(edge.start, edge.end) - 1]] = edge

    def find(self, path: list) -> tuple[Edge | None, Edge | None]:
        """The last edge that ``path`` has whole, and the one that it enters after it."""
        low, high, whole = 0, len(path), None
        while low < high:
            depth = fattest(low, high)
            edge = self.by_handle.get(path[depth - 1])
            if edge is None:
                high = depth - 1
            elif edge.end <= len(path) and edge.path[edge.end - 1] == path[edge.end - 1]:
                low, whole = edge.end, edge
            else:
                return edge.above, edge
        return whole, self.by_first.get(path[low]) if low < len(path) else None

    def insert(self, path: list, name: int) -> None:
        whole, entered = self.find(path)
        if entered:
            low, high = entered.start + 1, min(entered.end, len(path))
            while low < high:  # how far they are the same
                middle = (low + high + 1) // 2
                if entered.path[middle - 1] == path[middle - 1]:
                    low = middle
                else:
                    high = middle - 1
            whole = Edge(entered.path, entered.start, low, entered.above, entered.least)
            entered.start, entered.above = low, whole
            self._register(whole)
            self._register(entered)
        depth = whole.end if whole else 0
        if depth < len(path):
            whole = Edge(path, depth, len(path), whole, name)
            self._register(whole)
            self.hashes += len(path)
        whole.count += 1
        whole.least = min(whole.least, name)

    def nodes(self) -> Iterator[tuple[list, int, int]]:
        """Every edge's hashes, its number of conversations and the smallest of their ids."""
        edges = sorted(self.by_first.values(), key=lambda edge: -edge.end)
        for edge in edges:
            yield edge.path[edge.start:edge.end], edge.least, edge.count
            if edge.above:
                edge.above.count += edge.count
                edge.above.least = min(edge.above.least, edge.least)


_BEGINNINGS = "one long, two long, conv_id long, n_convs long"


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert batch after batch; spread the edges out into nodes."""

    def spread(trie: Trie) -> pa.RecordBatch:
        rows = [(*node, least, count) for nodes, least, count in trie.nodes() for node in nodes]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["one", "two", "conv_id", "n_convs"])

    trie = Trie()
    for batch in batches:
        for name, path in zip(batch.column(0).to_pylist(), batch.column(1)):
            trie.insert([(x["one"], x["two"]) for x in path.as_py()], name)
            if trie.hashes >= MOST_HASHES:
                yield spread(trie)
                trie = Trie()
    yield spread(trie)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the ids of each node, whose rows come one after another."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"one": [node[0]], "two": [node[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for one, two, name in zip(*(c.to_pylist() for c in batch.columns)):
            if (one, two) == node:
                digest.update(b",%d" % name)
            else:
                if node:
                    yield done()
                node, digest = (one, two), sha256(b"%d" % name)
    if node:
        yield done()


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, the hash of the first ``depth`` turns in ``one`` and ``two``, their last turn's own hash in
    ``own_one`` and ``own_two``, and its ``chars``; depth 0 included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    steps = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("step"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.length(text).cast("long").alias("chars"))
    roots = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
             .select("conv_id", F.lit(0).alias("step"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                     F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("chars")))
    order = [F.asc("step"), F.asc_nulls_first("turn"), F.asc("a"), F.asc("b")]
    placed = running_aggregates(roots.unionByName(steps), ["conv_id"], order, {"depth": ("sum", F.col("step").cast("long"))}, inclusive=True)

    def own(*columns: str) -> Column:
        return F.when(F.col("depth") > 0, F.xxhash64("depth", *columns)).otherwise(0)

    placed = placed.select("conv_id", "depth", "chars", own("a", "b").alias("own_one"), own("b", "a").alias("own_two"))
    return running_aggregates(placed, ["conv_id"], [F.asc("depth")], {"one": ("xor", F.col("own_one")), "two": ("xor", F.col("own_two"))},
                              inclusive=True)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation is
    its rows in the order of ``turn``, null first, equal ones in a fixed order by
    their content.  Repeated rows are turns of their own.  A null role or text is
    empty; rows without a ``conv_id`` belong to no conversation.
    ``conversations`` lists the ids of all conversations, if some have no turns.

    A node's members are the conversations that begin with its ``depth`` turns.
    Its subtree is the node and all below it.  Returns

    * ``conv_id``, the smallest member, and ``depth``: together they name a node;
    * ``parent_conv_id``: the name of the node one turn before, null for the root;
    * ``n_convs`` members, ``n_children`` nodes one turn on, ``n_leaves`` nodes of the subtree without any;
    * ``saved_chars``: what storing each shared turn once saves in the subtree;
    * ``ends_sha256``: a digest of the ids of the members without further turns, ascending, with commas between.

    No conversations give no rows.
    """
    checkpoint_dir(turns.sparkSession)
    paths = _beginnings(turns, conversations if conversations is not None else turns).checkpoint()
    parts = (paths.groupBy("conv_id", F.floor(F.col("depth") / PART).alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("depth", *NODE))).alias("path")).select("conv_id", "path"))
    nodes = (parts.mapInArrow(_count_beginnings, _BEGINNINGS).groupBy(*NODE)
             .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")).join(paths, ["conv_id", *NODE]))
    above = [F.when(F.col("depth") > 0, F.col(x).bitwiseXOR(F.col(f"own_{x}"))).alias(f"above_{x}") for x in NODE]
    nodes = nodes.select("conv_id", "depth", *NODE, *above, "n_convs", "chars").checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("above_one").alias("one"), F.col("above_two").alias("two")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()

    # A node's smallest member stands for it: what lies below any beginning of that conversation counts there.
    gain = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    known = paths.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").select("conv_id", "depth", *NODE).join(gain, ["conv_id", "depth"], "left")
    below = running_aggregates(known, ["conv_id"], [F.desc("depth")], {"saved_chars": ("sum", F.col("saved")), "n_leaves": ("sum", F.col("leaf"))},
                               inclusive=True).groupBy(*NODE).agg(F.sum("saved_chars").alias("saved_chars"), F.sum("n_leaves").alias("n_leaves"))

    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end")).select("end.*", "conv_id")
    ends = (last.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digest_ends, "one long, two long, ends_sha256 string"))
    parents = nodes.select(F.col("one").alias("above_one"), F.col("two").alias("above_two"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, NODE).join(ends, NODE, "left").join(parents, ["above_one", "above_two"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
