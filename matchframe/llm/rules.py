"""A quality classifier made of rules over text statistics.

Short decision trees propose rules, each the path to a node; a logistic
regression with an L1 penalty keeps and weighs a few of them.  The result is a
Spark column expression.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from matchframe.llm.arrays import LOWER, SPACE, covered, distinct, runs, span_hashes, text_bytes, window_hashes, word_bounds
from matchframe.session import checkpoint_dir

STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "stops", "lines", "distinct_words", "repeated_pairs",
              "repeated_runs", "top_word", "marked_words")
Rule = tuple[tuple[str, float, bool], ...]  # statistic, threshold, whether it lies above

_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def _marks(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_UPPER, _DIGITS = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _marks("0123456789")
_STOPS, _SYMBOLS = _marks(".,;:?!"), _marks("#*$%&|<>@^~=+_/\\{}[]")


def _statistics(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    begin, end, words = word_bounds(data, starts)
    edges = np.append(0, np.cumsum(words))
    text = np.repeat(np.arange(len(words)), words)

    def total(marks: np.ndarray, cuts: np.ndarray = starts) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[cuts]).astype(float)

    some, letters = np.maximum(words, 1), np.maximum(total(~SPACE[data]), 1)
    hashes = span_hashes(_BYTES[LOWER][data], begin, end)
    own = hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    _, often, place = distinct(own)
    different = np.bincount(text, weights=1 / often[place], minlength=len(words)) if len(own) else np.zeros(len(words))
    top = np.zeros(len(words))
    np.maximum.at(top, text, often[place] if len(own) else own)
    twice = np.append(False, own[1:] == own[:-1])[:len(own)]
    at, of, runs_of = window_hashes(hashes, words, 5)
    _, often, place = distinct(runs_of + of.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    at = at[often[place] > 1]
    last = data[end - 1]
    return [words.astype(float), letters / some, total(_UPPER[data]) / letters, total(_DIGITS[data]) / letters,
            total(_SYMBOLS[data]) / letters, total(_STOPS[data]) / some, (total(data == 10) + 1) / some, different / some,
            total(twice, edges) / some, total(covered(len(begin), at, at + 5), edges) / some, top / some,
            total(_SYMBOLS[last] | (last == 33), edges) / some]


@F.arrow_udf(StructType([StructField(x, DoubleType()) for x in STATISTICS]))
def statistics(text: pa.Array) -> pa.Array:
    """A text's number of words, and shares that do not depend on its length; null counts as empty."""
    data, starts = text_bytes(text)
    parts = [_statistics(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]) for a, b in runs(starts)]
    columns = zip(*parts, strict=True) if parts else [[np.zeros(0)]] * len(STATISTICS)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.float64()) for x in columns], list(STATISTICS))


def _paths(node: JavaObject, path: Rule = ()) -> list[Rule]:
    """The path to each node below the root."""
    found = [path] if path else []
    if node.subtreeDepth():
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        found += _paths(node.leftChild(), (*path, (name, threshold, False))) + _paths(node.rightChild(), (*path, (name, threshold, True)))
    return found


def holds(rule: Rule, of: str = "s") -> Column:
    """Whether all of a rule's conditions hold for the statistics in column ``of``."""
    return reduce(and_, [F.col(f"{of}.{name}") > t if above else F.col(f"{of}.{name}") <= t for name, t, above in rule])


def fit_rules(labelled: DataFrame, trees: int = 24, depth: int = 3, penalty: float = 0.002) -> tuple[float, dict[Rule, float]]:
    """The intercept and weighted rules that tell label 1 from 0.  ``labelled`` has the statistics ``s`` and a double ``label``."""
    count, mean = labelled.agg(F.count("label"), F.avg("label")).first()
    if not count or mean in (0.0, 1.0):  # nothing to tell apart
        share = ((mean or 0.0) * count + 0.5) / (count + 1)
        return float(np.log(share / (1 - share))), {}
    features = labelled.select("label", "s", array_to_vector(F.array(*[f"s.{x}" for x in STATISTICS])).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=1).fit(features)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))})
    hits = labelled.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=30).fit(hits.coalesce(1))  # a bounded sample
    return float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients.toArray(), strict=True) if w}


def rule_score(intercept: float, weights: dict[Rule, float], of: str = "s") -> Column:
    """The probability of label 1 as a column expression."""
    total = reduce(lambda x, y: x + y, [F.when(holds(r, of), w).otherwise(0.0) for r, w in weights.items()], F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """Each document's probability of being of good quality, learned from ``labels`` (``doc_id``, ``label`` 0 or 1).

    Only the text decides a score.  Rules are fitted on at most ``most_labels``
    labelled documents, those whose ids hash lowest; every document is scored.
    Returns ``doc_id`` and ``score``.  Null and empty texts are scored like any
    other.  Every row gives a row, also if its id is missing or repeated.
    Without labels, or with labels of one kind, all scores are alike.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sample = (labels.where("doc_id is not null and label is not null").select(F.col("doc_id").alias("__id"), F.col("label").cast("double"))
              .orderBy(F.xxhash64("__id"), "label").limit(most_labels))
    labelled = (docs.join(F.broadcast(sample), F.col("doc_id") == F.col("__id")).select("label", "text")
                .repartition(8).select("label", statistics("text").alias("s")).checkpoint())
    intercept, weights = fit_rules(labelled)
    return docs.select("doc_id", statistics("text").alias("s")).select("doc_id", rule_score(intercept, weights).alias("score"))
