"""Quality rules for documents, judged together with the host that they come from."""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from matchframe.llm.arrays import (
    SPACE,
    covered,
    distinct,
    mix,
    runs,
    span_hashes,
    text_bytes,
    window_hashes,
    word_bounds,
)
from matchframe.session import checkpoint_dir, new_output_dir

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BYTES = np.random.default_rng(2).integers(1, 2**63, 256, dtype=np.uint64)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes in the same text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _totals(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(marks))[edges])


def _measure(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    n = len(starts) - 1
    begin, end, counts = word_bounds(data, starts)
    edges = np.append(0, np.cumsum(counts))
    solid = ~SPACE[data]
    chars = _totals(solid & ((data & 0xC0) != 0x80), starts)
    symbols = _totals(_SYMBOL[data], starts)

    values = _BYTES[data]
    at, text, hashes = window_hashes(span_hashes(values, begin, end), counts, 5)
    _, often, place = distinct(_in_text(hashes, text))
    at = at[often[place] > 1]
    repeats = _totals(covered(len(begin), at, at + 5), edges)

    # Lines end at \n and where their text ends.
    breaks = np.flatnonzero(data == 10)
    line_end = np.sort(np.concatenate([breaks, starts[1:][np.diff(starts) > 0]]))
    owner = np.searchsorted(starts, line_end, "left") - 1
    is_break = np.zeros(len(data) + 1, bool)
    is_break[breaks] = True
    line_begin = np.maximum(np.append(0, line_end[:-1] + is_break[line_end[:-1]]), starts[owner]) if len(line_end) else line_end
    with_word = np.append(0, np.cumsum(solid))
    real = with_word[line_end] > with_word[line_begin]
    keys = _in_text(span_hashes(values, line_begin[real], line_end[real]), owner[real])
    _, often, place = distinct(keys)
    lines = np.bincount(owner[real], minlength=n)
    different = np.bincount(owner[real], weights=1 / often[place], minlength=n) if len(keys) else np.zeros(n)
    return [counts, chars, symbols, lines - np.rint(different).astype(np.int64), repeats]


@F.arrow_udf(StructType([StructField(x, LongType()) for x in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    """Counts of a text's words, their code points, symbols, repeated lines and words in repeated five-word runs."""
    data, starts = text_bytes(text)
    parts = [_measure(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]) for a, b in runs(starts)]
    columns = zip(*parts, strict=True) if parts else [[np.zeros(0)]] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in columns], list(MEASURES))


def document_rules(m: Column) -> dict[str, Column]:
    """Each rule by name: true for documents that break it."""
    return {"too_short": m.n_words < 10, "repetitive": 100 * m.n_repeat_words > 20 * m.n_words}


def host_verdicts(judged: DataFrame, rules: list[str], most: float = 0.5) -> DataFrame:
    """Hosts where a rule's failure rate, shrunk to the rate of all hosts, is over ``most``.

    The hosts' rates give a beta prior by its mean and variance.  A host with
    few documents therefore stays near the mean, and is only rejected on broad
    evidence.  ``judged`` has ``host`` and one boolean column for each rule.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(r).alias(r) for r in rules])
    prior = hosts.agg(*[x for r in rules for x in (F.avg(F.col(r) / F.col("n")).alias(f"{r}_mean"),
                                                   F.var_pop(F.col(r) / F.col("n")).alias(f"{r}_var"))]).first()
    bad = F.lit(False)
    for r in rules:
        mean, var = prior[f"{r}_mean"] or 0.0, prior[f"{r}_var"] or 0.0
        weight = min(max(mean * (1 - mean) / var - 1, 1.0), 1e6) if var > 0 else 1e6
        bad |= (F.col(r) + mean * weight) / (F.col("n") + weight) > most
    # Spark knows the size of a written table, so it need not shuffle the documents by host to join a few names.
    out = new_output_dir(judged.sparkSession, "rejected_hosts")
    hosts.where(bad).select("host").write.parquet(out)
    return judged.sparkSession.read.parquet(out)


def _judged(docs: DataFrame, host: str) -> DataFrame:
    checkpoint_dir(docs.sparkSession)
    m = docs.select("doc_id", F.col(host).alias("host"), measures("text").alias("m"))
    return m.select("doc_id", "host", "m.*", *[x.alias(r) for r, x in document_rules(F.col("m")).items()]).checkpoint()


def judge_documents(docs: DataFrame, host: str = "source", most: float = 0.5) -> DataFrame:
    """Each document's counts, whether it breaks a rule itself, and whether it is kept.

    A document is kept if it breaks no rule and its host is not rejected by
    :func:`host_verdicts`.  Returns ``doc_id``, ``host``, the counts of
    :func:`measures`, ``base_failed`` and ``kept``.  A null or empty text has no
    words and so is too short.  Documents without a host are judged alone.
    """
    judged = _judged(docs, host)
    rules = [x for x in judged.columns if x not in ("doc_id", "host", *MEASURES)]
    rejected = host_verdicts(judged.where("host is not null"), rules, most).withColumn("rejected", F.lit(True))
    failed = reduce(or_, map(F.col, rules))
    return (judged.join(rejected, "host", "left")
            .select("doc_id", "host", *MEASURES, failed.alias("base_failed"),
                    (~failed & F.col("rejected").isNull()).alias("kept")))


def keep_good_documents(docs: DataFrame, host: str = "source", most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, unchanged and in place: texts are not shuffled."""
    judged = _judged(docs, host)
    rules = document_rules(measures(docs["text"]))
    rejected = host_verdicts(judged.where("host is not null"), list(rules), most)
    good = docs.where(~reduce(or_, rules.values()))
    return good.join(rejected, good[host] == rejected["host"], "left_anti")
