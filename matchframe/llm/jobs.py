"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import byte_pairs, hosts, leaks, lines, ngrams, packing, passages, resampling, rules, shards, simhash, substrings


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _digest(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256).alias("kept_sha256")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_documents(spark, tables_dir), size=3, distance=3)


def shared_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses when lines of ten or more documents go, with a digest of the rest."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    docs = docs.withColumn("n_lines", F.coalesce(n_lines, F.lit(1)).cast("long"))
    return lines.drop_shared_lines(docs, documents=10, characters=1).select("doc_id", "n_lines", "n_dropped", _digest("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, the verdict of its own rules, and whether it stays given its source's record."""
    return hosts.judge_documents(_documents(spark, tables_dir), host="source").drop("host")


def repeated_passages_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses as repeats of earlier documents, with a digest of the rest."""
    return (passages.remove_repeated_passages(_documents(spark, tables_dir), window=50)
            .select("doc_id", "n_words", "n_removed", _digest("text")))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of eight near-equal ones and its place there."""
    return (shards.balanced_shards(_documents(spark, tables_dir), shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the environment variable TOKENIZER_DIR.
    """
    return packing.pack_documents(_documents(spark, tables_dir), _tokenizer(tokenizer_dir), capacity=2048)


def _tokenizer(folder: str | None, kind: str = "json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each text's token ids and of the bytes they decode to.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = _tokenizer(tokenizer_dir, "tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(_documents(spark, tables_dir), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def _fold(folds: int) -> Column:
    """A document's fold by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's log10 probability under a word model learned from six of seven folds."""
    scored = ngrams.log_probabilities(_documents(spark, tables_dir), training=_fold(7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_strings_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes each document has and loses as repeats of earlier documents, with a digest of the rest."""
    return (substrings.remove_repeated_strings(_documents(spark, tables_dir), length=50)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of good quality, learned from four of five folds of the labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return (rules.score_quality(_documents(spark, tables_dir), labels)
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item with at most a fifth of its words edited, and where."""
    return leaks.find_leaks(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much likelier their words are in the benchmark than in the corpus."""
    return resampling.resample(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
