"""Prepares the table of documents for training: drop toxic texts, copies and benchmark passages, mask secrets, encode.

Every stage takes all documents that the one before kept. Stages are written and read again between each
other, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import byte_bpe, secret_ledger, toxicity
from tagpulse.llm.decontamination import benchmark_hits
from tagpulse.llm.near_duplicates import near_duplicates
from tagpulse.session import workspace
from tagpulse.sources.files import read_landed


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``row`` with all columns, whatever their names, beside the two that operators read."""
    return docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose probability of being toxic is below 0.7, by a model of the labelled ones."""
    model = toxicity.train(docs, read_landed(spark, root, "labels"))
    return toxicity.toxicity(_whole_rows(docs), model, keep=("row",)).where("score < 0.7").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity 0.8).

    Rows that share their id stay if any of them does; rows that are the same in id and text stay once.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = _whole_rows(docs).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return rows.withColumn("content", F.sha2("text", 256)).dropDuplicates(["doc_id", "content"]).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item."""
    found = benchmark_hits(_whole_rows(docs), read_landed(spark, root, "benchmark"), keep=("row",))
    return found.where(F.size("hit_words") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with every credential in their texts masked and ``n_chars`` brought up to date."""
    home = workspace(spark, "secret-ledger")
    secret_ledger.scan_unseen(docs).write.parquet(home)
    found = secret_ledger.findings(_whole_rows(docs), spark.read.parquet(home), keep=("row", "text"))
    masked = found.select("row", F.when(F.size("spans") > 0, secret_ledger.redacted()).otherwise(F.col("text")).alias("masked"))
    fresh = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*[fresh.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document that is left, and a digest of the text that they decode to."""
    ranks = byte_bpe.read_ranks(spark, byte_bpe.rank_file())
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the landed ``documents``; each result is stored before the next stage reads it."""
    docs, home = read_landed(spark, root, "documents"), workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{home}/{name}")
        docs = spark.read.parquet(f"{home}/{name}")
    return docs
