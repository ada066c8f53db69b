"""The text operators applied to whole landed tables, with their results reduced to plain columns."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import byte_bpe, language_id, piece_bpe, quality_classifier, secret_ledger, toxicity
from tagpulse.llm import text as X
from tagpulse.llm.decontamination import benchmark_hits
from tagpulse.llm.hard_negatives import hard_negatives
from tagpulse.llm.html_extraction import extract_text
from tagpulse.llm.lexical_search import lexical_search
from tagpulse.llm.near_duplicates import near_duplicates
from tagpulse.llm.quality_rules import quality_rules
from tagpulse.llm.token_counts import token_counts, tokenizer_file
from tagpulse.session import workspace
from tagpulse.sources.files import read_landed


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in 10-word passages of the benchmark, and which items they come from."""
    found = benchmark_hits(read_landed(spark, root, "documents"), read_landed(spark, root, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their word pairs, and the one to keep of each."""
    return near_duplicates(read_landed(spark, root, "documents"), width=2, percent=80)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each whole document, as a digest, and a digest of the text that they decode to."""
    ranks = byte_bpe.read_ranks(spark, byte_bpe.rank_file())
    texts = byte_bpe.decode(byte_bpe.encode(read_landed(spark, root, "documents"), ranks), ranks)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each whole document, and whether it exceeds a context of ``limit`` tokens."""
    with open(tokenizer_file(), encoding="utf-8") as file:
        counted = token_counts(read_landed(spark, root, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document by kind, and where they stand, from a ledger that this run begins."""
    docs = read_landed(spark, root, "documents")
    home = workspace(spark, "secret-ledger")
    secret_ledger.scan_unseen(docs).write.parquet(home)
    found = secret_ledger.findings(docs, spark.read.parquet(home))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def rule_filtered_documents(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbols and repetition of each document, and whether it passes all quality rules."""
    judged = quality_rules(read_landed(spark, root, "documents"),
                           measures=("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page and its length."""
    return extract_text(read_landed(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _learned_from(parts: int, held_out: int) -> tuple[Column, Column]:
    """Conditions on ``doc_id``: whether its label may be learned from, and whether it is held out."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))
    return F.coalesce(part != held_out, F.lit(False)), F.coalesce(part == held_out, F.lit(False))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic; a third of the labels is held out to measure the model."""
    docs = read_landed(spark, root, "documents")
    learned, held_out = _learned_from(3, 1)
    model = toxicity.train(docs, read_landed(spark, root, "labels").where(learned))
    return toxicity.toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document by its bytes alone; a quarter of the documents is held out to measure the model."""
    docs = read_landed(spark, root, "documents")
    learned, held_out = _learned_from(4, 2)
    return language_id.identify(docs, language_id.train(docs.where(learned))) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality; a quarter of the labels is held out to measure the model."""
    docs = read_landed(spark, root, "documents")
    learned, held_out = _learned_from(4, 2)
    model = quality_classifier.train(docs, read_landed(spark, root, "labels").where(learned))
    return quality_classifier.quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def piece_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each whole document, as a digest, and a digest of the text that they decode to."""
    model = piece_bpe.read_model(spark, piece_bpe.model_file())
    texts = piece_bpe.decode(piece_bpe.encode(read_landed(spark, root, "documents"), model), model)
    digest = lambda column: [pa.array([hashlib.sha256(v.values.to_numpy().astype("<u4").tobytes()).hexdigest() for v in column])]
    return X.add_columns(texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"), "ids"),
                         ["doc_id", "n_tokens", "decoded_sha256"], digest, "ids_sha256 string", ("ids",)) \
        .select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; components count in steps of 1/256.

    Every seventh label is moved on by one, so that embeddings are not told apart by their label alone.
    """
    rows = read_landed(spark, root, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return hard_negatives(rows.where(finite).select("vec_id", label.alias("label"), vector.alias("vector")), F.col("vec_id") % 100 == 0)


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, to see where its passages may come from."""
    return lexical_search(read_landed(spark, root, "documents"), read_landed(spark, root, "benchmark"))
