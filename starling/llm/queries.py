"""Named queries over the training-data tables: documents, pages, benchmark, labels
and embeddings. Each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (decontamination, language_id, language_model, packed_ids, packing, quality_model, quality_rules,
                          secrets, sharding, similarity_join, warc, whitening)
from starling.sources.tables import read_table
from starling.workspace import new_run_dir


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a hierarchical Pitman-Yor model."""
    return language_model.score_texts(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards by jump consistent hashing of doc_id."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), "doc_id", "text", 24)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read them back, segments joined."""
    archives = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives)


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    return quality_model.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def pack_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Packed token-id rows of 4096 ids with segment bounds and positions."""
    return packed_ids.pack_token_ids(read_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", secrets.secret_report(F.col("text")).alias("r")).select("doc_id", "r.*")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents, allowing for small edits."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by five-word shingles."""
    return similarity_join.duplicate_groups(read_table(spark, folder, "documents"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of learned rules."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return language_id.predict_language(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every finite embedding."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", whitening.on_grid("embedding").alias("x"))
    white = whitening.whiten(rows, "x")
    return white.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")
