"""Jobs over a folder of tables: each reads whole tables and returns one row per document, piece or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, fingerprints, mixing, near_dedup, packing, quality, sharding, templates, toxicity


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of every group with equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, base_dir))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2 and 1 takes of every document."""
    return mixing.mix(documents(spark, base_dir)).drop("source")


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of near-equal bytes."""
    placed = sharding.balanced_shards(documents(spark, base_dir), shards=16)
    return placed.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every tokenized document with its place in sequences of 2,048 tokens."""
    pieces = packing.token_pieces(documents(spark, base_dir), packing.vocabulary_path(), capacity=2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_dedup.near_duplicates(documents(spark, base_dir), shingle_words=2, percent=80)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, held against an edited text and the next document."""
    return fingerprints.edit_study(documents(spark, base_dir))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, trained without the labels of a held-out third."""
    docs, labels = documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    scored = toxicity.with_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, trained without the labels of a held-out fifth."""
    docs, labels = documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet")
    model = quality.fit(docs, labels.where(~quality.held_out()))
    scored = quality.with_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return templates.main_texts(spark.read.parquet(f"{base_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
