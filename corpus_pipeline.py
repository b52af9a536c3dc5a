"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left, and the folder of
tables for what else it needs. Between stages documents are written and read
again as Parquet, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from marquee.llm.common import numbered, unused_name
from marquee.sinks.tables import new_workspace, remove_own_folder

#: A document with at least this toxicity score is left out.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    score = unused_name(docs, "toxicity")
    return toxicity.with_scores(docs, model, score_col=score).where(F.col(score) < TOXIC).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group stays: the one with the smallest identifier, null last."""
    rows = numbered(docs.select(F.struct("*").alias("doc")))
    groups = near_dedup.near_duplicates(rows.select("_row", "doc.text"), shingle_words=5, percent=80, id_col="_row").select("_row", "component_id")
    first = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", F.xxhash64("doc.text"), "_row").alias("first")
    stay = groups.join(rows.select("_row", first), "_row").groupBy("component_id").agg(F.min("first").alias("first"))
    return rows.join(stay.select("first._row"), "_row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece's tokens with their place in sequences of 2,048."""
    return packing.pack(packing.token_pieces(docs, packing.vocabulary_path(), capacity=2048), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result.

    A stage's documents are removed once the next stage has written its own.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_own_folder(spark, f"{folder}/{number - 1}")
    return docs
