"""Helpers shared by the operators: stable intermediate tables, lookups and ranges that hold under skew."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.sinks.tables import ensure_checkpoint_dir

#: White space and words of every text operator: ASCII white space only.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later jobs read the same rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def numbered(df: DataFrame, row_col: str = "_row") -> DataFrame:
    """``df`` with a unique number for every row, written once so that later jobs find the same numbers."""
    return checkpointed(df.withColumn(row_col, F.monotonically_increasing_id()))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def attach(rows: DataFrame, table: DataFrame, keys: Sequence[str], size: str, spread: str, heavy: int = 1024) -> DataFrame:
    """Left-join ``table`` (one row per ``keys``) to ``rows`` when a few keys may hold most rows.

    ``size`` is the column of ``table`` that says how many rows have the key.
    Keys with more than a ``heavy``-th of all rows, of which there can be at
    most ``heavy``, are broadcast; their rows take a salt from ``spread`` in
    the shuffled join with the other keys, where they match nothing, so no
    task receives a hot key. ``table`` is read twice: checkpoint it first.
    Null keys match nothing.
    """
    values = [c for c in table.columns if c not in keys]
    total = table.agg(F.sum(size)).first()[0] or 0
    is_heavy = F.col(size) * heavy > total
    entry = F.struct(*values)
    hot = F.broadcast(table.where(is_heavy).select(*keys, entry.alias("_hot")))
    cold = table.where(~is_heavy).select(*keys, entry.alias("_cold"), F.lit(0).alias("_salt"))
    salt = F.when(F.col("_hot").isNull(), 0).otherwise(F.pmod(F.xxhash64(spread), F.lit(1 << 20)).cast("int") + 1)
    joined = rows.join(hot, list(keys), "left").withColumn("_salt", salt).join(cold, [*keys, "_salt"], "left")
    return joined.select(*rows.columns, *(F.coalesce(F.col("_hot")[v], F.col("_cold")[v]).alias(v) for v in values))


def range_of(key: Column, bounds: Sequence[int], fan_out: int = 64) -> Column:
    """Number of sorted ``bounds`` that are at most ``key``, found by a two-level search."""
    if not bounds:
        return F.lit(0)
    blocks = [list(bounds[i : i + fan_out]) for i in range(0, len(bounds), fan_out)]

    def longs(values: Sequence[int]) -> Column:
        return F.array(*(F.lit(v).cast("bigint") for v in values))

    def up_to(values: Column) -> Column:
        return F.size(F.filter(values, lambda x: x <= key))

    block = up_to(longs([b[0] for b in blocks]))
    inside = up_to(F.element_at(F.array(*map(longs, blocks)), F.greatest(block, F.lit(1))))
    return F.when(block == 0, 0).otherwise((block - 1) * fan_out + inside)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, most: Sequence[int], id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, dict[int, int]]:
    """Texts to train on (``id`` as text, ``label``, ``text``), at most ``most[label]`` of each label, and how many labels there are.

    Documents are drawn by a hash of their identifier. Labels other than 0 and 1 are left out; of several rows with one
    identifier the text that sorts first counts, null as empty.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    drawn = [labels.where(F.col("label") == i).orderBy(F.xxhash64("_id"), "_id").limit(n) for i, n in enumerate(most)]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.join(F.broadcast(drawn[0].union(drawn[1])), F.col(id_col) == F.col("_id"))
    found = found.select(F.col("_id").cast("string").alias("id"), "label", text.alias("text")).groupBy("id", "label").agg(F.min("text").alias("text"))
    return found, dict(labels.groupBy("label").count().collect())


def with_text_scores(docs: DataFrame, scores: Callable[[list[bytes]], np.ndarray], text_col: str, score_col: str) -> DataFrame:
    """``docs`` with what ``scores`` gives for their texts; a null text counts as empty. An earlier column of that name goes."""
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                texts = [(t or "").encode("utf-8", "surrogatepass") for t in part.column(at).to_pylist()]
                yield part.append_column(score_col, pa.array(scores(texts), pa.float64()))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(score_col, DoubleType())]))
