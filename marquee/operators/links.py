"""Both link tables as one long table of normalized link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.ids import packed_id, unpacked_id
from marquee.sources.catalog import Catalog


def all_links(cat: Catalog) -> DataFrame:
    """Raw link rows (repeats kept): ``link_type, film_work_id, other_id, role``.

    ``credit`` rows come from the credit table (other id = person, role as
    stored); ``genre`` rows from the genre link table (other id = genre, role null).
    """
    credit = cat.credit_links.select(
        F.lit("credit").alias("link_type"),
        F.col("film_id").alias("film_work_id"),
        F.col("person_id").alias("other_id"),
        "role",
    )
    genre = cat.genre_links.select(
        F.lit("genre").alias("link_type"),
        F.col("film_id").alias("film_work_id"),
        F.col("genre_id").alias("other_id"),
        F.lit(None).cast("string").alias("role"),
    )
    return credit.unionByName(genre)


def link_counts(cat: Catalog) -> DataFrame:
    """Distinct normalized links with ``n_rows``, the raw rows mapping to each (null roles group together)."""
    return all_links(cat).groupBy("link_type", "film_work_id", "other_id", "role").agg(
        F.count("*").alias("n_rows")
    )


def edited_links(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct links that only one of two link tables has; nulls are equal."""
    names = before.columns

    def side(links: DataFrame, number: int) -> DataFrame:
        return links.select(*(packed_id(c).alias(c) if c.endswith("_id") else c for c in names), F.lit(number).alias("_side"))

    both = side(before, 0).unionByName(side(after, 1))
    sides = both.groupBy(*names).agg(F.min("_side").alias("_low"), F.max("_side").alias("_high")).where("_low = _high")
    return sides.select(*(unpacked_id(F.col(c)).alias(c) if c.endswith("_id") else c for c in names))
