"""A collection of one's own: short film cards, declared and nothing else.

The pass derives the change feeds, the restriction to changed films, the index table
and the saved cursors from the declaration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.collections import Collection, Link, linked_ids
from marquee.plans.reference_sql import CATALOG_CTES
from marquee.plans.sync import first_load
from marquee.sources.catalog import Catalog

PERSONS = Link("credit_links", "film_id", "persons", "person_id", feed="card_person_since")
GENRES = Link("genre_links", "film_id", "genres", "genre_id", feed="card_genre_since")


def _cards(cat: Catalog) -> DataFrame:
    none = F.array().cast("array<string>")
    films = cat.films.join(linked_ids(cat, PERSONS, "person_ids"), "id", "left").join(linked_ids(cat, GENRES, "genre_ids"), "id", "left")
    lists = [F.coalesce(name, none).alias(name) for name in ("person_ids", "genre_ids")]
    return films.select("id", "title", "type", *lists, F.lit(True).alias("valid"), none.alias("reasons"))


CARDS = Collection(
    name="cards",
    root="films",
    feed="card_film_since",
    links=(PERSONS, GENRES),
    documents=_cards,
    schema=T.StructType(
        [T.StructField(name, T.StringType()) for name in ("id", "title", "type")]
        + [T.StructField(name, T.ArrayType(T.StringType())) for name in ("person_ids", "genre_ids")]
    ),
)


def film_cards(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every film with its title, type and the ids of its persons and genres, loaded as a declared collection."""
    return first_load(spark, base_dir, CARDS, store_dir)


FILM_CARDS_SQL = CATALOG_CTES + """,
people AS (SELECT film_id, list(DISTINCT person_id ORDER BY person_id) AS ids, max(modified) AS edited
             FROM pfw JOIN p ON p.id = person_id GROUP BY film_id),
kinds AS (SELECT film_id, list(DISTINCT genre_id ORDER BY genre_id) AS ids, max(modified) AS edited
            FROM gfw JOIN g ON g.id = genre_id GROUP BY film_id)
SELECT f.id, f.title, f.type, coalesce(people.ids, []) AS person_ids, coalesce(kinds.ids, []) AS genre_ids
  FROM f LEFT JOIN people ON people.film_id = f.id LEFT JOIN kinds ON kinds.film_id = f.id
 WHERE f.modified IS NOT NULL OR people.edited IS NOT NULL OR kinds.edited IS NOT NULL"""
