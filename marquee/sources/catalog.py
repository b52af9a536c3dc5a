"""The film catalogue: five relational tables read with fixed schemas.

Every id column is trimmed and lower-cased on read, so the rest of the library
compares canonical ids only. Entity tables keep their other columns as stored;
link tables keep ``role`` exactly as stored (case and blanks matter to
validation).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.ids import norm_id
from marquee.functions.times import to_instant
from marquee.operators.caching import persist_adaptive


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, snapshot: str = "") -> DataFrame:
    """Read a source table with its fixed schema; ``snapshot`` is the suffix of another extract's tables."""
    return spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(table_path(base_dir, name + snapshot))


@dataclass(frozen=True)
class Catalog:
    """Normalized catalogue DataFrames.

    * ``films``: id, title, description, rating, type, created, modified
    * ``persons``: id, full_name, modified
    * ``genres``: id, name, description, modified
    * ``credit_links``: film_id, person_id, role (raw rows, repeats kept)
    * ``genre_links``: film_id, genre_id (raw rows, repeats kept)
    """

    films: DataFrame
    persons: DataFrame
    genres: DataFrame
    credit_links: DataFrame
    genre_links: DataFrame
    # Hot keys per (link table, key column), found once per catalogue read and
    # shared with every restricted view of it.
    hot: dict = field(default_factory=dict, compare=False, repr=False)

    def hot_keys(self, table: str, key: str) -> list:
        """Keys of link table ``table`` holding more rows than one task should join (see ``operators.skew``)."""
        from marquee.operators.skew import hot_key_rows, hot_keys, split_needed

        if (table, key) not in self.hot:
            links = getattr(self, table)
            spark = links.sparkSession
            self.hot[(table, key)] = hot_keys(links, key, hot_key_rows(spark)) if split_needed(spark) else []
        return self.hot[(table, key)]

    @contextmanager
    def read_once(self) -> Iterator["Catalog"]:
        """The catalogue with every table kept from its first read until the block ends."""
        names = ("films", "persons", "genres", "credit_links", "genre_links")
        kept = {name: persist_adaptive(getattr(self, name)) for name in names}
        try:
            yield replace(self, **kept)
        finally:
            for table in kept.values():
                table.unpersist()

    def with_films(self, films: DataFrame) -> "Catalog":
        return replace(self, films=normalize_films(films))


def _timestamps(df: DataFrame, names: list[str]) -> DataFrame:
    """Parse timestamp columns that arrive as text; an absent one is null (never selected by a feed)."""
    for name in names:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("timestamp"))
        elif isinstance(df.schema[name].dataType, T.StringType):
            df = df.withColumn(name, to_instant(F.col(name)))
    return df


def _require(df: DataFrame, table: str, names: list[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{table} extract lacks required columns {missing}")


def normalize_films(films: DataFrame) -> DataFrame:
    """Normalize a film extract.

    Omitted fields take their defaults: ``created`` and ``modified`` the current
    time, ``rating`` 0.0, ``id`` a random UUID. A column that is present but
    null stays null: only omitted fields get defaults.
    """
    _require(films, "film_work", ["title", "description", "type"])
    defaults = {
        "id": F.expr("uuid()"),
        "rating": F.lit(0.0).cast("double"),
        "created": F.current_timestamp(),
        "modified": F.current_timestamp(),
    }
    for name, value in defaults.items():
        if name not in films.columns:
            films = films.withColumn(name, value)
    films = _timestamps(films, ["created", "modified"])
    return films.select(
        norm_id("id").alias("id"),
        "title",
        "description",
        F.col("rating").cast("double").alias("rating"),
        "type",
        "created",
        "modified",
    )


def normalize_persons(persons: DataFrame) -> DataFrame:
    _require(persons, "person", ["id", "full_name"])
    persons = _timestamps(persons, ["modified"])
    return persons.select(norm_id("id").alias("id"), "full_name", "modified")


def normalize_genres(genres: DataFrame) -> DataFrame:
    """Normalize a genre extract; an omitted ``description`` defaults to ''."""
    _require(genres, "genre", ["id", "name"])
    if "description" not in genres.columns:
        genres = genres.withColumn("description", F.lit(""))
    genres = _timestamps(genres, ["modified"])
    return genres.select(norm_id("id").alias("id"), "name", "description", "modified")


def normalize_credit_links(links: DataFrame) -> DataFrame:
    return links.select(
        norm_id("film_work_id").alias("film_id"), norm_id("person_id").alias("person_id"), "role"
    )


def normalize_genre_links(links: DataFrame) -> DataFrame:
    return links.select(norm_id("film_work_id").alias("film_id"), norm_id("genre_id").alias("genre_id"))


def catalog_from_frames(
    film_work: DataFrame,
    person: DataFrame,
    genre: DataFrame,
    person_film_work: DataFrame,
    genre_film_work: DataFrame,
) -> Catalog:
    """Build a catalogue from raw source DataFrames (batch or streaming snapshots)."""
    return Catalog(
        films=normalize_films(film_work),
        persons=normalize_persons(person),
        genres=normalize_genres(genre),
        credit_links=normalize_credit_links(person_film_work),
        genre_links=normalize_genre_links(genre_film_work),
    )


def read_catalog(spark: SparkSession, base_dir: str, snapshot: str = "") -> Catalog:
    """Read the five catalogue tables under ``base_dir``, of the extract with suffix ``snapshot``."""
    names = ("film_work", "person", "genre", "person_film_work", "genre_film_work")
    return catalog_from_frames(*(read_table(spark, base_dir, name, snapshot) for name in names))
