"""Change-feed jobs: what was edited, what an edit reaches, and what the next pass rebuilds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import changes as C
from marquee.operators.collections import BUILT_IN, FEEDS
from marquee.plans.reference_sql import CATALOG_CTES, FEED_ROWS_CTES
from marquee.sources.catalog import read_catalog, read_table
from marquee.sources.state import EPOCH, read_cursors


def changed_films(spark: SparkSession, base_dir: str, since: dt.datetime = EPOCH) -> DataFrame:
    """Films whose own row was edited at or after ``since``."""
    return C.own_changes(read_catalog(spark, base_dir).films, since)


def changed_genres(spark: SparkSession, base_dir: str, since: dt.datetime = EPOCH) -> DataFrame:
    """Genres whose own row was edited at or after ``since``."""
    return C.own_changes(read_catalog(spark, base_dir).genres, since)


def changed_persons(spark: SparkSession, base_dir: str, since: dt.datetime = EPOCH) -> DataFrame:
    """Persons whose own row was edited at or after ``since``."""
    return C.own_changes(read_catalog(spark, base_dir).persons, since)


def films_by_genre_change(spark: SparkSession, base_dir: str, since: dt.datetime = EPOCH) -> DataFrame:
    """Film ids linked to a genre edited at or after ``since``, with the earliest such edit."""
    return FEEDS["movie_genre_since"].select(read_catalog(spark, base_dir), since)


def films_by_person_change(spark: SparkSession, base_dir: str, since: dt.datetime = EPOCH) -> DataFrame:
    """Film ids credited to a person edited at or after ``since``, with the earliest such edit."""
    return FEEDS["movie_person_work_since"].select(read_catalog(spark, base_dir), since)


def genres_by_film_change(spark: SparkSession, base_dir: str, since: dt.datetime = EPOCH) -> DataFrame:
    """Genre ids linked to a film edited at or after ``since``, with the earliest such edit."""
    return FEEDS["genre_film_work_since"].select(read_catalog(spark, base_dir), since)


def persons_by_film_change(spark: SparkSession, base_dir: str, since: dt.datetime = EPOCH) -> DataFrame:
    """Person ids credited in a film edited at or after ``since``, with the earliest such edit."""
    return FEEDS["person_film_work_since"].select(read_catalog(spark, base_dir), since)


def _affected(spark: SparkSession, base_dir: str, collection: str) -> DataFrame:
    cat = read_catalog(spark, base_dir)
    cursors = read_cursors(spark, read_table(spark, base_dir, "sync_state"))
    return C.merge_feeds(cat, BUILT_IN[collection].feeds, cursors)


def affected_movie_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie ids the next pass rebuilds, merged over the three movie feeds and their cursors."""
    return _affected(spark, base_dir, "movies")


def affected_genre_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre ids the next pass rebuilds, merged over the two genre feeds and their cursors."""
    return _affected(spark, base_dir, "genres")


def affected_person_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person ids the next pass rebuilds, merged over the two person feeds and their cursors."""
    return _affected(spark, base_dir, "persons")


def change_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each genre or person edited since its movie-feed cursor, how many films it reaches.

    ``count_distinct`` per entity over a hot entity is split by Spark into a
    two-level aggregation (distinct pairs first, then counts), so a genre
    reaching a quarter of all films never lands as raw rows on one task.
    """
    cat = read_catalog(spark, base_dir)
    cursors = read_cursors(spark, read_table(spark, base_dir, "sync_state"))
    parts = []
    for entity, table, links, key, feed_name in (
        ("genre", cat.genres, cat.genre_links, "genre_id", "movie_genre_since"),
        ("person", cat.persons, cat.credit_links, "person_id", "movie_person_work_since"),
    ):
        edited = C.own_changes(table, cursors[feed_name]).select("id", F.col("changed_at").alias("modified"))
        linked = links.select(F.col(key).alias("id"), "film_id").join(edited, "id", "left_semi")
        counts = linked.groupBy("id").agg(F.count_distinct("film_id").alias("n_films"))
        parts.append(
            edited.join(counts, "id", "left").select(
                F.lit(entity).alias("entity"), "id", "modified", F.coalesce("n_films", F.lit(0)).alias("n_films")
            )
        )
    return parts[0].unionByName(parts[1])


def rebuild_size_estimate(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids each collection's next pass rebuilds (HyperLogLog++).

    The id union is never de-duplicated exactly: each feed's ids go straight
    into a sketch with ``rsd`` relative standard deviation.
    """
    cat = read_catalog(spark, base_dir)
    cursors = read_cursors(spark, read_table(spark, base_dir, "sync_state"))
    out = None
    for collection, declaration in BUILT_IN.items():
        ids = C.tagged_feeds(cat, declaration.feeds, cursors).select(F.lit(collection).alias("collection"), "id")
        out = ids if out is None else out.unionByName(ids)
    agg = out.groupBy("collection").agg(F.approx_count_distinct("id", rsd).cast("double").alias("estimate"))
    names = spark.createDataFrame([(c,) for c in BUILT_IN], "collection string")
    return names.join(agg, "collection", "left").select(
        "collection", F.coalesce("estimate", F.lit(0.0)).alias("estimate")
    )


def feed_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: rows beyond the saved cursor, oldest and newest change, lag from the cursor."""
    cat = read_catalog(spark, base_dir)
    cursors = read_cursors(spark, read_table(spark, base_dir, "sync_state"))
    rows = C.tagged_feeds(cat, list(FEEDS.values()), cursors)
    stats = rows.groupBy("feed").agg(
        F.count("*").alias("n_rows"), F.min("changed_at").alias("oldest"), F.max("changed_at").alias("newest")
    )
    cur = spark.createDataFrame([(f, cursors[f]) for f in FEEDS], "feed string, since timestamp")
    return cur.join(stats, "feed", "left").select(
        "feed",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "oldest",
        "newest",
        F.floor((F.unix_micros("newest") - F.unix_micros("since")) / F.lit(1_000_000)).cast("bigint").alias(
            "lag_seconds"
        ),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EPOCH_SQL = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

CHANGED_FILMS_SQL = CATALOG_CTES + f"SELECT id, modified AS changed_at FROM f WHERE modified >= {_EPOCH_SQL}"
CHANGED_GENRES_SQL = CATALOG_CTES + f"SELECT id, modified AS changed_at FROM g WHERE modified >= {_EPOCH_SQL}"
CHANGED_PERSONS_SQL = CATALOG_CTES + f"SELECT id, modified AS changed_at FROM p WHERE modified >= {_EPOCH_SQL}"

FILMS_BY_GENRE_CHANGE_SQL = CATALOG_CTES + f"""
SELECT gfw.film_id AS id, min(g.modified) AS changed_at
  FROM g JOIN gfw ON gfw.genre_id = g.id WHERE g.modified >= {_EPOCH_SQL} GROUP BY gfw.film_id"""

FILMS_BY_PERSON_CHANGE_SQL = CATALOG_CTES + f"""
SELECT pfw.film_id AS id, min(p.modified) AS changed_at
  FROM p JOIN pfw ON pfw.person_id = p.id WHERE p.modified >= {_EPOCH_SQL} GROUP BY pfw.film_id"""

GENRES_BY_FILM_CHANGE_SQL = CATALOG_CTES + f"""
SELECT gfw.genre_id AS id, min(f.modified) AS changed_at
  FROM f JOIN gfw ON gfw.film_id = f.id WHERE f.modified >= {_EPOCH_SQL} GROUP BY gfw.genre_id"""

PERSONS_BY_FILM_CHANGE_SQL = CATALOG_CTES + f"""
SELECT pfw.person_id AS id, min(f.modified) AS changed_at
  FROM f JOIN pfw ON pfw.film_id = f.id WHERE f.modified >= {_EPOCH_SQL} GROUP BY pfw.person_id"""


def _affected_sql(feeds: list[str]) -> str:
    names = ", ".join(f"'{f}'" for f in feeds)
    return CATALOG_CTES + FEED_ROWS_CTES + f"""
SELECT id, min(changed_at) AS changed_at, CAST(count(*) AS INTEGER) AS n_feeds
  FROM feed_rows WHERE feed IN ({names}) GROUP BY id"""


AFFECTED_MOVIE_IDS_SQL = _affected_sql([f.name for f in BUILT_IN["movies"].feeds])
AFFECTED_GENRE_IDS_SQL = _affected_sql([f.name for f in BUILT_IN["genres"].feeds])
AFFECTED_PERSON_IDS_SQL = _affected_sql([f.name for f in BUILT_IN["persons"].feeds])

CHANGE_FANOUT_SQL = CATALOG_CTES + FEED_ROWS_CTES + """
SELECT 'genre' AS entity, g.id, g.modified,
       (SELECT count(DISTINCT film_id) FROM gfw WHERE gfw.genre_id = g.id) AS n_films
  FROM g, cur WHERE cur.feed = 'movie_genre_since' AND g.modified >= cur.since
UNION ALL
SELECT 'person', p.id, p.modified,
       (SELECT count(DISTINCT film_id) FROM pfw WHERE pfw.person_id = p.id)
  FROM p, cur WHERE cur.feed = 'movie_person_work_since' AND p.modified >= cur.since"""

REBUILD_SIZE_ESTIMATE_SQL = CATALOG_CTES + FEED_ROWS_CTES + """
SELECT c.collection, CAST(count(DISTINCT r.id) AS DOUBLE) AS estimate
  FROM (VALUES ('movies', 'movie'), ('genres', 'genre'), ('persons', 'person')) c(collection, prefix)
  LEFT JOIN feed_rows r ON starts_with(r.feed, c.prefix || '_')
 GROUP BY c.collection"""

FEED_BACKLOG_SQL = CATALOG_CTES + FEED_ROWS_CTES + """
SELECT cur.feed, coalesce(s.n_rows, 0) AS n_rows, s.oldest, s.newest,
       CAST(floor((epoch_us(s.newest) - epoch_us(cur.since)) / 1000000) AS BIGINT) AS lag_seconds
  FROM cur LEFT JOIN (SELECT feed, count(*) AS n_rows, min(changed_at) AS oldest, max(changed_at) AS newest
                        FROM feed_rows GROUP BY feed) s ON s.feed = cur.feed"""
