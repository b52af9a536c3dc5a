"""Document-building jobs: nested lists per film, and the three search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import documents as D
from marquee.plans.reference_sql import CATALOG_CTES, FILM_LISTS_CTES
from marquee.sources.catalog import read_catalog


def film_credit_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each film with its distinct credits as (id, name, role) objects, every role kept."""
    cat = read_catalog(spark, base_dir)
    return D.films_with_lists(cat).select("id", "persons")


def film_genre_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each film with its distinct existing genres as (id, name) objects."""
    cat = read_catalog(spark, base_dir)
    return D.films_with_lists(cat).select("id", "genres")


def film_genre_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each film with the distinct names of its genres."""
    cat = read_catalog(spark, base_dir)
    return D.films_with_lists(cat).select("id", "genre")


def role_name_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid films with director, actor and writer name lists."""
    cat = read_catalog(spark, base_dir)
    return D.movie_documents(cat).select("id", "director", "actors_names", "writers_names")


def role_object_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid films with actor and writer (id, name) objects."""
    cat = read_catalog(spark, base_dir)
    return D.movie_documents(cat).select("id", "actors", "writers")


def movie_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven-field movie document of every valid film."""
    return D.movie_documents(read_catalog(spark, base_dir))


def genre_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre documents with the ids of all linked films."""
    return D.genre_documents(read_catalog(spark, base_dir))


def person_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person documents with their role set and film set."""
    return D.person_documents(read_catalog(spark, base_dir))


def genre_film_lookup(spark: SparkSession, base_dir: str, name: str = "Drama") -> DataFrame:
    """Valid movie documents whose genre list holds exactly ``name`` (keyword match)."""
    docs = D.movie_documents(read_catalog(spark, base_dir))
    return docs.where(F.array_contains("genre", F.lit(name))).select("id", "title")


def person_credit_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person documents that keep each film together with the role held in it."""
    return D.person_credit_documents(read_catalog(spark, base_dir))


def person_filmography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct credit between an existing person and an existing film, with names."""
    cat = read_catalog(spark, base_dir)
    c = D.credits(cat)
    films = cat.films.select(F.col("id").alias("film_id"), "title")
    return c.join(films, "film_id", "inner").select(
        "person_id", "film_id", "role", F.col("name").alias("person_name"), "title"
    )


def documents_in_modified_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie documents numbered by film modification time (nulls last), ties by id.

    The numbering is a total order, so it is computed on a range-partitioned
    copy rather than one global window (see ``operators.ranking``).
    """
    from marquee.operators.ranking import global_rank

    docs = D.movie_documents(read_catalog(spark, base_dir), keep=["modified"]).select("id", "modified")
    return global_rank(
        docs,
        order=[F.col("modified").asc_nulls_last(), F.col("id").asc()],
        rank_col="position",
    ).select("id", "modified", "position")


def titles_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie documents numbered by their unanalyzed title (code point order), ties by id."""
    from marquee.operators.ranking import global_rank

    docs = D.movie_documents(read_catalog(spark, base_dir)).select("id", "title")
    return global_rank(docs, order=[F.col("title").asc(), F.col("id").asc()], rank_col="position")


def namesake_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films where distinct persons sharing one exact name hold the same role."""
    cat = read_catalog(spark, base_dir)
    films = cat.films.select(F.col("id").alias("film_id"))
    c = D.credits(cat).join(films, "film_id", "left_semi").where(F.col("name").isNotNull())
    return (
        c.groupBy("film_id", "role", F.col("name").alias("full_name"))
        .agg(F.count("*").alias("n_persons"), F.sort_array(F.collect_list("person_id")).alias("person_ids"))
        .where(F.col("n_persons") >= 2)
    )


def film_field_defaults_from(spark: SparkSession, base_dir: str, films: DataFrame) -> DataFrame:
    """Movie documents built from a film extract that may omit columns.

    Omitted fields take their defaults (``rating`` becomes 0.0); present nulls stay null.
    """
    cat = read_catalog(spark, base_dir).with_films(films)
    return D.movie_documents(cat).select("id", "imdb_rating", "title", "description")



# ---------------------------------------------------------------- reference SQL (DuckDB)

_FILM_LISTS = CATALOG_CTES + FILM_LISTS_CTES

FILM_CREDIT_SETS_SQL = _FILM_LISTS + "SELECT id, persons FROM fl"
FILM_GENRE_SETS_SQL = _FILM_LISTS + "SELECT id, genres FROM fl"
FILM_GENRE_NAMES_SQL = _FILM_LISTS + "SELECT id, genre FROM fl"
ROLE_NAME_LISTS_SQL = _FILM_LISTS + "SELECT id, director, actors_names, writers_names FROM docs"
ROLE_OBJECT_LISTS_SQL = _FILM_LISTS + "SELECT id, actors, writers FROM docs"
MOVIE_DOCUMENTS_SQL = _FILM_LISTS + """
SELECT id, imdb_rating, genre, genres, title, description, director, actors_names, writers_names, actors, writers
  FROM docs"""
GENRE_FILM_LOOKUP_SQL = _FILM_LISTS + "SELECT id, title FROM docs WHERE list_contains(genre, 'Drama')"
DOCUMENTS_IN_MODIFIED_ORDER_SQL = _FILM_LISTS + """
SELECT id, modified, row_number() OVER (ORDER BY modified NULLS LAST, id) AS position FROM docs"""
TITLES_SORTED_SQL = _FILM_LISTS + "SELECT id, title, row_number() OVER (ORDER BY title, id) AS position FROM docs"

GENRE_DOCUMENTS_SQL = CATALOG_CTES + """
SELECT g.id, g.name, g.description, coalesce(l.film_ids, []) AS film_ids
  FROM g LEFT JOIN (SELECT genre_id, list(film_id ORDER BY film_id) AS film_ids
                      FROM (SELECT DISTINCT genre_id, film_id FROM gfw) GROUP BY genre_id) l ON l.genre_id = g.id
 WHERE g.name IS NOT NULL"""

PERSON_DOCUMENTS_SQL = CATALOG_CTES + """
SELECT p.id, p.full_name AS name, coalesce(r.role, []) AS role, coalesce(fi.film_ids, []) AS film_ids
  FROM p
  LEFT JOIN (SELECT person_id, list(role ORDER BY role) AS role
               FROM (SELECT DISTINCT person_id, role FROM pfw WHERE role IS NOT NULL) GROUP BY person_id) r
         ON r.person_id = p.id
  LEFT JOIN (SELECT person_id, list(film_id ORDER BY film_id) AS film_ids
               FROM (SELECT DISTINCT person_id, film_id FROM pfw) GROUP BY person_id) fi ON fi.person_id = p.id
 WHERE p.full_name IS NOT NULL
   AND p.id NOT IN (SELECT person_id FROM pfw WHERE role IS NULL)"""

PERSON_FILMOGRAPHY_SQL = CATALOG_CTES + """
SELECT DISTINCT c.person_id, c.film_id, c.role, p.full_name AS person_name, f.title
  FROM pfw c JOIN p ON p.id = c.person_id JOIN f ON f.id = c.film_id"""

NAMESAKE_CREDITS_SQL = CATALOG_CTES + """
SELECT c.film_id, c.role, p.full_name, count(*) AS n_persons, list(c.person_id ORDER BY c.person_id) AS person_ids
  FROM (SELECT DISTINCT film_id, person_id, role FROM pfw) c
  JOIN p ON p.id = c.person_id JOIN f ON f.id = c.film_id
 WHERE p.full_name IS NOT NULL
 GROUP BY c.film_id, c.role, p.full_name HAVING count(*) >= 2"""
