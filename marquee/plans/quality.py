"""Data-quality jobs: normalized links, duplicates, orphans, rejections and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ids import is_canonical_uuid
from marquee.operators import documents as D
from marquee.operators.links import all_links, link_counts
from marquee.plans.reference_sql import CATALOG_CTES
from marquee.sources.catalog import Catalog, read_catalog


def normalized_link_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct canonical link rows of both link tables with raw multiplicity and an id check."""
    cat = read_catalog(spark, base_dir)
    return link_counts(cat).withColumn(
        "ids_valid",
        F.coalesce(is_canonical_uuid("film_work_id") & is_canonical_uuid("other_id"), F.lit(False)),
    )


def duplicate_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized link rows that occur in two or more raw rows."""
    return link_counts(read_catalog(spark, base_dir)).where(F.col("n_rows") >= 2)


def orphan_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct link rows whose film, or other end, does not exist."""
    cat = read_catalog(spark, base_dir)
    links = all_links(cat).distinct()
    films = cat.films.select(F.col("id").alias("film_work_id"), F.lit(True).alias("film_ok"))
    others = cat.persons.select(F.lit("credit").alias("link_type"), F.col("id").alias("other_id")).unionByName(
        cat.genres.select(F.lit("genre").alias("link_type"), F.col("id").alias("other_id"))
    ).withColumn("other_ok", F.lit(True))
    checked = links.join(films, "film_work_id", "left").join(others, ["link_type", "other_id"], "left")
    film_missing = F.col("film_ok").isNull()
    other_missing = F.col("other_ok").isNull()
    return checked.where(film_missing | other_missing).select(
        "link_type",
        "film_work_id",
        "other_id",
        "role",
        F.when(film_missing & other_missing, "both").when(film_missing, "film").otherwise("other").alias("missing"),
    )


def rejected_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films with a credit (to an existing person) whose role is not one of the known three."""
    cat = read_catalog(spark, base_dir)
    return D.films_with_lists(cat).where(~F.col("valid")).select("id", "bad_roles")


def unknown_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each role value outside the known three (null included), with raw rows and distinct films."""
    cat = read_catalog(spark, base_dir)
    return (
        cat.credit_links.where(~D.is_known_role(F.col("role")))
        .groupBy("role")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("film_id").alias("n_films"))
    )


def rejected_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons failing validation: a null name, or a link row with a null role."""
    cat = read_catalog(spark, base_dir)
    return D.persons_with_lists(cat).where(~F.col("valid")).select("id", "reasons")


def quarantine(cat: Catalog) -> DataFrame:
    """Every entity a full build rejects: ``collection, id, reasons`` (sorted codes).

    Films with an unknown credit role get ``bad_role``; persons ``null_name`` /
    ``null_role``; genres ``null_name``; any entity whose id is not canonical
    UUID text also gets ``bad_id``.
    """

    def codes(*conds) -> F.Column:
        return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code in conds])))

    bad_id = ~F.coalesce(is_canonical_uuid("id"), F.lit(False))
    films = D.films_with_lists(cat).select(
        F.lit("movies").alias("collection"), "id", codes((~F.col("valid"), "bad_role"), (bad_id, "bad_id")).alias("reasons")
    )
    persons = D.persons_with_lists(cat).select(
        F.lit("persons").alias("collection"),
        "id",
        codes(
            (F.col("full_name").isNull(), "null_name"),
            (F.col("has_null_role"), "null_role"),
            (bad_id, "bad_id"),
        ).alias("reasons"),
    )
    genres = cat.genres.select(
        F.lit("genres").alias("collection"),
        "id",
        codes((F.col("name").isNull(), "null_name"), (bad_id, "bad_id")).alias("reasons"),
    )
    return films.unionByName(persons).unionByName(genres).where(F.size("reasons") > 0)


def quarantined_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One quarantine table over films, genres and persons with reason codes."""
    return quarantine(read_catalog(spark, base_dir))


def unlinked_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films without credits or genres, and persons and genres named by no link row.

    The id lists on the right of each anti-join are de-duplicated first: a hot
    person or genre then shrinks to one row per map task before the shuffle,
    since adaptive execution cannot split the right side of an anti-join.
    """
    cat = read_catalog(spark, base_dir)
    credited = D.credits(cat).select(F.col("film_id").alias("id")).distinct()
    genred = D.genre_memberships(cat).select(F.col("film_id").alias("id")).distinct()
    linked_persons = cat.credit_links.select(F.col("person_id").alias("id")).distinct()
    linked_genres = cat.genre_links.select(F.col("genre_id").alias("id")).distinct()

    def rows(entities: DataFrame, linked: DataFrame, entity: str, missing: str) -> DataFrame:
        return entities.select("id").join(linked, "id", "left_anti").select(
            F.lit(entity).alias("entity"), "id", F.lit(missing).alias("missing")
        )

    return (
        rows(cat.films, credited, "film", "credits")
        .unionByName(rows(cat.films, genred, "film", "genres"))
        .unionByName(rows(cat.persons, linked_persons, "person", "films"))
        .unionByName(rows(cat.genres, linked_genres, "genre", "films"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UUID_RE = "'^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$'"
_KNOWN = "('actor', 'writer', 'director')"
_LINKS = CATALOG_CTES + """,
links AS (SELECT 'credit' AS link_type, film_id AS film_work_id, person_id AS other_id, role FROM pfw
          UNION ALL
          SELECT 'genre', film_id, genre_id, CAST(NULL AS VARCHAR) FROM gfw)
"""

NORMALIZED_LINK_IDS_SQL = _LINKS + f"""
SELECT link_type, film_work_id, other_id, role, count(*) AS n_rows,
       coalesce(regexp_matches(film_work_id, {_UUID_RE}) AND regexp_matches(other_id, {_UUID_RE}), false) AS ids_valid
  FROM links GROUP BY link_type, film_work_id, other_id, role"""

DUPLICATE_LINKS_SQL = _LINKS + """
SELECT link_type, film_work_id, other_id, role, count(*) AS n_rows
  FROM links GROUP BY link_type, film_work_id, other_id, role HAVING count(*) >= 2"""

ORPHAN_LINKS_SQL = _LINKS + """
SELECT link_type, film_work_id, other_id, role,
       CASE WHEN NOT fe AND NOT oe THEN 'both' WHEN NOT fe THEN 'film' ELSE 'other' END AS missing
  FROM (SELECT DISTINCT link_type, film_work_id, other_id, role,
               film_work_id IN (SELECT id FROM f) AS fe,
               CASE WHEN link_type = 'credit' THEN other_id IN (SELECT id FROM p)
                    ELSE other_id IN (SELECT id FROM g) END AS oe
          FROM links)
 WHERE NOT fe OR NOT oe"""

REJECTED_FILMS_SQL = CATALOG_CTES + f"""
SELECT film_id AS id, list(role ORDER BY role NULLS FIRST) AS bad_roles
  FROM (SELECT DISTINCT film_id, role FROM pfw
         WHERE person_id IN (SELECT id FROM p) AND (role IS NULL OR role NOT IN {_KNOWN}))
 WHERE film_id IN (SELECT id FROM f)
 GROUP BY film_id"""

UNKNOWN_ROLES_SQL = CATALOG_CTES + f"""
SELECT role, count(*) AS n_rows, count(DISTINCT film_id) AS n_films
  FROM pfw WHERE role IS NULL OR role NOT IN {_KNOWN} GROUP BY role"""

REJECTED_PERSONS_SQL = CATALOG_CTES + """,
null_role AS (SELECT DISTINCT person_id AS id FROM pfw WHERE role IS NULL)
SELECT p.id, list_filter([CASE WHEN p.full_name IS NULL THEN 'null_name' END,
                          CASE WHEN n.id IS NOT NULL THEN 'null_role' END], lambda x: x IS NOT NULL) AS reasons
  FROM p LEFT JOIN null_role n ON n.id = p.id
 WHERE p.full_name IS NULL OR n.id IS NOT NULL"""

QUARANTINED_ROWS_SQL = CATALOG_CTES + f""",
film_bad AS (SELECT DISTINCT film_id AS id FROM pfw
              WHERE person_id IN (SELECT id FROM p) AND (role IS NULL OR role NOT IN {_KNOWN})),
null_role AS (SELECT DISTINCT person_id AS id FROM pfw WHERE role IS NULL),
rows_ AS (
  SELECT 'movies' AS collection, f.id,
         list_filter([CASE WHEN NOT coalesce(regexp_matches(f.id, {_UUID_RE}), false) THEN 'bad_id' END,
                      CASE WHEN fb.id IS NOT NULL THEN 'bad_role' END], lambda x: x IS NOT NULL) AS reasons
    FROM f LEFT JOIN film_bad fb ON fb.id = f.id
  UNION ALL
  SELECT 'persons', p.id,
         list_filter([CASE WHEN NOT coalesce(regexp_matches(p.id, {_UUID_RE}), false) THEN 'bad_id' END,
                      CASE WHEN p.full_name IS NULL THEN 'null_name' END,
                      CASE WHEN n.id IS NOT NULL THEN 'null_role' END], lambda x: x IS NOT NULL)
    FROM p LEFT JOIN null_role n ON n.id = p.id
  UNION ALL
  SELECT 'genres', g.id,
         list_filter([CASE WHEN NOT coalesce(regexp_matches(g.id, {_UUID_RE}), false) THEN 'bad_id' END,
                      CASE WHEN g.name IS NULL THEN 'null_name' END], lambda x: x IS NOT NULL)
    FROM g
)
SELECT collection, id, reasons FROM rows_ WHERE len(reasons) > 0"""

UNLINKED_ENTITIES_SQL = CATALOG_CTES + """
SELECT 'film' AS entity, id, 'credits' AS missing FROM f
 WHERE id NOT IN (SELECT film_id FROM pfw WHERE person_id IN (SELECT id FROM p))
UNION ALL
SELECT 'film', id, 'genres' FROM f WHERE id NOT IN (SELECT film_id FROM gfw WHERE genre_id IN (SELECT id FROM g))
UNION ALL
SELECT 'person', id, 'films' FROM p WHERE id NOT IN (SELECT person_id FROM pfw)
UNION ALL
SELECT 'genre', id, 'films' FROM g WHERE id NOT IN (SELECT genre_id FROM gfw)"""
