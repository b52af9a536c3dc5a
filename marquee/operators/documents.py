"""Nesting of link tables into lists, and the three search-document builders.

Each branch of a film's document (credits, genres) is aggregated on its own and
then joined to the film by id. Joining films to both link tables first and
de-duplicating afterwards would multiply credits by genres per film; grouping
each branch separately keeps every intermediate linear in its input.

Lists are sorted with ``sort_array``: ascending by code point (Spark compares
UTF-8 bytes), struct fields compared in declaration order, nulls first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.ids import packed_id, unpacked_id
from marquee.operators.skew import join_splitting_hot_keys
from marquee.schemas import KNOWN_ROLES
from marquee.sources.catalog import Catalog

EMPTY_ID_NAME = "array<struct<id:string,name:string>>"
EMPTY_ID_NAME_ROLE = "array<struct<id:string,name:string,role:string>>"


def _empty(type_ddl: str) -> Column:
    return F.array().cast(type_ddl)


def is_known_role(role: Column) -> Column:
    """True only for exactly 'actor', 'writer' or 'director' (null is not a role)."""
    return F.coalesce(role.isin(KNOWN_ROLES), F.lit(False))


def credits(cat: Catalog) -> DataFrame:
    """Distinct credits to existing persons: ``film_id, person_id, role, name``.

    De-duplicating on the three link columns first spreads a hot person's rows
    over many tasks; the join to persons then shuffles by person id, where
    adaptive execution splits a hot person's partition (or broadcasts persons
    when their measured size is small).
    """
    links = cat.credit_links.select("film_id", "person_id", "role").distinct()
    persons = cat.persons.select(F.col("id").alias("person_id"), F.col("full_name").alias("name"))
    return links.join(persons, "person_id", "inner")


def genre_memberships(cat: Catalog) -> DataFrame:
    """Distinct links of films to existing genres: ``film_id, genre_id, name``."""
    links = cat.genre_links.select("film_id", "genre_id").distinct()
    genres = cat.genres.select(F.col("id").alias("genre_id"), "name")
    return links.join(genres, "genre_id", "inner")


def _with_film_text(sets: DataFrame) -> DataFrame:
    return sets.withColumn("film_id", unpacked_id(F.col("film_id")))


def credit_sets(cat: Catalog) -> DataFrame:
    """``_credit_sets`` with film ids as text."""
    return _with_film_text(_credit_sets(cat))


def _credit_sets(cat: Catalog) -> DataFrame:
    """Per film with credits: ``film_id, persons`` (sorted id, name, role structs) and
    ``bad_roles`` (distinct roles outside the three known ones, null first).

    Raw link rows join persons directly (a hot person's rows split off, see
    ``operators.skew``) and ``collect_set`` removes repeats, map-side first,
    so no separate de-duplication shuffle is needed. Film ids stay packed, for the join to films.
    """
    persons = cat.persons.select(F.col("id").alias("person_id"), F.col("full_name").alias("name"))
    links = cat.credit_links.select(packed_id("film_id").alias("film_id"), "person_id", "role")
    c = join_splitting_hot_keys(links, persons, "person_id", cat.hot_keys("credit_links", "person_id"))
    return c.groupBy("film_id").agg(
        F.collect_set(F.struct(packed_id("person_id").alias("id"), "name", "role")).alias("persons"),
        F.sort_array(
            F.collect_set(F.when(~is_known_role(F.col("role")), F.struct(F.col("role").alias("role"))))
        ).alias("bad_roles"),
    ).select(
        "film_id",
        F.sort_array(F.transform("persons", lambda p: F.struct(unpacked_id(p["id"]).alias("id"), p["name"].alias("name"), p["role"].alias("role")))).alias("persons"),
        F.transform("bad_roles", lambda r: r["role"]).alias("bad_roles"),
    )


def genre_sets(cat: Catalog) -> DataFrame:
    """``_genre_sets`` with film ids as text."""
    return _with_film_text(_genre_sets(cat))


def _genre_sets(cat: Catalog) -> DataFrame:
    """Per film, by packed id, with genres: ``film_id, genres`` (sorted id/name structs) and ``genre``
    (distinct names, sorted)."""
    genres = cat.genres.select(F.col("id").alias("genre_id"), "name")
    links = cat.genre_links.select(packed_id("film_id").alias("film_id"), "genre_id")
    g = join_splitting_hot_keys(links, genres, "genre_id", cat.hot_keys("genre_links", "genre_id"))
    return g.groupBy("film_id").agg(
        F.sort_array(F.collect_set(F.struct(F.col("genre_id").alias("id"), "name"))).alias("genres"),
        F.sort_array(F.collect_set("name")).alias("genre"),
    )


def films_with_lists(cat: Catalog, films: DataFrame | None = None) -> DataFrame:
    """Films left-joined to their credit and genre lists; empty lists, never null.

    Columns: the film columns plus ``persons``, ``bad_roles``, ``genres``, ``genre``
    and ``valid`` (no credit with a role outside the three known ones).
    """
    films = cat.films if films is None else films
    keyed = films.withColumn("film_id", packed_id("id"))
    out = keyed.join(_credit_sets(cat), "film_id", "left").join(_genre_sets(cat), "film_id", "left")
    return out.select(
        *films.columns,
        F.coalesce("persons", _empty(EMPTY_ID_NAME_ROLE)).alias("persons"),
        F.coalesce("bad_roles", F.array().cast("array<string>")).alias("bad_roles"),
        F.coalesce("genres", _empty(EMPTY_ID_NAME)).alias("genres"),
        F.coalesce("genre", F.array().cast("array<string>")).alias("genre"),
    ).withColumn("valid", F.size("bad_roles") == 0)


def _names(persons: Column, role: str) -> Column:
    return F.transform(F.filter(persons, lambda p: p["role"] == F.lit(role)), lambda p: p["name"])


def _objects(persons: Column, role: str) -> Column:
    return F.transform(
        F.filter(persons, lambda p: p["role"] == F.lit(role)),
        lambda p: F.struct(p["id"].alias("id"), p["name"].alias("name")),
    )


def role_lists(persons: Column) -> list[Column]:
    """Name lists per role and id/name objects for actors and writers, in credit order."""
    return [
        _names(persons, "director").alias("director"),
        _names(persons, "actor").alias("actors_names"),
        _names(persons, "writer").alias("writers_names"),
        _objects(persons, "actor").alias("actors"),
        _objects(persons, "writer").alias("writers"),
    ]


def movie_document_columns(persons: Column | None = None) -> list[Column]:
    """The eleven movie-document fields over a ``films_with_lists`` row."""
    p = F.col("persons") if persons is None else persons
    names = role_lists(p)
    return [
        F.col("id"),
        F.col("rating").alias("imdb_rating"),
        F.col("genre"),
        F.col("genres"),
        F.col("title"),
        F.col("description"),
        *names,
    ]


def movie_documents(cat: Catalog, films: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """Movie documents of every valid film (no credit role outside the known three).

    ``keep`` names extra film columns to carry along (for example ``modified``).
    """
    fl = films_with_lists(cat, films).where(F.col("valid"))
    extra = [F.col(k) for k in (keep or [])]
    return fl.select(*movie_document_columns(), *extra)


def _id_set(name: str) -> Column:
    """The distinct ids of a group, sorted; they are gathered packed."""
    return F.sort_array(F.transform(F.collect_set(packed_id(name)), unpacked_id))


def genre_film_sets(cat: Catalog) -> DataFrame:
    """Per linked genre id: ``genre_id, film_ids`` (distinct film ids, sorted).

    ``collect_set`` de-duplicates map-side, so repeated links and a hot genre
    shrink before the shuffle; the final list of one genre is still one row.
    """
    return cat.genre_links.groupBy("genre_id").agg(_id_set("film_id").alias("film_ids"))


def genres_with_lists(cat: Catalog, genres: DataFrame | None = None) -> DataFrame:
    """Genres with ``film_ids`` and ``valid`` (name present)."""
    genres = cat.genres if genres is None else genres
    sets = genre_film_sets(cat).withColumnRenamed("genre_id", "id")
    return (
        genres.join(sets, "id", "left")
        .select(*genres.columns, F.coalesce("film_ids", F.array().cast("array<string>")).alias("film_ids"))
        .withColumn("valid", F.col("name").isNotNull())
    )


def genre_documents(cat: Catalog, genres: DataFrame | None = None) -> DataFrame:
    """Genre documents: ``id, name, description, film_ids`` for genres with a name."""
    return genres_with_lists(cat, genres).where("valid").select("id", "name", "description", "film_ids")


def person_link_sets(cat: Catalog) -> DataFrame:
    """Per linked person id: ``person_id, role`` (distinct non-null roles, sorted),
    ``film_ids`` (distinct, sorted) and ``has_null_role``."""
    return cat.credit_links.groupBy("person_id").agg(
        F.sort_array(F.collect_set("role")).alias("role"),
        _id_set("film_id").alias("film_ids"),
        F.max(F.col("role").isNull()).alias("has_null_role"),
    )


def persons_with_lists(cat: Catalog, persons: DataFrame | None = None) -> DataFrame:
    """Persons with ``role``, ``film_ids``, ``reasons`` (sorted rejection codes) and ``valid``."""
    persons = cat.persons if persons is None else persons
    sets = person_link_sets(cat).withColumnRenamed("person_id", "id")
    out = persons.join(sets, "id", "left").select(
        *persons.columns,
        F.coalesce("role", F.array().cast("array<string>")).alias("role"),
        F.coalesce("film_ids", F.array().cast("array<string>")).alias("film_ids"),
        F.coalesce("has_null_role", F.lit(False)).alias("has_null_role"),
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("full_name").isNull(), F.lit("null_name")),
            F.when(F.col("has_null_role"), F.lit("null_role")),
        )
    )
    return out.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def person_documents(cat: Catalog, persons: DataFrame | None = None) -> DataFrame:
    """Person documents: ``id, name, role, film_ids`` for persons passing validation."""
    return (
        persons_with_lists(cat, persons)
        .where("valid")
        .select("id", F.col("full_name").alias("name"), "role", "film_ids")
    )


def person_credit_documents(cat: Catalog) -> DataFrame:
    """Person documents with ``credits``: each film together with the role held in it, sorted and distinct."""
    pairs = cat.credit_links.groupBy("person_id").agg(F.sort_array(F.collect_set(F.struct("film_id", "role"))).alias("credits"))
    none = F.array().cast("array<struct<film_id:string,role:string>>")
    valid = persons_with_lists(cat).where("valid").select("id", F.col("full_name").alias("name"))
    return valid.join(pairs.withColumnRenamed("person_id", "id"), "id", "left").select("id", "name", F.coalesce("credits", none).alias("credits"))
