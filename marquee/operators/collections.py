"""What a document collection is: one declaration from which everything else follows.

A ``Collection`` names its root table, the link tables that tie other entities to it,
the documents and their schema. Its change feeds, the part of the catalogue that a
rebuild needs, its index table and its saved cursors are all derived from that, so a
new collection needs a declaration and no other code. The three built-in collections
are declared here in the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators import documents as D
from marquee.operators.changes import Feed
from marquee.schemas import DOCUMENT_SCHEMAS
from marquee.sources.catalog import Catalog


@dataclass(frozen=True)
class Link:
    """A link table, seen from the collection's root.

    ``table`` and ``entity`` are tables of the catalogue, ``root_key`` and ``entity_key`` the
    two ends of a link, and ``feed`` the name under which the cursor of the entity's edits is saved.
    """

    table: str
    root_key: str
    entity: str
    entity_key: str
    feed: str


@dataclass(frozen=True)
class Collection:
    """A document collection.

    ``documents`` gives, for every row of the root table in the catalogue it is handed, the
    columns of ``schema``, ``valid``, and ``reasons`` (why an invalid entity is rejected).
    ``feed`` is the name under which the cursor of the root's own edits is saved.
    """

    name: str
    root: str
    feed: str
    links: tuple[Link, ...]
    documents: Callable[[Catalog], DataFrame]
    schema: StructType

    @property
    def feeds(self) -> list[Feed]:
        """Edits of the root's rows, and edits of the entities linked to them."""
        return [Feed(self.feed, self.root), *(Feed(x.feed, x.entity, x.table, x.entity_key, x.root_key) for x in self.links)]

    def restrict(self, cat: Catalog, ids: DataFrame | None) -> Catalog:
        """The part of the catalogue that the documents of ``ids`` need: semi-joins come before any aggregation."""
        if ids is None:
            return cat

        def of(table: str, key: str) -> DataFrame:
            return getattr(cat, table).join(ids.select(F.col("id").alias(key)), key, "left_semi")

        return replace(cat, **{self.root: of(self.root, "id")}, **{x.table: of(x.table, x.root_key) for x in self.links})

    def touched(self, cat: Catalog, fresh: Catalog) -> DataFrame:
        """Distinct ``id`` of the documents that the new or changed rows in ``fresh`` can alter; ``cat`` holds all links."""
        ids = [getattr(fresh, self.root).select("id")]
        for x in self.links:
            edited = getattr(fresh, x.entity).select(F.col("id").alias(x.entity_key))
            ids.append(getattr(fresh, x.table).select(F.col(x.root_key).alias("id")))
            ids.append(getattr(cat, x.table).join(edited, x.entity_key, "left_semi").select(F.col(x.root_key).alias("id")))
        return reduce(DataFrame.unionByName, ids).distinct()


def linked_ids(cat: Catalog, link: Link, name: str) -> DataFrame:
    """``id`` of the root and ``name``: the sorted, distinct ids of the existing entities that ``link`` ties to it."""
    there = getattr(cat, link.entity).select(F.col("id").alias(link.entity_key))
    links = getattr(cat, link.table).join(there, link.entity_key, "left_semi")
    return links.groupBy(F.col(link.root_key).alias("id")).agg(F.sort_array(F.collect_set(link.entity_key)).alias(name))


def _movies(cat: Catalog) -> DataFrame:
    reasons = F.when(~F.col("valid"), F.array(F.lit("bad_role"))).alias("reasons")
    return D.films_with_lists(cat).select(*D.movie_document_columns(), "valid", reasons)


def _genres(cat: Catalog) -> DataFrame:
    return D.genres_with_lists(cat).withColumn("reasons", F.when(~F.col("valid"), F.array(F.lit("null_name"))))


def _persons(cat: Catalog) -> DataFrame:
    return D.persons_with_lists(cat).withColumnRenamed("full_name", "name")


MOVIES = Collection(
    name="movies",
    root="films",
    feed="movie_film_work_since",
    links=(
        Link("genre_links", "film_id", "genres", "genre_id", feed="movie_genre_since"),
        Link("credit_links", "film_id", "persons", "person_id", feed="movie_person_work_since"),
    ),
    documents=_movies,
    schema=DOCUMENT_SCHEMAS["movies"],
)
GENRES = Collection(
    name="genres",
    root="genres",
    feed="genre_genre_since",
    links=(Link("genre_links", "genre_id", "films", "film_id", feed="genre_film_work_since"),),
    documents=_genres,
    schema=DOCUMENT_SCHEMAS["genres"],
)
PERSONS = Collection(
    name="persons",
    root="persons",
    feed="person_person_since",
    links=(Link("credit_links", "person_id", "films", "film_id", feed="person_film_work_since"),),
    documents=_persons,
    schema=DOCUMENT_SCHEMAS["persons"],
)
BUILT_IN = {c.name: c for c in (MOVIES, GENRES, PERSONS)}

FEEDS = {feed.name: feed for c in BUILT_IN.values() for feed in c.feeds}


def declared(collection: str | Collection) -> Collection:
    """The declaration itself, or the built-in one of that name."""
    return collection if isinstance(collection, Collection) else BUILT_IN[collection]
