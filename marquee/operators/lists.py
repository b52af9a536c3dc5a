"""Film and role lists of genre and person documents, kept current entry by entry.

An entry is in a list as long as one link supports it: a person's film stays until the
last of their credits in it is gone. The number of links behind every entry is kept, so
a pass needs the entries whose number changed, and no others. A genre that a quarter
of all films have is never gathered again because one film left it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.differences import added_up
from marquee.sources.catalog import Catalog

DOC = ["index_name", "doc_id"]
ENTRY = [*DOC, "field", "entry"]
#: Counts a person's credits without a role, which reject the person; no document has this list.
NO_ROLE = "no_role"


def entry_counts(credit_links: DataFrame, genre_links: DataFrame) -> DataFrame:
    """``index_name, doc_id, field, entry, n_links``: how many of the distinct links support every entry."""

    def entries(links: DataFrame, index: str, key: str, field: str, entry: str) -> DataFrame:
        named = F.when(F.col(entry).isNull(), NO_ROLE).otherwise(field)
        return links.select(
            F.lit(index).alias("index_name"), F.col(key).alias("doc_id"), named.alias("field"),
            F.coalesce(entry, F.lit("")).alias("entry"), F.lit(1).cast("bigint").alias("n_links"),
        )

    parts = [
        entries(genre_links, "genres", "genre_id", "film_ids", "film_id"),
        entries(credit_links, "persons", "person_id", "film_ids", "film_id"),
        entries(credit_links, "persons", "person_id", "role", "role"),
    ]
    return added_up(reduce(DataFrame.unionByName, parts), ENTRY)


def named_entities(cat: Catalog) -> DataFrame:
    """``index_name, doc_id`` of the genres and persons that have a name."""
    genres = cat.genres.where("name is not null").select(F.lit("genres").alias("index_name"), F.col("id").alias("doc_id"))
    return genres.unionByName(cat.persons.where("full_name is not null").select(F.lit("persons").alias("index_name"), F.col("id").alias("doc_id")))


def visibility(counts: DataFrame, differences: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``index_name, doc_id, was, is_now``: whether each genre and person had a document before, and has one now.

    ``counts`` are the stored entries, ``differences`` what changed links add to them, ``before`` the stored documents
    and ``after`` the named entities. Persons with a credit without a role have none.
    """
    none = F.col("field") == NO_ROLE
    blank = added_up(
        counts.where(none).select(*DOC, F.col("n_links").alias("had"), F.lit(0).alias("more"))
        .unionByName(differences.where(none).select(*DOC, F.lit(0).alias("had"), F.col("n_links").alias("more"))), DOC
    )
    then, now = (rows.select(*DOC, F.lit(1).alias(name)) for rows, name in ((before, "then"), (after, "now")))
    there = then.join(now, DOC, "full_outer").join(blank, DOC, "left").fillna(0)
    return there.select(*DOC, F.expr("then > 0 and had = 0").alias("was"), F.expr("now > 0 and had + more = 0").alias("is_now"))


def list_changes(counts: DataFrame, differences: DataFrame, visible: DataFrame) -> DataFrame:
    """``index_name, doc_id, field, added, removed`` for every list that gains or loses entries, both sorted.

    A document that isn't there has empty lists. Only documents that come or go are read with their whole lists;
    of all others, only the entries of changed links.
    """
    turned = visible.where("was != is_now").select(*DOC)
    touched = counts.join(differences.select(*ENTRY), ENTRY, "left_semi").unionByName(counts.join(turned, DOC, "left_semi")).distinct()
    held = added_up(
        touched.select(*ENTRY, F.col("n_links").alias("n"), F.lit(0).alias("more"))
        .unionByName(differences.select(*ENTRY, F.lit(0).alias("n"), F.col("n_links").alias("more"))), ENTRY
    )
    known = held.where(F.col("field") != NO_ROLE).join(visible, DOC)
    sides = known.select(*DOC, "field", "entry", F.expr("was and n > 0").alias("old"), F.expr("is_now and n + more > 0").alias("new"))
    return sides.where("old != new").groupBy(*DOC, "field").agg(
        F.sort_array(F.collect_list(F.when(F.col("new"), F.col("entry")))).alias("added"),
        F.sort_array(F.collect_list(F.when(F.col("old"), F.col("entry")))).alias("removed"),
    )


def with_changed_lists(docs: DataFrame, changes: DataFrame, fields: list[str]) -> DataFrame:
    """``docs`` (``id``, the lists ``fields``) with the ``changes`` of their own index applied; a missing list is empty."""
    edits = changes.groupBy(F.col("doc_id").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("field", F.struct("added", "removed")))).alias("_edits")
    )
    none = F.array().cast("array<string>")

    def edited(field: str) -> Column:
        edit = F.col("_edits")[field]
        left = F.array_except(F.coalesce(field, none), F.coalesce(edit["removed"], none))
        return F.sort_array(F.array_union(left, F.coalesce(edit["added"], none)))

    return docs.join(edits, "id", "left").withColumns({f: edited(f) for f in fields}).select(*docs.columns)
