"""Change detection and propagation across the link tables.

Two generic operators cover all seven feeds:

* ``own_changes``: rows of an entity table edited at or after a cursor;
* ``linked_changes``: ids on the other side of a link table from edited rows,
  with the earliest qualifying edit.

Selection is inclusive (``modified >= since``) so rows sharing the cursor's
instant are never skipped; a null ``modified`` never qualifies. The cursor is a
literal, so the filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import join_splitting_hot_keys
from marquee.sources.catalog import Catalog
from marquee.sources.state import EPOCH


@dataclass(frozen=True)
class Feed:
    """A change feed: edits of ``entity``, passed on over the link table ``links`` from ``entity_key`` to ``target_key``.

    Without ``links`` the edited rows themselves are selected. ``name`` is the state key of the feed's cursor.
    """

    name: str
    entity: str
    links: str | None = None
    entity_key: str | None = None
    target_key: str | None = None

    def select(self, cat: Catalog, since: dt.datetime = EPOCH, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """``id, changed_at`` of what edits at or after ``since`` reach.

        ``keep`` may persist and count the edited entities, which are few after a first load.
        """
        entities = getattr(cat, self.entity)
        if self.links is None:
            return own_changes(entities, since)
        hot = cat.hot_keys(self.links, self.entity_key)
        return linked_changes(entities, getattr(cat, self.links), self.entity_key, self.target_key, since, hot_entities=hot, keep=keep if since > EPOCH else None)


def own_changes(entities: DataFrame, since: dt.datetime = EPOCH) -> DataFrame:
    """``id, changed_at`` of entities with ``modified >= since``."""
    return entities.where(F.col("modified") >= F.lit(since)).select(
        "id", F.col("modified").alias("changed_at")
    )


def linked_changes(
    entities: DataFrame,
    links: DataFrame,
    entity_key: str,
    target_key: str,
    since: dt.datetime = EPOCH,
    hot_entities: list | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``id, changed_at`` of link targets reached from entities edited since the cursor.

    ``changed_at`` is the minimum edit time among the edited entities linked to
    the target. ``min`` ignores repeats, so link rows need no de-duplication,
    and partial aggregation shrinks a hot entity's fan-out map-side. With
    ``hot_entities`` (a list of entity keys) the join splits those keys off.
    """
    changed = own_changes(entities, since).withColumnRenamed("id", entity_key)
    changed = keep(changed) if keep else changed
    pairs = links.select(entity_key, target_key)
    joined = join_splitting_hot_keys(pairs, changed, entity_key, hot_entities) if hot_entities else pairs.join(changed, entity_key)
    return (
        joined
        .groupBy(target_key)
        .agg(F.min("changed_at").alias("changed_at"))
        .withColumnRenamed(target_key, "id")
    )


def tagged_feeds(
    cat: Catalog, feeds: list[Feed], cursors: dict[str, dt.datetime], keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The union of several feeds, each with its own cursor: ``feed, id, changed_at``."""
    parts = [f.select(cat, cursors.get(f.name, EPOCH), keep).select(F.lit(f.name).alias("feed"), "id", "changed_at") for f in feeds]
    return reduce(DataFrame.unionByName, parts)


def merge_feeds(cat: Catalog, feeds: list[Feed], cursors: dict[str, dt.datetime]) -> DataFrame:
    """Distinct ids over several feeds: ``id, changed_at`` (earliest), ``n_feeds``.

    Each feed holds an id at most once, so counting rows per id counts feeds.
    """
    return (
        tagged_feeds(cat, feeds, cursors)
        .groupBy("id")
        .agg(F.min("changed_at").alias("changed_at"), F.count("*").cast("int").alias("n_feeds"))
    )
