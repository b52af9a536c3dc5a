"""Persisting intermediate results without freezing their partition count.

Spark builds a cached plan with adaptive coalescing switched off unless
``spark.sql.optimizer.canChangeCachedPlanOutputPartitioning`` is on, so a
cached aggregate keeps every one of its shuffle partitions (200 by default,
mostly empty on small inputs) for each later scan. ``persist_adaptive``
enables the setting only while the cached plan is registered and then restores
the caller's value.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Session setting: up to how many rows a set of ids is sent to every task (see ``few_to_all``).
FEW_IDS_SETTING = "marquee.join.fewIds"
DEFAULT_FEW_IDS = 1_000_000

ADAPTIVE_CACHE_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def persist_adaptive(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    conf = df.sparkSession.conf
    previous = conf.get(ADAPTIVE_CACHE_KEY, None)
    conf.set(ADAPTIVE_CACHE_KEY, "true")
    try:
        return df.persist(level)
    finally:
        if previous is None:
            conf.unset(ADAPTIVE_CACHE_KEY)
        else:
            conf.set(ADAPTIVE_CACHE_KEY, previous)


def few_to_all(ids: DataFrame) -> DataFrame:
    """A persisted set of ids, marked to be sent to every task if it is small.

    Spark can't tell how many ids a filter or a join leaves, so it shuffles the large table
    that they pick rows from. Counting them first keeps that table where it is read.
    """
    limit = int(ids.sparkSession.conf.get(FEW_IDS_SETTING, str(DEFAULT_FEW_IDS)))
    return F.broadcast(ids) if ids.count() <= limit else ids
