"""Joins that split hot keys off before the shuffle.

A dimension key can hold a large share of a link table (a placeholder person
credited in a tenth of all credits, or more). A plain shuffle join sends all of
that key's rows to one task. Adaptive execution splits such partitions when it
is enabled; this join does not depend on it:

1. count the link rows per key (combined map-side, so one row per key and map
   task crosses the shuffle) and keep the keys above ``hot_rows``;
2. those keys number at most ``rows / hot_rows``, a bound set by the
   threshold, so they are collected and their few dimension rows broadcast;
3. rows with a hot key join the broadcast rows where they lie, with no
   shuffle; all other rows take the ordinary shuffle join.

The threshold is read from the session setting ``marquee.join.hotKeyRows``
(default 1,000,000 rows, about what one task should take). A catalogue finds
its hot keys once (``Catalog.hot_keys``) and shares them with feeds and builds.

When adaptive execution splits skewed join partitions itself
(``spark.sql.adaptive.enabled`` and ``spark.sql.adaptive.skewJoin.enabled``,
Spark's defaults), the counting pass would only repeat that work, so it runs
only when those are off or ``marquee.join.splitHotKeys`` is ``always``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "marquee.join.hotKeyRows"
SPLIT_SETTING = "marquee.join.splitHotKeys"
DEFAULT_HOT_KEY_ROWS = 1_000_000


def split_needed(spark) -> bool:
    """Whether hot keys must be split off here (adaptive skew-join splitting is off, or forced)."""
    if spark.conf.get(SPLIT_SETTING, "auto").lower() == "always":
        return True
    adaptive = spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    skew = spark.conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    return not (adaptive and skew)


def hot_key_rows(spark) -> int:
    """The row count above which a key is split off (session setting, else the default)."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def hot_keys(df: DataFrame, key: str, hot_rows: int) -> list:
    """Keys of ``df`` holding more than ``hot_rows`` rows (at most ``rows / hot_rows`` of them)."""
    counts = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > F.lit(hot_rows))
    return [r[key] for r in counts.select(key).collect()]


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, hot: list | None = None) -> DataFrame:
    """Inner join of ``big`` to ``small`` (unique on ``key``), with hot keys of ``big`` split off.

    ``hot`` lists the keys to split off; when None they are counted here. Any
    list gives the same rows, so a list found on a larger table (before a
    semi-join restricted ``big``) serves as well.
    """
    if hot is None:
        hot = hot_keys(big, key, hot_key_rows(big.sparkSession))
    if not hot:
        return big.join(small, key, "inner")
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, "inner")
    cold_part = big.where(~is_hot).join(small.where(~is_hot), key, "inner")
    return hot_part.unionByName(cold_part)
