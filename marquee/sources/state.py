"""Saved resume points (cursors) of the seven change feeds.

The state table maps a feed name to a time text. A missing key or a null value
means the epoch; a value in no accepted form fails the job rather than
silently restarting from the epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.times import parse_cursor_text

# The change feeds of the built-in collections, by the state key under which each saves its cursor.
FEEDS = [
    "movie_film_work_since",
    "movie_person_work_since",
    "movie_genre_since",
    "genre_film_work_since",
    "genre_genre_since",
    "person_film_work_since",
    "person_person_since",
]

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class UnreadableCursorError(ValueError):
    """A saved cursor value is in no accepted form."""


def cursor_table(spark: SparkSession, state: DataFrame | None, names: list[str] = FEEDS) -> DataFrame:
    """One row per feed of ``names``: ``feed``, ``since`` (UTC instant), ``origin`` ('saved' or 'default').

    Keys that name no feed are ignored. A non-null value in no accepted form
    raises an error inside the job.
    """
    feeds = spark.createDataFrame([(f,) for f in names], "feed string")
    if state is None:
        saved = spark.createDataFrame([], "feed string, state_value string")
    else:
        saved = state.where(F.col("state_key").isin(names)).select(
            F.col("state_key").alias("feed"), "state_value"
        )
    parsed = parse_cursor_text(F.col("state_value"))
    checked = F.when(
        F.col("state_value").isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable saved cursor for feed "), F.col("feed"))),
    ).otherwise(parsed)
    return (
        feeds.join(F.broadcast(saved), "feed", "left")
        .select(
            "feed",
            F.coalesce(checked.cast("timestamp"), F.lit(EPOCH)).alias("since"),
            F.when(F.col("state_value").isNotNull(), F.lit("saved")).otherwise(F.lit("default")).alias("origin"),
        )
    )


def read_cursors(spark: SparkSession, state: DataFrame | None, names: list[str] = FEEDS) -> dict[str, dt.datetime]:
    """The cursors as driver-side values, to be used as literals in pushed-down filters.

    The result has exactly one entry per feed, so collecting it is
    bounded by construction.
    """
    table = cursor_table(spark, state, names).select("feed", F.unix_micros("since").alias("micros"))
    try:
        rows = table.collect()
    except Exception as exc:  # the job raised on an unreadable value
        if "unreadable saved cursor" in str(exc):
            raise UnreadableCursorError(str(exc).splitlines()[0]) from exc
        raise
    return {r["feed"]: EPOCH + dt.timedelta(microseconds=r["micros"]) for r in rows}


def epoch_cursors(names: list[str] = FEEDS) -> dict[str, dt.datetime]:
    """Cursors of a first load: every feed at the epoch."""
    return {f: EPOCH for f in names}
