"""Archived "not modified" records completed from earlier full responses.

A crawler that is told that a page hasn't changed archives only the headers. Such
a revisit is joined as of its time to the latest earlier full response of the same
canonical URL. If the validators agree, the record gets that response's payload,
and its headers as a cache would update them.

The join sorts records by URL and time into ranges, so a URL with a third of all
records spreads over many tasks. Inside a range the latest response is carried
forward; the few URLs that cross a range's border get theirs from a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import checkpointed

#: Headers of a "not modified" answer that describe the answer itself and don't update the stored response.
NOT_UPDATED = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without fragment, default port or an empty path's missing slash."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    site = F.lower(F.regexp_extract(url, r"^([a-zA-Z][\w+.-]*://[^/?]*)", 1))
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.regexp_replace(url, r"^[a-zA-Z][\w+.-]*://[^/?]*", "")
    return F.concat(site, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def latest_earlier(records: DataFrame) -> DataFrame:
    """Add ``source``: the latest earlier ``full`` value of the same ``key``, by ``at`` and ``row``."""
    ranged = checkpointed(records.repartitionByRange("key", "at", "row").withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy("key", "_range").orderBy("at", "row").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy("key", "_range").agg(F.max(F.when(F.col("full").isNotNull(), F.struct("at", "row", "full"))).alias("_end"))
    # A range's border cuts at most one key, so this table has at most two rows a range.
    cut = Window.partitionBy("key")
    ends = ends.withColumn("_ranges", F.count("*").over(cut)).where("_ranges > 1")
    before = Window.partitionBy("key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "_range", F.last("_end", ignorenulls=True).over(before)["full"].alias("_carried"))
    found = ranged.withColumn("source", F.last("full", ignorenulls=True).over(inside)).join(F.broadcast(carried), ["key", "_range"], "left")
    return found.withColumn("source", F.coalesce("source", "_carried")).drop("_carried", "_range")


def _by_lower_name(headers: str) -> Column:
    """A map of headers by lower-case name; values of names that differ only in case are joined by commas. Null is empty."""
    entries = F.coalesce(F.map_entries(headers), F.array())
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))

    def joined(name: Column) -> Column:
        values = F.array_compact(F.transform(F.filter(entries, lambda e: F.lower(e["key"]) == name), lambda e: e["value"]))
        return F.when(F.size(values) > 0, F.array_join(F.array_distinct(values), ", "))

    return F.map_from_arrays(names, F.transform(names, joined))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every archived record with ``outcome``, ``source_id``, merged ``headers`` and ``payload``.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response``
    or ``revisit``), ``headers`` (a map) and ``payload``. Outcomes: ``full`` for a
    response; ``resolved``, or ``unchecked`` if the two share no validator;
    ``changed`` if a validator differs and ``missing`` without an earlier
    response. The last two stay without payload. ETags count before dates. A
    record without URL or time finds nothing.
    """
    rows = records.select("record_id", canonical_url(F.col("url")).alias("key"), F.col("captured_at").alias("at"), "kind", _by_lower_name("headers").alias("headers"), "payload")
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    tags = F.struct(F.regexp_replace(F.col("headers")["etag"], "^W/", "").alias("etag"), F.col("headers")["last-modified"].alias("date"))
    narrow = rows.select("row", "key", "at", "kind", tags.alias("tags")).where("key is not null and at is not null")
    full = F.when(F.col("kind") == "response", F.struct(F.col("row").alias("row"), F.col("tags").alias("tags")))
    found = latest_earlier(narrow.withColumn("full", full)).where("kind = 'revisit' and source is not null")

    old, new = F.col("source.tags"), F.col("tags")
    agrees = F.coalesce(old["etag"] == new["etag"], old["date"] == new["date"])
    outcome = F.when(agrees, "resolved").when(~agrees, "changed").otherwise("unchecked")
    found = found.select("row", F.col("source.row").alias("source"), outcome.alias("outcome"))

    stored = rows.where("kind = 'response'").select(F.col("row").alias("source"), F.col("record_id").alias("source_id"), F.col("headers").alias("stored"), F.col("payload").alias("body"))
    # Responses keep their own payload, so only the revisits' side of the joins moves.
    is_full = F.col("kind").eqNullSafe("response")
    done = rows.where(~is_full).join(found, "row", "left").join(stored, "source", "left")
    done = done.unionByName(rows.where(is_full), allowMissingColumns=True)
    good = F.col("outcome").isin("resolved", "unchecked")
    update = F.map_filter("headers", lambda k, _: ~k.isin(*NOT_UPDATED))
    kept = F.map_filter("stored", lambda k, _: ~F.map_contains_key(update, k))
    return done.select(
        "record_id",
        F.col("key").alias("url"),
        F.col("at").alias("captured_at"),
        F.when(F.col("kind") == "response", "full").otherwise(F.coalesce("outcome", F.lit("missing"))).alias("outcome"),
        "source_id",
        F.when(good, F.map_concat(kept, update)).otherwise(F.col("headers")).alias("headers"),
        F.when(good, F.col("body")).when(F.col("kind") == "response", F.col("payload")).alias("payload"),
    )
