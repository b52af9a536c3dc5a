"""A keyed document table that an upsert appends to instead of rewriting.

Every write is a numbered commit folder (``commit=000001``, ...) holding rows
``doc_id, document, written_by, deleted``; the output committer's ``_SUCCESS``
marks it complete. An upsert appends one commit with the new documents and a
tombstone (``deleted`` true) per removed id, so its cost follows the size of
the change, not of the index. A base commit (marked ``_BASE``) holds a whole
table and supersedes older commits; compaction writes one.

Reading keeps, per ``doc_id``, the row of the highest complete commit since the
latest base (``max_by`` combines map-side), then drops tombstones. Incomplete
commits (a writer that stopped midway) are skipped and later numbers go past
them, so no commit is ever overwritten.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sinks.tables import COMPRESSION, list_names, path_exists

COMMIT_RE = re.compile(r"^commit=(\d+)$")

ROW_DDL = "index_name string, doc_id string, document string, written_by string"


class KeyedTable:
    """Documents keyed by ``key``, stored as append-only commits and merged on read."""

    def __init__(self, spark: SparkSession, root: str, key: str = "doc_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def _commits(self) -> list[tuple[int, bool, bool]]:
        """(number, complete, base) for every commit folder, in order."""
        out = []
        for name in list_names(self.spark, self.root):
            m = COMMIT_RE.match(name)
            if m:
                path = f"{self.root}/{name}"
                out.append((int(m.group(1)), path_exists(self.spark, f"{path}/_SUCCESS"),
                            path_exists(self.spark, f"{path}/_BASE")))
        return sorted(out)

    def commit_path(self, number: int) -> str:
        return f"{self.root}/commit={number:06d}"

    def latest_commit(self) -> int | None:
        done = [n for n, ok, _ in self._commits() if ok]
        return done[-1] if done else None

    def exists(self) -> bool:
        return self.latest_commit() is not None

    def _live_commits(self, as_of: int | None = None) -> list[int]:
        done = [(n, base) for n, ok, base in self._commits() if ok and (as_of is None or n <= as_of)]
        bases = [n for n, base in done if base]
        start = bases[-1] if bases else 0
        return [n for n, _ in done if n >= start]

    def read(self, as_of: int | None = None, document: Column | None = None) -> DataFrame:
        """Current rows ``index_name, doc_id, document, written_by`` (as of commit ``as_of``).

        ``document``, an expression over a stored row, takes the text's place before commits are
        merged: a job that needs a digest, or no text at all, doesn't shuffle whole documents.
        """
        document = F.col("document") if document is None else document
        live = self._live_commits(as_of)
        if not live:
            return self.spark.createDataFrame([], ROW_DDL)
        if len(live) == 1:
            # One commit holds each id once: no merge needed.
            one = self.spark.read.parquet(self.commit_path(live[0]))
            return one.where(~F.col("deleted")).select("index_name", self.key, document.alias("document"), "written_by")
        rows = self.spark.read.parquet(*[self.commit_path(n) for n in live]).withColumn(
            "_commit", F.regexp_extract(F.input_file_name(), r"commit=(\d+)", 1).cast("int")
        )
        rows = rows.withColumn("document", document)
        latest = rows.groupBy(self.key).agg(
            F.max_by(F.struct("index_name", "document", "written_by", "deleted"), F.col("_commit")).alias("r")
        )
        return latest.where(~F.col("r.deleted")).select(
            F.col("r.index_name").alias("index_name"),
            self.key,
            F.col("r.document").alias("document"),
            F.col("r.written_by").alias("written_by"),
        )

    def read_commit(self, number: int) -> DataFrame:
        """What one commit wrote: its documents, and ``deleted`` rows for the ids that it removed."""
        return self.spark.read.parquet(self.commit_path(number))

    def _write(self, rows: DataFrame, base: bool) -> int:
        commits = self._commits()
        number = (commits[-1][0] + 1) if commits else 1
        path = self.commit_path(number)
        if base:
            # The marker goes in before the data, so the commit is a base as soon as it is complete.
            self.spark.createDataFrame([], "marker string").write.mode("errorifexists").text(f"{path}/_BASE")
        rows.select("index_name", self.key, "document", "written_by", "deleted").write.mode("append").option("compression", COMPRESSION).parquet(path)
        return number

    def upsert(self, new: DataFrame, delete_ids: DataFrame | None = None, index_name: str | None = None) -> int:
        """Append one commit: ``new`` rows replace their ids wholly; ``delete_ids`` (``doc_id``) are removed."""
        rows = new.select("index_name", self.key, "document", "written_by", F.lit(False).alias("deleted"))
        if delete_ids is not None:
            tomb = delete_ids.select(
                F.lit(index_name).cast("string").alias("index_name"),
                F.col(self.key),
                F.lit(None).cast("string").alias("document"),
                F.lit(None).cast("string").alias("written_by"),
                F.lit(True).alias("deleted"),
            )
            rows = rows.unionByName(tomb)
        return self._write(rows, base=False)

    def replace_all(self, rows: DataFrame) -> int:
        """Write ``rows`` as a base commit holding the whole table."""
        return self._write(rows.withColumn("deleted", F.lit(False)), base=True)

    def compact(self) -> int:
        """Fold the live commits into one base commit."""
        return self.replace_all(self.read())

    def compact_if_needed(self, max_live_commits: int = 16) -> int | None:
        """Compact once more than ``max_live_commits`` commits must be merged on read."""
        if len(self._live_commits()) > max_live_commits:
            return self.compact()
        return None
