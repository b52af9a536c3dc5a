"""The sync store: index tables, saved cursors and quarantine, each versioned.

Layout under one root folder::

    index/<collection>/commit=N  index_name, doc_id, document, written_by, deleted (merge on read)
    state/v=N                  state_key, state_value, saved_at
    quarantine/<collection>/v=N collection, id, reasons, written_by

An empty store starts from the documents recorded in the index log and the
cursors of the ``sync_state`` table when given, else from empty indexes and
epoch cursors (a first load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.caching import persist_adaptive
from marquee.sinks.keyed import KeyedTable
from marquee.sinks.tables import VersionedTable
from marquee.sources.index_log import current_index

INDEX_ROW_DDL = "index_name string, doc_id string, document string, written_by string"
STATE_DDL = "state_key string, state_value string, saved_at timestamp"


class SyncStore:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial_log: DataFrame | None = None,
        initial_state: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial_log = initial_log
        self.initial_state = initial_state
        self._log_index: DataFrame | None = None

    def log_index(self) -> DataFrame:
        """The current index the log leaves, computed once per store and kept for all collections."""
        if self._log_index is None:
            self._log_index = persist_adaptive(current_index(self.initial_log))
        return self._log_index

    def index_table(self, collection: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/index/{collection}")

    def state_table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/state")

    def quarantine_table(self, collection: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/quarantine/{collection}")

    def quarantine(self, collection: str, checked: DataFrame, rejected: DataFrame) -> None:
        """Replace what the quarantine says of the ``checked`` ids by ``rejected``; other ids stay listed."""
        table = self.quarantine_table(collection)
        if table.exists():
            others = table.read().join(checked.select("id").distinct(), "id", "left_anti")
            rejected = others.select(rejected.columns).unionByName(rejected)
        table.write(rejected)

    def read_index(self, collection: str) -> DataFrame:
        """The collection's index as stored, or as the index log leaves it."""
        table = self.index_table(collection)
        if table.exists():
            return table.read()
        if self.initial_log is not None:
            cur = self.log_index().where(F.col("index_name") == F.lit(collection))
            return cur.select("index_name", "doc_id", "document", F.lit(None).cast("string").alias("written_by"))
        return self.spark.createDataFrame([], INDEX_ROW_DDL)

    def ensure_index(self, collection: str) -> None:
        """Import the index the log leaves as the first (base) commit of an empty index table."""
        table = self.index_table(collection)
        if not table.exists() and self.initial_log is not None:
            table.replace_all(self.read_index(collection))

    def read_state(self) -> DataFrame | None:
        """The saved cursors as ``state_key, state_value`` (None when nothing was ever saved)."""
        table = self.state_table()
        if table.exists():
            return table.read().select("state_key", "state_value")
        if self.initial_state is not None:
            return self.initial_state.select("state_key", "state_value")
        return None
