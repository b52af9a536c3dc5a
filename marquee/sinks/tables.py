"""Versioned Parquet tables in a shared folder.

A table is a folder of numbered versions (``v=000001``, ``v=000002``, ...).
A version is written once, by one Spark job, into a fresh folder; the output
committer writes ``_SUCCESS`` last, so a version is visible to readers only
when complete. Readers take the highest complete version. A writer never
overwrites the version it reads, and a failed write leaves an incomplete
folder that readers skip and the next writer numbers past.

Paths go through the Hadoop FileSystem API, so the same code runs on a local
folder in tests and on shared cluster storage.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_RE = re.compile(r"^v=(\d+)$")
#: Stored tables are mostly ids and JSON text, which this codec halves against Parquet's default.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, the session's warehouse folder, which deployments
    place on shared storage.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_marquee"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the configured folder, else set the shared root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written under its own ``new_workspace``."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


class VersionedTable:
    """A table stored as numbered, write-once versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[tuple[int, bool]]:
        out = []
        for name in list_names(self.spark, self.root):
            m = VERSION_RE.match(name)
            if m:
                complete = path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")
                out.append((int(m.group(1)), complete))
        return sorted(out)

    def latest_version(self) -> int | None:
        done = [v for v, ok in self._versions() if ok]
        return done[-1] if done else None

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, schema=None) -> DataFrame:
        v = self.latest_version()
        if v is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(v))

    def read_all(self) -> DataFrame:
        """All complete versions together, for a table whose versions hold differences."""
        return self.spark.read.parquet(*(self.version_path(v) for v, complete in self._versions() if complete))

    def write(self, df: DataFrame, max_records_per_file: int | None = None) -> int:
        """Write ``df`` as the next version; returns its number."""
        versions = self._versions()
        nxt = (versions[-1][0] + 1) if versions else 1
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(self.version_path(nxt))
        return nxt


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
