"""Writing small hand-built source tables for tests."""

import datetime as dt
import os
import uuid

from marquee.schemas import SOURCE_SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def uid(n: int) -> str:
    """A canonical UUID text built from a number."""
    return str(uuid.UUID(int=n))


def write_tables(spark, root: str, **tables) -> str:
    """Write each ``name=[rows]`` as ``root/<name>.parquet``; missing tables are written empty."""
    os.makedirs(root, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
