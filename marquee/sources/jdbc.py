"""The catalogue from a relational database over JDBC.

Each table is read in parallel: either split into ``num_partitions`` ranges
of a numeric or time column (``partition_columns``), or by a list of
``predicates`` per table (one partition each, for example hash buckets of the
id). Filters written on the resulting DataFrames (the feeds' ``modified >=``
cursor) are pushed into the database's WHERE clause by Spark.

With ``stage_dir`` the five tables are copied once into Parquet under that
shared folder and read back from there, so every collection of a pass sees the
same snapshot and the database is read once per pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.sources.catalog import Catalog, catalog_from_frames

CATALOG_TABLES = ["film_work", "person", "genre", "person_film_work", "genre_film_work"]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    schema_name: str | None = None,
    partition_column: tuple[str, str, str] | None = None,
    num_partitions: int = 8,
    predicates: list[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """One source table with its fixed columns; ids arrive as text.

    ``partition_column`` is ``(column, lower_bound, upper_bound)``; bounds only
    set the stride, rows outside them still arrive.
    """
    qualified = f"{schema_name}.{table}" if schema_name else table
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        df = spark.read.jdbc(url, qualified, predicates=predicates, properties=props)
    else:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", qualified).options(**props)
        if partition_column:
            column, lower, upper = partition_column
            reader = (
                reader.option("partitionColumn", column)
                .option("lowerBound", lower)
                .option("upperBound", upper)
                .option("numPartitions", num_partitions)
            )
        df = reader.load()
    fields = schemas.SOURCE_SCHEMAS[table].fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def read_catalog_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict | None = None,
    schema_name: str | None = None,
    partition_columns: dict[str, tuple[str, str, str]] | None = None,
    predicates: dict[str, list[str]] | None = None,
    num_partitions: int = 8,
    stage_dir: str | None = None,
) -> Catalog:
    """The five catalogue tables over JDBC, optionally staged once into Parquet."""
    frames = []
    for table in CATALOG_TABLES:
        df = read_jdbc_table(
            spark,
            url,
            table,
            properties,
            schema_name,
            (partition_columns or {}).get(table),
            num_partitions,
            (predicates or {}).get(table),
        )
        if stage_dir:
            path = f"{stage_dir.rstrip('/')}/{table}.parquet"
            df.write.mode("errorifexists").parquet(path)
            df = spark.read.schema(schemas.SOURCE_SCHEMAS[table]).parquet(path)
        frames.append(df)
    return catalog_from_frames(*frames)
