"""Exposing models: staging models as views, marts as tables replaced whole."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankmart.session import warehouse_root

ANALYTICS_DB = "bankmart_analytics"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def table_location(spark: SparkSession, name: str, database: str = ANALYTICS_DB) -> str:
    return f"{warehouse_root(spark)}/{database}/{name}"


def publish_table(
    df: DataFrame,
    name: str,
    database: str = ANALYTICS_DB,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> DataFrame:
    """Replace a mart's whole contents and return the table as stored.

    Each run writes a folder of its own under the mart's location; then the
    catalog table ``database.name`` is pointed at it, which sessions that share
    the catalog read by name. Where columns differ from the earlier table's, or
    either has partitions, a complete new catalog entry takes the name over, so
    files, partitions and columns always belong together. Readers of the
    earlier contents keep them: no run changes or removes another's files. The
    stored copy is returned so that later consumers read the mart instead of
    recomputing it.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    path, table = f"{location or table_location(spark, name, database)}/run-{run}", f"{database}.{name}"
    schema = StructType(sorted(df.schema, key=lambda field: field.name in partition_by))
    df.write.partitionBy(*partition_by).parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def create(table: str) -> None:
        parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet {parts} LOCATION '{path}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    if not spark.catalog.tableExists(table):
        create(table)
    if partition_by or _columns(spark, table) != [(f.name, f.dataType.simpleString(), False) for f in schema]:
        create(f"{table}_{run}")
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # of the catalog entry alone: its files lie in a folder of their own
        spark.sql(f"ALTER TABLE {table}_{run} RENAME TO {table}")
    else:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    stored = spark.read.schema(schema).parquet(path).select(*df.columns)
    stored.createOrReplaceTempView(name)
    return stored


def _columns(spark: SparkSession, table: str) -> list[tuple[str, str, bool]]:
    """Name, type and whether it is a partition column, for all columns of a table."""
    return [(c.name, c.dataType, c.isPartition) for c in spark.catalog.listColumns(table)]
