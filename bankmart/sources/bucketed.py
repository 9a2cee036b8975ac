"""Raw logs kept in buckets by key, so that current rows are found without moving the log.

Finding the current row of every key needs all rows of a key in one task. Over
the delivered files that shuffles the whole log for every report. Here each log
is a catalog table bucketed by its key: a run shuffles the batches that are new
and appends them, and reports then rank rows where they lie.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from bankmart.session import source_warehouse
from bankmart.sources.tables import RAW_LOG_KEYS, RawTables

BUCKETS = 64  # on a cluster: the log's size by the memory of a task


def keep_in_buckets(log: DataFrame, table: str, key: str, location: str, buckets: int = BUCKETS) -> DataFrame:
    """The rows of ``log`` as the bucketed ``table``, to which batches that it lacks are appended first.

    The batches taken in are noted after their rows are written. A run that
    stops in between appends them again, which changes no current row: copies
    of a line count once.
    """
    spark, noted = log.sparkSession, f"{table}_batches"
    batches = log.select("loaded_at").distinct()
    if spark.catalog.tableExists(noted):
        batches = batches.join(spark.table(noted), "loaded_at", "left_anti")
        log = log.join(batches, "loaded_at", "left_semi").select(log.columns)
    batches = spark.createDataFrame(batches.collect(), batches.schema)  # one row per load batch
    if not batches.isEmpty():
        new = log.repartition(buckets, key).write.mode("append").bucketBy(buckets, key).sortBy(key)
        new.option("path", f"{location}/rows").saveAsTable(table)
        batches.coalesce(1).write.mode("append").option("path", f"{location}/batches").saveAsTable(noted)
    return spark.table(table)


class BucketedTables(RawTables):
    """Raw tables whose logs are read from buckets; each log is brought up to date when it is first read.

    ``Models(BucketedTables(spark, tables_dir))`` builds every model and report on them.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, buckets: int = BUCKETS):
        super().__init__(spark, tables_dir)
        root = f"{source_warehouse(spark, tables_dir)}/buckets"
        database = f"bankmart_logs_{root.split('/')[-2].rsplit('-', 1)[-1]}"
        base = super().get

        @cache
        def bucketed(name: str) -> DataFrame:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            return keep_in_buckets(base(name), f"{database}.{name}", RAW_LOG_KEYS[name], f"{root}/{name}", buckets)

        self._bucketed = bucketed

    def get(self, name: str) -> DataFrame:
        return self._bucketed(name) if name in RAW_LOG_KEYS else super().get(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)
