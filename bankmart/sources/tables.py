"""The raw bank tables: names, keys and how to read them.

Every raw table except the district list and the archive inbox is an
append-only log of delivered lines, stamped with the batch that loaded it
(``loaded_at``) and its line in that batch's file (``line_no``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RawLog:
    name: str
    key: str


# The seven append-only logs, each with its key column (always the first).
RAW_LOGS = (
    RawLog("bank_accounts", "account_id"),
    RawLog("bank_clients", "client_id"),
    RawLog("dispositions", "disp_id"),
    RawLog("cards", "card_id"),
    RawLog("loans", "loan_id"),
    RawLog("standing_orders", "order_id"),
    RawLog("bank_transactions", "trans_id"),
)
RAW_LOG_KEYS = {log.name: log.key for log in RAW_LOGS}

DISTRICTS = "bank_districts"
ARCHIVES = "delivery_archives"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table. Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class RawTables:
    """Lazy accessor for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        # Load stamps are UTC instants; calendar dates and batch names taken
        # from them must not depend on the caller's time zone.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)


class WithoutBatches(RawTables):
    """Raw tables without the rows loaded at or after ``since`` and before ``until``."""

    def __init__(self, raw: RawTables, since: dt.datetime, until: dt.datetime):
        super().__init__(raw.spark, raw.tables_dir)
        self.raw, self.since, self.until = raw, since, until

    def get(self, name: str) -> DataFrame:
        rows = self.raw.get(name)
        if "loaded_at" not in rows.columns:
            return rows
        return rows.where(self.stays())

    def stays(self) -> Column:
        """Condition on rows of a log: they are left."""
        at = F.col("loaded_at")
        return at.isNull() | (at < F.lit(self.since)) | (at >= F.lit(self.until))
