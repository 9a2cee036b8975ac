"""The model run and the nightly refresh.

``build_marts`` publishes the staging views and replaces every dimension and
fact table; each fact reads the published tables it depends on, so nothing is
computed twice. ``nightly_refresh`` runs the whole day: unpack and load the
received archives, rebuild the models over the raw logs plus the new batches,
then take the new batches into both history tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.plans import history, marts
from bankmart.plans.models import STAGING_VIEWS, Models
from bankmart.plans.publish import ANALYTICS_DB, publish_table, publish_view
from bankmart.plans.views import create_staging_views
from bankmart.sources import loader
from bankmart.sources.history_store import HistoryStore
from bankmart.sources.tables import RawTables

SUMMARY_SCHEMA = "step string, name string, rows bigint"
PUBLISHED_SCHEMA = "model_name string, kind string, column_count bigint, row_count bigint"

# Raw log names of the tables the archive files load into.
LOG_OF_TABLE = {
    "src_accounts": "bank_accounts",
    "src_clients": "bank_clients",
    "src_disposition": "dispositions",
    "src_cards": "cards",
    "src_loans": "loans",
    "src_permanent_orders": "standing_orders",
    "src_transactions": "bank_transactions",
}


def build_marts(
    models: Models, database: str = ANALYTICS_DB, location: str | None = None
) -> list[tuple[str, str, int]]:
    """Publish the staging views and replace all dimension and fact tables.

    Tables go to ``location/<name>`` when given, else to the session's warehouse.
    """
    out = []

    def publish(df, name):
        return publish_table(df, name, database, location=f"{location}/{name}" if location else None)

    for name in STAGING_VIEWS:
        publish_view(getattr(models, name), name)
        out.append(("view", name, None))
    dims = {}
    for name in ("dim_account", "dim_client", "dim_credit_card", "dim_demographic_district", "dim_disposition"):
        dims[name] = publish(getattr(models, name), name)
    fact = publish(
        marts.fact_transaction(models.stg_transactions, dims["dim_disposition"], dims["dim_client"]),
        "fact_transaction",
    )
    daily = publish(marts.fact_daily_account_closing_balance(fact), "fact_daily_account_closing_balance")
    stats = publish(models.fact_district_statistic, "fact_district_statistic")
    for name, df in [*dims.items(), ("fact_transaction", fact),
                     ("fact_daily_account_closing_balance", daily), ("fact_district_statistic", stats)]:
        out.append(("table", name, df.count()))
    return out


def publish_models(models: Models, location: str, database: str) -> list[tuple[str, str, int, int]]:
    """Publish all models for other sessions and read each back from one: name, kind, columns, rows.

    Marts become tables of ``database``, staging models permanent views of it,
    which store no rows.
    """
    steps = build_marts(models, database, location)
    create_staging_views(models.spark, models.raw.tables_dir, database)
    reader, out = models.spark.newSession(), []
    for kind, name, _ in steps:
        read = reader.table(f"{database}.{name}")
        out.append((name, kind, len(read.columns), read.count()))
    return out


class CombinedRaw(RawTables):
    """Raw logs plus the batches loaded from archives, as one set of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, raw_root: str):
        super().__init__(spark, tables_dir)
        self.raw_root = raw_root
        received = super().get("delivery_archives")
        self.batches = received.select(
            loader.batch_id(F.col("archive_name"), F.col("received_at")).alias(loader.BATCH_COLUMN)
        ).distinct()

    def get(self, name: str) -> DataFrame:
        base = super().get(name)
        loaded = [t for t, log in LOG_OF_TABLE.items() if log == name]
        if not loaded:
            return base
        extra = (
            self.spark.read.parquet(f"{self.raw_root}/{loaded[0]}")
            .join(self.batches, loader.BATCH_COLUMN, "left_semi")
            .select(*base.columns)
        )
        return base.unionByName(extra)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)


def advance_histories(raw: RawTables, stg_districts: DataFrame, root: str) -> list:
    """Take every new batch into both stored histories."""
    stores = [HistoryStore(raw.spark, f"{root}/{name}") for name in ("dim_client_district_historical", "fact_loan_event")]
    clients = history.store_client_history(stores[0], raw.bank_clients, stg_districts)
    loans = history.store_loan_history(stores[1], raw.loans, raw.dispositions, raw.bank_clients)
    return [
        ("history", "dim_client_district_historical", clients.count()),
        ("history", "fact_loan_event", loans.count()),
    ]


def nightly_refresh(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Unpack and load received archives, rebuild the models, advance both histories.

    Raw batches and history live under ``root`` and persist between runs.
    """
    raw_root = f"{root}/{loader.RAW_DB}"
    base = RawTables(spark, tables_dir)
    summary = []
    loads = loader.load_raw_tables(base.delivery_archives, raw_root, f"{loader.RAW_DB}_nightly").collect()
    summary += [("load", f"{r['archive_name']}/{r['table_name']}", r["loaded"]) for r in loads]

    raw = CombinedRaw(spark, tables_dir, raw_root)
    models = Models(raw)
    summary += [("model", name, rows) for _, name, rows in build_marts(models, f"{ANALYTICS_DB}_nightly", f"{root}/{ANALYTICS_DB}")]

    summary += advance_histories(raw, models.stg_districts, f"{root}/{ANALYTICS_DB}_histories")
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
