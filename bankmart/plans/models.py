"""The model graph over one set of raw tables, built lazily and shared.

``Models(raw)`` exposes every staging view, dimension and fact as a
property. Each is a lazy DataFrame; nothing runs until an action. Marts that
feed several consumers can be published once and read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bankmart.plans import marts, staging
from bankmart.sources.tables import RawTables


class Models:
    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def at(cls, spark: SparkSession, tables_dir: str) -> "Models":
        return cls(RawTables(spark, tables_dir))

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # staging
    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stg_accounts(self.raw.bank_accounts)

    @cached_property
    def stg_clients(self) -> DataFrame:
        return staging.stg_clients(self.raw.bank_clients)

    @cached_property
    def stg_credit_cards(self) -> DataFrame:
        return staging.stg_credit_cards(self.raw.cards)

    @cached_property
    def stg_districts(self) -> DataFrame:
        return staging.stg_districts(self.raw.bank_districts)

    @cached_property
    def stg_dispositions(self) -> DataFrame:
        return staging.stg_dispositions(self.raw.dispositions)

    @cached_property
    def stg_loans(self) -> DataFrame:
        return staging.stg_loans(self.raw.loans)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw.bank_transactions)

    @cached_property
    def latest_transactions(self) -> DataFrame:
        return staging.latest_transactions(self.raw.bank_transactions)

    @cached_property
    def permanent_orders(self) -> DataFrame:
        return staging.permanent_orders(self.raw.standing_orders)

    # dimensions
    @cached_property
    def dim_account(self) -> DataFrame:
        return marts.dim_account(self.stg_accounts)

    @cached_property
    def dim_client(self) -> DataFrame:
        return marts.dim_client(self.stg_clients, self.stg_districts)

    @cached_property
    def dim_credit_card(self) -> DataFrame:
        return marts.dim_credit_card(self.stg_credit_cards)

    @cached_property
    def dim_demographic_district(self) -> DataFrame:
        return marts.dim_demographic_district(self.stg_districts)

    @cached_property
    def dim_disposition(self) -> DataFrame:
        return marts.dim_disposition(self.stg_dispositions)

    # facts
    @cached_property
    def fact_transaction(self) -> DataFrame:
        return marts.fact_transaction(self.stg_transactions, self.dim_disposition, self.dim_client)

    @cached_property
    def fact_daily_account_closing_balance(self) -> DataFrame:
        return marts.daily_closing_balance_from_postings(
            self.stg_transactions, self.dim_disposition, self.dim_client
        )

    @cached_property
    def fact_district_statistic(self) -> DataFrame:
        return marts.fact_district_statistic(self.stg_districts)


STAGING_VIEWS = (
    "stg_accounts",
    "stg_clients",
    "stg_credit_cards",
    "stg_districts",
    "stg_dispositions",
    "stg_loans",
    "stg_transactions",
)
DIMENSIONS = (
    "dim_account",
    "dim_client",
    "dim_credit_card",
    "dim_demographic_district",
    "dim_disposition",
)
FACTS = ("fact_transaction", "fact_daily_account_closing_balance", "fact_district_statistic")
