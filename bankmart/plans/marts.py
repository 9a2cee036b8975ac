"""Dimensions and facts of the star schema, built from the staging views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.codes import WITHDRAWAL
from bankmart.functions.expressions import money_sum
from bankmart.operators.owners import account_owners, attach_owner

OPEN_ENDED = dt.date(9999, 12, 31)

TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "transaction_type",
    "transaction_operation",
    "transaction_amount",
    "account_balance_after_transaction",
    "transaction_characterisation",
    "bank_code",
    "partner_account_id",
)


def dim_account(stg_accounts: DataFrame) -> DataFrame:
    return stg_accounts.select("account_id", "district_id", "statement_issue_frequency", "date_created")


def dim_client(stg_clients: DataFrame, stg_districts: DataFrame, fill_defaults: bool = False) -> DataFrame:
    """One row per client; the district name is null when the district is unknown."""
    names = stg_districts.select("district_id", "district_name")
    out = stg_clients.join(names, "district_id", "left").select(
        "client_id", "date_of_birth", "sex", "district_id", "district_name"
    )
    if fill_defaults:
        out = out.withColumn("district_name", F.coalesce("district_name", F.lit("")))
    return out


def dim_credit_card(stg_credit_cards: DataFrame) -> DataFrame:
    return stg_credit_cards.select(
        "credit_card_id",
        "credit_card_type",
        "date_of_issue",
        F.lit(OPEN_ENDED).alias("date_of_expiry"),
        "disposition_id",
    )


MUNICIPALITY_BANDS = (
    "number_of_municipalities_fewer_than_499_inhabitants",
    "number_of_municipalities_between_500_and_1999_inhabitants",
    "number_of_municipalities_between_2000_and_9999_inhabitants",
    "number_of_municipalities_greater_than_10000_inhabitants",
)


def dim_demographic_district(stg_districts: DataFrame) -> DataFrame:
    total = F.col(MUNICIPALITY_BANDS[0])
    for band in MUNICIPALITY_BANDS[1:]:
        total = total + F.col(band)
    return stg_districts.select(
        "district_id",
        "district_name",
        "region",
        "number_of_inhabitants",
        *MUNICIPALITY_BANDS,
        total.alias("total_number_of_municipalities"),
        "number_of_cities",
        "urban_ratio",
        "average_salary",
        "ratio_of_enterpreneurs",
    )


def dim_disposition(stg_dispositions: DataFrame) -> DataFrame:
    return stg_dispositions.select("disposition_id", "client_id", "account_id", "type")


def fact_transaction(
    stg_transactions: DataFrame,
    dim_disposition: DataFrame,
    dim_client: DataFrame,
    fill_defaults: bool = False,
) -> DataFrame:
    """Postings attributed to the account owner and the owner's current district.

    One row per posting and owner; a second owner duplicates the posting, an
    account without an owner keeps it once with null owner columns.
    """
    out = attach_owner(stg_transactions, dim_disposition, dim_client).select(
        *TRANSACTION_COLUMNS, "district_id", "primary_client_id"
    )
    if fill_defaults:
        out = out.fillna(0, subset=["district_id", "primary_client_id"])
    return out


def fact_daily_account_closing_balance(fact_transaction: DataFrame) -> DataFrame:
    """Per account, day and district with postings: count, closing balance, gross and net flow.

    The closing balance is the balance after the posting with the highest
    ``transaction_id`` of the day: dates carry no time of day, and ids rise
    with posting order, so the highest id stands in for the last posting.
    That is not always the true order, which the source cannot tell.
    One aggregate: ``max_by`` replaces ranking the day's postings and joining
    back, so the fact is scanned once and shuffled once, with partial
    aggregation before the shuffle (a busy account sends one row per day and
    map task, not its postings).
    """
    amount = F.col("transaction_amount")
    signed = F.when(F.col("transaction_type") == F.lit(WITHDRAWAL), -amount).otherwise(amount)
    return (
        fact_transaction.groupBy(
            "account_id", F.col("transaction_date").alias("accounting_date"), "district_id"
        )
        .agg(
            F.count("transaction_id").alias("number_of_transactions"),
            F.max_by("account_balance_after_transaction", "transaction_id").alias("closing_balance"),
            money_sum(amount).alias("absolute_transaction_value"),
            money_sum(signed).alias("net_transaction_value"),
        )
    )


def daily_closing_balance_from_postings(
    stg_transactions: DataFrame, dim_disposition: DataFrame, dim_client: DataFrame
) -> DataFrame:
    """The daily closing-balance fact computed without materialising the posting fact.

    Every owner of an account sees all of the account's postings, so postings
    are first reduced to one row per account and day (partial aggregation
    before the shuffle), and the districts of the account's owners are attached
    to those rows. Counts and sums come out exactly as over the fanned-out
    postings: they count once for each owner in the district. Owners are counted
    per account and district before the join, so account-days are aggregated
    only once, and a busy account contributes one row per day.
    """
    amount = F.col("transaction_amount")
    signed = F.when(F.col("transaction_type") == F.lit(WITHDRAWAL), -amount).otherwise(amount)
    per_day = stg_transactions.groupBy(
        "account_id", F.col("transaction_date").alias("accounting_date")
    ).agg(
        F.count("transaction_id").alias("n"),
        F.max_by("account_balance_after_transaction", "transaction_id").alias("closing"),
        F.sum(amount).alias("gross"),
        F.sum(signed).alias("net"),
    )
    owners = account_owners(dim_disposition, dim_client).groupBy("account_id", "district_id").agg(
        F.count(F.lit(1)).alias("owners")
    )
    times = F.coalesce("owners", F.lit(1))  # an account without an owner keeps its postings once
    return per_day.join(owners, "account_id", "left").select(
        "account_id",
        "accounting_date",
        "district_id",
        (F.col("n") * times).alias("number_of_transactions"),
        F.col("closing").alias("closing_balance"),
        (F.col("gross") * times.cast("decimal(9,0)")).cast("decimal(38,2)").alias("absolute_transaction_value"),
        (F.col("net") * times.cast("decimal(9,0)")).cast("decimal(38,2)").alias("net_transaction_value"),
    )


def fact_district_statistic(stg_districts: DataFrame) -> DataFrame:
    """Wide to long in one scan: two rows per district (1995, 1996), kept even when all null."""
    return stg_districts.select(
        "district_id",
        F.inline(
            F.array(
                F.struct(
                    F.lit(1995).alias("year"),
                    F.col("unemployment_rate_in_95").alias("unemployment_rate"),
                    F.col("number_of_committed_crimes_in_95").alias("number_of_committed_crimes"),
                ),
                F.struct(
                    F.lit(1996).alias("year"),
                    F.col("unemployment_rate_in_96").alias("unemployment_rate"),
                    F.col("number_of_committed_crimes_in_96").alias("number_of_committed_crimes"),
                ),
            )
        ),
    )
