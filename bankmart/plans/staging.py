"""Cleaning transforms: raw log rows to typed, decoded staging views.

Each ``stg_*`` function takes the raw log, keeps the current row of each key
and renames, decodes and parses columns. Row count equals the number of
distinct keys. Nothing here shuffles except the current-row window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions import codes
from bankmart.functions.expressions import (
    birth_date,
    birth_sex,
    decode_codes,
    parse_yymmdd,
)
from bankmart.operators.latest import latest_by_key

# The district file's opaque headers, in file order, with the name and type
# each one is loaded as.
DISTRICT_HEADERS = (
    ("a1", "district_id", "bigint"),
    ("a2", "district_name", "string"),
    ("a3", "region", "string"),
    ("a4", "num_inhabitants", "bigint"),
    ("a5", "num_municipalities_less_499", "bigint"),
    ("a6", "num_municipalities_500_1999", "bigint"),
    ("a7", "num_municipalities_2000_9999", "bigint"),
    ("a8", "num_municipalities_gt_10000", "bigint"),
    ("a9", "num_cities", "bigint"),
    ("a10", "urban_ratio", "double"),
    ("a11", "average_salary", "decimal(18,2)"),
    ("a12", "unemployment_rate_95", "double"),
    ("a13", "unemployment_rate_96", "double"),
    ("a14", "entrepreneurs_per_1000", "bigint"),
    ("a15", "num_crimes_95", "bigint"),
    ("a16", "num_crimes_96", "bigint"),
)
MISSING_NUMBER = "?"


def map_columns(df: DataFrame, mapping=DISTRICT_HEADERS, missing: str = MISSING_NUMBER) -> DataFrame:
    """Rename opaque columns and read typed values from their text.

    Text columns are kept exactly (blanks and Unicode form included). For
    numbers, ``missing`` or an empty field gives null; so does text that is
    not a number, rather than failing the load.
    """
    cols = []
    for source, name, dtype in mapping:
        c = F.col(source)
        if dtype == "string":
            cols.append(c.cast("string").alias(name))
            continue
        text = c.cast("string")
        value = F.when(
            text.isNull() | (F.trim(text) == "") | (F.trim(text) == F.lit(missing)),
            F.lit(None),
        ).otherwise(text)
        cols.append(value.try_cast(dtype).alias(name))
    return df.select(*cols)


def map_district_headers(bank_districts: DataFrame) -> DataFrame:
    return map_columns(bank_districts)


def latest_transactions(bank_transactions: DataFrame) -> DataFrame:
    return latest_by_key(bank_transactions, "trans_id")


def latest_clients(bank_clients: DataFrame) -> DataFrame:
    return latest_by_key(bank_clients, "client_id")


def latest_loans(loans: DataFrame) -> DataFrame:
    return latest_by_key(loans, "loan_id")


def permanent_orders(standing_orders: DataFrame) -> DataFrame:
    """Typed, keyed standing orders; purpose codes stay undecoded."""
    return latest_by_key(standing_orders, "order_id").select(
        "order_id", "account_id", "bank_to", "account_to", "amount", "k_symbol"
    )


def stg_accounts(bank_accounts: DataFrame) -> DataFrame:
    return latest_by_key(bank_accounts, "account_id").select(
        "account_id",
        "district_id",
        decode_codes(
            F.col("frequency"), codes.STATEMENT_FREQUENCY, codes.STATEMENT_FREQUENCY_FALLBACK
        ).alias("statement_issue_frequency"),
        parse_yymmdd(F.col("date")).alias("date_created"),
    )


def stg_clients(bank_clients: DataFrame) -> DataFrame:
    return latest_by_key(bank_clients, "client_id").select(
        "client_id",
        "district_id",
        birth_sex(F.col("birth_number")).alias("sex"),
        birth_date(F.col("birth_number")).alias("date_of_birth"),
    )


def stg_credit_cards(cards: DataFrame) -> DataFrame:
    return latest_by_key(cards, "card_id").select(
        F.col("card_id").alias("credit_card_id"),
        F.col("disp_id").alias("disposition_id"),
        F.col("type").alias("credit_card_type"),
        parse_yymmdd(F.col("issued")).alias("date_of_issue"),
    )


def stg_districts(bank_districts: DataFrame) -> DataFrame:
    d = map_district_headers(bank_districts)
    return d.select(
        "district_id",
        "district_name",
        "region",
        F.col("num_inhabitants").alias("number_of_inhabitants"),
        F.col("num_municipalities_less_499").alias(
            "number_of_municipalities_fewer_than_499_inhabitants"
        ),
        F.col("num_municipalities_500_1999").alias(
            "number_of_municipalities_between_500_and_1999_inhabitants"
        ),
        F.col("num_municipalities_2000_9999").alias(
            "number_of_municipalities_between_2000_and_9999_inhabitants"
        ),
        F.col("num_municipalities_gt_10000").alias(
            "number_of_municipalities_greater_than_10000_inhabitants"
        ),
        F.col("num_cities").alias("number_of_cities"),
        "urban_ratio",
        "average_salary",
        F.col("unemployment_rate_95").alias("unemployment_rate_in_95"),
        F.col("unemployment_rate_96").alias("unemployment_rate_in_96"),
        (F.col("entrepreneurs_per_1000").cast("double") / F.lit(1000.0)).alias(
            "ratio_of_enterpreneurs"
        ),
        F.col("num_crimes_95").alias("number_of_committed_crimes_in_95"),
        F.col("num_crimes_96").alias("number_of_committed_crimes_in_96"),
    )


def stg_dispositions(dispositions: DataFrame) -> DataFrame:
    return latest_by_key(dispositions, "disp_id").select(
        F.col("disp_id").alias("disposition_id"), "client_id", "account_id", "type"
    )


def stg_loans(loans: DataFrame) -> DataFrame:
    return latest_by_key(loans, "loan_id").select(*stg_loan_columns())


def stg_loan_columns():
    """Loan columns after cleaning, for use on any loan rows (current or as of a batch)."""
    return [
        "loan_id",
        parse_yymmdd(F.col("date")).alias("date_granted"),
        "account_id",
        F.col("amount").alias("amount_granted"),
        F.col("duration").alias("loan_duration_months"),
        F.col("payments").alias("monthly_payments_amount"),
        decode_codes(F.col("status"), codes.LOAN_STATUS, codes.LOAN_STATUS_FALLBACK).alias(
            "loan_status_update"
        ),
    ]


def stg_transactions(
    bank_transactions: DataFrame,
    type_codes: Mapping[str, str] = codes.TRANSACTION_TYPES,
) -> DataFrame:
    """Cleaned postings. ``type_codes`` lets a caller add direction codes."""
    return latest_by_key(bank_transactions, "trans_id", reduce_first=False).select(*stg_transaction_columns(type_codes))


def stg_transaction_columns(type_codes: Mapping[str, str] = codes.TRANSACTION_TYPES):
    """Posting columns after cleaning, for use on any posting rows (current or of a batch)."""
    return [
        F.col("trans_id").alias("transaction_id"),
        "account_id",
        parse_yymmdd(F.col("date")).alias("transaction_date"),
        decode_codes(F.col("type"), type_codes, codes.TRANSACTION_TYPE_FALLBACK).alias(
            "transaction_type"
        ),
        decode_codes(
            F.col("operation"), codes.TRANSACTION_OPERATIONS, codes.TRANSACTION_OPERATION_FALLBACK
        ).alias("transaction_operation"),
        F.col("amount").alias("transaction_amount"),
        F.col("balance").alias("account_balance_after_transaction"),
        decode_codes(
            F.col("k_symbol"),
            codes.TRANSACTION_CHARACTERISATIONS,
            codes.TRANSACTION_CHARACTERISATION_FALLBACK,
        ).alias("transaction_characterisation"),
        F.col("bank").alias("bank_code"),
        F.col("account").alias("partner_account_id"),
    ]
