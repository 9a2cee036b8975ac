"""Staging models as permanent views: Spark SQL over the raw tables' files.

A view stores its text in the catalog, not rows, so every application that
shares the catalog reads the current raw logs through it. The codes are those
of :mod:`bankmart.functions.codes`; the tests hold each view against the model
of the same name in :mod:`bankmart.plans.staging`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from bankmart.functions import codes
from bankmart.plans.staging import DISTRICT_HEADERS, MISSING_NUMBER
from bankmart.sources.tables import RAW_LOG_KEYS, table_path


def _text(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _decoded(column: str, mapping: Mapping[str, str], fallback: str | None) -> str:
    cases = " ".join(f"WHEN {_text(code)} THEN {_text(label)}" for code, label in mapping.items())
    return f"CASE {column} {cases} ELSE {_text(fallback)} END"


def _date(column: str) -> str:
    head = f"substring({column}, 1, 6)"
    return f"CASE WHEN {head} RLIKE '^[0-9]{{6}}$' THEN try_to_date(concat('19', {head}), 'yyyyMMdd') END"


def _current(source: str, key: str) -> str:
    newest_first = f"row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC, line_no DESC)"
    return f"(SELECT *, {newest_first} AS nth FROM {source}) WHERE nth = 1"


def _headers(source: str) -> str:
    """The district file under its column names, numbers read from text."""

    def value(column: str, kind: str) -> str:
        if kind == "string":
            return f"CAST({column} AS STRING)"
        text = f"trim(CAST({column} AS STRING))"
        return f"try_cast(CASE WHEN {text} NOT IN ('', '{MISSING_NUMBER}') THEN CAST({column} AS STRING) END AS {kind})"

    columns = ", ".join(f"{value(column, kind)} AS {name}" for column, name, kind in DISTRICT_HEADERS)
    return f"(SELECT {columns} FROM {source})"


BIRTH_PART = "substring(birth_number, {}, 2)"
YEAR, MONTH, DAY = (BIRTH_PART.format(i) for i in (1, 3, 5))
BIRTH_MONTH = f"try_cast({MONTH} AS INT)"  # women have 50 added

# Raw table and selected columns of each view.
STAGING_VIEWS = {
    "stg_accounts": (
        "bank_accounts",
        f"""account_id, district_id,
    {_decoded("frequency", codes.STATEMENT_FREQUENCY, codes.STATEMENT_FREQUENCY_FALLBACK)} AS statement_issue_frequency,
    {_date("date")} AS date_created""",
    ),
    "stg_clients": (
        "bank_clients",
        f"""client_id, district_id,
    CASE WHEN {MONTH} RLIKE '^[0-9]{{2}}$' AND {BIRTH_MONTH} > 50 THEN 'F' ELSE 'M' END AS sex,
    CASE WHEN substring(birth_number, 1, 6) RLIKE '^[0-9]{{6}}$' THEN try_to_date(
        concat('19', {YEAR}, lpad(CAST({BIRTH_MONTH} - IF({BIRTH_MONTH} > 50, 50, 0) AS STRING), 2, '0'), {DAY}), 'yyyyMMdd')
    END AS date_of_birth""",
    ),
    "stg_credit_cards": (
        "cards",
        f"card_id AS credit_card_id, disp_id AS disposition_id, type AS credit_card_type, {_date('issued')} AS date_of_issue",
    ),
    "stg_districts": (
        "bank_districts",
        """district_id, district_name, region, num_inhabitants AS number_of_inhabitants,
    num_municipalities_less_499 AS number_of_municipalities_fewer_than_499_inhabitants,
    num_municipalities_500_1999 AS number_of_municipalities_between_500_and_1999_inhabitants,
    num_municipalities_2000_9999 AS number_of_municipalities_between_2000_and_9999_inhabitants,
    num_municipalities_gt_10000 AS number_of_municipalities_greater_than_10000_inhabitants,
    num_cities AS number_of_cities, urban_ratio, average_salary,
    unemployment_rate_95 AS unemployment_rate_in_95, unemployment_rate_96 AS unemployment_rate_in_96,
    CAST(entrepreneurs_per_1000 AS DOUBLE) / 1000.0D AS ratio_of_enterpreneurs,
    num_crimes_95 AS number_of_committed_crimes_in_95, num_crimes_96 AS number_of_committed_crimes_in_96""",
    ),
    "stg_dispositions": ("dispositions", "disp_id AS disposition_id, client_id, account_id, type"),
    "stg_loans": (
        "loans",
        f"""loan_id, {_date("date")} AS date_granted, account_id, amount AS amount_granted,
    duration AS loan_duration_months, payments AS monthly_payments_amount,
    {_decoded("status", codes.LOAN_STATUS, codes.LOAN_STATUS_FALLBACK)} AS loan_status_update""",
    ),
    "stg_transactions": (
        "bank_transactions",
        f"""trans_id AS transaction_id, account_id, {_date("date")} AS transaction_date,
    {_decoded("type", codes.TRANSACTION_TYPES, codes.TRANSACTION_TYPE_FALLBACK)} AS transaction_type,
    {_decoded("operation", codes.TRANSACTION_OPERATIONS, codes.TRANSACTION_OPERATION_FALLBACK)} AS transaction_operation,
    amount AS transaction_amount, balance AS account_balance_after_transaction,
    {_decoded("k_symbol", codes.TRANSACTION_CHARACTERISATIONS, codes.TRANSACTION_CHARACTERISATION_FALLBACK)} AS transaction_characterisation,
    bank AS bank_code, account AS partner_account_id""",
    ),
}


def create_staging_views(spark: SparkSession, tables_dir: str, database: str) -> None:
    """Replaces the seven views of ``database`` by ones over the raw tables in ``tables_dir``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, (table, columns) in STAGING_VIEWS.items():
        source = f"parquet.`{table_path(tables_dir, table)}`"
        rows = _current(source, RAW_LOG_KEYS[table]) if table in RAW_LOG_KEYS else _headers(source)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM {rows}")
