"""Runnable jobs: each takes a session and the folder of raw tables.

These are the entry points a scheduler calls. Each reads the raw tables under
``tables_dir`` (``<name>.parquet``), runs one model or report over all of
their rows and returns the result as a lazy DataFrame. Mart jobs also replace
the mart's stored table, as the nightly model run does.
"""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.plans import anonymity, balances, corrections, estimates, forecast, history, loan_model, quality, refresh, reports, risk, segments, staging, timelines
from bankmart.plans.models import Models
from bankmart.plans.publish import ANALYTICS_DB, publish_table
from bankmart.session import source_warehouse
from bankmart.sources import archives, loader
from bankmart.sources.history_store import HistoryStore
from bankmart.sources.tables import RawTables


def _models(spark: SparkSession, tables_dir: str) -> Models:
    return Models.at(spark, tables_dir)


# --- current rows of the raw logs -------------------------------------------

def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row of every posting id (latest batch, then highest line); copies count once."""
    return staging.latest_transactions(RawTables(spark, tables_dir).bank_transactions)


def latest_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row of every client id."""
    return staging.latest_clients(RawTables(spark, tables_dir).bank_clients)


def latest_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row of every loan id."""
    return staging.latest_loans(RawTables(spark, tables_dir).loans)


def permanent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current standing orders, purpose codes left as delivered."""
    return staging.permanent_orders(RawTables(spark, tables_dir).standing_orders)


def map_district_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District file's opaque A1..A16 text columns as sixteen named, typed columns."""
    return staging.map_district_headers(RawTables(spark, tables_dir).bank_districts)


# --- staging views ------------------------------------------------------------

def stg_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accounts with decoded statement frequency and parsed opening date."""
    return _models(spark, tables_dir).stg_accounts


def stg_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clients with sex and date of birth decoded from the birth number."""
    return _models(spark, tables_dir).stg_clients


def stg_credit_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cards, renamed, with the issue date without its time of day."""
    return _models(spark, tables_dir).stg_credit_cards


def stg_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District demographics under descriptive names, with the entrepreneur ratio."""
    return _models(spark, tables_dir).stg_districts


def stg_dispositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current client-to-account links with their role."""
    return _models(spark, tables_dir).stg_dispositions


def stg_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current loans with grant date and decoded status."""
    return _models(spark, tables_dir).stg_loans


def stg_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current postings with parsed date and decoded type, operation and purpose."""
    return _models(spark, tables_dir).stg_transactions


# --- marts (each replaces its stored table) -----------------------------------

def _mart_location(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{source_warehouse(spark, tables_dir)}/{ANALYTICS_DB}/{name}"


def _mart(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build one mart and replace its stored table in the source's warehouse folder."""
    df = getattr(_models(spark, tables_dir), name)
    return publish_table(df, name, location=_mart_location(spark, tables_dir, name))


def dim_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account dimension; replaces its stored table."""
    return _mart(spark, tables_dir, "dim_account")


def dim_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client dimension with home district name, keeping clients of unknown districts; replaces its table."""
    return _mart(spark, tables_dir, "dim_client")


def dim_credit_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card dimension with the open-ended expiry date; replaces its table."""
    return _mart(spark, tables_dir, "dim_credit_card")


def dim_demographic_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District dimension with the total number of municipalities; replaces its table."""
    return _mart(spark, tables_dir, "dim_demographic_district")


def dim_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client-to-account bridge, all roles; replaces its table."""
    return _mart(spark, tables_dir, "dim_disposition")


def fact_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings attributed to the account owner and the owner's current district; replaces its table."""
    return _mart(spark, tables_dir, "fact_transaction")


def fact_daily_account_closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, day and owner district: postings, closing balance, gross and net flow; replaces its table."""
    return _mart(spark, tables_dir, "fact_daily_account_closing_balance")


def fact_district_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployment and crimes per district for 1995 and 1996 in long form; replaces its table."""
    return _mart(spark, tables_dir, "fact_district_statistic")


# --- activity reports ---------------------------------------------------------

def monthly_account_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly postings, credits, withdrawals and other amounts per account."""
    return reports.monthly_account_turnover(_models(spark, tables_dir).stg_transactions)


def district_monthly_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly active accounts, postings and net flow per owner district."""
    return reports.district_monthly_net_flow(
        _models(spark, tables_dir).fact_daily_account_closing_balance
    )


def client_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: owned and co-held accounts, cards, loans and the balance of owned accounts."""
    m = _models(spark, tables_dir)
    return reports.client_portfolio(
        m.dim_client, m.dim_disposition, m.dim_credit_card, m.stg_loans, m.stg_transactions
    )


def loan_portfolio_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan book by owner district and status."""
    m = _models(spark, tables_dir)
    return reports.loan_portfolio_by_district(m.stg_loans, m.dim_disposition, m.dim_client)


def month_end_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance of every account at the end of each month with postings."""
    return reports.month_end_balances(_models(spark, tables_dir).stg_transactions)


def top_accounts_by_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounts with the largest gross turnover per owner district and year."""
    return reports.top_accounts_by_turnover(
        _models(spark, tables_dir).fact_daily_account_closing_balance
    )


def standing_order_commitments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standing orders, amounts and partner banks per account and purpose."""
    return reports.standing_order_commitments(_models(spark, tables_dir).permanent_orders)


def card_issuance_by_district_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards issued per holder's district, year and card type."""
    m = _models(spark, tables_dir)
    return reports.card_issuance_by_district_year(m.dim_credit_card, m.dim_disposition, m.dim_client)


def client_age_at_account_opening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each account owner when the account was opened."""
    m = _models(spark, tables_dir)
    return reports.client_age_at_account_opening(m.dim_account, m.dim_disposition, m.dim_client)


def loan_payment_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For running loans, the monthly payment against the account's average monthly credits."""
    m = _models(spark, tables_dir)
    return reports.loan_payment_burden(m.stg_loans, m.stg_transactions)


def transaction_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly counts and amounts by decoded type, operation and purpose."""
    return reports.transaction_mix(_models(spark, tables_dir).stg_transactions)


def partner_bank_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly money flow to and from each partner bank."""
    return reports.partner_bank_flows(_models(spark, tables_dir).stg_transactions)


def negative_balance_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive postings that left an account overdrawn."""
    return reports.negative_balance_spells(_models(spark, tables_dir).stg_transactions)


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: first and last posting, active days and the longest idle gap."""
    m = _models(spark, tables_dir)
    return reports.account_activity_summary(m.dim_account, m.stg_transactions)


def district_activity_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and postings per branch district against population and unemployment."""
    m = _models(spark, tables_dir)
    return reports.district_activity_per_capita(m.stg_districts, m.dim_account, m.stg_transactions)


def card_spend_by_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly card withdrawals per card type on accounts carrying that type."""
    m = _models(spark, tables_dir)
    return reports.card_spend_by_card_type(m.dim_credit_card, m.dim_disposition, m.stg_transactions)


def daily_balance_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of each account's active span with the last known balance."""
    return reports.daily_balance_filled(_models(spark, tables_dir).stg_transactions)


# --- data quality -------------------------------------------------------------

def balance_chain_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose balance does not follow from the previous balance and their amount."""
    return quality.balance_chain_breaks(_models(spark, tables_dir).latest_transactions)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows whose foreign key has no current parent row."""
    return quality.orphan_references(RawTables(spark, tables_dir))


def account_owner_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts without exactly one owner link, with near-miss role spellings."""
    raw = RawTables(spark, tables_dir)
    return quality.account_owner_anomalies(
        quality.current_rows(raw, "bank_accounts"), quality.current_rows(raw, "dispositions")
    )


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unparseable date text per table and column."""
    return quality.date_parse_failures(RawTables(spark, tables_dir))


def redelivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each raw log is re-sent, corrected and loaded twice."""
    return quality.redelivery_summary(RawTables(spark, tables_dir))


def late_postings_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch, postings first arriving late and the largest lag."""
    return quality.late_postings_by_batch(RawTables(spark, tables_dir).bank_transactions)


def unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw code values outside the code lists, with their counts."""
    return quality.unknown_codes(RawTables(spark, tables_dir))


# --- history ------------------------------------------------------------------

# Reporting moment of the standard point-in-time district report (mid-1996,
# inside the posting period).
DISTRICT_REPORT_AS_OF = dt.datetime(1996, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _history_store(spark: SparkSession, tables_dir: str, name: str) -> HistoryStore:
    return HistoryStore(spark, f"{source_warehouse(spark, tables_dir)}/histories/{name}")


def dim_client_district_historical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of client moves; stored, and brought up to date by the batches it has not seen."""
    store = _history_store(spark, tables_dir, "dim_client_district_historical")
    raw = RawTables(spark, tables_dir)
    return history.store_client_history(store, raw.bank_clients, _models(spark, tables_dir).stg_districts)


def fact_loan_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of loan status with the owner and district at each version's opening; stored likewise."""
    store, raw = _history_store(spark, tables_dir, "fact_loan_event"), RawTables(spark, tables_dir)
    return history.store_loan_history(store, raw.loans, raw.dispositions, raw.bank_clients)


def snapshot_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring both histories up to date; one row per history and batch with the versions it opened and closed."""
    logs = []
    for update in (dim_client_district_historical, fact_loan_event):
        update(spark, tables_dir)
        run_log = _history_store(spark, tables_dir, update.__name__).run_log()
        logs.append(run_log.select(F.lit(update.__name__).alias("history_table"), "*"))
    return logs[0].union(logs[1])


def client_district_on_date(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DISTRICT_REPORT_AS_OF
) -> DataFrame:
    """Each client's district as known at a moment, with the start of that version."""
    raw = RawTables(spark, tables_dir)
    return history.client_district_on_date(
        raw.bank_clients, _models(spark, tables_dir).stg_districts, as_of
    )


def client_move_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly counts of moves between districts from the client history."""
    return history.client_move_matrix(dim_client_district_historical(spark, tables_dir))


def loan_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and mean durations of moves between loan statuses."""
    return history.loan_status_transitions(fact_loan_event(spark, tables_dir))


# --- estimates and groupings ------------------------------------------------------

def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per posting type."""
    return estimates.approx_amount_quantiles(_models(spark, tables_dir).stg_transactions)


def approx_distinct_partners_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct partner accounts per owner district and year."""
    m = _models(spark, tables_dir)
    return estimates.approx_distinct_partners_by_district(m.stg_transactions, m.dim_disposition, m.dim_client)


def approx_monthly_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of accounts with postings in each month."""
    return estimates.approx_monthly_active_accounts(_models(spark, tables_dir).stg_transactions)


def frequent_partner_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner accounts receiving at least 0.01% of remittances to other banks."""
    return estimates.frequent_partner_accounts(_models(spark, tables_dir).stg_transactions)


def client_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households: clients connected through shared accounts."""
    return estimates.client_account_groups(_models(spark, tables_dir).dim_disposition)


# --- received archives ----------------------------------------------------------

def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RawTables(spark, tables_dir).delivery_archives


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack the latest copy of every archive and stage each member as its own file."""
    lines = _received_lines(spark, tables_dir)
    staged = archives.stage_members(lines, f"{source_warehouse(spark, tables_dir)}/staged")
    # Members that only an earlier copy held stay staged, but are not part of the latest one.
    return staged.join(lines.select("archive_name", "member").distinct(), ["archive_name", "member"], "left_semi").select(
        "archive_name", "member", "line_no", "line"
    )


def _received_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loader.write_lines(archives.expand_archives(_archives(spark, tables_dir)), "received-lines")


def read_delivered_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered posting files parsed into typed columns, malformed lines flagged."""
    return loader.read_delivered_transactions(_received_lines(spark, tables_dir))


def delivery_error_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file judged against the 5% malformed-line limit; rejected lines are kept per run."""
    rejected = f"{source_warehouse(spark, tables_dir)}/rejected/{uuid.uuid4().hex[:12]}"
    return loader.delivery_error_budget(_received_lines(spark, tables_dir), rejected)


def load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received archive copy loaded as one batch into the eight raw tables."""
    return loader.load_raw_tables(
        _archives(spark, tables_dir), f"{source_warehouse(spark, tables_dir)}/{loader.RAW_DB}"
    )


# --- whole runs and the loan model ----------------------------------------------

def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all staging views, dimensions and facts; one summary row per model."""
    summary = refresh.build_marts(
        _models(spark, tables_dir), location=f"{source_warehouse(spark, tables_dir)}/{ANALYTICS_DB}"
    )
    return spark.createDataFrame(summary, refresh.SUMMARY_SCHEMA)


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run over one source. Its raw batches, marts and history persist in a folder of their own."""
    return refresh.nightly_refresh(spark, tables_dir, f"{source_warehouse(spark, tables_dir)}/nightly")


def loan_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression predicting unpaid or in-debt loans from account history."""
    m = _models(spark, tables_dir)
    features = loan_model.loan_features(
        staging.latest_loans(RawTables(spark, tables_dir).loans),
        m.stg_transactions, m.dim_disposition, m.dim_client, m.stg_districts,
    )
    return loan_model.train_and_score(features)


def standing_order_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per standing order: matching withdrawals, months with an execution, first and last date."""
    m = _models(spark, tables_dir)
    return reports.standing_order_executions(m.permanent_orders, m.stg_transactions)


def loan_repayment_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan and scheduled month: payment due, loan payments posted, running arrears."""
    m = _models(spark, tables_dir)
    return reports.loan_repayment_schedule(m.stg_loans, m.stg_transactions)


# --- what was true at the time ----------------------------------------------------

def statement_period_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing balance of every account statement, by the account's statement frequency."""
    m = _models(spark, tables_dir)
    return timelines.statement_period_balances(m.dim_account, m.stg_transactions)


def closing_balance_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account days whose closing balance changed after it was first published, by late or corrected postings."""
    return balances.closing_balance_restatements(RawTables(spark, tables_dir).bank_transactions)


def calculated_closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closing balances calculated from posting amounts, against the recorded ones."""
    return balances.calculated_closing_balance(RawTables(spark, tables_dir).bank_transactions)


def account_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts in five segments by how they are used, with the distance to the segment's centre."""
    return segments.account_segments(_models(spark, tables_dir).stg_transactions)


def district_client_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly movement of clients and of the balances they own between districts."""
    m = _models(spark, tables_dir)
    moves = dim_client_district_historical(spark, tables_dir)
    return timelines.district_client_flows(moves, m.dim_disposition, m.stg_transactions)


def loan_features_at_grant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table for loan risk: what was known about the account before each grant."""
    m = _models(spark, tables_dir)
    return timelines.loan_features_at_grant(m.stg_loans, m.dim_account, m.raw.bank_transactions)


def turnover_by_district_then_and_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly turnover by the owner's district when posting and the owner's current district."""
    m = _models(spark, tables_dir)
    moves = dim_client_district_historical(spark, tables_dir)
    return timelines.turnover_by_district_then_and_now(m.stg_transactions, m.dim_disposition, m.dim_client, moves)


# Load batches of the first quarter of 1996.
FAULTY_BATCHES = (dt.datetime(1996, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(1996, 4, 1, tzinfo=dt.timezone.utc))


def withdraw_load_batches(
    spark: SparkSession, tables_dir: str, since: dt.datetime = FAULTY_BATCHES[0], until: dt.datetime = FAULTY_BATCHES[1]
) -> DataFrame:
    """Take back the batches loaded in a period; per mart and history the rows this removed and added.

    The corrected results are stored in a folder and database of their own,
    since the raw logs at hand still hold the batches.
    """
    location = f"{source_warehouse(spark, tables_dir)}/corrected"
    changes = corrections.withdraw_load_batches(RawTables(spark, tables_dir), since, until, location, f"{ANALYTICS_DB}_corrected")
    return spark.createDataFrame(changes, corrections.WITHDRAWN_SCHEMA)


# --- risk, forecasts and data for others --------------------------------------------

def loan_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of loans gone bad by quarter of grant and quarters since."""
    m = _models(spark, tables_dir)
    return risk.loan_vintages(m.stg_loans, fact_loan_event(spark, tables_dir), m.raw.loans)


def unusual_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawals far larger than the account's usual ones in the twelve months before."""
    return risk.unusual_withdrawals(_models(spark, tables_dir).stg_transactions)


def district_cash_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash paid out per district and month, with forecasts up to the month to come."""
    m = _models(spark, tables_dir)
    return forecast.district_cash_forecast(m.dim_account, m.stg_transactions)


def anonymous_client_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client data without ids in which every client looks like at least nine others."""
    m = _models(spark, tables_dir)
    return anonymity.anonymous_client_extract(m.dim_client, m.stg_districts, m.dim_disposition, m.dim_credit_card, m.stg_loans)


def published_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every model under its name; returns what another session reads under these names."""
    root = source_warehouse(spark, tables_dir)
    published = refresh.publish_models(_models(spark, tables_dir), f"{root}/published", f"published_{root.rsplit('-', 1)[1]}")
    return spark.createDataFrame(published, refresh.PUBLISHED_SCHEMA)
