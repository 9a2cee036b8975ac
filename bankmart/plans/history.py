"""History tables: client moves between districts and loan status over time.

Both follow a daily snapshot that runs once per load batch. Rebuilding them
from the raw logs (a backfill) replays every batch in one pass: the state of
each key only changes in batches where the key was sent, so the per-batch
current rows (:func:`batch_versions`) are exactly the states the daily runs
would have seen.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.codes import OWNER
from bankmart.operators import scd2
from bankmart.operators.latest import batch_versions, latest_by_key, rows_as_of
from bankmart.plans import staging
from bankmart.sources.history_store import HistoryStore

log = logging.getLogger(__name__)

CLIENT_VALUES = ["district_id", "district_name"]
LOAN_VALUES = [
    "date_granted",
    "account_id",
    "amount_granted",
    "loan_duration_months",
    "monthly_payments_amount",
    "loan_status_update",
]
LOAN_HISTORY_COLUMNS = ["loan_id", *LOAN_VALUES, "primary_client_id", "district_id"]


def _district_names(stg_districts: DataFrame) -> DataFrame:
    return stg_districts.select("district_id", "district_name")


# --- client moves -------------------------------------------------------------

def client_states(bank_clients: DataFrame, stg_districts: DataFrame) -> DataFrame:
    """The client dimension's (district_id, district_name) as of the end of every batch
    that sent the client."""
    versions = batch_versions(bank_clients, "client_id").select(
        "client_id", "district_id", F.col("loaded_at").alias(scd2.RUN_TIME)
    )
    return versions.join(_district_names(stg_districts), "district_id", "left").select(
        "client_id", *CLIENT_VALUES, scd2.RUN_TIME
    )


def dim_client_district_historical(
    bank_clients: DataFrame, stg_districts: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Type 2 history of each client's home district over every load batch."""
    return scd2.replay(
        history, client_states(bank_clients, stg_districts), "client_id", ["district_id"], CLIENT_VALUES
    )


def client_district_on_date(bank_clients: DataFrame, stg_districts: DataFrame, as_of) -> DataFrame:
    """Each client's home district as known at ``as_of``, with the start of that version."""
    known = rows_as_of(bank_clients, F.lit(as_of).cast("timestamp"))
    history = dim_client_district_historical(known, stg_districts)
    return history.where(F.col(scd2.VALID_TO).isNull()).select(
        "client_id", "district_id", "district_name", F.col(scd2.VALID_FROM).alias("version_from")
    )


def client_move_matrix(history: DataFrame) -> DataFrame:
    """Yearly counts of moves between districts: consecutive versions of a client."""
    w = Window.partitionBy("client_id").orderBy(scd2.VALID_FROM)
    pairs = history.select(
        "client_id",
        F.lag("district_id").over(w).alias("from_district_id"),
        F.col("district_id").alias("to_district_id"),
        F.year(scd2.VALID_FROM).alias("year"),
        F.lag(scd2.VALID_FROM).over(w).alias("_prev"),
    ).where(F.col("_prev").isNotNull())
    return pairs.groupBy("year", "from_district_id", "to_district_id").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("client_id").alias("clients")
    )


# --- loan status --------------------------------------------------------------

def loan_states(loans: DataFrame) -> DataFrame:
    """Cleaned loan columns as of the end of every batch that sent the loan."""
    return batch_versions(loans, "loan_id").select(
        *staging.stg_loan_columns(), F.col("loaded_at").alias(scd2.RUN_TIME)
    )


def owner_intervals(dispositions: DataFrame) -> DataFrame:
    """Periods during which a link was a current exact 'OWNER' link."""
    links = scd2.intervals(batch_versions(dispositions, "disp_id"), "disp_id")
    return links.where(F.col("type") == OWNER).select(
        "disp_id", "account_id", "client_id", scd2.VALID_FROM, scd2.VALID_TO
    )


def client_intervals(bank_clients: DataFrame) -> DataFrame:
    """Periods during which a client's current row carried a given district."""
    return scd2.intervals(batch_versions(bank_clients, "client_id"), "client_id").select(
        "client_id", "district_id", scd2.VALID_FROM, scd2.VALID_TO
    )


def attach_owner_as_of(
    rows: DataFrame, at_col: str, dispositions: DataFrame, bank_clients: DataFrame
) -> DataFrame:
    """Owner (``primary_client_id``) and the owner's district as they were at ``at_col``.

    An as-of join: equi-join on the account (or client), then keep the one
    interval in force at that time. Per key there are only as many intervals
    as the link or client was re-sent.
    """
    owners = owner_intervals(dispositions).alias("o")
    r = rows.alias("r")
    # An account with several owners counts for the one with the lowest id.
    with_owner = (
        r.join(
            owners,
            (F.col("r.account_id") == F.col("o.account_id")) & scd2.valid_at(owners, F.col(f"r.{at_col}")),
            "left",
        )
        .groupBy(*[F.col(f"r.{c}") for c in rows.columns])
        .agg(F.min("o.client_id").alias("primary_client_id"))
    )
    clients = client_intervals(bank_clients).alias("c")
    w = with_owner.alias("w")
    return w.join(
        clients,
        (F.col("w.primary_client_id") == F.col("c.client_id"))
        & scd2.valid_at(clients, F.col(f"w.{at_col}")),
        "left",
    ).select("w.*", F.col("c.district_id").alias("district_id"))


def double_owner_periods(dispositions: DataFrame) -> DataFrame:
    """Periods in which an account had two or more current 'OWNER' links.

    A sweep over link start (+1) and end (-1) events per account, so no pairs
    of links are formed.
    """
    iv = owner_intervals(dispositions)
    events = iv.select("account_id", F.col(scd2.VALID_FROM).alias("t"), F.lit(1).alias("d")).unionByName(
        iv.where(F.col(scd2.VALID_TO).isNotNull()).select(
            "account_id", F.col(scd2.VALID_TO).alias("t"), F.lit(-1).alias("d")
        )
    )
    per_time = events.groupBy("account_id", "t").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("account_id").orderBy("t")
    counted = per_time.withColumn("owners", F.sum("d").over(w)).withColumn(
        "until", F.lead("t").over(w)
    )
    return counted.where(F.col("owners") >= 2).select(
        "account_id", F.col("t").alias("p_from"), F.col("until").alias("p_to")
    )


def loans_with_several_owners(loans: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Periods in which the account that a loan then belonged to had two or more owners."""
    accounts = scd2.intervals(batch_versions(loans, "loan_id"), "loan_id")
    return (
        double_owner_periods(dispositions)
        .join(accounts.select("loan_id", "account_id", scd2.VALID_FROM, scd2.VALID_TO), "account_id")
        .select(
            "loan_id",
            "account_id",
            F.greatest("p_from", scd2.VALID_FROM).alias("p_from"),
            F.least("p_to", scd2.VALID_TO).alias("p_to"),
        )
        .where(F.col("p_to").isNull() | (F.col("p_from") < F.col("p_to")))
    )


def owned_loan_states(loans: DataFrame, dispositions: DataFrame, bank_clients: DataFrame) -> DataFrame:
    """Loan states after every batch, with the owner and the owner's district at that time."""
    return attach_owner_as_of(loan_states(loans), scd2.RUN_TIME, dispositions, bank_clients)


def fact_loan_event(loans: DataFrame, dispositions: DataFrame, bank_clients: DataFrame) -> DataFrame:
    """Type 2 history of loan status; each version carries the owner and district at its opening."""
    versions = scd2.replay(None, loan_states(loans), "loan_id", ["loan_status_update"], LOAN_VALUES)
    versions = attach_owner_as_of(versions, scd2.VALID_FROM, dispositions, bank_clients)
    return versions.select(*LOAN_HISTORY_COLUMNS, scd2.VALID_FROM, scd2.VALID_TO)


def store_client_history(store: HistoryStore, bank_clients: DataFrame, stg_districts: DataFrame, anew: bool = False) -> DataFrame:
    """Take every new client batch into the stored history of client moves and return it; ``anew`` replaces it."""
    take = store.replace if anew else store.take_in
    return take(client_states(bank_clients, stg_districts), "client_id", ["district_id"], CLIENT_VALUES, bank_clients.select("loaded_at"))


def store_loan_history(
    store: HistoryStore, loans: DataFrame, dispositions: DataFrame, bank_clients: DataFrame, anew: bool = False
) -> DataFrame:
    """Take every new loan batch into the stored history of loan status and return it; ``anew`` replaces it.

    Loans whose account has several owners are reported in the log.
    """
    shared = loans_with_several_owners(loans, dispositions).select("loan_id").distinct().count()
    if shared:
        log.warning("%d loans belong to accounts with several owners; the lowest client id counts", shared)
    states = owned_loan_states(loans, dispositions, bank_clients)
    take = store.replace if anew else store.take_in
    return take(states, "loan_id", ["loan_status_update"], LOAN_HISTORY_COLUMNS[1:], loans.select("loaded_at"))


def loan_status_transitions(loan_history: DataFrame) -> DataFrame:
    """Counts and mean duration of moves between consecutive loan status versions."""
    w = Window.partitionBy("loan_id").orderBy(scd2.VALID_FROM)
    pairs = loan_history.select(
        "loan_id",
        F.lag("loan_status_update").over(w).alias("from_status"),
        F.col("loan_status_update").alias("to_status"),
        (
            F.unix_seconds(F.col(scd2.VALID_FROM)) - F.unix_seconds(F.lag(scd2.VALID_FROM).over(w))
        ).alias("_seconds"),
    ).where(F.col("_seconds").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("loan_id").alias("loans"),
        (F.avg("_seconds") / F.lit(86400.0)).alias("mean_days_in_from_status"),
    )


# --- single nightly runs ----------------------------------------------------------

def client_snapshot_state(bank_clients: DataFrame, stg_districts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The client dimension over rows loaded at or before ``as_of``."""
    current = latest_by_key(rows_as_of(bank_clients, F.lit(as_of).cast("timestamp")), "client_id")
    return current.join(_district_names(stg_districts), "district_id", "left").select(
        "client_id", *CLIENT_VALUES
    )
