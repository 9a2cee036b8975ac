"""Taking back faulty load batches: marts and histories as if the batches had never come."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.operators.owners import account_owners
from bankmart.plans import history, staging
from bankmart.plans.models import DIMENSIONS, FACTS, Models
from bankmart.plans.publish import publish_table
from bankmart.sources.history_store import HistoryStore
from bankmart.sources.tables import RawTables, WithoutBatches

WITHDRAWN_SCHEMA = "result_name string, rows_before bigint, rows_after bigint, removed bigint, added bigint"


def row_changes(before: DataFrame, after: DataFrame) -> tuple[int, int, int, int]:
    """Rows before and after, rows before without an equal one after, and the reverse.

    Equal rows agree in all columns, nulls included, and pair off one to one.
    """
    sides = [df.withColumn("_before", F.lit(n)).withColumn("_after", F.lit(1 - n)) for df, n in ((before, 1), (after, 0))]
    rows = sides[0].unionByName(sides[1]).groupBy(*before.columns).agg(F.sum("_before").alias("b"), F.sum("_after").alias("a"))
    removed, added = F.greatest(F.col("b") - F.col("a"), F.lit(0)), F.greatest(F.col("a") - F.col("b"), F.lit(0))
    return tuple(n or 0 for n in rows.agg(F.sum("b"), F.sum("a"), F.sum(removed), F.sum(added)).first())


def store_postings(left: WithoutBatches, table: str) -> DataFrame:
    """Cleaned postings current ``before`` the withdrawal, ``after`` it or both, stored in buckets by account as ``table``.

    Whole rows are shuffled once, by account, where all marts need them. Which
    of a posting's lines is current takes only keys to find out; lines that are
    not current on both sides are then marked by a row of keys beside them.
    """
    spark, log = left.spark, left.raw.bank_transactions
    line = ["account_id", "trans_id", "loaded_at", "line_no"]
    version, of_id = F.struct("loaded_at", "line_no"), Window.partitionBy("trans_id")
    current = {
        "before": version.eqNullSafe(F.max(version).over(of_id)),
        "after": left.stays() & version.eqNullSafe(F.max(F.when(left.stays(), version)).over(of_id)),
    }
    marks = log.select(*line).withColumns(current).where(~(F.col("before") & F.col("after"))).withColumn("_mark", F.lit(True))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = log.withColumn("_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True).repartition(buckets, "account_id")
    copies = Window.partitionBy(*line).orderBy(F.desc("_mark"))  # marks come first
    found = rows.withColumns({
        "before": F.coalesce(F.first("before").over(copies), F.lit(True)),
        "after": F.coalesce(F.first("after").over(copies), F.lit(True)),
        "_first": F.coalesce(F.lag("_mark").over(copies), F.lit(True)),
    }).where("NOT _mark AND _first AND (before OR after)")
    found = found.select(*staging.stg_transaction_columns(), "before", "after")
    found.write.bucketBy(buckets, "account_id").sortBy("account_id").saveAsTable(table)
    return spark.table(table)


def changed_owners(whole: Models, left: Models) -> DataFrame:
    """Accounts whose owners, or their districts, differ between two sets of models."""
    sides = [account_owners(m.dim_disposition, m.dim_client).withColumn("_n", F.lit(n)) for m, n in ((whole, 1), (left, -1))]
    rows = sides[0].unionByName(sides[1]).groupBy(*sides[0].columns[:-1]).agg(F.sum("_n").alias("_n"))
    return rows.where("_n != 0").select("account_id").distinct()


def withdraw_load_batches(
    raw: RawTables, since: dt.datetime, until: dt.datetime, location: str, database: str
) -> list[tuple[str, int, int, int, int]]:
    """Replace all marts and both histories by what they are without the batches loaded from ``since`` until ``until``.

    A key falls back to its latest row among those left. Marts are replaced
    whole, in ``database`` and under ``location``; histories get a new edition,
    in which versions are open again that only a withdrawn batch had closed.
    Returns for each result what changed against the one over all rows. A
    second run stores the same rows again.

    Facts on postings are compared only where they can differ: on accounts
    whose owners changed, and for postings, or days with a posting, whose
    current line changed. All other rows are the same on both sides.
    """
    whole = Models(raw)
    left = Models(WithoutBatches(raw, since, until))
    raw.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.postings_{uuid.uuid4().hex[:12]}"
    postings = store_postings(left.raw, table)
    left.stg_transactions = postings.where("after")

    changed = F.col("before") != F.col("after")
    of_day = Window.partitionBy("account_id", "transaction_date")
    owners = changed_owners(whole, left).withColumn("_owners", F.lit(True))
    marked = postings.withColumn("_day", F.max(changed).over(of_day)).join(owners, "account_id", "left")
    can_differ = {"fact_transaction": changed, "fact_daily_account_closing_balance": F.col("_day")}

    out = []
    for name in (*DIMENSIONS, *FACTS):
        stored = publish_table(getattr(left, name), name, database, location=f"{location}/{name}")
        if name not in can_differ:
            out.append((name, *row_changes(getattr(whole, name), stored)))
            continue
        rows = marked.where(can_differ[name] | F.col("_owners"))
        sides = Models(raw), Models(left.raw)
        for side, current in zip(sides, ("before", "after"), strict=True):
            side.stg_transactions = rows.where(current)
        _, _, removed, added = row_changes(*(getattr(side, name) for side in sides))
        after = stored.count()
        out.append((name, after + removed - added, after, removed, added))
    raw.spark.sql(f"DROP TABLE {table}")  # made above, with its files

    moves = history.dim_client_district_historical(raw.bank_clients, whole.stg_districts)
    store = HistoryStore(raw.spark, f"{location}/dim_client_district_historical")
    stored = history.store_client_history(store, left.raw.bank_clients, left.stg_districts, anew=True)
    out.append(("dim_client_district_historical", *row_changes(moves, stored)))

    events = history.fact_loan_event(raw.loans, raw.dispositions, raw.bank_clients)
    store = HistoryStore(raw.spark, f"{location}/fact_loan_event")
    stored = history.store_loan_history(store, left.raw.loans, left.raw.dispositions, left.raw.bank_clients, anew=True)
    out.append(("fact_loan_event", *row_changes(events, stored)))
    return out
