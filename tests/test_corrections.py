"""Withdrawn load batches: what changes, and what is stored afterwards, against SQL over the rows left."""

import datetime as dt

import pytest

from bankmart import jobs
from bankmart.plans.publish import ANALYTICS_DB
from bankmart.plans.sql import reference_sql
from bankmart.session import source_warehouse
from bankmart.sources.history_store import HistoryStore

from .helpers import RAW_TABLES, duck, normalize

HISTORIES = ("dim_client_district_historical", "fact_loan_event")


@pytest.fixture(scope="module")
def twice(spark, sf001):
    """The job's result, run twice over the same tables."""
    return [{r["result_name"]: tuple(r)[1:] for r in jobs.withdraw_load_batches(spark, sf001).collect()} for _ in range(2)]


def without_batches(tables_dir):
    con = duck(tables_dir)
    for name in RAW_TABLES:
        if "loaded_at" in [c[0] for c in con.execute(f"DESCRIBE {name}").fetchall()]:
            kept = "loaded_at < TIMESTAMPTZ '1996-01-01 00:00:00+00' OR loaded_at >= TIMESTAMPTZ '1996-04-01 00:00:00+00'"
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet') WHERE {kept}")
    return con


def test_changes_and_stored_rows_match_sql(spark, sf001, twice):
    assert twice[0] == twice[1] and len(twice[0]) == 10
    whole, left = duck(sf001), without_batches(sf001)
    root = f"{source_warehouse(spark, sf001)}/corrected"
    for name, found in twice[0].items():
        before, after = (normalize(con.execute(reference_sql(name)).fetchall()) for con in (whole, left))
        changed = (before.total(), after.total(), (before - after).total(), (after - before).total())
        assert found == changed, name
        stored = HistoryStore(spark, f"{root}/{name}").read() if name in HISTORIES else spark.table(f"{ANALYTICS_DB}_corrected.{name}")
        assert normalize(stored.collect()) == after, name
    assert twice[0]["fact_transaction"][2] > 0 and twice[0]["fact_loan_event"][2] > 0


def test_later_runs_build_on_the_replaced_history(spark, tmp_path):
    """Made-up batches 1 to 3; the second is taken back, then a fourth comes."""
    def take(how, rows):
        log = spark.createDataFrame(rows, "id long, v string, day int").selectExpr("id", "v", "timestamp_seconds(day * 86400) AS _run_at")
        return how(log, "id", ["v"], ["v"], log.select("_run_at"))

    store = HistoryStore(spark, str(tmp_path / "history"))
    rows = [(1, "a", 1), (1, "b", 2), (2, "x", 3)]
    assert take(store.take_in, rows).where("valid_to is null").count() == 2
    left = take(store.replace, [rows[0], rows[2]])
    assert sorted((r["id"], r["v"], r["valid_to"]) for r in left.collect()) == [(1, "a", None), (2, "x", None)]
    later = take(store.take_in, [rows[0], rows[2], (2, "y", 4)])
    assert sorted((r["id"], r["v"], r["valid_to"] is None) for r in later.collect()) == [(1, "a", True), (2, "x", False), (2, "y", True)]
    assert take(store.replace, []).count() == 0
