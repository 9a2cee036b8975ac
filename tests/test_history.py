"""Type 2 history: hand-built cases, the stored run-by-run path and the one-pass replay."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bankmart.operators import scd2
from bankmart.plans import history, staging
from bankmart.sources.history_store import HistoryStore
from bankmart.sources.tables import RawTables

T1 = dt.datetime(1995, 1, 2, 3)
T2 = dt.datetime(1995, 1, 3, 3)
T3 = dt.datetime(1995, 1, 4, 3)

CLIENT_SCHEMA = "client_id long, birth_number string, district_id long, loaded_at timestamp, line_no long"
DISTRICTS = [(1, "North"), (2, "South")]


def districts(spark):
    return spark.createDataFrame(DISTRICTS, "district_id long, district_name string")


def _sort_key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_sort_key)


def test_client_moves_replay(spark):
    clients = spark.createDataFrame(
        [
            (1, "700101", 1, T1, 1),
            (1, "700101", 2, T2, 1),  # moves
            (1, "700101", 1, T3, 1),  # moves back: a third version
            (2, "700101", 2, T1, 1),
            (2, "700101", 2, T2, 2),  # re-sent unchanged: nothing
            (3, "700101", None, T1, 1),
            (3, "700101", 1, T3, 1),  # null to a value is a change
            (4, "700101", 1, T1, 1),
            (4, "700101", 2, T1, 2),  # same batch: the higher line wins
            (4, "700101", 2, T1, 2),  # the same line loaded twice
        ],
        CLIENT_SCHEMA,
    )
    out = history.dim_client_district_historical(clients, districts(spark))
    assert rows(out, "client_id", "district_id", "valid_from", "valid_to") == sorted([
        (1, 1, T1, T2), (1, 1, T3, None), (1, 2, T2, T3),
        (2, 2, T1, None),
        (3, 1, T3, None), (3, None, T1, T3),
        (4, 2, T1, None),
    ], key=_sort_key)


def test_store_runs_equal_replay_and_are_idempotent(spark, tmp_path):
    clients = spark.createDataFrame(
        [(1, "x", 1, T1, 1), (1, "x", 2, T2, 1), (1, "x", 1, T3, 1), (2, "x", 2, T2, 1)],
        CLIENT_SCHEMA,
    )
    d = districts(spark)
    store = HistoryStore(spark, str(tmp_path / "clients"))

    def state(as_of):
        return history.client_snapshot_state(clients, d, as_of)

    for t in (T1, T2, T3):
        store.advance(t, state, "client_id", ["district_id"], history.CLIENT_VALUES)
    before = rows(store.read(), "client_id", "district_id", "valid_from", "valid_to")
    # The same as_of again changes nothing.
    store.advance(T3, state, "client_id", ["district_id"], history.CLIENT_VALUES)
    assert rows(store.read(), "client_id", "district_id", "valid_from", "valid_to") == before
    # An earlier as_of is rejected.
    with pytest.raises(scd2.HistoryError):
        store.advance(T2, state, "client_id", ["district_id"], history.CLIENT_VALUES)
    replayed = history.dim_client_district_historical(clients, d)
    assert before == rows(replayed, "client_id", "district_id", "valid_from", "valid_to")


def test_store_matches_replay_on_real_batches(spark, sf0001, tmp_path):
    raw = RawTables(spark, sf0001)
    d = staging.stg_districts(raw.bank_districts)
    clients = raw.bank_clients
    batches = [r[0] for r in clients.select("loaded_at").distinct().orderBy("loaded_at").limit(6).collect()]
    store = HistoryStore(spark, str(tmp_path / "real"))
    for t in batches:
        store.advance(
            t, lambda a: history.client_snapshot_state(clients, d, a),
            "client_id", ["district_id"], history.CLIENT_VALUES,
        )
    known = clients.where(F.col("loaded_at") <= batches[-1])
    cols = ("client_id", "district_id", "district_name", "valid_from", "valid_to")
    assert rows(store.read(), *cols) == rows(history.dim_client_district_historical(known, d), *cols)


def test_snapshot_rejects_duplicate_keys(spark):
    current = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "client_id long, district_id long, district_name string")
    with pytest.raises(scd2.HistoryError):
        scd2.snapshot(None, current, "client_id", ["district_id"], history.CLIENT_VALUES, T1)


LOAN_SCHEMA = ("loan_id long, account_id string, date string, amount decimal(18,2), duration long, "
               "payments decimal(18,2), status string, loaded_at timestamp, line_no long")
LINK_SCHEMA = "disp_id long, client_id long, account_id string, type string, loaded_at timestamp, line_no long"


def test_loan_history_takes_owner_district_at_opening(spark):
    loans = spark.createDataFrame(
        [
            (1, "10", "940105", D(12000), 12, D(1000), "C", T1, 1),
            (1, "10", "940105", D(12000), 12, D(1000), "D", T2, 1),  # status change
            (2, "20", "960429", D(24000), 24, D(1000), "A", T1, 1),
            (2, "20", "960429", D(25000), 24, D(1000), "A", T2, 1),  # unchecked change: nothing
            (3, "40", "970101", D(3600), 36, D(100), "X", T1, 1),
            (3, "40", "970101", D(3600), 36, D(100), "A", T2, 1),    # null to a value
        ],
        LOAN_SCHEMA,
    )
    links = spark.createDataFrame(
        [(1, 1, "10", "OWNER", T1, 1), (3, 2, "20", "OWNER", T1, 1)], LINK_SCHEMA
    )
    clients = spark.createDataFrame(
        [(1, "x", 1, T1, 1), (1, "x", 2, T2, 1), (2, "x", 2, T1, 1)], CLIENT_SCHEMA
    )
    out = history.fact_loan_event(loans, links, clients)
    assert rows(out, "loan_id", "loan_status_update", "district_id", "valid_from", "valid_to") == sorted([
        (1, "running contract, OK so far", 1, T1, T2),
        (1, "running contract, client in debt", 2, T2, None),
        (2, "contract finished, no problems", 2, T1, None),
        (3, "contract finished, no problems", None, T2, None),
        (3, None, None, T1, T2),
    ], key=_sort_key)
    amounts = {r["loan_id"]: r["amount_granted"] for r in out.where(F.col("loan_id") == 2).collect()}
    assert float(amounts[2]) == 24000.0


def test_loan_of_two_owners_takes_the_lowest_client(spark):
    loans = spark.createDataFrame([(1, "10", "940105", D(1), 12, D(1), "C", T2, 1)], LOAN_SCHEMA)
    links = spark.createDataFrame(
        [(1, 2, "10", "OWNER", T1, 1), (2, 1, "10", "OWNER", T1, 2)], LINK_SCHEMA
    )
    clients = spark.createDataFrame([(1, "x", 7, T1, 1), (2, "x", 8, T1, 1)], CLIENT_SCHEMA)
    out = history.fact_loan_event(loans, links, clients)
    assert rows(out, "primary_client_id", "district_id") == [(1, 7)]
    assert rows(history.loans_with_several_owners(loans, links), "loan_id", "p_from") == [(1, T2)]


def test_batches_in_one_call_or_several(spark, sf0001, tmp_path):
    raw = RawTables(spark, sf0001)
    d = staging.stg_districts(raw.bank_districts)
    steps, whole = HistoryStore(spark, str(tmp_path / "steps")), HistoryStore(spark, str(tmp_path / "whole"))
    for until in ("1996-06-01", "1996-06-01", "1997-06-01", "2000-01-01"):
        known = raw.loans.where(F.col("loaded_at") < until)
        history.store_loan_history(steps, known, raw.dispositions, raw.bank_clients)
        history.store_client_history(HistoryStore(spark, str(tmp_path / "c")), raw.bank_clients.where(F.col("loaded_at") < until), d)
    stored = history.store_loan_history(whole, raw.loans, raw.dispositions, raw.bank_clients)
    replayed = history.fact_loan_event(raw.loans, raw.dispositions, raw.bank_clients)
    assert len(steps._runs()) == 3
    for other in (steps.read(), replayed):
        assert rows(stored, *stored.columns) == rows(other, *stored.columns)
    log = steps.run_log().orderBy("as_of").collect()
    assert log == whole.run_log().orderBy("as_of").collect()
    assert len(log) == raw.loans.select("loaded_at").distinct().count()
    assert log[-1]["open_versions"] == raw.loans.select("loan_id").distinct().count()


def test_loan_that_left_an_account_before_its_second_owner(spark):
    loans = spark.createDataFrame(
        [(1, "10", "940105", D(1), 12, D(1), "C", T1, 1), (1, "20", "940105", D(1), 12, D(1), "D", T2, 1)], LOAN_SCHEMA
    )
    links = spark.createDataFrame(
        [(1, 1, "10", "OWNER", T1, 1), (2, 2, "10", "OWNER", T2, 1), (3, 2, "20", "OWNER", T1, 2)], LINK_SCHEMA
    )
    clients = spark.createDataFrame([(1, "x", 1, T1, 1), (2, "x", 2, T1, 1)], CLIENT_SCHEMA)
    out = history.fact_loan_event(loans, links, clients)
    assert rows(out, "account_id", "district_id", "valid_from") == [("10", 1, T1), ("20", 2, T2)]


def test_store_accepts_aware_and_naive_times(spark, tmp_path):
    clients = spark.createDataFrame([(1, "x", 1, T1, 1)], CLIENT_SCHEMA)
    d = districts(spark)
    store = HistoryStore(spark, str(tmp_path / "tz"))

    def state(t):
        return history.client_snapshot_state(clients, d, t)

    store.advance(T1, state, "client_id", ["district_id"], history.CLIENT_VALUES)
    aware = T1.replace(tzinfo=dt.timezone.utc)
    assert store.advance(aware, state, "client_id", ["district_id"], history.CLIENT_VALUES).count() == 1
    with pytest.raises(scd2.HistoryError):
        store.advance(aware - dt.timedelta(days=1), state, "client_id", ["district_id"], history.CLIENT_VALUES)


@pytest.mark.parametrize("log", ["bank_clients", "loans"])
def test_late_batches_are_named_and_empty_logs_give_empty_histories(spark, sf0001, tmp_path, log):
    """A batch that reaches the log after a later one was stored is an error, never skipped."""
    raw = RawTables(spark, sf0001)

    def store(root, keep):
        place = HistoryStore(spark, str(tmp_path / root))
        if log == "bank_clients":
            return place, history.store_client_history(place, raw.bank_clients.where(keep), staging.stg_districts(raw.bank_districts))
        return place, history.store_loan_history(place, raw.loans.where(keep), raw.dispositions, raw.bank_clients)

    second = raw.get(log).select("loaded_at").distinct().orderBy("loaded_at").limit(2).collect()[1][0]
    late = F.col("loaded_at") == F.lit(second)
    _, stored = store("late", ~late)
    with pytest.raises(scd2.HistoryError, match=f"late batches {second}"):
        store("late", F.lit(True))
    assert store("late", ~late)[1].count() == stored.count()
    place, empty = store("empty", F.lit(False))
    assert empty.columns == stored.columns and empty.count() == 0
    assert place.run_log().count() == 0
    report = history.client_move_matrix if log == "bank_clients" else history.loan_status_transitions
    assert report(empty).count() == 0
