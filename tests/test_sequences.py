"""Chunked ordered scans equal a plain per-account scan for any chunk width."""

import random
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.operators.sequences import previous_row, running_max
from bankmart.plans import quality, reports

WIDTHS = [1, 2, 3, 7, 1 << 20]


def random_postings(seed, n=120):
    rng = random.Random(seed)
    rows, tid = [], 0
    for _ in range(n):
        tid += rng.randint(1, 4)
        account = rng.choice(["1", "2", "3", "100"])
        balance = None if rng.random() < 0.1 else D(rng.randint(-50, 50))
        date = None if rng.random() < 0.05 else f"9601{rng.randint(1, 28):02d}"
        rows.append((tid, account, date, rng.choice(["PRIJEM", "VYDAJ", "VYBER", "X"]), D(rng.randint(0, 9)), balance))
    return rows


def by_account(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r[0]):
        out.setdefault(r[1], []).append(r)
    return out


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), width=st.sampled_from(WIDTHS))
def test_previous_row_and_running_max(spark, seed, width):
    rows = random_postings(seed)
    df = spark.createDataFrame([(r[0], r[1], r[5]) for r in rows], "id long, account string, v decimal(18,2)")
    got = {r["id"]: (r["prev_id"], r["prev_v"]) for r in previous_row(df, "account", "id", ["v"], width=width).collect()}
    best = {r["id"]: r["m"] for r in running_max(df, "account", "id", "v", "m", width=width).collect()}
    for account_rows in by_account(rows).values():
        prev, top = None, None
        for r in account_rows:
            assert got[r[0]] == ((prev[0], prev[5]) if prev else (None, None))
            if r[5] is not None:
                top = r[5] if top is None else max(top, r[5])
            assert best[r[0]] == top
            prev = r


def py_spells(rows):
    out = []
    for account, items in by_account(rows).items():
        run = []
        for r in items + [None]:
            if r is not None and r[5] is not None and r[5] < 0:
                run.append(r)
                continue
            if run:
                dates = [x[2] for x in run]
                out.append((account, run[0][0], run[-1][0], len(run), min(x[5] for x in run), dates[0], dates[-1]))
            run = []
    return sorted(out)


def stg(spark, rows):
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows],
        "transaction_id long, account_id string, date string, t string, transaction_amount decimal(18,2), "
        "account_balance_after_transaction decimal(18,2)",
    )


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("seed", [1, 2])
def test_negative_spells_any_width(spark, seed, width):
    rows = random_postings(seed)
    df = stg(spark, rows).withColumnRenamed("date", "transaction_date")
    got = sorted(tuple(r) for r in reports.negative_balance_spells(df, width=width).collect())
    assert got == [(a, f, last, n, lo, s, e) for a, f, last, n, lo, s, e in py_spells(rows)]


@pytest.mark.parametrize("width", WIDTHS)
def test_chain_breaks_any_width(spark, width):
    rows = random_postings(3)
    df = spark.createDataFrame(
        [(r[0], r[1], r[3], r[4], r[5]) for r in rows],
        "trans_id long, account_id string, type string, amount decimal(18,2), balance decimal(18,2)",
    )
    got = sorted(tuple(r) for r in quality.balance_chain_breaks(df, width=width).collect())
    expected = []
    for account, items in by_account(rows).items():
        for prev, cur in zip(items, items[1:]):
            if cur[3] not in ("PRIJEM", "VYDAJ", "VYBER") or cur[5] is None or prev[5] is None:
                continue
            want = prev[5] + cur[4] if cur[3] == "PRIJEM" else prev[5] - cur[4]
            if cur[5] != want:
                expected.append((account, cur[0], prev[0], want, cur[5]))
    assert got == sorted(expected)
