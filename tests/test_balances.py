"""Balance reports and account segments on built rows; reference SQL covers the given tables."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from bankmart.plans.balances import calculated_closing_balance, closing_balance_restatements
from bankmart.plans.segments import PROFILE, account_profiles, account_segments, scaled
from bankmart.plans.staging import stg_transactions
from bankmart.sources.tables import RawTables

COLUMNS = "trans_id long, account_id string, date string, type string, amount decimal(18,2), balance decimal(18,2), loaded_at timestamp, line_no long"


def built_postings(seed: int, n: int = 400):
    """Random postings of three accounts over few days and batches, many of them sent again, moved or undated."""
    draw = np.random.default_rng(seed)
    rows = []
    for line in range(n):
        balance = None if draw.random() < 0.3 else Decimal(int(draw.integers(-500, 500)))
        date = str(draw.choice(["950101", "950102", "950103", "", "951341", "x"]))
        amount = None if draw.random() < 0.1 else Decimal(int(draw.integers(1, 100)))
        kind = str(draw.choice(["PRIJEM", "VYDAJ", "VYBER", "prijem"]))
        at = dt.datetime(1995, 1, int(draw.integers(2, 12)), 3)
        rows.append((int(draw.integers(0, 150)), str(draw.integers(0, 3)), date, kind, amount, balance, at, line))
    return rows


def _day(text: str):
    return dt.date(1995, int(text[2:4]), int(text[4:6])) if text.startswith("9501") else None


def test_restatements_match_a_replay_batch_by_batch(spark):
    for seed in range(3):
        rows = built_postings(seed)
        current, published, expected = {}, {}, {}
        for at in sorted({r[6] for r in rows}):
            for r in sorted((r for r in rows if r[6] == at), key=lambda r: r[7]):
                current[r[0]] = r
            closing = {}
            for r in sorted(current.values()):
                if _day(r[2]):
                    closing[r[1], _day(r[2])] = r[5]
            for key in closing.keys() | published.keys():
                balance = closing.get(key)
                if key not in published:
                    expected[key] = [at, balance, 0, None]
                elif balance != published[key]:
                    expected[key][2:] = [expected[key][2] + 1, at]
                published[key] = balance
        got = closing_balance_restatements(spark.createDataFrame(rows, COLUMNS)).collect()
        assert {tuple(r[:2]): tuple(r[2:]) for r in got} == {k: (*v, published[k]) for k, v in expected.items() if v[2]}


@pytest.mark.parametrize("piece_ids", [1, 7, 40, 1_000_000])
def test_calculated_balances_do_not_depend_on_pieces(spark, piece_ids):
    rows = built_postings(5)
    latest = {}
    for r in sorted(rows, key=lambda r: (r[6], r[7])):
        latest[r[0]] = r
    expected = {}
    for account in "012":
        mine = sorted(r for r in latest.values() if r[1] == account)
        days = [_day(r[2]) for r in mine]
        if not any(days):
            continue
        dated = [next((d for d in [*reversed(days[: i + 1]), *days[i + 1 :]] if d), None) for i in range(len(days))]
        total, start, by_day = Decimal(0), None, {}
        for day, r in sorted(zip(dated, mine, strict=True), key=lambda x: (x[0], x[1][0])):
            total += (r[4] or 0) * {"PRIJEM": 1, "VYDAJ": -1, "VYBER": -1}.get(r[3], 0)
            if start is None and r[5] is not None:
                start = r[5] - total
            by_day[day] = (total, r[5])
        for day, (total, recorded) in by_day.items():
            expected[account, day] = (start + total, recorded, None if recorded is None else recorded - start - total)
    got = calculated_closing_balance(spark.createDataFrame(rows, COLUMNS), piece_ids).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == expected


def check_segments(postings, found, segments=5):
    """The rules that any right division keeps."""
    profiles = {r["account_id"]: np.array([r[c] for c in PROFILE]) for r in scaled(account_profiles(postings)).collect()}
    got = {r["account_id"]: (r["segment"], r["distance"]) for r in found.collect()}
    assert got.keys() == profiles.keys()
    members, of_profile = defaultdict(list), defaultdict(set)
    for account, (segment, _) in got.items():
        members[segment].append(profiles[account])
        of_profile[tuple(np.round(profiles[account], 9))].add(segment)
    assert sorted(members) == list(range(1, min(segments, len(of_profile)) + 1))
    assert all(len(s) == 1 for s in of_profile.values())
    centres = {k: np.mean(v, axis=0) for k, v in members.items()}
    for account, (segment, distance) in got.items():
        apart = {k: np.linalg.norm(profiles[account] - c) for k, c in centres.items()}
        assert distance == pytest.approx(apart[segment], abs=1e-9)
        assert min(apart.values()) >= 0.99 * apart[segment] - 1e-9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segments_keep_their_rules(spark, request, folder):
    postings = stg_transactions(RawTables(spark, request.getfixturevalue(folder)).bank_transactions)
    check_segments(postings, account_segments(postings))


@pytest.mark.parametrize("kinds", [0, 1, 3, 9])
def test_segments_of_few_profiles(spark, kinds):
    rows = [(f"{k}-{copy}", "credit" if i else "withdrawal", "unknown", Decimal(1)) for k in range(kinds) for copy in range(4) for i in range(k + 1)]
    columns = "account_id string, transaction_type string, transaction_operation string, account_balance_after_transaction decimal(18,2)"
    postings = spark.createDataFrame(rows, columns)
    if kinds:
        check_segments(postings, account_segments(postings))
    else:
        assert account_segments(postings).count() == 0
