"""Approximate reports against exact brute-force answers, within their stated error bounds."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

import pytest

from bankmart import jobs
from bankmart.operators import components
from bankmart.operators.components import connected_components
from bankmart.plans.models import Models


def test_amount_quantiles_rank_error(spark, sf001):
    got = {r["transaction_type"]: r for r in jobs.approx_amount_quantiles(spark, sf001).collect()}
    stg = Models.at(spark, sf001).stg_transactions
    amounts = defaultdict(list)
    for r in stg.select("transaction_type", "transaction_amount").collect():
        amounts[r[0]].append(r[1])
    assert set(got) == set(amounts)
    for t, values in amounts.items():
        values = sorted(v for v in values if v is not None)
        n = len(values)
        assert got[t]["postings"] == len(amounts[t])
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            p = got[t][col]
            assert p in values
            at_or_below = sum(1 for v in values if v <= p)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1, (t, col, at_or_below, q * n)


def test_distinct_partners_within_five_percent(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_partners_by_district(spark, sf001).collect()}
    fact = Models.at(spark, sf001).fact_transaction.where(F.col("transaction_date").isNotNull())
    exact = defaultdict(set)
    for r in fact.select("district_id", F.year("transaction_date"), "partner_account_id").collect():
        exact[(r[0], r[1])]
        if r[2]:
            exact[(r[0], r[1])].add(r[2])
    assert set(got) == set(exact)
    for k, partners in exact.items():
        assert abs(got[k] - len(partners)) <= 0.05 * len(partners), k


def test_monthly_active_accounts_within_two_percent(spark, sf001):
    got = {r[0]: r[1] for r in jobs.approx_monthly_active_accounts(spark, sf001).collect()}
    stg = Models.at(spark, sf001).stg_transactions.where(F.col("transaction_date").isNotNull())
    exact = defaultdict(set)
    for r in stg.select(F.trunc("transaction_date", "month"), "account_id").collect():
        exact[r[0]].add(r[1])
    assert set(got) == set(exact)
    for m, accounts in exact.items():
        assert abs(got[m] - len(accounts)) <= 0.02 * len(accounts), m


def test_frequent_partners_bounds(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in jobs.frequent_partner_accounts(spark, sf001).collect()}
    stg = Models.at(spark, sf001).stg_transactions
    rows = stg.where(
        (F.col("transaction_operation") == "remittance to another bank")
        & F.col("partner_account_id").isNotNull() & (F.col("partner_account_id") != "")
    ).select("bank_code", "partner_account_id").collect()
    exact = Counter((r[0], r[1]) for r in rows)
    n = len(rows)
    for pair, c in exact.items():
        if c >= 0.0001 * n:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.00005 * n
        assert exact[pair] - 0.00005 * n <= est <= exact[pair]


def union_find_components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = defaultdict(list)
    for member, item in links:
        find(member)
        by_item[item].append(member)
    for members in by_item.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for m in parent:
        groups[find(m)].append(m)
    return {m: min(g) for g in groups.values() for m in g}


@pytest.mark.parametrize("one_task_rows", [0, 20, 1_000_000])
def test_components_long_chain(spark, monkeypatch, one_task_rows):
    monkeypatch.setattr(components, "ONE_TASK_ROWS", one_task_rows)
    # A chain 1-2-3-...-12 through accounts, joined last to the smallest id, plus an isolated pair.
    links = [(i, f"a{i}") for i in range(1, 13)] + [(i + 1, f"a{i}") for i in range(1, 12)]
    links += [(50, "z"), (51, "z"), (50, None)]
    df = spark.createDataFrame(links, "client_id long, account_id string")
    got = {r[0]: r[1] for r in connected_components(df, "client_id", "account_id").collect()}
    assert got == union_find_components([(m, i) for m, i in links if i is not None])


def test_client_account_groups_match_union_find(spark, odd):
    out = jobs.client_account_groups(spark, odd).collect()
    links = [(r[0], r[1]) for r in Models.at(spark, odd).dim_disposition.select("client_id", "account_id").collect()]
    expected = union_find_components(links)
    assert {r["client_id"]: r["group_id"] for r in out} == expected
    sizes = Counter(expected.values())
    accounts = defaultdict(set)
    for m, a in links:
        accounts[expected[m]].add(a)
    for r in out:
        assert r["group_size"] == sizes[r["group_id"]]
        assert r["group_accounts"] == len(accounts[r["group_id"]])
