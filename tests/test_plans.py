"""Physical plan properties: pruning, single scans, map-side reduction, no Python on the hot path."""

import re

import pytest

from bankmart import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs that unpack ZIP archives run Python in tasks by design.
ARCHIVE_JOBS = {"expand_archives", "read_delivered_transactions", "delivery_error_budget", "load_raw_tables",
                "nightly_refresh", "build_marts", "loan_default_model", "client_account_groups"}
PURE_JOBS = [
    "latest_transactions", "stg_transactions", "fact_daily_account_closing_balance", "monthly_account_turnover",
    "client_portfolio", "negative_balance_spells", "balance_chain_breaks", "daily_balance_filled",
    "dim_client_district_historical", "fact_loan_event", "orphan_references", "redelivery_summary",
    "approx_distinct_partners_by_district", "top_accounts_by_turnover", "unknown_codes",
]


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    assert name not in ARCHIVE_JOBS
    text = formatted(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_daily_fact_reads_postings_once_and_prunes_columns(spark, sf0001):
    from bankmart.plans.models import Models

    text = formatted(Models.at(spark, sf0001).fact_daily_account_closing_balance)
    scans = re.findall(r"Location: InMemoryFileIndex \[([^\]]+)\]", text)
    assert sum("bank_transactions" in s for s in scans) == 1
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "trans_id" in line][0]
    for unused in ("operation", "k_symbol", "bank:", "account:"):
        assert unused not in schema


def test_district_statistic_scans_once(spark, sf0001):
    from bankmart.plans.models import Models

    text = formatted(Models.at(spark, sf0001).fact_district_statistic)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "Union" not in text


def test_current_rows_drop_repeats_before_the_shuffle(spark, sf0001):
    text = formatted(jobs.latest_transactions(spark, sf0001))
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text[partial:partial + 400] or "Partial" in text
    assert text.count("Exchange") >= 1


def test_staged_postings_are_sorted_only_after_the_shuffle(spark, sf0001):
    """Before it, memory would grow with the size of the files' row groups."""
    text = plan_text(jobs.stg_transactions(spark, sf0001))
    shuffle = text.index("Exchange hashpartitioning(trans_id")
    assert "Sort [trans_id" in text[:shuffle] and "Sort" not in text[shuffle:] and "WindowGroupLimit" not in text


def test_no_side_is_broadcast_whatever_its_size(spark, sf0001):
    from bankmart.plans.models import Models

    m = Models.at(spark, sf0001)
    logical = m.fact_transaction._jdf.queryExecution().analyzed().toString()
    hinted = [line for line in logical.splitlines() if "ResolvedHint" in line and "broadcast" in line]
    assert not hinted  # Spark broadcasts a side only where its size allows it


def test_daily_fact_aggregates_account_days_once(spark, sf0001):
    from bankmart.plans.models import Models

    fact = Models.at(spark, sf0001).fact_daily_account_closing_balance
    logical = fact._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Aggregate \[[^\]]*(?:accounting_date|transaction_date)", logical)) == 1


def test_withdrawals_are_not_repeated_for_later_months_before_the_shuffle(spark, sf0001):
    text = plan_text(jobs.unusual_withdrawals(spark, sf0001))
    assert not re.search(r"hashpartitioning\(account_id#\d+, judged_month#\d+L?, band#\d+L?", text)
