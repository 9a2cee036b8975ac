"""Whole runs: the model run, the nightly refresh, and the loan model's training."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from bankmart import jobs
from bankmart.plans import loan_model, refresh
from bankmart.plans.models import Models


def test_build_marts_replaces_tables(spark, sf0001, tmp_path):
    models = Models.at(spark, sf0001)
    loc = str(tmp_path / "marts")
    first = refresh.build_marts(models, location=loc)
    second = refresh.build_marts(Models.at(spark, sf0001), location=loc)
    assert first == second
    counts = {name: rows for kind, name, rows in first if kind == "table"}
    assert counts["fact_daily_account_closing_balance"] == models.fact_daily_account_closing_balance.count()
    assert spark.newSession().table("bankmart_analytics.fact_transaction").count() == counts["fact_transaction"]


def test_published_models_are_read_by_name_from_another_session(spark, sf0001):
    first = sorted(jobs.published_models(spark, sf0001).collect())
    assert len(first) == 15 and sum(r["kind"] == "view" for r in first) == 7
    for r in first:
        df = getattr(Models.at(spark, sf0001), r["model_name"])
        assert (r["column_count"], r["row_count"]) == (len(df.columns), df.count())
    assert sorted(jobs.published_models(spark, sf0001).collect()) == first


def test_nightly_refresh_beside_other_runs(spark, sf0001):
    """Loading the same archives and rebuilding the same marts meanwhile changes no result."""
    alone = sorted(jobs.nightly_refresh(spark, sf0001).collect(), key=str)
    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(lambda f=f: f(spark, sf0001).collect()) for f in (jobs.nightly_refresh, jobs.load_raw_tables, jobs.build_marts)]
        refreshed, loaded, built = (run.result() for run in runs)
    assert sorted(refreshed, key=str) == alone
    assert sorted(loaded) == sorted(jobs.load_raw_tables(spark, sf0001).collect())
    assert len(built) == len(jobs.build_marts(spark, sf0001).collect())


def test_nightly_refresh_twice_keeps_history(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    first = {(r["step"], r["name"]): r["rows"] for r in refresh.nightly_refresh(spark, sf0001, root).collect()}
    # A later run without new batches changes no history.
    second = {(r["step"], r["name"]): r["rows"] for r in refresh.nightly_refresh(spark, sf0001, root).collect()}
    assert first[("history", "dim_client_district_historical")] == second[("history", "dim_client_district_historical")]
    assert first[("history", "fact_loan_event")] == second[("history", "fact_loan_event")]
    assert first == second


def test_loan_model_learns_a_planted_signal(spark):
    # Made-up features: bad loans have many overdrawn months, good ones none.
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        row = {f: float((i * 7919 + k * 104729) % 97) for k, f in enumerate(loan_model.FEATURES)}
        row["overdrawn_months"] = 8.0 + i % 3 if bad else float(i % 2)
        rows.append((i, 1.0 if bad else 0.0, "held_out" if i % 5 == 0 else "train", *row.values()))
    schema = "loan_id long, label double, split string, " + ", ".join(f"{f} double" for f in loan_model.FEATURES)
    scored = loan_model.train_and_score(spark.createDataFrame(rows, schema)).where(F.col("split") == "held_out")
    got = scored.collect()
    accuracy = sum(r["label"] == r["prediction"] for r in got) / len(got)
    assert accuracy >= 0.95
    assert all(0.0 <= r["probability"] <= 1.0 for r in got)


def test_loan_model_reads_its_features_once(spark):
    """Made-up features that count how often they are worked out."""
    worked_out = spark.sparkContext.accumulator(0)

    def amount(i: int) -> float:
        worked_out.add(1)
        return float(i % 7)

    rows = spark.range(50).select(
        F.col("id").alias("loan_id"),
        (F.col("id") % 2).cast("double").alias("label"),
        F.when(F.col("id") % 5 == 0, "held_out").otherwise("train").alias("split"),
        *[(F.col("id") * 31 % (k + 5)).cast("double").alias(f) for k, f in enumerate(loan_model.FEATURES) if f != "amount"],
        F.udf(amount, "double")("id").alias("amount"),
    )
    assert len(loan_model.train_and_score(rows).collect()) == 50
    assert worked_out.value <= 100  # storing them may take a second look


def test_loan_model_scores_every_labelled_loan(spark, sf001):
    out = jobs.loan_default_model(spark, sf001).collect()
    loans = Models.at(spark, sf001).raw.loans
    labelled = (
        loans.groupBy("loan_id").agg(F.max_by("status", F.struct("loaded_at", "line_no")).alias("s"))
        .where(F.col("s").isin("A", "B", "C", "D")).count()
    )
    assert len(out) == labelled
    assert {r["split"] for r in out} <= {"train", "held_out"}
