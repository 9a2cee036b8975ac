"""Cash forecasts: their error on the given tables, and that later postings never change them."""

import datetime as dt

from pyspark.sql import functions as F

from bankmart import jobs
from bankmart.plans.forecast import district_cash_forecast, month_weights
from bankmart.plans.models import Models


def test_forecast_beats_repeating_the_month_before(spark, sf001):
    rows = jobs.district_cash_forecast(spark, sf001).collect()
    months = sorted({r["month"] for r in rows})
    amounts = {(r["district_id"], r["month"]): r["actual_amount"] for r in rows}
    assert len(months) == 13 and len(rows) == 13 * len({r["district_id"] for r in rows})
    assert all((r["actual_amount"] is None) == (r["month"] == months[-1]) and r["forecast_amount"] >= 0 for r in rows)
    # The first month has no month before it in the result, so both errors are taken over the other eleven.
    known = [r for r in rows if months[0] < r["month"] < months[-1]]
    error = sum(abs(r["forecast_amount"] - float(r["actual_amount"])) for r in known)
    before = dict(zip(months[1:], months, strict=False))
    repeated = sum(abs(float(amounts[r["district_id"], before[r["month"]]] - r["actual_amount"])) for r in known)
    assert error <= 0.95 * repeated


def test_forecast_learns_from_earlier_months_alone(spark, sf001):
    m = Models.at(spark, sf001)
    cut = dt.date(1998, 6, 1)
    postings = m.stg_transactions
    changed = postings.withColumn("transaction_amount", F.when(F.col("transaction_date") >= F.lit(cut), F.lit(7).cast("decimal(18,2)")).otherwise(F.col("transaction_amount")))
    whole, other = ({(r["district_id"], r["month"]): r["forecast_amount"] for r in district_cash_forecast(m.dim_account, t).collect() if r["month"] <= cut} for t in (postings, changed))
    assert whole == other and whole


def test_weights_carry_a_straight_line_on():
    assert abs(sum(month_weights()) - 1) < 1e-12
    assert abs(sum(w * -ago for ago, w in enumerate(month_weights(), 1)) + 0.75) < 1e-12  # half at 0, half 1.5 months back


def test_no_cash_gives_no_months(spark, sf001):
    m = Models.at(spark, sf001)
    assert district_cash_forecast(m.dim_account, m.stg_transactions.limit(0)).count() == 0
