"""How much cash each district's branches will pay out next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.expressions import money_sum, month_start, zero_if_null

CASH_WITHDRAWAL = "withdrawal in cash"
SHOWN = 12  # known months, before the one to come
TREND, LEVEL = 12, 2  # months that the trend and the present level are taken from


def month_weights() -> list[float]:
    """What each earlier month counts in a forecast, the latest first.

    Half of the forecast is the mean of the last LEVEL months, half the
    straight line through the last TREND months, carried on by one month.
    """
    middle = (TREND + 1) / 2
    spread = sum((ago - middle) ** 2 for ago in range(1, TREND + 1))
    line = [1 / TREND + (middle - ago) * middle / spread for ago in range(1, TREND + 1)]
    return [(w + (ago <= LEVEL) / LEVEL) / 2 for ago, w in enumerate(line, 1)]


def district_cash_forecast(dim_account: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Cash paid out per district in the last twelve months and the next, each with its forecast.

    A forecast is a weighted sum of the twelve months before it, so later
    postings never change it. Months without cash withdrawals count as 0.
    """
    cash = stg_transactions.where((F.col("transaction_operation") == CASH_WITHDRAWAL) & F.col("transaction_date").isNotNull())
    # Per account first: the join to districts then moves one row per account and month.
    cash = cash.groupBy("account_id", month_start(F.col("transaction_date")).alias("month")).agg(F.sum("transaction_amount").alias("paid"))
    accounts = dim_account.where("district_id is not null").select("account_id", "district_id")
    paid = cash.join(accounts, "account_id").groupBy("district_id", "month").agg(money_sum(F.col("paid")).alias("paid"))

    latest = paid.agg(F.max("month")).scalar()
    months = accounts.select("district_id").distinct().withColumn("latest", latest).where("latest is not null")
    first = F.add_months("latest", 1 - SHOWN - TREND)
    months = months.select("district_id", "latest", F.explode(F.sequence(first, F.add_months("latest", 1), F.expr("interval 1 month"))).alias("month"))
    filled = months.join(paid, ["district_id", "month"], "left").withColumn("paid", zero_if_null(F.col("paid")))

    by_month = Window.partitionBy("district_id").orderBy("month")
    expected = sum(F.lag(F.col("paid").cast("double"), ago).over(by_month) * w for ago, w in enumerate(month_weights(), 1))
    return (
        filled.withColumn("forecast_amount", F.greatest(expected, F.lit(0.0)))
        .where(F.col("month") > F.add_months("latest", -SHOWN))
        .select("district_id", "month", F.when(F.col("month") <= F.col("latest"), F.col("paid")).alias("actual_amount"), "forecast_amount")
    )
