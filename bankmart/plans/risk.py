"""Reports for risk and fraud teams: how loans age, and withdrawals out of line with their account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions import codes
from bankmart.operators import scd2

BAD_STATUSES = (codes.LOAN_STATUS["B"], codes.LOAN_STATUS["D"])
MONTHS_BEFORE = 12
LEAST_EARLIER = 10  # withdrawals that an account must have made to be judged
TIMES_USUAL = 20
BAND = 100  # width of the bands of amounts in which a median is looked for first


def _quarter(date: Column) -> Column:
    """Quarters since year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def _utc_date(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def loan_vintages(stg_loans: DataFrame, loan_history: DataFrame, loans: DataFrame) -> DataFrame:
    """Per quarter of grant and each quarter since: the share of loans that had gone bad by then.

    A loan has gone bad from its first version in default, and stays so if it
    recovers. Ages run to the quarter of the latest batch in ``loans``. Loans
    are counted per quarter of grant and of default before ages are filled in,
    so only quarters are expanded.
    """
    bad = loan_history.where(F.col("loan_status_update").isin(*BAD_STATUSES)).groupBy("loan_id").agg(
        _quarter(_utc_date(F.min(scd2.VALID_FROM))).alias("bad_from")
    )
    granted = stg_loans.where("date_granted is not null").select("loan_id", _quarter(F.col("date_granted")).alias("quarter"))
    counted = granted.join(bad, "loan_id", "left").groupBy("quarter", "bad_from").agg(F.count(F.lit(1)).alias("n"))
    cohorts = counted.groupBy("quarter").agg(F.sum("n").alias("loans"), F.collect_list(F.struct("bad_from", "n")).alias("bad"))
    latest = loans.agg(_quarter(_utc_date(F.max("loaded_at")))).scalar()
    ages = cohorts.withColumn("latest", latest).where("quarter <= latest")
    ages = ages.select("*", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("quarter"))).alias("age_quarters"))
    gone = F.filter("bad", lambda b: b["bad_from"] <= F.col("quarter") + F.col("age_quarters"))
    return ages.select(
        F.make_date(F.floor(F.col("quarter") / 4).cast("int"), F.col("quarter") % 4 * 3 + 1, F.lit(1)).alias("cohort"),
        "age_quarters",
        "loans",
        F.aggregate(gone, F.lit(0).cast("long"), lambda total, b: total + b["n"]).alias("bad_loans"),
    ).withColumn("bad_share", F.col("bad_loans") / F.col("loans"))


def unusual_withdrawals(stg_transactions: DataFrame) -> DataFrame:
    """Withdrawals of over twenty times the median of the account's withdrawals in the twelve months before.

    All withdrawals of an account in one month are held against the same
    median. It is exact, and found in two steps, so that no task holds all
    amounts of a busy account: counts per band of amounts tell in which band
    the median lies, then only the amounts in that band are put in order, and
    only for months with a withdrawal large enough to exceed the limit.
    """
    month = F.year("transaction_date") * 12 + F.month("transaction_date")
    drawn = stg_transactions.where((F.col("transaction_type") == codes.WITHDRAWAL) & F.col("transaction_amount").isNotNull())
    drawn = drawn.where("transaction_date is not null").select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "transaction_amount",
        month.alias("month"),
        F.floor(F.col("transaction_amount") / BAND).cast("long").alias("band"),
    )
    judged = ["account_id", "judged_month"]
    before = F.explode(F.sequence(F.col("judged_month") - MONTHS_BEFORE, F.col("judged_month") - 1))

    # One row per account and month from here on: however busy an account is, it has few of them.
    bands = drawn.groupBy("account_id", "month", "band").agg(F.count(F.lit(1)).alias("n"), F.max("transaction_amount").alias("largest"))
    months = bands.repartition("account_id").groupBy("account_id", "month").agg(
        F.collect_list(F.struct("band", "n")).alias("counts"), F.sum("n").alias("n"), F.max("largest").alias("largest")
    )
    earlier = Window.partitionBy("account_id").orderBy("month").rangeBetween(-MONTHS_BEFORE, -1)
    months = months.select(
        "account_id",
        F.col("month").alias("judged_month"),
        "largest",
        F.sum("n").over(earlier).alias("earlier_withdrawals"),
        F.collect_list("counts").over(earlier).alias("counts"),
    ).where(F.col("earlier_withdrawals") >= LEAST_EARLIER)
    half = F.col("earlier_withdrawals") / 2
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(None).cast("long").alias("band"))

    def reach(found: Column, counted: Column) -> Column:
        upto = found["upto"] + counted["n"]
        return F.struct(upto.alias("upto"), F.coalesce(found["band"], F.when(upto >= half, counted["band"])).alias("band"))

    middle = months.withColumn("band", F.aggregate(F.array_sort(F.flatten("counts")), start, reach)["band"])
    # The median is at least the lower end of its band: other months hold nothing unusual.
    middle = middle.where(F.col("largest") > TIMES_USUAL * BAND * F.col("band"))
    lower = F.filter(F.flatten("counts"), lambda counted: counted["band"] < F.col("band"))
    below = F.aggregate(lower, F.lit(0).cast("long"), lambda total, counted: total + counted["n"])
    middle = middle.select(*judged, "band", "earlier_withdrawals", below.alias("below"), before.alias("month"))

    amounts = drawn.groupBy("account_id", "month", "band", "transaction_amount").agg(F.count(F.lit(1)).alias("n"))
    amounts = amounts.join(middle, ["account_id", "month", "band"]).groupBy(*judged, "earlier_withdrawals", "below", "transaction_amount").agg(F.sum("n").alias("n"))
    reached = F.col("below") + F.sum("n").over(Window.partitionBy(*judged).orderBy("transaction_amount"))
    usual = amounts.withColumn("reached", reached).where(F.col("reached") >= half)
    usual = usual.groupBy(*judged, "earlier_withdrawals").agg(F.min("transaction_amount").alias("usual_amount"))
    return (
        drawn.join(usual.withColumnRenamed("judged_month", "month"), ["account_id", "month"])
        .where(F.col("transaction_amount") > TIMES_USUAL * F.col("usual_amount"))
        .select("transaction_id", "account_id", "transaction_date", "transaction_amount", "earlier_withdrawals", "usual_amount")
    )
