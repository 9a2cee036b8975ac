"""Predicting loans that end unpaid or in debt from the account's history.

Labels come from the status codes: 'B' (finished, not paid) and 'D'
(running, in debt) are bad outcomes, 'A' and 'C' good ones; other codes are
left unlabelled. Features describe the account before the loan was granted,
so the model sees nothing the bank did not know at that time:

- postings, credit and debit totals, months with activity;
- lowest and average end-of-month balance, months ending overdrawn;
- the loan's amount, duration and payment, and payment against average
  monthly credits;
- the owner's age and the owner district's 1996 unemployment rate.

Postings are first reduced to one row per account and month (with partial
aggregation), so the join to loans is between account-month and loan tables
and a busy account adds at most one row per month. The model is a Spark ML
logistic regression; rows are split into training and held-out sets by a
hash of the loan id, so the split is the same in every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions import codes
from bankmart.functions.expressions import month_start
from bankmart.operators.owners import account_owners
from bankmart.session import shared_root
from bankmart.plans.reports import age_in_years

BAD_STATUS = ("B", "D")
GOOD_STATUS = ("A", "C")
FEATURES = [
    "postings", "credits", "debits", "active_months", "lowest_month_end", "mean_month_end",
    "overdrawn_months", "amount", "duration", "payments", "payment_to_credit", "owner_age",
    "unemployment_rate",
]
HELD_OUT_BUCKETS = 5  # one loan in five is held out


def loan_features(
    latest_loans: DataFrame,
    stg_transactions: DataFrame,
    dim_disposition: DataFrame,
    dim_client: DataFrame,
    stg_districts: DataFrame,
) -> DataFrame:
    """One row per labelled loan: label, split and the features in :data:`FEATURES`."""
    loans = latest_loans.where(F.col("status").isin(*BAD_STATUS, *GOOD_STATUS)).select(
        "loan_id", "account_id",
        F.try_to_date(F.concat(F.lit("19"), F.substring("date", 1, 6)), "yyyyMMdd").alias("granted"),
        F.col("amount").cast("double").alias("amount"),
        F.col("duration").cast("double").alias("duration"),
        F.col("payments").cast("double").alias("payments"),
        F.col("status").isin(*BAD_STATUS).cast("double").alias("label"),
    )
    amount = F.col("transaction_amount").cast("double")
    t = F.col("transaction_type")
    monthly = (
        stg_transactions.where(F.col("transaction_date").isNotNull())
        .groupBy("account_id", month_start(F.col("transaction_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(t == codes.CREDIT, amount).otherwise(0.0)).alias("credit"),
            F.sum(F.when(t != codes.CREDIT, amount).otherwise(0.0)).alias("debit"),
            F.max_by("account_balance_after_transaction", "transaction_id").cast("double").alias("month_end"),
        )
    )
    history = (
        loans.select("loan_id", "account_id", "granted")
        .join(monthly, "account_id")
        .where(F.col("month") < F.trunc("granted", "month"))
        .groupBy("loan_id")
        .agg(
            F.sum("n").cast("double").alias("postings"),
            F.sum("credit").alias("credits"),
            F.sum("debit").alias("debits"),
            F.count(F.lit(1)).cast("double").alias("active_months"),
            F.min("month_end").alias("lowest_month_end"),
            F.avg("month_end").alias("mean_month_end"),
            F.count(F.when(F.col("month_end") < 0, 1)).cast("double").alias("overdrawn_months"),
        )
    )
    owners = account_owners(dim_disposition, dim_client).groupBy("account_id").agg(
        F.min("primary_client_id").alias("owner_id"), F.min("district_id").alias("owner_district")
    )
    births = dim_client.select(F.col("client_id").alias("owner_id"), "date_of_birth")
    rates = stg_districts.select(
        F.col("district_id").alias("owner_district"), F.col("unemployment_rate_in_96").alias("unemployment_rate")
    )
    split = F.when(F.pmod(F.xxhash64("loan_id"), F.lit(HELD_OUT_BUCKETS)) == 0, "held_out").otherwise("train")
    return (
        loans.join(history, "loan_id", "left")
        .join(owners, "account_id", "left")
        .join(births, "owner_id", "left")
        .join(rates, "owner_district", "left")
        .select(
            "loan_id", "label", split.alias("split"),
            *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("postings", "credits", "debits", "active_months", "overdrawn_months")],
            "lowest_month_end", "mean_month_end", "amount", "duration", "payments",
            F.try_divide(F.col("payments"), F.try_divide(F.col("credits"), F.col("active_months"))).alias(
                "payment_to_credit"
            ),
            age_in_years(F.col("date_of_birth"), F.col("granted")).cast("double").alias("owner_age"),
            "unemployment_rate",
        )
    )


def train_and_score(features: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Fit on the training split; score every loan. Adds ``probability`` and ``prediction``.

    Fitting passes over the features many times, so they are stored first: one
    row per loan, and the postings behind them are read once.
    """
    shared_root(features.sparkSession)  # sets the folder for checkpoints
    features = features.checkpoint()
    imputed = [f"{c}_f" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
    ])
    model = pipeline.fit(features.where(F.col("split") == "train"))
    scored = model.transform(features)
    return scored.select(
        "loan_id", "split", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )
