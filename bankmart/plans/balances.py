"""Closing balances examined: restated after their first publication, and calculated from amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.expressions import parse_yymmdd
from bankmart.operators import scd2
from bankmart.operators.latest import batch_versions, latest_by_key

CREDIT_CODE, DEBIT_CODES = "PRIJEM", ("VYDAJ", "VYBER")
PIECE_IDS = 1_000_000  # posting ids in one piece of an account


def closing_balance_restatements(bank_transactions: DataFrame) -> DataFrame:
    """Account days whose closing balance changed after the batch that first published it.

    A posting counts from the batch that sent it until a later one replaces it.
    Of all postings with the same account, day and life only the highest id can
    ever close the day, so each account day keeps at most one row per pair of
    batches, however busy the account is. Postings that were never replaced
    need only a running maximum; the few others are set against the batches
    that touched their day while they counted.
    """
    # Partitioned once for both steps over a posting's versions.
    rows = bank_transactions.select("trans_id", "account_id", "date", "balance", "loaded_at", "line_no").repartition("trans_id")
    lives = scd2.intervals(batch_versions(rows, "trans_id"), "trans_id").select(
        "account_id", parse_yymmdd(F.col("date")).alias("accounting_date"), scd2.VALID_FROM, scd2.VALID_TO, F.struct("trans_id", "balance").alias("top")
    )
    day = ["account_id", "accounting_date"]
    lives = lives.where("accounting_date is not null").groupBy(*day, scd2.VALID_FROM, scd2.VALID_TO).agg(F.max("top").alias("top"))

    of_day = Window.partitionBy(*day)
    touched = F.array_union(F.collect_set(scd2.VALID_FROM).over(of_day), F.collect_set(scd2.VALID_TO).over(of_day))
    lives = lives.withColumn("batches", touched).where(F.size("batches") > 1)
    started, ended, top = F.col(scd2.VALID_FROM), F.col(scd2.VALID_TO), F.col("top")
    none = F.lit(None).cast(lives.schema["top"].dataType)
    while_counted = F.filter("batches", lambda at: (at >= started) & (at < ended))
    states = F.when(ended.isNull(), F.array(F.struct(started.alias("at"), top.alias("lasting"), none.alias("passing")))).otherwise(
        F.concat(
            F.transform(while_counted, lambda at: F.struct(at.alias("at"), none.alias("lasting"), top.alias("passing"))),
            F.array(F.struct(ended.alias("at"), none.alias("lasting"), none.alias("passing"))),
        )
    )
    by_time = Window.partitionBy(*day).orderBy("at")
    closing = (
        lives.select(*day, F.inline(states))
        .groupBy(*day, "at")
        .agg(F.max("lasting").alias("lasting"), F.max("passing").alias("passing"))
        .select(*day, "at", F.greatest(F.max("lasting").over(by_time), "passing")["balance"].alias("balance"))
    )
    changed = F.lag("at").over(by_time).isNotNull() & ~F.col("balance").eqNullSafe(F.lag("balance").over(by_time))
    return (
        closing.withColumn("changed", changed)
        .groupBy(*day)
        .agg(
            F.min("at").alias("first_published_at"),
            F.min_by("balance", "at").alias("first_balance"),
            F.count_if("changed").alias("restatements"),
            F.max(F.when(F.col("changed"), F.col("at"))).alias("last_restated_at"),
            F.max_by("balance", "at").alias("final_balance"),
        )
        .where("restatements > 0")
    )


def calculated_closing_balance(bank_transactions: DataFrame, piece_ids: int = PIECE_IDS) -> DataFrame:
    """Closing balance of every account day calculated from amounts, and how far the recorded one is from it.

    Credits count up, debits down, other postings not at all. An undated
    posting falls on the day of the dated one before it, or else of the one
    after it. The starting balance follows from the first posting that has a
    balance.

    An account's postings are worked on in pieces of ``piece_ids`` ids, so a
    busy account is spread over many tasks. Each piece is reduced to one row
    per day; only these rows are put in order over the whole account.
    """
    rows = latest_by_key(bank_transactions.select("trans_id", "account_id", "date", "type", "amount", "balance", "loaded_at", "line_no"), "trans_id")
    amount = F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))
    effect = F.when(F.col("type") == CREDIT_CODE, amount).when(F.col("type").isin(*DEBIT_CODES), -amount)
    rows = rows.select(
        "account_id",
        "trans_id",
        parse_yymmdd(F.col("date")).alias("day"),
        F.coalesce(effect, F.lit(0).cast("decimal(18,2)")).alias("effect"),
        "balance",
        F.floor(F.col("trans_id") / piece_ids).alias("piece"),
    )
    piece = ["account_id", "piece"]
    in_piece = Window.partitionBy(*piece).orderBy("trans_id")
    rows = rows.withColumn("on", F.last("day", True).over(in_piece))  # null before the piece's first dated posting
    before = Window.partitionBy(*piece, "on").orderBy("trans_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("balance_seen", F.count("balance").over(before) > 0)
    dated = F.when(F.col("day").isNotNull(), F.struct("trans_id", "day"))
    days = rows.groupBy(*piece, "on").agg(
        F.min("trans_id").alias("first_id"),
        F.sum("effect").alias("effect"),
        F.sum(F.when(~F.col("balance_seen"), F.col("effect"))).alias("until_balance"),
        F.min_by("balance", F.when(F.col("balance").isNotNull(), F.col("trans_id"))).alias("first_balance"),
        F.max(F.struct("trans_id", "balance"))["balance"].alias("recorded_balance"),
        F.min(dated).alias("first_dated"),
        F.max(dated).alias("last_dated"),
    )

    by_piece = Window.partitionBy("account_id").orderBy("piece")
    earlier = F.max("last_dated").over(by_piece.rangeBetween(Window.unboundedPreceding, -1))["day"]
    later = F.min("first_dated").over(by_piece.rangeBetween(0, Window.unboundedFollowing))["day"]
    days = days.withColumn("accounting_date", F.coalesce("on", earlier, later)).where("accounting_date is not null")
    by_day = Window.partitionBy("account_id").orderBy("accounting_date", "first_id")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("total", F.sum("effect").over(upto))
    start = F.col("first_balance") - F.col("until_balance") - (F.col("total") - F.col("effect"))
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.select(
        "account_id",
        "accounting_date",
        (F.first(start, True).over(whole) + F.col("total")).cast("decimal(38,2)").alias("calculated_balance"),
        "recorded_balance",
        F.lead("accounting_date").over(by_day).alias("next"),
    )
    last_of_day = F.col("next").isNull() | (F.col("next") > F.col("accounting_date"))
    return days.where(last_of_day).select(
        "account_id",
        "accounting_date",
        "calculated_balance",
        "recorded_balance",
        (F.col("recorded_balance") - F.col("calculated_balance")).cast("decimal(38,2)").alias("difference"),
    )
