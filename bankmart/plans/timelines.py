"""Reports on what was true at the time: statements, moves, grants and districts of the day.

Postings are reduced to account-days before any join or ordered scan, so a
busy account adds at most one row per calendar day to a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions import codes
from bankmart.functions.expressions import decode_codes, money_sum, month_start, parse_yymmdd, zero_if_null
from bankmart.operators import scd2
from bankmart.operators.latest import batch_versions
from bankmart.operators.owners import account_owners

MONTHLY, WEEKLY, PER_POSTING = codes.STATEMENT_FREQUENCY.values()
BALANCE = "account_balance_after_transaction"
GRANT_WINDOW_DAYS = 180


def _known(value: Column, *order: str) -> Column:
    """``value`` behind its order, or null without a value: the greatest is the last known one."""
    return F.when(value.isNotNull(), F.struct(*order, value.alias("value")))


def statement_period_balances(dim_account: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Every account statement with its opening and closing balance.

    Monthly and weekly (Monday to Sunday) statements run without gaps from the
    first posting's period to the last one's; other accounts get one statement
    per posting, and accounts of unknown frequency none. A balance that is
    missing is carried over from the last known one.
    """
    frequency = F.col("statement_issue_frequency")
    accounts = dim_account.where(frequency.isin(MONTHLY, WEEKLY, PER_POSTING)).select("account_id", frequency)
    dated = stg_transactions.where("transaction_date is not null").select(
        "account_id", "transaction_date", "transaction_id", BALANCE
    )
    days = dated.groupBy("account_id", "transaction_date").agg(
        F.count("*").alias("n"), F.max(_known(F.col(BALANCE), "transaction_date", "transaction_id")).alias("last")
    )
    start = F.when(frequency == MONTHLY, F.trunc("transaction_date", "month"))
    start = start.when(frequency == WEEKLY, F.trunc("transaction_date", "week")).otherwise(F.col("transaction_date"))
    periods = (
        days.join(accounts, "account_id")
        .groupBy("account_id", frequency, start.alias("start"))
        .agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    )
    by_start = Window.partitionBy("account_id").orderBy("start")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.select(
        "*",
        F.max("last").over(before)["value"].alias("opening"),
        F.max("last").over(by_start)["value"].alias("closing"),
        F.lead("start").over(by_start).alias("next"),
        F.min("start").over(before).alias("first"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
    )

    regular = periods.where(frequency != PER_POSTING)
    until = F.coalesce(F.date_sub("next", 1), "start")
    starts = F.when(frequency == MONTHLY, F.expr("sequence(start, coalesce(next - 1, start), interval 1 month)")).otherwise(
        F.sequence("start", until, F.expr("interval 7 days"))
    )
    regular = regular.withColumn("period_start", F.explode(starts))
    first, posted = F.coalesce("first", "start"), F.col("period_start") == F.col("start")
    number = F.when(frequency == MONTHLY, F.months_between("period_start", first)).otherwise(F.datediff("period_start", first) / 7)
    end = F.when(frequency == MONTHLY, F.last_day("period_start")).otherwise(F.date_add("period_start", 6))
    regular = regular.select(
        "account_id",
        (F.round(number) + 1).cast("bigint").alias("statement_no"),
        frequency,
        "period_start",
        end.alias("period_end"),
        F.when(posted, F.col("n")).otherwise(0).alias("postings"),
        F.when(posted, F.col("opening")).otherwise(F.col("closing")).alias("opening_balance"),
        F.col("closing").alias("closing_balance"),
    )

    single = dated.join(
        periods.where(frequency == PER_POSTING).select("account_id", frequency, F.col("start").alias("transaction_date"), "opening", "earlier"),
        ["account_id", "transaction_date"],
    )
    in_day = Window.partitionBy("account_id", "transaction_date").orderBy("transaction_id")
    single = single.select(
        "account_id",
        (F.col("earlier") + F.row_number().over(in_day)).alias("statement_no"),
        frequency,
        F.col("transaction_date").alias("period_start"),
        F.col("transaction_date").alias("period_end"),
        F.lit(1).cast("bigint").alias("postings"),
        F.coalesce(F.last(BALANCE, True).over(in_day.rowsBetween(Window.unboundedPreceding, -1)), "opening").alias("opening_balance"),
        F.coalesce(F.last(BALANCE, True).over(in_day), "opening").alias("closing_balance"),
    )
    return regular.unionByName(single)


def district_client_flows(client_history: DataFrame, dim_disposition: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Monthly clients, and balances of the accounts they own, that moved into and out of each district."""
    by_time = Window.partitionBy("client_id").orderBy(scd2.VALID_FROM)
    moves = client_history.select(
        "client_id",
        F.to_date(scd2.VALID_FROM).alias("day"),
        F.col(scd2.VALID_FROM).alias("moved_at"),
        F.lag("district_id").over(by_time).alias("left"),
        F.col("district_id").alias("entered"),
        F.lag(scd2.VALID_FROM).over(by_time).alias("before"),
    ).where("before is not null")
    owned = dim_disposition.where(F.col("type") == codes.OWNER).select("client_id", "account_id").distinct()
    lookups = moves.select("client_id", "moved_at", "day").join(owned, "client_id")
    days = (
        stg_transactions.where(F.col("transaction_date").isNotNull() & F.col(BALANCE).isNotNull())
        .join(lookups.select("account_id").distinct(), "account_id", "left_semi")
        .groupBy("account_id", F.col("transaction_date").alias("day"))
        .agg(F.max_by(BALANCE, "transaction_id").alias("balance"))
    )
    # Lookups and account-days in one order: a move sees the last balance of an earlier day.
    both = lookups.unionByName(days, allowMissingColumns=True)
    earlier = Window.partitionBy("account_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("day", F.unix_date("day")).withColumn("owned", F.last("balance", True).over(earlier))
    balances = both.where("client_id is not null").groupBy("client_id", "moved_at").agg(F.sum("owned").alias("owned"))
    sides = F.array(
        F.struct(F.col("entered").alias("district_id"), F.lit(1).alias("way")),
        F.struct(F.col("left").alias("district_id"), F.lit(-1).alias("way")),
    )
    ends = moves.join(balances, ["client_id", "moved_at"], "left").select(month_start(F.col("day")).alias("month"), "owned", F.inline(sides))
    into, out = F.col("way") == 1, F.col("way") == -1
    sums = ends.groupBy("district_id", "month").agg(
        F.count(F.when(into, 1)).alias("clients_in"),
        F.count(F.when(out, 1)).alias("clients_out"),
        zero_if_null(money_sum(F.when(into, F.col("owned")))).alias("balance_in"),
        zero_if_null(money_sum(F.when(out, F.col("owned")))).alias("balance_out"),
    )
    return sums.select(
        "district_id", "month", "clients_in", "clients_out",
        (F.col("clients_in") - F.col("clients_out")).alias("net_clients"),
        "balance_in", "balance_out",
        (F.col("balance_in") - F.col("balance_out")).cast("decimal(38,2)").alias("net_balance"),
    )


def loan_features_at_grant(stg_loans: DataFrame, dim_account: DataFrame, bank_transactions: DataFrame) -> DataFrame:
    """Per loan, what the bank had loaded about its account before the day of the grant, and how it turned out."""
    loans = stg_loans.where("date_granted is not null").select("loan_id", "account_id", "date_granted", "loan_status_update")
    granted = F.col("date_granted").cast("timestamp")
    rows = scd2.intervals(batch_versions(bank_transactions, "trans_id"), "trans_id").select(
        "trans_id", "account_id", "amount", "balance", scd2.VALID_FROM, scd2.VALID_TO,
        parse_yymmdd(F.col("date")).alias("day"),
        decode_codes(F.col("type"), codes.TRANSACTION_TYPES, codes.TRANSACTION_TYPE_FALLBACK).alias("kind"),
    )
    recent = F.datediff("date_granted", "day").between(1, GRANT_WINDOW_DAYS)
    known = (
        rows.join(loans.select("loan_id", "account_id", "date_granted"), "account_id")
        .where((F.col(scd2.VALID_FROM) < granted) & (F.col(scd2.VALID_TO).isNull() | (F.col(scd2.VALID_TO) >= granted)))
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("known_postings"),
            F.max_by("balance", "trans_id").alias("last_balance"),
            F.min("balance").alias("lowest_balance"),
            money_sum(F.when(recent & (F.col("kind") == codes.CREDIT), F.col("amount"))).alias("credits"),
            money_sum(F.when(recent & (F.col("kind") == codes.WITHDRAWAL), F.col("amount"))).alias("withdrawals"),
        )
    )
    return (
        loans.join(dim_account.select("account_id", "date_created"), "account_id", "left")
        .join(known, "loan_id", "left")
        .select(
            "loan_id", "account_id", "date_granted",
            F.datediff("date_granted", "date_created").alias("account_age_days"),
            F.coalesce("known_postings", F.lit(0)).cast("bigint").alias("known_postings"),
            "last_balance", "lowest_balance",
            zero_if_null(F.col("credits")).alias("credits"),
            zero_if_null(F.col("withdrawals")).alias("withdrawals"),
            F.col("loan_status_update").isin(codes.LOAN_STATUS["B"], codes.LOAN_STATUS["D"]).alias("went_bad"),
        )
    )


def turnover_by_district_then_and_now(
    stg_transactions: DataFrame, dim_disposition: DataFrame, dim_client: DataFrame, client_history: DataFrame
) -> DataFrame:
    """Yearly turnover by the owner's district on the day of posting and the owner's current one."""
    days = (
        stg_transactions.where("transaction_date is not null")
        .groupBy("account_id", F.col("transaction_date").alias("day"))
        .agg(F.count("*").alias("n"), F.sum("transaction_amount").alias("amount"))
    )
    owners = account_owners(dim_disposition, dim_client).where("primary_client_id is not null")
    owned = days.join(owners.withColumnRenamed("district_id", "district_now"), "account_id")
    # The last version of a day counts from that day on, the first one also before it.
    starts = client_history.groupBy(F.col("client_id").alias("primary_client_id"), F.to_date(scd2.VALID_FROM).alias("start")).agg(
        F.max(F.struct(scd2.VALID_FROM, "district_id"))["district_id"].alias("district_then"),
        F.min(F.struct(scd2.VALID_FROM, "district_id"))["district_id"].alias("at_first"),
    )
    by_start = Window.partitionBy("primary_client_id").orderBy("start")
    starts = starts.withColumn("until", F.lead("start").over(by_start)).withColumn("nth", F.row_number().over(by_start))
    before = starts.where("nth = 1").select("primary_client_id", F.lit(None).cast("date").alias("start"), F.col("start").alias("until"), F.col("at_first").alias("district_then"))
    spans = starts.select("primary_client_id", "start", "until", "district_then").union(before)
    h, o = spans.alias("h"), owned.alias("o")
    during = F.expr("o.primary_client_id = h.primary_client_id and (h.start is null or o.day >= h.start) and (h.until is null or o.day < h.until)")
    return o.join(h, during, "left").groupBy(F.year("day").alias("year"), "district_then", "district_now").agg(
        F.sum("n").alias("postings"), zero_if_null(money_sum(F.col("amount"))).alias("turnover")
    )
