"""Activity reports over the staging views and marts.

Every report aggregates before it joins wherever the semantics allow: the
posting log is reduced to one row per account (or account and month) with
partial aggregation before any shuffle, so a busy account costs one row per
map task rather than its postings, and the joins that follow are between
account-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions import codes
from bankmart.functions.expressions import money_sum, month_start, zero_if_null
from bankmart.operators.owners import attach_owner
from bankmart.operators.sequences import DEFAULT_WIDTH, running_max

def monthly_account_turnover(stg_transactions: DataFrame) -> DataFrame:
    """Monthly statement totals per account; undated postings form a null-month row."""
    t = F.col("transaction_type")
    amount = F.col("transaction_amount")
    return stg_transactions.groupBy(
        "account_id", month_start(F.col("transaction_date")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("postings"),
        zero_if_null(money_sum(F.when(t == codes.CREDIT, amount))).alias("credits"),
        zero_if_null(money_sum(F.when(t == codes.WITHDRAWAL, amount))).alias("withdrawals"),
        zero_if_null(money_sum(F.when(t == codes.UNKNOWN, amount))).alias("other_amount"),
    )


def district_monthly_net_flow(fact_daily: DataFrame) -> DataFrame:
    """Monthly activity and net flow per owner district, from the daily account fact."""
    return (
        fact_daily.where(F.col("accounting_date").isNotNull())
        .groupBy("district_id", month_start(F.col("accounting_date")).alias("month"))
        .agg(
            F.countDistinct("account_id").alias("active_accounts"),
            F.sum("number_of_transactions").cast("bigint").alias("postings"),
            money_sum(F.col("net_transaction_value")).alias("net_flow"),
        )
    )


def last_balance_per_account(stg_transactions: DataFrame) -> DataFrame:
    """Balance after each account's highest posting id (null when that balance is null)."""
    return stg_transactions.groupBy("account_id").agg(
        F.max_by("account_balance_after_transaction", "transaction_id").alias("last_balance")
    )


def client_portfolio(
    dim_client: DataFrame,
    dim_disposition: DataFrame,
    dim_credit_card: DataFrame,
    stg_loans: DataFrame,
    stg_transactions: DataFrame,
) -> DataFrame:
    """Per client: owned and co-held accounts, cards, loans on owned accounts, owned balance."""
    links = dim_disposition
    owned = links.where(F.col("type") == codes.OWNER).select("client_id", "account_id").distinct()
    co_held = (
        links.where(F.col("type") == codes.DISPONENT)
        .groupBy("client_id")
        .agg(F.countDistinct("account_id").alias("co_held_accounts"))
    )
    cards = (
        dim_credit_card.join(
            links.select(F.col("disposition_id"), "client_id"), "disposition_id"
        )
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("cards"))
    )
    loans_per_account = stg_loans.groupBy("account_id").agg(F.count(F.lit(1)).alias("loans"))
    owned_stats = (
        owned.join(loans_per_account, "account_id", "left")
        .join(last_balance_per_account(stg_transactions), "account_id", "left")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("owned_accounts"),
            F.sum(F.coalesce("loans", F.lit(0))).cast("bigint").alias("loans"),
            money_sum(F.col("last_balance")).alias("owned_balance"),
        )
    )
    return (
        dim_client.select("client_id", "district_id")
        .join(owned_stats, "client_id", "left")
        .join(co_held, "client_id", "left")
        .join(cards, "client_id", "left")
        .select(
            "client_id",
            "district_id",
            F.coalesce("owned_accounts", F.lit(0)).cast("bigint").alias("owned_accounts"),
            F.coalesce("co_held_accounts", F.lit(0)).cast("bigint").alias("co_held_accounts"),
            F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
            F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
            zero_if_null(F.col("owned_balance")).alias("owned_balance"),
        )
    )


def loan_portfolio_by_district(
    stg_loans: DataFrame, dim_disposition: DataFrame, dim_client: DataFrame
) -> DataFrame:
    """Loan book by owner district and decoded status; a second owner counts the loan again."""
    return (
        attach_owner(stg_loans, dim_disposition, dim_client)
        .groupBy("district_id", "loan_status_update")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            money_sum(F.col("amount_granted")).alias("amount_granted"),
            money_sum(F.col("monthly_payments_amount")).alias("monthly_payments"),
        )
    )


def month_end_balances(stg_transactions: DataFrame) -> DataFrame:
    """Balance after each account's last posting (highest id) of every month with postings."""
    return stg_transactions.groupBy(
        "account_id", month_start(F.col("transaction_date")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("postings"),
        F.max_by("account_balance_after_transaction", "transaction_id").alias("closing_balance"),
    )


def top_accounts_by_turnover(fact_daily: DataFrame, top: int = 10) -> DataFrame:
    """Per owner district and year, the ``top`` accounts by gross turnover.

    Ties break by account id as text; ranks have no gaps. The rank filter
    lets Catalyst run a partial top-k before the exchange, so a district with
    many accounts sends at most ``top`` rows per map task.
    """
    turnover = (
        fact_daily.where(F.col("accounting_date").isNotNull())
        .groupBy("district_id", F.year("accounting_date").alias("year"), "account_id")
        .agg(money_sum(F.col("absolute_transaction_value")).alias("turnover"))
    )
    w = Window.partitionBy("district_id", "year").orderBy(
        F.col("turnover").desc(), F.col("account_id").asc()
    )
    return (
        turnover.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("district_id", "year", "rank", "account_id", "turnover")
    )


def standing_order_commitments(permanent_orders: DataFrame) -> DataFrame:
    return permanent_orders.groupBy("account_id", "k_symbol").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum(F.col("amount")).alias("total_amount"),
        F.countDistinct("bank_to").alias("partner_banks"),
    )


def card_holders(dim_credit_card: DataFrame, dim_disposition: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Cards with the holder (client of the card's link) and the holder's home district."""
    links = dim_disposition.select("disposition_id", "client_id", "account_id")
    clients = dim_client.select("client_id", "district_id")
    return dim_credit_card.join(links, "disposition_id", "left").join(clients, "client_id", "left")


def card_issuance_by_district_year(
    dim_credit_card: DataFrame, dim_disposition: DataFrame, dim_client: DataFrame
) -> DataFrame:
    return (
        card_holders(dim_credit_card, dim_disposition, dim_client)
        .groupBy("district_id", F.year("date_of_issue").alias("year"), "credit_card_type")
        .agg(F.count(F.lit(1)).alias("cards"))
    )


def age_in_years(born, on):
    """Whole years from ``born`` to ``on``: the year difference, less one before the birthday."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def client_age_at_account_opening(
    dim_account: DataFrame, dim_disposition: DataFrame, dim_client: DataFrame
) -> DataFrame:
    owners = dim_disposition.where(F.col("type") == codes.OWNER).select("account_id", "client_id")
    return (
        owners.join(dim_account.select("account_id", "date_created"), "account_id")
        .join(dim_client.select("client_id", "date_of_birth"), "client_id")
        .select(
            "account_id",
            "client_id",
            age_in_years(F.col("date_of_birth"), F.col("date_created")).alias("age_years"),
        )
    )


def loan_payment_burden(stg_loans: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Running loans: monthly payment against the account's average monthly credits."""
    running = stg_loans.where(F.col("loan_status_update").isin(*codes.RUNNING_STATUSES))
    # Only accounts with a running loan are aggregated; the loan accounts are
    # a small set, so the reduction happens before any posting is shuffled.
    dated = stg_transactions.where(F.col("transaction_date").isNotNull()).join(
        running.select("account_id").distinct(), "account_id", "left_semi"
    )
    per_account = dated.groupBy("account_id").agg(
        F.countDistinct(month_start(F.col("transaction_date"))).alias("active_months"),
        F.sum(
            F.when(F.col("transaction_type") == codes.CREDIT, F.col("transaction_amount"))
        ).alias("credits"),
    )
    joined = running.join(per_account, "account_id", "left")
    months = F.coalesce(F.col("active_months"), F.lit(0)).cast("bigint")
    avg = F.when(
        (months > 0) & F.col("credits").isNotNull(),
        F.col("credits").cast("double") / months.cast("double"),
    )
    return joined.select(
        "loan_id",
        "account_id",
        months.alias("active_months"),
        avg.alias("avg_monthly_credit"),
        F.try_divide(F.col("monthly_payments_amount").cast("double"), avg).alias("burden"),
    )


def transaction_mix(stg_transactions: DataFrame) -> DataFrame:
    return stg_transactions.groupBy(
        F.year("transaction_date").alias("year"),
        "transaction_type",
        "transaction_operation",
        "transaction_characterisation",
    ).agg(
        F.count(F.lit(1)).alias("postings"),
        money_sum(F.col("transaction_amount")).alias("total_amount"),
    )


def partner_bank_flows(stg_transactions: DataFrame) -> DataFrame:
    t = F.col("transaction_type")
    amount = F.col("transaction_amount")
    partner = F.col("partner_account_id")
    return (
        stg_transactions.where(
            F.col("bank_code").isNotNull()
            & (F.col("bank_code") != "")
            & F.col("transaction_date").isNotNull()
        )
        .groupBy("bank_code", month_start(F.col("transaction_date")).alias("month"))
        .agg(
            F.count(F.when(t == codes.CREDIT, 1)).alias("incoming"),
            zero_if_null(money_sum(F.when(t == codes.CREDIT, amount))).alias("incoming_amount"),
            F.count(F.when(t == codes.WITHDRAWAL, 1)).alias("outgoing"),
            zero_if_null(money_sum(F.when(t == codes.WITHDRAWAL, amount))).alias("outgoing_amount"),
            F.countDistinct(F.when(partner != "", partner)).alias("partner_accounts"),
        )
    )


def negative_balance_spells(stg_transactions: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Maximal runs of consecutive postings (by id) that left an account overdrawn.

    Every posting that is not overdrawn (a null balance included) ends a
    run, so all postings of one spell share the id of the latest such
    posting before them (null for a spell at the start of an account). That
    key is a running maximum per account, computed as a chunked scan so a
    busy account is split into parallel pieces; spells are then a grouped
    aggregate with partial aggregation.
    """
    overdrawn = F.coalesce(F.col("account_balance_after_transaction") < 0, F.lit(False))
    rows = stg_transactions.select(
        "account_id",
        "transaction_id",
        "transaction_date",
        "account_balance_after_transaction",
        overdrawn.alias("overdrawn"),
        F.when(~overdrawn, F.col("transaction_id")).alias("_breaker"),
    )
    tagged = running_max(rows, "account_id", "transaction_id", "_breaker", "spell", width=width)
    return (
        tagged.where(F.col("overdrawn"))
        .groupBy("account_id", "spell")
        .agg(
            F.min("transaction_id").alias("first_transaction_id"),
            F.max("transaction_id").alias("last_transaction_id"),
            F.count(F.lit(1)).alias("postings"),
            F.min("account_balance_after_transaction").alias("lowest_balance"),
            F.min_by("transaction_date", "transaction_id").alias("start_date"),
            F.max_by("transaction_date", "transaction_id").alias("end_date"),
        )
        .drop("spell")
    )


def account_activity_summary(dim_account: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Per account: postings, first and last dates, active days and the longest idle gap.

    Postings are first counted per account and day (undated ones in a null
    day), so the gap window holds at most one row per calendar day of an
    account; the per-account totals are then read off the same partitions.
    """
    per_day = stg_transactions.groupBy("account_id", F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    gap = F.datediff(
        F.col("day"), F.lag("day").over(Window.partitionBy("account_id").orderBy("day"))
    )
    spans = (
        per_day.withColumn("gap", gap)
        .groupBy("account_id")
        .agg(
            F.sum("n").alias("postings"),
            F.min("day").alias("first_posting"),
            F.max("day").alias("last_posting"),
            F.count("day").alias("active_days"),
            F.max("gap").cast("int").alias("longest_gap_days"),
        )
    )
    return (
        dim_account.select("account_id")
        .join(spans, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
            "first_posting",
            "last_posting",
            F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
            "longest_gap_days",
        )
    )


def district_activity_per_capita(
    stg_districts: DataFrame, dim_account: DataFrame, stg_transactions: DataFrame
) -> DataFrame:
    """Accounts and postings per branch district against its population."""
    per_account = stg_transactions.groupBy("account_id").agg(F.count(F.lit(1)).alias("postings"))
    per_district = (
        dim_account.select("account_id", "district_id")
        .join(per_account, "account_id", "left")
        .groupBy("district_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum(F.coalesce("postings", F.lit(0))).cast("bigint").alias("postings"),
        )
    )
    inhabitants = F.col("number_of_inhabitants")
    postings = F.coalesce("postings", F.lit(0)).cast("bigint")
    return (
        stg_districts.select("district_id", "number_of_inhabitants", "unemployment_rate_in_96")
        .join(per_district, "district_id", "left")
        .select(
            "district_id",
            F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
            postings.alias("postings"),
            F.when(
                inhabitants.isNotNull() & (inhabitants != 0),
                postings.cast("double") * 1000.0 / inhabitants.cast("double"),
            ).alias("postings_per_1000_inhabitants"),
            "unemployment_rate_in_96",
        )
    )


def card_spend_by_card_type(
    dim_credit_card: DataFrame, dim_disposition: DataFrame, stg_transactions: DataFrame
) -> DataFrame:
    """Monthly card withdrawals per card type, on accounts carrying a card of that type.

    Withdrawals are reduced to (account, month) first; the card types of an
    account are a handful of rows, so the join that follows is account-sized.
    """
    account_types = (
        dim_credit_card.join(dim_disposition.select("disposition_id", "account_id"), "disposition_id")
        .select("account_id", "credit_card_type")
        .distinct()
    )
    monthly = (
        stg_transactions.where(
            (F.col("transaction_operation") == codes.CARD_WITHDRAWAL)
            & F.col("transaction_date").isNotNull()
        )
        .groupBy("account_id", month_start(F.col("transaction_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("transaction_amount").alias("amount"),
        )
    )
    return (
        monthly.join(account_types, "account_id")
        .groupBy("credit_card_type", "month")
        .agg(
            F.sum("n").cast("bigint").alias("withdrawals"),
            money_sum(F.col("amount")).alias("amount"),
            F.count(F.lit(1)).alias("accounts"),
        )
    )


def daily_balance_filled(stg_transactions: DataFrame) -> DataFrame:
    """Every calendar day of each account's active span with the last known balance.

    Postings are reduced to one row per account and posting day (the highest
    id with a balance). One window per account, holding at most one row per
    calendar day, carries the running (id, balance) maximum and the next
    posting day; each posting day then expands into itself and the idle days
    up to the next one.
    """
    dated = stg_transactions.where(F.col("transaction_date").isNotNull())
    with_balance = F.when(
        F.col("account_balance_after_transaction").isNotNull(),
        F.struct(
            F.col("transaction_id").alias("id"),
            F.col("account_balance_after_transaction").alias("balance"),
        ),
    )
    per_day = dated.groupBy("account_id", F.col("transaction_date").alias("posted_day")).agg(
        F.max(with_balance).alias("last")
    )
    by_day = Window.partitionBy("account_id").orderBy("posted_day")
    carried = per_day.select(
        "account_id",
        "posted_day",
        F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .getField("balance").alias("closing_balance"),
        F.lead("posted_day").over(by_day).alias("next_day"),
    )
    days = F.sequence(
        F.col("posted_day"), F.coalesce(F.date_sub(F.col("next_day"), 1), F.col("posted_day"))
    )
    return carried.select(
        "account_id", F.explode(days).alias("day"), "closing_balance", "posted_day"
    ).select(
        "account_id", "day", "closing_balance", (F.col("day") == F.col("posted_day")).alias("posted")
    )


def standing_order_executions(permanent_orders: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """How often each standing order was carried out, read from the postings.

    A posting executes an order when it is a withdrawal from the order's
    account to the order's partner bank and account for exactly the order's
    amount. Withdrawals are first reduced to one row per account, partner,
    amount and month (partial aggregation), so the join to the orders moves
    those rows rather than postings. One row per order; an order never
    executed has 0 executions and null dates.
    """
    keys = ["account_id", "bank_to", "account_to", "amount"]
    executed = (
        stg_transactions.where(
            (F.col("transaction_type") == codes.WITHDRAWAL)
            & F.col("partner_account_id").isNotNull()
            & (F.col("partner_account_id") != "")
        )
        .groupBy(
            "account_id",
            F.col("bank_code").alias("bank_to"),
            F.col("partner_account_id").alias("account_to"),
            F.col("transaction_amount").alias("amount"),
            month_start(F.col("transaction_date")).alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
        )
    )
    per_order = (
        permanent_orders.select("order_id", *keys)
        .join(executed, keys)
        .groupBy("order_id")
        .agg(
            F.sum("n").alias("executions"),
            F.min("first_day").alias("first_execution"),
            F.max("last_day").alias("last_execution"),
            F.count("month").alias("months_executed"),
        )
    )
    return permanent_orders.select("order_id", "account_id", "amount").join(per_order, "order_id", "left").select(
        "order_id",
        "account_id",
        "amount",
        F.coalesce("executions", F.lit(0)).cast("bigint").alias("executions"),
        F.coalesce("months_executed", F.lit(0)).cast("bigint").alias("months_executed"),
        "first_execution",
        "last_execution",
    )


LOAN_PAYMENT = "loan payment"


def loan_repayment_schedule(stg_loans: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Each loan's months after its grant, up to its duration: payment due, paid, running arrears.

    ``paid`` sums the account's withdrawals marked as loan payments in that
    month (0.00 when there are none); ``arrears`` is the running total of due
    minus paid since the grant. Payments are reduced to one row per account
    and month before the join, and each loan contributes at most its duration
    in rows, so the running total is a window over a bounded series.
    """
    payments = (
        stg_transactions.where(
            (F.col("transaction_characterisation") == LOAN_PAYMENT)
            & (F.col("transaction_type") == codes.WITHDRAWAL)
            & F.col("transaction_date").isNotNull()
        )
        .groupBy("account_id", month_start(F.col("transaction_date")).alias("month"))
        .agg(F.sum("transaction_amount").alias("paid"))
    )
    schedule = stg_loans.where(
        F.col("date_granted").isNotNull() & (F.col("loan_duration_months") > 0)
    ).select(
        "loan_id",
        "account_id",
        F.col("monthly_payments_amount").alias("due"),
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.col("loan_duration_months").cast("int")),
                lambda k: F.add_months(F.trunc("date_granted", "month"), k),
            )
        ).alias("month"),
    )
    joined = schedule.join(payments, ["account_id", "month"], "left").withColumn(
        "paid", zero_if_null(F.col("paid").cast("decimal(38,2)"))
    )
    upto = Window.partitionBy("loan_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "loan_id",
        "account_id",
        "month",
        F.col("due").cast("decimal(18,2)").alias("due"),
        F.col("paid").cast("decimal(38,2)").alias("paid"),
        F.sum(F.coalesce(F.col("due"), F.lit(0)) - F.col("paid")).over(upto).cast("decimal(38,2)").alias("arrears"),
    )
