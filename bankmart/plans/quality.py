"""Data-quality reports over the raw logs: what staging would silently absorb.

These read the raw rows (or their current rows) rather than the cleaned
views, because their point is to count what cleaning turns into nulls,
fallback labels or duplicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions import codes
from bankmart.functions.expressions import birth_date, parse_yymmdd
from bankmart.operators.latest import latest_by_key
from bankmart.operators.sequences import DEFAULT_WIDTH, previous_row
from bankmart.sources.tables import RAW_LOG_KEYS, RawTables

# Posting types whose amount moves the balance: credits add, debits subtract.
BALANCE_CREDIT_TYPES = ("PRIJEM",)
BALANCE_DEBIT_TYPES = ("VYDAJ", "VYBER")


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def balance_chain_breaks(latest_transactions: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Postings whose balance does not follow from the previous posting's balance and amount.

    The previous posting is found per account in id order with a chunked scan,
    so a busy account is checked in parallel pieces.
    """
    rows = latest_transactions.select("account_id", "trans_id", "type", "amount", "balance")
    with_prev = previous_row(rows, "account_id", "trans_id", ["balance"], width=width)
    amount = F.col("amount")
    expected = F.col("prev_balance").cast("decimal(38,2)") + F.when(
        F.col("type").isin(*BALANCE_CREDIT_TYPES), amount
    ).otherwise(-amount)
    checked = with_prev.where(
        F.col("prev_trans_id").isNotNull()
        & F.col("type").isin(*BALANCE_CREDIT_TYPES, *BALANCE_DEBIT_TYPES)
        & F.col("balance").isNotNull()
        & F.col("prev_balance").isNotNull()
    ).withColumn("expected_balance", expected.cast("decimal(38,2)"))
    return checked.where(F.col("balance") != F.col("expected_balance")).select(
        "account_id",
        "trans_id",
        F.col("prev_trans_id").alias("previous_trans_id"),
        "expected_balance",
        "balance",
    )


# Foreign keys among the raw tables: child table, its column, parent table, parent key.
REFERENCES = (
    ("bank_transactions", "account_id", "bank_accounts", "account_id"),
    ("loans", "account_id", "bank_accounts", "account_id"),
    ("standing_orders", "account_id", "bank_accounts", "account_id"),
    ("dispositions", "account_id", "bank_accounts", "account_id"),
    ("dispositions", "client_id", "bank_clients", "client_id"),
    ("cards", "disp_id", "dispositions", "disp_id"),
    ("bank_accounts", "district_id", "bank_districts", "a1"),
    ("bank_clients", "district_id", "bank_districts", "a1"),
)


def current_rows(raw: RawTables, name: str) -> DataFrame:
    df = raw.get(name)
    key = RAW_LOG_KEYS.get(name)
    return latest_by_key(df, key) if key else df


def orphan_references(raw: RawTables) -> DataFrame:
    """Rows whose foreign key points at nothing among the parent's current rows.

    The missing values are found first among the distinct child values (a
    small, partially aggregated set), and only then are the child rows that
    hold them fetched, so the large child tables are not shuffled against
    their parents.
    """
    frames = []
    for child, column, parent, parent_key in REFERENCES:
        child_key = RAW_LOG_KEYS[child]
        kids = current_rows(raw, child).where(F.col(column).isNotNull())
        parents = current_rows(raw, parent).select(F.col(parent_key).alias(column))
        missing = kids.select(column).distinct().join(parents, column, "left_anti")
        frames.append(
            kids.join(missing, column, "left_semi").select(
                F.lit(child).alias("child_table"),
                F.col(child_key).cast("string").alias("child_key"),
                F.lit(column).alias("ref_column"),
                F.col(column).cast("string").alias("ref_value"),
            )
        )
    return _union(frames)


def account_owner_anomalies(current_accounts: DataFrame, current_links: DataFrame) -> DataFrame:
    """Current accounts without exactly one exact 'OWNER' link, with near-miss role spellings."""
    t = F.col("type")
    near = (F.upper(F.trim(t)) == codes.OWNER) & (t != codes.OWNER)
    per_account = current_links.groupBy("account_id").agg(
        F.count(F.when(t == codes.OWNER, 1)).alias("owners"),
        F.count(F.when(near, 1)).alias("near_owner_links"),
    )
    return (
        current_accounts.select("account_id")
        .join(per_account, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("owners", F.lit(0)).cast("bigint").alias("owners"),
            F.coalesce("near_owner_links", F.lit(0)).cast("bigint").alias("near_owner_links"),
        )
        .where(F.col("owners") != 1)
    )


# Date columns staged from text, and the rule that parses each.
DATE_COLUMNS = (
    ("bank_accounts", "date"),
    ("bank_clients", "birth_number"),
    ("cards", "issued"),
    ("loans", "date"),
    ("bank_transactions", "date"),
)


def date_parse_failures(raw: RawTables) -> DataFrame:
    """Per date column: current rows, null text and text that staging turns into a null date."""
    frames = []
    for table, column in DATE_COLUMNS:
        text = F.col(column)
        parsed = birth_date(text) if column == "birth_number" else parse_yymmdd(text)
        frames.append(
            current_rows(raw, table).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(text.isNull(), 1)).alias("null_values"),
                F.count(F.when(text.isNotNull() & parsed.isNull(), 1)).alias("invalid_values"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "rows",
                "null_values",
                "invalid_values",
            )
        )
    return _union(frames)


def redelivery_summary(raw: RawTables) -> DataFrame:
    """Per raw log: rows, keys, keys re-sent in later batches, keys whose values changed,
    and lines loaded twice.

    Lines are counted per (key, batch, line), then per key, both with
    map-side partial aggregation, so copies of a line collapse before any
    shuffle however many there are. A key was re-sent when its earliest and
    latest batch differ, and changed when the smallest and largest of its
    value rows differ (compared null-safely), so no distinct sets are built.
    """
    frames = []
    for name, key in RAW_LOG_KEYS.items():
        df = raw.get(name)
        content = F.struct(*[c for c in df.columns if c not in (key, "loaded_at", "line_no")])
        per_line = df.groupBy(key, "loaded_at", "line_no").agg(
            F.count(F.lit(1)).alias("n"), F.min(content).alias("lo"), F.max(content).alias("hi")
        )
        per_key = per_line.groupBy(key).agg(
            F.sum("n").alias("rows"),
            F.sum(F.col("n") - 1).alias("duplicates"),
            (F.min("loaded_at") != F.max("loaded_at")).alias("resent"),
            (~F.min("lo").eqNullSafe(F.max("hi"))).alias("changed"),
        )
        frames.append(
            per_key.agg(
                F.sum("rows").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("keys"),
                F.count(F.when(F.col("resent"), 1)).alias("resent_keys"),
                F.count(F.when(F.col("changed"), 1)).alias("changed_keys"),
                F.sum("duplicates").cast("bigint").alias("duplicate_lines"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(frames)


def first_arrivals(bank_transactions: DataFrame) -> DataFrame:
    """Each posting id once, as it first arrived: the earliest batch, that batch's highest line."""
    w = Window.partitionBy("trans_id").orderBy(F.col("loaded_at").asc(), F.col("line_no").desc())
    return (
        bank_transactions.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def late_postings_by_batch(bank_transactions: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per load batch: first arrivals, how many were late and the largest lag in days."""
    first = first_arrivals(bank_transactions).select(
        "loaded_at",
        F.datediff(F.to_date("loaded_at"), parse_yymmdd(F.col("date"))).alias("lag_days"),
    )
    return first.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("first_arrivals"),
        F.count(F.when(F.col("lag_days") > late_after_days, 1)).alias("late_postings"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


# Code lists by table and column, as staging decodes them (exact match).
CODE_LISTS = (
    ("bank_accounts", "frequency", tuple(codes.STATEMENT_FREQUENCY)),
    ("dispositions", "type", codes.DISPOSITION_TYPES),
    ("loans", "status", tuple(codes.LOAN_STATUS)),
    ("bank_transactions", "type", tuple(codes.TRANSACTION_TYPES)),
    ("bank_transactions", "operation", tuple(codes.TRANSACTION_OPERATIONS)),
    ("bank_transactions", "k_symbol", tuple(codes.TRANSACTION_CHARACTERISATIONS)),
)


def unknown_codes(raw: RawTables) -> DataFrame:
    """Raw code values outside their code list (null included), with their current-row counts.

    Each table's current rows are computed once; its checked columns are
    turned into (column, value) pairs in one projection, so the log is
    scanned and shuffled once however many of its columns carry codes.
    """
    frames = []
    tables = list(dict.fromkeys(t for t, _, _ in CODE_LISTS))
    for table in tables:
        checks = [(c, allowed) for t, c, allowed in CODE_LISTS if t == table]
        pairs = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                         (F.col(c).isNull() | ~F.col(c).isin(*allowed)).alias("unknown"))
                for c, allowed in checks
            ]
        )
        frames.append(
            current_rows(raw, table)
            .select(F.inline(pairs))
            .where(F.col("unknown"))
            .groupBy("column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "occurrences")
        )
    return _union(frames)
