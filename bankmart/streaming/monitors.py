"""Streaming monitors over the raw logs: late postings, loan status changes and load metrics.

Each keeps its state as an epoch log (seen keys, last known values) and
writes its events per micro-batch, so a restart resumes from the checkpoint
without repeating or losing events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.functions.expressions import parse_yymmdd
from bankmart.operators.latest import batch_versions
from bankmart.streaming.epochs import (
    EPOCH,
    EpochLog,
    key_range,
    parts_of,
    read_landing,
    run_until_caught_up,
)

LATE_DDL = "trans_id bigint, account_id string, posting_date date, loaded_at timestamp, lag_days int"
SEEN_IDS_DDL = "trans_id bigint, id_range bigint"
MAX_DATE_DDL = "batch_at timestamp, latest_date date"
STATUS_DDL = "loan_id bigint, loaded_at timestamp, line_no bigint, status string, id_range bigint"
EVENT_DDL = "loan_id bigint, loaded_at timestamp, previous_status string, new_status string"
KEY_DDL = "table_name string, key string, loaded_at timestamp, line_no bigint, n bigint, key_range bigint"
METRIC_DDL = (
    "table_name string, loaded_at timestamp, rows bigint, new_keys bigint, resent_keys bigint, "
    "duplicate_lines bigint"
)

LATE_AFTER_DAYS = 30


def late_posting_alerts(
    spark: SparkSession, landing_dir: str, work_dir: str, schema, max_files_per_trigger: int = 16
) -> DataFrame:
    """Postings that arrive more than 30 days behind the posting dates already seen.

    Each posting id is judged once, at its first arrival (earliest batch, that
    batch's highest line). A batch's watermark is the latest posting date
    among judged postings of all strictly earlier batches, minus 30 days; the
    running maximum is carried across micro-batches as state.
    """
    late = EpochLog(spark, f"{work_dir}/late", LATE_DDL)
    seen = EpochLog(spark, f"{work_dir}/seen", SEEN_IDS_DDL, part="id_range")
    high = EpochLog(spark, f"{work_dir}/latest_date", MAX_DATE_DDL)

    def process(batch: DataFrame, epoch: int) -> None:
        w = Window.partitionBy("trans_id").orderBy(F.col("loaded_at").asc(), F.col("line_no").desc())
        arrivals = (
            batch.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .withColumn("id_range", key_range(F.col("trans_id")))
        )
        # Only the id ranges this batch touches are read from the seen ids.
        known = seen.read(before=epoch, parts=parts_of(arrivals, "id_range")).select("trans_id")
        first = (
            arrivals.join(known, "trans_id", "left_anti")
            .select("trans_id", "account_id", "loaded_at", "id_range",
                    parse_yymmdd(F.col("date")).alias("posting_date"))
        )
        per_batch = (
            first.where(F.col("posting_date").isNotNull())
            .groupBy("loaded_at")
            .agg(F.max("posting_date").alias("batch_latest"))
        )
        # Latest date among strictly earlier load batches, also when one load
        # batch is spread over several micro-batches: one row per load batch.
        known_dates = high.read(before=epoch).select(
            F.col("batch_at").alias("loaded_at"), F.col("latest_date").alias("batch_latest")
        )
        dates = per_batch.unionByName(known_dates).groupBy("loaded_at").agg(F.max("batch_latest").alias("batch_latest"))
        earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        bounds = dates.withColumn("prior_latest", F.max("batch_latest").over(earlier))
        flagged = (
            first.where(F.col("posting_date").isNotNull())
            .join(bounds.select("loaded_at", "prior_latest"), "loaded_at")
            .where(F.col("posting_date") < F.date_sub(F.col("prior_latest"), LATE_AFTER_DAYS))
            .select(
                "trans_id", "account_id", "posting_date", "loaded_at",
                F.datediff("prior_latest", "posting_date").cast("int").alias("lag_days"),
            )
        )
        late.write(epoch, flagged)
        seen.write(epoch, first.select("trans_id", "id_range"))
        high.write(epoch, per_batch.select(F.col("loaded_at").alias("batch_at"), F.col("batch_latest").alias("latest_date")))

    run_until_caught_up(
        read_landing(spark, landing_dir, schema, max_files_per_trigger), process, f"{work_dir}/checkpoint"
    )
    return late.read().drop(EPOCH)


def loan_status_change_events(
    spark: SparkSession, landing_dir: str, work_dir: str, schema, max_files_per_trigger: int = 16
) -> DataFrame:
    """One event each time a loan's current status code changes from one batch to the next.

    A micro-batch writes all events of the loans it touches anew, and the
    newest ones count. So a load batch may arrive in several micro-batches.
    """
    state = EpochLog(spark, f"{work_dir}/status", STATUS_DDL, part="id_range")
    events = EpochLog(spark, f"{work_dir}/events", EVENT_DDL)

    def process(batch: DataFrame, epoch: int) -> None:
        columns = ["loan_id", "loaded_at", "line_no", "status"]
        sent = batch_versions(batch, "loan_id").select(*columns, key_range(F.col("loan_id")).alias("id_range"))
        stored = state.read(before=epoch, parts=parts_of(sent, "id_range")).select(*columns)
        known = stored.join(sent.select("loan_id").distinct(), "loan_id", "left_semi")
        w = Window.partitionBy("loan_id").orderBy("loaded_at")
        changes = (
            batch_versions(sent.select(*columns).unionByName(known), "loan_id")
            .withColumn("previous_status", F.lag("status").over(w))
            .withColumn("_first", F.lag("loaded_at").over(w).isNull())
            .where(F.col("_first") | ~F.col("status").eqNullSafe(F.col("previous_status")))
            .select("loan_id", "loaded_at", "previous_status", F.col("status").alias("new_status"))
        )
        events.write(epoch, changes)
        state.write(epoch, sent)

    run_until_caught_up(
        read_landing(spark, landing_dir, schema, max_files_per_trigger), process, f"{work_dir}/checkpoint"
    )
    newest = F.max(EPOCH).over(Window.partitionBy("loan_id"))
    return events.read().withColumn("_newest", newest).where(F.col(EPOCH) == F.col("_newest")).drop(EPOCH, "_newest")


def key_lines(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """A raw log reduced to what load metrics need: table, key as text, batch and line."""
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key"),
        "loaded_at",
        "line_no",
    )


def _spread(range_col: str, key: str) -> "F.Column":
    """What lines are dealt by: their key range, or for keys without one a hash, so that no task gets all of these."""
    return F.coalesce(F.col(range_col), -1 - F.pmod(F.xxhash64(key), F.lit(1000)))


def batch_load_metrics(
    spark: SparkSession,
    landings: dict[str, tuple[str, str, object]],
    work_dir: str,
    max_files_per_trigger: int = 16,
) -> DataFrame:
    """Per table and load batch: rows, keys new or re-sent, and lines loaded twice.

    ``landings`` maps table name to (landing folder, key column, schema); the
    logs are read as one stream of (table, key, batch, line) rows, and every
    line seen is kept as state. A key counts once per load batch, also when that
    batch arrives in several micro-batches.
    """
    keys = EpochLog(spark, f"{work_dir}/keys", KEY_DDL, part="key_range")
    metrics = EpochLog(spark, f"{work_dir}/metrics", METRIC_DDL)
    streams = [
        key_lines(read_landing(spark, landing, schema, max_files_per_trigger), name, key)
        for name, (landing, key, schema) in landings.items()
    ]
    stream = reduce(lambda a, b: a.unionByName(b), streams)

    def process(batch: DataFrame, epoch: int) -> None:
        # Counted once and stored; the rest reads the stored lines. All lines of a key
        # range go to one task, so a micro-batch adds one file per table and range.
        line = ["table_name", "key", "loaded_at", "line_no"]
        ranged = batch.withColumn("key_range", key_range(F.col("key"))).withColumn("part", _spread("key_range", "key"))
        counted = ranged.repartition("table_name", "part").groupBy("table_name", "part", "key_range", *line[1:])
        keys.write(epoch, counted.agg(F.count(F.lit(1)).alias("n")))
        arrived = keys.written(epoch)
        stored = keys.read(before=epoch, parts=parts_of(arrived, "key_range")).select(*line, F.lit(0).cast("long").alias("n"), F.lit(True).alias("old"))
        # Dealt by key once, for the counts per line, batch and key alike.
        lines = (
            arrived.select(*line, "n", F.lit(False).alias("old")).unionByName(stored).repartition("table_name", "key")
            .groupBy(*line).agg(F.sum("n").alias("n"), F.max("old").alias("old"))
        )
        by_key = Window.partitionBy("table_name", "key")
        judged = (
            lines.groupBy("table_name", "key", "loaded_at")
            .agg(
                F.sum("n").alias("rows"),
                F.sum(F.when(F.col("n") > 0, F.col("n") - F.when(F.col("old"), 0).otherwise(1)).otherwise(0)).alias("dupes"),
                F.max("old").alias("counted"),
            )
            .withColumn("first_seen", F.min("loaded_at").over(by_key))
            .where(F.col("rows") > 0)
        )
        out = judged.groupBy("table_name", "loaded_at").agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.count(F.when(~F.col("counted") & (F.col("loaded_at") == F.col("first_seen")), 1)).alias("new_keys"),
            F.count(F.when(~F.col("counted") & (F.col("loaded_at") > F.col("first_seen")), 1)).alias("resent_keys"),
            F.sum("dupes").cast("bigint").alias("duplicate_lines"),
        )
        metrics.write(epoch, out)

    run_until_caught_up(stream, process, f"{work_dir}/checkpoint")
    return (
        metrics.read()
        .groupBy("table_name", "loaded_at")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("new_keys").cast("bigint").alias("new_keys"),
            F.sum("resent_keys").cast("bigint").alias("resent_keys"),
            F.sum("duplicate_lines").cast("bigint").alias("duplicate_lines"),
        )
    )
