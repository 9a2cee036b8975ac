"""Type 2 history: versions with ``valid_from`` / ``valid_to`` per key.

A snapshot run compares the current state of every key with its open
version. When a checked column differs (null-safely, so null to a value is a
change), the open version is closed at the run time and a new version opens
with all current values. Keys absent from a run, and changes to unchecked
columns alone, change nothing.

:func:`replay` applies any number of runs in one pass: given the open
versions of the stored history and the state of keys at later run times, it
finds, per key and in time order, the runs whose checked values differ from
the run before (gaps and islands over a window per key). One nightly run and
a catch-up over thousands of batches are the same job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
RUN_TIME = "_run_at"


class HistoryError(ValueError):
    """A snapshot run that would corrupt the history."""


def as_utc(ts):
    """A comparable instant: aware values as given, naive ones (as Spark returns
    them) read in the local clock."""
    return ts.astimezone(dt.timezone.utc)


def _same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def assert_unique(df: DataFrame, cols: Sequence[str], what: str) -> None:
    """Fail when two rows share ``cols``; a snapshot cannot tell which one is current."""
    dupes = df.groupBy(*cols).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise HistoryError(f"{what}: more than one current row for {dict(dupes[0].asDict())}")


def replay(
    history: DataFrame | None,
    changes: DataFrame,
    key: str,
    check_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Apply snapshot runs to ``history``.

    ``changes`` holds the state of keys at run times: one row per (key,
    ``_run_at``) with ``value_cols``. Runs at or before a key's open version
    are ignored for that key, so applying the same runs again changes
    nothing. Returns the whole history: ``key``, ``value_cols``,
    ``valid_from``, ``valid_to``.
    """
    out_cols = [key, *value_cols, VALID_FROM, VALID_TO]
    incoming = changes.select(key, *value_cols, F.col(RUN_TIME).alias("_t"), F.lit(False).alias("_seed"))
    if history is None:
        closed = None
        timeline = incoming
    else:
        closed = history.where(F.col(VALID_TO).isNotNull()).select(*out_cols)
        open_versions = history.where(F.col(VALID_TO).isNull())
        seeds = open_versions.select(
            key, *value_cols, F.col(VALID_FROM).alias("_t"), F.lit(True).alias("_seed")
        )
        # Runs already reflected in the stored history are not applied again.
        applied = open_versions.select(key, F.col(VALID_FROM).alias("_open_from"))
        incoming = incoming.join(applied, key, "left").where(
            F.col("_open_from").isNull() | (F.col("_t") > F.col("_open_from"))
        ).drop("_open_from")
        timeline = seeds.unionByName(incoming)

    by_time = Window.partitionBy(key).orderBy("_t")
    prev = [F.lag(c).over(by_time) for c in check_cols]
    first = F.lag("_t").over(by_time).isNull()
    starts = timeline.withColumn(
        "_starts", F.col("_seed") | first | ~_same([F.col(c) for c in check_cols], prev)
    ).where(F.col("_starts"))
    versions = starts.withColumn(VALID_TO, F.lead("_t").over(by_time)).select(
        key, *value_cols, F.col("_t").alias(VALID_FROM), VALID_TO
    )
    return versions if closed is None else closed.unionByName(versions)


def snapshot(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    check_cols: Sequence[str],
    value_cols: Sequence[str],
    as_of,
) -> DataFrame:
    """One snapshot run at ``as_of`` over the current state (one row per key).

    Rejects an ``as_of`` earlier than the stored history and a current state
    with two rows for one key. A repeated run with the same ``as_of``
    changes nothing.
    """
    if history is not None:
        latest = history.agg(
            F.max(F.greatest(F.col(VALID_FROM), F.coalesce(F.col(VALID_TO), F.col(VALID_FROM))))
        ).collect()[0][0]
        if latest is not None and as_utc(as_of) < as_utc(latest):
            raise HistoryError(f"as_of {as_of} is earlier than the stored history ({latest})")
    assert_unique(current, [key], "snapshot state")
    changes = current.withColumn(RUN_TIME, F.lit(as_of).cast("timestamp"))
    return replay(history, changes, key, check_cols, value_cols)


def intervals(versions: DataFrame, key: str, time_col: str = "loaded_at") -> DataFrame:
    """Validity intervals from per-batch states: ``[time, next time of the key)``."""
    w = Window.partitionBy(key).orderBy(time_col)
    return versions.withColumn(VALID_FROM, F.col(time_col)).withColumn(
        VALID_TO, F.lead(time_col).over(w)
    )


def valid_at(interval_rows: DataFrame, at: Column) -> Column:
    """Condition: the interval row is the version in force at ``at``."""
    return (interval_rows[VALID_FROM] <= at) & (
        interval_rows[VALID_TO].isNull() | (at < interval_rows[VALID_TO])
    )
