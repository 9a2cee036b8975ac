"""Upsert semantics over an append-only log: keep the current row of each key.

A key sent again in a later batch replaces the earlier row: the latest
``loaded_at`` wins, then the highest ``line_no``. Keys are never deleted, and
identical copies of a line (a batch loaded twice) count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_ORDER = ("loaded_at", "line_no")


def latest_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str] = LOAD_ORDER,
    reduce_first: bool = True,
) -> DataFrame:
    """One row per key: the row that sorts last by ``order_by``.

    Planned as one hash exchange on the key followed by a sorted window;
    Catalyst inserts a partial top-1 (``WindowGroupLimit``) before the
    exchange, so repeated lines of a key are dropped map-side. That sorts each
    scanned split whole, in memory that grows with the files' row groups; with
    ``reduce_first=False`` rows are sorted only after the exchange, in partitions
    of bounded size, which suits large logs where few keys repeat. Ties in
    ``order_by`` are identical copies, so any of them is the same row.
    Idempotent: applied to its own output it returns the same rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    if not reduce_first:
        later = F.lag(F.lit(True)).over(window)
        return df.withColumn("_later", later).where(F.col("_later").isNull()).drop("_later")
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def rows_as_of(df: DataFrame, as_of: Column | str) -> DataFrame:
    """Rows loaded at or before ``as_of`` (a timestamp literal or column)."""
    bound = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return df.where(F.col("loaded_at") <= bound)


def batch_versions(df: DataFrame, key: str) -> DataFrame:
    """The row that is current for a key at the end of each batch it appears in.

    One row per (key, loaded_at): the highest ``line_no`` of that batch. This
    is what a reader sees for the key from that batch until the key's next
    batch; it is the input for replaying history over many batches at once.
    """
    return latest_by_key(df, [key, "loaded_at"], order_by=("line_no",))
