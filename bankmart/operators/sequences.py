"""Ordered scans within a key that stay parallel when one key is huge.

A window partitioned by account alone sorts each account in one task, and a
busy house account can hold a large share of all postings. These scans
split every key's rows into chunks of the ordering column (``order // width``),
run the window inside each chunk, and carry state across chunks through a
per-chunk summary that holds one row per (key, chunk). Only that summary is
scanned per key, so no task ever holds more than ``width`` order values of one
key, plus one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20


def _chunk(df: DataFrame, order: str, width: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(order) / F.lit(width)).cast("long"))


def previous_row(
    df: DataFrame,
    key: str,
    order: str,
    values: Sequence[str],
    width: int = DEFAULT_WIDTH,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<v>``: the row just before, by ``order``, within ``key``.

    Null for a key's first row. ``order`` must be unique within a key.
    """
    cols = [order, *values]
    chunked = _chunk(df, order, width)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(order)
    lagged = chunked.withColumn(
        "_prev_in_chunk",
        F.lag(F.struct(*[F.col(c) for c in cols])).over(in_chunk),
    )
    # Last row of every (key, chunk), then the last row of the chunk before it.
    last_rows = chunked.groupBy(key, "_chunk").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_last")
    )
    carry = last_rows.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk"))
    ).select(key, "_chunk", "_carry")
    joined = lagged.join(carry, [key, "_chunk"], "left")
    prev = F.coalesce(F.col("_prev_in_chunk"), F.col("_carry"))
    return joined.select(
        *df.columns, *[prev.getField(c).alias(f"{prefix}{c}") for c in cols]
    )


def running_max(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the key's rows up to and including this one."""
    chunked = _chunk(df, order, width)
    upto = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = chunked.withColumn("_local", F.max(value).over(upto))
    chunk_max = chunked.groupBy(key, "_chunk").agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.withColumn("_carry", F.max("_chunk_max").over(before)).select(
        key, "_chunk", "_carry"
    )
    joined = local.join(carry, [key, "_chunk"], "left")
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(out))
