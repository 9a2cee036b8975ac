"""Choosing labelled rows to learn from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHARACTERS = 20_000_000  # of all texts of one label together, so that a sample fits in memory
PARTS = 256


def fold(key: str, n: int) -> Column:
    """A row's part of ``n`` for held-out tests: crc32 of its key as text, modulo ``n``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(n))


def labelled_sample(docs: DataFrame, label: str, rows: int, labels: DataFrame | None = None) -> pd.DataFrame:
    """At most ``rows`` documents of each label, chosen by a hash of their ids: ``text`` and ``label``.

    Labels are a column of ``docs``, or stand with their ``doc_id`` in
    ``labels``; then only ids and lengths are joined to choose from, and texts
    only of the chosen. Texts are taken whole while those of their label hold no
    more than CHARACTERS together; texts of over a tenth of that come last.
    Empty texts and rows without a label are passed over.
    """
    length = F.char_length("text")
    texts = docs.where(length > 0)
    sizes = texts.select("doc_id", length.cast("long").alias("_length"), *([] if labels is not None else [label]))
    if labels is not None:
        labels = labels.select("doc_id", label).where(F.col(label).isNotNull())
        sizes = sizes.join(labels, "doc_id")
    chosen = sizes.where(F.col(label).isNotNull()).withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    # First within parts of each label, so that a frequent label is not ranked in one task.
    for keys in ([label, "_part"], [label]):
        order = Window.partitionBy(*keys).orderBy(F.col("_length") > CHARACTERS // 10, F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.select("*", F.row_number().over(order).alias("_n"), F.sum("_length").over(order).alias("_total"))
        chosen = chosen.where((F.col("_n") <= rows) & (F.col("_total") <= CHARACTERS)).drop("_n", "_total")
    ids = F.broadcast(chosen.select("doc_id").distinct())
    found = texts.join(ids, "doc_id", "left_semi")
    if labels is not None:
        found = found.join(labels.join(ids, "doc_id", "left_semi"), "doc_id")
    found = found.where(F.col(label).isNotNull())
    return found.select(F.col("doc_id"), "text", F.col(label).alias("label")).toPandas().sort_values(["doc_id", "text"])
