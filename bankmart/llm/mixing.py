"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source gets a target number of words: its weight's share of the whole
mix, but never more than ``max_passes`` times the words it has; what it cannot
give is shared out again by weight. The targets are then cut into equal blocks
of words and whole blocks are allotted by highest quotients, first to sources,
then to the slices of each source. A slice is a hashed share of a source's
documents, laid end to end in seeded order and cut into equal blocks; the mix
takes every block as often as the quota fills the slice, and the rest as a run
of blocks that starts at a seeded one.

A large source has many slices, so no task sorts more than one slice. Only
sizes meet in one place: one row per source, and one per slice of a source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.columns import hashed_bucket


def apportion(parties: DataFrame, keys: list[str], group: list[str], votes: str, seats: str) -> DataFrame:
    """``keys`` and ``quota``: the group's ``seats``, dealt by highest quotients votes / (1, 3, 5, ...).

    Rounding votes at the group's mean price of a seat comes within half a
    seat per party of the answer. Only the quotients next in line are then
    ranked, to add the seats that are missing or take back those in excess.
    Ties go to the party with the smaller key. Parties without votes get none.
    """
    whole = Window.partitionBy(*group)
    rounded = (
        parties.withColumn("_all", F.sum(votes).over(whole))
        .withColumn("_part", F.when(F.col("_all") > 0, F.col(votes) / F.col("_all")).otherwise(0.0))
        .withColumn("_first", F.floor(F.col("_part") * F.col(seats) + 0.5))
        .withColumn("_spare", F.when(F.col("_all") > 0, F.col(seats)).otherwise(0) - F.sum("_first").over(whole))
        # No party can move by more seats than this when the price of a seat shifts by the spare ones.
        .withColumn("_reach", F.ceil(F.col("_part") * (F.abs("_spare") + F.count(F.lit(1)).over(whole))) + 1)
    )
    gain = F.col("_spare") > 0
    steps = F.when((F.col("_spare") != 0) & (F.col("_part") > 0), F.sequence(F.lit(1), F.col("_reach").cast("int")))
    seat = F.when(gain, F.col("_first") + F.col("_step")).otherwise(F.col("_first") - F.col("_step") + 1)
    quotient = F.when(seat > 0, F.col("_part") / (2 * seat - 1))
    next_in_line = Window.partitionBy(*group).orderBy(
        F.when(gain, -F.col("_quotient")).otherwise(F.col("_quotient")).asc_nulls_last(), *keys
    )
    return (
        rounded.select("*", F.explode_outer(steps).alias("_step"))
        .withColumn("_quotient", quotient)
        .withColumn("_rank", F.row_number().over(next_in_line))
        .withColumn("_moved", (F.col("_quotient").isNotNull() & (F.col("_rank") <= F.abs("_spare"))).cast("long"))
        .groupBy(*keys)
        .agg((F.first("_first") + F.sum("_moved") * F.signum(F.first("_spare"))).cast("long").alias("quota"))
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_passes: int) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    Weights repeat over the sources in code point order, null last. Filling
    sources in the order in which they reach their limit, the level of the
    rest rises until it settles, so the highest level is the one that holds.
    """
    everyone = Window.partitionBy(F.lit(0))
    order = everyone.orderBy(F.col("source").asc_nulls_last())
    nth = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int")
    filling = everyone.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    mix = F.sum("source_size").over(everyone) * F.lit(float(share))
    return (
        sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), nth))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("_level", (mix - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(onward))
        .withColumn("target", F.least("_limit", F.max("_level").over(everyone) * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_passes: int = 2,
    block_words: int = 128,
    slice_words: int = 500_000,
    slice_docs: int = 2_000,
    seed: int = 17,
) -> DataFrame:
    """How much of every document the mix takes.

    Returns one row per row of ``docs``: ``document`` (the whole row as a
    struct, so its column names cannot clash), ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source), ``taken`` (words taken, repeats
    counted, at most ``max_passes`` times the size) and ``copies`` (how often a
    mix of whole documents repeats this one: it follows its middle word).

    Documents without words, and sources without any, are kept with 0 taken.
    A null source is a source of its own. Repeated rows are mixed as separate
    documents. An empty table gives an empty result. The result depends on the
    rows and ``seed`` only, not on how they are partitioned.
    """
    fine = max(1, math.ceil(docs.count() / slice_docs))
    name = F.coalesce(F.concat(F.lit("="), F.col(f"document.{source}").cast("string")), F.lit(""))
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), size.cast("long").alias("size"))
    sized = sized.withColumn("_name", name).withColumn("_fine", hashed_bucket(fine, F.lit(seed), F.col(f"document.{key}")))

    cells = sized.groupBy("_name", "_fine").agg(F.sum("size").alias("_size")).checkpoint()
    sizes = cells.groupBy("_name").agg(F.sum("_size").alias("source_size"))
    sizes = sizes.withColumn("source", F.when(F.col("_name") != "", F.substring("_name", 2, 1 << 30)))
    sources = source_targets(sizes, weights, share, max_passes).withColumn("_group", F.lit(0))
    sources = sources.withColumn("_seats", F.round(F.sum("target").over(Window.partitionBy("_group")) / block_words).cast("long"))
    quotas = apportion(sources, ["_name"], ["_group"], "target", "_seats").withColumnRenamed("quota", "_blocks")
    slices = F.least(F.lit(fine), F.greatest(F.lit(1), F.ceil(F.col("source_size") / slice_words)))
    sources = sources.join(quotas, "_name").select("_name", "source_size", "target", "_blocks", slices.alias("_slices"))
    sources = sources.checkpoint()

    coarse = F.floor(F.col("_fine") * F.col("_slices") / fine)
    parts = cells.join(sources, "_name").withColumn("_slice", coarse)
    parts = parts.groupBy("_name", "_slice").agg(F.sum("_size").alias("_size"), F.first("_blocks").alias("_blocks"))
    shares = apportion(parts, ["_name", "_slice", "_size"], ["_name"], "_size", "_blocks")
    blocks = F.greatest(F.lit(1), F.round(F.col("_size") / block_words)).cast("long")
    shares = shares.withColumn("_cut", blocks).withColumn("quota", F.least("quota", F.col("_cut") * max_passes))
    shares = shares.checkpoint()

    line = Window.partitionBy("_name", "_slice").orderBy("_place", f"document.{key}", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bound = lambda block: F.floor(block * F.col("_size") / F.col("_cut"))
    begin = F.pmod(F.xxhash64(F.lit(seed), "_name", "_slice"), F.col("_cut"))
    stop = F.col("_begin") + F.pmod("quota", "_cut")
    inside = lambda a, b: F.greatest(F.lit(0), F.least("_end", b) - F.greatest(F.col("_end") - F.col("size"), a))
    middle = F.col("_end") - F.ceil(F.col("size") / 2)
    return (
        sized.join(sources.drop("_blocks"), "_name")
        .withColumn("_slice", coarse)
        .join(shares, ["_name", "_slice"])
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), f"document.{key}"))
        .withColumn("_end", end)
        .withColumn("_begin", begin)
        .withColumn("_passes", F.floor(F.col("quota") / F.col("_cut")))
        .withColumn("_from", bound(F.col("_begin")))
        .withColumn("_to", bound(F.least(stop, F.col("_cut"))))
        .withColumn("_wrap", bound(F.greatest(stop - F.col("_cut"), F.lit(0))))
        .select(
            "document",
            "size",
            "source_size",
            F.col("target").cast("double").alias("target"),
            (F.col("_passes") * F.col("size") + inside(F.col("_from"), F.col("_to")) + inside(F.lit(0), F.col("_wrap")))
            .cast("long")
            .alias("taken"),
            F.when(F.col("size") == 0, 0)
            .otherwise(
                F.col("_passes")
                + (((middle >= F.col("_from")) & (middle < F.col("_to"))) | (middle < F.col("_wrap"))).cast("long")
            )
            .cast("int")
            .alias("copies"),
        )
    )
