"""Connected components by repeated contraction.

Every node hooks onto its smallest neighbour if that is smaller than itself,
and chains of hooks are followed to their end by doubling. Edges are then
redrawn between the ends and those inside one group fall away. A node that has
neighbours left is hooked or hooked onto, so at least half of such nodes
disappear each time: the number of rounds grows with the logarithm of the
input, also for long chains. Steps are grouped minimums and equi-joins over
tables with one row per node, so a hot node costs one partial aggregate.
Each round is checkpointed to the shared folder, so a lost executor recomputes
one round, not all of them. Tables shrink from round to round, and so does the
number of their partitions: late rounds write a few files, not hundreds. Once
``ONE_TASK_ROWS`` edges are left, one task joins them up in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.session import shared_root

PARTITION_ROWS = 250_000  # rows of two ids in one partition of a round
ONE_TASK_ROWS = 1_000_000  # about 50 MB of memory


def _joined_up(edges: DataFrame) -> DataFrame:
    """``node`` and ``to`` (smallest node reachable) for every node of at most ``ONE_TASK_ROWS`` edges, in one task."""

    def join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        ends = pd.concat(parts)
        nodes, place = np.unique(np.concatenate([ends["a"], ends["b"]]), return_inverse=True)
        a, b, to = place[: len(ends)], place[len(ends) :], np.arange(len(nodes))
        while len(a):
            np.minimum.at(to, np.maximum(a, b), np.minimum(a, b))
            while (to != to[to]).any():
                to = to[to]
            a, b = to[a], to[b]
            a, b = a[a != b], b[a != b]
        yield pd.DataFrame({"node": nodes, "to": nodes[to]})

    kind = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(join_up, f"node {kind}, to {kind}")


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Direction, repeated edges and edges from a node to itself do not matter;
    edges with a null end are left out.
    """
    shared_root(edges.sparkSession)  # ensures a checkpoint folder
    edges = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = edges.union(edges.select("b", "a")).distinct().checkpoint()
    rows = edges.count()
    if rows <= ONE_TASK_ROWS:
        return _joined_up(edges).withColumnRenamed("to", "component").checkpoint()
    parts = most = 1 + rows // PARTITION_ROWS
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct().coalesce(parts)
    edges = edges.where("a <> b").coalesce(parts)
    while (rows := edges.count()) > ONE_TASK_ROWS:
        parts = 1 + rows // PARTITION_ROWS
        hooks = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        hooks = hooks.withColumn("to", F.least("node", "to")).coalesce(parts).checkpoint()
        while True:
            onward = hooks.select(F.col("node").alias("to"), F.col("to").alias("next"))
            hooks = hooks.join(onward, "to").select("node", "to", "next").coalesce(parts).checkpoint()
            done = hooks.where("next <> to").isEmpty()
            hooks = hooks.select("node", F.col("next").alias("to"))
            if done:
                break
        labels = _moved(labels, hooks).coalesce(most).checkpoint()
        for end in ("a", "b"):
            moved = hooks.select(F.col("node").alias(end), "to")
            edges = edges.join(moved, end).drop(end).withColumnRenamed("to", end).select("a", "b")
        edges = edges.where("a <> b").distinct().coalesce(parts).checkpoint()
    return _moved(labels, _joined_up(edges)).coalesce(most).checkpoint() if rows else labels


def _moved(labels: DataFrame, hooks: DataFrame) -> DataFrame:
    """Labels after their components moved along ``hooks`` (``node``, ``to``)."""
    labels = labels.join(hooks.withColumnRenamed("node", "component"), "component", "left")
    return labels.select("node", F.coalesce("to", "component").alias("component"))


def connected_components(links: DataFrame, member: str, item: str) -> DataFrame:
    """One row per member with ``component``: the smallest member linked to it through shared items."""
    links = links.select(member, item).where(F.col(member).isNotNull() & F.col(item).isNotNull())
    first = links.groupBy(item).agg(F.min(member).alias("b"))
    edges = links.join(first, item).select(F.col(member).alias("a"), "b")
    return component_labels(edges).withColumnRenamed("node", member)
