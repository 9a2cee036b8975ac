"""Near-duplicate documents by MinHash with fast similarity sketching.

1. Every document becomes a set of word shingles, a digest of it and a sketch.
   Documents with equal sets are one class; only one of each goes on.
2. Sketches are cut into bands. Classes that agree in a whole band are
   candidates; candidates joined by bands form a family.
3. Families are compared on their full sets, in blocks of at most
   ``BLOCK`` classes as one matrix product each. A block returns each class
   with the smallest one it is linked to, never its pairs. In a family of many
   blocks, classes outside its largest group so far are then compared with
   all other blocks, so no link between different groups is lost.
4. Links between classes give components, and classes pass them to their
   documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.shingles import in_batches, shingle_sets, sketches
from bankmart.operators.components import component_labels

BANDS, BAND_ROWS, BLOCK = 51, 10, 1024
COLUMNS = 4096  # shingles compared at a time


def describe(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    """doc_id, n_shingles, digest of the set and hashes of the sketch's bands, from (doc_id, text)."""
    for docs in batches:
        for part in in_batches(docs["text"]):
            rows = docs.iloc[part]
            sets = shingle_sets(rows["text"].tolist(), words)
            full = [s for s in sets if len(s)]
            bands = sketches(full, BANDS * BAND_ROWS).reshape(len(full), BANDS, BAND_ROWS)
            odd = 2 * np.arange(BAND_ROWS, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15)
            keys = iter(((bands * odd**3).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            yield pd.DataFrame(
                {
                    "doc_id": rows["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "bands": [next(keys) if len(s) else None for s in sets],
                }
            )


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one it is linked to, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    _, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.where(seen > 1, np.cumsum(seen > 1) - 1, -1)[place]  # a shingle of one set is in no intersection
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(place.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(place, [first, first + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], place[a:b] - first] = 1
        shared += has @ has.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        lower = np.where(linked, group, len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def _links(texts: DataFrame, keys: list[str], words: int, percent: int) -> DataFrame:
    """Links (a, b) within each ``family`` of each group of ``keys``."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in rows.groupby("family"):
            sets = [s for part in in_batches(family["text"]) for s in shingle_sets(family["text"].iloc[part].tolist(), words)]
            ids = family["doc_id"].to_numpy()
            found.append(pd.DataFrame({"a": ids, "b": ids[linked_groups(sets, percent)]}))
        return pd.concat(found).query("a != b")

    return texts.groupBy(*keys).applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Near-duplicate groups of ``docs`` (integer ``doc_id``, ``text``).

    Two documents are linked when they share at least ``percent`` per cent of
    all their shingles of ``words`` words. Returns, per row, ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable through links) and
    ``kept`` (this document is that one).

    A text shorter than ``words`` is one shingle. Texts that are null or have
    no words are linked with nothing. Rows that repeat an id stay, with the
    same component where their texts agree. Rows without an id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    sets = docs.mapInPandas(lambda batches: describe(batches, words), schema).checkpoint()

    classes = sets.where("digest is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    bands = classes.select(F.col("first.doc_id").alias("a"), F.explode("first.bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    families = component_labels(bands.join(shared, "band").select("a", "b"))
    links = _family_links(docs, families.withColumnsRenamed({"node": "doc_id", "component": "family"}), words, percent)

    groups = component_labels(links).withColumnRenamed("node", "first_id")
    firsts = classes.select("digest", F.col("first.doc_id").alias("first_id"))
    firsts = firsts.join(groups, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("class"))
    component = F.coalesce("class", "doc_id")
    return sets.join(firsts, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _family_links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join the classes of each family (``doc_id``, ``family``) as their full sets do."""
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    packs = max(1, families.count() // BLOCK * 4)
    slot: Column = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("doc_id"), "blocks")).otherwise(0)
    members = families.join(sizes, "family").withColumn("block", slot)
    pack = F.when(F.col("blocks") > 1, F.col("family")).otherwise(-1 - F.pmod(F.xxhash64("family"), F.lit(packs)))
    texts = docs.join(members.withColumn("pack", pack), "doc_id").dropDuplicates(["doc_id"]).checkpoint()
    links = _links(texts, ["pack", "block"], words, percent).checkpoint()

    large = texts.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = component_labels(links)
    large = large.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    large = large.withColumn("group", F.coalesce("component", "doc_id")).drop("component")
    by_size = large.groupBy("family", "group").count().groupBy("family").agg(F.max_by("group", "count").alias("largest"))
    apart = large.join(by_size, "family").where("group <> largest").withColumn("of", F.col("block"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("of"))
    apart = apart.withColumn("with", F.explode(others)).select("family", "of", "with", "doc_id", "text")
    pairs = apart.select("family", "of", "with").distinct()
    rest = large.withColumnRenamed("block", "with").join(pairs, ["family", "with"])
    both = apart.unionByName(rest.select("family", "of", "with", "doc_id", "text"))
    return links.union(_links(both, ["family", "of", "with"], words, percent))
