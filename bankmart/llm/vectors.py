"""Near-duplicate vectors by NN-descent.

1. Equal vectors are folded into one.
2. A first neighbour graph comes from sorting the vectors by the signs of
   random projections, several times, and comparing those that lie together.
3. Each round every vector introduces its neighbours, and those that point to
   it, to each other, and lists keep the nearest. Links that reach the
   threshold join vectors into components. A list full of links is saturated:
   there may be more. From then on its vector looks for neighbours in other
   components only, until no component grows.
4. Further sets of projections add neighbours from other components until QUIET of them in a row
   join nothing. A missing link would have had a chance in each of them.
5. An audit compares sampled vectors with all others: some of all vectors, and
   the first ones of some components, so that large components do not fill the
   sample. A link to another component goes into the graph, and the search goes
   on. It ends when no sampled vector has one: with 95 % confidence, that holds
   for all but 3 / AUDITED of the vectors, and of the components' first ones.
6. Components are compared in blocks, which count the links of each vector
   without writing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from bankmart.operators.components import component_labels

NEIGHBOURS, SORTS, CHUNK, BLOCK = 10, 12, 64, 1024
QUIET, AUDITED = 2, 3000
EDGES = "a long, b long, near double"


def _units(raw: list[bytes]) -> np.ndarray:
    """Vectors of length 1, in double precision."""
    v = np.frombuffer(b"".join(raw), np.float32).reshape(len(raw), -1).astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)  # keeps squares of very small or large numbers in range
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        raw = []
        for x in rows["embedding"]:
            v = np.asarray([] if x is None else x, np.float32) + np.float32(0)  # -0 becomes 0
            raw.append(v.tobytes() if len(v) and np.isfinite(v).all() and v.any() else None)
        yield pd.DataFrame({"vec_id": rows["vec_id"], "v": raw})


def _nearest(ids: np.ndarray, raw: list[bytes], barred: np.ndarray, most: int, floor: np.ndarray | None = None) -> pd.DataFrame:
    """Each vector's ``most`` nearest among these; with ``floor``, only those nearer than that.

    ``barred`` has True where the vector of a row does not look for that of a column.
    """
    unit = _units(raw)
    near = unit @ unit.T
    near[barred | (ids[:, None] == ids)] = -2
    if floor is not None:
        near[near <= floor[:, None]] = -2
    best = np.argsort(-near, axis=1)[:, :most]
    value = np.take_along_axis(near, best, 1)
    found = value > -2
    return pd.DataFrame({"a": np.repeat(ids, found.sum(axis=1)), "b": ids[best][found], "near": value[found]})


def _sorted_neighbours(members: DataFrame, seed: int) -> DataFrame:
    """Neighbours from other components in SORTS orders by the signs of random projections."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for width, some in rows.groupby(rows["v"].map(len)):
                draw = np.random.default_rng([seed, width]).standard_normal((width // 4, SORTS * 32))
                bits = np.packbits(_units(some["v"].tolist()) @ draw > 0, axis=1).view(">u4").astype(np.int64)
                for t in range(SORTS):
                    yield some.assign(width=width, sort=t, place=bits[:, t])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, some in rows.groupby(["width", "sort"]):
                for i in range(0, len(some), CHUNK):
                    part = some.iloc[i : i + CHUNK]
                    own = part["component"].to_numpy()
                    yield _nearest(part["id"].to_numpy(), part["v"].tolist(), own[:, None] == own, 4)

    placed = members.mapInPandas(sign, "id long, v binary, component long, width int, sort int, place long")
    order = ["width", "sort", "place", "id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compare, EDGES)


def _introduced(graph: DataFrame, members: DataFrame) -> DataFrame:
    """Nearer neighbours among the neighbours of each vector and those it is a neighbour of.

    Vectors with a full list get neighbours from other components only, nearer
    than the last of those they have.
    """
    rivals = F.when(~F.col("full") | F.col("apart"), F.col("near"))
    lists = graph.groupBy(F.col("a").alias("id")).agg(
        F.first("full").alias("full"), F.when(F.count(rivals) >= NEIGHBOURS, F.min(rivals)).otherwise(-2.0).alias("floor")
    )
    known = graph.select(F.col("a").alias("host"), F.col("b").alias("id"))
    guests = known.union(graph.select("b", "a")).distinct()
    tables = guests.groupBy("host").agg(F.ceil(F.count("*") / CHUNK).alias("tables"))  # a much-named host has many
    guests = guests.join(tables, "host").withColumn("table", F.pmod(F.xxhash64("id"), "tables"))
    guests = guests.join(members.join(lists, "id", "left").fillna({"full": False, "floor": -2.0}), "id")
    seated = guests.groupBy("host", "table").agg(F.collect_list(F.struct("id", "component", "full", "floor", "v")).alias("g"))

    def meeting(g: list[dict]) -> pd.DataFrame:
        ids, own, full, floor = (np.array([x[k] for x in g]) for k in ("id", "component", "full", "floor"))
        return _nearest(ids, [x["v"] for x in g], full[:, None] & (own[:, None] == own), NEIGHBOURS, floor)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [meeting(g) for g in rows["g"] if len(g) > 1]
            if found:
                yield pd.concat(found).drop_duplicates(["a", "b"])

    return seated.select("g").mapInPandas(meet, EDGES)


def _missed(vectors: DataFrame, labels: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Links of sampled vectors that reach another component: the nearest in each block of vectors."""
    members = vectors.join(labels, "id").checkpoint()
    drawn = F.xxhash64("id", F.lit(seed))
    sample = members.orderBy(drawn).limit(AUDITED).union(members.where("id = component").orderBy(drawn).limit(AUDITED))
    sample = sample.toPandas().drop_duplicates("id")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for width, some in rows.groupby(rows["v"].map(len)):
                asked = sample[sample["v"].map(len) == width]
                if asked.empty:
                    continue
                ids, own, unit = asked["id"].to_numpy(), asked["component"].to_numpy(), _units(asked["v"].tolist())
                for i in range(0, len(some), BLOCK):
                    part = some.iloc[i : i + BLOCK]
                    near = unit @ _units(part["v"].tolist()).T
                    near[own[:, None] == part["component"].to_numpy()] = -2
                    value, best = near.max(axis=1), part["id"].to_numpy()[near.argmax(axis=1)]
                    found = value >= threshold
                    yield pd.DataFrame({"a": ids[found], "b": best[found], "near": value[found]})

    return members.mapInPandas(search, EDGES).checkpoint()


def _written(table: DataFrame) -> DataFrame:
    """A checkpoint without the optimizer's estimate of its size.

    A plain one hands the estimate on, and joins multiply estimates: after a few
    rounds the number has so many digits that planning a query does not end.
    """
    done, spark = table.checkpoint(), table.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(done._jdf.toJavaRDD(), done._jdf.schema()), spark)


def _components(vectors: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``component`` of each distinct vector."""
    ids = vectors.select("id")
    labels = ids.withColumn("component", F.col("id"))
    links = graph = None
    seed = quiet = 0
    missed = None
    while True:
        found = _sorted_neighbours(vectors.join(labels, "id"), seed)
        found = found if missed is None else found.union(missed)
        missed, joined = None, False
        while True:
            graph = found if graph is None else graph.select("a", "b", "near").union(found)
            graph = _written(graph.dropDuplicates(["a", "b"]))
            new = graph.where(F.col("near") >= threshold).select("a", "b")
            new = new.join(labels.toDF("a", "of_a"), "a").join(labels.toDF("b", "of_b"), "b").where("of_a <> of_b")
            new = _written(new.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct())
            grown = not new.isEmpty()
            if grown:
                links = new if links is None else links.union(new)
                found = component_labels(links).toDF("id", "component")
                labels = _written(ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component")))
            # Lists keep the nearest; saturated ones leave out what their component has already.
            within = graph.join(labels.toDF("a", "of_a"), "a").join(labels.toDF("b", "of_b"), "b")
            lists = Window.partitionBy("a")
            rank = F.row_number().over(lists.orderBy(F.col("near").desc(), "b"))
            full = F.sum((F.col("near") >= threshold).cast("int")).over(lists) >= NEIGHBOURS
            room = F.row_number().over(Window.partitionBy("a", F.expr("of_a = of_b")).orderBy(F.col("near").desc(), "b"))
            kept = within.withColumns({"rank": rank, "full": full, "room": room})
            graph = kept.where((~F.col("full") & (F.col("rank") <= NEIGHBOURS)) | (F.col("full") & (F.col("room") <= NEIGHBOURS)))
            graph = _written(graph.select("a", "b", "near", "full", F.expr("of_a <> of_b").alias("apart")))
            if not grown:
                break
            joined = True
            found = _introduced(graph, vectors.join(labels, "id"))
        seed += 1
        quiet = 0 if joined else quiet + 1
        if quiet >= QUIET:
            missed = _missed(vectors, labels, threshold, seed)
            if missed.isEmpty():
                return labels


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``n``: rows linked to each vector in its component, counted in blocks."""
    sizes = members.groupBy("component").agg(F.count("*").alias("size")).where("size > 1")
    packs = max(1, members.count() // BLOCK)
    blocks = F.ceil(F.col("size") / BLOCK)
    placed = members.join(sizes, "component").withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    pack = F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(packs)))
    placed = placed.withColumn("pack", pack).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Every block meets every block of its component: as those that count (of) and as those counted.
    counting = placed.select("pack", F.col("block").alias("of"), "with", "component", "id", "copies", "v", F.lit(True).alias("counts"))
    counted = placed.select("pack", F.col("with").alias("of"), F.col("block").alias("with"), "component", "id", "copies", "v", F.lit(False).alias("counts"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, c in rows.groupby("component"):
            a, b = c[c["counts"]], c[~c["counts"]]
            near = _units(a["v"].tolist()) @ _units(b["v"].tolist()).T >= threshold
            near &= a["id"].to_numpy()[:, None] != b["id"].to_numpy()
            out.append(pd.DataFrame({"id": a["id"], "n": near @ b["copies"].to_numpy()}))
        return pd.concat(out)

    found = counting.union(counted).groupBy("pack", "of", "with").applyInPandas(count, "id long, n long")
    return found.groupBy("id").agg(F.sum("n").alias("n"))


def near_vectors(table: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Near-duplicate groups of all rows of ``table`` (integer ``vec_id``, ``embedding``).

    Rows are linked when the cosine of their vectors, in double precision, is
    at least ``threshold``. Returns, per row, ``vec_id``, ``n_links`` (other
    rows it is linked to), ``component_id`` (smallest id reachable through
    links) and ``kept`` (this row is that one).

    Vectors that are null, empty, all zero or hold null or non-finite numbers
    are linked with nothing, and so are vectors of different lengths with each
    other. Repeated rows count as rows of their own.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    rows = rows.mapInPandas(_prepare, "vec_id long, v binary").checkpoint()
    distinct = rows.where("v is not null and vec_id is not null").groupBy("v")
    distinct = distinct.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    labels = _components(distinct.select("id", "v"), threshold)
    counts = _link_counts(distinct.join(labels, "id"), threshold)
    found = distinct.join(labels, "id").join(counts, "id", "left")
    found = found.select("v", "component", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return rows.join(found, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
