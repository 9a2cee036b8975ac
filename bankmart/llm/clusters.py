"""Clusters of vectors by exact integer k-means over bit planes.

Components are rounded to integers. The same bit of all 64 components of a
vector is packed into one 64-bit number, a bit plane; a vector is a dozen such
planes. The dot product of two vectors is then a weighted sum of population
counts of their planes' common bits, and squared distances follow from it
without rounding. Only the few centroids pass through Spark's driver: each
task adds up its vectors by cluster and Spark adds up the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.session import new_work_dir

COMPONENTS = 64
SCALE = 1024
LARGEST = 1 << 27  # squared distances of smaller components fit 64 bits
CHUNK = 2048  # vectors compared at once


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes of the rows of ``values`` (integers, 64 a row) in two's complement, lowest bit first, sign last."""
    width = 1 + max(int(values.max(initial=0)), ~int(values.min(initial=0))).bit_length()
    bits = (values[:, None, :] >> np.arange(width)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(width: int) -> np.ndarray:
    """What a bit of each plane stands for; the sign plane counts against the others."""
    weights = np.int64(1) << np.arange(width)
    weights[-1] *= -1
    return weights


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of all rows of ``a`` with all rows of ``b``, both as bit planes."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(plane_weights(a.shape[1])):
        for j, y in enumerate(plane_weights(b.shape[1])):
            total += x * y * np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64)
    return total


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum of the packed rows, component by component."""
    width = planes.shape[1]
    bits = np.unpackbits(np.ascontiguousarray(planes, "<u8").view(np.uint8), axis=1, bitorder="little")
    return plane_weights(width) @ bits.sum(axis=0, dtype=np.int64).reshape(width, COMPONENTS)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for first in range(0, len(rows), CHUNK):
            some = rows.iloc[first : first + CHUNK]
            values = np.stack(some["embedding"].to_list()).astype(np.float64)
            finite = np.isfinite(values).all(axis=1)
            values = np.floor(values[finite] * SCALE)
            if (np.abs(values) > LARGEST).any():
                raise ValueError(f"vectors with components beyond {LARGEST // SCALE} have no exact 64-bit distances")
            planes = bit_planes(values.astype(np.int64))
            yield pd.DataFrame({"vec_id": some["vec_id"][finite], "planes": [p.tobytes() for p in planes]})


def _unpack(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Some rows at a time with their planes; the sign is repeated where others of them have more planes."""
    for first in range(0, len(rows), CHUNK):
        some = rows.iloc[first : first + CHUNK]
        widest = some["planes"].map(len).max()
        data = b"".join(p + p[-8:] * ((widest - len(p)) // 8) for p in map(bytes, some["planes"]))
        yield some, np.frombuffer(data, "<u8").reshape(len(some), -1)


def nearest_centroids(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one of equals, and its squared distance."""
    packed = bit_planes(centroids)
    squares = sum(
        x * y * np.bitwise_count(planes[:, i] & planes[:, j]).astype(np.int64)
        for i, x in enumerate(plane_weights(planes.shape[1]))
        for j, y in enumerate(plane_weights(planes.shape[1]))
    )
    distances = squares[:, None] - 2 * dot_products(planes, packed) + (centroids * centroids).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(planes)), nearest]


def _totals(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per centroid: component sums of its vectors, their number and the sum of their distances (Python integers)."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(centroids), COMPONENTS + 2), np.int64)
        for rows in batches:
            for _, planes in _unpack(rows):
                nearest, distances = nearest_centroids(planes, centroids)
                for c in np.unique(nearest):
                    mine = nearest == c
                    totals[c] += [*component_sums(planes[mine]), mine.sum(), distances[mine].sum()]
        yield pd.DataFrame({"cluster": range(len(totals)), "totals": list(totals)})

    sums = packed.mapInPandas(add_up, "cluster int, totals array<long>").select("cluster", F.posexplode("totals"))
    out = np.zeros((len(centroids), COMPONENTS + 2), object)
    for cluster, place, total in sums.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(20,0)"))).collect():
        out[cluster, place] = int(total)
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Nearest centroid of every vector of ``vectors`` (``vec_id``, ``embedding``) after ``rounds`` of k-means.

    Components x count as floor(1024 x). The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``; each round then moves a
    centroid to the floor of its vectors' mean, and one without vectors stays.
    With fewer vectors than ``clusters`` each is a centroid. Rows whose vector
    is null, has another length than 64 or a component that is null or not
    finite are left out. Repeated rows count each time; a missing id is hashed
    as an empty one. Components beyond 131,072 are an error, since their
    distances would not fit 64 bits.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (of the centroid's components, joined by commas).
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    whole = whole.where((F.size("embedding") == COMPONENTS) & ~F.exists("embedding", F.isnull))
    path = new_work_dir(spark, "bit-planes")
    whole.mapInPandas(_pack, "vec_id long, planes binary").write.parquet(path)
    packed = spark.read.parquet(path)

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(draw, "planes").limit(clusters).select("planes").toPandas()
    centroids = np.array([component_sums(p) for _, planes in _unpack(first) for p in planes[:, None]], np.int64)
    if len(centroids):
        for _ in range(rounds):
            totals = _totals(packed, centroids)
            for c, (*sums, n, _) in enumerate(totals):
                if n:
                    centroids[c] = [s // n for s in sums]
        inertia = _totals(packed, centroids)[:, -1]
        hashes = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for some, planes in _unpack(rows):
                nearest, distances = nearest_centroids(planes, centroids)
                yield pd.DataFrame(
                    {
                        "vec_id": some["vec_id"],
                        "cluster": nearest,
                        "distance": distances,
                        "cluster_inertia": inertia[nearest].astype(np.int64),
                        "inertia": inertia.sum(),
                        "centroid_sha256": hashes[nearest],
                    }
                )

    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    return packed.mapInPandas(label, schema)
