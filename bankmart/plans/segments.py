"""Accounts divided into segments by how they are used.

Equal profiles are folded into one weighted row, and these rows are clustered:
k-means finds the centres, then further rounds move them until no account is
clearly nearer to another segment than to its own. Each round is one grouped
sum; only the few centres pass through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions import codes
from bankmart.session import shared_root

SEGMENTS = 5
PROFILE = ("log_postings", "credits", "card_withdrawals", "transfers", "overdrawn")
CARD_WITHDRAWAL = codes.TRANSACTION_OPERATIONS["VYBER KARTOU"]
TRANSFERS = (codes.TRANSACTION_OPERATIONS["PREVOD Z UCTU"], codes.TRANSACTION_OPERATIONS["PREVOD NA UCET"])
MUCH_NEARER = 0.999  # rounds end when no other centre is nearer than this share of the distance to the own one
MAX_ROUNDS = 1000

Centre = tuple[float, ...]


def account_profiles(stg_transactions: DataFrame) -> DataFrame:
    """Per account: the logarithm of its number of postings, and shares of credits, card use, transfers and overdrafts."""

    def share(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    operation = F.col("transaction_operation")
    return stg_transactions.groupBy("account_id").agg(
        F.log(F.count("*")).alias("log_postings"),
        share(F.col("transaction_type") == codes.CREDIT).alias("credits"),
        share(operation == CARD_WITHDRAWAL).alias("card_withdrawals"),
        share(operation.isin(*TRANSFERS)).alias("transfers"),
        share(F.col("account_balance_after_transaction") < 0).alias("overdrawn"),
    )


def scaled(profiles: DataFrame) -> DataFrame:
    """Profiles with mean 0 and standard deviation 1 over all accounts; a number that never varies is 0."""
    row = profiles.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in PROFILE for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()

    def scale(c: str) -> Column:
        if row[f"min_{c}"] == row[f"max_{c}"]:
            return F.lit(0.0).alias(c)
        return ((F.col(c) - row[f"avg_{c}"]) / row[f"stddev_pop_{c}"]).alias(c)

    return profiles.select("account_id", *map(scale, PROFILE))


def _distance(centre: Centre) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [F.pow(F.col(c) - x, F.lit(2.0)) for c, x in zip(PROFILE, centre, strict=True)]))


def _nearest(centres: Sequence[Centre]) -> Column:
    """Distance to the nearest centre and its place in the list."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(k).alias("place")) for k, c in enumerate(centres)]))


def _means(distinct: DataFrame, place: Column, k: int, nearer: Column) -> tuple[list[Centre | None], bool, Centre]:
    """Mean profile by place, whether ``nearer`` holds anywhere, and the profile farthest from its centre."""
    weighted = [F.sum(F.col(c) * F.col("accounts")).alias(c) for c in PROFILE]
    farthest = F.max(F.struct(F.col("nearest.distance"), *PROFILE)).alias("farthest")
    rows = distinct.groupBy(place.alias("place")).agg(F.sum("accounts").alias("accounts"), *weighted, F.max(nearer).alias("nearer"), farthest).collect()
    means = {r["place"]: tuple(r[c] / r["accounts"] for c in PROFILE) for r in rows}
    return [means.get(i) for i in range(k)], any(r["nearer"] for r in rows), tuple(max(r["farthest"] for r in rows)[1:])


def settle(distinct: DataFrame, centres: list[Centre]) -> tuple[list[Centre], list[Centre]]:
    """Two lists of centres: profiles nearest to one of the first have their mean at the same place of the second.

    Centres move until no profile has another mean much nearer than its own. A
    place that loses all its profiles takes over the one farthest from its centre.
    """
    before = None
    for _ in range(MAX_ROUNDS):
        rows, nearer = distinct.withColumn("nearest", _nearest(centres)), F.lit(False)
        if before:  # ``centres`` are the means of a division by ``before``: do they still suit its members?
            own = F.get(F.array(*map(_distance, centres)), _nearest(before)["place"])
            nearer = F.col("nearest.distance") < MUCH_NEARER * own
        means, nearer, farthest = _means(rows, F.col("nearest.place"), len(centres), nearer)
        if before and not nearer:
            return before, centres
        if None in means:
            empty = means.index(None)
            before, centres = None, [farthest if i == empty else mean or centres[i] for i, mean in enumerate(means)]
        else:
            before, centres = centres, means
    raise RuntimeError(f"the segments did not settle in {MAX_ROUNDS} rounds")


def account_segments(stg_transactions: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Every account's segment (from 1) and its distance to the segment's centre, the mean of its scaled profiles.

    No segment is empty. Accounts with equal profiles share a segment; with no
    more distinct profiles than ``segments`` each has its own.
    """
    shared_root(stg_transactions.sparkSession)
    accounts = scaled(account_profiles(stg_transactions).checkpoint()).checkpoint()
    distinct = accounts.groupBy(*PROFILE).agg(F.count("*").alias("accounts")).checkpoint()
    few = [tuple(r[c] for c in PROFILE) for r in distinct.limit(segments + 1).collect()]
    if not few:
        return accounts.select("account_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    if len(few) <= segments:
        division = means = sorted(few)
    else:
        vectors = distinct.select("accounts", array_to_vector(F.array(*PROFILE)).alias("features"))
        fitted = KMeans(k=segments, seed=1, weightCol="accounts", maxIter=50).fit(vectors)
        start = sorted(tuple(map(float, c)) for c in fitted.clusterCenters())
        start += few[: segments - len(start)]
        division, means = settle(distinct, start)
    place = _nearest(division)["place"]
    return accounts.select("account_id", (place + 1).alias("segment"), F.get(F.array(*map(_distance, means)), place).alias("distance"))
