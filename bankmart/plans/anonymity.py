"""Client data for outside analysts: every client is hidden among others who look alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions import codes

LEAST_ALIKE = 10
# What each level of detail shows of a client, from most to least.
LEVELS = (("sex", "year", "district_id", "region"), ("sex", "decade", "region"), ("sex", "decade"))


def anonymous_client_extract(
    dim_client: DataFrame, stg_districts: DataFrame, dim_disposition: DataFrame, dim_credit_card: DataFrame, stg_loans: DataFrame
) -> DataFrame:
    """One row per client without ids, at the first level of detail that at least ten clients share.

    Clients placed at one level no longer hide others at the next. Those whom
    no level hides show nothing but whether they have a card or a loan.

    Clients are first counted per profile. Groups are formed over profiles,
    whose number depends on birth years and districts, not on clients; each is
    then written out as often as it was counted.
    """
    carded = dim_disposition.join(dim_credit_card.select("disposition_id"), "disposition_id", "left_semi")
    owned = dim_disposition.where(F.col("type") == codes.OWNER)
    indebted = owned.join(stg_loans.select("account_id"), "account_id", "left_semi")
    clients = (
        dim_client.join(stg_districts.select("district_id", "region"), "district_id", "left")
        .join(carded.select("client_id", F.lit(True).alias("has_card")).distinct(), "client_id", "left")
        .join(indebted.select("client_id", F.lit(True).alias("has_loan")).distinct(), "client_id", "left")
    )
    year = F.year("date_of_birth")
    profiles = clients.groupBy(
        "sex",
        year.alias("year"),
        (year - year % 10).alias("decade"),
        "district_id",
        "region",
        F.coalesce("has_card", F.lit(False)).alias("has_card"),
        F.coalesce("has_loan", F.lit(False)).alias("has_loan"),
    ).agg(F.count(F.lit(1)).alias("n"))

    level = F.lit(None).cast("int")
    for number, shown in enumerate(LEVELS, 1):
        profiles = profiles.withColumn("level", level)
        alike = F.sum("n").over(Window.partitionBy("level", *shown))
        level = F.coalesce("level", F.when(alike >= LEAST_ALIKE, number))
    profiles = profiles.withColumn("level", F.coalesce(level, F.lit(len(LEVELS) + 1)))

    at = F.col("level")
    return profiles.select(
        "level",
        F.when(at <= 3, F.col("sex")).alias("sex"),
        F.when(at == 1, F.col("year")).when(at <= 3, F.col("decade")).alias("born_from"),
        F.when(at == 1, F.col("year")).when(at <= 3, F.col("decade") + 9).alias("born_to"),
        F.when(at == 1, F.col("district_id")).alias("district_id"),
        F.when(at <= 2, F.col("region")).alias("region"),
        "has_card",
        "has_loan",
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"),
    ).drop("copy")
