"""Approximate and heavy-hitter reports over postings.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries, both merged across partitions by Spark's partial aggregation, so a
group's cost is a fixed-size sketch per task whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions import codes
from bankmart.functions.expressions import month_start
from bankmart.operators.owners import account_owners

# Sketch precision for distinct partners: 2^14 registers, a relative standard
# error of about 0.8%, so three standard errors stay inside the 5% target.
HLL_LG_K = 14
# Relative standard deviation for active accounts: three standard deviations
# stay inside the 2% target.
ACTIVE_ACCOUNT_RSD = 0.005
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_amount_quantiles(stg_transactions: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of posting amounts per decoded type."""
    q = F.percentile_approx(
        "transaction_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        stg_transactions.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("postings"), q.alias("_q"))
        .select(
            "transaction_type",
            "postings",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def approx_distinct_partners_by_district(
    stg_transactions: DataFrame, dim_disposition: DataFrame, dim_client: DataFrame
) -> DataFrame:
    """Estimated distinct partner accounts per owner district and posting year.

    Postings are reduced to one mergeable HyperLogLog sketch per account and
    year before the owner lookup; sketches are then merged per district. The
    owner join moves one sketch per account-year instead of postings, and a
    repeated owner only repeats a sketch, which does not change a distinct
    count.
    """
    partner = F.col("partner_account_id")
    sketches = (
        stg_transactions.where(F.col("transaction_date").isNotNull())
        .groupBy("account_id", F.year("transaction_date").alias("year"))
        .agg(F.hll_sketch_agg(F.when(partner != "", partner), HLL_LG_K).alias("sketch"))
    )
    owned = sketches.join(account_owners(dim_disposition, dim_client), "account_id", "left")
    return owned.groupBy("district_id", "year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("partners")
    )


def approx_monthly_active_accounts(stg_transactions: DataFrame) -> DataFrame:
    """Estimated number of accounts with a posting in each month."""
    return (
        stg_transactions.where(F.col("transaction_date").isNotNull())
        .groupBy(month_start(F.col("transaction_date")).alias("month"))
        .agg(F.approx_count_distinct("account_id", ACTIVE_ACCOUNT_RSD).alias("active_accounts"))
    )


def frequent_partner_accounts(stg_transactions: DataFrame, share: float = 0.0001) -> DataFrame:
    """Partner accounts receiving at least ``share`` of all remittances to other banks.

    Counts are exact: a distributed grouped count is a spillable hash
    aggregate with map-side combining, so it needs no lossy sketch; the
    threshold needs one scalar, the number of remittances.
    """
    partner = F.col("partner_account_id")
    remittances = stg_transactions.where(
        (F.col("transaction_operation") == codes.REMITTANCE) & partner.isNotNull() & (partner != "")
    ).select("bank_code", "partner_account_id")
    counts = remittances.groupBy("bank_code", "partner_account_id").agg(
        F.count(F.lit(1)).alias("remittances")
    )
    total = remittances.count()
    return counts.where(F.col("remittances") >= F.lit(share * total))


def client_account_groups(dim_disposition: DataFrame) -> DataFrame:
    """Households: clients connected through shared accounts (links of any role)."""
    from bankmart.operators.components import connected_components

    links = dim_disposition.select("client_id", "account_id")
    labels = connected_components(links, "client_id", "account_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    accounts = (
        links.join(labels, "client_id")
        .groupBy("component")
        .agg(F.countDistinct("account_id").alias("group_accounts"))
    )
    return (
        labels.join(sizes, "component")
        .join(accounts, "component")
        .select(
            "client_id",
            F.col("component").alias("group_id"),
            "group_size",
            "group_accounts",
        )
    )
