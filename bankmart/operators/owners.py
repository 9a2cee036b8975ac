"""Attribute account-level rows to the account's owner and the owner's district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.codes import OWNER


def account_owners(dim_disposition: DataFrame, dim_client: DataFrame) -> DataFrame:
    """One row per (account_id, owner): ``primary_client_id`` and the owner's ``district_id``.

    An owner is a link whose type is exactly 'OWNER' (case counts). The owner's
    district is the client's current home district, not the account's branch;
    an owner missing from the client dimension keeps a null district.
    The result grows with accounts, so the join strategy is left to adaptive
    execution, which broadcasts it only when its measured size is small.
    """
    owners = dim_disposition.where(F.col("type") == F.lit(OWNER)).select(
        "account_id", F.col("client_id").alias("primary_client_id")
    )
    clients = dim_client.select(
        F.col("client_id").alias("primary_client_id"), "district_id"
    )
    return owners.join(clients, "primary_client_id", "left").select(
        "account_id", "district_id", "primary_client_id"
    )


def attach_owner(df: DataFrame, dim_disposition: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Left-join each row to its account's owners.

    A row on an account without an owner appears once with null
    ``district_id`` and ``primary_client_id``; an account with two owners
    yields the row once per owner. The two lookups are joined to each other
    first, so the large side crosses a single exchange; a hot account on the
    large side is split by adaptive skew-join handling.
    """
    return df.join(account_owners(dim_disposition, dim_client), "account_id", "left")
