"""Clients that are connected through the agreements they held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import components


def client_groups(history: DataFrame) -> DataFrame:
    """One row per client: its group, named by the smallest client in it, and the group's size and agreements.

    Two clients are linked if an agreement has versions with both, at whatever times. Each agreement links its
    clients to the smallest of them, so it gives one link for each client and never a pair of every two. Rows
    without a client are left out; those without an agreement link nothing.
    """
    held = history.where("client_id is not null").select("agrmnt_id", "client_id").distinct()
    lowest = held.where("agrmnt_id is not null").groupBy("agrmnt_id").agg(F.min("client_id").alias("b"))
    found = components(held.join(lowest, "agrmnt_id").select(F.col("client_id").alias("a"), "b"))

    def grouped(clients: DataFrame, name: str) -> DataFrame:
        roots = found.withColumnRenamed("node", name)
        return clients.join(roots, name, "left").withColumn("group_id", F.coalesce("root", name)).drop("root")

    members = grouped(held.select("client_id").distinct(), "client_id")
    # All clients of an agreement are in one group, so any of them tells where it counts.
    agreements = grouped(lowest, "b").groupBy("group_id").agg(F.count(F.lit(1)).alias("n_agreements"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_clients")).join(agreements, "group_id", "left")
    return members.join(sizes, "group_id").select(
        "client_id", "group_id", "n_clients", F.coalesce("n_agreements", F.lit(0)).cast("bigint").alias("n_agreements")
    )
