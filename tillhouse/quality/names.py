"""Detect likely duplicate stores, products and people in the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import fold_name
from tillhouse.operators.components import connected_components
from tillhouse.operators.edit_distance import find_one_edit_edges
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import Dimension


def find_name_collisions(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension members whose names collide when case and accents are ignored.

    Each row includes the `group_size` and the group's lowest id, `kept_id`.
    """
    match_key = [*dimension.scope, "folded"]
    normalized = members.withColumn("folded", fold_name(dimension.name))
    groups = normalized.groupBy(match_key).agg(
        F.min(dimension.id).alias("kept_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        normalized, groups.filter(F.col("group_size") > 1), match_key
    ).drop("folded")


def cluster_by_edit_distance(clients: DataFrame) -> DataFrame:
    """Assign every client to a cluster of names connected by single-character edits, ignoring case.

    The `cluster_id` is the lowest client id in the cluster.
    """
    names = clients.select(
        F.col("client_id").alias("id"), F.lower("client_name").alias("text")
    )
    components = connected_components(find_one_edit_edges(names))
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    clusters = lookup_join(components, sizes, ["component"]).withColumnRenamed(
        "node", "client_id"
    )
    return clients.join(clusters, "client_id", "left").select(
        "client_id",
        F.coalesce("component", "client_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
