"""Identity graph of client records linked, directly or transitively, by a shared passport or phone.

Nodes are the shared passports and phones, and a client who has both forms an edge between them.
A phone shared by a million records is therefore one node instead of half a trillion client pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    when,
)

from cardwarden.functions.columns import union_all
from cardwarden.operators.graphs import connected_components, multi_source_bfs
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize

# Default value entered when a client provides no phone number.
PLACEHOLDER_PHONE = "+7 000 000-00-00"


def cluster_clients(clients: DataFrame) -> DataFrame:
    """Return each client's cluster ID (the smallest ``client_id`` in the cluster) and cluster size."""
    shared_identifiers = find_shared_identifiers(clients)
    members = materialize(
        lookup_join(
            shared_identifiers,
            connected_components(_build_identifier_edges(shared_identifiers)),
            "node",
            "left",
        )
        .select("client_id", coalesce("component", "node").alias("component"))
        .distinct()
    )
    clusters = members.groupBy("component").agg(
        F.min("client_id").alias("cluster_id"), count("*").alias("size")
    )
    return lookup_join(
        clients, lookup_join(members, clusters, "component"), "client_id", "left"
    ).select(
        "client_id",
        coalesce("cluster_id", "client_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def compute_blacklist_distances(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """For each reachable client, return the nearest client with a blacklisted passport and the distance in hops."""
    blacklisted = lookup_join(clients, blacklist, "passport_num", "left_semi").select(
        "client_id", col("client_id").alias("source")
    )
    shared_identifiers = find_shared_identifiers(clients)
    node_distances = multi_source_bfs(
        _build_identifier_edges(shared_identifiers),
        shared_identifiers.join(blacklisted, "client_id"),
    )
    client_distances = lookup_join(
        shared_identifiers, node_distances, "node"
    ).withColumn("distance", col("distance") + 1)
    return (
        union_all([blacklisted.withColumn("distance", lit(0)), client_distances])
        .groupBy("client_id")
        .agg(
            F.min(struct("distance", col("source").alias("source_client_id"))).alias(
                "nearest"
            )
        )
        .select("client_id", "nearest.*")
    )


def find_shared_identifiers(clients: DataFrame) -> DataFrame:
    """Return ``client_id`` and ``node`` for every identifier shared by multiple clients."""
    identifiers = clients.select(
        "client_id", explode(_identifier_nodes()).alias("node")
    )
    shared_nodes = identifiers.groupBy("node").count().filter(col("count") > 1)
    return materialize(lookup_join(identifiers, shared_nodes, "node", "left_semi"))


def _identifier_nodes() -> Column:
    """Return a client's passport and phone as node IDs, excluding null, empty and placeholder values."""
    passport = col("passport_num")
    phone = col("phone")
    return array_compact(
        array(
            when(passport != "", concat(lit("passport:"), passport)),
            when(~phone.isin("", PLACEHOLDER_PHONE), concat(lit("phone:"), phone)),
        )
    )


def _build_identifier_edges(shared_identifiers: DataFrame) -> DataFrame:
    edges = shared_identifiers.groupBy("client_id").agg(
        F.min("node").alias("src"), F.max("node").alias("dst")
    )
    return edges.filter(col("src") != col("dst"))
