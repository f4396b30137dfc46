"""Connected components, each labelled with its smallest node id.

Alternates large-star and small-star steps (Kiveris et al., "Connected components in MapReduce and beyond",
2014). The steps never increase the edge count or collect a node's neighbours, and graphs that are already nearly
stars, such as those linking duplicates, converge in one or two steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize

_EDGES_PER_TASK = 100_000


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to a smaller id. Edges must have ``high`` > ``low``."""
    edges = materialize(input_edges.select("high", "low").distinct())
    is_large_step = False
    # The session's partition count is sized for the corpus; the edge list is far smaller and is rewritten in every step.
    num_partitions = 1 + edges.count() // _EDGES_PER_TASK
    while True:
        non_star_nodes = materialize(
            _find_non_star_nodes(edges).coalesce(num_partitions)
        )
        needs_large_star, needs_small_star = non_star_nodes.agg(
            F.max(col("above") > 0), F.max(col("below") > 1)
        ).first()
        if needs_large_star is None:
            return edges.toDF("node", "component")
        is_large_step = needs_large_star and not (is_large_step and needs_small_star)
        step = _large_star if is_large_step else _small_star
        edges = materialize(
            step(edges, non_star_nodes).distinct().coalesce(num_partitions)
        )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes that are neither the centre nor a leaf of a star, with their smallest neighbour as ``least``."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) as (node, other)")
    is_smaller = col("other") < col("node")
    nodes = adjacency.groupBy("node").agg(
        F.min("other").alias("least"),
        count_if(is_smaller).alias("below"),
        count_if(~is_smaller).alias("above"),
    )
    return nodes.filter("below > 0 and below + above > 1")


def _large_star(edges: DataFrame, tangled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, tangled.selectExpr("node as low", "least"), "low", "left"
    )
    return joined.selectExpr("high", "coalesce(least, low) as low")


def _small_star(edges: DataFrame, tangled: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, tangled.selectExpr("node as high", "least"), "high", "left"
    )
    return joined.selectExpr(
        "if(least < low, low, high) as high", "coalesce(least, low) as low"
    )
