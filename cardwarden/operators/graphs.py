"""Graph algorithms implemented as joins and aggregations over an edge list with ``src`` and ``dst`` columns.

Edges are undirected. No step collects a node's neighbours in one task, so high-degree nodes do not cause
skew. Lineage is truncated by writing to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from cardwarden.functions.columns import total, union_all
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize

_ITERATIONS_PER_JOB = 5
_RANK_COLUMNS = ("rank", "next_rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each non-isolated node; a component's id is one of its nodes.

    Each iteration contracts every node into its neighbour with the lowest hash, using a new seed each time.
    This removes a constant fraction of the nodes regardless of topology, so the iteration count is logarithmic
    in the graph size (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    edges = materialize(edges.filter(col("src") != col("dst")).select("src", "dst"))
    while not contractions or not edges.isEmpty():
        min_endpoint = least(
            *(
                _hash_sort_key(endpoint, seed=len(contractions))
                for endpoint in ("src", "dst")
            )
        )
        contraction = materialize(
            _symmetrize_edges(edges)
            .groupBy(col("src").alias("node"))
            .agg(F.min(min_endpoint)["node"].alias("component"))
        )
        contractions.append(contraction)
        contracted_edges = _relabel(
            _relabel(edges, "src", contraction), "dst", contraction
        )
        edges = materialize(
            contracted_edges.filter(col("src") != col("dst")).distinct()
        )

    components = contractions.pop()
    for contraction in reversed(contractions):
        components = _relabel(contraction, "component", components)
    return components


def multi_source_bfs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from multiple source nodes at once.

    ``sources`` has a ``node`` column and a ``source`` label. Returns each reachable ``node`` with its
    ``distance`` in hops and the smallest ``source`` at that distance.
    """
    weighted_edges = materialize(
        _symmetrize_edges(edges).distinct().withColumn("cost", lit(1))
    )
    self_loops = (
        weighted_edges.select("src")
        .distinct()
        .withColumns({"dst": col("src"), "cost": lit(0)})
    )
    adjacency = materialize(
        weighted_edges.unionByName(self_loops).withColumnRenamed("src", "node")
    )

    frontier = materialize(
        _select_shortest_paths(sources.withColumn("distance", lit(0)))
    )
    visited = [frontier]
    while not frontier.isEmpty():
        reached = frontier
        for _ in range(_ITERATIONS_PER_JOB):
            expanded = lookup_join(adjacency, reached, "node")
            reached = _select_shortest_paths(
                expanded.selectExpr(
                    "dst as node", "distance + cost as distance", "source"
                )
            )
        # Only nodes found by the last two jobs are close enough to the frontier to be revisited.
        visited.append(
            materialize(
                lookup_join(
                    reached, union_all(visited[-2:]).select("node"), "node", "left_anti"
                )
            )
        )
        frontier = visited[-1].filter(
            col("distance") == (len(visited) - 1) * _ITERATIONS_PER_JOB
        )
    return union_all(visited)


def bipartite_pagerank(
    edges: DataFrame, sources: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute personalised PageRank on a bipartite graph with ``src`` and ``dst`` as its two sides.

    The random walk restarts uniformly at the ``sources`` (a unique ``node`` column) that occur as ``src``.
    Returns ``side`` (``src`` or ``dst``), ``node`` and ``rank`` for every node.

    Each side's ranks depend only on the other side's ranks from the previous iteration. Each step therefore
    propagates the ranks of two consecutive iterations in one direction only, which halves the work.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    edges = materialize(edges.select("src", "dst").distinct())
    # Iterate on numeric ids, which are much cheaper to hash, sort and shuffle than strings.
    nodes = {side: _assign_node_ids(edges, side) for side in ("src", "dst")}
    indexed_edges = edges
    for side, node_ids in nodes.items():
        indexed_edges = lookup_join(
            indexed_edges,
            node_ids.selectExpr(f"node as {side}", f"id as {side}_id"),
            side,
        )
    indexed_edges = materialize(indexed_edges.select("src_id", "dst_id"))

    seeds = materialize(
        lookup_join(nodes["src"], sources, "node", "left_semi").select("id")
    )
    initial_rank = 1 / max(seeds.count(), 1)
    restart_ranks = seeds.withColumns(
        dict.fromkeys(_RANK_COLUMNS, lit((1 - damping) * initial_rank))
    )

    def sum_contributions(side: str, *contribution_dfs: DataFrame) -> DataFrame:
        combined = union_all([nodes[side].select("id", "degree"), *contribution_dfs])
        return combined.groupBy("id").agg(
            *(total(name).alias(name) for name in ("degree", *_RANK_COLUMNS))
        )

    # After n steps, ranks[from_side] holds that side's ranks for iterations n and n + 1.
    from_side, to_side = "src", "dst"
    ranks = {
        from_side: sum_contributions(
            from_side, restart_ranks.withColumn("rank", lit(initial_rank))
        )
    }
    for steps_left in reversed(range(iterations)):
        contributions = ranks[from_side].select(
            col("id").alias(f"{from_side}_id"),
            *(
                (damping * col(name) / col("degree")).alias(name)
                for name in _RANK_COLUMNS
            ),
        )
        messages = lookup_join(
            indexed_edges, contributions, f"{from_side}_id"
        ).selectExpr(f"{to_side}_id as id", *_RANK_COLUMNS)
        new_ranks = (
            sum_contributions(to_side, messages, restart_ranks)
            if to_side == "src"
            else sum_contributions(to_side, messages)
        )
        ranks[to_side] = (
            materialize(new_ranks)
            if steps_left % _ITERATIONS_PER_JOB == 1
            else new_ranks
        )
        from_side, to_side = to_side, from_side
    return union_all(
        nodes[side]
        .join(ranks[side], "id")
        .select(lit(side).alias("side"), "node", col(name).alias("rank"))
        for side, name in zip((from_side, to_side), _RANK_COLUMNS, strict=True)
    )


def _assign_node_ids(edges: DataFrame, side: str) -> DataFrame:
    degrees = edges.groupBy(col(side).alias("node")).agg(count("*").alias("degree"))
    return materialize(degrees.withColumn("id", monotonically_increasing_id()))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) as (src, dst)")


def _hash_sort_key(node_column: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_column).alias("hash"), col(node_column).alias("node")
    )


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component id, leaving unmatched nodes unchanged."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        lookup_join(df, labels, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest_path = F.min(struct("distance", "source")).alias("best")
    return paths.groupBy("node").agg(shortest_path).select("node", "best.*")
