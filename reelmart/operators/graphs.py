"""Graph reachability over non-null ``(node, parent)`` edge lists. Cycles are allowed.

Every algorithm iterates until convergence, with no depth limit. Each iteration is materialized to shared
storage, so losing an executor costs at most part of one iteration, and only one scalar per iteration is
collected to the driver. No step collects all of a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookups import skew_aware_join, with_group_totals
from reelmart.operators.partitioning import force_shuffle_join
from reelmart.sources.scratch import (
    materialize,
    materialize_and_measure,
    union_materialized,
)

SHORTCUTS_PER_NODE = 16


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path as ``(node, ancestor, hops)`` for every pair connected by one or more edges.

    Uses path doubling: any shortest path beyond the current depth is a path of exactly that depth
    followed by another shortest path, so each iteration doubles the depth. Leaf nodes (no incoming
    edges), which make up most of a hierarchy, are excluded from the loop and joined back at the end.
    """
    one_hop_cols = ("node", F.col("parent").alias("ancestor"), F.lit(1).alias("hops"))
    paths, frontier_size = materialize_and_measure(
        _inner_edges(edges).select(*one_hop_cols), F.count("*")
    )
    depth = 1
    while frontier_size:
        extended_paths = _merge_shortest_paths(
            paths, _extend_paths(paths.filter(F.col("hops") == depth), paths)
        )
        depth *= 2
        paths, frontier_size = materialize_and_measure(
            extended_paths, F.count_if(F.col("hops") == depth)
        )
    direct_paths = edges.select(*one_hop_cols).distinct()
    return _merge_shortest_paths(direct_paths, _extend_paths(direct_paths, paths))


def propagate_to_descendants(edges: DataFrame, node_items: DataFrame) -> DataFrame:
    """Return the distinct ``(node, item)`` pairs where the item belongs to the node or any of its ancestors.

    Items are propagated along edges, so the cost scales with the output size rather than the number of
    ancestors, which is quadratic on a long chain or a large cycle. Each node also keeps a few shortcuts
    to ancestors, whose distance doubles every iteration (pointer jumping). The choice of shortcuts affects
    only the iteration count, since every item new to a node is also propagated along all its edges.
    Each iteration materializes only the delta.
    """
    inner_edges = materialize(_inner_edges(edges))
    # Each state row holds either an item or a shortcut for its node.
    seed = node_items.unionByName(
        inner_edges.withColumnRenamed("parent", "shortcut"), allowMissingColumns=True
    )
    state, new_count = materialize_and_measure(
        _compact_state(seed.withColumn("is_new", F.lit(True))), F.count("item")
    )
    deltas = [state]
    known_items = _select_items(state)
    while new_count:
        state, new_count = materialize_and_measure(
            _propagate_step(inner_edges, state, known_items), F.count("item")
        )
        deltas.append(state)
        if new_count:
            known_items = _select_items(union_materialized(deltas))
    inherited_items = force_shuffle_join(edges).join(
        known_items.withColumnRenamed("node", "parent"), "parent"
    )
    return known_items.unionByName(inherited_items.select("node", "item")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, where ``component`` is the smallest connected node, ignoring edge direction.

    The smallest node of each component has no row of its own. Implements the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the
    edge count never grows, and the number of iterations is polylogarithmic.
    """
    oriented_edges = edges.filter("node <> parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    stars, changed_count = materialize_and_measure(
        oriented_edges.distinct(), F.count("*")
    )
    while changed_count:
        stars, changed_count = materialize_and_measure(
            _small_star(_large_star(stars)), F.count_if("moved")
        )
    return stars.select("node", F.col("parent").alias("component"))


def _inner_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges whose source node has an incoming edge."""
    parents = edges.select(F.col("parent").alias("node")).distinct()
    return skew_aware_join(
        edges, force_shuffle_join(parents), ["node"], "left_semi"
    ).distinct()


def _extend_paths(prefixes: DataFrame, paths: DataFrame) -> DataFrame:
    suffixes = paths.selectExpr(
        "node AS ancestor", "ancestor AS beyond", "hops AS further"
    )
    return prefixes.join(suffixes, "ancestor").selectExpr(
        "node", "beyond AS ancestor", "hops + further AS hops"
    )


def _merge_shortest_paths(paths: DataFrame, other_paths: DataFrame) -> DataFrame:
    return (
        paths.unionByName(other_paths)
        .groupBy("node", "ancestor")
        .agg(F.min("hops").alias("hops"))
    )


def _select_items(state: DataFrame) -> DataFrame:
    return state.filter("item IS NOT NULL").select("node", "item")


def _propagate_step(
    edges: DataFrame, state: DataFrame, known_items: DataFrame
) -> DataFrame:
    """Compute each node's delta from its parents' new items and all items and shortcuts of its shortcut targets."""
    shortcuts = state.filter("shortcut IS NOT NULL").selectExpr(
        "node", "shortcut AS parent", "true AS is_jump"
    )
    all_edges = force_shuffle_join(
        edges.selectExpr("node", "parent", "false AS is_jump").unionByName(shortcuts)
    )
    delta = state.filter("item IS NOT NULL OR shortcut IS NOT NULL").withColumn(
        "is_jump", F.isnotnull("shortcut")
    )
    shortcut_items = known_items.withColumn("is_jump", F.lit(True))
    messages = delta.unionByName(
        shortcut_items, allowMissingColumns=True
    ).withColumnRenamed("node", "parent")
    updates = all_edges.join(messages, ["parent", "is_jump"]).selectExpr(
        *state.columns, "true AS is_new"
    )
    return _compact_state(
        updates.unionByName(
            known_items.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
    )


def _compact_state(state: DataFrame) -> DataFrame:
    """Keep each node's distinct new items and a bounded subset of its shortcuts."""
    bucket = F.pmod(F.xxhash64("shortcut"), F.lit(SHORTCUTS_PER_NODE))
    by_bucket = state.groupBy("node", "item", bucket)
    deduplicated_df = by_bucket.agg(
        F.min("shortcut").alias("shortcut"), F.every("is_new").alias("new")
    )
    return deduplicated_df.filter("new").select("node", "item", "shortcut")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest parent, if it has one."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min(edges["parent"]).alias("lowest")
    )
    return skew_aware_join(edges, min_parents, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and connect its other parents to that one."""
    rewired_edges = with_group_totals(
        edges, ["node"], F.min("parent").alias("lowest")
    ).selectExpr(
        "IF(parent = lowest, node, parent) AS node",
        "lowest AS parent",
        "moved OR parent <> lowest AS moved",
    )
    return rewired_edges.groupBy("node", "parent").agg(
        F.bool_or("moved").alias("moved")
    )
