"""Compute node levels in independent parent-child graphs (one per database) of any depth.

Edges have the string columns `graph`, `parent` and `child`. An edge with a null parent marks its
child as a source node.

The graphs are contracted iteratively. Bypassing a node connects its children directly to its
parents with shortcut edges of the summed length, which preserves all levels. Leaf nodes are
retired (removed) with their edges. Each step roughly halves a chain and reads only the remaining
edges. Levels are then propagated to the retired nodes in reverse order of removal.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    pmod,
    try_multiply,
    when,
    xxhash64,
)

from ledgerferry.functions.text import is_true
from ledgerferry.operators.frames import union_all
from ledgerferry.operators.joins import join_lookup
from ledgerferry.runtime import literal_frame
from ledgerferry.sources.scratch import delete_materialized, materialize

NODE_KEY = ["graph", "child"]
PARENT_KEY = ["graph", "parent"]
# Bypassing a node creates an edge per parent-child pair. For nodes with multiple parents, this is
# only worthwhile when the number of pairs is small.
MAX_BYPASS_PAIRS = 12

Aggregate = Callable[[Column | str], Column]


def shortest_levels(edges: DataFrame) -> DataFrame:
    """Return the `level` of each reachable `child`: its shortest distance from a source node."""
    return _compute_levels(edges, F.min)


def longest_levels(edges: DataFrame) -> DataFrame:
    """Return the `level` of each `child` whose parents all have one: their maximum level plus 1.

    Source nodes without parents have level 0. Nodes in or downstream of a cycle are omitted.
    """
    return _compute_levels(edges, F.max)


def _compute_levels(edges: DataFrame, agg_fn: Aggregate) -> DataFrame:
    levels = literal_frame(
        edges.sparkSession, [], "graph string, child string, level int"
    )
    candidate_level = col("length") + when(col("parent").isNull(), 0).otherwise(
        col("level")
    )
    n_required = F.count("*") if agg_fn is F.max else 1
    level = when(
        F.count(candidate_level) >= n_required, agg_fn(candidate_level).cast("int")
    ).alias("level")
    for retired_edges in reversed(_contract_graph(edges, agg_fn)):
        parent_levels = levels.withColumnRenamed("child", "parent")
        candidates = join_lookup(
            retired_edges, parent_levels, PARENT_KEY, "left", spread_by="child"
        )
        levels = levels.union(
            materialize(candidates.groupBy(*NODE_KEY).agg(level).dropna(subset="level"))
        )
        delete_materialized(retired_edges)
    return levels


def _contract_graph(edges: DataFrame, agg_fn: Aggregate) -> list[DataFrame]:
    """Contract the graph and return the edges retired per step. Remaining nodes have no level."""
    # Lengths double repeatedly around a cycle, so use floating point to avoid integer overflow.
    length = col("parent").isNotNull().cast("double")
    edges = _merge_parallel_edges(edges.withColumn("length", length), agg_fn)
    retired_by_step = []
    settled_level = -1
    for step in count():
        nodes = materialize(_compute_node_stats(edges, agg_fn, step))
        all_parents_resolved = col("start").isNotNull() & (col("n_parents") == 0)
        min_distance, n_ready = nodes.agg(
            F.min("start"), count_if(all_parents_resolved)
        ).first()
        if min_distance is None or (agg_fn is F.max and not n_ready):
            delete_materialized(edges, nodes)
            return retired_by_step
        # Each step advances the shortest-path frontier by at least one level, even with cycles.
        settled_level = max(settled_level + 1, min_distance)
        is_shortest = lit(agg_fn is F.min) & (col("start") <= settled_level)
        actions = materialize(
            _plan_node_actions(nodes, all_parents_resolved | is_shortest, step)
        )

        marked_edges = materialize(
            join_lookup(edges, actions, NODE_KEY, "left", spread_by="parent")
        )
        retired_by_step.append(
            materialize(marked_edges.filter("change = 'retire'").drop("change"))
        )
        unreachable_nodes = actions.filter(
            (col("change") == "cut") & lit(agg_fn is F.min)
        )
        stale_dfs = (edges, nodes, actions, marked_edges)
        edges = _merge_parallel_edges(
            _bypass_nodes(marked_edges, unreachable_nodes), agg_fn
        )
        delete_materialized(*stale_dfs)


def _compute_node_stats(edges: DataFrame, agg_fn: Aggregate, step: int) -> DataFrame:
    """Compute each node's in-degree, out-degree, source edge length (`start`) and bypass flags."""
    parent_nodes = edges.dropna(subset="parent").selectExpr("graph", "parent AS child")
    is_source_edge = col("parent").isNull()
    is_parent_selected = ~is_source_edge & (
        _node_hash_bucket("parent", step, sides=2) == 0
    )
    return (
        union_all([edges, parent_nodes])
        .groupBy(*NODE_KEY)
        .agg(
            agg_fn(when(is_source_edge, col("length"))).alias("start"),
            F.count("parent").alias("n_parents"),
            count_if(col("length").isNull()).alias("n_children"),
            bool_or(is_parent_selected).alias("a_parent_moves"),
            bool_or(col("parent").eqNullSafe(col("child"))).alias("is_own_parent"),
        )
    )


def _plan_node_actions(nodes: DataFrame, is_settled: Column, step: int) -> DataFrame:
    """Select the nodes to `retire`, `bypass`, `settle` (bypass via source edge only) or `cut`."""
    n_parents = col("n_parents")
    n_children = col("n_children")
    # Skip some chain nodes: bypassing every node of a cycle at once would rotate it, not shrink it.
    is_selected_chain_node = (n_parents == 1) & (
        _node_hash_bucket("child", step, sides=16) > 0
    )
    # Bypassing a multi-parent node in the same step as its parents would multiply their edges.
    is_selected = (_node_hash_bucket("child", step, sides=2) == 0) & ~col(
        "a_parent_moves"
    )
    is_small_junction = (n_parents > 1) & (
        try_multiply(n_parents, n_children) <= MAX_BYPASS_PAIRS
    )
    action = (
        when(n_children == 0, "retire")
        .when(is_settled, "settle")
        .when(n_parents == 0, "cut")
        .when(
            ~col("is_own_parent")
            & (is_selected_chain_node | (is_small_junction & is_selected)),
            "bypass",
        )
    )
    return nodes.select(*NODE_KEY, action.alias("change")).dropna(subset="change")


def _bypass_nodes(marked_edges: DataFrame, unreachable_nodes: DataFrame) -> DataFrame:
    """Apply this step's node actions and return the remaining edges.

    Outgoing edges of `unreachable_nodes` get a null length and are dropped.
    """
    action = col("change")
    should_drop = (action == "retire") | (
        (action == "settle") & col("parent").isNotNull()
    )
    remaining_edges = marked_edges.filter(~is_true(should_drop))
    shortcuts = union_all(
        [remaining_edges.dropna(subset="change"), unreachable_nodes]
    ).selectExpr("graph", "child AS parent", "struct(parent, length) AS detour")
    rewired_edges = join_lookup(
        remaining_edges, shortcuts, PARENT_KEY, "left", spread_by="child"
    ).selectExpr(
        *NODE_KEY,
        "IF(detour IS NULL, parent, detour.parent) AS parent",
        "IF(detour IS NULL, length, length + detour.length) AS length",
    )
    return rewired_edges.dropna(subset="length")


def _merge_parallel_edges(edges: DataFrame, agg_fn: Aggregate) -> DataFrame:
    """Keep one edge per parent-child pair.

    Self-loops never shorten a path, so they are dropped for shortest paths. For longest paths
    they are kept, because they prevent the node from getting a level.
    """
    if agg_fn is F.min:
        edges = edges.filter(~col("parent").eqNullSafe(col("child")))
    return materialize(
        edges.groupBy(*NODE_KEY, "parent").agg(agg_fn("length").alias("length"))
    )


def _node_hash_bucket(node: str, step: int, sides: int) -> Column:
    """Hash a node and step into one of `sides` buckets, deterministically across tasks."""
    return pmod(xxhash64(lit(step), "graph", node), lit(sides))
