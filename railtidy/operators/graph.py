"""Connected components and hop distances of an undirected graph.

Neither high-degree nodes nor giant components overload a task. Each task fully traverses a bounded
partition of the edges, so a long chain takes a few iterations rather than one per edge.
Every iteration is checkpointed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from railtidy.functions.sql import quoted
from railtidy.operators import graph_tasks
from railtidy.operators.frames import aggregate, project, union_all
from railtidy.operators.lookup import Lookup, hint_shuffle_join
from railtidy.sources.scratch import checkpoint, checkpoint_and_measure

EDGES_PER_TASK = 500_000


def _compute_task_count(n_edges: int) -> int:
    return max(math.ceil(n_edges / EDGES_PER_TASK), 1)


def _checkpoint_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the links and return them with the number of tasks needed to process them."""
    checkpointed_df, metrics = checkpoint_and_measure(links, {"n_links": "count(*)"})
    return checkpointed_df, _compute_task_count(metrics.n_links)


def _build_min_parent_lookup(links: DataFrame) -> Lookup:
    return Lookup.of(aggregate(links, ["node"], {"smallest": "min(parent)"}))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to its parent's smallest parent, if there is one."""
    joined_df = _build_min_parent_lookup(links).translate(links, {"parent": "smallest"})
    return checkpoint(
        joined_df.selectExpr("node", "coalesce(smallest, parent) AS parent").distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all its other parents, to its smallest parent."""
    joined_df = _build_min_parent_lookup(links).join_to(links, ["node"], "inner")
    relinked_df = joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
    return checkpoint(relinked_df.distinct())


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has no other link."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    nodes = aggregate(
        endpoints, ["id"], {"unsettled": "bool_or(is_child) AND count(*) > 1"}
    )
    return nodes.filter("unsettled").isEmpty()


def _contract_partitions(links: DataFrame, n_tasks: int) -> DataFrame:
    partitioned_df = links.repartitionByRange(n_tasks, "parent", "node")
    node_type = links.schema["node"].dataType.simpleString()
    return partitioned_df.mapInArrow(
        graph_tasks.contract, f"node {node_type}, parent {node_type}"
    )


def _link_to_roots(links: DataFrame) -> DataFrame:
    """Rewrite (node, parent) links until each node's only parent is the smallest in its component.

    Per-partition contraction runs alone while it halves the links. Otherwise, the large-star and
    small-star steps of Kiveris et al. (SoCC 2014) merge components across partitions, which bounds
    the number of iterations.
    """
    links, n_tasks = _checkpoint_links(links)
    while n_tasks > 1:
        prev_n_tasks = n_tasks
        links, n_tasks = _checkpoint_links(_contract_partitions(links, n_tasks))
        if n_tasks > prev_n_tasks / 2:
            links = _small_star(_large_star(links))
            if _is_star_forest(links):
                return links
    return _contract_partitions(links, n_tasks)


def compute_spanning_edges(edges: DataFrame) -> DataFrame:
    """Return an edge from each node (``key_a``) to its component's smallest node (``key_b``)."""
    links = edges.selectExpr(
        "greatest(key_a, key_b) AS node", "least(key_a, key_b) AS parent"
    )
    return _link_to_roots(links).toDF("key_a", "key_b")


def connected_components(nodes: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Add ``component`` to ``nodes``: the smallest node connected to the one in column ``key``.

    ``edges`` has ``key_a`` and ``key_b``. An isolated node is its own component.
    """
    labelled_df = nodes.join(
        hint_shuffle_join(compute_spanning_edges(edges).toDF(key, "_root")), key, "left"
    )
    return project(
        labelled_df, nodes.columns, {"component": f"coalesce(_root, {quoted(key)})"}
    )


def _expand_frontiers(edges: DataFrame) -> DataFrame:
    """Run a join-based breadth-first search. Each round shuffles only the frontier's neighbours."""
    symmetric_edges_expr = "stack(2, key_a, key_b, key_b, key_a) AS (node, neighbour)"
    adjacency_df = checkpoint(edges.selectExpr(symmetric_edges_expr))
    levels = [Lookup.of(edges.selectExpr("origin AS node").distinct())]
    while not levels[-1].is_empty:
        neighbours_df = (
            levels[-1]
            .join_to(adjacency_df, ["node"], "semi")
            .selectExpr("neighbour AS node")
        )
        # A neighbour is unvisited unless it is in the frontier or the previous level.
        visited_df = hint_shuffle_join(union_all(level.frame for level in levels[-2:]))
        levels.append(
            Lookup.of(neighbours_df.distinct().join(visited_df, "node", "anti"))
        )
    return union_all(
        level.frame.selectExpr("node", f"{hops} AS hops")
        for hops, level in enumerate(levels)
    )


def compute_hop_distances(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``hops``, the shortest path length from the origin of its component.

    ``edges`` has ``key_a``, ``key_b`` and ``origin``, the source node of the edge's component.
    Components with up to ``EDGES_PER_TASK`` edges are searched in one task, larger ones with joins.
    """
    edges = checkpoint(edges.select("origin", "key_a", "key_b"))
    component_sizes = aggregate(edges, ["origin"], {"n": "count(*)"})
    large_components = Lookup.of(
        component_sizes.filter(f"n > {EDGES_PER_TASK}").drop("n")
    )
    n_tasks = _compute_task_count(edges.count())
    partitioned_df = large_components.join_to(edges, ["origin"], "anti").repartition(
        n_tasks, "origin"
    )
    distances = partitioned_df.mapInArrow(graph_tasks.search, "node STRING, hops INT")
    if large_components.is_empty:
        return distances
    return distances.union(
        _expand_frontiers(large_components.join_to(edges, ["origin"], "semi"))
    )
