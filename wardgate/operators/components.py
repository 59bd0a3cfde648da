"""Connected components of a graph of any size and diameter.

Edges always point from a `node` to a smaller `parent`. The large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond", are iterated until every node points at
the smallest node in its component. The steps never add edges and need only aggregations and equi-joins,
so the neighbours of a high-degree node are never collected. Before each iteration, every task applies
path compression to bounded chunks of its own partition.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardgate.execution import materialize
from wardgate.operators.rows import aggregate, join_lookup, filter_without_pushdown

# Chunk size for local path compression. Larger chunks need fewer iterations to converge.
EDGES_PER_TASK = 1_000_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` of a two-column undirected edge list with its `group_id`, `group_size` and `link_count`.

    `group_id` is the component's smallest node. Duplicate edges, self-loops and edges to null are ignored.
    """
    edges = _normalize_edges(links)
    degrees = aggregate(
        edges.selectExpr("explode(array(node, parent)) AS node"),
        ["node"],
        link_count="count(*)",
    )
    stars = _contract_to_stars(edges)
    sizes = aggregate(stars, ["parent AS group_id"], group_size="count(*) + 1")
    members = degrees.join(stars, "node", "left").selectExpr(
        "*", "coalesce(parent, node) AS group_id"
    )
    return join_lookup(members, sizes, ["group_id"]).selectExpr(
        "node", "group_id", "group_size", "link_count"
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column undirected edge list to `root`, its component's smallest node."""
    return _contract_to_stars(_normalize_edges(links)).toDF("node", "root")


def _normalize_edges(links: DataFrame) -> DataFrame:
    directed_edges = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    return materialize(
        filter_without_pushdown(directed_edges, "node != parent").distinct(), "links"
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    while True:
        coalesced_edges = edges.coalesce(edges.count() // EDGES_PER_TASK + 1)
        edges = materialize(
            coalesced_edges.mapInArrow(_compress_paths, edges.schema), "components"
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize(
            _small_star(materialize(_large_star(edges), "components")), "components"
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, TRUE, parent, FALSE) AS (node, has_parent)"
    )
    nodes = aggregate(
        endpoints, ["node"], unsettled="bool_or(has_parent) AND count(*) > 1"
    )
    return nodes.where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each edge at its parent's smallest parent."""
    min_parents = aggregate(edges, ["node"], lowest="min(parent)").toDF(
        "parent", "lowest"
    )
    joined_df = join_lookup(edges, min_parents, ["parent"], "left")
    return joined_df.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and point its other parents at that one."""
    min_parents = aggregate(edges, ["node"], lowest="min(parent)")
    joined_df = join_lookup(edges, min_parents, ["node"])
    return joined_df.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def find_local_component_roots(node_count: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to `node_count` - 1."""
    roots = np.arange(node_count)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return roots


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered_batches = [
            first_batch,
            *islice(batches, EDGES_PER_TASK // len(first_batch)),
        ]
        nodes, parents = pa.Table.from_batches(buffered_batches).columns
        node_ids = pa.chunked_array(nodes.chunks + parents.chunks).unique().sort()
        edges = np.column_stack(
            [
                pc.index_in(endpoints, node_ids).to_numpy()
                for endpoints in (nodes, parents)
            ]
        )
        roots = find_local_component_roots(len(node_ids), edges)
        children = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(children), "parent": node_ids.take(roots[children])}
        )
