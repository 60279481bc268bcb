"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.limits import TASK_ROWS
from basketcover.operators.batches import Columns, map_groups
from basketcover.operators.skew import join_lookup
from basketcover.runtime import materialize


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its component, within a single task."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        crosses_components = root[src] != root[dst]
        src = root[src[crosses_components]]
        dst = root[dst[crosses_components]]
    return root


def _label_edges(edges: pa.Table) -> Iterator[Columns]:
    endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
    yield {
        "node": nodes,
        "component": nodes[local_connected_components(len(nodes), src, dst)],
    }


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return each ``node`` and its ``component`` (a member's id) for edges ``a`` to ``b``.

    Each node is merged into the neighbour with the lowest hash, and the graph is contracted
    recursively until it fits in one task. This takes a logarithmic number of passes even for a
    long chain (local contraction; Lacki, Mirrokni and Wlodarczyk 2018). Nodes without an edge
    to another node are omitted.
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= TASK_ROWS.of(edges):
        return materialize(
            map_groups(edges, _label_edges, ["node bigint", "component bigint"])
        )
    merge_targets = materialize(
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, xxhash64({depth}, neighbour)) AS target"))
    )
    src_mapped_edges = join_lookup(edges, merge_targets.toDF("a", "target_a"), ["a"])
    mapped_edges = join_lookup(
        src_mapped_edges, merge_targets.toDF("b", "target_b"), ["b"]
    )
    components = connected_components(
        mapped_edges.selectExpr("target_a AS a", "target_b AS b"), depth + 1
    )
    labelled_nodes = join_lookup(
        merge_targets, components.toDF("target", "component"), ["target"], "left"
    )
    return materialize(
        labelled_nodes.selectExpr("node", "coalesce(component, target) AS component")
    )
