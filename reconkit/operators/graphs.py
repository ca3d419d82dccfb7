"""Find root nodes and connected components in a number of iterations logarithmic in graph depth.

Each iteration is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor loss to the current iteration. Both sides of every join read
directly from a shuffle, so adaptive query execution (AQE) can split the skewed partitions of nodes
with many descendants. These functions trigger Spark jobs eagerly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from reconkit.operators.joins import lookup
from reconkit.operators.shaping import union_all
from reconkit.scratch import materialize

# Pointer jumps in an iteration reuse one shuffle of all nodes; three quadruple the depth covered.
_JUMPS_PER_PASS = 3


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Find the root of every node in ``parent_links``, which has one ``parent`` per ``node``.

    Returns each ``node`` with its ``root`` and its ``depth`` in edges; both are null for a node
    that is in a cycle or leads into one. Pointer jumping replaces a node's farthest known ancestor
    with that ancestor's own, multiplying the depth covered. Each iteration resolves at least the
    shallowest unresolved node that has a root, so once none is resolved, only cycles remain.
    """
    open_nodes = materialize(parent_links).select(
        "node",
        col("parent").alias("root"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("done"),
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        all_nodes = union_all([open_nodes, *resolved_dfs])
        updated_nodes = materialize(
            reduce(_jump_pointers, [all_nodes] * _JUMPS_PER_PASS, open_nodes)
        )
        resolved_count, open_count = updated_nodes.agg(
            count_if("done"), count_if(~col("done"))
        ).first()
        resolved_dfs.append(updated_nodes.filter("done"))
        open_nodes = updated_nodes.filter(~col("done"))
        if resolved_count == 0 or open_count == 0:
            rootless_nodes = open_nodes.select("node")
            return (
                union_all(resolved_dfs)
                .drop("done")
                .unionByName(rootless_nodes, allowMissingColumns=True)
            )


def _jump_pointers(open_nodes: DataFrame, all_nodes: DataFrame) -> DataFrame:
    ancestors = all_nodes.select(
        struct("root", "depth", "done").alias("onward"), col("node").alias("root")
    )
    return lookup(open_nodes, ancestors, ["root"]).select(
        "node",
        coalesce("onward.root", "root").alias("root"),
        (col("depth") + zeroifnull("onward.depth")).alias("depth"),
        coalesce("onward.done", lit(True)).alias("done"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, given ``edges`` of ``node`` and ``neighbour`` pairs.

    A component is identified by its smallest node. Each iteration links every node to its smallest
    neighbour with a lower id and contracts the resulting trees into their roots, until no edges
    remain. The number of nodes in a component at least halves every two iterations.
    """
    edges = materialize(_canonicalise_edges(edges))
    labels = None
    while True:
        parent_links = edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        roots = find_roots(parent_links).select("node", col("root").alias("component"))
        if labels is None:
            labels = roots
        else:
            labels = materialize(
                _relabel(labels, "component", roots).unionByName(roots)
            )
        edges = materialize(
            _canonicalise_edges(
                _relabel(_relabel(edges, "node", roots), "neighbour", roots)
            )
        )
        if edges.isEmpty():
            root_labels = labels.select(
                col("component").alias("node"), "component"
            ).distinct()
            return labels.unionByName(root_labels)


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from the larger node to the smaller, and deduplicate."""
    endpoints = ["node", "neighbour"]
    return (
        edges.filter(col("node") != col("neighbour"))
        .select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("neighbour")
        )
        .distinct()
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with the roots they were contracted into."""
    root_lookup = roots.select(
        col("node").alias(column), col("component").alias("_root")
    )
    joined_df = lookup(df, root_lookup, [column])
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")
