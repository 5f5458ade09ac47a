"""Connected components for graphs made up mostly of stars, such as near-duplicate graphs.

Each task first computes local components within a bounded block of edges. This contracts a star of
any size to at most one edge per block, so the general algorithm only runs on the remaining edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whatif.operators.components import connected_components
from whatif.operators.partitioning import lookup_join
from whatif.sources.scratch import materialize, materialize_if_needed


def _find_local_components(edges: pa.Table) -> pa.Table:
    """Map each node to the smallest node in its connected component within this block of edges."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "root": nodes[root]})


def merge_components(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel ``component`` using a node-to-component ``mapping``, keeping unmapped values."""
    joined = lookup_join(
        labels, mapping.toDF("component", "merged"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        labels.columns
    )


def star_components(edges: DataFrame, edges_per_block: int = 500_000) -> DataFrame:
    """Label each ``node`` in the edges ``a, b`` with its ``component``, the id of a member node."""
    edges = materialize_if_needed(edges.select("a", "b"))
    block_id = F.pmod(F.xxhash64("a", "b"), F.lit(1 + edges.count() // edges_per_block))
    blocks = edges.withColumn("block", block_id).groupBy("block")
    roots = materialize(
        blocks.applyInArrow(_find_local_components, "node bigint, root bigint")
    )
    labels = roots.groupBy("node").agg(F.min("root").alias("component"))
    cross_block_edges = roots.join(labels, "node").filter(
        F.col("root") != F.col("component")
    )
    if cross_block_edges.isEmpty():
        return labels
    mapping = connected_components(
        cross_block_edges.select("root", "component").toDF("a", "b")
    )
    return materialize(merge_components(labels, mapping))
