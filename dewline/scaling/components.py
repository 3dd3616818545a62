"""Connected components by recursive graph contraction.

Each task computes local components from its partition of the edges. Nodes that appear in several
partitions link those components, and the links form a much smaller graph for the next pass. Chains
of any length converge in a few passes, whereas label propagation needs one pass per edge.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.runtime import get_group_limit, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID connected to it.

    ``edges`` has long columns ``a`` and ``b``. Edges are range-partitioned by node ID, so
    neighbouring nodes should have nearby IDs.
    """
    edges = materialize(
        edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct()
    )
    n_partitions = max(
        1, math.ceil(edges.count() / get_group_limit(edges.sparkSession))
    )
    if n_partitions == 1:
        roots = materialize(_find_roots_per_partition(edges.coalesce(1)))
        return roots.withColumnRenamed("root", "component")

    roots = materialize(
        _find_roots_per_partition(edges.repartitionByRange(n_partitions, "a"))
    )
    min_roots = roots.groupBy("node").agg(F.min("root").alias("merged"))
    root_edges = roots.join(min_roots, "node").filter(F.col("root") != F.col("merged"))
    root_components = connected_components(
        root_edges.selectExpr("root AS a", "merged AS b")
    )
    return min_roots.join(
        root_components.withColumnRenamed("node", "merged"), "merged", "left"
    ).select("node", F.coalesce("component", "merged").alias("component"))


def _find_roots_per_partition(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoint_indices = np.unique(
            np.hstack(edge_arrays).ravel(), return_inverse=True
        )
        a, b = endpoint_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})

    return edges.mapInArrow(find_roots, "node long, root long")
