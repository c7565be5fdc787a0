"""Build near-duplicate clusters from edges between distinct items."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import join_aggregate


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each ``a[i]`` and ``b[i]`` in place.

    ``roots`` maps each item to the smallest member of its set. This lets tasks emit one edge per
    item instead of every matching pair.
    """
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each ``node``'s connected component."""
    components = connected_components(edges)
    min_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("least"))
    )
    labels = join_aggregate(components, min_ids, ["component"])
    return nodes.join(labels, "node", "left").select(
        *nodes.columns, F.coalesce("least", "first_id").alias("component_id")
    )
