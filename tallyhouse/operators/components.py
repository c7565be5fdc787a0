"""Connected components of an undirected graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import join_lookup
from tallyhouse.sources.workspace import new_scratch_path, materialize_to_parquet

# The first iterations rank by node ID instead of by hash, which contracts a star graph in one step.
_PASSES_BY_NODE_ORDER = 2


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes sharing a non-null key.

    Each node is linked to the minimum node for its key, so a key shared by n nodes produces O(n)
    edges instead of one per pair.
    """
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("b"), F.count("*").alias("_holders"))
        .filter(F.col("_holders") > 1)
    )
    edges = join_lookup(df, hubs, keys).select(F.col(node_col).alias("a"), "b")
    return edges.filter(F.col("a") != F.col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to
    the node with the minimum hash among itself and its neighbours, keeping the edges between the
    merged nodes. The graph shrinks geometrically, so even a long chain takes O(log n) iterations.
    Each iteration is checkpointed to shared storage, so losing an executor recomputes at most one.
    """
    scratch_dir = new_scratch_path(edges.sparkSession, "components")
    mappings: list[DataFrame] = []
    edges = _checkpoint_edges(edges, f"{scratch_dir}/links-0")
    while not edges.isEmpty():
        step = len(mappings) + 1
        mapping = materialize_to_parquet(
            _find_min_neighbours(edges, step), f"{scratch_dir}/moves-{step}"
        )
        mappings.append(mapping)
        edges = _checkpoint_edges(
            _relabel_edges(edges, mapping), f"{scratch_dir}/links-{step}"
        )

    if not mappings:
        return edges.toDF("node", "component")
    # Compose the mappings in reverse so each join is only as large as that iteration's graph.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = join_lookup(
            mapping, labels.toDF("component", "_final"), ["component"], "left"
        )
        labels = labels.select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return (
        materialize_to_parquet(labels, f"{scratch_dir}/labels") if mappings else labels
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = join_lookup(
            relabelled, mapping.toDF(endpoint, "_to"), [endpoint], origin=edges
        )
        relabelled = relabelled.drop(endpoint).withColumnRenamed("_to", endpoint)
    return relabelled


def _checkpoint_edges(edges: DataFrame, path: str) -> DataFrame:
    distinct_edges = (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    return materialize_to_parquet(distinct_edges, path)


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        rank = (
            F.xxhash64(F.lit(step), endpoint)
            if step > _PASSES_BY_NODE_ORDER
            else F.lit(0)
        )
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    sort_keys = [build_sort_key("a"), build_sort_key("b")]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*sort_keys).alias("least"),
        )
        .groupBy("node")
        .agg(F.min("least")["node"].alias("component"))
    )
