"""Find near-duplicate embeddings with an exact subspace pigeonhole similarity join.

Identical vectors are deduplicated before the join. For each block of rotated coordinates, a range
join over bounded-size cells finds the pairs within that block's share of the distance threshold.
A candidate pair is counted only in the first block that finds it, where it is verified on the full
vectors in double precision. Tasks emit counts and one edge per vector instead of all pairs.

Cells prune by distance, so the join is efficient when vectors are clustered or the threshold is
high. For uniformly distributed directions, the cost is still nearly quadratic in the vector count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tallyhouse.llm.classes import union_sets, with_component_ids
from tallyhouse.llm.columns import named
from tallyhouse.llm.subspace_cells import (
    Cut,
    Subspaces,
    pairwise_within_radius,
    group_nearby_points,
    pairwise_cosine_similarity,
    build_kd_tree,
    find_near_bounding_box,
    assign_points_to_cells,
)
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.sources.workspace import working_table

# Cell boundaries come from a sample of this many vectors per cell, capped at this many elements in
# total. The sample only affects load balancing.
_SAMPLED_PER_CELL = 128
_MAX_SAMPLED_NUMBERS = 2_000_000
_GROUP_SIZE, _GUESTS_AT_ONCE = 128, 8192
# Larger cells reduce replication. For high-dimensional vectors, cells are capped at about 50 MB.
_MAX_CELL_ELEMENTS = 8_000_000

_EDGE_SCHEMA = "a bigint, b bigint, n_links bigint"


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """``min_cosine`` is the match threshold. The other numeric settings only affect performance."""

    min_cosine: float = 0.9
    block_dims: int = 8
    cell_size: int = 32_768
    seed: int = 0
    id_col: str = "vec_id"
    vector_col: str = "embedding"

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1 or min(self.block_dims, self.cell_size) < 1:
            raise ValueError(
                "A cosine lies between -1 and 1; blocks and cells cannot be empty"
            )


def cluster_embeddings(
    embeddings: DataFrame, settings: EmbeddingDedupSettings = EmbeddingDedupSettings()
) -> DataFrame:
    """Cluster embeddings and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with cosine similarity of at least ``min_cosine``, including
    duplicate rows. ``component_id`` is the minimum id in the cluster, and a row is kept if it has
    that id. Vectors that are null, empty or zero, or contain a null or non-finite value, match
    nothing, and vectors of different lengths never match each other. ``component_id`` is null only
    if the cluster has no non-null id. Extra columns are ignored, and empty input gives empty output.
    """
    is_float32 = (
        embeddings.schema[settings.vector_col].dataType.elementType == FloatType()
    )
    vector = named(settings.vector_col).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_vector = F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)
    vectors = embeddings.select(
        named(settings.id_col).alias("id"), valid_vector.alias("vector")
    )
    nodes = working_table(
        vectors.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )

    # This collects one row per distinct vector length, which is almost always a single row.
    edge_dfs = [
        _similarity_join(
            nodes, n_dims, n_nodes, np.float32 if is_float32 else np.float64, settings
        )
        for n_dims, n_nodes in nodes.groupBy(F.size("vector")).count().collect()
    ]
    empty_edges = embeddings.sparkSession.createDataFrame([], _EDGE_SCHEMA).limit(0)
    edges = working_table(
        reduce(DataFrame.union, edge_dfs, empty_edges)
        .groupBy("a", "b")
        .agg(F.sum("n_links").alias("n_links")),
        "links",
    )
    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    clusters = with_component_ids(nodes, edges.select("a", "b")).join(
        degrees, "node", "left"
    )

    labelled = join_lookup(
        vectors, working_table(clusters, "classes"), ["vector"], "left"
    )
    component_id = F.coalesce("component_id", "id")
    return labelled.select(
        F.col("id").alias(settings.id_col),
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _similarity_join(
    nodes: DataFrame,
    n_dims: int,
    n_nodes: int,
    element_type: type,
    settings: EmbeddingDedupSettings,
) -> DataFrame:
    """Return edges that connect ``a`` to ``b``'s cluster and add ``n_links`` to ``a``'s degree."""
    nodes = nodes.filter(F.size("vector") == n_dims).withColumn(
        "salt", F.xxhash64("vector")
    )
    subspaces = Subspaces.of(
        n_dims, settings.block_dims, settings.min_cosine, settings.seed
    )
    max_fraction = _MAX_SAMPLED_NUMBERS / (n_dims * n_nodes)
    cell_size = min(settings.cell_size, _MAX_CELL_ELEMENTS // n_dims + 1)
    fraction = min(1.0, _SAMPLED_PER_CELL / cell_size, max_fraction)
    sample_table = nodes.select("vector").sample(fraction, settings.seed).toArrow()
    sample = subspaces.coordinates(
        _to_matrix(sample_table["vector"].combine_chunks(), n_dims)
    )
    trees = [
        build_kd_tree(sample[:, block], n_nodes, cell_size)
        for block in subspaces.blocks
    ]
    point_dtype = np.dtype(
        [
            ("node", np.int64),
            ("copies", np.int64),
            ("vector", element_type, (n_dims,)),
            ("coordinates", np.int16, (n_dims,)),
        ]
    )
    route_points = partial(
        _route_points_to_cells, subspaces=subspaces, trees=trees, point=point_dtype
    )
    find_edges = partial(
        _find_cell_edges,
        subspaces=subspaces,
        point=point_dtype,
        min_cosine=settings.min_cosine,
    )
    return (
        nodes.select("node", "copies", "vector", "salt")
        .mapInArrow(
            route_points, "block bigint, cell bigint, guests boolean, points binary"
        )
        .repartition("block", "cell")
        .sortWithinPartitions("block", "cell", "guests")
        .mapInArrow(find_edges, _EDGE_SCHEMA)
    )


def _route_points_to_cells(
    batches: Iterator[pa.RecordBatch],
    subspaces: Subspaces,
    trees: list[Cut | range],
    point: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Per block, route each point to its cell and replicate it to the nearby cells it probes."""
    for batch in batches:
        points = np.zeros(len(batch), point)
        points["node"], points["copies"] = (
            batch["node"].to_numpy(),
            batch["copies"].to_numpy(),
        )
        points["vector"] = _to_matrix(batch["vector"], len(subspaces.rotation))
        points["coordinates"] = subspaces.coordinates(points["vector"])
        for block, tree in enumerate(trees):
            block_coords = points["coordinates"][:, subspaces.blocks[block]]
            routes = assign_points_to_cells(
                tree,
                block_coords,
                batch["salt"].to_numpy(),
                subspaces.squared_radii[block],
            )
            for cell, is_replica, indices in routes:
                if len(indices):
                    columns = [block], [cell], [is_replica], [points[indices].tobytes()]
                    yield pa.record_batch(
                        list(columns), ["block", "cell", "guests", "points"]
                    )


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch],
    subspaces: Subspaces,
    point: np.dtype,
    min_cosine: float,
) -> Iterator[pa.RecordBatch]:
    """Find edges one cell at a time, keeping its local points in memory and streaming replicas."""
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for (block, _), cell_rows in groupby(rows, lambda row: (row["block"], row["cell"])):
        cell = None
        for is_replica, group_rows in groupby(cell_rows, lambda row: row["guests"]):
            point_batches = (np.frombuffer(row["points"], point) for row in group_rows)
            if not is_replica:
                cell = _Cell(
                    np.concatenate(list(point_batches)), subspaces, block, min_cosine
                )
            elif cell:
                yield from map(cell.receive, _concat_point_batches(point_batches))
        if cell:
            yield cell.close()


def _concat_point_batches(point_batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in point_batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _GUESTS_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


class _Cell:
    """The local points of one cell in one block, with their accumulated matches.

    Points are split into small, compact groups, each compared only with points near its bounding
    box. Pairs are stored as boolean matrices, so those of a dense cluster are never enumerated.
    """

    def __init__(
        self, points: np.ndarray, subspaces: Subspaces, block: int, min_cosine: float
    ) -> None:
        block_bounds = list(zip(subspaces.blocks, subspaces.squared_radii))
        self._earlier_blocks, (self._axes, self._squared_radius) = (
            block_bounds[:block],
            block_bounds[block],
        )
        self._whole_budget = sum(subspaces.squared_radii)
        self._min_cosine = min_cosine
        groups = list(
            group_nearby_points(points["coordinates"][:, self._axes], _GROUP_SIZE)
        )
        self._points = points.take(np.concatenate(groups))
        self._groups = np.split(
            np.arange(len(points)), np.cumsum([*map(len, groups)])[:-1]
        )
        self._roots = np.arange(len(points))
        self._n_links = np.zeros(len(points), np.int64)

    def receive(self, replicas: np.ndarray) -> pa.RecordBatch:
        """Match replicas against the local points and return one edge per matched replica."""
        n_links, neighbours = self._meet(replicas, among_own=False)
        return self._rows(replicas, neighbours, n_links)

    def close(self) -> pa.RecordBatch:
        """Self-join the local points and return one edge per local point with any match."""
        n_links, neighbours = self._meet(self._points, among_own=True)
        union_sets(self._roots, np.flatnonzero(n_links), neighbours[n_links > 0])
        return self._rows(self._points, self._roots, self._n_links + n_links)

    def _meet(
        self, probes: np.ndarray, among_own: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update local match counts and return each probe's match count and one local neighbour."""
        n_links, neighbours = np.zeros((2, len(probes)), np.int64)
        probe_coords = np.asfortranarray(
            probes["coordinates"][:, self._axes], np.float32
        )
        for local_idx in self._groups:
            group = self._points.take(local_idx)
            offset = local_idx[0] if among_own else 0
            group_coords = group["coordinates"][:, self._axes].astype(np.float32)
            probe_idx = offset + find_near_bounding_box(
                group_coords, probe_coords[offset:], self._squared_radius
            )
            candidates = pairwise_within_radius(
                group_coords,
                probe_coords.T.take(probe_idx, axis=1).T,
                self._squared_radius,
            )
            if among_own:
                candidates[:, : len(local_idx)] = np.triu(
                    candidates[:, : len(local_idx)], 1
                )
            matches, probe_idx = self._verified(
                group, probes, *_drop_unmatched_columns(candidates, probe_idx)
            )
            if len(probe_idx):
                neighbours[probe_idx] = np.where(
                    n_links[probe_idx],
                    neighbours[probe_idx],
                    local_idx[matches.argmax(axis=0)],
                )
                n_links[probe_idx] += np.einsum("ij,i->j", matches, group["copies"])
                self._n_links[local_idx] += np.einsum(
                    "ij,j->i", matches, probes["copies"][probe_idx]
                )
                self._unite_through(matches.T, neighbours[probe_idx], local_idx)
        return n_links, neighbours

    def _verified(
        self,
        group: np.ndarray,
        probes: np.ndarray,
        candidates: np.ndarray,
        probe_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep candidate pairs that meet the cosine threshold and that no earlier block found."""

        def within_radius(axes: slice, squared_radius: int) -> np.ndarray:
            sides = (
                group["coordinates"][:, axes],
                probes["coordinates"][probe_idx, axes],
            )
            return pairwise_within_radius(
                *(side.astype(np.float32) for side in sides), squared_radius
            )

        candidates, probe_idx = _drop_unmatched_columns(
            candidates & within_radius(slice(None), self._whole_budget), probe_idx
        )
        for earlier_block in self._earlier_blocks:
            if len(probe_idx):
                candidates, probe_idx = _drop_unmatched_columns(
                    candidates & ~within_radius(*earlier_block), probe_idx
                )
        if len(probe_idx):
            candidates &= (
                pairwise_cosine_similarity(group["vector"], probes["vector"][probe_idx])
                >= self._min_cosine
            )
        return _drop_unmatched_columns(candidates, probe_idx)

    def _unite_through(
        self, matches: np.ndarray, neighbours: np.ndarray, local_idx: np.ndarray
    ) -> None:
        """Merge all local points that match a probe into the cluster of that probe's neighbour."""
        roots = self._roots
        while (
            unmerged := matches & (roots[neighbours, None] != roots[local_idx])
        ).any():
            columns = unmerged.any(axis=0)
            union_sets(
                roots,
                local_idx[columns],
                neighbours[unmerged[:, columns].argmax(axis=0)],
            )

    def _rows(
        self, points: np.ndarray, neighbours: np.ndarray, n_links: np.ndarray
    ) -> pa.RecordBatch:
        has_match = n_links > 0
        endpoints = (
            points["node"][has_match],
            self._points["node"][neighbours[has_match]],
        )
        return pa.record_batch([*endpoints, n_links[has_match]], ["a", "b", "n_links"])


def _drop_unmatched_columns(
    pairs: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    matched_columns = np.flatnonzero(pairs.any(axis=0))
    return pairs.take(matched_columns, axis=1), indices[matched_columns]


def _to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, n_dims)
