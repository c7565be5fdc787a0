"""Geometry for the subspace join: rotated coordinate blocks, each partitioned into cells.

Unit vectors with cosine similarity ``c`` have squared distance ``2 - 2c``. That distance is the sum
of the per-block squared distances, so a pair within the threshold must be within at least one
block's share of it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

# Coordinates are quantized to multiples of 1 / 2000. This makes their products and sums exact even
# in single precision, so all tasks agree on which pairs are within a block's radius.
_SCALE = 2000
_MIN_SAMPLED_PER_LEAF = 16


@dataclass(frozen=True)
class Subspaces:
    """A random rotation that spreads differences evenly, and the blocks of rotated coordinates."""

    rotation: np.ndarray
    blocks: tuple[slice, ...]
    squared_radii: tuple[int, ...]

    @classmethod
    def of(
        cls, n_dims: int, block_dims: int, min_cosine: float, seed: int
    ) -> "Subspaces":
        """Build blocks of about ``block_dims`` dimensions, with radii padded for rounding error."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_dims, n_dims))
        )
        block_axes = np.array_split(np.arange(n_dims), math.ceil(n_dims / block_dims))
        squared_radius_per_dim = (
            _SCALE * math.sqrt((2 - 2 * min_cosine) / n_dims) + 1
        ) ** 2
        return cls(
            rotation,
            tuple(slice(axes[0], axes[-1] + 1) for axes in block_axes),
            tuple(math.ceil(len(axes) * squared_radius_per_dim) for axes in block_axes),
        )

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors, which must be finite and non-zero."""
        scaled = scale_to_unit_range(vectors)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        return np.rint(unit_vectors @ self.rotation * _SCALE).astype(np.int16)


@dataclass(frozen=True)
class Cut:
    """A split node of a k-d tree. Each leaf is the range of cell ids assigned to that region."""

    axis: int
    at: float
    below: "Cut | range"
    above: "Cut | range"


def scale_to_unit_range(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, preserving cosines and avoiding overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def pairwise_within_radius(
    a: np.ndarray, b: np.ndarray, squared_radius: int
) -> np.ndarray:
    """Return whether each pair of rows from float arrays ``a`` and ``b`` is within the radius."""
    a_squared, b_squared = (np.einsum("ij,ij->i", rows, rows) for rows in (a, b))
    products = np.column_stack([a, np.ones_like(a_squared)]) @ np.vstack(
        [b.T, b_squared / -2]
    )
    return products >= (a_squared[:, None] - squared_radius) / 2


def pairwise_cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix of the rows of ``a`` and ``b`` in double precision."""
    a = scale_to_unit_range(a)
    b = scale_to_unit_range(b)
    return a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))


def build_kd_tree(sample: np.ndarray, n_points: int, cell_size: int) -> Cut | range:
    """Split at the medians of ``sample`` until cells hold about ``cell_size`` points or fewer.

    An oversized leaf gets multiple cells if it has too few samples to split or its points coincide.
    """
    cell_ids = count()

    def build_subtree(points: np.ndarray) -> Cut | range:
        n_cells = max(
            1, math.ceil(len(points) / max(1, len(sample)) * n_points / cell_size)
        )
        if n_cells > 1 and len(points) >= 2 * _MIN_SAMPLED_PER_LEAF:
            axis = int(points.var(axis=0).argmax())
            threshold = math.floor(np.median(points[:, axis])) + 0.5
            if (above := points[:, axis] > threshold).any():
                return Cut(
                    axis,
                    threshold,
                    build_subtree(points[~above]),
                    build_subtree(points[above]),
                )
        cells = [next(cell_ids) for _ in range(n_cells)]
        return range(cells[0], cells[-1] + 1)

    return build_subtree(sample)


def group_nearby_points(points: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    """Partition points into spatial groups of at most ``max_size`` and yield their indices."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) <= max_size:
            yield indices
        else:
            split_axis_values = points[indices, points[indices].var(axis=0).argmax()]
            stack += np.array_split(indices[split_axis_values.argsort()], 2)


def find_near_bounding_box(
    group: np.ndarray, points: np.ndarray, squared_radius: int
) -> np.ndarray:
    """Return the indices of the points within the radius of the group's bounding box."""
    offsets = points - np.minimum(
        np.maximum(points, group.min(axis=0)), group.max(axis=0)
    )
    return np.flatnonzero(np.einsum("ij,ij->i", offsets, offsets) <= squared_radius)


def assign_points_to_cells(
    tree: Cut | range, points: np.ndarray, salts: np.ndarray, squared_radius: int
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Assign points to cells so that every pair within the radius is compared exactly once.

    Yields ``(cell, is_replica, indices)``, where ``is_replica`` is false in a point's primary cell.
    For each pair of cells, points are replicated in one direction only. The parity of the cell ids
    picks the direction, which balances replicas across cells.
    """
    primary_cells = np.zeros(len(points), np.int64)
    for cells, indices in _find_nearby_leaves(tree, points, 0):
        primary_cells[indices] = cells.start + salts[indices] % len(cells)
    for cells, indices in _find_nearby_leaves(tree, points, squared_radius):
        primary = primary_cells[indices]
        for cell in cells:
            yield cell, False, indices[primary == cell]
            yield cell, True, indices[
                (primary != cell) & ((primary < cell) == (primary + cell) % 2)
            ]


def _find_nearby_leaves(
    tree: Cut | range, points: np.ndarray, squared_radius: int
) -> Iterator[tuple[range, np.ndarray]]:
    stack = [(tree, np.arange(len(points)), np.zeros(points.shape))]
    while stack:
        node, indices, offsets = stack.pop()
        if isinstance(node, range):
            yield node, indices
            continue
        signed_distance = points[indices, node.axis] - node.at
        for child, distance in (
            (node.below, signed_distance),
            (node.above, -signed_distance),
        ):
            child_offsets = offsets.copy()
            child_offsets[:, node.axis] = np.maximum(offsets[:, node.axis], distance)
            if (in_radius := (child_offsets**2).sum(axis=1) <= squared_radius).any():
                stack.append((child, indices[in_radius], child_offsets[in_radius]))
