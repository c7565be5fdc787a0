import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import EmbeddingDedupSettings, cluster_embeddings
from tallyhouse.llm.subspace_cells import build_kd_tree, assign_points_to_cells
from tests.llm.graphs import reference_component_labels
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_vectors(n_dims: int) -> np.ndarray:
    """Generate loose clusters (cosine ~0.9), a tight one (a third of the rows) and duplicates."""
    rng = np.random.default_rng(n_dims)
    centroids = rng.normal(size=(40, n_dims))
    loose = centroids[rng.integers(40, size=500)] + 0.36 * rng.normal(
        size=(500, n_dims)
    )
    tight = centroids[0] + 0.01 * rng.normal(size=(300, n_dims))
    return np.vstack([loose, tight, loose[:50], 3 * loose[:50]]).astype(np.float32)


@pytest.mark.parametrize("n_dims, cell_size", [(64, 8192), (64, 60), (13, 9)])
def test_neighbour_counts_and_clusters_match_brute_force(frame, n_dims, cell_size):
    vectors = generate_clustered_vectors(n_dims)
    normalized = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = normalized @ normalized.T >= 0.9
    components = reference_component_labels(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    actual = cluster_embeddings(df, EmbeddingDedupSettings(cell_size=cell_size))
    expected = [
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in components.items()
    ]
    assert sorted(collect_rows(actual)) == expected


def test_cell_assignment_prunes_distant_cells():
    points = np.random.default_rng(1).integers(-1_000, 1_000, size=(20_000, 2))
    assignments = list(
        assign_points_to_cells(
            build_kd_tree(points, len(points), 200), points, np.arange(20_000), 10**2
        )
    )
    assert (
        max(len(indices) for _, is_replica, indices in assignments if not is_replica)
        <= 200
    )
    assert sum(len(indices) for _, _, indices in assignments) < 1.2 * len(points)


def test_invalid_vectors_are_singletons_and_duplicate_rows_cluster_together(frame):
    nan, inf = float("nan"), float("inf")
    singletons = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2 + [
        [1.0, 0.0, 0.0]
    ]
    rows = [
        *enumerate(singletons),
        (20, [1e-200, 0.0]),
        (21, [1e200, -0.0]),
        (21, [1e200, 0.0]),
    ]
    rows += [(None, [3.0, 4.0]), (22, [-1.0, 0.0])]
    df = with_conflicting_columns(frame("vec_id bigint, embedding array<double>", rows))
    actual = cluster_embeddings(df, EmbeddingDedupSettings(min_cosine=0.5))
    expected = [(n, 0, n, True) for n in (*range(13), 22)]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(collect_rows(actual), expected)


def test_cosine_threshold_is_inclusive(frame):
    df = frame(VECTOR_SCHEMA, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0])])
    assert sorted(collect_rows(cluster_embeddings(df))) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_rows(frame):
    assert cluster_embeddings(frame(VECTOR_SCHEMA, [])).count() == 0
