import random
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm.simhash import (
    SimHashSettings,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_edges,
    cluster_by_simhash,
)
from tests.llm.graphs import reference_component_labels
from tests.llm.samples import (
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows, settings

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    pairs = (
        (a, b, (fingerprints[a] ^ fingerprints[b]) & ALL_BITS)
        for a, b in combinations(fingerprints, 2)
    )
    return [
        (a, b) for a, b, diff_bits in pairs if diff_bits.bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_distance_at_every_level(distance):
    fixed_mask = 0
    while (
        len(free_bits := [1 << bit for bit in range(64) if not fixed_mask >> bit & 1])
        > distance
    ):
        masks = build_covering_masks(distance, fixed_mask)
        assert all(
            mask & fixed_mask == fixed_mask and mask != fixed_mask for mask in masks
        )
        for bits in combinations(free_bits, distance):
            assert any(mask & sum(bits) == 0 for mask in masks)
        fixed_mask = masks[-1]


def test_clusters_match_brute_force(frame):
    texts = [None, "", " \t", "One", "oNE\ntwo", "one two", "É a b", "é a b", "a b c d"]
    texts += ["x " * 70_000]
    texts += [generate_prose(n % 5, 400) + f" edit {n}" * (n % 4) for n in range(60)]
    fingerprints = {n: reference_simhash(text) for n, text in enumerate(texts)}
    components = reference_component_labels(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert any(
        fingerprints[n] != fingerprints[min_id] for n, min_id in components.items()
    )
    clusters = cluster_by_simhash(
        with_conflicting_columns(frame(TEXT_SCHEMA, list(enumerate(texts))))
    )
    assert sorted(collect_rows(clusters)) == [
        (n, f"{fingerprints[n]:016x}", components[n]) for n in fingerprints
    ]


def test_oversized_buckets_preserve_connected_components(frame):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(24, 64), 3)) for _ in range(400)
    ]
    nodes = {(base_fingerprint ^ mask) - 2**63 for mask in flip_masks}
    nodes_df = frame("node bigint", [(node,) for node in nodes])
    edges = collect_rows(
        find_near_duplicate_edges(nodes_df, SimHashSettings(bucket_size=4))
    )
    expected = reference_component_labels(
        nodes, find_near_duplicate_pairs({node: node for node in nodes}, 2)
    )
    assert 1 < len(set(expected.values())) < len(nodes) / 2
    assert reference_component_labels(nodes, edges) == expected


def test_keeps_one_row_per_cluster(frame):
    a, b, c = (generate_prose(seed, 50) for seed in range(3))
    rows = [
        (None, a),
        (5, a.upper()),
        (2, a),
        (2, a),
        (2, b),
        (None, c),
        (7, None),
        (8, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows))
    )
    assert_same_rows(
        collect_rows(deduplicated, "doc_id", "text"),
        [(2, a), (2, b), (None, c), (7, None)],
    )
    assert preserves_conflicting_columns(deduplicated.collect())


def test_empty_input_returns_no_rows(frame):
    assert cluster_by_simhash(frame(TEXT_SCHEMA, [])).count() == 0


def test_avoids_shuffling_texts_when_few_rows_are_dropped(frame):
    docs = frame(TEXT_SCHEMA, [(n, generate_prose(n % 20, 60)) for n in range(30)])
    deduplicated = drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(20))
    assert "hashpartitioning" not in get_executed_plan(deduplicated)


@pytest.mark.parametrize("repeated_id", [1, 7, None])
def test_deduplicates_hot_key_with_salting_when_broadcast_is_disabled(
    spark, frame, repeated_id
):
    text = generate_prose(1, 30)
    other_text = generate_prose(2, 30)
    docs = frame(
        TEXT_SCHEMA,
        [(1, text), (2, text), (None, other_text)] + [(repeated_id, text)] * 5_000,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated = drop_near_duplicates(docs.repartition(4))
        assert_same_rows(collect_rows(deduplicated), [(1, text), (None, other_text)])
        assert "_salt" in get_executed_plan(deduplicated)
