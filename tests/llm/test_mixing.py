from collections import Counter

import pytest

from tallyhouse.llm.mixing import (
    MixSettings,
    allocate_word_budget,
    assign_cyclic_weights,
    mix_documents,
)
from tests.llm.samples import (
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_executed_plan, collect_rows, settings

DOC_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"
SOURCES = ["hot"] * 12 + ["B", "a", "a", "a", "é", "é", None, None]
ROWS = [(n, generate_prose(n, 1 + n * 7 % 40), SOURCES[n % 20]) for n in range(200)] + [
    (200, None, "a"),
    (201, " \n", "blank"),
    (202, generate_prose(0, 5_000), "hot"),
    (None, "no id\x0bhere\u00a0at all", "a"),
]
CYCLED_WEIGHTS = {"B": 5, "a": 2, "blank": 1, "hot": 5, "é": 2, None: 1}


def reference_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


@pytest.fixture(scope="module")
def allotted(frame):
    return allocate_word_budget(
        frame(DOC_SCHEMA, ROWS), frame(WEIGHT_SCHEMA, list(CYCLED_WEIGHTS.items()))
    ).collect()


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(frame):
    assert (
        dict(collect_rows(assign_cyclic_weights(frame(DOC_SCHEMA, ROWS), (5, 2, 1))))
        == CYCLED_WEIGHTS
    )


def test_source_allocations_match_redistributed_targets(allotted):
    sizes = sum_by_key((source, len(split_words(text))) for _, text, source in ROWS)
    targets = reference_redistributed_targets(sizes, CYCLED_WEIGHTS)
    assert targets["B"] == 3 * sizes["B"] and targets["hot"] < sizes["hot"]
    assert {row.doc_id: row.size for row in allotted} == {
        n: len(split_words(t)) for n, t, _ in ROWS
    }
    assert {row.source: row.source_size for row in allotted} == dict(sizes)
    assert {row.source: row.target for row in allotted} == pytest.approx(targets)
    allocated_words = sum_by_key((row.source, row.taken) for row in allotted)
    assert dict(allocated_words) == pytest.approx(targets, abs=0.5)


def test_epochs_are_balanced_and_at_most_one_document_per_source_is_truncated(allotted):
    for source in CYCLED_WEIGHTS:
        epochs = [
            row.taken / row.size
            for row in allotted
            if row.source == source and row.size
        ]
        assert sum(not n.is_integer() for n in epochs) <= 1
        assert all(n <= min(3, int(min(epochs)) + 1) for n in epochs)


def test_mix_matches_word_allocation_regardless_of_partitioning(spark, frame, allotted):
    shuffle_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_settings):
        docs = with_conflicting_columns(frame(DOC_SCHEMA, ROWS[::-1])).repartition(5)
        mixed = mix_documents(
            docs, frame(WEIGHT_SCHEMA, list(CYCLED_WEIGHTS.items()))
        ).collect()
    texts = {n: text for n, text, _ in ROWS}
    assert sum_by_key(
        (row.doc_id, len(split_words(row.text))) for row in mixed
    ) == sum_by_key((row.doc_id, row.taken) for row in allotted)
    assert all(row.text and texts[row.doc_id].startswith(row.text) for row in mixed)
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    assert preserves_conflicting_columns(mixed)


def test_duplicate_rows_are_truncated_equally_and_unweighted_sources_are_dropped(frame):
    docs = frame(DOC_SCHEMA, [(1, "a b c d", "s")] * 3 + [(2, "e f g h", "t")])
    mixed = mix_documents(
        docs, frame(WEIGHT_SCHEMA, [("s", 1), ("t", None)]), MixSettings(0.5)
    )
    assert collect_rows(mixed, "doc_id", "text") == [(1, "a b")] * 3
    assert "Exchange hashpartitioning" not in get_executed_plan(mixed)


def test_empty_input_returns_no_rows(frame):
    docs = frame(DOC_SCHEMA, [])
    assert allocate_word_budget(docs, assign_cyclic_weights(docs, (1,))).count() == 0
