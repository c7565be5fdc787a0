"""Tests for the corpus pipeline. All documents, including the insults, are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.sources.tables import table_path
from tallyhouse.sources.workspace import working_table
from tests.llm.samples import (
    generate_corrupted_text,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

CLEAN_DOCS = {n: generate_prose(n, 60 + n) for n in range(90)} | {
    90: generate_prose(90, 20_000),
    None: generate_prose(91, 50),
}
TOXIC_DOCS = {n: f"{generate_prose(n, 60)} dolt, n1twit" for n in range(100, 120)}
LOW_QUALITY_DOCS = {n: generate_corrupted_text(n, 120) for n in range(200, 224)} | {
    224: None,
    225: "",
    226: "too short",
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[90] + " more"}


def test_each_stage_filters_expected_documents_and_preserves_columns(
    spark, frame, tmp_path
):
    texts = CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in texts]
    frame(SCHEMAS["labels"], labels).write.parquet(table_path(str(tmp_path), "labels"))
    docs = with_conflicting_columns(frame(SCHEMAS["documents"], rows + rows[:2]))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs, input_docs = working_table(stage(spark, docs, str(tmp_path)), name), docs
        results.append(docs.collect())
        if name != "sentencepiece":
            assert docs.dtypes == input_docs.dtypes and preserves_conflicting_columns(
                results[-1]
            )

    non_toxic, high_quality, deduplicated, mixed, tokenized = (
        Counter(r.doc_id for r in rows) for rows in results
    )
    assert non_toxic == Counter([*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, 0, 1])
    assert high_quality == Counter([*CLEAN_DOCS, *DUPLICATE_DOCS, 0, 1])
    assert deduplicated == Counter(list(CLEAN_DOCS))
    assert tokenized == mixed and 1 < max(mixed.values()) <= 3
    n_words = sum(len(split_words(text)) for text in CLEAN_DOCS.values())
    assert abs(sum(len(split_words(row.text)) for row in results[3]) - n_words) <= 1
    assert all(row.n_chars == len(row.text) for row in results[3])


@pytest.mark.parametrize(
    "name, expected",
    [
        ("toxicity", [1, 2, 3, 3, None]),
        ("quality_rules", [3, 3, None]),
        ("simhash_near_dedup", [1, 3, None]),
        ("source_mixing", [3, 3, None]),
        ("sentencepiece", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, frame, tmp_path, name, expected
):
    frame(SCHEMAS["labels"], [(3, None, None)]).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    texts = [
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[3]),
        (3, CLEAN_DOCS[3]),
        (None, CLEAN_DOCS[90]),
    ]
    output_columns = "score kept votes epoch n_words token_ids decoded component_id text_hash".split()
    docs = frame(SCHEMAS["documents"], [(*row, None, None, None) for row in texts])
    docs = docs.withColumns(
        dict.fromkeys(output_columns, F.create_map(F.lit(1), F.lit(2)))
    )
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(expected)
    assert name == "sentencepiece" or all(row in docs.collect() for row in rows)


def test_pipeline_handles_empty_corpus(spark, frame, tmp_path):
    for name in ("documents", "labels"):
        frame(SCHEMAS[name], []).write.parquet(table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
