import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.attention import init_network
from tallyhouse.llm.passages import extract_passage_features
from tallyhouse.llm.quality_classifier import fit_quality_classifier, score_quality
from tallyhouse.llm.tables import read_corpus_table
from tests.llm.samples import (
    TEXT_SCHEMA,
    generate_corrupted_text,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def network(frame):
    """Train a classifier whose negative examples are prose with one corrupted span."""
    good_rows = [(n, generate_prose(n, 50 + 3 * n)) for n in range(150)]
    bad_rows = [
        (
            n,
            f"{generate_prose(n, n)} {generate_corrupted_text(n, 80)} {generate_prose(-n, 100)}",
        )
        for n in range(150, 300)
    ]
    labels = frame(LABEL_SCHEMA, [(n, int(n < 150)) for n in range(300)])
    return fit_quality_classifier(frame(TEXT_SCHEMA, good_rows + bad_rows), labels)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = init_network(np.zeros(5), rng)
    model.weights["output"] += rng.normal(size=model.weights["output"].shape)
    features = rng.normal(size=(8, 5))
    sizes = np.array([3, 1, 4])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - model.forward(features, sizes).scores)
        ).mean()

    for name, gradient in model.gradients(features, sizes, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_passage_features_cover_each_text_and_are_independent_of_batching():
    texts = ["", "word", "word word", " \n", generate_prose(1, 480), "é" * 5_000, ""]
    features, sizes = extract_passage_features(pa.array(texts))
    assert sizes.tolist() == [1, 1, 1, 1, 10, 1, 1]
    unbatched_features = [
        extract_passage_features(pa.array([text]))[0] for text in texts
    ]
    assert np.array_equal(features, np.vstack(unbatched_features))


def test_attention_detects_corrupted_span_at_end_of_long_text(frame, network):
    rows = [
        (n, f"{generate_prose(n, 1_920)} {generate_corrupted_text(n, 96)}")
        for n in range(1_000, 1_004)
    ]
    scored = score_quality(
        frame(TEXT_SCHEMA, [(0, generate_prose(999, 2_016)), *rows]), network
    )
    clean_row, *corrupted_rows = sorted(scored.collect())
    assert clean_row.score > 0.9
    for row in corrupted_rows:
        assert row.score < 0.3
        assert sum(row.attention) == pytest.approx(1) and sum(row.attention[-2:]) > 0.5
    assert get_executed_plan(scored).count("ArrowEvalPython") == 1


def test_held_out_recall_meets_thresholds(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    predictions = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recall = dict(collect_rows(predictions.groupBy("quality").agg(F.avg(is_correct))))
    assert recall[1] >= 0.95 and recall[0] >= 0.85


def test_scores_all_edge_case_rows(frame, network):
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, "x"),
        (3, "x"),
        (4, generate_prose(4, 200_000)),
    ]
    scored = score_quality(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows)), network
    ).collect()
    scores = [row.score for row in scored]
    assert scores[0] == pytest.approx(scores[1]) and scores[2:4] == pytest.approx(
        scores[3:5]
    )
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    assert preserves_conflicting_columns(scored)


def test_untrained_classifier_returns_neutral_score(frame):
    untrained = fit_quality_classifier(frame(TEXT_SCHEMA, []), frame(LABEL_SCHEMA, []))
    assert collect_rows(
        score_quality(frame(TEXT_SCHEMA, [(1, "a")]), untrained), "score"
    ) == [(0.5,)]
    assert score_quality(frame(TEXT_SCHEMA, []), untrained).count() == 0
