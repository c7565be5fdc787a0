import random
import re
from collections import Counter

import pytest

from tallyhouse.checking import load_sql_query
from tallyhouse.llm import queries
from tallyhouse.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tallyhouse.llm.quality_rules import drop_low_quality, evaluate_quality
from tests.llm.samples import (
    TEXT_SCHEMA,
    generate_corrupted_text,
    preserves_conflicting_columns,
    generate_prose,
    run_duckdb_query,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return len(words), n_chars, n_symbols, n_dup_lines, len(repeated), failed


def test_base_metrics_match_reference_implementation(frame):
    rng = random.Random(1)
    phrase = "a b c d e f g h i "
    texts = [None, "", " \n\n ", "a " * 8, "a " * 9, "x" * 9_999]
    texts += ["😀 <x>\x1c|\r\nq\r\nq\nq\n \n "]
    texts += [
        phrase + generate_prose(1, 42) + " " + phrase,
        phrase + generate_prose(1, 41) + " " + phrase,
    ]
    texts += [
        generate_prose(2, 60_000) + " " + generate_prose(2, 500),
        "spam " * 60_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "#\t"], k=n)) for n in range(10, 400, 7)
    ]
    evaluated = evaluate_quality(frame(TEXT_SCHEMA, list(enumerate(texts)))).documents
    expected = [(n, *reference_quality_metrics(text)) for n, text in enumerate(texts)]
    assert [row[-1] for row in expected[7:9]] == [False, True]
    assert sorted(collect_rows(evaluated, *BASE_COLUMNS, "base_failed")) == expected
    assert evaluated.filter("base_failed AND kept").isEmpty()


def test_base_metrics_match_sql_on_sample_data(spark, small_dir):
    actual = collect_rows(
        queries.quality_verdicts(spark, small_dir), *BASE_COLUMNS, "base_failed"
    )
    assert_same_rows(
        actual, run_duckdb_query(load_sql_query("base_text_measures"), small_dir)
    )


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(2)
    true_accuracies = [(0.95, 0.8), (0.9, 0.6), (0.7, 0.9), (0.99, 0.5), (0.6, 0.55)]

    def simulate_votes(is_good: bool) -> tuple:
        label = GOOD if is_good else BAD
        votes = [
            label if rng.random() < accuracy[not is_good] else -label
            for accuracy in true_accuracies
        ]
        return tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)

    model = fit_label_model(
        Counter(simulate_votes(rng.random() < 0.8) for _ in range(60_000)),
        len(true_accuracies),
    )
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    for actual, expected in zip(model.accuracies, true_accuracies):
        assert (actual.on_good, actual.on_bad) == pytest.approx(expected, abs=0.03)


def test_rejects_corrupted_documents_but_tolerates_one_failed_rule(frame):
    repeated_line_rows = [
        (n, generate_prose(n, 200) + "\nRefrain." * 9) for n in range(300, 320)
    ]
    good_rows = [
        (n, generate_prose(n, 40 + n)) for n in range(300)
    ] + repeated_line_rows
    bad_rows = [(n, generate_corrupted_text(n, 120)) for n in range(400, 480)]
    evaluated = evaluate_quality(
        frame(TEXT_SCHEMA, good_rows + bad_rows)
    ).documents.collect()
    assert all(BAD in row.votes for row in evaluated if row.doc_id >= 300)
    assert {row.doc_id for row in evaluated if row.kept} == set(range(320))


def test_preserves_rows_and_columns_of_clean_corpus(frame):
    rows = [(n, generate_prose(n, 20 + n)) for n in range(50)] + [
        (None, generate_prose(1, 30))
    ] * 2
    docs = with_conflicting_columns(frame(TEXT_SCHEMA, rows + [(99, None)])).selectExpr(
        "*", "0 AS kept"
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns and preserves_conflicting_columns(
        filtered.collect()
    )
    assert_same_rows(collect_rows(filtered, "doc_id", "text"), rows)


def test_empty_input_returns_no_rows(frame):
    assert evaluate_quality(frame(TEXT_SCHEMA, [])).documents.count() == 0
