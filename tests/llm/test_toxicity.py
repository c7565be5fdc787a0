"""All insults and obfuscated spellings in these tests are synthetic."""

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.folding import normalize_words
from tallyhouse.llm.lexicon import STARTER_LEXICON, Lexicon, LexiconMatcher
from tallyhouse.llm.lexicon_learning import fit_lexicon
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.samples import (
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"idiot": 1.0, "scum*": 2.0, "loser": 4.0, "go away": 8.0, "sore loser": 16.0},
    exceptions=("pond scum", "scumble", "idiot proof*"),
)


@pytest.mark.parametrize(
    "text, words",
    [
        ("IDIOT!! 1d10t, іdіоt ｉｄｉｏｔ id\u200biot", ["idiot"] * 5),
        ("$cum scum$$$ tr@sh", ["scum", "scum", "trash"]),
        ("455 costs $45", ["455", "costs", "45"]),
        ("Re\u0301sumé d'été", ["résumé", "d", "été"]),
    ],
)
def test_normalizes_obfuscated_words_but_preserves_numbers_and_accents(text, words):
    assert normalize_words(text) == words == normalize_words(" ".join(words))


@pytest.mark.parametrize(
    "text, weight",
    [
        ("idiot scumbag", 3),
        ("idiotic closer", 0),
        ("1o53r, go\naway", 12),
        ("a sore loser", 16),
        ("pond scum, scumble, idiot-proofing", 0),
        ("pond scumbag, idiot", 3),
        ("idiot " * 10, 2),
    ],
)
def test_density_uses_term_weights_and_skips_exceptions(text, weight):
    smoothed_length = len(normalize_words(text)) + 100
    assert LexiconMatcher(LEXICON).density(text) == pytest.approx(
        weight / smoothed_length ** (1 / 3)
    )


@pytest.mark.parametrize(
    "text, is_match",
    [
        *(
            (text, True)
            for text in ("k1ll", "ki1l", "kil1", "k111", "fa1l", "s1y", "ma1l", "mai1")
        ),
        *((text, False) for text in ("fail", "faii", "siy", "klll", "mall", "111")),
    ],
)
def test_digit_one_matches_i_or_l_but_letters_are_not_interchangeable(text, is_match):
    lexicon = Lexicon(dict.fromkeys(("kill", "fall", "sly", "mail", "ill"), 1.0))
    assert (LexiconMatcher(lexicon).density(text) > 0) == is_match


def test_edge_case_rows_are_scored_on_full_text_and_normalized_by_length(frame):
    texts = [
        None,
        "",
        "idiot scum",
        "idiot scum",
        generate_prose(1, 100_000) + " idiot scum",
    ]
    docs = with_conflicting_columns(
        frame(TEXT_SCHEMA, [(None, text) for text in texts])
    )
    scored = score_toxicity(docs, LEXICON)
    rows = scored.collect()
    null_score, empty_score, short_score, duplicate_score, long_score = (
        row.score for row in rows
    )
    assert (
        0
        == null_score
        == empty_score
        < long_score
        < 0.5
        < short_score
        == duplicate_score
        <= 1
    )
    assert (
        preserves_conflicting_columns(rows)
        and get_executed_plan(scored).count("ArrowEvalPython") == 1
    )
    assert drop_toxic(docs, LEXICON, toxic_from=short_score).collect() == [
        row[:-1] for row in rows if row.score < short_score
    ]


def test_detects_toxic_passage_at_end_of_long_text(frame):
    text = f"{generate_prose(1, 15_000)} Shut up, you idiot, you m0r0n, you dumbass. Go to hell."
    assert drop_toxic(frame(TEXT_SCHEMA, [(1, text)]), STARTER_LEXICON).count() == 0


def test_learns_stems_and_exceptions_and_ignores_near_duplicates(frame):
    rng = random.Random(1)

    def generate_insults() -> str:
        return " ".join("zork" + rng.choice("abcdefgh") * 2 for _ in range(3))

    clean = [(n, generate_prose(n, 80) + " zorkmid" * (n < 5)) for n in range(600)]
    toxic = [
        (n, f"{generate_prose(n, 80)} {generate_insults()}") for n in range(600, 660)
    ]
    near_duplicates = [
        (n, f"{generate_prose(660, 200)} quokka zorkaa zorkbb {n}")
        for n in range(660, 900)
    ]
    labels = frame(LABEL_SCHEMA, [(n, int(n >= 600)) for n in range(900)])
    lexicon = fit_lexicon(
        frame(TEXT_SCHEMA, clean + toxic + near_duplicates), labels, start=Lexicon({})
    )
    assert (list(lexicon.terms), lexicon.exceptions) == (["zork*"], ("zorkmid",))
    unseen = [
        (1, generate_prose(1, 80) + " Z0RKzz zоrkyy z0rkxx"),
        (2, "quokka zorkmid"),
    ]
    assert collect_rows(drop_toxic(frame(TEXT_SCHEMA, unseen), lexicon), "doc_id") == [
        (2,)
    ]


def test_learns_every_insult_from_texts_with_shared_boilerplate(frame):
    insults = ["zork", "quib", "wyvx", "xarn", "yolp", "ozzk", "urgl", "ekth"]
    boilerplate = generate_prose(1_000, 100)
    clean = [(n, f"{generate_prose(n, 30)} {boilerplate}") for n in range(600)]
    toxic = [
        (n, f"{generate_prose(n, 30)} {insults[n % 8]} {boilerplate}")
        for n in range(600, 664)
    ]
    docs = frame(TEXT_SCHEMA, clean + toxic)
    labels = frame(LABEL_SCHEMA, [(n, int(n >= 600)) for n in range(664)])
    lexicon = fit_lexicon(docs, labels, start=Lexicon({}))
    assert set(lexicon.terms) == set(insults)
    assert sorted(collect_rows(drop_toxic(docs, lexicon))) == clean


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_dir):
    labels = read_corpus_table(spark, large_dir, "labels")
    predictions = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(collect_rows(predictions.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.005


def test_falls_back_to_starter_lexicon_without_labels(frame):
    assert (
        fit_lexicon(frame(TEXT_SCHEMA, []), frame(LABEL_SCHEMA, [])) == STARTER_LEXICON
    )
    assert score_toxicity(frame(TEXT_SCHEMA, []), STARTER_LEXICON).count() == 0
    assert LexiconMatcher(Lexicon({})).density("anything") == 0
