"""All texts in these tests are synthetic."""

from tallyhouse.llm.sample_copies import find_near_duplicates
from tests.llm.samples import generate_prose
from tests.support import collect_rows

SAMPLE_SCHEMA = "place int, text string, label int"


def test_near_duplicates_require_similar_text_and_same_label(frame):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100), 0),
        (2, make_text("a", 80), 0),
        (3, make_text("a", 101), 1),
    ]
    rows += [(4, make_text("b", 100), 0), (5, make_text("b", 80) + " other", 0)]
    rows += [
        (6, "", 0),
        (7, "", 0),
        (8, "so short", 0),
        (9, "so brief", 0),
        (10, "so short", 0),
    ]
    assert sorted(collect_rows(find_near_duplicates(frame(SAMPLE_SCHEMA, rows)))) == [
        (2,),
        (7,),
        (10,),
    ]


def test_finds_near_duplicates_among_texts_with_shared_boilerplate(frame):
    rows = [
        (n, f"{generate_prose(n % 200, 30)} {generate_prose(1_000, 100)} {n}", 0)
        for n in range(300)
    ]
    assert sorted(collect_rows(find_near_duplicates(frame(SAMPLE_SCHEMA, rows)))) == [
        (n,) for n in range(200, 300)
    ]
