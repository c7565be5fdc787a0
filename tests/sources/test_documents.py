import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.documents import with_parsed_documents

# All response bodies, including the malformed ones, are synthetic test data.
NON_OBJECT_BODIES = [
    None,
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "<html></html>",
    '[{"rates": {"EUR": 1}}]',
    '{"rates": {"EUR": 1}',
    '{"rates": {"EUR": 1}}}',
    '{"rates": {"EUR": 1}} x',
    '{"rates": {"EUR": 1}}{"rates": {}}',
    '{"rates": {"EUR": 1}}, {}',
    '{"rates": {"EUR": 1}}],"seal":0}',
    '{"rates": {"EUR": 1,}}',
    "{'rates': {'EUR': 1}}",
    '{"rates": {"EUR": NaN}}',
    '{"rates": {"EUR": 01}}',
    '{"rates": {"EUR": .5}}',
    '{"rates": {"EUR": 1}, "note": "raw\nbreak"}',
    '{"rates": {"EUR": 1}, "note": [1 2]}',
]
INVALID_RATES_BODIES = [
    '{"rates": null}',
    '{"rates": []}',
    '{"rates": 5}',
    '{"rates": ""}',
    '{"rates": "{\\"EUR\\": 1}"}',
    '{"rates": {"EUR": 1}, "rates": 5}',
    '{"rates": {}, "rates": "{}"}',
]
VALID_BODY_CASES = {
    "{}": None,
    '{"Rates": {"EUR": 1}}': None,
    '{"meta": {"rates": {"EUR": 1}}}': None,
    '{"rates": {}}': {},
    ' {\n "rates" : { "EUR" : 2 }\n}\r\n': {"EUR": 2.0},
    '{"rates": {"EUR": 0, "eur": -1.5e-3, "": 1}}': {
        "EUR": 0.0,
        "eur": -0.0015,
        "": 1.0,
    },
    '{"rates": {"\\u0045UR": 12345678901234567890123}}': {"EUR": 1.2345678901234568e22},
    '{"rates": {"EUR": 1, "GBP": 2, "EUR": 3}}': {"EUR": 3.0, "GBP": 2.0},
    '{"rates": {"EUR": 1, "EUR": "3"}}': {"EUR": None},
    '{"rates": {"EUR": null, "GBP": 0.1}}': {"EUR": None, "GBP": 0.1},
    '{"rates": {"EUR": "NaN", "GBP": 0.1}}': {"EUR": None, "GBP": 0.1},
    '{"rates": {"A": "4.1", "B": true, "C": [1], "D": {"x": 1}, "E": ""}}': dict.fromkeys(
        "ABCDE"
    ),
    '{"rates": {"EUR": {"x": 1, "x": 2}, "GBP": 1}}': {"EUR": None, "GBP": 1.0},
    '{"rates": 5, "rates": {"EUR": 1}}': {"EUR": 1.0},
    '{"note": {"x": 1, "x": 2}, "rates": {"EUR": 1}, "seal": 3}': {"EUR": 1.0},
}
HEADER_CASES = {
    '{"base": "USD", "date": "2024-07-03", "rates": {}}': ("USD", date(2024, 7, 3)),
    '{"base": "", "date": "2024-07-03"}': ("", date(2024, 7, 3)),
    '{"base": 840, "date": 20240703, "rates": {}}': (None, None),
    '{"base": ["USD"], "date": "2024-02-30", "rates": {}}': (None, None),
}


@pytest.fixture(scope="module")
def decoded(frame):
    bodies = frame(
        "body string",
        [
            (body,)
            for body in [
                *NON_OBJECT_BODIES,
                *INVALID_RATES_BODIES,
                *VALID_BODY_CASES,
                *HEADER_CASES,
            ]
        ],
    )
    return dict(with_parsed_documents(bodies, document=F.col("body")).collect())


@pytest.mark.parametrize("body", NON_OBJECT_BODIES)
def test_body_must_be_a_single_json_object(decoded, body):
    assert decoded[body] == ("not_json_object", None, None, None)


@pytest.mark.parametrize("body", INVALID_RATES_BODIES)
def test_rates_must_be_an_object(decoded, body):
    assert decoded[body] == ("bad_rates", None, None, None)


@pytest.mark.parametrize("body", VALID_BODY_CASES)
def test_only_json_numbers_are_parsed_as_rates(decoded, body):
    assert (decoded[body].fault, decoded[body].rates) == (None, VALID_BODY_CASES[body])


@pytest.mark.parametrize("body", HEADER_CASES)
def test_base_and_date_must_be_valid_strings(decoded, body):
    assert (decoded[body].base, decoded[body].rate_date) == HEADER_CASES[body]


def test_body_with_large_field_parses_unless_truncated(frame):
    body = json.dumps({"note": 'say "x" ' * 200_000, "rates": {"EUR": "1", "GBP": 2}})
    bodies = frame("body string", [(body,), (body[:-100],)])
    documents = (
        with_parsed_documents(bodies, document=F.col("body"))
        .select("document.*")
        .collect()
    )
    assert [(document.fault, document.rates) for document in documents] == [
        (None, {"EUR": None, "GBP": 2.0}),
        ("not_json_object", None),
    ]


def test_fuzzed_bodies_match_strict_parser(frame):
    rng = random.Random(1)
    bodies = frame(
        "body string",
        [(maybe_corrupt_text(rng, generate_json_object(rng)),) for _ in range(5000)],
    )
    for body, document in with_parsed_documents(
        bodies, document=F.col("body")
    ).collect():
        assert (document.fault, document.base, document.rates) == parse_strictly(
            body
        ), body


def generate_json_object(rng, depth=0):
    numbers = [
        "1",
        "-0.0",
        "1E2",
        "1e-7",
        "83.87420000000001",
        "1" * 42,
        "0." + "3" * 42,
    ]
    non_numbers = [
        "null",
        "true",
        '""',
        '"4.1"',
        '"NaN"',
        '"é\\"\\\\"',
        '"{}"',
        "[1, {}]",
    ]
    keys = rng.choices(
        ["rates", "rates", "base", "date", "EUR", ""], k=rng.randrange(4)
    )

    def generate_value():
        is_nested = rng.random() < 0.5 / (1 + 2 * depth)
        return (
            generate_json_object(rng, depth + 1)
            if is_nested
            else rng.choice(numbers + non_numbers)
        )

    return "{" + ",".join(f'"{key}": {generate_value()}' for key in keys) + "}"


def maybe_corrupt_text(rng, text):
    offset = rng.randrange(len(text) + 1)
    head, tail = text[:offset], text[offset:]
    extra_char = rng.choice('{}[],:"\\ \n\0xe.-+0/')
    return rng.choice([text, text, head, head + tail[1:], head + extra_char + tail])


def parse_strictly(body):
    try:
        document = json.loads(body, parse_int=float)
    except ValueError:
        return "not_json_object", None, None
    if not isinstance(document.get("rates", {}), dict):
        return "bad_rates", None, None
    base, rates = document.get("base"), document.get("rates")
    if rates:
        rates = {
            code: rate if isinstance(rate, float) else None
            for code, rate in rates.items()
        }
    return None, base if isinstance(base, str) else None, rates
