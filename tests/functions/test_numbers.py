import math
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    format_fixed,
    is_finite,
    format_trimmed,
    round_half_even,
)
from tests.support import collect_rows


def generate_rounding_edge_cases(places: int) -> list[float]:
    """Generate rounding midpoints, their adjacent floats, and values across many magnitudes."""
    rng = random.Random(places)
    midpoints = [
        (rng.randrange(10 ** rng.randrange(1, 13)) + 0.5) / 10**places
        for _ in range(600)
    ]
    adjacent_floats = [
        math.nextafter(midpoint, towards)
        for midpoint in midpoints
        for towards in (0, math.inf)
    ]
    exact_ties = [odd / 2 ** (places + 1) for odd in range(1, 200, 2)]
    random_values = [rng.random() * 10.0 ** rng.randrange(-9, 19) for _ in range(600)]
    values = [
        0.0,
        2.675,
        0.99999999,
        *midpoints,
        *adjacent_floats,
        *exact_ties,
        *random_values,
    ]
    return values + [-value for value in values]


@pytest.mark.parametrize("places", [0, 2, 4, 6])
def test_round_half_even_matches_python_exactly(frame, places):
    values = frame(
        "x double", [(value,) for value in generate_rounding_edge_cases(places)]
    )
    for value, rounded in values.select(
        "x", round_half_even(F.col("x"), places)
    ).collect():
        assert repr(rounded) == repr(round(value, places))


@pytest.mark.parametrize("places", [1, 4, 6])
def test_format_fixed_matches_python(frame, places):
    large_values = [
        1e22,
        83.8742 / 3e-17 * 100,
        -1.7976931348623157e308,
        *(3.0**n for n in range(39, 640)),
    ]
    large_values += [
        math.nextafter(2.0**n, towards)
        for n in range(62, 200)
        for towards in (0, 2.0**n)
    ]
    values = frame(
        "x double",
        [(value,) for value in [*generate_rounding_edge_cases(places), *large_values]],
    )
    rounded = round_half_even(F.col("x"), places)
    for value, text in values.select("x", format_fixed(rounded, places)).collect():
        assert text == f"{value:.{places}f}"


def test_format_trimmed_avoids_scientific_notation_and_keeps_at_least_one_decimal(
    frame,
):
    values = frame(
        "x double", [(1.0,), (0.0003,), (-0.0,), (0.000001,), (1e12,), (100.25,)]
    )
    formatted = [
        text for (text,) in values.select(format_trimmed(F.col("x"), 6)).collect()
    ]
    assert formatted == [
        "1.0",
        "0.0003",
        "-0.0",
        "0.000001",
        "1000000000000.0",
        "100.25",
    ]


def test_is_finite(frame):
    values = frame(
        "x double", [(0.0,), (-1e308,), (math.nan,), (math.inf,), (-math.inf,), (None,)]
    )
    actual = collect_rows(values.select(is_finite(F.col("x"))))
    assert actual == [(True,), (True,), (False,), (False,), (False,), (None,)]


def test_round_half_even_rejects_too_many_decimal_places(spark):
    with pytest.raises(ValueError, match="places"):
        round_half_even(F.col("x"), 12)
