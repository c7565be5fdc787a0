from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tallyhouse.config import RateReportConfig
from tallyhouse.functions.change import pct_change, significance_flag
from tallyhouse.functions.dates import days_between, explode_date_range, parse_day
from tallyhouse.functions.money import round_to_cents
from tests.support import collect_rows


def test_pct_change_returns_zero_for_zero_baseline_and_propagates_nulls(frame):
    pairs = frame(
        "a double, b double", [(3, 2), (5, 0), (None, 0), (1, None), (-3, -2)]
    )
    changes = collect_rows(pairs.select(pct_change(F.col("a"), F.col("b"))))
    assert changes == [(50.0,), (0.0,), (None,), (None,), (50.0,)]


def test_significance_flag_requires_absolute_change_above_threshold(frame):
    changes = frame("x double", [(0.5,), (-0.5,), (0.50001,), (-0.50001,), (None,)])
    flags = collect_rows(changes.select(significance_flag(F.col("x"))))
    assert flags == [("No",), ("No",), ("Yes",), ("Yes",), (None,)]


def test_days_between_counts_calendar_days(frame):
    intervals = frame(
        "a timestamp_ntz, b timestamp_ntz",
        [
            ("2024-01-01 23:59", "2024-01-02 00:01"),
            ("2024-01-01 00:01", "2024-01-01 23:59"),
            ("2024-03-01 00:01", "2024-02-28 23:59"),
        ],
    )
    assert collect_rows(intervals.select(days_between(F.col("a"), F.col("b")))) == [
        (1,),
        (0,),
        (-2,),
    ]


def test_parse_day_accepts_only_valid_dates_in_strict_iso_format(frame):
    invalid_dates = ["2023-02-29", "0000-01-01"]
    invalid_inputs = [
        *invalid_dates,
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T00",
    ]
    date_strings = frame(
        "x string", [(text,) for text in ["2024-02-29", *invalid_inputs]]
    )
    parsed_dates = collect_rows(date_strings.select(parse_day(F.col("x"))))
    assert parsed_dates == [(date(2024, 2, 29),), *[(None,)] * len(invalid_inputs)]


def test_explode_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before the first day"):
        explode_date_range(date(2024, 1, 2), date(2024, 1, 1))


def test_round_to_cents_rounds_half_away_from_zero(frame):
    amounts = frame("x decimal(20,6)", [("0.005",), ("-0.005",), ("0.004999",)])
    rounded = collect_rows(amounts.select(round_to_cents(F.col("x"))))
    assert rounded == [(Decimal("0.01"),), (Decimal("-0.01"),), (0,)]


def test_round_to_cents_raises_on_decimal_overflow(frame):
    amounts = frame("x decimal(20,6)", [("10000000000",)])
    with pytest.raises(ArithmeticException):
        amounts.select(round_to_cents(F.col("x"), precision=12)).collect()


@pytest.mark.parametrize("currencies", [(), ("EUR", "EUR")])
def test_report_config_rejects_empty_or_duplicate_currencies(currencies):
    with pytest.raises(ValueError, match="different currencies"):
        RateReportConfig(currencies)
