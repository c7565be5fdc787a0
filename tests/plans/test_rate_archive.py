import math
from datetime import date

import pytest

from tallyhouse.plans.rates.archive import build_validity_intervals
from tallyhouse.plans.rates.as_of import build_report_as_of
from tallyhouse.plans.rates.moves import (
    generate_drift_alerts,
    compute_rolling_volatility,
)
from tallyhouse.plans.rates.quality import find_coverage_gaps
from tests.support import collect_rows


def january(day):
    return date(2024, 1, day)


THURSDAY, FRIDAY, SATURDAY, MONDAY = map(january, (4, 5, 6, 8))


@pytest.fixture(scope="module")
def quotes(table):
    """Return a factory that builds one feed's EUR quotes from (date, rate) pairs in load order."""

    def build(points, feed_id=1):
        rows = [
            (100 * feed_id + n, feed_id, "EUR", *point)
            for n, point in enumerate(points)
        ]
        return table("rate_history", "quote_id feed_id currency rate_date rate", rows)

    return build


@pytest.mark.parametrize(
    "report_date, expected",
    [
        (THURSDAY, []),
        (FRIDAY, [(FRIDAY, THURSDAY, 100.0)]),
        (SATURDAY, [(FRIDAY, FRIDAY, 0.0)]),
        (MONDAY, [(MONDAY, FRIDAY, 50.0)]),
    ],
)
def test_as_of_report_falls_back_to_last_quote_over_weekend(
    quotes, report_date, expected
):
    history = quotes(
        [(THURSDAY, 1), (FRIDAY, 20), (MONDAY, 3), (FRIDAY, 2), (FRIDAY, math.nan)]
    )
    eur_report = build_report_as_of(history, report_date).filter("currency = 'EUR'")
    assert (
        collect_rows(eur_report, "today_date", "yesterday_date", "pct_change")
        == expected
    )


def test_cumulative_drift_triggers_alert_and_resets_anchor(quotes):
    rates = [100, 100.3, 100.6, 100.9, 100.2, 100.0]
    alerts = generate_drift_alerts(
        quotes([(january(n), rate) for n, rate in enumerate(rates, start=1)])
    )
    assert sorted(collect_rows(alerts, "alert_no", "anchor_date", "rate_date")) == [
        (1, january(1), january(3)),
        (2, january(3), january(6)),
    ]


def test_constant_returns_have_zero_volatility(quotes):
    doubling_rates = quotes([(january(n), 2.0**n) for n in range(1, 23)])
    actual = collect_rows(
        compute_rolling_volatility(doubling_rates), "rate_date", "volatility", "unusual"
    )
    assert actual == [(january(22), 0.0, True)]


def test_reverting_to_earlier_rate_starts_new_validity_interval(quotes):
    intervals = build_validity_intervals(
        quotes([(january(1), 1), (THURSDAY, 1), (FRIDAY, 2), (MONDAY, 1)])
    )
    assert collect_rows(
        intervals.orderBy("valid_from"), "valid_from", "valid_to", "n_days_quoted"
    ) == [
        (january(1), FRIDAY, 2),
        (FRIDAY, MONDAY, 1),
        (MONDAY, None, 1),
    ]


def test_coverage_gaps_count_only_days_when_any_feed_published(quotes):
    complete_feed = quotes([(january(n), 1) for n in (4, 5, 8, 9, 10)])
    sparse_feed = quotes([(THURSDAY, 1), (FRIDAY, None), (january(9), 1)], feed_id=2)
    gaps = find_coverage_gaps(complete_feed.union(sparse_feed)).orderBy("gap_start")
    assert collect_rows(gaps, "gap_start", "gap_end", "n_missed", "ongoing") == [
        (FRIDAY, MONDAY, 2, False),
        (january(10), january(10), 1, True),
    ]
