"""Test the archive and billing reports on synthetic quotes against hand-calculated results."""

from datetime import date, timedelta

import pytest

from tallyhouse.catalog import ENTRY_POINTS
from tallyhouse.plans.rates import archive
from tests.support import assert_expected_rows, simulate_crash

AED = 3.6725
QUOTE_COLUMNS = "quote_id feed_id currency rate_date rate"
ORDER_LINE_COLUMNS = "order_id product_id unit_price quantity discount"


@pytest.fixture(scope="module")
def market(data_folder):
    return data_folder(
        rate_history=(
            QUOTE_COLUMNS,
            [
                (1, 1, "EUR", "2024-05-31", 100),
                (2, 1, "EUR", "2024-06-03", 102),
                (2, 1, "EUR", "2024-06-03", 102),
                (3, 1, "EUR", "2024-06-03", 100.5),
                (4, 1, "EUR", "2024-06-04", 102.5),
                (5, 1, "EUR", "2024-06-07", 110),
                (6, 1, "EUR", "2024-06-12", 99),
                (7, 1, "EUR", "2024-06-12", None),
                (8, 1, "AED", "2024-06-12", 4),
                (9, 1, "eur", "2024-06-12", 5),
                (10, 2, "EUR", "2024-06-12", 100),
                (11, 3, "EUR", "2024-06-12", 100.5),
                (12, 2, "GBP", "2024-06-11", 0),
                (13, 2, "GBP", "2024-06-12", 2),
                (14, 3, "GBP", "2024-06-12", 6),
            ],
        ),
        rate_watchlists=(
            "entry_id feed_id currency pegged_rate threshold_pct",
            [
                (1, 1, "EUR", None, None),
                (2, 1, "EUR", float("nan"), 10),
                (3, 1, "EUR", 7, 0),
                (4, 2, "GBP", None, None),
                (5, 2, "EUR", None, None),
            ],
        ),
        events=(
            "event_id user_id ts value",
            [
                (1, 1, "2024-06-01 23:59", 0),
                (3, 1, "2024-06-04 12:00", 200),
                (2, 1, "2024-06-04 12:00", 999),
                (4, 1, "2024-06-04 13:00", None),
                (5, 1, "2024-06-05 00:00", 202),
                (6, 2, "2024-06-05 00:00", 1),
                (7, None, "2024-06-06 00:00", 1),
            ],
        ),
        categories=("category_id category_name", [(1, "Tea")]),
        products=("product_id category_id", [(1, 1)]),
        customers=(
            "customer_id billing_currency feed_id",
            [
                ("E", "EUR", 1),
                ("U", "USD", None),
                ("D", "AED", 1),
                ("N", None, 1),
                ("X", "EUR", None),
            ],
        ),
        order_headers=(
            "order_id customer_id order_date shipped_date",
            [
                (1, "E", "2024-06-03 23:59", "2024-06-11 00:01"),
                (2, "E", "2024-05-30", "2024-06-15"),
                (3, "E", "2024-06-08", "2024-06-15"),
                (4, "U", None, None),
                (5, "D", "2024-06-12", "2024-06-30"),
                (6, "N", "2024-06-12", None),
                (7, "X", "2024-06-12", None),
                (8, "E", None, None),
                (9, "E", "2024-06-12", None),
            ],
        ),
        order_details=(
            ORDER_LINE_COLUMNS,
            [(n, 1 if n < 6 else 2, 10 * n, 1, 0) for n in range(1, 9)],
        ),
    )


EXPECTED_RESULTS = {
    "cross_rates": (
        "true",
        "feed_id base_currency currency today yesterday pct_change significant",
        [
            (1, "USD", "EUR", 99, 110, -10, "Yes"),
            (1, "EUR", "USD", 1 / 99, 1 / 110, 100 / 9, "Yes"),
            (1, "AED", "EUR", 99 / AED, 110 / AED, -10, "Yes"),
            (1, "EUR", "AED", AED / 99, AED / 110, 100 / 9, "Yes"),
            (1, "USD", "AED", AED, AED, 0, "No"),
            (1, "AED", "USD", 1 / AED, 1 / AED, 0, "No"),
        ],
    ),
    "watchlist_rate_report": (
        "true",
        "entry_id today yesterday pct_change significant status",
        [
            (1, 99, 110, -10, "Yes", "ok"),
            (2, 99, 110, -10, "No", "ok"),
            (3, 7, 7, 0, "No", "ok"),
            (4, 2, 0, 0, "No", "ok"),
            (5, 100, None, None, None, "missing"),
        ],
    ),
    "event_value_day_over_day": (
        "true",
        "user_id report_date yesterday_date today yesterday pct_change significant",
        [
            (1, "2024-06-04", "2024-06-01", 200, 0, 0, "No"),
            (1, "2024-06-05", "2024-06-04", 202, 200, 1, "Yes"),
        ],
    ),
    "rate_snapshots_pegged": (
        "(feed_id = 1 AND rate_date = '2024-06-12') OR rate_date = '2024-06-11'",
        "feed_id ord currency rate origin overridden_rate",
        [
            (1, 2, "USD", 1, "peg", None),
            (1, 3, "EUR", 99, "source", None),
            (1, 7, "AED", AED, "peg", 4),
            (2, 2, "USD", 1, "peg", None),
            (2, 4, "GBP", 0, "source", None),
            (2, 7, "AED", AED, "peg", None),
        ],
    ),
    "rate_monthly_summary": (
        "feed_id = 1 AND currency = 'EUR'",
        "month n_days open_rate close_rate low_rate high_rate mean_rate n_significant",
        [
            ("2024-05-01", 1, 100, 100, 100, 100, 100, 0),
            ("2024-06-01", 4, 100.5, 99, 99, 110, 103, 3),
        ],
    ),
    "significant_move_streaks": (
        "true",
        "feed_id start_date end_date direction n_moves total_pct_change",
        [(1, "2024-06-04", "2024-06-07", "up", 2, 950 / 100.5)],
    ),
    "rate_feed_outliers": (
        "true",
        "feed_id currency rate median_rate n_feeds deviation_pct",
        [(1, "EUR", 99, 100, 3, -1), (2, "GBP", 2, 4, 2, -50), (3, "GBP", 6, 4, 2, 50)],
    ),
    "rate_correction_impact": (
        "true",
        "n_versions first_rate final_rate previous_rate first_significant final_significant",
        [(2, 102, 100.5, 100, "Yes", "No")],
    ),
    "orders_in_billing_currency": (
        "true",
        "order_id billing_currency value_usd rate_date rate value_billed",
        [
            (1, "EUR", 10, "2024-06-03", 100.5, 1005),
            (2, "EUR", 20, None, None, None),
            (3, "EUR", 30, "2024-06-07", 110, 3300),
            (4, "USD", 40, None, 1, 40),
            (5, "AED", 50, None, AED, 183.625),
            (6, None, 60, None, None, None),
            (7, "EUR", 70, None, None, None),
            (8, "EUR", 80, None, None, None),
        ],
    ),
    "open_order_currency_exposure": (
        "true",
        "feed_id billing_currency n_orders value_usd value_billed current_rate current_value_usd",
        [(1, "EUR", 1, 30, 3300, 99, 100 / 3)],
    ),
    "delayed_orders_rate_impact": (
        "true",
        "order_id days_to_ship order_rate ship_rate pct_change significant",
        [(1, 8, 100.5, 110, 950 / 100.5, "Yes")],
    ),
    "category_revenue_in_tracked_currencies": (
        "true",
        "currency revenue n_unconverted",
        [
            ("USD", 110, 0),
            ("AED", 403.975, 0),
            ("EUR", 1005 + 3300 + 5000, 1),
            ("GBP", 200, 3),
        ]
        + [(code, None, 4) for code in ("INR", "BRL", "MXN")],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_rate_report_matches_expected_rows(spark, market, name):
    row_filter, *expected = EXPECTED_RESULTS[name]
    assert_expected_rows(
        ENTRY_POINTS[name](spark, market).filter(row_filter), *expected
    )


def test_merge_rates_handles_crash_replay_and_late_response(
    spark, table, frame, tmp_path
):
    rate_table = archive.current_rate_table(spark, str(tmp_path))
    quotes = [
        (n, 1, code, "2024-06-28", 1) for n, code in enumerate(["EUR", "GBP", "INR"])
    ]
    archive.initialize_rate_table(
        rate_table, table("rate_history", QUOTE_COLUMNS, quotes)
    )

    def merge_response(response_id: int, **rates: float):
        rows = [
            (1, code, "2024-06-28", rate, response_id) for code, rate in rates.items()
        ]
        result = archive.merge_rates(rate_table, frame(rate_table.schema, rows))
        return result, "currency rate old_rate action"

    with simulate_crash(), pytest.raises(OSError):
        merge_response(2, EUR=3, BRL=5)
    assert_expected_rows(
        rate_table.read(), "currency rate", [("EUR", 1), ("GBP", 1), ("INR", 1)]
    )

    unaffected_rows = [("GBP", 1, 1, "unchanged"), ("INR", 1, 1, "kept")]
    expected_first = [
        ("EUR", 3, 1, "updated"),
        ("BRL", 5, None, "inserted"),
        *unaffected_rows,
    ]
    expected_replay = [
        ("EUR", 3, 3, "unchanged"),
        ("BRL", 5, 5, "unchanged"),
        *unaffected_rows,
    ]
    for expected in (expected_first, expected_replay):
        assert_expected_rows(*merge_response(2, EUR=3, GBP=1, BRL=5), expected)
    retained_rows = [
        ("EUR", 3, 3, "kept"),
        ("GBP", 1, 1, "kept"),
        ("BRL", 5, 5, "kept"),
    ]
    assert_expected_rows(
        *merge_response(1, EUR=2, GBP=2, INR=2),
        [*retained_rows, ("INR", 2, 1, "updated")]
    )
    expected_final = [("EUR", 3), ("GBP", 1), ("BRL", 5), ("INR", 2)]
    assert_expected_rows(rate_table.read(), "currency rate", expected_final)


def test_value_at_risk_nets_currencies_and_ignores_outliers_and_future_quotes(
    spark, data_folder
):
    # In USD terms, EUR loses 20% and then 50%. GBP gains 25% and 100% on the same days.
    rate_series = {"EUR": [1, 1, 1.25, 1.25, 2.5, 4], "GBP": [2.5, 2.5, 2, 2, 1, 1]}
    outlier_factors = {(3, "EUR", 1): 2, (2, "EUR", 3): 10}
    quotes = [
        (
            n,
            feed,
            code,
            date(2024, 6, 26) + timedelta(n),
            rate * outlier_factors.get((feed, code, n), 1),
        )
        for feed in (1, 2, 3)
        for code, series in rate_series.items()
        for n, rate in enumerate(series)
    ]
    billing_terms = [("A", "EUR", 1), ("B", "EUR", 2), ("C", "GBP", 2)]
    orders = [(n, customer_id, "2024-06-30") for n, customer_id in enumerate("ABC")]
    data_dir = data_folder(
        rate_history=(QUOTE_COLUMNS, quotes),
        customers=("customer_id billing_currency feed_id", billing_terms),
        order_headers=("order_id customer_id order_date", orders),
        order_details=(ORDER_LINE_COLUMNS, [(n, 1, 100, 1, 0) for n in range(3)]),
    )
    assert_expected_rows(
        ENTRY_POINTS["open_order_value_at_risk"](
            spark, data_dir, horizon_days=1, confidence=0.75
        ),
        "feed_id n_orders exposure_usd n_scenarios "
        "value_at_risk expected_shortfall worst_loss worst_day",
        [
            (1, 1, 100, 4, 20, 35, 50, "2024-06-30"),
            (2, 2, 200, 4, 0, 0, 0, "2024-06-29"),
        ],
    )
