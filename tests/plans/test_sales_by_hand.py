"""Test the sales reports on a small synthetic dataset against hand-calculated results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.plans.sales import queries
from tallyhouse.plans.sales.baskets import find_frequent_pairs
from tests.support import assert_expected_rows, collect_rows

JAN, FEB, APR, JUN = (f"2024-0{month}-01" for month in (1, 2, 4, 6))
ORDER_LINE_COLUMNS = "order_id product_id unit_price quantity discount"
ORDER_COLUMNS = "order_id customer_id order_date shipped_date carrier ship_country"


@pytest.fixture(scope="module")
def book(data_folder):
    return data_folder(
        categories=("category_id category_name", [(1, "Tea"), (2, "Tea"), (3, None)]),
        products=(
            "product_id category_id",
            [(10, 1), (11, 2), (12, 3), (13, None), (14, 9)],
        ),
        customers=("customer_id", [("A",), ("B",), ("C",), ("D",)]),
        order_headers=(
            ORDER_COLUMNS,
            [
                (1, "A", "2024-01-31 23:59", "2024-02-08 00:01", "Fast", "DE"),
                (2, "A", "2024-02-01", "2024-02-08 23:59", "Fast", None),
                (3, "B", "2024-02-10", "2024-02-09", "Fast", "DE"),
                (4, "B", "2024-04-02", None, None, "FR"),
                (5, "A", "2024-04-01", "2024-04-21", None, "FR"),
                (6, "a", "2024-02-15", "2024-02-25", "Fast", "DE"),
                (7, None, None, None, None, None),
                (8, "C", "2024-06-06", "2024-06-15", "Slow", "FR"),
                (9, "C", "2024-06-07", None, "slow", "FR"),
            ],
        ),
        order_details=(
            ORDER_LINE_COLUMNS,
            [
                (1, 10, "0.0025", 1, 0),
                (1, 10, "0.0025", 1, 0),
                (1, 11, 10, 2, "0.5"),
                (2, 10, 5, 3, 0),
                (2, 12, 4, 1, None),
                (3, 12, 8, -1, "0.25"),
                (4, 11, 30, 1, 0),
                (4, 13, 1, 1, 0),
                (6, 10, 2, 1, 0),
                (7, 14, 3, 1, 0),
                (8, 99, None, 1, 0),
                (99, 10, 7, 1, 0),
            ],
        ),
    )


EXPECTED_RESULTS = {
    "order_totals": (
        "order_id customer_id n_lines n_unpriced gross discount_amount revenue",
        [
            (1, "A", 3, 0, 20.01, 10, 10.01),
            (2, "A", 2, 1, 15, 0, 15),
            (3, "B", 1, 0, -8, -2, -6),
            (4, "B", 2, 0, 31, 0, 31),
            (5, "A", 0, 0, None, None, None),
            (6, "a", 1, 0, 2, 0, 2),
            (7, None, 1, 0, 3, 0, 3),
            (8, "C", 1, 1, None, None, None),
            (9, "C", 0, 0, None, None, None),
        ],
    ),
    "customer_lifetime_value": (
        "customer_id lifetime_order_value n_orders first_order_date most_recent_order_date",
        [
            ("A", 25.01, 2, "2024-01-31", "2024-02-01"),
            ("B", 25, 2, "2024-02-10", "2024-04-02"),
            ("C", None, 1, "2024-06-06", "2024-06-06"),
        ],
    ),
    "top_products_per_category": (
        "category_name rank product_id revenue share",
        [
            ("Tea", 1, 11, 40, 40 / 64.01),
            ("Tea", 2, 10, 24.01, 24.01 / 64.01),
            (None, 1, 12, -6, 1),
        ],
    ),
    "category_revenue_monthly_change": (
        "category_name month revenue previous_revenue pct_change",
        [
            ("Tea", JAN, 10.01, None, None),
            ("Tea", FEB, 17, 10.01, 699 / 10.01),
            ("Tea", APR, 30, None, None),
            (None, FEB, -6, None, None),
        ],
    ),
    "revenue_by_category_and_country": (
        "level category_name ship_country n_lines n_orders gross revenue",
        [
            ("detail", "Tea", "DE", 4, 2, 22.01, 12.01),
            ("detail", "Tea", "FR", 1, 1, 30, 30),
            ("detail", "Tea", None, 1, 1, 15, 15),
            ("detail", None, "DE", 1, 1, -8, -6),
            ("detail", None, None, 1, 1, None, None),
            ("category", "Tea", None, 6, 4, 67.01, 57.01),
            ("category", None, None, 2, 2, -8, -6),
            ("country", None, "DE", 5, 3, 14.01, 6.01),
            ("country", None, "FR", 1, 1, 30, 30),
            ("country", None, None, 2, 1, 15, 15),
            ("total", None, None, 8, 5, 59.01, 51.01),
        ],
    ),
    "customer_cohort_value": (
        "cohort_month month_index cohort_size n_active revenue cumulative_revenue",
        [
            (JAN, 0, 1, 1, 10.01, 10.01),
            (JAN, 1, 1, 1, 15, 25.01),
            (FEB, 0, 1, 1, -6, -6),
            (FEB, 2, 1, 1, 31, 25),
            (JUN, 0, 1, 1, None, None),
        ],
    ),
    "lapsed_customers": (
        "customer_id status most_recent_order_date days_since lifetime_order_value",
        [
            ("A", "lapsed", "2024-04-01", 91, 25.01),
            ("D", "never_ordered", None, None, None),
        ],
    ),
    "top_customer_delays": (
        "customer_rank customer_id lifetime_order_value order_id days_to_ship order_value",
        [
            (1, "A", 25.01, 1, 8, 10.01),
            (1, "A", 25.01, 5, 20, None),
            (3, "C", None, 8, 9, None),
        ],
    ),
    "overdue_open_orders": (
        "order_id customer_id order_date days_open order_value",
        [(4, "B", "2024-04-02", 73, 31), (8, "C", "2024-06-06", 8, None)],
    ),
    "delayed_revenue_by_category": (
        "category_name n_orders n_delayed_orders shipped_revenue delayed_revenue",
        [("Tea", 3, 2, 27.01, 12.01), (None, 2, 0, -6, None)],
    ),
    "carrier_delay_scorecard": (
        "carrier month n_orders n_shipped n_delayed delayed_share mean_days median_days max_days",
        [
            ("Fast", JAN, 1, 1, 1, 1, 8, 8, 8),
            ("Fast", FEB, 3, 3, 1, 1 / 3, 16 / 3, 7, 10),
            (None, APR, 2, 1, 1, 1, 20, 20, 20),
            ("Slow", JUN, 1, 1, 1, 1, 9, 9, 9),
            ("slow", JUN, 1, 0, 0, None, None, None, None),
        ],
    ),
    "delay_threshold_sweep": (
        "threshold n_orders n_customers share",
        [(days, 4, 2, 0.8) for days in range(7)]
        + [(7, 3, 2, 0.6), (8, 2, 2, 0.4)]
        + [(days, 1, 1, 0.2) for days in range(9, 20)]
        + [(days, 0, 0, 0) for days in range(20, 31)],
    ),
    "revenue_reconciliation": (
        "product_link customer_link n_lines n_unpriced revenue",
        [
            ("ok", "ok", 7, 1, 49.01),
            ("ok", "unknown_customer", 1, 0, 2),
            ("ok", "unknown_order", 1, 0, 7),
            ("no_category", "ok", 1, 0, 1),
            ("unknown_category", "no_customer", 1, 0, 3),
            ("unknown_product", "ok", 1, 1, None),
        ],
    ),
    "sales_integrity_audit": (
        "rule n_checked n_failed",
        [
            ("line_unknown_order", 12, 1),
            ("line_unknown_product", 12, 1),
            ("line_unpriced", 12, 2),
            ("line_out_of_range", 12, 1),
            ("line_repeated", 12, 1),
            ("order_without_customer", 9, 2),
            ("order_without_date", 9, 1),
            ("order_without_lines", 9, 2),
            ("order_shipped_early", 9, 1),
            ("product_without_category", 5, 2),
            ("category_name_shared", 3, 2),
        ],
    ),
    "sales_report_sql_call": (
        "result_set rank category_name customer_id revenue order_id days_to_ship",
        [
            (1, 1, "Tea", None, 64.01, None, None),
            (1, 2, None, None, -6, None, None),
            (2, 1, None, "A", 25.01, None, None),
            (2, 2, None, "B", 25, None, None),
            (2, 3, None, "C", None, None, None),
            (3, 1, None, "A", None, 5, 20),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_sales_report_matches_expected_rows(spark, book, name):
    assert_expected_rows(getattr(queries, name)(spark, book), *EXPECTED_RESULTS[name])


@pytest.mark.parametrize(
    "argument, delayed", [("", [5, 8, 1]), ("-2", [5, 8, 1, 2, 3]), ("NULL", [])]
)
def test_sql_report_threshold_only_affects_delayed_orders(
    spark, book, argument, delayed
):
    queries.sales_report_sql_call(spark, book)
    report = spark.sql(
        f"SELECT * FROM sales_report({argument}) ORDER BY result_set, rank"
    )
    expected = [(rank, None) for rank in (1, 2, 1, 2, 3)] + list(
        enumerate(delayed, start=1)
    )
    assert collect_rows(report, "rank", "order_id") == expected


def test_top_products_breaks_rounded_revenue_ties_by_id_and_limits_to_five(
    spark, data_folder
):
    data_dir = data_folder(
        categories=("category_id", [(1,)]),
        products=("product_id category_id", [(n, 1) for n in range(6)]),
        order_details=(
            ORDER_LINE_COLUMNS,
            [(1, n, f"1.000{n}", 1, 0) for n in range(6)],
        ),
    )
    top_products = queries.top_products_per_category(spark, data_dir)
    assert_expected_rows(
        top_products, "rank product_id", [(n + 1, n) for n in range(5)]
    )


def test_revenue_bridge_decomposes_change_into_four_effects(spark, data_folder):
    january_lines = [(1, 1, 3, 2, 0), (1, 1, 4, 1, 0), (1, 2, 7, 1, 0)]
    february_lines = [(2, 1, 4, 303, "0.25"), (2, 3, 5, 1, 0), (2, 3, None, 1, 0)]
    data_dir = data_folder(
        categories=("category_id", [(1,)]),
        products=("product_id category_id", [(1, 1), (2, 1), (3, 1)]),
        order_headers=("order_id order_date", [(1, "2024-01-31"), (2, FEB), (3, APR)]),
        order_details=(
            ORDER_LINE_COLUMNS,
            [*january_lines, *february_lines, (3, 1, 4, -1, 0)],
        ),
    )
    assert_expected_rows(
        queries.category_revenue_bridge(spark, data_dir),
        "month previous_revenue revenue volume_effect price_effect discount_effect range_effect",
        [
            (JAN, 0, 17, 0, 0, 0, 17),
            (FEB, 17, 914, 999.99, 202.01, -303, -2),
            (APR, 0, -4, 0, 0, 0, -4),
        ],
    )


def test_shipping_survival_censors_open_orders_at_their_age(spark, data_folder):
    dates = [
        ("2024-06-01", "2024-06-03"),
        ("2024-06-28", "2024-07-01"),
        ("2024-06-30 23:59", None),
    ]
    dates += [("2024-06-25", "2024-06-30 23:59"), ("2024-06-21", None)]
    excluded_dates = [
        ("2024-06-02", "2024-06-01"),
        (None, "2024-06-01"),
        ("2024-07-01", None),
    ]
    data_dir = data_folder(
        order_headers=("order_date shipped_date", dates + excluded_dates)
    )
    assert_expected_rows(
        queries.shipping_time_survival(spark, data_dir),
        "days n_at_risk n_shipped n_waiting share_unshipped",
        [(0, 5, 0, 1, 1), (2, 4, 1, 1, 0.75), (5, 2, 1, 0, 0.375), (9, 1, 0, 1, 0.375)],
    )


@pytest.mark.parametrize("min_support, huge_above", [(5, 6), (3, 1), (1, 4)])
def test_frequent_pairs_are_exact_for_any_large_basket_threshold(
    table, min_support, huge_above
):
    rng = random.Random(min_support)
    baskets = [
        sorted(rng.sample(range(25), rng.choice([1, 3, 5, 5, 18]))) for _ in range(35)
    ]
    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    support = Counter(product for _, product in lines)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    frequent_pairs = [
        (*pair, count) for pair, count in pair_support.items() if count >= min_support
    ]
    details = table("order_details", "order_id product_id", lines * 2)
    assert_expected_rows(
        find_frequent_pairs(details, min_support, huge_above),
        "product_a product_b n_both n_a n_b lift",
        [
            (
                a,
                b,
                count,
                support[a],
                support[b],
                count * 35 / (support[a] * support[b]),
            )
            for a, b, count in frequent_pairs
        ],
    )
