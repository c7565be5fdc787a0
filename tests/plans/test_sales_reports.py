from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.sales import queries
from tallyhouse.plans.sales.customers import top_customers, top_customers_per_country
from tallyhouse.plans.sales.report import (
    call_sales_report,
    register_delayed_orders,
    register_sales_report,
)
from tallyhouse.plans.sales.revenue import revenue_by_category
from tallyhouse.plans.sales.shipping import compute_daily_backlog, delayed_orders
from tallyhouse.sources.tables import SALES_TABLES, read_tables
from tests.support import collect_rows

ORDER_LINE_COLUMNS = "order_id product_id unit_price quantity discount"


@pytest.fixture(scope="module")
def shipping_book(table):
    orders = table(
        "order_headers",
        "order_id customer_id order_date shipped_date",
        [
            (1, "A", "2024-01-01 00:01", "2024-01-08 23:59"),
            (2, "A", "2024-01-01 23:59", "2024-01-09 00:01"),
            (3, "A", "2024-01-01", "2024-02-01"),
            (4, "A", "2024-01-05", "2024-01-03"),
            (5, "A", "2024-01-01", None),
            (6, "A", None, "2024-03-01"),
            (7, "a", "2024-01-01", "2024-03-01"),
            (8, None, "2024-01-01", "2024-03-01"),
        ],
    )
    return orders, table("customers", "customer_id", [("A",)])


def test_category_revenue_groups_by_name_drops_unmatched_lines_and_rounds_once(table):
    categories = table(
        "categories",
        "category_id category_name",
        [
            (1, "Tea"),
            (2, "Tea"),
            (3, "tea "),
            (4, None),
            (5, "Unpriced"),
            (6, "Unsold"),
        ],
    )
    products = table(
        "products", "product_id category_id", [*((n, n) for n in range(8)), (8, None)]
    )
    lines = table(
        "order_details",
        ORDER_LINE_COLUMNS,
        [
            *[(1, product_id, "0.0025", 1, 0) for product_id in (1, 2)],
            (1, 3, 10, 3, "0.15"),
            (1, 3, 10, -1, 0),
            (1, 4, "15.5", 1, 0),
            (1, 5, 10, 1, None),
            *[(1, unmatched_id, 1000, 1, 0) for unmatched_id in (7, 8, 99)],
        ],
    )
    assert collect_rows(revenue_by_category(lines, products, categories)) == [
        (1, "tea ", Decimal("15.50")),
        (2, None, Decimal("15.50")),
        (3, "Tea", Decimal("0.01")),
        (4, "Unpriced", None),
    ]


def test_customers_tie_by_rounded_value(table):
    customers = table(
        "customers", "customer_id", [(customer_id,) for customer_id in "ABCDE"]
    )
    orders = table(
        "order_headers",
        "order_id customer_id order_date",
        [
            *((n, customer_id, "2024-01-01") for n, customer_id in enumerate("ABCX")),
            (9, "A", "2024-05-05"),
        ],
    )
    prices = ["9.999", "10.004", "20", "500"]
    lines = table(
        "order_details",
        ORDER_LINE_COLUMNS,
        [(n, 1, price, 1, 0) for n, price in enumerate(prices)],
    )

    top_two = top_customers(customers, orders, lines, n=2)
    assert collect_rows(top_two, "rank", "customer_id", "most_recent_order_date") == [
        (1, "C", date(2024, 1, 1)),
        (2, "A", date(2024, 1, 1)),
    ]
    with_ties = top_customers_per_country(customers, orders, lines, n=2)
    assert sorted(collect_rows(with_ties, "rank", "customer_id")) == [
        (1, "C"),
        (2, "A"),
        (2, "B"),
    ]


@pytest.mark.parametrize(
    "threshold, call, expected",
    [
        (7, "", [(2, 8), (3, 31)]),
        (10, "threshold => 10", [(3, 31)]),
        (-5, "-5", [(1, 7), (2, 8), (3, 31), (4, -2)]),
        (None, "NULL", []),
    ],
)
def test_delay_thresholds_from_python_and_sql(
    spark, shipping_book, threshold, call, expected
):
    register_delayed_orders(*shipping_book)
    sql_result = spark.sql(f"SELECT * FROM delayed_orders({call})")
    for result in (delayed_orders(*shipping_book, threshold), sql_result):
        assert sorted(collect_rows(result, "order_id", "days_to_ship")) == expected


def test_backlog_includes_orders_placed_before_start_date(shipping_book):
    backlog = compute_daily_backlog(
        shipping_book[0], date(2024, 1, 7), date(2024, 1, 9)
    )
    assert collect_rows(backlog.orderBy("day"), "n_open", "n_overdue") == [
        (6, 0),
        (5, 0),
        (4, 4),
    ]


def test_report_returns_three_sorted_result_sets_and_threshold_only_filters_delays(
    spark, small_dir
):
    for _ in range(2):
        register_sales_report(*read_tables(spark, small_dir, *SALES_TABLES))
    default_results = [collect_rows(result) for result in call_sales_report(spark)]
    ten_day_results = [collect_rows(result) for result in call_sales_report(spark, 10)]

    standalone_queries = (
        queries.revenue_by_category,
        queries.top_customers,
        queries.delayed_orders,
    )
    assert default_results == [
        collect_rows(query(spark, small_dir)) for query in standalone_queries
    ]
    for ranked_rows in default_results[:2]:
        assert [row[0] for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    delays = [row[5] for row in default_results[2]]
    assert delays == sorted(delays, reverse=True)
    assert ten_day_results == [
        *default_results[:2],
        [row for row in default_results[2] if row[5] > 10],
    ]
    assert call_sales_report(spark, None).delayed_orders.isEmpty()
