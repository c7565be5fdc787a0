"""Test price outlier detection on synthetic order lines against hand-calculated results."""

from decimal import Decimal

import pytest

from tallyhouse.plans.sales.prices import find_price_outliers
from tests.support import assert_same_rows, collect_rows, settings

ORDER_LINE_COLUMNS = "order_id product_id unit_price quantity discount"
METRIC_COLUMNS = ("order_id", "usual_price", "excess_revenue")


def test_only_prices_beyond_threshold_are_reported_with_excess_revenue(table):
    typical = [(n, 1, 10, 1, 0) for n in range(9)]
    edge_cases = [
        (10, 1, 50, 1, 0),
        (11, 1, 2, 1, 0),
        (12, 1, 0, 1, 0),
        (13, 1, None, 1, 0),
    ]
    outliers = [(20, 1, 100, 2, "0.5")] * 2 + [
        (21, 1, 1, -3, 0),
        (22, 1, "50.0001", None, 0),
    ]
    even_count = [(30, 2, "0.0001", 100, 0), (31, 2, 1, 1, 0)]
    lines = table(
        "order_details",
        ORDER_LINE_COLUMNS,
        typical + edge_cases + outliers + even_count,
    )
    assert_same_rows(
        collect_rows(find_price_outliers(lines), *METRIC_COLUMNS),
        [
            (20, Decimal(10), Decimal(90)),
            (20, Decimal(10), Decimal(90)),
            (21, Decimal(10), Decimal(27)),
            (22, Decimal(10), None),
            (30, Decimal("0.50005"), Decimal("-50.00")),
        ],
    )


def test_median_is_exact_for_skewed_product_with_auto_broadcast_disabled(spark, table):
    rows = [(n, 1, 10_000 + n, 1, 0) for n in range(6_000)] + [
        (-1, 1, 1, 1, 0),
        (-2, 2, 5, 1, 0),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_rows(
            find_price_outliers(table("order_details", ORDER_LINE_COLUMNS, rows)),
            *METRIC_COLUMNS,
        )
    assert actual == [(-1, 12_999, -12_998)]


def test_outlier_factor_must_exceed_one(table):
    with pytest.raises(ValueError, match="above 1"):
        find_price_outliers(table("order_details", ORDER_LINE_COLUMNS, []), factor=1)
