"""Test approximate queries against exact results."""

from datetime import date

import pytest

from tallyhouse.checking import load_sql_query
from tallyhouse.plans.rates.queries import approx_rate_move_quantiles
from tallyhouse.plans.sales.queries import approx_best_sellers, approx_category_buyers
from tallyhouse.plans.sales.sketches import buyer_sketch_table, estimate_buyers_between
from tests.support import connect_duckdb


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_best_sellers_meet_error_bounds(spark, data_dir):
    exact_sql = "SELECT product_id, count(*) FROM order_details GROUP BY ALL"
    counts = dict(connect_duckdb(data_dir).sql(exact_sql).fetchall())
    total = sum(counts.values())

    actual = {
        row.product_id: row for row in approx_best_sellers(spark, data_dir).collect()
    }

    assert {product for product, n in counts.items() if n >= 0.005 * total} <= set(
        actual
    )
    for product, n_lines, total_lines in actual.values():
        assert counts[product] >= 0.004 * total
        assert abs(n_lines - counts[product]) <= 0.001 * total
        assert total_lines == total


def test_approx_buyer_counts_by_month_overall_and_for_date_range(
    spark, data_dir, tmp_path
):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT category_name, period, count(DISTINCT customer_id)
        FROM ({load_sql_query("categorised_lines")})
        JOIN order_headers USING (order_id),
             unnest([strftime(order_date, '%Y-%m'), 'all',
                     if(year(order_date) = 2024 AND month(order_date) <= 4, 'span', NULL)])
                 AS periods(period)
        WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND period IS NOT NULL
        GROUP BY ALL
    """)
    expected = {(name, period): n for name, period, n in exact.fetchall()}

    period_counts = approx_category_buyers(spark, data_dir, str(tmp_path)).collect()
    sketches = buyer_sketch_table(spark, str(tmp_path)).read()
    range_counts = estimate_buyers_between(
        sketches, date(2024, 1, 15), date(2024, 4, 1)
    ).collect()

    actual = {(name, period): n for name, period, n in period_counts}
    actual |= {(name, "span"): n for name, n in range_counts}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)
