"""Test the fact table build on synthetic orders skewed towards one product."""

import re
from collections import Counter

import pytest

from tallyhouse.checking import load_sql_query
from tallyhouse.plans.sales import facts
from tallyhouse.plans.sales.queries import sales_fact_build
from tests.support import assert_matches_sql, capture_executed_plans, settings

N_ORDERS = 3000


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def order_book(data_folder):
    def build(n_months):
        orders = [
            (n, f"C{n % 4}", f"{1970 + n % n_months}-03-05") for n in range(N_ORDERS)
        ]
        line_keys = [
            (n, product) for n in range(N_ORDERS + 5) for product in (7, n % 50)
        ]
        return data_folder(
            order_headers=("order_id customer_id order_date", orders),
            order_details=(
                "order_id product_id unit_price quantity discount",
                [(*key, "1.25", 3, "0.1") for key in line_keys],
            ),
            customers=("customer_id company_name country", [("C1", "Bora", "NO")]),
            products=("product_id category_id", [(n, n % 3) for n in range(40)]),
            categories=("category_id category_name", [(0, "Tea"), (1, "Oils")]),
        )

    return build


def test_order_lines_are_shuffled_once_before_enrichment(spark, order_book, tmp_path):
    data_dir = order_book(n_months=3)
    plans = capture_executed_plans(
        spark, lambda: sales_fact_build(spark, data_dir, str(tmp_path))
    )
    assert not re.search(
        r"Exchange hashpartitioning\(.*(product_id|company_name)", plans
    )
    assert "REBALANCE_PARTITIONS_BY_COL" not in plans
    fact_df = facts.fact_table(spark, str(tmp_path)).read()
    assert_matches_sql(fact_df, load_sql_query("sales_fact_build"), data_dir)


def test_result_is_unchanged_when_products_exceed_broadcast_limit(
    spark, order_book, monkeypatch
):
    monkeypatch.setattr(facts, "_MAX_BROADCAST_PRODUCTS", 10)
    data_dir = order_book(n_months=3)
    assert_matches_sql(
        sales_fact_build(spark, data_dir), load_sql_query("sales_fact_build"), data_dir
    )


def test_long_history_writes_one_file_per_month_partition(spark, order_book, tmp_path):
    data_dir = order_book(n_months=48)
    fact_df = sales_fact_build(spark, data_dir, str(tmp_path))
    assert_matches_sql(fact_df, load_sql_query("sales_fact_build"), data_dir)
    file_counts = Counter(
        path.parent.name for path in tmp_path.glob("sales/*/month=*/*.parquet")
    )
    assert list(file_counts.values()) == [1] * 48
