"""Tests for physical plan properties that only matter at scale."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import ENTRY_POINTS
from tallyhouse.checking import load_sql_query
from tallyhouse.operators import pruning
from tallyhouse.sources.tables import SCHEMAS, read_table, table_path
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    capture_executed_plans,
    settings,
)


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def skewed_dir(spark, medium_dir, tmp_path_factory):
    """Write skewed sample tables with a third of the rows on one hot customer, order and product key."""
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    skewed_columns = {
        "order_headers": ["customer_id"],
        "order_details": ["order_id", "product_id"],
    }
    for name in SCHEMAS:
        df = read_table(spark, medium_dir, name)
        for column in skewed_columns.get(name, []):
            hot_key = df.agg(F.mode(column)).first()[0]
            use_hot_key = F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0
            df = df.withColumn(
                column, F.when(use_hot_key, hot_key).otherwise(F.col(column))
            )
        df.repartition(4).write.parquet(table_path(data_dir, name))
    return data_dir


def test_product_pairs_match_sql_with_skewed_order(spark, skewed_dir):
    pairs_df = ENTRY_POINTS["products_bought_together"](spark, skewed_dir)
    assert_matches_sql(pairs_df, load_sql_query("products_bought_together"), skewed_dir)


@pytest.mark.parametrize(
    "name", ["revenue_by_category", "top_customers", "order_totals"]
)
def test_order_lines_are_partially_aggregated_before_shuffle(spark, small_dir, name):
    plan_lines = get_executed_plan(ENTRY_POINTS[name](spark, small_dir)).splitlines()
    (scan_index,) = [n for n, line in enumerate(plan_lines) if "order_details" in line]
    shuffle_index = max(n for n in range(scan_index) if "Exchange" in plan_lines[n])
    assert any("partial_sum" in line for line in plan_lines[shuffle_index:scan_index])


@pytest.mark.parametrize(
    "name, pattern",
    [
        ("top_customers", "TakeOrderedAndProject"),
        ("top_customers_per_country", r"WindowGroupLimit .* Partial"),
        ("top_products_per_category", r"WindowGroupLimit .* Partial"),
        ("rate_report_as_of", r"PushedFilters: .*LessThanOrEqual\(rate_date"),
        ("rate_coverage_gaps", r"PushedFilters: .*In\(currency"),
        ("rate_documents_decode", r"PushedFilters: .*GreaterThanOrEqual\(http_status"),
        ("approx_best_sellers", "ReadSchema: struct<product_id:bigint>"),
    ],
)
def test_limits_filters_and_projections_are_pushed_down(
    spark, small_dir, name, pattern
):
    plan = get_executed_plan(ENTRY_POINTS[name](spark, small_dir))
    assert re.search(pattern, plan)
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("name", ["stale_rate_runs", "rate_documents_decode"])
def test_json_is_parsed_in_single_plan_node(spark, small_dir, name):
    plan_lines = get_executed_plan(ENTRY_POINTS[name](spark, small_dir)).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1


@pytest.mark.parametrize(
    "name, table, n_scans",
    [
        ("orders_in_billing_currency", "customers", 1),
        ("delayed_orders_rate_impact", "customers", 1),
        ("open_order_currency_exposure", "customers", 1),
        ("rate_anomaly_detection", "rate_history", 1),
        ("revenue_by_category_and_country", "order_details", 2),
    ],
)
def test_large_tables_have_no_redundant_scans(spark, small_dir, name, table, n_scans):
    plans = capture_executed_plans(spark, lambda: ENTRY_POINTS[name](spark, small_dir))
    assert plans.count(f"/{table}.parquet") == n_scans


def test_rate_join_reads_only_floating_rate_orders_with_non_null_keys(spark, small_dir):
    plan_lines = get_executed_plan(
        ENTRY_POINTS["orders_in_billing_currency"](spark, small_dir)
    ).splitlines()
    (join_index,) = [
        n for n, line in enumerate(plan_lines) if re.search(r"Join \[feed_id", line)
    ]
    depth = re.search(r"[*A-Z]", plan_lines[join_index]).start()
    subtree = takewhile(
        lambda line: re.search(r"[*A-Z]", line).start() > depth,
        plan_lines[join_index + 1 :],
    )
    scans = [line for line in subtree if "billed-orders" in line]
    assert scans
    for predicate in ("IsNotNull(feed_id)", "IsNotNull(day)", "Not(In(currency"):
        assert all(predicate in scan for scan in scans)


@pytest.mark.parametrize("name", ["rate_fetch_outcomes", "rate_fetch_log"])
def test_shuffle_keys_exclude_response_body(spark, small_dir, name):
    plans = capture_executed_plans(spark, lambda: ENTRY_POINTS[name](spark, small_dir))
    assert "Exchange" in plans and not re.search("Exchange .*body", plans)


def test_pruning_still_applies_when_keys_exceed_filter_capacity(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(pruning, "_MAX_FILTER_WORDS", 8)
    overdue_df = ENTRY_POINTS["overdue_open_orders"](spark, medium_dir)
    plan = get_executed_plan(overdue_df)
    assert re.search(r"(?s)partial_sum.*BroadcastHashJoin .*_word.*order_details", plan)
    assert_matches_sql(overdue_df, load_sql_query("overdue_open_orders"), medium_dir)
