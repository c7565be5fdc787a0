import pytest

from tallyhouse.checking import load_sql_query
from tallyhouse.plans.sales import changes, facts, versions
from tallyhouse.plans.sales.customers import compute_lifetime_values
from tallyhouse.plans.sales.load import compute_control_totals, load_sales_tables
from tallyhouse.sources.extracts import write_extract
from tallyhouse.sources.tables import SALES_TABLES, read_table, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_expected_rows,
    simulate_crash,
)


def export(spark, data_dir, folder):
    for name in SALES_TABLES:
        write_extract(read_table(spark, data_dir, name), f"{folder}/{name}")
    return str(folder)


def test_order_merge_handles_crash_replay_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    orders, change_log = read_tables(
        spark, awkward_dir, "order_headers", "order_changes"
    )
    order_table = changes.order_table(spark, str(tmp_path))
    changes.initialize_order_table(order_table, orders)

    with simulate_crash(), pytest.raises(OSError):
        changes.merge_order_changes(order_table, change_log)
    orders_after_crash = changes.read_current_orders(order_table).drop("last_change_id")
    assert_same_rows(orders_after_crash.collect(), orders.collect())

    for batch_filter in (
        "change_id >= 80",
        "change_id < 40",
        "change_id >= 30",
        "change_id < 10",
    ):
        changes.merge_order_changes(order_table, change_log.filter(batch_filter))
    merged_orders = changes.read_current_orders(order_table)
    assert_matches_sql(
        merged_orders, load_sql_query("order_changes_merge"), awkward_dir
    )


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    table_names = ("customers", "order_headers", "order_details", "order_changes")
    customers, orders, lines, change_log = read_tables(spark, awkward_dir, *table_names)
    value_table = changes.customer_value_table(spark, str(tmp_path))
    changes.store_customer_values(value_table, customers, orders, lines)

    for log_prefix in (change_log.filter("change_id < 60"), change_log):
        changes.refresh_customer_values(
            value_table, customers, orders, lines, log_prefix
        )

    recomputed = compute_lifetime_values(
        customers, changes.apply_order_changes(orders, change_log), lines
    )
    refreshed = value_table.read().drop("extracted")
    assert_same_rows(
        refreshed.collect(), recomputed.select(refreshed.columns).collect()
    )
    files_before = sorted(tmp_path.rglob("*"))
    assert changes.refresh_customer_values(
        value_table, customers, orders, lines, change_log
    ).isEmpty()
    assert sorted(tmp_path.rglob("*")) == files_before


def test_refresh_deletes_customer_whose_only_order_is_reassigned(
    spark, table, tmp_path
):
    source_tables = (
        table("customers", "customer_id", [("A",), ("B",)]),
        table("order_headers", "order_id customer_id", [(1, "A")]),
        table("order_details", "order_id unit_price quantity discount", [(1, 5, 1, 0)]),
    )
    change_log = table(
        "order_changes", "change_id op order_id customer_id", [(1, "U", 1, "B")]
    )
    value_table = changes.customer_value_table(spark, str(tmp_path))
    changes.store_customer_values(value_table, *source_tables)

    value_changes = changes.refresh_customer_values(
        value_table, *source_tables, change_log
    )

    assert_same_rows(
        value_changes.collect(),
        [("A", 5, None, None, None), ("B", None, 5, None, None)],
    )
    assert_same_rows(value_table.read().drop("extracted").collect(), [("B", 5, None)])


def test_refresh_handles_deleted_and_reinserted_orders(spark, table, tmp_path):
    orders = [(1, "A", "2024-01-01"), (2, "A", "2024-02-01"), (3, "A", "2024-03-01")]
    lines = [(1, None, 1, 0), (3, 5, 1, 0)]
    source_tables = (
        table("customers", "customer_id", [("A",)]),
        table("order_headers", "order_id customer_id order_date", orders),
        table("order_details", "order_id unit_price quantity discount", lines),
    )
    change_rows = [
        (1, "D", 3, None, None),
        (2, "D", 1, None, None),
        (3, "I", 3, "A", "2023-12-24"),
    ]
    expected_states = [[("A", None, "2024-01-01")], [], [("A", 5, "2023-12-24")]]
    value_table = changes.customer_value_table(spark, str(tmp_path))
    changes.store_customer_values(value_table, *source_tables)
    for n, expected_rows in enumerate(expected_states, start=1):
        log_prefix = table(
            "order_changes",
            "change_id op order_id customer_id order_date",
            change_rows[:n],
        )
        changes.refresh_customer_values(value_table, *source_tables, log_prefix)
        columns = "customer_id lifetime_order_value most_recent_order_date"
        assert_expected_rows(value_table.read(), columns, expected_rows)


def test_history_is_independent_of_batching_and_arrival_order(
    spark, awkward_dir, tmp_path
):
    orders, change_log = read_tables(
        spark, awkward_dir, "order_headers", "order_changes"
    )
    history_table = versions.history_table(spark, str(tmp_path))
    versions.initialize_history(history_table, orders)
    for batch_filter in ("change_id % 2 = 0", "change_id >= 50", "change_id < 70"):
        versions.merge_history_changes(history_table, change_log.filter(batch_filter))
    history = versions.read_order_versions(history_table)
    assert_matches_sql(history, load_sql_query("order_version_history"), awkward_dir)


def test_late_change_turns_no_op_update_into_new_version(spark, table, tmp_path):
    history_table = versions.history_table(spark, str(tmp_path))
    versions.initialize_history(
        history_table, table("order_headers", "order_id carrier", [(1, "Fast")])
    )
    day1, day2, day3, day4 = (f"2024-07-0{day} 00:00:00" for day in range(1, 5))

    def merge_and_read_history(*change_rows):
        batch = table(
            "order_changes", "change_id op changed_at order_id carrier", change_rows
        )
        versions.merge_history_changes(history_table, batch)
        return (
            versions.read_order_versions(history_table),
            "version carrier change_id valid_from valid_to",
        )

    on_time_changes = [
        (2, "U", day2, 1, "Fast"),
        (3, "D", day3, 1, None),
        (4, "I", day4, 1, "Fast"),
    ]
    assert_expected_rows(
        *merge_and_read_history(*on_time_changes),
        [(1, "Fast", None, None, day3), (2, "Fast", 4, day4, None)],
    )
    assert_expected_rows(
        *merge_and_read_history((1, "U", day1, 1, None)),
        [
            (1, "Fast", None, None, day1),
            (2, None, 1, day1, day2),
            (3, "Fast", 2, day2, day3),
            (4, "Fast", 4, day4, None),
        ],
    )


def test_fact_table_is_replaced_only_by_complete_reconciled_build(
    spark, table, tmp_path
):
    lines = table(
        "order_details", "order_id product_id", [(1, 7), (1, 7), (2, 7), (3, 7)]
    )
    dimensions = [
        table(name, None, []) for name in ("customers", "products", "categories")
    ]

    def build_facts(*orders):
        headers = table("order_headers", "order_id order_date", orders)
        return facts.build_sales_facts(lines, headers, *dimensions, str(tmp_path))

    fact_table = build_facts((1, "2024-02-29"), (2, None))
    with pytest.raises(facts.LineReconciliationError):
        build_facts((1, None), (1, None))
    with simulate_crash(), pytest.raises(OSError):
        build_facts((3, None))
    first_build_rows = [(1, "2024-02-01", 2), (2, None, 1)]
    assert_expected_rows(fact_table.read(), "order_id month n_lines", first_build_rows)
    assert_expected_rows(
        facts.orphan_line_table(spark, str(tmp_path)).read(), "order_id", [(3,)]
    )
    assert list(tmp_path.glob("sales/*/month=2024-02-01"))
    assert_expected_rows(build_facts((3, None)).read(), "order_id", [(3,)])


def test_load_is_lossless_and_atomic_across_tables(
    spark, small_dir, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "tables")
    earlier_extract_dir = export(spark, small_dir, tmp_path / "earlier")
    load_sales_tables(spark, earlier_extract_dir, output_dir)
    load_sales_tables(spark, export(spark, awkward_dir, tmp_path / "later"), output_dir)

    # Add a synthetic corrupt extract to make the load fail.
    (tmp_path / "earlier/products/extra.csv").write_text(
        "some,other,kind,of file\n1,a,1,1\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_sales_tables(spark, earlier_extract_dir, output_dir)

    for name in SALES_TABLES:
        expected_rows = read_table(spark, awkward_dir, name).collect()
        assert_same_rows(read_table(spark, output_dir, name).collect(), expected_rows)
    n_lines = read_table(spark, awkward_dir, "order_details").count()
    assert spark.sql("SELECT * FROM `Order Details`").count() == n_lines


def test_control_totals_count_code_points_and_do_not_sum_ids(frame):
    items = frame(
        "item_id int, name string, size int",
        [(1, "😀", 2), (1, "", None), (2, None, 2)],
    )
    assert_same_rows(
        compute_control_totals({"items": items}).drop("table_name").collect(),
        [
            ("item_id", 3, 0, 2, None, None),
            ("name", 3, 1, 2, 1, None),
            ("size", 3, 1, 1, None, 4),
        ],
    )
