"""Denormalized sales fact table, rebuilt nightly so that revenue reports need no joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_day, days_to_ship, to_month_start
from tallyhouse.operators.lookup import HotKeys, join_lookup, join_aggregate
from tallyhouse.operators.sizing import estimate_num_partitions
from tallyhouse.plans.sales.lines import (
    prefilter_lines_by_orders,
    aggregate_line_totals,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.workspace import working_table

_FACT_SCHEMA = (
    "order_id bigint, product_id bigint, month date, order_date date, days_to_ship int, "
    "customer_id string, company_name string, country string, category_name string, "
    "n_lines bigint, revenue decimal(38,6)"
)

# The lookup holds only two ids per product, so the broadcast table is about 130 MB at this limit.
_MAX_BROADCAST_PRODUCTS = 2_000_000
# Each task writes one file per month. With more months than this, rows are first rebalanced by
# month, which costs a shuffle of the wide rows but avoids small files.
_MAX_FILES_PER_TASK = 40


class LineReconciliationError(RuntimeError):
    """Raised when a build drops or duplicates order lines. The build is not published."""


def fact_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the sales fact table, with one row per order and product, partitioned by month.

    Orders without a date have a null month.
    """
    return StoredTable(spark, f"{folder}/sales", _FACT_SCHEMA, partition_by=("month",))


def orphan_line_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of order lines with no matching current order."""
    return StoredTable(spark, f"{folder}/set_aside", SCHEMAS["order_details"])


def build_sales_facts(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    folder: str,
) -> StoredTable:
    """Rebuild the fact and orphan line tables in ``folder``.

    Both tables are staged, then published only if their combined line count matches the input.
    """
    current_orders = working_table(
        orders.select(
            "order_id",
            "customer_id",
            to_month_start("order_date").alias("month"),
            to_day("order_date").alias("order_date"),
            days_to_ship().alias("days_to_ship"),
        ),
        "current-orders",
    )
    n_lines = lines.count()
    enriched_orders = join_lookup(current_orders, customers, ["customer_id"], "left")
    enriched_orders = enriched_orders.select(
        *current_orders.columns, "company_name", "country"
    )
    sales = _aggregate_sales(enriched_orders, lines, products, n_lines)
    category_names = categories.select("category_id", "category_name")
    fact_rows = join_aggregate(
        sales, category_names, ["category_id"], "left", category_names.count()
    )
    if current_orders.select("month").distinct().count() > _MAX_FILES_PER_TASK:
        fact_rows = fact_rows.hint("rebalance", "month")
    fact_rows = fact_rows.sortWithinPartitions("month", "order_id")

    unmatched_order_ids = (
        lines.select("order_id")
        .distinct()
        .join(current_orders, "order_id", "left_anti")
    )
    unmatched_order_ids = working_table(unmatched_order_ids, "unknown-orders")
    orphan_lines = join_aggregate(
        prefilter_lines_by_orders(unmatched_order_ids, lines),
        unmatched_order_ids,
        ["order_id"],
    )

    spark = lines.sparkSession
    sales_table = fact_table(spark, folder)
    orphan_table = orphan_line_table(spark, folder)
    staged_facts = sales_table.stage(fact_rows)
    staged_orphans = orphan_table.stage(orphan_lines)
    n_fact_lines = (
        sales_table.staged_rows(staged_facts)
        .agg(F.zeroifnull(F.sum("n_lines")))
        .first()[0]
    )
    n_orphan_lines = orphan_table.staged_rows(staged_orphans).count()
    if n_fact_lines + n_orphan_lines != n_lines:
        raise LineReconciliationError(
            f"{n_fact_lines} stored and {n_orphan_lines} set-aside lines do not add up to {n_lines}"
        )
    orphan_table.publish(staged_orphans)
    sales_table.publish(staged_facts)
    return sales_table


def _aggregate_sales(
    orders: DataFrame, lines: DataFrame, products: DataFrame, n_lines: int
) -> DataFrame:
    """Aggregate line totals per order and product, adding the order columns and ``category_id``.

    Lines are shuffled by order id while the rows are still narrow, then aggregated and joined to
    orders within each partition. Only hot orders, which would each fill a task on their own, are
    spread across several partitions.
    """
    n_partitions = estimate_num_partitions(lines.sparkSession, n_lines)
    hot_order_keys = HotKeys(lines, ["order_id"], n_tasks=n_partitions)
    hot_product_keys = HotKeys(lines, ["product_id"])
    product_lookup = products.select("product_id", "category_id")
    can_broadcast = product_lookup.count() <= _MAX_BROADCAST_PRODUCTS
    group_keys = ["order_id", "product_id", "category_id"]

    def with_category_id(df: DataFrame) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(product_lookup), "product_id", "left")
        return join_lookup(df, product_lookup, ["product_id"], "left", hot_product_keys)

    is_hot_order = hot_order_keys.hash_of(["order_id"]).isin(list(hot_order_keys.salts))
    partitioned_lines = with_category_id(lines.filter(~is_hot_order)).repartition(
        n_partitions, "order_id"
    )
    partitioned_orders = orders.repartition(n_partitions, "order_id").hint(
        "shuffle_hash"
    )
    sales = aggregate_line_totals(partitioned_lines, *group_keys).join(
        partitioned_orders, "order_id"
    )
    if not hot_order_keys.salts:
        return sales
    hot_order_totals = aggregate_line_totals(
        with_category_id(lines.filter(is_hot_order)), *group_keys
    )
    return sales.unionByName(
        join_lookup(
            hot_order_totals,
            orders.filter(is_hot_order),
            ["order_id"],
            origin=hot_order_keys,
        )
    )
