"""Exact order line aggregations that the sales reports build on.

Order lines are by far the largest table. Pre-aggregating by foreign key before joining reduces them
map-side, which also mitigates skew from hot products and very large orders. Sums are not rounded
here, and Spark prunes any measures that a report does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_unpriced, line_gross, line_revenue
from tallyhouse.operators.lookup import HotKeys, join_lookup
from tallyhouse.operators.pruning import (
    in_ranges,
    apply_bloom_filter,
    compute_value_ranges,
)


def aggregate_line_totals(lines: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate ``n_lines``, ``n_unpriced`` and unrounded ``gross`` and ``revenue`` by ``keys``."""
    return lines.groupBy(*keys).agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_unpriced()).alias("n_unpriced"),
        F.sum(line_gross()).alias("gross"),
        F.sum(line_revenue()).alias("revenue"),
    )


def orders_with_totals(
    orders: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders to their line totals. A left join also keeps orders without lines."""
    return orders.join(aggregate_line_totals(lines, "order_id"), "order_id", how)


def selected_orders_with_totals(
    orders: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a subset of orders to their line totals, prefiltering the lines before aggregating."""
    return orders_with_totals(orders, prefilter_lines_by_orders(orders, lines), how)


def prefilter_lines_by_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter lines to the given orders without shuffling them. A few false positives may remain.

    Order ids are roughly chronological, so a period's lines are clustered in a few files and the
    rest are skipped. Within those files, a Bloom filter drops the lines of other orders.
    """
    lines_in_range = lines.filter(
        in_ranges("order_id", compute_value_ranges(orders, "order_id"))
    )
    return apply_bloom_filter(lines_in_range, orders, "order_id", orders.count())


def products_with_totals(
    lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return sold products that have a known category, with category name and line totals."""
    product_totals = aggregate_line_totals(lines, "product_id").join(
        products, "product_id"
    )
    return join_lookup(
        product_totals,
        _select_category_names(categories),
        ["category_id"],
        origin=products,
    )


def enrich_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Enrich each line with its ``category_name`` and order columns.

    Used for reports grouped by category and an order attribute. An order rarely has two lines for
    the same product or category, so pre-aggregating would add a shuffle for little benefit.
    """
    hot_keys = HotKeys(lines, ["product_id"], ["order_id"])
    product_categories = products.select("product_id", "category_id")
    lines_with_category = join_lookup(
        lines, product_categories, ["product_id"], origin=hot_keys
    )
    enriched_lines = join_lookup(
        lines_with_category, orders, ["order_id"], origin=hot_keys
    )
    # If the categories table becomes too large to broadcast, AQE splits the skewed partitions.
    return enriched_lines.join(_select_category_names(categories), "category_id")


def aggregate_order_category_totals(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate line totals by order and category name, keeping the order columns.

    The aggregation reuses the partitioning from the join with orders.
    """
    enriched_lines = enrich_lines(lines, orders, products, categories)
    return aggregate_line_totals(enriched_lines, *orders.columns, "category_name")


def _select_category_names(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", "category_name")
