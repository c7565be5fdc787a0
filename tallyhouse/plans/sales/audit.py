"""Integrity checks for the sales tables and reconciliation of revenue excluded from reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_to_ship
from tallyhouse.functions.money import is_unpriced, round_to_cents
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.plans.sales.lines import aggregate_line_totals, orders_with_totals


def revenue_reconciliation(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Aggregate all lines and their revenue by whether they join to a category and a customer.

    The category report includes rows whose ``product_link`` is ok, and lifetime values include
    rows whose ``customer_link`` is ok. The remaining rows explain why the two totals differ.
    """
    lines_with_product = _join_parent(lines, products, "product", "category_id")
    lines_with_category = _join_parent(lines_with_product, categories, "category")
    category_link = _foreign_key_status("category")
    product_link = F.when(F.col("has_product"), category_link).otherwise(
        "unknown_product"
    )
    customer_links = _join_parent(orders, customers, "customer").select(
        "order_id", _foreign_key_status("customer").alias("customer_link")
    )
    classified_lines = (
        join_lookup(
            lines_with_category, customer_links, ["order_id"], "left", origin=lines
        )
        .withColumn("product_link", product_link)
        .fillna({"customer_link": "unknown_order"})
    )
    return (
        aggregate_line_totals(classified_lines, "product_link", "customer_link")
        .withColumn("revenue", round_to_cents(F.col("revenue")))
        .drop("gross")
    )


def audit_integrity(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Return the number of checked and failed rows for each integrity ``rule``."""
    is_duplicate_name = F.col("category_name").isNotNull() & (F.col("count") > 1)
    rule_results = [
        _check_line_rules(lines, products),
        _evaluate_rules(
            lines.groupBy("order_id", "product_id").count(),
            line_repeated=(F.sum("count"), F.sum(F.col("count") - 1)),
        ),
        _check_order_rules(lines, orders, customers),
        _evaluate_rules(
            _join_parent(products, categories, "category"),
            product_without_category=(F.count("*"), F.count_if(~F.col("has_category"))),
        ),
        _evaluate_rules(
            categories.groupBy("category_name").count(),
            category_name_shared=(
                F.sum("count"),
                F.sum(F.when(is_duplicate_name, F.col("count"))),
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, rule_results)


def _check_line_rules(lines: DataFrame, products: DataFrame) -> DataFrame:
    is_out_of_range = (
        (F.col("unit_price") < 0)
        | (F.col("quantity") < 1)
        | ~F.col("discount").between(0, 1)
    )
    counts_by_product = lines.groupBy("product_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_unpriced()).alias("n_unpriced"),
        F.count_if(is_out_of_range).alias("n_out_of_range"),
    )
    n_lines = F.sum("n_lines")
    return _evaluate_rules(
        _join_parent(counts_by_product, products, "product"),
        line_unknown_product=(
            n_lines,
            F.sum(F.when(~F.col("has_product"), F.col("n_lines"))),
        ),
        line_unpriced=(n_lines, F.sum("n_unpriced")),
        line_out_of_range=(n_lines, F.sum("n_out_of_range")),
    )


def _check_order_rules(
    lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Check the order rules, using one full outer join to find orphan lines and empty orders."""
    headers = _join_parent(orders, customers, "customer").withColumn(
        "has_header", F.lit(True)
    )
    has_header = F.col("has_header").isNotNull()
    n_orders = F.count_if(has_header)
    return _evaluate_rules(
        orders_with_totals(headers, lines, "full"),
        line_unknown_order=(
            F.sum("n_lines"),
            F.sum(F.when(~has_header, F.col("n_lines"))),
        ),
        order_without_customer=(n_orders, F.count_if(~F.col("has_customer"))),
        order_without_date=(
            n_orders,
            F.count_if(has_header & F.col("order_date").isNull()),
        ),
        order_without_lines=(n_orders, F.count_if(F.col("n_lines").isNull())),
        order_shipped_early=(n_orders, F.count_if(days_to_ship() < 0)),
    )


def _join_parent(
    df: DataFrame, parent_df: DataFrame, parent: str, *columns: str
) -> DataFrame:
    """Left join ``parent_df`` on ``<parent>_id``, adding ``columns`` and a ``has_<parent>`` flag."""
    join_key = f"{parent}_id"
    flag_col = f"has_{parent}"
    parent_lookup = parent_df.select(join_key, *columns, F.lit(True).alias(flag_col))
    return join_lookup(df, parent_lookup, [join_key], "left").fillna({flag_col: False})


def _foreign_key_status(parent: str) -> Column:
    return (
        F.when(F.col(f"has_{parent}"), "ok")
        .when(F.col(f"{parent}_id").isNull(), f"no_{parent}")
        .otherwise(f"unknown_{parent}")
    )


def _evaluate_rules(df: DataFrame, **rules: tuple[Column, Column]) -> DataFrame:
    """Evaluate each rule's (rows checked, rows failed) aggregates in a single pass."""
    results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.zeroifnull(n_checked).alias("n_checked"),
            F.zeroifnull(n_failed).alias("n_failed"),
        )
        for rule, (n_checked, n_failed) in rules.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
