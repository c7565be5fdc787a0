"""Revenue by category, product and order.

Categories are grouped by name, so ids that share a name are merged and null forms its own group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.change import pct_change
from tallyhouse.functions.dates import to_day, to_month_start
from tallyhouse.functions.money import (
    line_revenue,
    safe_divide,
    sum_to_cents,
    round_to_cents,
)
from tallyhouse.plans.sales.lines import (
    enrich_lines,
    aggregate_order_category_totals,
    orders_with_totals,
    products_with_totals,
)


def aggregate_category_totals(totals: DataFrame) -> DataFrame:
    """Roll up finer-grained totals to ``n_lines`` and unrounded ``revenue`` per category name."""
    return totals.groupBy("category_name").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue")
    )


def revenue_by_category(
    lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return total revenue per category name, ranked and sorted by descending revenue."""
    totals = aggregate_category_totals(
        products_with_totals(lines, products, categories)
    )
    totals = totals.withColumn("total_revenue", round_to_cents(F.col("revenue")))
    # An unpartitioned window is safe here: the input has only one row per category name.
    rank_window = Window.orderBy(
        F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category_name")
    )
    rank = F.row_number().over(rank_window).cast("bigint")
    return totals.select(rank.alias("rank"), "category_name", "total_revenue").orderBy(
        "rank"
    )


def top_products_per_category(
    lines: DataFrame, products: DataFrame, categories: DataFrame, n: int = 5
) -> DataFrame:
    """Return each category's top ``n`` products by revenue, with their share of its total."""
    product_totals = products_with_totals(lines, products, categories)
    category_totals = product_totals.groupBy(F.col("category_name").alias("name")).agg(
        sum_to_cents("revenue").alias("category_revenue")
    )
    # With row_number as the only window function, Spark applies the top-n limit before the shuffle.
    rank_window = Window.partitionBy("category_name").orderBy(
        F.desc_nulls_last("revenue"), "product_id"
    )
    top_products = (
        product_totals.withColumn("revenue", round_to_cents(F.col("revenue")))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= n)
    )
    return top_products.join(
        category_totals, F.col("category_name").eqNullSafe(F.col("name"))
    ).select(
        "category_name",
        F.col("rank").cast("bigint"),
        "product_id",
        "product_name",
        "revenue",
        safe_divide(F.col("revenue"), F.col("category_revenue")).alias("share"),
    )


def category_revenue_monthly_change(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute monthly revenue per category and its percent change from the prior calendar month."""
    order_months = orders.select(
        "order_id", to_month_start("order_date").alias("month")
    ).dropna()
    monthly_revenue = (
        enrich_lines(lines, order_months, products, categories)
        .groupBy("category_name", "month")
        .agg(sum_to_cents(line_revenue()).alias("revenue"))
    )
    month_window = Window.partitionBy("category_name").orderBy("month")
    is_consecutive_month = F.lag("month").over(month_window) == F.add_months(
        "month", -1
    )
    return monthly_revenue.withColumn(
        "previous_revenue",
        F.when(is_consecutive_month, F.lag("revenue").over(month_window)),
    ).withColumn(
        "pct_change",
        pct_change(F.col("revenue"), F.col("previous_revenue")).cast("double"),
    )


def revenue_by_category_and_country(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate gross and net revenue by category and country, with subtotals and a grand total.

    An order has one destination but can span several categories. Flagging one category row per
    order makes the order counts additive, so the cube runs on a few pre-aggregated rows instead of
    expanding every line into four grouping sets.
    """
    destinations = orders.select("order_id", "ship_country")
    order_window = Window.partitionBy("order_id").orderBy("category_name")
    detail_totals = (
        aggregate_order_category_totals(lines, destinations, products, categories)
        .withColumn("stands_for_order", F.row_number().over(order_window) == 1)
        .groupBy("category_name", "ship_country")
        .agg(
            F.count("*").alias("orders_in_category"),
            F.count_if("stands_for_order").alias("orders_once"),
            *[F.sum(name).alias(name) for name in ("n_lines", "gross", "revenue")],
        )
    )
    levels = F.lit(["detail", "category", "country", "total"])
    is_category_rolled_up = F.grouping("category_name") == 1
    n_orders = F.when(is_category_rolled_up, F.sum("orders_once")).otherwise(
        F.sum("orders_in_category")
    )
    return (
        detail_totals.cube("category_name", "ship_country")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("n_lines").alias("n_lines"),
            n_orders.alias("n_orders"),
            sum_to_cents("gross").alias("gross"),
            sum_to_cents("revenue").alias("revenue"),
        )
        .select(
            "level",
            "category_name",
            "ship_country",
            "n_lines",
            "n_orders",
            "gross",
            "revenue",
        )
    )


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute gross amount, discount and net revenue per order, including orders without lines."""
    gross = round_to_cents(F.col("gross"))
    revenue = round_to_cents(F.col("revenue"))
    return orders_with_totals(orders, lines, "left").select(
        "order_id",
        "customer_id",
        to_day("order_date").alias("order_date"),
        F.zeroifnull("n_lines").alias("n_lines"),
        F.zeroifnull("n_unpriced").alias("n_unpriced"),
        gross.alias("gross"),
        round_to_cents(gross - revenue).alias("discount_amount"),
        revenue.alias("revenue"),
    )
