"""Sketch-based approximations of aggregates that are expensive to compute exactly."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_month_start
from tallyhouse.operators.frequent import find_frequent_values
from tallyhouse.plans.sales.lines import enrich_lines
from tallyhouse.sources.stored import StoredTable

# 2^14 HyperLogLog registers: a standard error of 0.8 percent in at most 16 kB.
_HLL_LG_CONFIG_K = 14


def estimate_best_sellers(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return products on at least ``min_share`` of all order lines, with estimated line counts."""
    frequent_products = find_frequent_values(lines, "product_id", min_share, tolerance)
    return frequent_products.withColumnsRenamed(
        {"count": "n_lines", "total": "total_lines"}
    )


def buyer_sketch_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores buyer sketches per category and month."""
    return StoredTable(
        spark, path, "category_name string, month date, buyers binary", ("month",)
    )


def build_monthly_buyer_sketches(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build a HyperLogLog sketch of distinct buyers per category and month."""
    # Hash the id because the sketch ignores empty strings. This also reduces shuffle size.
    purchases = orders.dropna(subset=["order_date", "customer_id"]).select(
        "order_id",
        to_month_start("order_date").alias("month"),
        F.xxhash64("customer_id").alias("buyer"),
    )
    return (
        enrich_lines(lines, purchases, products, categories)
        .groupBy("category_name", "month")
        .agg(F.hll_sketch_agg("buyer", _HLL_LG_CONFIG_K).alias("buyers"))
    )


def estimate_buyers_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct buyers per category over a range of months, using only the sketches."""
    sketches_in_range = sketches.filter(
        F.col("month").between(first_month.replace(day=1), last_month)
    )
    return sketches_in_range.groupBy("category_name").agg(_estimate_distinct_buyers())


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category for each month and for ``all`` months combined."""
    periods = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    period_sketches = sketches.withColumn("period", periods)
    return period_sketches.groupBy("category_name", "period").agg(
        _estimate_distinct_buyers()
    )


def _estimate_distinct_buyers() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("n_buyers")
