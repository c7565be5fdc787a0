"""Customer lifetime values and the reports built on them.

Orders are aggregated per customer before the join to the customer table, so a customer with a large
share of all orders contributes a single row and does not skew the join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import TOP_CUSTOMERS
from tallyhouse.functions.dates import is_before_day, to_month_start
from tallyhouse.functions.money import safe_divide, round_to_cents
from tallyhouse.operators.ranking import rank_top_n, with_global_rank
from tallyhouse.plans.sales.lines import orders_with_totals


def aggregate_customer_totals(order_totals: DataFrame) -> DataFrame:
    """Aggregate unrounded ``revenue``, ``n_orders`` and first and latest order dates per customer."""
    return order_totals.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.count("*").alias("n_orders"),
        F.min("order_date").cast("date").alias("first_order_date"),
        F.max("order_date").cast("date").alias("most_recent_order_date"),
    )


def customer_ranking_order() -> list[Column]:
    """Return the sort order for customer rankings, with the id as a deterministic tiebreaker."""
    return [F.desc_nulls_last("lifetime_order_value"), F.asc("customer_id")]


def compute_lifetime_values(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute lifetime value, order count and first and latest order dates per customer.

    Only customers with at least one order line are included.
    """
    return (
        aggregate_customer_totals(orders_with_totals(orders, lines))
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "company_name",
            "contact_name",
            "country",
            round_to_cents(F.col("revenue")).alias("lifetime_order_value"),
            "n_orders",
            "first_order_date",
            "most_recent_order_date",
        )
    )


def top_customers(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top ``n`` customers by lifetime value, in rank order."""
    lifetime_values = compute_lifetime_values(customers, orders, lines).select(
        "customer_id",
        "company_name",
        "contact_name",
        "lifetime_order_value",
        "most_recent_order_date",
    )
    return rank_top_n(lifetime_values, customer_ranking_order(), n)


def top_customers_per_country(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top ``n`` customers by lifetime value in each country, including ties.

    Spark applies the rank limit in every task before the shuffle, so only candidate rows are
    shuffled, even for a large country.
    """
    country_window = Window.partitionBy("country").orderBy(
        F.desc("lifetime_order_value")
    )
    return (
        compute_lifetime_values(customers, orders, lines)
        .filter(F.col("lifetime_order_value").isNotNull())
        .withColumn("rank", F.rank().over(country_window))
        .filter(F.col("rank") <= n)
        .select(
            "country",
            F.col("rank").cast("bigint"),
            "customer_id",
            "company_name",
            "lifetime_order_value",
            "most_recent_order_date",
        )
    )


def compute_value_concentration(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Rank customers with a positive lifetime value, adding the cumulative value and share."""
    lifetime_values = (
        compute_lifetime_values(customers, orders, lines)
        .filter(F.col("lifetime_order_value") > 0)
        .select("customer_id", "lifetime_order_value")
    )
    ranked = with_global_rank(
        lifetime_values, customer_ranking_order(), running_sum_of="lifetime_order_value"
    )
    return ranked.select(
        "rank",
        "customer_id",
        "lifetime_order_value",
        round_to_cents(F.col("running_sum")).alias("cumulative_value"),
        safe_divide(F.col("running_sum"), F.col("grand_total")).alias(
            "cumulative_share"
        ),
    )


def compute_cohort_value(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute monthly and cumulative revenue for customer cohorts defined by first order month."""
    active_months = (
        orders_with_totals(orders.filter(F.col("order_date").isNotNull()), lines)
        .groupBy("customer_id", to_month_start("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(customers.select("customer_id"), "customer_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    month_index = F.months_between("month", "cohort_month").cast("int")
    cohort_months = active_months.groupBy(
        "cohort_month", month_index.alias("month_index")
    ).agg(F.count("*").alias("n_active"), F.sum("revenue").alias("revenue"))
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_index")
    return cohort_months.select(
        "cohort_month",
        "month_index",
        F.first("n_active").over(cumulative_window).alias("cohort_size"),
        "n_active",
        round_to_cents(F.col("revenue")).alias("revenue"),
        round_to_cents(F.sum("revenue").over(cumulative_window)).alias(
            "cumulative_revenue"
        ),
    )


def lapsed_customers(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: date,
    inactive_days: int = 90,
) -> DataFrame:
    """Return customers with no orders in the ``inactive_days`` before ``as_of``, with lifetime values."""
    prior_orders = orders.filter(is_before_day("order_date", as_of))
    totals = aggregate_customer_totals(orders_with_totals(prior_orders, lines, "left"))
    days_since = F.datediff(F.lit(as_of), "most_recent_order_date")
    return (
        customers.join(totals, "customer_id", "left")
        .filter(days_since.isNull() | (days_since > inactive_days))
        .select(
            "customer_id",
            "company_name",
            F.when(days_since.isNull(), "never_ordered")
            .otherwise("lapsed")
            .alias("status"),
            "most_recent_order_date",
            days_since.alias("days_since"),
            round_to_cents(F.col("revenue")).alias("lifetime_order_value"),
        )
    )
