"""Delayed and overdue order reports. Delays are in calendar days, strictly above the threshold."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import DELAY_THRESHOLD_DAYS, TOP_CUSTOMERS
from tallyhouse.functions.dates import (
    to_day,
    days_to_ship,
    explode_date_range,
    is_open_on,
    to_month_start,
)
from tallyhouse.functions.money import safe_divide, sum_to_cents, round_to_cents
from tallyhouse.operators.lookup import join_lookup, join_aggregate
from tallyhouse.operators.quantiles import histogram_percentiles
from tallyhouse.plans.sales.customers import top_customers
from tallyhouse.plans.sales.lines import (
    aggregate_order_category_totals,
    orders_with_totals,
    selected_orders_with_totals,
)
from tallyhouse.sources.workspace import working_table


def get_shipments(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the shipped orders of known customers, with their ``days_to_ship``."""
    shipped = orders.filter(
        F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull()
    )
    return _with_company_name(shipped, customers).select(
        "order_id",
        "customer_id",
        "company_name",
        to_day("order_date").alias("order_date"),
        to_day("shipped_date").alias("shipped_date"),
        days_to_ship().alias("days_to_ship"),
    )


def delayed_orders(
    orders: DataFrame,
    customers: DataFrame,
    threshold_days: int | None = DELAY_THRESHOLD_DAYS,
) -> DataFrame:
    """Return shipments that took more than ``threshold_days``, unsorted. ``None`` yields no rows."""
    return (
        get_shipments(orders, customers)
        .filter(F.col("days_to_ship") > threshold_days)
        .withColumn("shipment_status", F.lit("DELAYED"))
    )


def delay_sort_order() -> list[Column]:
    """Return the delay report's sort keys. The order id also prevents skew on common delays."""
    return [F.desc("days_to_ship"), F.asc("order_id")]


def top_customer_delays(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    n: int = TOP_CUSTOMERS,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
) -> DataFrame:
    """Return delayed orders and their values for the top ``n`` customers by lifetime value."""
    top_n = top_customers(customers, orders, lines, n)
    delayed = orders.filter(days_to_ship() > threshold_days)
    top_customer_delays = join_aggregate(delayed, top_n, ["customer_id"], n_keys=n)
    # The ranking uses the same per-order totals, so Spark reuses their shuffle.
    return orders_with_totals(top_customer_delays, lines, "left").select(
        F.col("rank").alias("customer_rank"),
        "customer_id",
        "lifetime_order_value",
        "order_id",
        days_to_ship().alias("days_to_ship"),
        round_to_cents(F.col("revenue")).alias("order_value"),
    )


def overdue_open_orders(
    orders: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    as_of: date,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
) -> DataFrame:
    """Return orders that were past the threshold and still unshipped at the end of ``as_of``."""
    days_open = F.datediff(F.lit(as_of), to_day("order_date"))
    overdue = orders.filter(is_open_on(as_of) & (days_open > threshold_days))
    overdue = working_table(
        overdue.select("order_id", "customer_id", "order_date"), "overdue"
    )
    overdue_with_totals = selected_orders_with_totals(overdue, lines, "left")
    return _with_company_name(overdue_with_totals, customers, origin=overdue).select(
        "order_id",
        "customer_id",
        "company_name",
        to_day("order_date").alias("order_date"),
        days_open.alias("days_open"),
        round_to_cents(F.col("revenue")).alias("order_value"),
    )


def delayed_revenue_by_category(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
) -> DataFrame:
    """Aggregate order counts and revenue per category, for all shipped and for delayed orders."""
    shipped = orders.select(
        "order_id", (days_to_ship() > threshold_days).alias("late")
    ).dropna()
    return (
        aggregate_order_category_totals(lines, shipped, products, categories)
        .groupBy("category_name")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if("late").alias("n_delayed_orders"),
            sum_to_cents("revenue").alias("shipped_revenue"),
            sum_to_cents(F.when(F.col("late"), F.col("revenue"))).alias(
                "delayed_revenue"
            ),
        )
    )


def build_carrier_scorecard(
    orders: DataFrame, threshold_days: int = DELAY_THRESHOLD_DAYS
) -> DataFrame:
    """Compute the delay rate and shipping time statistics per carrier and order month.

    All metrics come from a histogram of shipping times, so the exact median buffers at most one
    entry per distinct number of days.
    """
    histogram = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(
            "carrier",
            to_month_start("order_date").alias("month"),
            days_to_ship().alias("days"),
        )
        .count()
    )
    days, count = F.col("days"), F.col("count")
    n_shipped = F.sum(F.when(days.isNotNull(), count).otherwise(0))
    n_delayed = F.sum(F.when(days > threshold_days, count).otherwise(0))
    return histogram.groupBy("carrier", "month").agg(
        F.sum(count).alias("n_orders"),
        n_shipped.alias("n_shipped"),
        n_delayed.alias("n_delayed"),
        safe_divide(n_delayed, n_shipped).alias("delayed_share"),
        safe_divide(F.sum(days * count), n_shipped).alias("mean_days"),
        F.percentile(days, 0.5, count).alias("median_days"),
        F.max(days).alias("max_days"),
    )


def compute_days_to_ship_percentiles(
    orders: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute shipping time percentiles per carrier and destination country."""
    shipped = orders.withColumn("days", days_to_ship()).filter(
        F.col("days").isNotNull()
    )
    route_percentiles = histogram_percentiles(
        shipped, ["carrier", "ship_country"], "days", percentiles
    )
    return route_percentiles.withColumnRenamed("n", "n_orders")


def sweep_delay_thresholds(
    orders: DataFrame, customers: DataFrame, max_threshold: int = 30
) -> DataFrame:
    """Count the orders and customers flagged as delayed at each threshold, 0 to ``max_threshold``.

    Each order is counted once at the highest threshold that flags it, and each customer at that of
    their slowest order. A descending cumulative sum then covers all thresholds in one pass.
    """
    never_flagged = -1
    order_threshold = F.greatest(
        F.least(days_to_ship() - 1, F.lit(max_threshold)), F.lit(never_flagged)
    )
    customer_max = F.max("threshold").over(Window.partitionBy("customer_id"))
    customer_counts = (
        orders.filter(days_to_ship().isNotNull())
        .groupBy("customer_id", order_threshold.alias("threshold"))
        .agg(F.count("*").alias("orders"))
        .join(customers.select("customer_id"), "customer_id")
        .select(
            "threshold",
            "orders",
            (F.col("threshold") == customer_max).cast("int").alias("customers"),
        )
    )
    all_thresholds = orders.sparkSession.range(
        0, max_threshold + 1, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("threshold"),
        F.lit(0).alias("orders"),
        F.lit(0).alias("customers"),
    )
    counts = (
        customer_counts.unionByName(all_thresholds)
        .groupBy("threshold")
        .agg(F.sum("orders").alias("orders"), F.sum("customers").alias("customers"))
    )
    # Unpartitioned windows are safe here: there is only one row per threshold.
    descending_window = Window.orderBy(F.desc("threshold"))
    total_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_orders = F.sum("orders").over(descending_window)
    return counts.select(
        "threshold",
        n_orders.alias("n_orders"),
        F.sum("customers").over(descending_window).alias("n_customers"),
        safe_divide(n_orders, F.sum("orders").over(total_window)).alias("share"),
    ).filter(F.col("threshold") > never_flagged)


def compute_daily_backlog(
    orders: DataFrame,
    start_date: date,
    end_date: date,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
) -> DataFrame:
    """Count end-of-day open and overdue orders per carrier from ``start_date`` to ``end_date``.

    An order increments a count on the day it opens or becomes overdue, and decrements it on the day
    it ships. Running sums of these deltas give the backlog, however long orders stay open.
    """
    intervals = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(
            "carrier",
            to_day("order_date").alias("opened"),
            to_day("shipped_date").alias("shipped"),
        )
        .count()
    )

    def build_deltas(state: str, start: Column) -> list[Column]:
        enters_state = F.col("shipped").isNull() | (F.col("shipped") > start)
        count = F.when(enters_state, F.col("count")).otherwise(0)
        return [
            F.struct(F.lit(state).alias("state"), day.alias("day"), delta.alias("step"))
            for day, delta in ((start, count), (F.col("shipped"), -count))
        ]

    def sum_deltas(state: str) -> Column:
        return F.sum(F.when(F.col("state") == state, F.col("step")).otherwise(0)).alias(
            state
        )

    delta_array = F.array(
        *build_deltas("open", F.col("opened")),
        *build_deltas("overdue", F.date_add("opened", threshold_days + 1)),
    )
    deltas = intervals.select("carrier", F.inline(delta_array)).filter(
        F.col("day") <= F.lit(end_date)
    )
    calendar = (
        intervals.select("carrier")
        .distinct()
        .withColumn("day", explode_date_range(start_date, end_date))
    )
    daily_deltas = (
        deltas.unionByName(calendar, allowMissingColumns=True)
        .groupBy("carrier", F.greatest("day", F.lit(start_date)).alias("day"))
        .agg(sum_deltas("open"), sum_deltas("overdue"))
    )
    running_window = Window.partitionBy("carrier").orderBy("day")
    return daily_deltas.select(
        "carrier",
        "day",
        F.sum("open").over(running_window).alias("n_open"),
        F.sum("overdue").over(running_window).alias("n_overdue"),
    )


def estimate_shipping_survival(orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier share of unshipped orders by carrier, destination and age in days.

    Orders still unshipped at the end of ``as_of`` are right-censored at their age on that date.
    The windows run over a histogram, with one row per distinct number of days.
    """
    is_shipped = (to_day("shipped_date") <= as_of).eqNullSafe(True)
    days = F.datediff(
        F.least(to_day("shipped_date"), F.lit(as_of)), to_day("order_date")
    )
    route_window = Window.partitionBy("carrier", "ship_country")
    n_at_risk = F.sum(F.col("n_shipped") + F.col("n_waiting")).over(
        route_window.orderBy(F.desc("days"))
    )
    survival_factor = (F.col("n_at_risk") - F.col("n_shipped")) / F.col("n_at_risk")
    return (
        orders.filter(days >= 0)
        .groupBy("carrier", "ship_country", days.alias("days"))
        .agg(
            F.count_if(is_shipped).alias("n_shipped"),
            F.count_if(~is_shipped).alias("n_waiting"),
        )
        .withColumn("n_at_risk", n_at_risk)
        .select(
            "carrier", "ship_country", "days", "n_at_risk", "n_shipped", "n_waiting"
        )
        .withColumn(
            "share_unshipped",
            F.product(survival_factor).over(route_window.orderBy("days")),
        )
    )


def _with_company_name(
    orders: DataFrame, customers: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    company_names = customers.select("customer_id", "company_name")
    return join_lookup(orders, company_names, ["customer_id"], origin=origin)
