"""Customer segmentation and revenue forecasting."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_day, is_before_day
from tallyhouse.functions.money import round_to_cents
from tallyhouse.plans.sales.customers import compute_lifetime_values
from tallyhouse.plans.sales.lines import orders_with_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sources.workspace import eager_checkpoint

# Clustering features are quantised to a grid with this many steps per standard deviation.
_GRID_STEPS = 10
_CLUSTERING_SEEDS = (1, 2, 3)

# Smoothing priors that stabilise estimates for customers with a short history.
_PRIOR_DAYS = 60
_PRIOR_ORDERS = 10


def segment_customers(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: date,
    n_segments: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM) before ``as_of``.

    The features are log-transformed and standardised. K-means is fitted with several seeds on grid
    cells weighted by customer count, and the lowest-cost model assigns each customer a segment.
    """
    lifetime_values = compute_lifetime_values(
        customers, orders.filter(is_before_day("order_date", as_of)), lines
    )
    rfm = eager_checkpoint(
        lifetime_values.select(
            "customer_id",
            F.datediff(F.lit(as_of), "most_recent_order_date").alias("recency_days"),
            "n_orders",
            round_to_cents(F.zeroifnull("lifetime_order_value")).alias("value"),
        )
    )
    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "n_orders", "value")
    ]
    means, stddevs = rfm.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return rfm.withColumn("segment", F.lit(0))

    scaled_features = [
        (x - mean) / (std or 1.0) for x, mean, std in zip(log_features, means, stddevs)
    ]
    cell = F.array(*[F.rint(x * _GRID_STEPS) / _GRID_STEPS for x in scaled_features])
    # Sort the cells so the seeded initialisation, and therefore the segments, are reproducible.
    cells = rfm.groupBy(cell.alias("cell")).count().sortWithinPartitions("cell")
    cells = eager_checkpoint(
        cells.select(array_to_vector("cell").alias("point"), "count")
    )
    kmeans = KMeans(
        k=n_segments,
        featuresCol="point",
        weightCol="count",
        predictionCol="segment",
        tol=0.02,
    )
    param_maps = [{kmeans.seed: seed} for seed in _CLUSTERING_SEEDS]
    models = run_concurrently(
        cells.sparkSession, lambda params: kmeans.fit(cells, params), param_maps
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    customer_features = rfm.withColumn(
        "point", array_to_vector(F.array(*scaled_features))
    )
    return best_model.transform(customer_features).drop("point")


def forecast_customer_revenue(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, start: date, n_days: int
) -> DataFrame:
    """Return predicted and actual revenue per existing customer for ``n_days`` from ``start``.

    The prediction is the expected order count at the customer's historical order rate, times their
    smoothed average order value, times a calibration factor for their activity state. The factor is
    the smoothed ratio of actual to expected orders in a backtest over the previous period.
    """
    horizon = timedelta(days=n_days)
    order_totals = orders_with_totals(
        orders.filter(is_before_day("order_date", start + horizon)), lines
    )
    is_history = is_before_day("order_date", start)
    customer_stats = eager_checkpoint(
        order_totals.groupBy("customer_id")
        .agg(
            _build_forecast_features(start, n_days).alias("now"),
            _build_forecast_features(start - horizon, n_days).alias("then"),
            _revenue_where(is_history).alias("past_revenue"),
            round_to_cents(_revenue_where(~is_history)).alias("actual_revenue"),
        )
        .filter(F.col("now.n_orders") > 0)
        .join(customers.select("customer_id"), "customer_id")
    )

    n_actual = F.sum(F.col("now.n_orders") - F.col("then.n_orders"))
    n_expected = F.sum("then.due")
    calibration = (
        customer_stats.filter(F.col("then.n_orders") > 0)
        .groupBy("then.state")
        .agg(
            ((n_actual + _PRIOR_ORDERS) / (n_expected + _PRIOR_ORDERS))
            .cast("double")
            .alias("kept_up")
        )
    )
    global_avg_value = customer_stats.agg(
        F.sum("past_revenue") / F.sum("now.n_orders")
    ).first()[0]
    avg_order_value = (
        F.col("past_revenue") + _PRIOR_ORDERS * float(global_avg_value or 0)
    ) / (F.col("now.n_orders") + _PRIOR_ORDERS)
    predicted = F.col("now.due") * F.coalesce("kept_up", F.lit(1.0)) * avg_order_value
    # There are at most 15 states, so the calibration table is safe to broadcast.
    scored = customer_stats.join(
        F.broadcast(calibration), F.col("now.state") == F.col("state"), "left"
    )
    return scored.select(
        "customer_id",
        F.greatest(predicted, F.lit(0.0)).alias("predicted_revenue"),
        "actual_revenue",
    )


def _revenue_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("revenue"))))


def _build_forecast_features(cutoff: date, n_days: int) -> Column:
    """Aggregate a customer's orders before ``cutoff`` into ``n_orders``, ``due`` and ``state``.

    ``due`` is the expected order count over the next ``n_days``. ``state`` buckets customers by
    order count and by inactivity, measured in expected orders missed since the last order.
    """
    order_day = F.when(is_before_day("order_date", cutoff), to_day("order_date"))
    n_orders = F.count(order_day)
    order_rate = n_orders / (
        F.datediff(F.max(order_day), F.min(order_day)) + _PRIOR_DAYS
    )
    n_missed = order_rate * F.datediff(F.lit(cutoff), F.max(order_day))
    state = F.struct(
        F.width_bucket(F.log2(n_orders), F.lit(2), F.lit(4), 1).alias("history"),
        F.width_bucket(F.log2(n_missed), F.lit(0), F.lit(3), 3).alias("silence"),
    )
    # Cast to decimal so sums do not depend on row order.
    n_expected = (order_rate * n_days).cast("decimal(20,6)")
    return F.struct(
        n_orders.alias("n_orders"), n_expected.alias("due"), state.alias("state")
    )
