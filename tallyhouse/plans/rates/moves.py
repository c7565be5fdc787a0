"""Analysis of rate changes between consecutive publications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import SIGNIFICANT_MOVE_PCT
from tallyhouse.functions.change import is_significant, pct_change
from tallyhouse.functions.dates import to_month_start
from tallyhouse.plans.rates.archive import (
    RATE_KEY,
    SERIES_KEY,
    get_current_rates,
    series_window,
    filter_positive_quotes,
    with_rate_changes,
)


def compute_rate_moves(history: DataFrame) -> DataFrame:
    """Return the current positive rates with their change from the previous publication."""
    return with_rate_changes(get_current_rates(filter_positive_quotes(history)))


def build_monthly_summary(
    history: DataFrame, threshold_pct: float = SIGNIFICANT_MOVE_PCT
) -> DataFrame:
    """Compute monthly open, high, low, close, mean and significant move count per series."""
    return (
        compute_rate_moves(history)
        .groupBy(*SERIES_KEY, to_month_start("rate_date").alias("month"))
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("rate", "rate_date").alias("open_rate"),
            F.max_by("rate", "rate_date").alias("close_rate"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
            F.avg("rate").alias("mean_rate"),
            F.count_if(is_significant(F.col("pct_change"), threshold_pct)).alias(
                "n_significant"
            ),
        )
    )


def compute_rolling_volatility(
    history: DataFrame, n_moves: int = 20, sigmas: float = 3.0
) -> DataFrame:
    """Return each move with the standard deviation of the previous ``n_moves``, flagging outliers."""
    trailing_window = series_window().rowsBetween(-n_moves, -1)
    return (
        compute_rate_moves(history)
        .filter(F.col("pct_change").isNotNull())
        .select(
            *RATE_KEY,
            "pct_change",
            F.stddev_samp("pct_change").over(trailing_window).alias("volatility"),
            F.row_number().over(series_window()).alias("move_no"),
        )
        .filter(F.col("move_no") > n_moves)
        .drop("move_no")
        .withColumn("unusual", F.abs("pct_change") > sigmas * F.col("volatility"))
    )


def find_significant_streaks(
    history: DataFrame, threshold_pct: float = SIGNIFICANT_MOVE_PCT, min_moves: int = 2
) -> DataFrame:
    """Find runs of at least ``min_moves`` consecutive significant moves in the same direction."""
    change = F.col("pct_change")
    direction = F.when(change > threshold_pct, "up").when(
        change < -threshold_pct, "down"
    )
    direction_changed = ~F.col("direction").eqNullSafe(
        F.lag("direction").over(series_window())
    )
    cumulative_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    total_change = pct_change(
        F.max_by("rate", "rate_date"), F.min_by("previous_rate", "rate_date")
    )
    return (
        compute_rate_moves(history)
        .withColumn("direction", direction)
        .withColumn("streak", F.count_if(direction_changed).over(cumulative_window))
        .filter(F.col("direction").isNotNull())
        .groupBy(*SERIES_KEY, "streak", "direction")
        .agg(
            F.min("rate_date").alias("start_date"),
            F.max("rate_date").alias("end_date"),
            F.count("*").alias("n_moves"),
            total_change.alias("total_pct_change"),
        )
        .filter(F.col("n_moves") >= min_moves)
        .select(
            *SERIES_KEY,
            "start_date",
            "end_date",
            "direction",
            "n_moves",
            "total_pct_change",
        )
    )


def generate_drift_alerts(
    history: DataFrame, threshold_pct: float = SIGNIFICANT_MOVE_PCT
) -> DataFrame:
    """Emit an alert whenever a rate drifts more than ``threshold_pct`` from its anchor rate.

    The anchor is the series' first rate and resets at each alert. Window functions cannot express
    this dependency, so each series is collected into an array (at most one point per calendar day)
    and folded sequentially. Separate series are processed in parallel.
    """

    def append_if_drifted(anchors: Column, point: Column) -> Column:
        drift = pct_change(point["rate"], F.element_at(anchors, -1)["rate"])
        extended = F.concat(anchors, F.array(point))
        return F.when(is_significant(drift, threshold_pct), extended).otherwise(anchors)

    def pair_consecutive(anchors: Column) -> Column:
        n_alerts = F.size(anchors) - 1
        return F.zip_with(
            F.slice(anchors, 1, n_alerts),
            F.slice(anchors, 2, n_alerts),
            lambda anchor, alert: F.struct(
                anchor.alias("anchor"), alert.alias("alert")
            ),
        )

    alerts = F.aggregate(
        "points", F.slice("points", 1, 1), append_if_drifted, pair_consecutive
    )
    anchor = F.col("step.anchor")
    alert = F.col("step.alert")
    return (
        get_current_rates(filter_positive_quotes(history))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("rate_date", "rate"))).alias("points")
        )
        .select(*SERIES_KEY, F.posexplode(alerts).alias("index", "step"))
        .select(
            *SERIES_KEY,
            alert["rate_date"].alias("rate_date"),
            (F.col("index") + 1).cast("bigint").alias("alert_no"),
            alert["rate"].alias("rate"),
            anchor["rate_date"].alias("anchor_date"),
            anchor["rate"].alias("anchor_rate"),
            pct_change(alert["rate"], anchor["rate"]).alias("pct_change"),
        )
    )


def estimate_move_percentiles(
    history: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 95, 99),
    threshold_pct: float = SIGNIFICANT_MOVE_PCT,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate absolute move percentiles per currency, with rank error at most ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        compute_rate_moves(history)
        .filter(F.col("pct_change").isNotNull())
        .groupBy("currency")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_if(is_significant(F.col("pct_change"), threshold_pct)).alias(
                "n_significant"
            ),
            F.percentile_approx(F.abs("pct_change"), quantiles, accuracy).alias(
                "sizes"
            ),
        )
        .select("*", F.posexplode("sizes").alias("index", "abs_move"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "index"))
        .select("currency", "percentile", "n_moves", "n_significant", "abs_move")
    )
