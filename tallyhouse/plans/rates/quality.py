"""Data quality checks for rate feeds: outliers, corrections and coverage gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import (
    SIGNIFICANT_MOVE_PCT,
    DEFAULT_REPORT_CONFIG,
    RateReportConfig,
)
from tallyhouse.functions.change import is_significant, pct_change, significance_flag
from tallyhouse.plans.rates.archive import (
    RATE_KEY,
    SERIES_KEY,
    get_current_rates,
    filter_finite_quotes,
    series_window,
    filter_positive_quotes,
)
from tallyhouse.plans.rates.market import with_market_rate


def find_feed_outliers(
    history: DataFrame, threshold_pct: float = SIGNIFICANT_MOVE_PCT
) -> DataFrame:
    """Return rates that deviate from the daily median across feeds by more than the threshold."""
    quotes = filter_positive_quotes(history)
    deviation = pct_change(F.col("rate"), F.col("median_rate"))
    return (
        with_market_rate(get_current_rates(quotes), quotes)
        .select(
            *RATE_KEY,
            "rate",
            "median_rate",
            "n_feeds",
            deviation.alias("deviation_pct"),
        )
        .filter(is_significant(F.col("deviation_pct"), threshold_pct))
    )


def compute_correction_impact(
    history: DataFrame, threshold_pct: float = SIGNIFICANT_MOVE_PCT
) -> DataFrame:
    """Return corrected rates with their significance flag before and after the correction."""
    daily_rates = (
        filter_finite_quotes(history)
        .select(*RATE_KEY, "quote_id", "rate")
        .distinct()
        .groupBy(*RATE_KEY)
        .agg(
            F.count("*").alias("n_versions"),
            F.min_by("rate", "quote_id").alias("first_rate"),
            F.max_by("rate", "quote_id").alias("final_rate"),
        )
    )

    def build_significance_flag(version: str) -> Column:
        change = pct_change(F.col(f"{version}_rate"), F.col("previous_rate"))
        return significance_flag(change, threshold_pct).alias(f"{version}_significant")

    return (
        daily_rates.withColumn(
            "previous_rate", F.lag("final_rate").over(series_window())
        )
        .filter(F.col("first_rate") != F.col("final_rate"))
        .select("*", build_significance_flag("first"), build_significance_flag("final"))
    )


def find_coverage_gaps(
    history: DataFrame, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Find consecutive market days on which a feed missed a tracked currency it published earlier.

    A market day is any day with a quote from any feed. Market days are numbered sequentially and
    gaps are detected as jumps in that number within a series, which avoids generating a row per
    missing day.
    """
    quotes = filter_finite_quotes(history)
    # At most one row per calendar day, so an unpartitioned window and a broadcast are both safe.
    date_window = Window.orderBy("rate_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = (
        quotes.select("rate_date")
        .distinct()
        .select(
            "rate_date",
            F.row_number().over(date_window).alias("day_no"),
            F.lag("rate_date").over(date_window).alias("day_before"),
            F.lead("rate_date").over(date_window).alias("day_after"),
            F.count("*").over(unbounded_window).alias("n_days"),
            F.max("rate_date").over(unbounded_window).alias("last_day"),
        )
    )
    published = (
        quotes.filter(F.col("currency").isin(config.floating))
        .select(*RATE_KEY)
        .distinct()
    )
    next_published_day_no = F.lead("day_no").over(series_window())
    return (
        published.join(F.broadcast(calendar), "rate_date")
        .select(
            *SERIES_KEY,
            F.col("day_after").alias("gap_start"),
            F.coalesce(F.lead("day_before").over(series_window()), "last_day").alias(
                "gap_end"
            ),
            (F.coalesce(next_published_day_no - 1, "n_days") - F.col("day_no")).alias(
                "n_missed"
            ),
            F.col("rate_date").alias("last_rate_date"),
            next_published_day_no.isNull().alias("ongoing"),
        )
        .filter(F.col("n_missed") > 0)
    )
