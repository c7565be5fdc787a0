"""Entry points for running the rate archive reports against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import defaults
from tallyhouse.config import (
    SIGNIFICANT_MOVE_PCT,
    DEFAULT_REPORT_CONFIG,
    RateReportConfig,
)
from tallyhouse.plans.daily.validation import get_latest_fetched_rates
from tallyhouse.plans.rates import archive, as_of, moves, quality
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import new_scratch_path


def rate_report_as_of(
    spark: SparkSession,
    data_dir: str,
    report_date: date = defaults.ARCHIVE_REPORT_DATE,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Rebuild every feed's report for a past date from the archive.

    The result reflects all corrections and identifies the source publications.
    """
    return as_of.build_report_as_of(
        _read_rate_history(spark, data_dir), report_date, config
    )


def cross_rates(
    spark: SparkSession,
    data_dir: str,
    report_date: date = defaults.RATE_REPORT_DATE,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Compute cross rates for every pair of tracked currencies.

    Shows the moves that affect offices whose accounting currency is not the dollar.
    """
    return as_of.cross_rates(_read_rate_history(spark, data_dir), report_date, config)


def watchlist_rate_report(
    spark: SparkSession, data_dir: str, report_date: date = defaults.RATE_REPORT_DATE
) -> DataFrame:
    """Build a rate report for each team from its watchlist.

    A single job handles every team's currencies, pegs and thresholds.
    """
    watchlists = read_table(spark, data_dir, "rate_watchlists")
    return as_of.build_watchlist_report(
        watchlists, _read_rate_history(spark, data_dir), report_date
    )


def rate_change_history(
    spark: SparkSession,
    data_dir: str,
    first: date = defaults.YEAR_START,
    last: date = defaults.YEAR_END,
) -> DataFrame:
    """Compute day-over-day rate changes for every calendar day in a date range.

    Days without a publication are filled, so the result can be joined to any daily table.
    """
    return as_of.build_change_history(_read_rate_history(spark, data_dir), first, last)


def event_value_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in each user's closing event value.

    The comparison works for any keyed time series, not only rates.
    """
    events = read_table(spark, data_dir, "events")
    return as_of.compute_closing_value_changes(
        events, ["user_id"], "ts", "event_id", "value"
    )


def rate_snapshots_pegged(
    spark: SparkSession, data_dir: str, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Filter every publication to the tracked currencies and apply the pegs.

    This is the rate sheet used by the business. Quotes overridden by a peg are shown alongside.
    """
    return archive.build_pegged_snapshots(_read_rate_history(spark, data_dir), config)


def rate_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each rate.

    Gives downstream systems a compact table for point-in-time lookups.
    """
    return archive.build_validity_intervals(_read_rate_history(spark, data_dir))


def rate_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched rates into the current rate table and return the merge outcome for each.

    Extends the archive with the rates from the daily runs, including revisions.
    """
    table = archive.current_rate_table(
        spark, output_dir or new_scratch_path(spark, "current-rates")
    )
    if not table.exists():
        archive.initialize_rate_table(table, _read_rate_history(spark, data_dir))
    return archive.merge_rates(
        table, get_latest_fetched_rates(read_table(spark, data_dir, "rate_responses"))
    )


def rate_monthly_summary(
    spark: SparkSession, data_dir: str, threshold_pct: float = SIGNIFICANT_MOVE_PCT
) -> DataFrame:
    """Summarise each rate series by month.

    Provides the closing and mean rates needed for month-end accounting.
    """
    return moves.build_monthly_summary(
        _read_rate_history(spark, data_dir), threshold_pct
    )


def rate_rolling_volatility(
    spark: SparkSession, data_dir: str, n_moves: int = 20, sigmas: float = 3.0
) -> DataFrame:
    """Compare each rate move with the rolling volatility of its series.

    A move that is normal for one currency can be an outlier for another.
    """
    return moves.compute_rolling_volatility(
        _read_rate_history(spark, data_dir), n_moves, sigmas
    )


def significant_move_streaks(
    spark: SparkSession, data_dir: str, threshold_pct: float = SIGNIFICANT_MOVE_PCT
) -> DataFrame:
    """Find streaks of consecutive significant moves in the same direction.

    A sustained trend needs a different response from a one-off jump.
    """
    return moves.find_significant_streaks(
        _read_rate_history(spark, data_dir), threshold_pct
    )


def rate_drift_alerts(
    spark: SparkSession, data_dir: str, threshold_pct: float = SIGNIFICANT_MOVE_PCT
) -> DataFrame:
    """Generate alerts for cumulative rate drift over several days.

    A rate can drift significantly even when no single move exceeds the threshold.
    """
    return moves.generate_drift_alerts(
        _read_rate_history(spark, data_dir), threshold_pct
    )


def approx_rate_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of move size for each currency.

    Shows whether the significance threshold flags too many or too few moves.
    """
    return moves.estimate_move_percentiles(_read_rate_history(spark, data_dir))


def rate_feed_outliers(
    spark: SparkSession, data_dir: str, threshold_pct: float = SIGNIFICANT_MOVE_PCT
) -> DataFrame:
    """List rates that deviate significantly from the median across feeds.

    Customers billed at these rates pay more or less than they would at the market rate.
    """
    return quality.find_feed_outliers(
        _read_rate_history(spark, data_dir), threshold_pct
    )


def rate_correction_impact(
    spark: SparkSession, data_dir: str, threshold_pct: float = SIGNIFICANT_MOVE_PCT
) -> DataFrame:
    """List corrected rates and show whether the correction changed the significance flag.

    A changed flag indicates a false or missed alert.
    """
    return quality.compute_correction_impact(
        _read_rate_history(spark, data_dir), threshold_pct
    )


def rate_coverage_gaps(
    spark: SparkSession, data_dir: str, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """List the date ranges in which a feed did not publish a tracked currency.

    During a gap, reports and invoices fall back to a stale rate.
    """
    return quality.find_coverage_gaps(_read_rate_history(spark, data_dir), config)


def _read_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_history")
