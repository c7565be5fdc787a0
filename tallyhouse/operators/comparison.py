"""Day-over-day comparison logic shared by all rate reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import RateReportConfig
from tallyhouse.functions.change import pct_change, significance_flag
from tallyhouse.functions.currencies import explode_tracked_currencies
from tallyhouse.functions.numbers import round_half_even

# Decimal places shown in published reports.
RATE_PLACES = 6
CHANGE_PLACES = 4


def with_tracked_rates(
    df: DataFrame,
    today_rates: Column,
    yesterday_rates: Column,
    config: RateReportConfig,
) -> DataFrame:
    """Explode each row by tracked currency, adding its ``ord`` and its rate on both days.

    ``today_rates`` and ``yesterday_rates`` map currency codes to rates. Pegged rates take
    precedence, untracked codes are ignored, and missing rates are null.
    """
    return (
        df.select("*", explode_tracked_currencies(config))
        .withColumns(
            {
                "today": F.coalesce("peg", today_rates[F.col("currency")]),
                "yesterday": F.coalesce("peg", yesterday_rates[F.col("currency")]),
            }
        )
        .drop("peg")
    )


def has_both_rates() -> Column:
    """Return a predicate for rows where both ``today`` and ``yesterday`` are non-null."""
    return F.col("today").isNotNull() & F.col("yesterday").isNotNull()


def with_change(
    df: DataFrame,
    threshold_pct: float | Column,
    current: str = "today",
    previous: str = "yesterday",
) -> DataFrame:
    """Add the unrounded ``pct_change`` between two columns and its ``significant`` flag."""
    change_df = df.withColumn("pct_change", pct_change(F.col(current), F.col(previous)))
    return change_df.withColumn(
        "significant", significance_flag(F.col("pct_change"), threshold_pct)
    )


def round_for_report(comparison_df: DataFrame) -> DataFrame:
    """Round the rates and percent change, and rename the rate columns for publication.

    The significance flag is not recomputed, so 0.50004 is reported as a significant 0.5.
    """
    return comparison_df.withColumns(
        {
            "today": round_half_even(F.col("today"), RATE_PLACES),
            "yesterday": round_half_even(F.col("yesterday"), RATE_PLACES),
            "pct_change": round_half_even(F.col("pct_change"), CHANGE_PLACES),
        }
    ).withColumnsRenamed({"today": "today_rate_usd", "yesterday": "yesterday_rate_usd"})
