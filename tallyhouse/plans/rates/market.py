"""Consensus market rates across all feeds, per currency and day."""

from pyspark.sql import DataFrame

from tallyhouse.operators.lookup import join_aggregate
from tallyhouse.operators.quantiles import exact_median
from tallyhouse.plans.rates.archive import get_current_rates

MARKET_DAY_KEY = ("currency", "rate_date")


def count_market_days(quotes: DataFrame) -> int:
    """Count distinct (currency, date) pairs.

    This two-column scan determines whether a per-pair aggregate is small enough to broadcast,
    which avoids shuffling every quote for the join.
    """
    return quotes.select(*MARKET_DAY_KEY).distinct().count()


def compute_market_rates(quotes: DataFrame, n_market_days: int) -> DataFrame:
    """Compute ``n_feeds`` and the exact ``median_rate`` across feeds per currency and day."""
    medians = exact_median(
        get_current_rates(quotes), MARKET_DAY_KEY, "rate", n_market_days
    )
    return medians.withColumnsRenamed({"n": "n_feeds", "median": "median_rate"})


def with_market_rate(df: DataFrame, quotes: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``df`` on currency and date to the market rates computed from ``quotes``."""
    n_market_days = count_market_days(quotes)
    return join_aggregate(
        df,
        compute_market_rates(quotes, n_market_days),
        MARKET_DAY_KEY,
        how,
        n_market_days,
    )
