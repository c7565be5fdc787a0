"""Indicative fallback rates, derived from other feeds, for currencies a run could not report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_REPORT_CONFIG, RateReportConfig
from tallyhouse.operators.comparison import (
    has_both_rates,
    with_change,
    with_tracked_rates,
)
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.quantiles import exact_median
from tallyhouse.plans.daily.runs import RUN_KEY, SIDES
from tallyhouse.sources.workspace import working_table

_MARKET_KEY = ("run_date", "currency")


def compute_fallback_rates(
    runs: DataFrame, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Return one row per floating currency missing from a run, with that day's market medians.

    ``reason`` is ``aborted`` or ``missing_rate``. ``today`` and ``yesterday`` are medians across
    the ``n_feeds`` feeds that reported finite, positive rates for both sides. Both medians use the
    same feeds, so feed composition does not distort the change. If no feed qualifies, the row is
    kept with null rates.
    """
    tracked_rates = with_tracked_rates(
        runs, F.col("today.rates"), F.col("yesterday.rates"), config
    )
    reason = F.when(~F.col("complete"), "aborted").when(
        ~has_both_rates(), "missing_rate"
    )
    rates = working_table(
        tracked_rates.filter(F.col("currency").isin(config.floating)).select(
            *RUN_KEY, "ord", "currency", reason.alias("reason"), *SIDES
        ),
        "run-rates",
    )
    market_rates = with_change(
        _compute_market_medians(rates.filter(F.col("reason").isNull())),
        config.threshold_pct,
    )
    missing_rates = rates.dropna(subset="reason").drop(*SIDES)
    return join_lookup(
        missing_rates, working_table(market_rates, "market"), _MARKET_KEY, "left"
    ).select(
        *missing_rates.columns,
        F.zeroifnull("n_feeds").alias("n_feeds"),
        *SIDES,
        "pct_change",
        "significant"
    )


def _compute_market_medians(reported_rates: DataFrame) -> DataFrame:
    has_valid_rates = (F.least(*SIDES) > 0) & (F.greatest(*SIDES) < float("inf"))
    quotes = reported_rates.filter(has_valid_rates).unpivot(
        _MARKET_KEY, SIDES, "side", "rate"
    )
    medians = [
        F.max(F.when(F.col("side") == side, F.col("median"))).alias(side)
        for side in SIDES
    ]
    return (
        exact_median(quotes, (*_MARKET_KEY, "side"), "rate")
        .groupBy(*_MARKET_KEY)
        .agg(F.max("n").alias("n_feeds"), *medians)
    )
