"""Anomaly detection that distinguishes faulty quotes from real market moves.

A real move appears in all feeds, whereas a fault affects only one. The median log return across
feeds is accumulated into a market index, and each series is modelled by its local offset from that
index and the variability of that offset. Unlike a median rate, a return-based index does not jump
when a feed drops out. All estimates are medians, so they are robust to the faults being detected.
When too few feeds quote a currency, the index stays flat and each quote is effectively compared
with its neighbours in the same series.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.change import is_significant, pct_change
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.lookup import join_lookup, join_aggregate
from tallyhouse.plans.rates.archive import (
    RATE_KEY,
    SERIES_KEY,
    get_current_rates,
    series_window,
    filter_positive_quotes,
    with_rate_changes,
)
from tallyhouse.plans.rates.market import MARKET_DAY_KEY
from tallyhouse.sources.workspace import working_table

VALID_VERDICTS = ("normal", "market_move")

_MIN_MARKET_FEEDS = 3
# Each quote is compared with this many publications before and after it.
_N_NEIGHBOURS = 3
_LN_10 = math.log(10)
# Scale factor for estimating a standard deviation from a median absolute deviation (MAD).
_MAD_TO_SIGMA = 1.4826
# Relative differences this small can be caused by rounding alone.
_MIN_SPREAD = 2e-4
# Bin width for log returns, so each daily median is computed from a small histogram.
_STEP_GRID = 5e-5
# Maximum distance from a power of ten, in log10 units, for an error to count as a decimal shift.
_DECIMAL_SHIFT_TOLERANCE = 0.05


def score_quotes(history: DataFrame, max_score: float = 8.0) -> DataFrame:
    """Return distinct quotes with ``expected_rate``, ``score``, ``verdict`` and ``is_fault``.

    The score is the absolute log deviation from the expected rate, divided by the series' robust
    standard deviation. The verdict is the first match among:

    * ``unusable``: not a finite, positive number. The score is null.
    * ``slipped_decimal``: off by a power of ten.
    * ``stuck``: a repeat in a run of three or more equal rates, in a series that normally moves.
    * ``off_market``: a score above ``max_score``.
    * ``market_move``: a significant move consistent with the expected rate.
    * ``normal``.
    """
    quotes = working_table(
        history.select("quote_id", *RATE_KEY, "rate").distinct(), "quotes"
    )
    rate = F.when(is_finite(F.col("rate")) & (F.col("rate") > 0), F.col("rate"))
    log_error = F.log(rate) - F.col("expected")
    log10_error = log_error / _LN_10
    is_decimal_shift = (F.abs(log10_error) > 0.5) & (
        F.abs(log10_error - F.rint(log10_error)) < _DECIMAL_SHIFT_TOLERANCE
    )
    score = F.abs(log_error) / F.col("spread")
    verdict = (
        F.when(rate.isNull(), "unusable")
        .when(is_decimal_shift, "slipped_decimal")
        .when(rate == F.col("stuck_at"), "stuck")
        .when(score > max_score, "off_market")
        .when(is_significant(pct_change(rate, F.exp("expected_before"))), "market_move")
        .otherwise("normal")
    )
    return (
        join_lookup(
            quotes,
            _estimate_expected_rates(filter_positive_quotes(quotes)),
            RATE_KEY,
            "left",
        )
        .select(
            *quotes.columns,
            F.exp("expected").alias("expected_rate"),
            score.alias("score"),
            verdict.alias("verdict"),
        )
        .withColumn("is_fault", ~F.col("verdict").isin(*VALID_VERDICTS))
    )


def _estimate_expected_rates(quotes: DataFrame) -> DataFrame:
    """Return the ``expected`` log rate, ``spread`` and any ``stuck_at`` rate per series and day."""
    log_rate = F.col("level")
    index_offset = F.col("distance")
    log_cols = [
        F.log("rate").alias("level"),
        (F.log("rate") - F.log("previous_rate")).alias("step"),
    ]
    moves = with_rate_changes(get_current_rates(quotes))
    log_returns = working_table(
        moves.select(*RATE_KEY, "rate", *log_cols), "rate-steps"
    )
    market_index = working_table(_compute_market_index(log_returns), "market-index")
    neighbour_offsets = [
        _value_at_offset("distance", i)
        for i in range(-_N_NEIGHBOURS, _N_NEIGHBOURS + 1)
    ]
    features = (
        join_aggregate(
            log_returns, market_index, MARKET_DAY_KEY, n_keys=market_index.count()
        )
        .withColumn("distance", log_rate - F.col("index"))
        .withColumns(
            {
                "around": F.sort_array(F.array_compact(F.array(*neighbour_offsets))),
                "own_step": index_offset - _value_at_offset("distance", -1),
                "third_alike": log_rate.isin(
                    _value_at_offset("level", -2), _value_at_offset("level", 1)
                ),
            }
        )
    )

    # A decimal shift can outlast the rolling window, so correct for it using the series median.
    rolling_median = F.get("around", (F.size("around") / 2).cast("int"))
    persistent_shift = (
        F.rint((rolling_median - _series_median(index_offset)) / _LN_10) * _LN_10
    )
    median_abs_return = _series_median(F.abs("step"))
    mad = F.when(F.col("has_market"), _series_median(F.abs("own_step"))).otherwise(
        median_abs_return
    )
    is_stuck = (
        (F.col("step") == 0) & F.col("third_alike") & (median_abs_return > _MIN_SPREAD)
    )
    return features.select(
        *RATE_KEY,
        (F.col("index") + rolling_median - persistent_shift).alias("expected"),
        F.greatest(mad * _MAD_TO_SIGMA, F.lit(_MIN_SPREAD)).alias("spread"),
        F.when(is_stuck, F.col("rate")).alias("stuck_at"),
    ).withColumn("expected_before", _value_at_offset("expected", -1))


def _compute_market_index(log_returns: DataFrame) -> DataFrame:
    """Compute the log-scale ``index`` per currency and day; ``has_market`` flags enough feeds."""
    binned_return = F.rint(F.col("step") / _STEP_GRID) * _STEP_GRID
    has_enough_feeds = (
        F.sum(F.when(F.col("step").isNotNull(), F.col("count"))) >= _MIN_MARKET_FEEDS
    )
    median_return = F.when(
        has_enough_feeds, F.percentile("step", 0.5, F.col("count"))
    ).otherwise(0.0)
    daily_returns = (
        log_returns.groupBy(*MARKET_DAY_KEY, binned_return.alias("step"))
        .count()
        .groupBy(*MARKET_DAY_KEY)
        .agg(has_enough_feeds.alias("has_market"), median_return.alias("step"))
    )
    index = F.sum("step").over(Window.partitionBy("currency").orderBy("rate_date"))
    return daily_returns.select(*MARKET_DAY_KEY, "has_market", index.alias("index"))


def _value_at_offset(column: str, offset: int) -> Column:
    return F.lead(column, offset).over(series_window())


def _series_median(value: Column) -> Column:
    return F.median(value).over(Window.partitionBy(*SERIES_KEY))
