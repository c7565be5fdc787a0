"""Prediction of significant exchange rate moves.

Volatility clusters over time, so recent moves pooled across all feeds are predictive of the next
one. A series whose last rate deviates from the market rate is also more likely to move.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_REPORT_CONFIG, RateReportConfig
from tallyhouse.functions.change import is_significant, pct_change, significance_flag
from tallyhouse.operators.lookup import join_aggregate
from tallyhouse.plans.models.classifier import train_classifier, predict_probability
from tallyhouse.plans.rates.archive import RATE_KEY, series_window
from tallyhouse.plans.rates.market import MARKET_DAY_KEY
from tallyhouse.plans.rates.moves import compute_rate_moves
from tallyhouse.sources.workspace import (
    eager_checkpoint,
    new_scratch_path,
    materialize_to_parquet,
)

# Lookback windows, in market days, for the rolling average move size.
_MARKET_WINDOW_SIZES = {"market_week": 5, "market_month": 20, "market_quarter": 60}
_FEATURES = (
    "currency",
    *_MARKET_WINDOW_SIZES,
    "off_market",
    "stood_still",
    "days_since",
)
# Cap move sizes at this multiple of the threshold so one decimal shift cannot inflate volatility.
_MAX_MOVE_SIZE = 4.0


def forecast_significant_moves(
    history: DataFrame,
    cutoff: date,
    model_dir: str,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Train on moves before ``cutoff`` and predict the ``probability`` of significance for the rest."""
    floating_quotes = history.filter(F.col("currency").isin(config.floating))
    examples = _with_features(
        compute_rate_moves(floating_quotes), config.threshold_pct
    ).withColumn(
        "is_significant", is_significant(F.col("pct_change"), config.threshold_pct)
    )
    is_training = F.col("rate_date") < cutoff
    model = train_classifier(
        examples.filter(is_training), _FEATURES, "is_significant", model_dir
    )
    flag = significance_flag(F.col("pct_change"), config.threshold_pct)
    return predict_probability(model, examples.filter(~is_training)).select(
        *RATE_KEY, "probability", flag.alias("significant")
    )


def _with_features(rates: DataFrame, threshold_pct: float) -> DataFrame:
    """Add features to each move, using only rates from earlier days to avoid leakage."""

    def normalise_move(change: Column) -> Column:
        return F.least(
            F.try_divide(F.abs(change), F.lit(threshold_pct)), F.lit(_MAX_MOVE_SIZE)
        )

    def quantise(value: Column, steps: int) -> Column:
        return F.rint(value * steps) / steps

    was_unchanged = F.lag("pct_change").over(series_window()) == 0
    moves = rates.withColumn("stood_still", was_unchanged).filter(
        F.col("pct_change").isNotNull()
    )
    moves = materialize_to_parquet(
        moves.drop("quote_id"), new_scratch_path(rates.sparkSession, "moves")
    )
    # Aggregate sizes as decimals so summation order cannot change a rounded feature.
    move_size = normalise_move(F.col("pct_change"))
    market_days = moves.groupBy(*MARKET_DAY_KEY).agg(
        F.avg(move_size.cast("decimal(7,6)")).cast("double").alias("size"),
        F.avg(F.when(move_size < _MAX_MOVE_SIZE, F.log("rate"))).alias("level"),
    )
    currency_window = Window.partitionBy("currency").orderBy("rate_date")
    preceding_window = currency_window.rowsBetween(Window.unboundedPreceding, -1)
    market_features = eager_checkpoint(
        market_days.select(
            *MARKET_DAY_KEY,
            F.exp(F.last("level", ignorenulls=True).over(preceding_window)).alias(
                "last_market_rate"
            ),
            *[
                quantise(
                    F.avg("size").over(currency_window.rowsBetween(-days, -1)), 20
                ).alias(name)
                for name, days in _MARKET_WINDOW_SIZES.items()
            ],
        )
    )
    market_gap_pct = pct_change(F.col("last_market_rate"), F.col("previous_rate"))
    return join_aggregate(
        moves, market_features, MARKET_DAY_KEY, n_keys=market_features.count()
    ).withColumns(
        {
            "off_market": quantise(normalise_move(market_gap_pct), 2),
            "days_since": quantise(F.log(F.datediff("rate_date", "previous_date")), 2),
        }
    )
