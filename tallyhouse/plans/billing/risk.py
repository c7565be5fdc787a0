"""Value at risk (VaR) of open orders in floating currencies, using historical simulation.

Each historical date is one scenario, made up of every currency's move over the ``horizon_days``
ending on that date. This preserves correlations between currencies and assumes no distribution. A
currency's move is the median across the feeds that quoted it, for robustness to a single bad quote.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import (
    DELAY_THRESHOLD_DAYS,
    DEFAULT_REPORT_CONFIG,
    RateReportConfig,
)
from tallyhouse.operators.lookup import join_aggregate
from tallyhouse.operators.quantiles import exact_median
from tallyhouse.operators.series import fill_calendar
from tallyhouse.plans.billing.conversion import compute_open_order_exposure
from tallyhouse.plans.rates.archive import (
    SERIES_KEY,
    get_current_rates,
    filter_positive_quotes,
)
from tallyhouse.sources.workspace import working_table

# Quotes that differ from the series median by more than this factor count as decimal-point errors.
_OUTLIER_FACTOR = 5
# Forward-filled rates older than this are stale and excluded from the rate moves.
_MAX_RATE_AGE_DAYS = 5


@dataclass(frozen=True)
class RiskSettings:
    """VaR parameters: risk horizon, lookback period and confidence level."""

    horizon_days: int = DELAY_THRESHOLD_DAYS
    history_days: int = 365
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if min(self.horizon_days, self.history_days) < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "Risk needs a horizon, a history and a confidence between 0 and 1"
            )


def compute_value_at_risk(
    orders: DataFrame,
    order_lines: DataFrame,
    customers: DataFrame,
    rate_history: DataFrame,
    as_of: date,
    settings: RiskSettings = RiskSettings(),
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Compute USD exposure and risk for each feed with open, billed orders in floating currencies.

    ``value_at_risk`` is the loss quantile at the confidence level, and ``expected_shortfall`` is
    the mean tail loss from that quantile up. ``worst_day`` is the end date of the scenario that
    produced ``worst_loss``. Gains are negative losses. Data after ``as_of`` is ignored. A currency
    missing from a scenario is treated as unchanged. Without scenarios, the risk metrics are null.
    """
    quotes = filter_positive_quotes(rate_history).filter(F.col("rate_date") <= as_of)
    rates = working_table(_drop_rate_outliers(get_current_rates(quotes)), "sound-rates")
    exposure = working_table(
        compute_open_order_exposure(
            orders, order_lines, customers, rates, as_of, config
        ),
        "exposure",
    ).withColumnRenamed("billing_currency", "currency")
    market_moves = working_table(
        _compute_market_moves(rates, as_of, settings), "scenarios"
    )

    # Window partitions stay small: each feed has one scenario per calendar day.
    feed_window = Window.partitionBy("feed_id")
    loss = F.col("loss")
    tail_loss = F.when(F.col("share_within") >= settings.confidence, loss)
    risk_metrics = (
        join_aggregate(
            exposure, market_moves, ["currency"], n_keys=market_moves.count()
        )
        .groupBy("feed_id", "report_date")
        .agg(
            F.sum(F.col("current_value_usd") * (1 - 1 / F.col("median"))).alias("loss")
        )
        .withColumn(
            "share_within", F.cume_dist().over(feed_window.orderBy(loss, "report_date"))
        )
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("n_scenarios"),
            F.min(tail_loss).alias("value_at_risk"),
            F.avg(tail_loss).alias("expected_shortfall"),
            F.max(loss).alias("worst_loss"),
            F.max(F.struct(loss, "report_date"))["report_date"].alias("worst_day"),
        )
    )
    exposure_by_feed = exposure.groupBy("feed_id").agg(
        F.sum("n_orders").alias("n_orders"),
        F.count("*").alias("n_currencies"),
        F.sum("current_value_usd").alias("exposure_usd"),
    )
    return exposure_by_feed.join(risk_metrics, "feed_id", "left").fillna(
        {"n_scenarios": 0}
    )


def _drop_rate_outliers(rates: DataFrame) -> DataFrame:
    ratio = F.col("rate") / F.median("rate").over(Window.partitionBy(*SERIES_KEY))
    is_within_bounds = F.col("ratio").between(1 / _OUTLIER_FACTOR, _OUTLIER_FACTOR)
    return rates.withColumn("ratio", ratio).filter(is_within_bounds).drop("ratio")


def _compute_market_moves(
    rates: DataFrame, as_of: date, settings: RiskSettings
) -> DataFrame:
    """Compute the ``median`` growth factor over the horizon per currency and ``report_date``."""
    start_date = as_of - timedelta(settings.history_days + settings.horizon_days - 1)
    is_fresh = F.datediff("report_date", "rate_date") <= _MAX_RATE_AGE_DAYS
    rate = F.when(is_fresh, F.col("today"))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("report_date")
    growth_factor = rate / F.lag(rate, settings.horizon_days).over(series_window)
    growth_factors = working_table(
        fill_calendar(rates, SERIES_KEY, "rate_date", "rate", start_date, as_of)
        .select("currency", "report_date", growth_factor.alias("factor"))
        .dropna(),
        "rate-factors",
    )
    n_keys = rates.select("currency").distinct().count() * settings.history_days
    return exact_median(growth_factors, ("currency", "report_date"), "factor", n_keys)
