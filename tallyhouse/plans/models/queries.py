"""Entry points for running the forecasting and scoring models on a data directory.

Forecasts train on data before a cutoff date and return the actual outcome alongside each
prediction, so every result doubles as a backtest.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import defaults
from tallyhouse.config import DEFAULT_REPORT_CONFIG, RateReportConfig
from tallyhouse.functions.dates import is_before_day
from tallyhouse.plans.models import (
    category_outlook,
    customer_outlook,
    delay_risk,
    move_risk,
    quote_faults,
)
from tallyhouse.plans.sales.queries import CUSTOMER_TABLES, ORDER_CATEGORY_TABLES
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.workspace import new_scratch_path


def delay_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.LAST_QUARTER_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the delay model, save a new version, and score orders placed on or after ``cutoff``.

    Used to expedite at-risk orders as soon as they are placed.

    Reload the model with :func:`classifier.load_classifier` for :func:`delay_risk.score_orders`.
    """
    orders, lines = read_tables(spark, data_dir, "order_headers", "order_details")
    model_dir = output_dir or new_scratch_path(spark, "delay-model")
    model = delay_risk.train_delay_model(orders, lines, cutoff, model_dir)
    return delay_risk.score_orders(
        model, orders.filter(~is_before_day("order_date", cutoff)), lines
    )


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.LAST_QUARTER_START,
    n_days: int = 91,
) -> DataFrame:
    """Forecast revenue per customer for ``n_days`` from ``start`` (one quarter by default).

    Used to prioritise customers by expected rather than historical value.
    """
    tables = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    return customer_outlook.forecast_customer_revenue(*tables, start, n_days)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.NEXT_YEAR_START,
    n_segments: int = 5,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM).

    Used to tailor outreach to each segment.
    """
    tables = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    return customer_outlook.segment_customers(*tables, as_of, n_segments)


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.LAST_FOUR_WEEKS_START,
    n_days: int = 28,
) -> DataFrame:
    """Forecast daily revenue per category.

    Used to plan purchasing and staffing.
    """
    tables = read_tables(spark, data_dir, *ORDER_CATEGORY_TABLES)
    return category_outlook.forecast_category_revenue(*tables, start, n_days)


def significant_move_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.LAST_QUARTER_START,
    output_dir: str | None = None,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Predict the day-ahead probability that each rate move is significant.

    Used to flag when a conversion or hedge should not be delayed.
    """
    history = read_table(spark, data_dir, "rate_history")
    model_dir = output_dir or new_scratch_path(spark, "move-model")
    return move_risk.forecast_significant_moves(history, cutoff, model_dir, config)


def rate_anomaly_detection(
    spark: SparkSession, data_dir: str, max_score: float = 8.0
) -> DataFrame:
    """Score every archived quote and classify any anomalies.

    Used to keep decimal shifts and stale rates out of invoices while retaining real market moves.
    """
    return quote_faults.score_quotes(
        read_table(spark, data_dir, "rate_history"), max_score
    )
