"""Entry points for the currency conversion queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import defaults
from tallyhouse.config import (
    DELAY_THRESHOLD_DAYS,
    DEFAULT_REPORT_CONFIG,
    RateReportConfig,
)
from tallyhouse.plans.billing import conversion, risk
from tallyhouse.sources.tables import read_tables

BILLING_TABLES = ("order_headers", "order_details", "customers", "rate_history")


def orders_in_billing_currency(
    spark: SparkSession, data_dir: str, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Convert each order to its billing currency.

    Uses the rate from the customer's contracted feed that was effective on the order date.
    """
    tables = read_tables(spark, data_dir, *BILLING_TABLES)
    return conversion.orders_in_billing_currency(*tables, config).drop("feed_id")


def open_order_currency_exposure(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.OPEN_ORDERS_DATE,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Revalue open orders in floating currencies at the rates effective on ``as_of``.

    The difference from their USD value on the order date is the unrealised gain or loss.
    """
    tables = read_tables(spark, data_dir, *BILLING_TABLES)
    return conversion.compute_open_order_exposure(*tables, as_of, config)


def open_order_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.YEAR_END,
    horizon_days: int = risk.RiskSettings.horizon_days,
    confidence: float = risk.RiskSettings.confidence,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Estimate the value at risk (VaR) of each feed's open foreign-currency orders.

    Uses historical simulation over the past year's joint rate moves to inform hedging decisions.
    """
    settings = risk.RiskSettings(horizon_days, confidence=confidence)
    tables = read_tables(spark, data_dir, *BILLING_TABLES)
    return risk.compute_value_at_risk(*tables, as_of, settings, config)


def delayed_orders_rate_impact(
    spark: SparkSession,
    data_dir: str,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Compute the exchange-rate change that each delayed order was exposed to.

    Rate changes during a shipping delay can affect the invoice value.
    """
    tables = read_tables(spark, data_dir, "order_headers", "customers", "rate_history")
    return conversion.compute_delay_rate_impact(*tables, threshold_days, config)


def category_revenue_in_tracked_currencies(
    spark: SparkSession, data_dir: str, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Convert each category's revenue to every tracked currency.

    Sales are converted at the daily median rate across feeds to limit any single feed's influence.
    """
    table_names = (
        "order_details",
        "order_headers",
        "products",
        "categories",
        "rate_history",
    )
    return conversion.convert_category_revenue(
        *read_tables(spark, data_dir, *table_names), config
    )
