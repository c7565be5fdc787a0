"""Convert USD amounts at the latest rate published on or before a given date.

One feed may serve a large share of all customers. To avoid skew, orders are never partitioned by
feed or joined to the full rate history: rates are looked up once per distinct feed, currency and
date, then joined back. Orders are joined to customers once, and only those billed in a floating
currency go through the rate lookup.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import (
    DELAY_THRESHOLD_DAYS,
    DEFAULT_REPORT_CONFIG,
    RateReportConfig,
)
from tallyhouse.functions.currencies import explode_tracked_currencies, get_pegged_rate
from tallyhouse.functions.dates import to_day, days_to_ship, is_open_on
from tallyhouse.functions.money import is_unpriced, sum_to_cents, round_to_cents
from tallyhouse.operators.comparison import with_change
from tallyhouse.operators.lookup import HotKeys, join_lookup
from tallyhouse.operators.series import forward_fill, join_as_of, get_values_as_of
from tallyhouse.plans.rates.archive import (
    SERIES_KEY,
    get_current_rates,
    filter_positive_quotes,
)
from tallyhouse.plans.rates.market import count_market_days, compute_market_rates
from tallyhouse.plans.sales.lines import (
    prefilter_lines_by_orders,
    aggregate_line_totals,
    enrich_lines,
    orders_with_totals,
)
from tallyhouse.sources.workspace import working_table


def orders_in_billing_currency(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    rate_history: DataFrame,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Convert each order to its customer's currency at their feed's rate as of the order date."""
    dated_orders = orders.select(
        "order_id", "customer_id", to_day("order_date").alias("day")
    )
    billed_orders = working_table(
        _with_billing_terms(dated_orders, customers), "billed-orders"
    )
    rates = _get_floating_rates(rate_history, config)
    is_floating = _has_floating_rate_feed(config)
    orders_with_rates = join_as_of(
        billed_orders.filter(is_floating), rates, SERIES_KEY, "day", "rate_date"
    ).unionByName(billed_orders.filter(~is_floating), allowMissingColumns=True)
    return (
        orders_with_totals(orders_with_rates, lines)
        .select(
            "order_id",
            "customer_id",
            "feed_id",
            F.col("currency").alias("billing_currency"),
            round_to_cents(F.col("revenue")).alias("value_usd"),
            "rate_date",
            F.coalesce(get_pegged_rate(F.col("currency"), config), "rate").alias(
                "rate"
            ),
        )
        .withColumn("value_billed", F.col("value_usd") * F.col("rate"))
    )


def compute_open_order_exposure(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    rate_history: DataFrame,
    as_of: date,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Total the orders open on ``as_of`` by feed and floating currency, and revalue at that date.

    Orders with no value, or no rate as of their order date, were not billed and are excluded.
    """
    history_to_date = rate_history.filter(F.col("rate_date") <= as_of)
    open_orders = orders.filter(is_open_on(as_of)).select(
        "order_id", "customer_id", "order_date"
    )
    open_orders = working_table(open_orders, "open-orders")
    open_order_lines = prefilter_lines_by_orders(open_orders, lines)
    billed_totals = (
        orders_in_billing_currency(
            open_orders, open_order_lines, customers, history_to_date, config
        )
        .dropna(subset=["rate_date", "value_usd"])
        .groupBy("feed_id", "billing_currency")
        .agg(
            F.count("*").alias("n_orders"),
            sum_to_cents("value_usd").alias("value_usd"),
            F.sum("value_billed").alias("value_billed"),
        )
    )
    latest_rates = (
        _get_floating_rates(history_to_date, config)
        .groupBy("feed_id", F.col("currency").alias("billing_currency"))
        .agg(F.max_by("rate", "rate_date").alias("current_rate"))
    )
    return billed_totals.join(latest_rates, ["feed_id", "billing_currency"]).withColumn(
        "current_value_usd", F.col("value_billed") / F.col("current_rate")
    )


def compute_delay_rate_impact(
    orders: DataFrame,
    customers: DataFrame,
    rate_history: DataFrame,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Compute the rate change from order to shipment for each delayed floating-currency order."""
    late_orders = orders.filter(days_to_ship() > threshold_days).select(
        "order_id",
        "customer_id",
        to_day("order_date").alias("order_day"),
        to_day("shipped_date").alias("ship_day"),
    )
    floating_orders = _with_billing_terms(late_orders, customers).filter(
        _has_floating_rate_feed(config)
    )
    delayed_orders = working_table(floating_orders, "delayed-orders")
    hot_keys = HotKeys(
        delayed_orders, [*SERIES_KEY, "order_day"], [*SERIES_KEY, "ship_day"]
    )
    lookup_keys = delayed_orders.select(
        *SERIES_KEY, F.explode(F.array("order_day", "ship_day")).alias("day")
    )
    as_of_rates = get_values_as_of(
        lookup_keys,
        _get_floating_rates(rate_history, config),
        SERIES_KEY,
        "day",
        "rate_date",
    )
    for event in ("order", "ship"):
        rates = as_of_rates.select(
            *SERIES_KEY,
            F.col("day").alias(f"{event}_day"),
            F.col("rate").alias(f"{event}_rate"),
        )
        delayed_orders = join_lookup(
            delayed_orders, rates, [*SERIES_KEY, f"{event}_day"], origin=hot_keys
        )
    impact = delayed_orders.select(
        "order_id",
        "customer_id",
        F.col("currency").alias("billing_currency"),
        F.datediff("ship_day", "order_day").alias("days_to_ship"),
        "order_rate",
        "ship_rate",
    )
    return with_change(
        impact, config.threshold_pct, current="ship_rate", previous="order_rate"
    )


def convert_category_revenue(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    rate_history: DataFrame,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Convert category revenue to each tracked currency at the market rate as of the order date.

    Order lines are pre-aggregated by category and date, so only the daily totals are converted.
    """
    dated_orders = orders.select("order_id", to_day("order_date").alias("day")).dropna()
    priced_lines = enrich_lines(
        lines.filter(~is_unpriced()), dated_orders, products, categories
    )
    daily_totals = aggregate_line_totals(priced_lines, "category_name", "day").select(
        "*", explode_tracked_currencies(config)
    )
    quotes = filter_positive_quotes(rate_history).filter(
        F.col("currency").isin(config.floating)
    )
    market_rates = compute_market_rates(quotes, count_market_days(quotes))
    rate = F.coalesce("peg", "median_rate")
    return (
        forward_fill(daily_totals, market_rates, ["currency"], "day", "rate_date")
        .groupBy("category_name", "currency")
        .agg(
            F.sum(F.col("revenue") * rate).alias("revenue"),
            F.sum(F.when(rate.isNull(), F.col("n_lines")).otherwise(0)).alias(
                "n_unconverted"
            ),
        )
    )


def _with_billing_terms(orders: DataFrame, customers: DataFrame) -> DataFrame:
    terms = customers.select(
        "customer_id", "feed_id", F.col("billing_currency").alias("currency")
    )
    return join_lookup(orders, terms, ["customer_id"])


def _has_floating_rate_feed(config: RateReportConfig) -> Column:
    """Return a predicate for rows with a feed and a floating currency. It is never null."""
    has_feed_and_currency = F.col("feed_id").isNotNull() & F.col("currency").isNotNull()
    return has_feed_and_currency & ~F.col("currency").isin(list(config.pegs))


def _get_floating_rates(rate_history: DataFrame, config: RateReportConfig) -> DataFrame:
    floating_quotes = filter_positive_quotes(rate_history).filter(
        ~F.col("currency").isin(list(config.pegs))
    )
    return get_current_rates(floating_quotes).drop("quote_id")
