"""Day-over-day reports as of a historical date.

Each day uses the latest rate published on or before it. On a Saturday, both days resolve to
Friday's rate and the change is zero; comparing consecutive publications would repeat Friday's move.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import (
    SIGNIFICANT_MOVE_PCT,
    DEFAULT_REPORT_CONFIG,
    RateReportConfig,
)
from tallyhouse.functions.currencies import get_pegged_rate
from tallyhouse.functions.dates import to_day
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.comparison import (
    has_both_rates,
    round_for_report,
    with_change,
    with_tracked_rates,
)
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.series import fill_calendar
from tallyhouse.plans.rates.archive import (
    SERIES_KEY,
    get_current_rates,
    filter_finite_quotes,
    filter_positive_quotes,
)

_DAYS = ("today", "yesterday")


def build_report_as_of(
    history: DataFrame,
    report_date: date,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Build each feed's report as of ``report_date``, including the publication dates compared."""
    rates = _get_tracked_rates(filter_finite_quotes(history), report_date, config)
    date_cols = [
        F.col(f"{day}_dates")[F.col("currency")].alias(f"{day}_date") for day in _DAYS
    ]
    report = rates.select("feed_id", "ord", "currency", *date_cols, *_DAYS)
    return round_for_report(with_change(report, config.threshold_pct))


def cross_rates(
    history: DataFrame,
    report_date: date,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Compute each feed's cross rates and their changes, using each tracked currency as a base."""
    base = F.col("base_currency")
    cross_rate_cols = [
        (
            F.col(day)
            / F.coalesce(get_pegged_rate(base, config), F.col(f"{day}_rates")[base])
        ).alias(day)
        for day in _DAYS
    ]
    pairs = (
        _get_tracked_rates(filter_positive_quotes(history), report_date, config)
        .withColumn("base_currency", F.explode(F.lit(list(config.currencies))))
        .filter(base != F.col("currency"))
        .select("feed_id", "base_currency", "currency", *cross_rate_cols)
        .filter(has_both_rates())
    )
    return with_change(pairs, config.threshold_pct)


def build_watchlist_report(
    watchlists: DataFrame, history: DataFrame, report_date: date
) -> DataFrame:
    """Report the day-over-day change for each watchlist entry, using its own peg and threshold."""
    rates = _get_quotes_as_of(filter_finite_quotes(history), report_date)
    peg = F.when(is_finite(F.col("pegged_rate")), F.col("pegged_rate"))
    entries = join_lookup(watchlists, rates, SERIES_KEY, "left").withColumns(
        {day: F.coalesce(peg, F.col(day)["rate"]) for day in _DAYS}
    )
    threshold = F.when(~F.isnan("threshold_pct"), F.col("threshold_pct"))
    return with_change(
        entries, F.coalesce(threshold, F.lit(SIGNIFICANT_MOVE_PCT))
    ).select(
        "entry_id",
        "feed_id",
        "list_name",
        "ord",
        "currency",
        *_DAYS,
        "pct_change",
        "significant",
        F.when(has_both_rates(), "ok").otherwise("missing").alias("status"),
    )


def build_change_history(
    history: DataFrame,
    start: date,
    end: date,
    threshold_pct: float = SIGNIFICANT_MOVE_PCT,
) -> DataFrame:
    """Compute each series' change for every calendar day from ``start`` to ``end``, inclusive."""
    rates = get_current_rates(
        filter_finite_quotes(history).filter(F.col("rate_date") <= end)
    )
    daily_rates = fill_calendar(rates, SERIES_KEY, "rate_date", "rate", start, end)
    return with_change(daily_rates.filter(has_both_rates()), threshold_pct)


def compute_closing_value_changes(
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
    value_col: str,
    threshold_pct: float = SIGNIFICANT_MOVE_PCT,
) -> DataFrame:
    """Compute day-over-day changes in the closing value of any keyed intraday series.

    The close is the day's last reading, ordered by ``time_col`` and then ``sequence_col``. Each day
    with a reading is compared with the most recent earlier close.
    """
    closes = (
        readings.dropna(subset=[*keys, time_col])
        .filter(is_finite(F.col(value_col)))
        .groupBy(*keys, to_day(time_col).alias("report_date"))
        .agg(
            F.max(F.struct(time_col, sequence_col, value_col))[value_col].alias("today")
        )
    )
    window = Window.partitionBy(*keys).orderBy("report_date")
    paired_closes = closes.select(
        *keys,
        "report_date",
        F.lag("report_date").over(window).alias("yesterday_date"),
        "today",
        F.lag("today").over(window).alias("yesterday"),
    )
    return with_change(paired_closes.filter(has_both_rates()), threshold_pct)


def _get_quotes_as_of(quotes: DataFrame, report_date: date) -> DataFrame:
    """Return each series' latest quote as of ``report_date`` and as of the day before.

    A single aggregation handles both date fallback and corrections, so each task shuffles one row
    per series instead of its full history.
    """
    quote = F.struct("rate_date", "quote_id", "rate")
    return (
        quotes.filter(F.col("rate_date") <= report_date)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(quote).alias("today"),
            F.max(F.when(F.col("rate_date") < report_date, quote)).alias("yesterday"),
        )
    )


def _get_tracked_rates(
    quotes: DataFrame, report_date: date, config: RateReportConfig
) -> DataFrame:
    """Return tracked rates available on both days, for feeds that published before ``report_date``.

    Each row also includes its feed's floating rates and their dates, as maps keyed by currency.
    """

    def collect_currency_map(field: str) -> Column:
        entry = F.when(
            F.col("currency").isin(config.floating), F.struct("currency", field)
        )
        return F.map_from_entries(F.collect_list(entry))

    feeds = (
        _get_quotes_as_of(quotes, report_date)
        .filter(F.col("yesterday").isNotNull())
        .groupBy("feed_id")
        .agg(
            *[
                collect_currency_map(f"{day}.rate").alias(f"{day}_rates")
                for day in _DAYS
            ],
            *[
                collect_currency_map(f"{day}.rate_date").alias(f"{day}_dates")
                for day in _DAYS
            ],
        )
    )
    rates = with_tracked_rates(
        feeds, F.col("today_rates"), F.col("yesterday_rates"), config
    )
    return rates.filter(has_both_rates())
