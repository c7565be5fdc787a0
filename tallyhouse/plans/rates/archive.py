"""Deduplicated views of the rate archive and upserts into the current rate table.

The archive holds every quote ever loaded, including corrections and duplicates. Reports filter out
invalid quotes, then deduplicate to one rate per feed, currency and day. That aggregation removes
any skew: each series then has at most one row per day, so it is safe to use as a window partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_REPORT_CONFIG, RateReportConfig
from tallyhouse.functions.change import pct_change
from tallyhouse.functions.currencies import explode_tracked_currencies
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import eager_checkpoint

SERIES_KEY = ("feed_id", "currency")
RATE_KEY = (*SERIES_KEY, "rate_date")


def series_window() -> WindowSpec:
    """Return a window partitioned by feed and currency and ordered by publication date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("rate_date")


def filter_finite_quotes(history: DataFrame) -> DataFrame:
    """Keep quotes with a finite rate."""
    return history.filter(is_finite(F.col("rate")))


def filter_positive_quotes(history: DataFrame) -> DataFrame:
    """Keep quotes with a finite, positive rate, as required for conversions and statistics."""
    return filter_finite_quotes(history).filter(F.col("rate") > 0)


def get_current_rates(quotes: DataFrame) -> DataFrame:
    """Return the most recently loaded ``rate`` and ``quote_id`` per feed, currency and day."""
    return get_latest_per_key(
        quotes.select(*RATE_KEY, "rate", "quote_id"), RATE_KEY, "quote_id"
    )


def with_rate_changes(rates: DataFrame) -> DataFrame:
    """Add the previous date and rate and the ``pct_change``; null for a series' first row."""
    return rates.withColumns(
        {
            "previous_date": F.lag("rate_date").over(series_window()),
            "previous_rate": F.lag("rate").over(series_window()),
        }
    ).withColumn("pct_change", pct_change(F.col("rate"), F.col("previous_rate")))


def build_pegged_snapshots(
    history: DataFrame, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Return tracked rates per feed and publication date, with pegs overriding quoted rates."""
    latest_rate_exprs = [
        F.max_by("rate", F.when(F.col("currency") == code, F.col("quote_id")))
        for code in config.currencies
    ]
    quoted_rate = F.get("quoted", F.col("ord") - 1)
    is_pegged = F.col("peg").isNotNull()
    return (
        filter_finite_quotes(history)
        .groupBy("feed_id", "rate_date")
        .agg(F.array(*latest_rate_exprs).alias("quoted"))
        .select("*", explode_tracked_currencies(config))
        .filter(is_pegged | quoted_rate.isNotNull())
        .select(
            "feed_id",
            "rate_date",
            "ord",
            "currency",
            F.coalesce("peg", quoted_rate).alias("rate"),
            F.when(is_pegged, "peg").otherwise("source").alias("origin"),
            F.when(is_pegged, quoted_rate).alias("overridden_rate"),
        )
    )


def build_validity_intervals(history: DataFrame) -> DataFrame:
    """Collapse consecutive equal rates into ``[valid_from, valid_to)`` intervals (SCD Type 2)."""
    window = series_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts = (
        get_current_rates(filter_finite_quotes(history))
        .withColumns(
            {
                "is_repeat": F.col("rate").eqNullSafe(F.lag("rate").over(window)),
                "n_from_here": F.count("*").over(full_window)
                - F.row_number().over(window)
                + 1,
            }
        )
        .filter(~F.col("is_repeat"))
    )
    return interval_starts.select(
        *SERIES_KEY,
        F.col("rate_date").alias("valid_from"),
        F.lead("rate_date").over(window).alias("valid_to"),
        "rate",
        (F.col("n_from_here") - F.lead("n_from_here", 1, 0).over(window)).alias(
            "n_days_quoted"
        ),
    )


def current_rate_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table storing one rate and its ``response_id`` per feed, currency and day."""
    schema = "feed_id bigint, currency string, rate_date date, rate double, response_id bigint"
    return StoredTable(spark, path, schema, keys=("rate_date", *SERIES_KEY))


def initialize_rate_table(table: StoredTable, history: DataFrame) -> None:
    """Seed the rate table from the archive. Any response takes precedence over a seeded rate."""
    table.replace(
        get_current_rates(filter_finite_quotes(history)).withColumn(
            "response_id", F.lit(None)
        )
    )


def merge_rates(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one rate per key) and return all rates with ``old_rate`` and ``action``.

    A stored rate is kept if its response is newer than the incoming one, so batches can be replayed
    or arrive out of order. Only rates from newer responses are written, in a single commit.
    """
    existing = table.read().drop("response_id")
    updates = eager_checkpoint(updates.select(*RATE_KEY, "rate", "response_id"))
    matched = table.rows_for(updates.select(*RATE_KEY)).withColumnsRenamed(
        {"rate": "old_rate", "response_id": "old_response_id"}
    )
    version = F.col("response_id")
    old_version = F.col("old_response_id")
    action = (
        F.when(F.col("old_rate").isNull(), "inserted")
        .when(F.col("old_rate") == F.col("rate"), "unchanged")
        .otherwise("updated")
    )
    merged = eager_checkpoint(
        updates.join(matched, list(RATE_KEY), "left").filter(
            old_version.isNull() | (version >= old_version)
        )
    )
    table.merge(merged.filter(~version.eqNullSafe(old_version)))

    retained = existing.join(merged, list(RATE_KEY), "left_anti")
    retained = retained.withColumns(
        {"old_rate": F.col("rate"), "action": F.lit("kept")}
    )
    return merged.select(
        *RATE_KEY, "rate", "old_rate", action.alias("action")
    ).unionByName(retained)
