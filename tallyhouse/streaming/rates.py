"""Incremental updates of rate tables and reports from streams of responses and quotes.

Each function stores its checkpoint and tables in ``job_dir`` and returns its current result.
Jobs with several tables first merge a micro-batch into the fact table, then recompute the affected
results. If a batch fails between these steps, replaying it restores consistency.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_REPORT_CONFIG, RateReportConfig
from tallyhouse.functions.change import is_significant
from tallyhouse.functions.dates import to_day
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.operators.lookup import join_aggregate
from tallyhouse.operators.pruning import in_ranges, compute_value_ranges
from tallyhouse.plans.daily.report import compared_rates
from tallyhouse.plans.daily.runs import RUN_KEY, resolve_runs
from tallyhouse.plans.daily.validation import get_latest_fetched_rates
from tallyhouse.plans.rates.archive import (
    SERIES_KEY,
    get_current_rates,
    filter_finite_quotes,
    series_window,
    with_rate_changes,
)
from tallyhouse.sources.documents import is_successful
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.workspace import eager_checkpoint
from tallyhouse.streaming.landing import process_new_files

_RATE_KEY = ("rate_date", *SERIES_KEY)
_RATE_SCHEMA = "feed_id bigint, currency string, rate_date date, rate double"
_QUOTE_SCHEMA = f"{_RATE_SCHEMA}, quote_id bigint"
_MOVE_SCHEMA = (
    f"{_RATE_SCHEMA}, previous_date date, previous_rate double, pct_change double"
)
_COMPARISON_SCHEMA = (
    "feed_id bigint, run_date date, ord int, currency string, today double, yesterday double, "
    "pct_change double, significant string"
)
_FETCH_SCHEMA = (
    "day date, feed_id bigint, response_id bigint, http_status int, attempt int"
)
_HEALTH_SCHEMA = (
    "feed_id bigint, window_start date, n_responses bigint, n_timeouts bigint, "
    "n_http_errors bigint, n_retries bigint"
)
# Nearly every series publishes at least once in this many days.
_SEARCH_WINDOW_DAYS = 14


def ingest_rates(responses: DataFrame, job_dir: str) -> DataFrame:
    """Upsert rates from new responses, keeping the latest per feed, currency and date."""
    schema = f"{_RATE_SCHEMA}, response_id bigint"
    rates_table = StoredTable(
        responses.sparkSession, f"{job_dir}/rates", schema, _RATE_KEY
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        rates_table.merge_unless_older(get_latest_fetched_rates(batch), "response_id")

    projected = responses.select("response_id", "feed_id", "http_status", "body")
    process_new_files(projected, process_batch, job_dir)
    return rates_table.read()


def update_currency_reports(
    responses: DataFrame, job_dir: str, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Publish a run's report once both sides arrive; update or delete it on later responses."""
    spark = responses.sparkSession
    run_key = ("run_date", "feed_id")
    responses_table = StoredTable(
        spark, f"{job_dir}/answers", SCHEMAS["rate_responses"], (*run_key, "side")
    )
    reports_table = StoredTable(
        spark, f"{job_dir}/reports", _COMPARISON_SCHEMA, keys=run_key
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        latest_responses = get_latest_per_key(
            batch, responses_table.keys, "response_id"
        )
        responses_table.merge_unless_older(latest_responses, "response_id")
        affected_keys = batch.select(*RUN_KEY).distinct()
        runs = resolve_runs(responses_table.rows_for(affected_keys), config)
        reports_table.merge(compared_rates(runs, config), withdraw=affected_keys)

    process_new_files(responses, process_batch, job_dir)
    return reports_table.read()


def update_significant_moves(
    quotes: DataFrame, job_dir: str, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Update significant moves for floating currencies, handling late and corrected quotes.

    A small state table holds each series' latest rate, so in-order quotes need no history scan.
    A late quote also affects the next rate's move and requires the stored rates around its date.
    """
    spark = quotes.sparkSession
    rates_table = StoredTable(spark, f"{job_dir}/rates", _QUOTE_SCHEMA, _RATE_KEY)
    moves_table = StoredTable(spark, f"{job_dir}/moves", _MOVE_SCHEMA, _RATE_KEY)
    state_table = StoredTable(
        spark, f"{job_dir}/last_rates", f"{_QUOTE_SCHEMA}, first_date date", SERIES_KEY
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        batch_rates = eager_checkpoint(get_current_rates(batch))
        rates_table.merge_unless_older(batch_rates, "quote_id")
        last_rates = state_table.read()
        new_rates = batch_rates.withColumn("is_new", F.lit(True))
        combined_rates = new_rates.unionByName(last_rates, allowMissingColumns=True)
        nearby_rates = (
            _read_rates_around_late_quotes(rates_table, batch_rates, last_rates)
            if state_table.exists()
            else last_rates
        )
        current_rates = (
            combined_rates.unionByName(nearby_rates, allowMissingColumns=True)
            .groupBy(*_RATE_KEY)
            .agg(
                F.max_by("rate", "quote_id").alias("rate"),
                F.bool_or("is_new").alias("is_new"),
            )
        )
        is_affected = F.col("is_new") | F.lag("is_new").over(series_window())
        recomputed = (
            with_rate_changes(current_rates)
            .withColumn("is_redone", is_affected)
            .filter("is_redone")
        )
        is_significant_move = is_significant(F.col("pct_change"), config.threshold_pct)
        moves_table.merge(
            recomputed.filter(is_significant_move),
            withdraw=_filter_late_rows(recomputed, last_rates),
        )
        state_table.replace(
            combined_rates.groupBy(*SERIES_KEY)
            .agg(
                F.max(F.struct("rate_date", "quote_id", "rate")).alias("last"),
                F.min(F.coalesce("first_date", "rate_date")).alias("first_date"),
            )
            .select("*", "last.*")
        )

    floating_quotes = filter_finite_quotes(quotes).filter(
        F.col("currency").isin(config.floating)
    )
    process_new_files(floating_quotes.drop("loaded_at"), process_batch, job_dir)
    return moves_table.read()


def update_fetch_health(
    responses: DataFrame, job_dir: str, window_days: int = 7
) -> DataFrame:
    """Count each feed's responses, timeouts, errors and retries in windows that slide by a day."""
    spark = responses.sparkSession
    fetches_table = StoredTable(
        spark, f"{job_dir}/fetches", _FETCH_SCHEMA, keys=("day", "response_id")
    )
    health_table = StoredTable(
        spark, f"{job_dir}/health", _HEALTH_SCHEMA, keys=("window_start", "feed_id")
    )
    margin_days = window_days - 1
    window_starts = F.explode(F.sequence(F.date_sub("day", margin_days), "day")).alias(
        "window_start"
    )
    count_exprs = {
        "n_responses": F.count("*"),
        "n_timeouts": F.count_if(F.col("http_status").isNull()),
        "n_http_errors": F.count_if(~is_successful()),
        "n_retries": F.count_if(F.col("attempt") > 1),
    }

    def process_batch(batch: DataFrame, _: int) -> None:
        fetches_table.merge(batch.distinct())
        window_counts = (
            fetches_table.read()
            .filter(in_ranges("day", compute_value_ranges(batch, "day"), margin_days))
            .groupBy("feed_id", "day")
            .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
            .select("*", window_starts)
            .groupBy("feed_id", "window_start")
            .agg(*[F.sum(name).alias(name) for name in count_exprs])
        )
        affected_keys = (
            batch.select("feed_id", "day").distinct().select("feed_id", window_starts)
        )
        health_table.merge(
            window_counts.join(
                affected_keys.distinct(), affected_keys.columns, "left_semi"
            )
        )

    fetch_date = to_day("fetched_at").alias("day")
    projected = responses.select(
        fetch_date, "feed_id", "response_id", "http_status", "attempt"
    )
    process_new_files(projected, process_batch, job_dir)
    return health_table.read()


def _filter_late_rows(df: DataFrame, last_rates: DataFrame) -> DataFrame:
    """Return rows dated on or before their series' last date, adding its first and last dates."""
    date_bounds = last_rates.select(
        *SERIES_KEY, "first_date", F.col("rate_date").alias("last_date")
    )
    return df.join(date_bounds, list(SERIES_KEY)).filter(
        F.col("rate_date") <= F.col("last_date")
    )


def _read_rates_around_late_quotes(
    rates_table: StoredTable, batch_rates: DataFrame, last_rates: DataFrame
) -> DataFrame:
    """Read stored rates covering each late quote's date and the previous and next publications.

    The full history is scanned only for series with a long gap adjacent to a late quote.
    """
    stored_rates = rates_table.read()
    late_quotes = eager_checkpoint(_filter_late_rows(batch_rates, last_rates))
    if late_quotes.isEmpty():
        return stored_rates.limit(0)

    def filter_matching_series(quotes: DataFrame, df: DataFrame) -> DataFrame:
        series_keys = quotes.select(*SERIES_KEY).distinct()
        n_series = series_keys.count()
        return (
            join_aggregate(df, series_keys, SERIES_KEY, n_keys=n_series)
            if n_series
            else df.limit(0)
        )

    in_search_window = in_ranges(
        "rate_date", compute_value_ranges(late_quotes, "rate_date"), _SEARCH_WINDOW_DAYS
    )
    nearby_rates = eager_checkpoint(
        filter_matching_series(late_quotes, stored_rates.filter(in_search_window))
    )
    rate_date = F.col("rate_date")

    def has_neighbour_in_window(offset: int) -> Column:
        neighbour_date = F.lead(rate_date, offset).over(series_window())
        return F.abs(F.datediff(neighbour_date, rate_date)) <= _SEARCH_WINDOW_DAYS

    neighbour_flags = nearby_rates.select(
        *_RATE_KEY,
        has_neighbour_in_window(-1).alias("before"),
        has_neighbour_in_window(1).alias("after"),
    )
    is_resolved = (F.col("before") | (rate_date <= F.col("first_date"))) & (
        F.col("after") | (rate_date == F.col("last_date"))
    )
    unresolved_quotes = late_quotes.join(neighbour_flags, list(_RATE_KEY)).filter(
        ~is_resolved.eqNullSafe(True)
    )
    return nearby_rates.unionByName(
        filter_matching_series(unresolved_quotes, stored_rates)
    )
