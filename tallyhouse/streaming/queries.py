"""Entry points for streaming jobs that read a table from a data directory.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
Without an ``output_dir``, it starts from the beginning in a new shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import (
    DELAY_THRESHOLD_DAYS,
    DEFAULT_REPORT_CONFIG,
    TOP_CUSTOMERS,
    RateReportConfig,
)
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.workspace import new_scratch_path
from tallyhouse.streaming import rates, sales
from tallyhouse.streaming.landing import read_table_stream


def stream_revenue_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update revenue per category from new order lines.

    Only new lines are read, regardless of how much history exists.
    """
    return sales.update_category_revenue(
        read_table_stream(spark, data_dir, "order_details"),
        *read_tables(spark, data_dir, "products", "categories"),
        output_dir or new_scratch_path(spark, "category-revenue"),
    )


def stream_top_customers(
    spark: SparkSession,
    data_dir: str,
    n: int = TOP_CUSTOMERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the top ``n`` customers from new order lines.

    The ranking is republished after every micro-batch and reflects both sales and returns.
    """
    return sales.update_top_customers(
        read_table_stream(spark, data_dir, "order_details"),
        *read_tables(spark, data_dir, "order_headers", "customers"),
        output_dir or new_scratch_path(spark, "top-customers"),
        n,
    )


def stream_delayed_orders(
    spark: SparkSession,
    data_dir: str,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the delayed orders report from new order changes.

    Orders that are deleted, or no longer delayed after a correction, are removed from the report.
    """
    return sales.update_delayed_orders(
        read_table_stream(spark, data_dir, "order_changes"),
        *read_tables(spark, data_dir, "order_headers", "customers"),
        output_dir or new_scratch_path(spark, "delayed-orders"),
        threshold_days,
    )


def rate_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest rates from new responses into the long-format rate table.

    Downstream jobs can then read one current rate per day instead of raw JSON.
    """
    responses = read_table_stream(spark, data_dir, "rate_responses")
    return rates.ingest_rates(
        responses, output_dir or new_scratch_path(spark, "rate-ingest")
    )


def stream_currency_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Incrementally update each run's exchange-rate report from new responses.

    A report is published once both sides arrive. Later responses can update or delete it.
    """
    responses = read_table_stream(spark, data_dir, "rate_responses")
    job_dir = output_dir or new_scratch_path(spark, "currency-reports")
    return rates.update_currency_reports(responses, job_dir, config)


def stream_significant_moves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Incrementally update the table of significant rate moves from new quotes.

    Late quotes and corrections also cause adjacent moves to be recomputed.
    """
    quotes = read_table_stream(spark, data_dir, "rate_history")
    job_dir = output_dir or new_scratch_path(spark, "significant-moves")
    return rates.update_significant_moves(quotes, job_dir, config)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    window_days: int = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each feed's sliding-window counts of fetch failures and retries.

    These metrics reveal a degrading feed before its runs start to abort.
    """
    responses = read_table_stream(spark, data_dir, "rate_responses")
    job_dir = output_dir or new_scratch_path(spark, "fetch-health")
    return rates.update_fetch_health(responses, job_dir, window_days)
