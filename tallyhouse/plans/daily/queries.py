"""Entry points for the daily exchange-rate report over a data directory.

Jobs that write output take an ``output_dir``, which defaults to a new shared scratch directory.
Where ``run_date`` defaults to ``None``, omitting it processes all runs.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import defaults
from tallyhouse.config import DEFAULT_REPORT_CONFIG, RateReportConfig
from tallyhouse.plans.daily import (
    follow_up,
    jobs,
    logs,
    runs,
    stand_ins,
    validation,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import (
    eager_checkpoint,
    new_scratch_path,
    working_table,
)

log = logging.getLogger(__name__)


def currency_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    output_dir: str | None = None,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Run the daily report for all feeds: write the files, log the runs and return the rows.

    This is the morning job. Aborted feeds keep their previous file, and a warning gives the path of
    the table that lists them. ``jobs.run_daily_report`` exposes that table as a DataFrame.
    """
    return _run_daily_job(spark, data_dir, run_date, output_dir, config).report.drop(
        "run_date"
    )


def currency_daily_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    output_dir: str | None = None,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Write one day's CSV files, console pages and log, and summarize each output per feed.

    The outputs are read back so they can be reconciled. The result includes every aborted feed.
    """
    return _run_daily_job(spark, data_dir, run_date, output_dir, config).deliveries()


def currency_report_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
    resume: bool = False,
    output_dir: str | None = None,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Backfill reports for a range of run dates (all by default) and return the report archive.

    The CSV files hold only the latest day. The archive keeps the history, and any date range in it
    can be reprocessed.
    """
    archive = jobs.report_archive_table(
        spark, output_dir or new_scratch_path(spark, "report-archive")
    )
    jobs.backfill_reports(
        archive, _read_responses(spark, data_dir), first, last, resume, config=config
    )
    return archive.read()


def currency_report_published(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    output_dir: str | None = None,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Publish each feed's latest complete report and return the published reports.

    Readers always see a complete report, even while a feed is failing or old runs are replayed.
    """
    published_table = jobs.published_report_table(
        spark, output_dir or new_scratch_path(spark, "published-reports")
    )
    jobs.publish_reports(
        published_table, _read_responses(spark, data_dir, run_date), config
    )
    return published_table.read()


def currency_run_log_lines(
    spark: SparkSession, data_dir: str, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Return timestamped log lines, with log levels, for every run.

    Attempts, received currencies and failure causes are each logged with their event time, so log
    monitoring tools can alert on warnings and errors.
    """
    return logs.build_run_log_lines(_read_responses(spark, data_dir), config)


def rate_fetch_log(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    output_dir: str | None = None,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Write request, timeout, received and failure events as a table and as text, and return them.

    Helps operators distinguish a slow feed from one that is down or returning malformed data.
    """
    log_dir = output_dir or new_scratch_path(spark, "fetch-log")
    table = logs.fetch_log_table(spark, f"{log_dir}/events")
    table.merge(
        logs.build_fetch_events(_read_responses(spark, data_dir, run_date), config)
    )
    events = (
        table.read().filter(F.col("run_date") == run_date) if run_date else table.read()
    )
    logs.write_fetch_log(events, f"{log_dir}/lines")
    return events.drop("step")


def stale_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs that reported stale rates, published before the run date.

    For these runs, a zero change does not mean that the market was flat.
    """
    return runs.find_stale_runs(_load_runs(spark, data_dir, DEFAULT_REPORT_CONFIG))


def rate_fetch_outcomes(
    spark: SparkSession, data_dir: str, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Summarize the outcomes of each run's two fetches and whether they returned floating rates.

    Detects empty responses, which pegged currencies would otherwise mask in the report.
    """
    return runs.summarize_fetch_outcomes(_read_responses(spark, data_dir), config)


def rate_refetch_requests(
    spark: SparkSession, data_dir: str, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """List the requests needed to backfill rates missing from past runs.

    The rate fetcher can use the result as a work queue.
    """
    return follow_up.build_refetch_requests(_load_runs(spark, data_dir, config), config)


def rate_retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's success rate by attempt number.

    Shows which feeds are worth retrying after a timeout.
    """
    return follow_up.summarize_retry_outcomes(_read_responses(spark, data_dir))


def rate_restatements(
    spark: SparkSession, data_dir: str, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """List reported rates that were restated in the feed's next report.

    Consumers who used the original rate should be notified.
    """
    return follow_up.find_restatements(_load_runs(spark, data_dir, config), config)


def stand_in_rates(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Return the other feeds' median rates as a fallback for each currency a run could not report.

    This lets a team see the day's market moves even when its own feed fails.
    """
    return stand_ins.compute_fallback_rates(
        _load_runs(spark, data_dir, config, run_date), config
    )


def rate_documents_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rate documents into one row per currency entry.

    Entries without a valid rate are retained to show exactly what each feed sent.
    """
    return validation.parse_rate_entries(_read_responses(spark, data_dir))


def rate_response_quarantine(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store successful responses as accepted or quarantined, and return the quarantined ones.

    Invalid documents are stored with a reason for inspection and never fail the job.
    """
    table = validation.validated_response_table(
        spark, output_dir or new_scratch_path(spark, "responses")
    )
    table.merge(
        validation.validate_responses(_read_responses(spark, data_dir, run_date))
    )
    quarantined = validation.read_quarantined_responses(table)
    return quarantined.select("response_id", "feed_id", "run_date", "side", "reason")


def _run_daily_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    output_dir: str | None,
    config: RateReportConfig,
) -> jobs.DailyRunResult:
    target_dir = output_dir or new_scratch_path(spark, "currency-report")
    result = jobs.run_daily_report(
        _read_responses(spark, data_dir), run_date, target_dir, config
    )
    log.log(
        logging.WARNING if result.n_aborted else logging.INFO, "%s", result.describe()
    )
    return result


def _read_responses(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    responses = read_table(spark, data_dir, "rate_responses")
    return responses.filter(F.col("run_date") == run_date) if run_date else responses


def _load_runs(
    spark: SparkSession,
    data_dir: str,
    config: RateReportConfig,
    run_date: date | None = None,
) -> DataFrame:
    return runs.resolve_runs(_read_responses(spark, data_dir, run_date), config)
