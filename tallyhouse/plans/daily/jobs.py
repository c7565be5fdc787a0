"""Jobs that write the daily report: the single-day run, backfill and publishing."""

import logging
import math
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_REPORT_CONFIG, RateReportConfig
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.plans.daily import render
from tallyhouse.plans.daily.report import listed, report_rows, run_records
from tallyhouse.plans.daily.runs import resolve_runs
from tallyhouse.session import run_concurrently
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import eager_checkpoint

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "feed_id bigint, run_date date, ord int, currency string, today_rate_usd double, "
    "yesterday_rate_usd double, pct_change double, significant string"
)
# Each backfill write may scan all responses, so the default batch size is one quarter (92 dates),
# increased as needed to cap the number of writes.
_USUAL_DATES_PER_WRITE = 92
_MAX_BACKFILL_WRITES = 8


class InsufficientDataError(RuntimeError):
    """Raised when a daily report cannot be built for some or all feeds."""


@dataclass(frozen=True)
class DailyRunResult:
    """Result of a daily run: ``report`` rows, one log record per feed and the output paths."""

    run_date: date
    report: DataFrame
    records: DataFrame
    n_feeds: int
    n_aborted: int
    reports_dir: str
    pages_dir: str
    log_dir: str

    @property
    def aborted(self) -> DataFrame:
        """All feeds whose run aborted, with their errors. No row limit is applied."""
        return self.records.filter(F.col("status") == "aborted").select(
            "feed_id", "errors"
        )

    def raise_if_incomplete(self) -> None:
        """Raise if there were no runs or any run aborted, so the scheduler detects the failure."""
        if not self.n_feeds:
            raise InsufficientDataError(f"No responses have landed for {self.run_date}")
        if self.n_aborted:
            raise InsufficientDataError(self.describe())

    def describe(self) -> str:
        """Return a one-line summary with feed counts and the paths to outputs and aborted runs."""
        summary = (
            f"{self.n_feeds - self.n_aborted} feed(s) reported on {self.run_date}: "
            f"CSV in {self.reports_dir}, pages in {self.pages_dir}, log in {self.log_dir}"
        )
        aborted_suffix = (
            f"; {self.n_aborted} aborted, all listed in {self.log_dir}/status=aborted"
        )
        return summary + aborted_suffix if self.n_aborted else summary

    def deliveries(self) -> DataFrame:
        """Read back this run's outputs and list the currencies per feed and ``output``."""
        complete_feeds = self.records.filter(F.col("status") == "complete").select(
            "feed_id"
        )
        csv_lines = render.read_csv_report_lines(
            complete_feeds, self.reports_dir
        ).select(
            "feed_id",
            F.lit("csv").alias("output"),
            F.col("line_no").alias("place"),
            F.when(F.col("line_no") > 1, F.substring_index("line", ",", 1)).alias(
                "currency"
            ),
            F.col("line").endswith(",Yes").alias("is_flagged"),
        )
        console_lines = (
            render.read_console_pages(
                complete_feeds.sparkSession, self.pages_dir, self.run_date
            )
            .join(complete_feeds, "feed_id", "left_semi")
            .select("feed_id", F.posexplode("lines").alias("place", "line"))
            .select(
                "feed_id",
                F.lit("console").alias("output"),
                "place",
                F.substring_index("line", " ", 1).alias("currency"),
                F.col("line").endswith(render.CONSOLE_SIGNIFICANT).alias("is_flagged"),
            )
        )
        row = F.when(
            F.col("currency").isNotNull(), F.struct("place", "currency", "is_flagged")
        )
        report_summary = (
            csv_lines.unionByName(console_lines)
            .groupBy("feed_id", "output")
            .agg(F.sort_array(F.collect_list(row)).alias("rows"))
            .select(
                "feed_id",
                "output",
                F.lit("complete").alias("status"),
                F.size("rows").alias("n_rows"),
                F.col("rows.currency").alias("currencies"),
                F.filter("rows", lambda x: x["is_flagged"])["currency"].alias(
                    "significant"
                ),
            )
        )
        log_summary = self.records.withColumn("output", F.lit("log")).select(
            *report_summary.columns
        )
        formatted_columns = {
            name: listed(name) for name in ("currencies", "significant")
        }
        return report_summary.unionByName(log_summary).withColumns(formatted_columns)


def run_daily_report(
    responses: DataFrame,
    run_date: date,
    output_dir: str,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> DailyRunResult:
    """Write a day's CSVs to ``reports`` and console pages to ``pages``, and append to ``run_log``.

    All runs are resolved and checkpointed before any output is written. If a feed's run aborts, it
    is logged and the feed's previous report is left in place.
    """
    runs = eager_checkpoint(
        resolve_runs(responses.filter(F.col("run_date") == run_date), config)
    )
    report = report_rows(runs, config)
    records = run_records(runs, config)
    reports_dir = f"{output_dir}/reports"
    pages_dir = f"{output_dir}/pages"
    log_dir = new_log_folder(f"{output_dir}/run_log")

    def write_log_and_count_runs() -> tuple[DataFrame, int, int]:
        logged_records = write_run_log(records, log_dir)
        return logged_records, *_count_runs_and_log_warnings(logged_records, run_date)

    writers = [
        lambda: render.write_csv_reports(report, reports_dir),
        lambda: render.write_console_pages(report, pages_dir),
        write_log_and_count_runs,
    ]
    *_, log_result = run_concurrently(
        responses.sparkSession, lambda write: write(), writers
    )
    return DailyRunResult(
        run_date, report, *log_result, reports_dir, pages_dir, log_dir
    )


def new_log_folder(run_log_dir: str) -> str:
    """Return a unique ``job_id`` partition path for one job's records in the Parquet run log."""
    return f"{run_log_dir}/job_id={uuid.uuid4()}"


def write_run_log(records: DataFrame, folder: str) -> DataFrame:
    """Write a job's records, partitioned by status to isolate aborted runs, and read them back."""
    timestamped_records = records.withColumn("logged_at", F.current_timestamp())
    timestamped_records.write.partitionBy("status").parquet(folder)
    return (
        records.sparkSession.read.schema(records.schema)
        .parquet(folder)
        .select(*records.columns)
    )


def report_archive_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of reports for all runs, partitioned by run date."""
    return StoredTable(
        spark, path, REPORT_SCHEMA, keys=("run_date",), partition_by=("run_date",)
    )


def backfill_reports(
    archive: StoredTable,
    responses: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    resume: bool = False,
    dates_per_write: int | None = None,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> None:
    """Build the reports from ``start_date`` through ``end_date``, overwriting only those run dates.

    Dates are written in atomic batches of ``dates_per_write``. After an interruption, rerun with
    ``resume`` to skip dates that are already stored.
    """
    if dates_per_write is not None and dates_per_write < 1:
        raise ValueError(f"A write needs at least one date, got {dates_per_write}")
    if start_date:
        responses = responses.filter(F.col("run_date") >= start_date)
    if end_date:
        responses = responses.filter(F.col("run_date") <= end_date)
    pending_dates = responses.select("run_date").distinct()
    if resume:
        pending_dates = pending_dates.subtract(
            archive.read().select("run_date").distinct()
        )
    # At most one row per calendar day, so this is small enough to collect and broadcast.
    pending_dates = eager_checkpoint(pending_dates)
    dates = sorted(row.run_date for row in pending_dates.collect())
    default_batch_size = max(
        _USUAL_DATES_PER_WRITE, math.ceil(len(dates) / _MAX_BACKFILL_WRITES)
    )
    batch_size = dates_per_write or default_batch_size
    for offset in range(0, len(dates), batch_size):
        batch = dates[offset : offset + batch_size]
        in_batch = F.col("run_date").between(batch[0], batch[-1])
        batch_dates = pending_dates.filter(in_batch)
        batch_responses = responses.filter(in_batch).join(
            F.broadcast(batch_dates), "run_date", "left_semi"
        )
        report = report_rows(resolve_runs(batch_responses, config), config).hint(
            "rebalance", "run_date"
        )
        # Deleting the batch's dates also clears old rows for dates on which every run now aborts.
        archive.merge(report, withdraw=batch_dates)


def published_report_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that holds each feed's current report."""
    return StoredTable(spark, path, REPORT_SCHEMA, keys=("feed_id",))


def publish_reports(
    published_table: StoredTable,
    responses: DataFrame,
    config: RateReportConfig = DEFAULT_REPORT_CONFIG,
) -> None:
    """Upsert each feed's full report from its latest complete run, unless a newer one is stored."""
    complete_runs = resolve_runs(responses, config).filter("complete")
    latest_runs = get_latest_per_key(complete_runs, ["feed_id"], "run_date")
    published_table.merge_unless_older(report_rows(latest_runs, config), "run_date")


def _count_runs_and_log_warnings(records: DataFrame, run_date: date) -> tuple[int, int]:
    """Return total and aborted run counts, warning once per failed side and skipped currency."""
    errors_and_statuses = records.select(
        F.explode(F.array_append("errors", F.col("status"))).alias("fact")
    )
    counts = dict(errors_and_statuses.groupBy("fact").count().collect())
    n_complete = counts.pop("complete", 0)
    n_aborted = counts.pop("aborted", 0)
    for error, n_feeds in sorted(counts.items()):
        log.warning(
            "%s on %s in %d feed(s); the run log names them", error, run_date, n_feeds
        )
    return n_complete + n_aborted, n_aborted
