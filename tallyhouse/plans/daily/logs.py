"""Log lines for the daily runs, covering fetch events and run outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_REPORT_CONFIG, RateReportConfig
from tallyhouse.functions.dates import format_timestamp_ntz
from tallyhouse.operators.prefix_sums import with_prefix_sums
from tallyhouse.plans.daily.report import listed, run_records
from tallyhouse.plans.daily.runs import RUN_KEY, SIDES, resolve_runs
from tallyhouse.sources.documents import is_successful, with_parsed_documents
from tallyhouse.sources.stored import StoredTable

# Log consumers depend on this format and message text.
LOG_LINE_FORMAT = "%s | %-8s | %s"
REQUEST_MESSAGE = "Fetching rates for %s → /%s?from=USD&to=%s"
TIMEOUT_MESSAGE = "Attempt %d timed out, retrying..."
RECEIVED_MESSAGE = "Rates received for: [%s]"
FAILURE_MESSAGE = "Failed to fetch %s's rates: %s"

# A fetch is considered failed when this attempt times out.
MAX_ATTEMPTS = 3


def build_fetch_events(
    responses: DataFrame, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Build deduplicated request, timeout, received and failure events for each response.

    ``step`` gives the order of the events within a response.
    """
    side = F.col("side")
    status = F.col("http_status")
    attempt = F.col("attempt")
    is_received = is_successful() & F.col("document.fault").isNull()
    requested_date = F.date_sub("run_date", (side == "yesterday").cast("int")).cast(
        "string"
    )
    endpoint = F.when(side == "today", "latest").otherwise(requested_date)
    codes = [
        F.when(
            F.map_contains_key("document.rates", code) | (code in config.pegs),
            f"'{code}'",
        )
        for code in config.currencies
    ]
    cause = (
        F.when(status.isNull(), F.when(attempt == MAX_ATTEMPTS, "timed out"))
        .when(~is_successful(), F.format_string("HTTP %d", status))
        .when(~is_received, "bad body")
    )

    def build_event(
        name: str, level: str, condition: Column, template: str, *values: Column
    ) -> Column:
        message = F.when(condition, F.format_string(template, *values)).alias("message")
        return F.struct(
            F.lit(name).alias("event"), F.lit(level).alias("level"), message
        )

    symbols = F.lit(",".join(config.floating))
    events = F.array(
        build_event(
            "request",
            "INFO",
            attempt == 1,
            REQUEST_MESSAGE,
            requested_date,
            endpoint,
            symbols,
        ),
        build_event("timeout", "WARNING", status.isNull(), TIMEOUT_MESSAGE, attempt),
        build_event(
            "received", "INFO", is_received, RECEIVED_MESSAGE, F.concat_ws(", ", *codes)
        ),
        build_event(
            "failure", "ERROR", cause.isNotNull(), FAILURE_MESSAGE, F.upper(side), cause
        ),
    )
    body = F.when(is_successful(), F.col("body"))
    return (
        with_parsed_documents(responses.filter(side.isin(*SIDES)), document=body)
        .withColumnRenamed("fetched_at", "logged_at")
        .select("*", F.posexplode(events).alias("step", "e"))
        .filter(F.col("e.message").isNotNull())
        .select(
            "response_id",
            "e.event",
            *RUN_KEY,
            "side",
            "logged_at",
            "e.level",
            "e.message",
            "step",
        )
        .distinct()
    )


def fetch_log_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of fetch events, keyed so that logging a response is idempotent."""
    schema = (
        "response_id bigint, event string, feed_id bigint, run_date date, side string, "
        "logged_at timestamp_ntz, level string, message string, step int"
    )
    return StoredTable(spark, path, schema, keys=("run_date", "response_id"))


def write_fetch_log(events: DataFrame, path: str) -> None:
    """Write events as text, sorted by run, overwriting only their ``run_date`` partitions."""
    (
        events.orderBy("run_date", "feed_id", "response_id", "step")
        .select("run_date", _format_log_line())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .text(path)
    )


def build_run_log_lines(
    responses: DataFrame, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Build numbered log lines for each run: its start, timestamped fetch events and outcome."""

    def build_entry(
        level: str, message: Column | str, time_col: str = "last_fetch_at"
    ) -> Column:
        stage = 0 if time_col == "started_at" else 2
        fields = {
            "stage": stage,
            "logged_at": F.col(time_col),
            "level": level,
            "message": message,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    def build_info_entry(
        label: str, value: Column | str, time_col: str = "last_fetch_at"
    ) -> Column:
        return build_entry(
            "INFO", F.concat(F.lit(f"{label:<20} : "), F.lit(value)), time_col
        )

    start_entries = F.array(
        build_entry("INFO", "Currency Report - run started", "started_at"),
        build_info_entry(
            "Target currencies", ",".join(config.currencies), "started_at"
        ),
    )
    success_entries = F.concat(
        F.transform("errors", lambda error: build_entry("WARNING", error)),
        F.array(
            build_info_entry("Rows in report", F.col("n_rows").cast("string")),
            build_info_entry("Currencies in report", listed("currencies")),
            build_info_entry("Significant moves", listed("significant")),
            build_info_entry("Errors this run", listed("errors")),
            build_entry("INFO", "Currency Report - run complete"),
        ),
    )
    abort_entries = F.concat(
        F.transform("errors", lambda error: build_entry("ERROR", error)),
        F.array(
            build_entry("ERROR", "Aborting: insufficient data to build report."),
            build_info_entry("Errors this run", listed("errors")),
        ),
    )
    entries = F.concat(
        start_entries,
        F.when(F.col("status") == "complete", success_entries).otherwise(abort_entries),
    )
    run_events = (
        run_records(resolve_runs(responses, config), config)
        .select(*RUN_KEY, F.posexplode(entries).alias("step", "entry"))
        .select(*RUN_KEY, "step", "entry.*")
    )
    fetch_events = (
        build_fetch_events(responses, config)
        .drop("event", "side")
        .withColumn("stage", F.lit(1))
    )
    numbered_events = with_prefix_sums(
        run_events.unionByName(fetch_events, allowMissingColumns=True),
        F.struct(*RUN_KEY),
        [F.col("stage"), F.col("response_id"), F.col("step")],
        n_before=F.lit(1),
    )
    line_no = (F.col("n_before") + 1).cast("int")
    return numbered_events.select(
        *RUN_KEY, line_no.alias("line_no"), "level", _format_log_line()
    )


def _format_log_line() -> Column:
    timestamp = format_timestamp_ntz(F.col("logged_at"))
    return F.format_string(LOG_LINE_FORMAT, timestamp, "level", "message").alias("line")
