"""Resolve feed responses into daily runs.

A run is keyed by feed and run date. It fetches two sides, ``today`` and ``yesterday``, and may
retry each; the response with the highest ID is that side's final response. A run is complete if
both final responses are usable, and aborted otherwise.

A single aggregation selects the final responses, and only those are parsed, so reruns and duplicate
deliveries add only the cost of scanning their rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_REPORT_CONFIG, RateReportConfig
from tallyhouse.sources.documents import is_successful, with_parsed_documents

RUN_KEY = ("feed_id", "run_date")
SIDES = ("today", "yesterday")


def resolve_runs(
    responses: DataFrame, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Return one row per run with ``started_at``, ``last_fetch_at`` and a ``complete`` flag.

    The ``today`` and ``yesterday`` structs hold each side's final fetch result: its ``outcome``
    and, if that is ``ok``, the parsed ``rate_date`` and ``rates``.
    """
    response = F.struct("http_status", is_successful().alias("successful"), "body")
    final_responses = responses.groupBy(*RUN_KEY).agg(
        F.min("fetched_at").alias("started_at"),
        *[
            F.max_by(response, _response_id_for_side(side)).alias(side)
            for side in SIDES
        ],
        F.max("fetched_at").alias("last_fetch_at"),
    )
    bodies = {
        f"{side}_document": F.when(F.col(side)["successful"], F.col(side)["body"])
        for side in SIDES
    }
    fetch_results = {
        side: _build_fetch_result(F.col(side), F.col(f"{side}_document"))
        for side in SIDES
    }
    return (
        with_parsed_documents(final_responses, **bodies)
        .withColumns(fetch_results)
        .drop(*bodies)
        .withColumn(
            "complete", is_usable("today", config) & is_usable("yesterday", config)
        )
    )


def is_usable(side: str, config: RateReportConfig) -> Column:
    """Return whether the final response for ``side`` can be used in a report. Never null."""
    is_ok = F.col(side)["outcome"] == "ok"
    return (
        is_ok & (_count_floating_rates(side, config) > 0)
        if config.require_source_rates
        else is_ok
    )


def summarize_fetch_outcomes(
    responses: DataFrame, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Summarize the fetch outcome after retries and the number of rates received per run and side.

    ``run_has_data`` is false if either side has no floating rates, which pegged rates can mask.
    """

    def aggregate_attempts(side: str) -> Column:
        response_id = _response_id_for_side(side)
        return F.struct(
            F.count(response_id).alias("n_attempts"),
            F.count(F.when(F.col("http_status").isNull(), response_id)).alias(
                "n_timeouts"
            ),
            F.max(response_id).alias("response_id"),
        ).alias(f"{side}_attempts")

    def build_summary(side: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            f"{side}_attempts.*",
            f"{side}.outcome",
            _count_floating_rates(side, config).alias("n_source_rates"),
        )

    requests = responses.select(
        *RUN_KEY, "side", "response_id", "http_status"
    ).distinct()
    attempts = requests.groupBy(*RUN_KEY).agg(*map(aggregate_attempts, SIDES))
    runs = resolve_runs(responses, config).join(attempts, list(RUN_KEY))
    has_data = F.least(*[_count_floating_rates(side, config) for side in SIDES]) > 0
    summaries = F.inline(F.array(*map(build_summary, SIDES)))
    return runs.select(*RUN_KEY, summaries, has_data.alias("run_has_data"))


def find_stale_runs(runs: DataFrame) -> DataFrame:
    """Return complete runs whose latest rates were published before the run date."""
    today_date = F.col("today.rate_date")
    yesterday_date = F.col("yesterday.rate_date")
    saturday = 5
    return runs.filter(
        F.col("complete")
        & yesterday_date.isNotNull()
        & (today_date < F.col("run_date"))
    ).select(
        *RUN_KEY,
        today_date.alias("today_date"),
        yesterday_date.alias("yesterday_date"),
        F.datediff("run_date", today_date).alias("age_days"),
        (today_date == yesterday_date).alias("same_publication"),
        (F.weekday("run_date") >= saturday).alias("weekend"),
    )


def _build_fetch_result(response: Column, document: Column) -> Column:
    outcome = (
        F.when(response.isNull(), "not_fetched")
        .when(response["http_status"].isNull(), "timed_out")
        .when(~response["successful"], "http_error")
        .when(document["fault"].isNotNull(), "bad_body")
        .otherwise("ok")
    )
    document_fields = [document[name].alias(name) for name in ("rate_date", "rates")]
    return F.struct(outcome.alias("outcome"), *document_fields)


def _count_floating_rates(side: str, config: RateReportConfig) -> Column:
    non_null_flags = [
        F.col(side)["rates"][code].isNotNull().cast("int") for code in config.floating
    ]
    return sum(non_null_flags, F.lit(0))


def _response_id_for_side(side: str) -> Column:
    return F.when(F.col("side") == side, F.col("response_id"))
