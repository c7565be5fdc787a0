"""Follow-up analysis of past runs: refetch requests, retry statistics and rate restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_REPORT_CONFIG, RateReportConfig
from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.comparison import with_change
from tallyhouse.plans.daily.runs import RUN_KEY, SIDES
from tallyhouse.sources.documents import is_successful


def build_refetch_requests(
    runs: DataFrame, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Build a request (rate date, symbols, reason) per run and side with missing floating rates.

    Only missing rates are requested. Pegged currencies, including the base currency, are excluded.
    """

    def build_request(side: str, days_back: int) -> Column:
        result = F.col(side)
        missing_codes = [
            F.when(result["rates"][code].isNull(), code) for code in config.floating
        ]
        reason = F.when(result["outcome"] == "ok", "missing_rates").otherwise(
            result["outcome"]
        )
        return F.struct(
            F.lit(side).alias("side"),
            F.date_sub("run_date", days_back).alias("rate_date"),
            F.concat_ws(",", *missing_codes).alias("symbols"),
            reason.alias("reason"),
        )

    requests = F.array(
        *[build_request(side, days_back) for days_back, side in enumerate(SIDES)]
    )
    return runs.select(*RUN_KEY, F.inline(requests)).filter(F.col("symbols") != "")


def summarize_retry_outcomes(responses: DataFrame) -> DataFrame:
    """Aggregate request outcomes by feed and attempt number to measure retry effectiveness."""
    n_successful = F.count_if(is_successful())
    return (
        responses.select("response_id", "feed_id", "attempt", "http_status")
        .distinct()
        .groupBy("feed_id", "attempt")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("http_status").isNull()).alias("n_timeouts"),
            F.count_if(~is_successful()).alias("n_http_errors"),
            n_successful.alias("n_answered"),
            safe_divide(n_successful, F.count("*")).alias("answered_share"),
        )
    )


def find_restatements(
    runs: DataFrame, config: RateReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Find reported rates that were restated in the feed's next report.

    Compares the earlier run's ``today`` with the later run's ``yesterday`` when their publication
    dates match. Restatements never appear in a daily change, so they would otherwise go undetected.
    """
    # Window partitions stay small: each feed has at most one run per calendar day.
    feed_window = Window.partitionBy("feed_id").orderBy("run_date")
    restatements = (
        runs.filter("complete")
        .select(
            *RUN_KEY,
            "yesterday",
            F.lag("run_date").over(feed_window).alias("reported_on"),
            F.lag("today").over(feed_window).alias("reported"),
        )
        .filter(F.col("reported.rate_date") == F.col("yesterday.rate_date"))
        .select("*", F.explode("yesterday.rates").alias("currency", "restated_rate"))
        .filter(F.col("currency").isin(config.floating))
        .select(
            *RUN_KEY,
            "currency",
            "yesterday.rate_date",
            "reported_on",
            F.col("reported.rates")[F.col("currency")].alias("reported_rate"),
            "restated_rate",
        )
        .filter(F.col("reported_rate") != F.col("restated_rate"))
    )
    return with_change(
        restatements, config.threshold_pct, "restated_rate", "reported_rate"
    )
