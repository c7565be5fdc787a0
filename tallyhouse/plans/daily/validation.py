"""Validate and parse raw rate documents, independently of the run they belong to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.sources.documents import (
    is_successful,
    explode_rate_entries,
    with_parsed_documents,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS


def parse_rate_entries(responses: DataFrame) -> DataFrame:
    """Deduplicate successful responses and explode them into one row per rate entry."""
    return explode_rate_entries(_deduplicate_successful_responses(responses))


def get_latest_fetched_rates(responses: DataFrame) -> DataFrame:
    """Return the latest non-null rate fetched for each feed, currency and publication date.

    A feed returns the same document to several runs, so bodies are deduplicated before parsing.
    """
    distinct_bodies = (
        responses.filter(is_successful())
        .groupBy("feed_id", "body")
        .agg(F.max("response_id").alias("response_id"))
    )
    valid_entries = explode_rate_entries(distinct_bodies).dropna(
        subset=["rate", "rate_date"]
    )
    keys = ["feed_id", "currency", "rate_date"]
    return get_latest_per_key(
        valid_entries.select(*keys, "rate", "response_id"), keys, "response_id"
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate successful responses, adding a ``verdict`` and the first failure ``reason``."""
    document = F.col("document")
    rates = F.map_values(document["rates"])
    reason = (
        F.when(document["fault"].isNotNull(), document["fault"])
        .when(rates.isNull() | (F.size(rates) == 0), "no_rates")
        .when(document["rate_date"].isNull(), "bad_date")
        .when(F.exists(rates, lambda rate: rate.isNull() | (rate <= 0)), "bad_value")
    )
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    return (
        with_parsed_documents(
            _deduplicate_successful_responses(responses), document=F.col("body")
        )
        .select(*responses.columns, reason.alias("reason"))
        .withColumn("verdict", verdict)
    )


def validated_response_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of validated responses and their raw bodies, partitioned by ``verdict``."""
    schema = f"{SCHEMAS['rate_responses']}, reason string, verdict string"
    return StoredTable(
        spark, path, schema, keys=("response_id",), partition_by=("verdict",)
    )


def read_quarantined_responses(table: StoredTable) -> DataFrame:
    """Read the responses that failed validation."""
    return table.read().filter(F.col("verdict") == "quarantined").drop("verdict")


def read_accepted_responses(table: StoredTable) -> DataFrame:
    """Read the responses that passed validation."""
    return table.read().filter(F.col("verdict") == "accepted").drop("verdict", "reason")


def _deduplicate_successful_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(is_successful()).dropDuplicates(["response_id"])
