"""Input table schemas and readers. Schemas are always declared explicitly, never inferred."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.buckets import read_bucketed
from tallyhouse.sources.stored import StoredTable

_ORDER_HEADER_SCHEMA = (
    "order_id bigint, customer_id string, order_date timestamp_ntz, shipped_date timestamp_ntz, "
    "carrier string, ship_country string, freight decimal(12,4)"
)

SCHEMAS = {
    "categories": "category_id bigint, category_name string, description string",
    "products": (
        "product_id bigint, product_name string, category_id bigint, list_price decimal(12,4)"
    ),
    "customers": (
        "customer_id string, company_name string, contact_name string, phone string, "
        "country string, billing_currency string, feed_id bigint"
    ),
    "order_headers": _ORDER_HEADER_SCHEMA,
    "order_details": (
        "order_id bigint, product_id bigint, unit_price decimal(12,4), quantity int, "
        "discount decimal(4,2)"
    ),
    "order_changes": f"change_id bigint, op string, changed_at timestamp_ntz, {_ORDER_HEADER_SCHEMA}",
    "rate_history": (
        "quote_id bigint, feed_id bigint, currency string, rate_date date, rate double, "
        "loaded_at timestamp_ntz"
    ),
    "rate_responses": (
        "response_id bigint, feed_id bigint, run_date date, side string, attempt int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "rate_watchlists": (
        "entry_id bigint, feed_id bigint, list_name string, ord int, currency string, "
        "pegged_rate double, threshold_pct double"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}

SALES_TABLES = ("order_details", "order_headers", "customers", "products", "categories")


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``: a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def loaded_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Return the ``StoredTable`` that an input table is loaded into, so reloads are atomic."""
    return StoredTable(spark, table_path(data_dir, name), SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table written as a ``StoredTable``, a bucketed table or plain Parquet."""
    table = loaded_table(spark, data_dir, name)
    if table.exists():
        return table.read()
    if (bucketed := read_bucketed(spark, table.path, table.schema)) is not None:
        return bucketed
    return spark.read.schema(table.schema).parquet(table.path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, returned in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]
