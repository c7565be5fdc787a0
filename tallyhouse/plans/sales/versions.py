"""Order version history (SCD Type 2), so that past reports can be reproduced after corrections.

The table stores each order's extracted header and all its changes. Records that start a version
carry its number and end time. The others are retained too, since a late-arriving change can make a
no-op effective.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.prefix_sums import with_prefix_sums
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.workspace import working_table

_HEADER_COLUMNS = (
    "customer_id",
    "order_date",
    "shipped_date",
    "carrier",
    "ship_country",
    "freight",
)
_HISTORY_COLUMNS = ("order_id", *_HEADER_COLUMNS, "change_id", "valid_from", "deleted")


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores the change history of all orders."""
    schema = (
        f"{SCHEMAS['order_headers']}, change_id bigint, valid_from timestamp_ntz, "
        "deleted boolean, version bigint, valid_to timestamp_ntz"
    )
    return StoredTable(spark, path, schema, keys=("order_id",))


def initialize_history(table: StoredTable, orders: DataFrame) -> None:
    """Store each extracted header as its order's first version."""
    null_columns = dict.fromkeys(("change_id", "valid_from", "valid_to"), F.lit(None))
    table.replace(
        orders.withColumns(
            {"deleted": F.lit(False), "version": F.lit(1), **null_columns}
        )
    )


def merge_history_changes(table: StoredTable, changes: DataFrame) -> None:
    """Merge changes into the history and renumber versions for the affected orders only.

    Batches may be replayed or arrive out of order. Records are numbered across range partitions and
    self-joined on row number instead of using a window, so an order with very many changes is
    spread over many tasks.
    """
    incoming = changes.withColumnRenamed("changed_at", "valid_from")
    incoming = incoming.withColumn("deleted", F.col("op") == "D")
    existing = table.rows_for(changes.select("order_id").distinct())
    history = _with_row_numbers(
        existing.select(*_HISTORY_COLUMNS)
        .union(incoming.select(*_HISTORY_COLUMNS))
        .distinct()
    )

    is_present = ~F.col("deleted")
    state = F.when(is_present, F.struct(*_HEADER_COLUMNS))
    with_previous = _join_adjacent_version(history, -1, state.alias("before"))
    is_noop = state.eqNullSafe(F.col("before"))
    flagged = working_table(
        with_previous.select(*_HISTORY_COLUMNS, is_noop.alias("idle")), "steps"
    )
    effective = _with_row_numbers(
        flagged.filter("NOT idle"), n_before=is_present.cast("int")
    )
    versions = _join_adjacent_version(
        effective, 1, F.col("valid_from").alias("valid_to")
    ).withColumn("version", F.when(is_present, F.col("n_before") + 1))
    table.merge(versions.unionByName(flagged.filter("idle"), allowMissingColumns=True))


def read_order_versions(table: StoredTable) -> DataFrame:
    """Return all order versions, excluding deletes. Those with a null ``valid_to`` are current."""
    versions = table.read().filter(F.col("version").isNotNull())
    return versions.select(
        "order_id", "version", *_HEADER_COLUMNS, "change_id", "valid_from", "valid_to"
    )


def _with_row_numbers(history: DataFrame, **extra_sums: Column) -> DataFrame:
    sort_order = [F.asc_nulls_first("change_id")]
    return with_prefix_sums(
        history, F.col("order_id"), sort_order, place=F.lit(1), **extra_sums
    )


def _join_adjacent_version(history: DataFrame, offset: int, value: Column) -> DataFrame:
    adjacent = history.select(
        "order_id", (F.col("place") - offset).alias("place"), value
    )
    return history.join(adjacent, ["order_id", "place"], "left")
