"""Incremental updates to stored orders and customer values from the order change log (CDC).

Each change record contains the full order header after the change. For each order, the record with
the highest ``change_id`` is applied: op ``D`` deletes the order and any other op upserts it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_to_cents
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.plans.sales.lines import orders_with_totals, selected_orders_with_totals
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.workspace import eager_checkpoint


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest header, ``last_change_id`` and ``deleted`` flag for each changed order."""
    flagged_changes = changes.withColumn("deleted", F.col("op") == "D").drop(
        "op", "changed_at"
    )
    latest_changes = get_latest_per_key(flagged_changes, ["order_id"], "change_id")
    return latest_changes.withColumnRenamed("change_id", "last_change_id")


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the order headers with the change log applied."""
    upserts = (
        get_latest_changes(changes).filter(~F.col("deleted")).select(*orders.columns)
    )
    unchanged_orders = orders.join(
        changes.select("order_id").distinct(), "order_id", "left_anti"
    )
    return unchanged_orders.unionByName(upserts)


def order_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the order table. Tombstones stop late-arriving changes from restoring deleted orders."""
    schema = f"{SCHEMAS['order_headers']}, last_change_id bigint, deleted boolean"
    return StoredTable(spark, path, schema, keys=("order_id",))


def initialize_order_table(table: StoredTable, orders: DataFrame) -> None:
    """Initialize the order table from a full snapshot of the order headers."""
    table.replace(
        orders.withColumns({"last_change_id": F.lit(None), "deleted": F.lit(False)})
    )


def merge_order_changes(table: StoredTable, changes: DataFrame) -> None:
    """Apply a batch of changes in one merge. Batches may repeat, overlap or arrive out of order."""
    table.merge_unless_older(get_latest_changes(changes), "last_change_id")


def read_current_orders(table: StoredTable) -> DataFrame:
    """Read the current orders for reporting, excluding tombstones."""
    return table.read().filter(~F.col("deleted")).drop("deleted")


def customer_value_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of lifetime values for customers with order lines.

    ``extracted`` holds the unrounded order metrics from the initial extract, which serve as the
    baseline for applying changes.
    """
    schema = (
        "customer_id string, lifetime_order_value decimal(18,2), most_recent_order_date date, "
        "extracted struct<n_orders: bigint, n_priced: bigint, revenue: decimal(38,6), latest: date>"
    )
    return StoredTable(spark, path, schema, keys=("customer_id",))


def store_customer_values(
    table: StoredTable, customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> None:
    """Compute and store all lifetime values."""
    table.replace(
        orders_with_totals(orders, lines)
        .groupBy("customer_id")
        .agg(_aggregate_order_metrics(F.lit(True)).alias("extracted"))
        .join(customers, "customer_id", "left_semi")
        .withColumn("lifetime_order_value", round_to_cents(F.col("extracted.revenue")))
        .withColumn("most_recent_order_date", F.col("extracted.latest"))
    )


def refresh_customer_values(
    table: StoredTable,
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Update the stored values and return customers whose value or latest order date changed.

    ``changes`` must be the full log since ``orders`` was extracted. Only lines of changed orders
    are summed. Each order's original state is subtracted from the baseline metrics and its state
    at the highest ``change_id`` is added, so no change is counted twice. A customer's other orders
    are read only if their latest order date must be recomputed. Only changed rows are written.
    """
    headers = orders.select("order_id", "customer_id", "order_date")
    latest_changes = eager_checkpoint(
        get_latest_changes(changes).select(*headers.columns, "deleted")
    )
    before_images = headers.join(latest_changes, "order_id", "left_semi").withColumn(
        "is_new", F.lit(False)
    )
    after_images = (
        latest_changes.filter(~F.col("deleted"))
        .drop("deleted")
        .withColumn("is_new", F.lit(True))
    )
    order_images = eager_checkpoint(before_images.unionByName(after_images))
    is_new = F.col("is_new")
    affected_customer_ids = (
        order_images.select("customer_id")
        .union(changes.select("customer_id"))
        .distinct()
    )
    deltas = (
        selected_orders_with_totals(order_images, lines)
        .groupBy("customer_id")
        .agg(
            _aggregate_order_metrics(~is_new).alias("gone"),
            _aggregate_order_metrics(is_new).alias("added"),
        )
    )
    affected_customers = eager_checkpoint(
        affected_customer_ids.join(customers, "customer_id", "left_semi")
        .join(deltas, "customer_id", "left")
        .join(table.read().withColumn("is_stored", F.lit(True)), "customer_id", "left")
    )

    def get_unchanged_total(metric: str) -> Column:
        return F.zeroifnull(
            F.col(f"extracted.{metric}") - F.zeroifnull(f"gone.{metric}")
        )

    def get_current_total(metric: str) -> Column:
        return get_unchanged_total(metric) + F.zeroifnull(f"added.{metric}")

    is_latest_retracted = F.col("gone.latest").eqNullSafe(F.col("extracted.latest"))
    is_latest_superseded = (
        F.col("added.latest") >= F.col("extracted.latest")
    ).eqNullSafe(True)
    customers_to_rescan = affected_customers.filter(
        is_latest_retracted
        & ~is_latest_superseded
        & (get_unchanged_total("n_orders") > 0)
    )
    orders_to_rescan = join_lookup(
        headers, customers_to_rescan.select("customer_id"), ["customer_id"], "left_semi"
    )
    fallback_dates = (
        selected_orders_with_totals(
            eager_checkpoint(
                orders_to_rescan.join(latest_changes, "order_id", "left_anti")
            ),
            lines,
        )
        .groupBy("customer_id")
        .agg(F.max("order_date").cast("date").alias("earlier"))
    )
    retained_latest_date = F.when(~is_latest_retracted, F.col("extracted.latest"))
    latest_order_date = F.greatest(retained_latest_date, "earlier", "added.latest")
    stored_values = F.struct("lifetime_order_value", "most_recent_order_date")
    refreshed_values = F.struct(
        F.when(
            get_current_total("n_priced") > 0,
            round_to_cents(get_current_total("revenue")),
        ).alias("lifetime_order_value"),
        latest_order_date.alias("most_recent_order_date"),
    )
    old, new = F.col("old"), F.col("new")
    changed_customers = eager_checkpoint(
        affected_customers.join(fallback_dates, "customer_id", "left")
        .select(
            "customer_id",
            "extracted",
            F.when(F.col("is_stored"), stored_values).alias("old"),
            F.when(get_current_total("n_orders") > 0, refreshed_values).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
    )
    if not changed_customers.isEmpty():
        table.merge(
            changed_customers.filter(new.isNotNull()).select(
                "customer_id", "new.*", "extracted"
            ),
            withdraw=changed_customers.filter(new.isNull()),
        )

    return changed_customers.select(
        "customer_id",
        old["lifetime_order_value"].alias("old_value"),
        new["lifetime_order_value"].alias("new_value"),
        old["most_recent_order_date"].alias("old_recent_date"),
        new["most_recent_order_date"].alias("new_recent_date"),
    ).dropna(
        "all", subset=["old_value", "new_value", "old_recent_date", "new_recent_date"]
    )


def _aggregate_order_metrics(condition: Column) -> Column:
    """Aggregate unrounded metrics over a customer's orders that have lines and match ``condition``."""
    revenue = F.when(condition, F.col("revenue"))
    return F.struct(
        F.count_if(condition).alias("n_orders"),
        F.count(revenue).alias("n_priced"),
        F.sum(revenue).alias("revenue"),
        F.max(F.when(condition, F.col("order_date"))).cast("date").alias("latest"),
    )
