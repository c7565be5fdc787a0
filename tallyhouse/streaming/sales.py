"""Incremental updates of the three sales reports from streams of order lines and order changes.

Each function stores its checkpoint and tables in ``job_dir`` and returns its current report.
Totals are stored at full precision and rounded only when published.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import DELAY_THRESHOLD_DAYS, TOP_CUSTOMERS
from tallyhouse.functions.money import round_to_cents
from tallyhouse.operators.pruning import in_ranges, compute_value_ranges
from tallyhouse.operators.ranking import rank_top_n
from tallyhouse.plans.sales.changes import get_latest_changes
from tallyhouse.plans.sales.customers import (
    aggregate_customer_totals,
    customer_ranking_order,
)
from tallyhouse.plans.sales.lines import orders_with_totals, products_with_totals
from tallyhouse.plans.sales.revenue import aggregate_category_totals
from tallyhouse.plans.sales.shipping import delayed_orders
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import eager_checkpoint
from tallyhouse.streaming.landing import process_new_files

_CATEGORY_TOTALS_SCHEMA = "category_name string, n_lines bigint, revenue decimal(38,6), total_revenue decimal(18,2)"
_CUSTOMER_TOTALS_SCHEMA = "customer_id string, company_name string, revenue decimal(38,6), most_recent_order_date date"
_TOP_CUSTOMERS_SCHEMA = (
    "rank bigint, customer_id string, company_name string, lifetime_order_value decimal(18,2), "
    "most_recent_order_date date"
)
_DELAYED_ORDERS_SCHEMA = (
    "order_id bigint, customer_id string, company_name string, order_date date, shipped_date date, "
    "days_to_ship int, shipment_status string, last_change_id bigint"
)


def update_category_revenue(
    order_lines: DataFrame, products: DataFrame, categories: DataFrame, job_dir: str
) -> DataFrame:
    """Add new order lines to the revenue totals per category.

    The batch ID is stored with the totals to make updates idempotent: a replayed batch is not
    counted twice.
    """
    totals_table = StoredTable(
        order_lines.sparkSession, f"{job_dir}/totals", _CATEGORY_TOTALS_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not totals_table.has_batch(batch_id):
            batch_totals = products_with_totals(batch, products, categories)
            updated_totals = aggregate_category_totals(
                batch_totals.unionByName(totals_table.read(), allowMissingColumns=True)
            )
            totals_table.replace(
                updated_totals.withColumn(
                    "total_revenue", round_to_cents(F.col("revenue"))
                ),
                batch_id,
            )

    process_new_files(order_lines.drop("order_id"), process_batch, job_dir)
    return totals_table.read().drop("revenue")


def update_top_customers(
    order_lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    job_dir: str,
    n: int = TOP_CUSTOMERS,
) -> DataFrame:
    """Add new order lines to customer lifetime values and publish the top ``n`` after each batch.

    Returns can drop a customer out of the top ``n``, so totals are stored for all customers.
    """
    spark = order_lines.sparkSession
    totals_table = StoredTable(
        spark, f"{job_dir}/totals", _CUSTOMER_TOTALS_SCHEMA, keys=("customer_id",)
    )
    ranking_table = StoredTable(spark, f"{job_dir}/top", _TOP_CUSTOMERS_SCHEMA)

    def compute_updated_totals(batch: DataFrame) -> DataFrame:
        # New lines mostly belong to recent orders, so a range filter can skip older order files.
        candidate_orders = orders.filter(
            in_ranges("order_id", compute_value_ranges(batch, "order_id"))
        )
        batch_totals = (
            aggregate_customer_totals(orders_with_totals(candidate_orders, batch))
            .join(customers, "customer_id")
            .select("customer_id", "company_name", "revenue", "most_recent_order_date")
        )
        if not totals_table.exists():
            return batch_totals
        batch_totals = eager_checkpoint(batch_totals)
        stored_totals = totals_table.rows_for(batch_totals.select("customer_id")).drop(
            "company_name"
        )
        return (
            batch_totals.unionByName(stored_totals, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                F.max("company_name").alias("company_name"),
                F.sum("revenue").alias("revenue"),
                F.max("most_recent_order_date").alias("most_recent_order_date"),
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not totals_table.has_batch(batch_id):
            totals_table.merge(compute_updated_totals(batch), batch_id=batch_id)
        lifetime_values = totals_table.read().withColumn(
            "lifetime_order_value", round_to_cents(F.col("revenue"))
        )
        ranking_table.replace(rank_top_n(lifetime_values, customer_ranking_order(), n))

    process_new_files(order_lines.drop("product_id"), process_batch, job_dir)
    return ranking_table.read().orderBy("rank")


def update_delayed_orders(
    changes: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    job_dir: str,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
) -> DataFrame:
    """Apply new order changes to the delayed orders table, which is initialized from ``orders``.

    A changed order that is not delayed is kept as a tombstone with a null status, so an older
    change that arrives late cannot add it back to the report.
    """
    delayed_table = StoredTable(
        changes.sparkSession,
        f"{job_dir}/list",
        _DELAYED_ORDERS_SCHEMA,
        keys=("order_id",),
    )
    if not delayed_table.exists():
        initial_snapshot = delayed_orders(orders, customers, threshold_days)
        delayed_table.replace(
            initial_snapshot.withColumn("last_change_id", F.lit(None))
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        latest_changes = eager_checkpoint(get_latest_changes(batch))
        delayed = delayed_orders(
            latest_changes.filter(~F.col("deleted")), customers, threshold_days
        )
        order_versions = latest_changes.select("order_id", "last_change_id")
        delayed_table.merge_unless_older(
            order_versions.join(delayed, "order_id", "left"), "last_change_id"
        )

    process_new_files(
        changes.drop("carrier", "ship_country", "freight"), process_batch, job_dir
    )
    return (
        delayed_table.read()
        .filter(F.col("shipment_status").isNotNull())
        .drop("last_change_id")
    )
