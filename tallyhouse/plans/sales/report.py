"""Expose the sales report as SQL table functions, callable from both SQL and Python.

Once registered in a session::

    SELECT * FROM sales_report(threshold => 10) ORDER BY result_set, rank
    SELECT * FROM revenue_by_category() ORDER BY rank
    SELECT * FROM top_customers() ORDER BY rank
    SELECT * FROM delayed_orders(threshold => 10) ORDER BY days_to_ship DESC, order_id
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import DELAY_THRESHOLD_DAYS, TOP_CUSTOMERS
from tallyhouse.operators.ranking import with_global_rank, with_lazy_rank
from tallyhouse.plans.sales.customers import top_customers
from tallyhouse.plans.sales.revenue import revenue_by_category
from tallyhouse.plans.sales.shipping import get_shipments, delay_sort_order


class SalesReport(NamedTuple):
    """The three lazy result sets in a fixed order, each with its own schema and sort order."""

    revenue_by_category: DataFrame
    top_customers: DataFrame
    delayed_orders: DataFrame

    def stacked(self) -> DataFrame:
        """Union the three result sets; ``result_set`` and ``rank`` define the sort order."""
        ranked_delays = with_global_rank(self.delayed_orders, delay_sort_order())
        return _union_result_sets(
            self.revenue_by_category, self.top_customers, ranked_delays
        )


def register_delayed_orders(orders: DataFrame, customers: DataFrame) -> None:
    """Create or replace ``delayed_orders(threshold)``, which returns the threshold as a column."""
    get_shipments(orders, customers).createOrReplaceTempView("delayed_orders_source")
    orders.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
            delayed_orders(threshold INT DEFAULT {DELAY_THRESHOLD_DAYS})
        RETURNS TABLE
        RETURN SELECT threshold AS threshold, *, 'DELAYED' AS shipment_status
               FROM delayed_orders_source
               WHERE days_to_ship > threshold
    """)


def register_sales_report(*tables: DataFrame, top_n: int = TOP_CUSTOMERS) -> None:
    """Create or replace all four table functions.

    Takes the same tables as :func:`register_result_functions`.
    """
    register_result_functions(*tables, top_n)
    _register_combined_report(tables[0].sparkSession)


def register_result_functions(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    top_n: int = TOP_CUSTOMERS,
) -> None:
    """Create or replace a table function for each of the report's three result sets."""
    _register_table_function(
        "revenue_by_category", revenue_by_category(lines, products, categories)
    )
    _register_table_function(
        "top_customers", top_customers(customers, orders, lines, top_n)
    )
    register_delayed_orders(orders, customers)


def call_sales_report(
    spark: SparkSession, delay_threshold_days: int | None = DELAY_THRESHOLD_DAYS
) -> SalesReport:
    """Call the registered table functions. The threshold only affects the delayed orders."""
    delayed_orders = spark.sql(
        "SELECT * FROM delayed_orders(:days)", {"days": delay_threshold_days}
    )
    return SalesReport(
        spark.sql("SELECT * FROM revenue_by_category() ORDER BY rank"),
        spark.sql("SELECT * FROM top_customers() ORDER BY rank"),
        delayed_orders.drop("threshold").orderBy(*delay_sort_order()),
    )


def _register_combined_report(spark: SparkSession) -> None:
    """Create or replace ``sales_report(threshold)``, the union of the three registered results."""
    category_revenue, ranked_customers, shipments = (
        spark.table(f"{name}_source") for name in SalesReport._fields
    )
    # The longest delays rank first, so any threshold just truncates the same ranking.
    ranked_shipments = with_lazy_rank(shipments, "days_to_ship", "order_id")
    combined = _union_result_sets(
        category_revenue,
        ranked_customers,
        ranked_shipments.withColumn("shipment_status", F.lit("DELAYED")),
    )
    combined.createOrReplaceTempView("sales_report_source")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
            sales_report(threshold INT DEFAULT {DELAY_THRESHOLD_DAYS})
        RETURNS TABLE
        RETURN SELECT * FROM sales_report_source WHERE result_set < 3 OR days_to_ship > threshold
    """)


def _union_result_sets(
    category_revenue: DataFrame, ranked_customers: DataFrame, ranked_delays: DataFrame
) -> DataFrame:
    result_sets = [
        category_revenue.withColumnRenamed("total_revenue", "revenue"),
        ranked_customers.withColumnsRenamed(
            {"lifetime_order_value": "revenue", "most_recent_order_date": "order_date"}
        ),
        ranked_delays,
    ]
    numbered_results = [
        df.withColumn("result_set", F.lit(i))
        for i, df in enumerate(result_sets, start=1)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered_results
    ).select(
        "result_set",
        "rank",
        "category_name",
        "customer_id",
        "company_name",
        "contact_name",
        "revenue",
        "order_id",
        "order_date",
        "shipped_date",
        "days_to_ship",
        "shipment_status",
    )


def _register_table_function(name: str, df: DataFrame) -> None:
    df.createOrReplaceTempView(f"{name}_source")
    df.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}()
        RETURNS TABLE RETURN SELECT * FROM {name}_source
    """)
