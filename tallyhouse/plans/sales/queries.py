"""Entry points for running the sales reports against a data directory.

Jobs that write output take an ``output_dir``, which defaults to a new shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import defaults
from tallyhouse.config import DELAY_THRESHOLD_DAYS, TOP_CUSTOMERS
from tallyhouse.plans.sales import (
    audit,
    baskets,
    bridge,
    changes,
    customers,
    facts,
    firms,
    prices,
    report,
    revenue,
    shipping,
    sketches,
    versions,
)
from tallyhouse.sources.tables import SALES_TABLES, read_table, read_tables
from tallyhouse.sources.workspace import new_scratch_path

CATEGORY_TABLES = ("order_details", "products", "categories")
ORDER_CATEGORY_TABLES = ("order_details", "order_headers", "products", "categories")
CUSTOMER_TABLES = ("customers", "order_headers", "order_details")
SHIPMENT_TABLES = ("order_headers", "customers")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by total revenue.

    Shows which categories contribute most to the business.
    """
    return revenue.revenue_by_category(*read_tables(spark, data_dir, *CATEGORY_TABLES))


def top_customers(
    spark: SparkSession, data_dir: str, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """List the top customers by lifetime value, with their most recent order date.

    Helps identify large accounts that have not ordered recently and need follow-up.
    """
    return customers.top_customers(*read_tables(spark, data_dir, *CUSTOMER_TABLES), n)


def delayed_orders(
    spark: SparkSession, data_dir: str, threshold_days: int = DELAY_THRESHOLD_DAYS
) -> DataFrame:
    """List all orders that shipped late, longest delay first.

    Serves as a priority list for customer service. Unshipped orders are excluded.
    """
    tables = read_tables(spark, data_dir, *SHIPMENT_TABLES)
    return shipping.delayed_orders(*tables, threshold_days).orderBy(
        *shipping.delay_sort_order()
    )


def sales_report(
    spark: SparkSession, data_dir: str, threshold_days: int = DELAY_THRESHOLD_DAYS
) -> DataFrame:
    """Return the union of the category revenue, top customer and delayed order reports.

    For consumers that need a single table; ``result_set`` and ``rank`` define the sort order.
    """
    report.register_result_functions(*read_tables(spark, data_dir, *SALES_TABLES))
    return report.call_sales_report(spark, threshold_days).stacked()


def sales_report_sql_call(
    spark: SparkSession, data_dir: str, threshold_days: int = 10
) -> DataFrame:
    """Register the full sales report as a SQL table function and call it with a threshold.

    Analysts then get all three results from ``SELECT * FROM sales_report(threshold => 10)``.
    """
    report.register_sales_report(*read_tables(spark, data_dir, *SALES_TABLES))
    return spark.sql(
        "SELECT * FROM sales_report(threshold => :days)", {"days": threshold_days}
    )


def sales_report_threshold_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``delayed_orders`` from SQL with default, named, negative and null thresholds.

    Analysts share one definition of a delay while choosing their own threshold.
    """
    report.register_delayed_orders(*read_tables(spark, data_dir, *SHIPMENT_TABLES))
    return spark.sql("""
        SELECT * FROM delayed_orders()
        UNION ALL SELECT * FROM delayed_orders(threshold => 10)
        UNION ALL SELECT * FROM delayed_orders(-5)
        UNION ALL SELECT * FROM delayed_orders(NULL)
    """)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's total before and after discounts.

    Use these amounts for invoice reconciliation. Freight is excluded.
    """
    return revenue.order_totals(
        *read_tables(spark, data_dir, "order_headers", "order_details")
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """List each category's top products by revenue, with their share of category revenue.

    Shows which categories depend on a few products.
    """
    return revenue.top_products_per_category(
        *read_tables(spark, data_dir, *CATEGORY_TABLES), n
    )


def category_revenue_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month revenue change for each category.

    Reveals growth and decline long before they affect the overall ranking.
    """
    tables = read_tables(spark, data_dir, *ORDER_CATEGORY_TABLES)
    return revenue.category_revenue_monthly_change(*tables)


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly category revenue changes into volume, price, discount and assortment effects.

    A decline caused by lower volume needs a different response than one caused by deeper discounts.
    """
    return bridge.build_revenue_bridge(
        *read_tables(spark, data_dir, *ORDER_CATEGORY_TABLES)
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_support: int = baskets.MIN_SUPPORT
) -> DataFrame:
    """Find product pairs that are frequently ordered together.

    A lift well above 1 suggests what to bundle, recommend or stock side by side.
    """
    return baskets.find_frequent_pairs(
        read_table(spark, data_dir, "order_details"), min_support
    )


def revenue_by_category_and_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by category and destination country, with all subtotals.

    Order counts are distinct at every level; summing the detail rows would double-count orders.
    """
    tables = read_tables(spark, data_dir, *ORDER_CATEGORY_TABLES)
    return revenue.revenue_by_category_and_country(*tables)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime value of every customer who has made a purchase.

    The top customers report contains the highest-value rows of this table.
    """
    tables = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    return customers.compute_lifetime_values(*tables).drop("country")


def top_customers_per_country(
    spark: SparkSession, data_dir: str, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """List each country's top customers by lifetime value, including ties.

    Shows regional teams the key accounts that a global ranking would miss.
    """
    return customers.top_customers_per_country(
        *read_tables(spark, data_dir, *CUSTOMER_TABLES), n
    )


def customer_value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top customers' share of total lifetime value.

    The cumulative share shows how exposed the business is to losing a few accounts.
    """
    return customers.compute_value_concentration(
        *read_tables(spark, data_dir, *CUSTOMER_TABLES)
    )


def customer_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the value of each monthly acquisition cohort over subsequent months.

    Shows whether newer cohorts become as valuable as earlier ones.
    """
    return customers.compute_cohort_value(
        *read_tables(spark, data_dir, *CUSTOMER_TABLES)
    )


def lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.NEXT_YEAR_START,
    quiet_days: int = 90,
) -> DataFrame:
    """List customers who have stopped ordering or have never ordered.

    Their historical value helps prioritize win-back efforts.
    """
    tables = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    return customers.lapsed_customers(*tables, as_of, quiet_days)


def customer_group_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value per firm by linking accounts that share a name or phone number.

    A firm that orders through several accounts would otherwise rank too low.
    """
    return firms.compute_group_values(*read_tables(spark, data_dir, *CUSTOMER_TABLES))


def customer_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts to firms by fuzzy matching on company name.

    Finds duplicate accounts that exact matching on name and phone number misses.
    """
    return firms.match_company_names(read_table(spark, data_dir, "customers"))


def top_customer_delays(
    spark: SparkSession,
    data_dir: str,
    n: int = TOP_CUSTOMERS,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
) -> DataFrame:
    """List late shipments to the top customers by lifetime value.

    These delays put the most revenue at risk.
    """
    tables = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    return shipping.top_customer_delays(*tables, n, threshold_days)


def overdue_open_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.OPEN_ORDERS_DATE,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
) -> DataFrame:
    """List orders that were overdue and still unshipped as of a given date.

    The delay report only covers shipped orders; these can still be expedited.
    """
    tables = read_tables(spark, data_dir, *SHIPMENT_TABLES, "order_details")
    return shipping.overdue_open_orders(*tables, as_of, threshold_days)


def delayed_revenue_by_category(
    spark: SparkSession, data_dir: str, threshold_days: int = DELAY_THRESHOLD_DAYS
) -> DataFrame:
    """Compute the share of each category's shipped revenue that was delayed.

    Highlights categories where supply problems delay orders.
    """
    tables = read_tables(spark, data_dir, *ORDER_CATEGORY_TABLES)
    return shipping.delayed_revenue_by_category(*tables, threshold_days)


def carrier_delay_scorecard(
    spark: SparkSession, data_dir: str, threshold_days: int = DELAY_THRESHOLD_DAYS
) -> DataFrame:
    """Report each carrier's monthly on-time performance.

    Supports carrier selection and contract negotiation.
    """
    return shipping.build_carrier_scorecard(
        read_table(spark, data_dir, "order_headers"), threshold_days
    )


def delay_threshold_sweep(
    spark: SparkSession, data_dir: str, max_threshold: int = 30
) -> DataFrame:
    """Count delayed orders at each threshold up to ``max_threshold``.

    Shows the impact of a stricter or looser shipping SLA before it is adopted.
    """
    return shipping.sweep_delay_thresholds(
        *read_tables(spark, data_dir, *SHIPMENT_TABLES), max_threshold
    )


def daily_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first: date = defaults.YEAR_START,
    last: date = defaults.YEAR_END,
    threshold_days: int = DELAY_THRESHOLD_DAYS,
) -> DataFrame:
    """Count open and overdue orders per carrier and day.

    A growing backlog is a leading indicator of delays.
    """
    orders = read_table(spark, data_dir, "order_headers")
    return shipping.compute_daily_backlog(orders, first, last, threshold_days)


def shipping_time_survival(
    spark: SparkSession, data_dir: str, as_of: date = defaults.YEAR_END
) -> DataFrame:
    """Estimate each route's survival curve: the probability an order is unshipped after N days.

    Open orders are included as censored observations; excluding them would favor slow carriers.
    """
    return shipping.estimate_shipping_survival(
        read_table(spark, data_dir, "order_headers"), as_of
    )


def approx_days_to_ship_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail percentiles of days to ship per carrier and destination.

    Helps set a realistic shipping SLA for each route.
    """
    return shipping.compute_days_to_ship_percentiles(
        read_table(spark, data_dir, "order_headers")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear on the most order lines.

    Runs in a single pass without shuffling the full product catalogue.
    """
    return sketches.estimate_best_sellers(read_table(spark, data_dir, "order_details"))


def approx_category_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly buyer sketches per category and use them to estimate distinct buyer counts.

    Distinct counts are not additive across months, but sketches can be merged for any period.
    """
    table = sketches.buyer_sketch_table(
        spark, output_dir or new_scratch_path(spark, "category-buyers")
    )
    tables = read_tables(spark, data_dir, *ORDER_CATEGORY_TABLES)
    table.replace(sketches.build_monthly_buyer_sketches(*tables))
    return sketches.estimate_buyers_per_period(table.read())


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile category revenue with customer revenue.

    The totals differ because each report silently drops a different set of unmatched lines.
    """
    return audit.revenue_reconciliation(*read_tables(spark, data_dir, *SALES_TABLES))


def line_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = prices.OUTLIER_FACTOR
) -> DataFrame:
    """List order lines priced far from their product's median, with their revenue impact.

    One mistyped price can move a customer into the top ten or change the category ranking.
    """
    return prices.find_price_outliers(
        read_table(spark, data_dir, "order_details"), factor
    )


def sales_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the sales tables that violate each integrity rule.

    Run this after a load to validate the data before the reports are used.
    """
    return audit.audit_integrity(*read_tables(spark, data_dir, *SALES_TABLES))


def order_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored orders and return their current state.

    Reports then reflect inserts, updates and deletes without a new extract.
    """
    table = changes.order_table(spark, output_dir or new_scratch_path(spark, "orders"))
    if not table.exists():
        changes.initialize_order_table(
            table, read_table(spark, data_dir, "order_headers")
        )
    changes.merge_order_changes(table, read_table(spark, data_dir, "order_changes"))
    return changes.read_current_orders(table)


def order_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored order history and return all order versions.

    Past sales and delay reports can then be reproduced after corrections and deletions.
    """
    table = versions.history_table(
        spark, output_dir or new_scratch_path(spark, "order-history")
    )
    if not table.exists():
        versions.initialize_history(table, read_table(spark, data_dir, "order_headers"))
    versions.merge_history_changes(table, read_table(spark, data_dir, "order_changes"))
    return versions.read_order_versions(table)


def sales_fact_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the denormalized sales fact table from the current orders and return its rows.

    The table is partitioned by month, so revenue reports need no joins and scan only the relevant
    months. Orphaned lines are quarantined.
    """
    lines, headers, *dimensions = read_tables(spark, data_dir, *SALES_TABLES)
    orders = changes.apply_order_changes(
        headers, read_table(spark, data_dir, "order_changes")
    )
    target_dir = output_dir or new_scratch_path(spark, "sales-facts")
    return facts.build_sales_facts(lines, orders, *dimensions, target_dir).read()


def customer_value_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh stored lifetime values from the change log and return the changed rows.

    Only changed orders are aggregated, and only customers whose metrics changed are written.
    """
    table = changes.customer_value_table(
        spark, output_dir or new_scratch_path(spark, "customer-values")
    )
    tables = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    if not table.exists():
        changes.store_customer_values(table, *tables)
    change_log = read_table(spark, data_dir, "order_changes")
    return changes.refresh_customer_values(table, *tables, change_log)
