"""Revenue bridge: a breakdown of each category's month-over-month revenue change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_month_start
from tallyhouse.functions.money import (
    is_unpriced,
    line_gross,
    line_revenue,
    round_to_cents,
)
from tallyhouse.operators.lookup import join_lookup

# Wide enough for any product's monthly total, and narrow enough to avoid precision loss below.
_AMOUNT_TYPE = "decimal(26,6)"


def build_revenue_bridge(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return previous and current revenue and four bridge effects per category and month with sales.

    For products sold in both months, the volume effect is the quantity change at the previous
    month's mean price, the price effect is the remaining change in gross revenue, and the discount
    effect is the change due to discounts. The range effect is the change from all other products.
    """
    order_months = orders.select(
        "order_id", to_month_start("order_date").alias("month")
    ).dropna()
    monthly_sales = (
        join_lookup(
            lines.filter(~is_unpriced()), order_months, ["order_id"], origin=lines
        )
        .groupBy("product_id", "month")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(line_gross()).cast(_AMOUNT_TYPE).alias("gross"),
            F.sum(line_revenue()).cast(_AMOUNT_TYPE).alias("net"),
        )
    )
    metrics = F.struct("quantity", "gross", "net").alias("figures")
    current_and_next_month = F.posexplode(
        F.array("month", F.add_months("month", 1))
    ).alias("age", "month")
    month_over_month = (
        monthly_sales.select("product_id", metrics, current_and_next_month)
        .repartition("product_id")
        .groupBy("product_id", "month")
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("figures"))).alias("now"),
            F.max(F.when(F.col("age") == 1, F.col("figures"))).alias("before"),
        )
    )

    def compute_delta(metric: str) -> Column:
        return F.zeroifnull(f"now.{metric}") - F.zeroifnull(f"before.{metric}")

    sold_in_both_months = (F.zeroifnull("now.quantity") > 0) & (
        F.zeroifnull("before.quantity") > 0
    )
    volume_effect = compute_delta("quantity") * _mean_price(
        F.col("before.gross"), F.col("before.quantity")
    )
    amounts = {
        "previous_revenue": F.col("before.net"),
        "revenue": F.col("now.net"),
        "volume_effect": F.when(sold_in_both_months, volume_effect),
        "price_effect": F.when(
            sold_in_both_months,
            compute_delta("gross") - volume_effect.cast(_AMOUNT_TYPE),
        ),
        "discount_effect": F.when(
            sold_in_both_months, compute_delta("net") - compute_delta("gross")
        ),
        "range_effect": F.when(~sold_in_both_months, compute_delta("net")),
    }
    totals = [
        round_to_cents(F.zeroifnull(F.sum(value))).alias(name)
        for name, value in amounts.items()
    ]
    return (
        month_over_month.join(
            join_lookup(products, categories, ["category_id"]), "product_id"
        )
        .groupBy("category_name", "month")
        .agg(F.count("now").alias("n_products"), *totals)
        .filter(F.col("n_products") > 0)
        .drop("n_products")
    )


def _mean_price(gross: Column, quantity: Column) -> Column:
    """Compute the mean unit price to four decimal places, rounding half away from zero.

    Uses integer division because decimal division would cause double rounding.
    """
    scaled_price = F.call_function(
        "div", F.abs(gross) * 20_000 + quantity, quantity * 2
    )
    return (
        F.when(gross < 0, -scaled_price).otherwise(scaled_price) * F.expr("0.0001BD")
    ).cast("decimal(18,4)")
