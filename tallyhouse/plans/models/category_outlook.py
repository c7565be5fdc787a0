"""Daily revenue forecast by product category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_day, is_before_day
from tallyhouse.functions.money import round_to_cents
from tallyhouse.plans.sales.lines import aggregate_line_totals, enrich_lines
from tallyhouse.sources.workspace import eager_checkpoint

_GOOD_DAY_PERCENTILE = 0.9
# F.percentile requires integer weights, so decay weights are scaled by this factor and rounded up.
_WEIGHT_SCALE = 10**9


def forecast_category_revenue(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    start: date,
    n_days: int,
    half_life_days: float = 21,
) -> DataFrame:
    """Return predicted and actual daily revenue per category for ``n_days`` from ``start``.

    Only categories with sales before ``start`` are included. The prediction is the median total
    revenue for the weekday times the category's mean share of it. Both are estimated from the full
    history, with weights that halve every ``half_life_days``. Daily shares are capped at an upper
    percentile before averaging, so a single very large order does not inflate the forecast.
    """
    end = start + timedelta(days=n_days)
    age_days = F.greatest(F.datediff(F.lit(start), "day"), F.lit(0))
    weight = F.ceil(_WEIGHT_SCALE * F.pow(F.lit(0.5), age_days / half_life_days))
    order_dates = orders.filter(is_before_day("order_date", end)).select(
        "order_id", to_day("order_date").alias("day")
    )
    enriched_lines = enrich_lines(lines, order_dates, products, categories)
    daily_totals = aggregate_line_totals(enriched_lines, "category_name", "day")
    daily_revenue = eager_checkpoint(
        daily_totals.select("category_name", "day", "revenue")
    )
    calendar = (
        daily_revenue.groupBy("category_name")
        .agg(F.min("day").alias("first_sale"))
        .filter(F.col("first_sale") < start)
        .withColumn(
            "day", F.explode(F.sequence("first_sale", F.lit(end - timedelta(days=1))))
        )
    )
    filled_revenue = (
        calendar.unionByName(daily_revenue, allowMissingColumns=True)
        .groupBy("category_name", "day", F.weekday("day").alias("weekday"))
        .agg(
            F.zeroifnull(F.sum("revenue")).alias("revenue"),
            F.min("first_sale").alias("first_sale"),
        )
        .filter(F.col("first_sale").isNotNull())
    )

    is_history = (F.col("day") >= F.col("first_sale")) & (F.col("day") < start)
    weekday_medians = (
        filled_revenue.filter(is_history)
        .groupBy("weekday", "day")
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("weekday")
        .agg(F.percentile("revenue", 0.5, weight).alias("usual"))
    )
    category_window = Window.partitionBy("category_name")
    share = F.col("share")
    positive_share = F.when(share > 0, share)
    share_cap = F.percentile(positive_share, _GOOD_DAY_PERCENTILE, weight).over(
        category_window
    )
    capped_share = F.when(share > share_cap, share_cap).otherwise(share)
    mean_share = F.try_divide(
        F.sum(F.col("tempered") * weight).over(category_window),
        F.sum(F.when(share.isNotNull(), weight)).over(category_window),
    )
    predicted = mean_share * F.col("usual")
    # The medians have one row per weekday, so they are safe to broadcast.
    return (
        filled_revenue.join(F.broadcast(weekday_medians), "weekday", "left")
        .withColumn("share", F.when(is_history, F.try_divide("revenue", "usual")))
        .withColumn("tempered", capped_share)
        .select(
            "category_name",
            "day",
            F.greatest(predicted, F.lit(0.0)).alias("predicted_revenue"),
            round_to_cents(F.col("revenue")).alias("actual_revenue"),
        )
        .filter(F.col("day") >= start)
    )
