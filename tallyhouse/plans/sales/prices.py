"""Detect order lines with likely price entry errors and measure their revenue impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_to_cents
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.pruning import apply_bloom_filter
from tallyhouse.operators.quantiles import exact_median
from tallyhouse.sources.workspace import working_table

# Half the 10x error from a misplaced decimal point, and well above any normal price change.
OUTLIER_FACTOR = 5


def find_price_outliers(lines: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's median.

    ``usual_price`` is that median. ``excess_revenue`` is the line's revenue minus its revenue at
    the median price, or null if it has no revenue. Only positive prices are considered, so free
    items are not outliers. Lines are not deduplicated, either for the median or in the result.

    A first pass finds products whose price range is wide enough to contain an outlier. Only their
    lines, plus a few Bloom filter false positives, are shuffled.
    """
    if factor <= 1:
        raise ValueError(f"A factor must be above 1, got {factor}")
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    priced_lines = lines.filter(price > 0)
    price_spreads = priced_lines.groupBy("product_id").agg(
        (F.max(price) > factor * F.min(price)).alias("wide")
    )
    candidate_products = working_table(price_spreads.filter("wide"), "suspect-products")
    candidate_lines = working_table(
        apply_bloom_filter(
            priced_lines, candidate_products, "product_id", candidate_products.count()
        ),
        "suspect-lines",
    )
    medians = exact_median(candidate_lines, ["product_id"], "unit_price").select(
        "product_id", F.col("median").cast("decimal(13,5)").alias("usual_price")
    )
    excess_revenue = (
        (price - median_price) * F.col("quantity") * (1 - F.col("discount"))
    )
    return (
        join_lookup(
            candidate_lines, working_table(medians, "usual-prices"), ["product_id"]
        )
        .filter((price > factor * median_price) | (factor * price < median_price))
        .select(
            *lines.columns,
            median_price,
            round_to_cents(excess_revenue, 24).alias("excess_revenue"),
        )
    )
