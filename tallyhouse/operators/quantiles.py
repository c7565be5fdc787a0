"""Exact order statistics for groups too large to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import join_aggregate


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n_keys: int | None = None,
    accuracy: int = 500,
) -> DataFrame:
    """Return each key's count ``n`` and exact ``median``, averaging the middle two for even ``n``.

    Spark's built-in ``median`` buffers all of a group's values in one task. Here, a mergeable
    sketch first finds bounds around the median. A second pass clamps values to those bounds, which
    preserves the middle values and lets the rest be aggregated before the shuffle. About
    ``4 / accuracy`` of a group's values still need sorting. Higher accuracy reduces this, but
    enlarges the sketch that every task sends for each group.

    Keys and values must be non-null. ``n_keys`` is an optional upper bound on the number of groups.
    """
    margin = 2 / accuracy
    bounds = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    bounds_df = df.groupBy(*keys).agg(bounds[0].alias("_low"), bounds[1].alias("_high"))
    clamped = F.least(F.greatest(value_col, "_low"), "_high")
    # Grouping by a struct avoids relying on the join's partitioning, so AQE can split hot keys.
    counts = (
        join_aggregate(df, bounds_df, keys, n_keys=n_keys)
        .groupBy(F.struct(*keys).alias("_key"), clamped.alias(value_col))
        .count()
    )
    cumulative_df = _with_cumulative_counts(counts, ["_key"], value_col)
    lower = F.min(F.when(F.col("_last") * 2 >= F.col("n"), F.col(value_col)))
    upper = F.min(F.when(F.col("_last") * 2 > F.col("n"), F.col(value_col)))
    median = F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
    return (
        cumulative_df.groupBy("_key")
        .agg(F.max("n").alias("n"), median.alias("median"))
        .select("_key.*", "n", "median")
    )


def histogram_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the count ``n`` and the nearest-rank value for each key and ``percentile``.

    Intended for non-null, low-cardinality columns such as day counts, where a histogram is exact as
    well as smaller and cheaper to merge than a quantile sketch.
    """
    cumulative_df = _with_cumulative_counts(
        df.groupBy(*keys, value_col).count(), keys, value_col
    )
    scaled_rank = F.col("n") * F.col("percentile")
    n_below = F.col("_last") - F.col("count")
    return (
        cumulative_df.withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter((n_below * 100 < scaled_rank) & (scaled_rank <= F.col("_last") * 100))
        .select(*keys, "percentile", "n", value_col)
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group size ``n`` and each value's cumulative count ``_last`` to a histogram."""
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_last": F.sum("count").over(running_window),
            "n": F.sum("count").over(group_window),
        }
    )
