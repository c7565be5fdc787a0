"""Single-pass detection of frequent values (heavy hitters) using an approximate top-k sketch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The count error is at most 3.5 / sketch_size of the total row count, regardless of row order.
_SKETCH_ERROR_FACTOR = 3.5
# Merge sketches in two stages so that no task receives one from every input partition.
_MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, column: str, min_share: float, tolerance: float
) -> DataFrame:
    """Return frequent values with their estimated ``count`` and the exact ``total`` row count.

    Includes every value with a relative frequency of at least ``min_share``, and none below
    ``min_share - tolerance``. The count error is at most ``tolerance / 2`` of the total row count.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("The tolerance must lie between 0 and the least share")
    sketch_size = F.lit(math.ceil(_SKETCH_ERROR_FACTOR / (tolerance / 2)))
    max_candidates = F.lit(math.ceil(1 / (min_share - tolerance)))
    partial_sketches = (
        df.select(column, (F.spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), sketch_size
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Unlike a global aggregate, this yields no rows for empty input, where combining would fail.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_candidates
    )
    return (
        merged_sketch.select(F.inline(estimates), "total")
        .filter(F.col("count") >= F.col("total") * (min_share - tolerance / 2))
        .select(F.col("item").alias(column), "count", "total")
    )
