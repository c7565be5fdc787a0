"""Scale shuffle partition counts with data volume so that each task fits in memory."""

import math

from pyspark.sql import SparkSession

# This many narrow rows can be grouped or sorted in a few hundred megabytes without spilling.
ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for ``n_rows`` rows, with at least one partition per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))
