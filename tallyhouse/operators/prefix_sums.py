"""Distributed prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.workspace import working_table


def with_prefix_sums(
    df: DataFrame, group_key: Column, order_by: Sequence[Column], **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum per ``group_key`` for each named expression in ``amounts``.

    Rows are range-partitioned by group and ``order_by``, so a large group spans many tasks. Each
    partition is summed locally and offset by the group's total from preceding partitions. Range
    boundaries are sampled, so the partitioned data is materialized immediately. The order of tied
    rows is unspecified.
    """
    partitioned_df = working_table(
        df.withColumns(
            {"_group": group_key, "_origin": F.spark_partition_id(), **amounts}
        )
        .repartitionByRange("_group", *order_by, "_origin")
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    frame = (Window.unboundedPreceding, -1)
    offset_window = Window.partitionBy("_group").orderBy("_range").rowsBetween(*frame)
    local_window = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(*frame)
    partition_key = F.struct("_range", "_group").alias("_part")

    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        partitioned_df.groupBy("_range", "_group")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            partition_key,
            F.count("*").over(offset_window).alias("_n_earlier"),
            F.struct(
                *[F.sum(name).over(offset_window).alias(name) for name in amounts]
            ).alias("_carry"),
        )
        .filter(F.col("_n_earlier") > 0)
    )
    prefix_sums = [
        (
            F.zeroifnull(F.col("_carry")[name])
            + F.zeroifnull(F.sum(name).over(local_window))
        ).alias(name)
        for name in amounts
    ]
    joined_df = partitioned_df.select("*", partition_key).join(
        F.broadcast(offsets), "_part", "left"
    )
    return joined_df.select(*df.columns, *prefix_sums)
