"""Distributed ranking and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.workspace import eager_checkpoint


def rank_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows sorted by ``order_by``, with a leading 1-based ``rank`` column.

    Each task keeps only its local top ``n``, and the window runs over just the final ``n`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*").orderBy("rank")
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], running_sum_of: str | None = None
) -> DataFrame:
    """Add a 1-based global ``rank`` without shuffling all rows to a single partition.

    Rows are range-partitioned by ``order_by``, which must break all ties. Each partition is
    numbered locally and offset by the row count of preceding partitions. Range boundaries are
    sampled, so the partitioned data is checkpointed eagerly. If given, ``running_sum_of`` must name
    a non-null column, whose ``running_sum`` and ``grand_total`` are also added.
    """
    partitioned_df = eager_checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    amount = F.col(running_sum_of) if running_sum_of else F.lit(0)

    # One row per shuffle partition: small enough for an unpartitioned window and a broadcast.
    partition_stats = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("n"),
        F.min("_place").alias("start"),
        F.sum(amount).alias("amount"),
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        "_range",
        (F.zeroifnull(F.sum("n").over(offset_window)) - F.col("start") + 1).alias(
            "_shift"
        ),
        F.zeroifnull(F.sum("amount").over(offset_window)).alias("_sum_before"),
        F.sum("amount").over(total_window).alias("grand_total"),
    )

    new_cols = [(F.col("_place") + F.col("_shift")).alias("rank")]
    if running_sum_of:
        local_sum = F.sum(amount).over(Window.partitionBy("_range").orderBy("_place"))
        new_cols += [
            (F.col("_sum_before") + local_sum).alias("running_sum"),
            F.col("grand_total"),
        ]
    return partitioned_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, *new_cols
    )


def with_lazy_rank(df: DataFrame, score_col: str, id_col: str) -> DataFrame:
    """Add a 1-based ``rank`` by descending ``score_col``, breaking ties by the unique ``id_col``.

    The score must be non-null and low-cardinality. Unlike :func:`with_global_rank`, this
    materializes nothing, so it can be used in a view. Rows are numbered within buckets of
    consecutive IDs, and a second pass over only the ranking columns computes the bucket sizes. No
    window partition exceeds a few million rows, regardless of the ID distribution.
    """
    bucket_cols = {f"_block_{bits}": -F.shiftright(id_col, bits) for bits in (44, 22)}
    levels = [score_col, *bucket_cols]
    bucketed_df = df.withColumns(bucket_cols)
    bucket_sizes = bucketed_df.groupBy(*levels).agg(F.count("*").alias("_n"))
    offsets = _with_rank_offsets(bucket_sizes, levels, len(levels), "_n").select(
        *levels, "_n_before"
    )
    local_rank = F.row_number().over(Window.partitionBy(*levels).orderBy(id_col))
    ranked_df = bucketed_df.withColumn("_place", local_rank).join(offsets, levels)
    return ranked_df.select(
        *df.columns, (F.col("_n_before") + F.col("_place")).alias("rank")
    )


def _with_rank_offsets(
    buckets: DataFrame, levels: list[str], depth: int, size_col: str
) -> DataFrame:
    """Recursively sum ``size_col`` over all higher-ranked buckets, reading ``buckets`` only once.

    The first bucket in each group passes the group total to the parent level and receives the
    group's offset. The others have a null size at that level and get their own window partitions.
    """
    *parent_levels, current_level = levels[:depth]
    size = F.col(size_col)
    offset_col = f"{size_col}_before"
    total_col = f"{size_col}_total"
    window = Window.partitionBy(
        *parent_levels, F.when(size.isNull(), F.struct(*levels))
    )
    offsets = buckets.withColumn(
        offset_col, F.sum(size).over(window.orderBy(F.desc(current_level))) - size
    )
    if not parent_levels:
        return offsets
    offsets = offsets.withColumn(
        total_col, F.when(F.col(offset_col) == 0, F.sum(size).over(window))
    )
    offsets = _with_rank_offsets(offsets, levels, depth - 1, total_col)
    return offsets.withColumn(
        offset_col, F.col(offset_col) + F.max(f"{total_col}_before").over(window)
    )
