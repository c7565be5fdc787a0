import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import (
    MAX_BROADCAST_ROWS,
    HotKeys,
    join_lookup,
    join_aggregate,
)
from tests.support import assert_same_rows, get_executed_plan, settings

N_ROWS = 60_000
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with key 7 in a third of the rows and null in another third."""
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 7).when(remainder == 1, F.col("id") % 1000)
    return spark.range(N_ROWS, numPartitions=32).select(key.alias("key"))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.range(500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(spark, rows, labels, how):
    with settings(spark, LARGE_TABLE_SETTINGS):
        salted = join_lookup(rows, labels, ["key"], how)
        unsalted = rows.join(labels, "key", how)
        assert salted.columns == unsalted.columns
        row_counts = [
            df.groupBy(df.columns).count().collect() for df in (salted, unsalted)
        ]
        assert_same_rows(*row_counts)


def test_hot_and_null_keys_are_distributed_across_partitions(spark, rows, labels):
    def get_max_partition_size(df):
        return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())

    with settings(spark, LARGE_TABLE_SETTINGS):
        assert get_max_partition_size(rows.join(labels, "key", "left")) > N_ROWS / 3
        assert (
            get_max_partition_size(join_lookup(rows, labels, ["key"], "left"))
            < N_ROWS / 6
        )


def test_uniform_keys_are_not_salted(spark, labels):
    uniform_df = spark.range(N_ROWS).toDF("key")
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert "_salt" not in get_executed_plan(
            join_lookup(uniform_df, labels, ["key"])
        )


def test_join_is_salted_only_when_its_join_key_is_skewed(spark, rows, labels):
    indexed_df = rows.withColumn("serial", F.monotonically_increasing_id())
    with settings(spark, LARGE_TABLE_SETTINGS):
        hot_keys = HotKeys(indexed_df, ["serial"], ["key"])
        joined_on_serial = join_lookup(
            indexed_df, labels.toDF("serial", "label"), ["serial"], origin=hot_keys
        )
        assert "_salt" not in get_executed_plan(joined_on_serial)
        assert "_salt" in get_executed_plan(
            join_lookup(indexed_df, labels, ["key"], origin=hot_keys)
        )


def test_empty_input_returns_no_rows(spark, rows, labels):
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert join_lookup(rows.filter("key < 0"), labels, ["key"]).isEmpty()


def test_small_lookup_table_is_joined_without_shuffle(rows, labels):
    assert "hashpartitioning" not in get_executed_plan(
        join_lookup(rows, labels, ["key"])
    )


@pytest.mark.parametrize(
    "n_keys, broadcast", [(500, True), (MAX_BROADCAST_ROWS + 1, False), (None, False)]
)
def test_aggregate_is_broadcast_only_if_known_to_be_small(
    spark, rows, labels, n_keys, broadcast
):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_executed_plan(join_aggregate(rows, labels, ["key"], n_keys=n_keys))
    assert ("BroadcastHashJoin" in plan) == broadcast


def test_aqe_splits_skewed_partition_in_aggregate_join(spark, rows):
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    wide_df = rows.withColumn("payload", F.sha2(F.rand(1).cast("string"), 256))
    with settings(spark, LARGE_TABLE_SETTINGS | skew_join_settings):
        assert "skew=true" in get_executed_plan(
            join_aggregate(wide_df, rows.groupBy("key").count(), ["key"])
        )
