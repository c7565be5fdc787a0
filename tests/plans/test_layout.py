import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tallyhouse.plans.layout import optimize_table_layout
from tallyhouse.sources.tables import read_table, table_path
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def arranged_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("it's arranged"))
    optimize_table_layout(spark, small_dir, output_dir, n_buckets=3)
    # Drop the tables to simulate a new session, which starts with an empty catalog.
    for table in spark.catalog.listTables(pattern="tallyhouse_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return output_dir


def test_run_date_filter_uses_partition_pruning(spark, arranged_dir):
    filtered_df = read_table(spark, arranged_dir, "rate_responses").filter(
        "run_date = '2024-08-13'"
    )
    assert re.search(
        r"PartitionFilters: [^\]]*2024-08-13", get_executed_plan(filtered_df)
    )


def test_existing_table_is_not_overwritten(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "order_details")
    lines.write.parquet(table_path(tmp_path, "order_details"))
    with pytest.raises(AnalysisException):
        optimize_table_layout(spark, small_dir, str(tmp_path), 3, ["order_details"])


def test_table_with_hot_key_is_not_bucketed(spark, medium_dir, tmp_path):
    lines = read_table(spark, medium_dir, "order_details")
    skewed_id = F.when(F.col("order_id") % 3 == 0, 1).otherwise(F.col("order_id"))
    lines.withColumn("order_id", skewed_id).write.parquet(
        table_path(tmp_path, "order_details")
    )

    optimize_table_layout(
        spark, str(tmp_path), f"{tmp_path}/arranged", 16, ["order_details"]
    )

    optimized_df = read_table(spark, f"{tmp_path}/arranged", "order_details")
    assert optimized_df.count() == lines.count()
    assert "Exchange" in get_executed_plan(optimized_df.groupBy("order_id").count())
