from pyspark.sql import functions as F

from tallyhouse.operators.prefix_sums import with_prefix_sums
from tests.support import collect_rows, settings


def test_prefix_sums_carry_over_when_group_spans_partitions(spark, frame):
    groups = ["hot", "hot", "hot", None, "a", "z"]
    rows = [(groups[n % 6], n, None if n % 11 == 0 else n % 7) for n in range(600)]
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_partition_conf):
        df = frame("g string, n int, v int", rows)
        summed = with_prefix_sums(
            df, F.col("g"), [F.col("n")], total=F.col("v"), at=F.lit(1)
        )
        actual = sorted(collect_rows(summed, "n", "total", "at"))
    prefixes = [
        [v or 0 for key, _, v in rows[:n] if key == group] for group, n, _ in rows
    ]
    assert actual == [
        (n, sum(values), len(values)) for n, values in enumerate(prefixes)
    ]
