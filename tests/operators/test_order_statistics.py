import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frequent import find_frequent_values
from tallyhouse.operators.quantiles import exact_median, histogram_percentiles
from tallyhouse.operators.ranking import rank_top_n, with_global_rank, with_lazy_rank
from tests.support import assert_same_rows, collect_rows, settings


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(frame, accuracy):
    rng = random.Random(1)
    groups = {
        n: [rng.gauss(0, 1) for _ in range(n)]
        for n in (1, 2, 3, 4, 11, 100, 5000, 5001)
    }
    groups[0] = [1.0] * 500 + [2.0] * 500
    df = frame(
        "key int, x double", [(key, x) for key, xs in groups.items() for x in xs]
    )

    medians = exact_median(df.repartition(7), ["key"], "x", accuracy=accuracy)

    expected = [(key, len(xs), statistics.median(xs)) for key, xs in groups.items()]
    assert sorted(collect_rows(medians)) == sorted(expected)


def test_histogram_percentiles_match_nearest_rank_method(frame):
    rng = random.Random(2)
    groups = {
        n: sorted(rng.randrange(-3, 20) for _ in range(n or 5))
        for n in (None, 1, 2, 200)
    }
    df = frame("key int, x int", [(key, x) for key, xs in groups.items() for x in xs])
    expected = [
        (key, percentile, len(xs), xs[math.ceil(len(xs) * percentile / 100) - 1])
        for key, xs in groups.items()
        for percentile in (50, 99)
    ]
    assert_same_rows(
        histogram_percentiles(df, ["key"], "x", [50, 99]).collect(), expected
    )


def test_global_rank_and_running_sum_continue_across_partitions(spark, frame):
    rng = random.Random(3)
    rows = [(n, rng.choice([5, 5, rng.randrange(100)])) for n in range(1000)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    sums = list(itertools.accumulate(value for _, value in sorted_rows))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = with_global_rank(
            frame("id int, x int", rows), [F.desc("x"), F.asc("id")], "x"
        )
        actual = ranked.collect()

    expected = [(*row, n + 1, sums[n], sums[-1]) for n, row in enumerate(sorted_rows)]
    assert_same_rows(actual, expected)


def test_rank_top_n_returns_all_rows_when_fewer_than_n(frame):
    ranked = rank_top_n(
        frame("x int", [(1,), (None,), (3,)]), [F.desc_nulls_last("x")], 10
    )
    assert collect_rows(ranked) == [(1, 3), (2, 1), (3, None)]


@pytest.mark.parametrize("frequent_first", [True, False])
def test_frequent_values_meet_error_bounds_regardless_of_input_order(
    frame, frequent_first
):
    values = [-1] * 15_000 + [-2] * 2500 + [-3] * 1999 + list(range(30_501))
    df = frame(
        "x bigint", [(x,) for x in (values if frequent_first else reversed(values))]
    )

    actual = find_frequent_values(df, "x", min_share=0.05, tolerance=0.01).collect()

    assert {row.x for row in actual} == {-1, -2}
    for value, count, total in actual:
        assert total == len(values)
        assert abs(count - Counter(values)[value]) <= 0.005 * total


def test_lazy_rank_handles_dense_sparse_and_negative_ids(spark):
    mixed_id = F.when(F.col("id") % 2 == 0, F.xxhash64("id")).otherwise(
        F.col("id") * 100_000
    )
    df = spark.range(2_000).select(
        (F.col("id") % 3).alias("lead"), mixed_id.alias("id")
    )
    ranked = with_lazy_rank(df, "lead", "id").orderBy(F.desc("lead"), "id").collect()
    assert [row.rank for row in ranked] == list(range(1, 2_001))
