from datetime import date

from pyspark.sql import functions as F

from tallyhouse.operators import pruning
from tallyhouse.operators.pruning import (
    in_ranges,
    apply_bloom_filter,
    compute_value_ranges,
)


def test_late_arriving_row_gets_separate_range_and_nulls_are_ignored(frame):
    days = frame("day date", [("2023-01-05",), (None,), ("2024-06-01",)])
    assert compute_value_ranges(days, "day") == [
        (date(2023, 1, 5),) * 2,
        (date(2024, 6, 1),) * 2,
    ]
    assert compute_value_ranges(days.filter("day IS NULL"), "day") == []


def test_bounded_number_of_ranges_covers_all_sparse_values(spark):
    ids = spark.range(3_000).select(F.xxhash64("id").alias("id"))
    ranges = compute_value_ranges(ids, "id")
    assert len(ranges) == 16 and ids.filter(in_ranges("id", ranges)).count() == 3_000


def test_bloom_filter_keeps_all_matches_with_few_false_positives_until_full(
    spark, monkeypatch
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 20)
    uncapped_df = apply_bloom_filter(df, keys_df, "id", 5_000)
    monkeypatch.setattr(pruning, "_MAX_FILTER_WORDS", 300)
    capped_df = apply_bloom_filter(df, keys_df, "id", 5_000)
    assert (
        keys_df.subtract(uncapped_df).isEmpty()
        and keys_df.subtract(capped_df).isEmpty()
    )
    assert uncapped_df.count() < 5_500 < capped_df.count() < 30_000
