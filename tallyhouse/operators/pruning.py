"""Cheap filters that prune rows before a scan or shuffle, with no false negatives."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINS, _MAX_SPANS = 1024, 16

# A Bloom filter of at most this many 64-bit words is always safe to broadcast.
_MAX_FILTER_WORDS = 2_000_000
_KEYS_PER_WORD, _BITS_PER_KEY = 2, 3


def compute_value_ranges(df: DataFrame, column: str) -> list[tuple]:
    """Return a few inclusive ranges covering a column's non-null values, split at the widest gaps.

    With a single min-max range, one late-arriving row could force a scan of the entire history.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low == high or not isinstance(low, (int, date)):
        return [] if low is None else [(low, high)]
    value = F.col(column)
    if isinstance(low, date):
        normalized = F.datediff(value, F.lit(low)) / max(1, (high - low).days)
    else:
        normalized = (value.cast("double") - low) / float(high - low)
    bins = df.dropna(subset=[column]).groupBy(F.floor(normalized * _BINS))
    bounds = sorted(row[1:] for row in bins.agg(F.min(value), F.max(value)).collect())
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_SPANS - 1]), len(bounds)]
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in zip(splits, splits[1:])
    ]


def in_ranges(column: str, spans: list[tuple], margin_days: int = 0) -> Column:
    """Build a pushdown predicate for values in any span, widening date spans by ``margin_days``."""

    def shift_bound(bound, days: int) -> Column:
        return F.date_add(F.lit(bound), days) if days else F.lit(bound)

    predicates = [
        F.col(column).between(
            shift_bound(low, -margin_days), shift_bound(high, margin_days)
        )
        for low, high in spans
    ]
    return reduce(or_, predicates, F.lit(False))


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Keep rows whose ``key`` is among the ``n_keys`` keys in ``keys_df``, plus false positives.

    A blocked Bloom filter is applied in the scan task. The false positive rate is below 1% for up
    to eight million keys. Beyond that, the filter size stays fixed and the rate increases.
    """
    n_words = min(max(1, n_keys // _KEYS_PER_WORD), _MAX_FILTER_WORDS)
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", one, position) for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    join_condition = [
        word_index == F.col("_word"),
        F.col("_bits").bitwiseAND(key_mask) == key_mask,
    ]
    return df.join(F.broadcast(bloom_filter), join_condition, "left_semi")
