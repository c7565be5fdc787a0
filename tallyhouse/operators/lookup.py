"""Skew-aware joins between a large DataFrame and a lookup table with one row per key.

A shuffle sends all rows for a key to one task. When the rows cannot be pre-aggregated, these
operators stop a hot key, such as a best-selling product or dominant customer, causing a straggler.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frequent import find_frequent_values

# Aggregates hold a few numbers per key, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Fraction of rows sampled to detect hot keys. It affects only task balance, never the result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# Minimum row fraction for a key to count as hot, which caps the hot keys at about a thousand.
_MIN_HOT_KEY_FRACTION = 0.002


class HotKeys:
    """Lazily detects the hot values of several join keys in a single pass over a DataFrame."""

    def __init__(
        self, df: DataFrame, *keys: Sequence[str], n_tasks: int | None = None
    ) -> None:
        self.rows = df
        self._keys = [list(join_key) for join_key in keys]
        self._n_tasks = n_tasks or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    @cached_property
    def salts(self) -> dict[int, int]:
        """Salt counts by key hash, for values frequent enough to fill a task on their own."""
        n_keys, n_tasks = len(self._keys), self._n_tasks
        min_share = max(1 / n_tasks, _MIN_HOT_KEY_FRACTION) / n_keys
        hashes = self.rows.select(
            F.array(*map(self.hash_of, self._keys)).alias("hashes")
        )
        sampled = hashes.sample(_SAMPLE_FRACTION, seed=1).select(
            F.explode("hashes").alias("key")
        )
        return {
            key_hash: math.ceil(2 * n_tasks * n_keys * count / total)
            for key_hash, count, total in find_frequent_values(
                sampled, "key", min_share, min_share / 2
            ).collect()
            if count >= _MIN_SAMPLED_ROWS
        }

    def salts_of(self, join_key: Sequence[str]) -> dict[int, int]:
        """Return one join key's salt counts, so a join is not salted for another key's skew."""
        n_keys = len(self._keys)
        key_index = self._keys.index(list(join_key))
        return {
            key_hash: n
            for key_hash, n in self.salts.items()
            if key_hash % n_keys == key_index
        }

    def hash_of(self, join_key: Sequence[str]) -> Column:
        """Hash a join key's value so that the hash modulo the number of keys is the key's index."""
        n_keys = len(self._keys)
        key_index = self._keys.index(list(join_key))
        return F.shiftrightunsigned(F.xxhash64(*join_key), n_keys) * n_keys + key_index


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` of any size using an inner, left, semi or anti join.

    Tables within the session's broadcast threshold use a plain join. Otherwise hot keys are
    salted: their rows are spread across tasks in proportion to the key's frequency, and the
    matching lookup row is replicated for each salt. The salt is derived from the source partition
    ID, so it also distributes duplicate rows and is deterministic across task retries.

    Detecting hot keys requires a scan of the key columns. If ``df`` is expensive to compute, pass
    the materialized table its keys come from as ``origin``. Joins given the same ``HotKeys``
    instance share one scan.
    """
    if not isinstance(origin, HotKeys):
        origin = HotKeys(df if origin is None else origin, keys)
    salt_counts = (
        {}
        if _is_broadcastable(lookup_df) or _is_broadcastable(origin.rows)
        else origin.salts_of(keys)
    )
    if not salt_counts:
        return df.join(lookup_df, list(keys), how)

    key_hash = origin.hash_of(keys)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    n_salts = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_keys: int | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to an aggregate when ``df`` is too expensive to compute twice.

    If ``n_keys`` is given and small enough, the aggregate is broadcast and ``df`` is not shuffled.
    Otherwise adaptive query execution (AQE) splits the skewed partitions. AQE requires both join
    sides to come directly from a shuffle, which an aggregate already partitioned by the join key
    does not; the rebalance hint adds that shuffle.
    """
    can_broadcast = n_keys is not None and n_keys <= MAX_BROADCAST_ROWS
    hinted_df = F.broadcast(agg_df) if can_broadcast else agg_df.hint("rebalance")
    return df.join(hinted_df, list(keys), how)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
