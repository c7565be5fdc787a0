"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key.

    The version must be non-null, and rows with the same key and version must be exact duplicates.
    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = [F.max_by(name, version_col).alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
