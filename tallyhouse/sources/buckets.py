"""Bucketed Parquet tables, which avoid a shuffle in joins and aggregations on the bucket key.

Spark keeps bucketing metadata only in its catalog. A marker file records the bucket spec so that
any session can re-register the table, with or without a persistent metastore.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import add_marker, list_markers, qualify_path


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write ``df`` to a new directory, as one sorted file per bucket."""
    path = qualify_path(df.sparkSession, path)
    bucket_spec = "-".join([str(n_buckets), *keys])
    writer = (
        df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).sortBy(*keys)
    )
    writer.saveAsTable(_catalog_name(path, bucket_spec), format="parquet", path=path)
    add_marker(df.sparkSession, path, "buckets", bucket_spec)


def read_bucketed(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read ``path`` as a bucketed table, or return ``None`` if it was not written as one."""
    bucket_specs = list_markers(spark, path, "buckets")
    if not bucket_specs:
        return None
    path = qualify_path(spark, path)
    table_name = _catalog_name(path, bucket_specs[0])
    n_buckets, *keys = bucket_specs[0].split("-")
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet
        CLUSTERED BY ({", ".join(keys)}) INTO {n_buckets} BUCKETS LOCATION :path
        """,
        {"path": path},
    )
    return spark.table(table_name)


def _catalog_name(path: str, bucket_spec: str) -> str:
    return (
        "tallyhouse_"
        + hashlib.sha256(f"{path}/{bucket_spec}".encode()).hexdigest()[:16]
    )
