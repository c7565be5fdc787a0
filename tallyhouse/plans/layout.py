"""Copy a data directory into a bucketed and partitioned layout optimized for the reports.

Most sales reports join or group order lines by order, and most rate reports operate per series.
Bucketing performs that shuffle once, at write time. The daily report reads a single run date, so it
benefits from partition pruning.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tallyhouse.operators.lookup import HotKeys
from tallyhouse.sources.buckets import write_bucketed
from tallyhouse.sources.tables import SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)

BUCKET_COLUMNS = {
    "order_headers": ("order_id",),
    "order_details": ("order_id",),
    "rate_history": ("feed_id", "currency"),
}
PARTITION_COLUMNS = {"rate_responses": "run_date"}


def optimize_table_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    n_buckets: int,
    table_names: Iterable[str] = tuple(SCHEMAS),
) -> None:
    """Copy tables to the new data directory ``output_dir``, bucketed or partitioned as configured.

    Each bucket is read by a single task, so a table with a hot key large enough to fill a bucket is
    copied unbucketed. Its reports can then still distribute that key across tasks.
    """
    for name in table_names:
        df = read_table(spark, data_dir, name)
        path = table_path(output_dir, name)
        bucket_cols = BUCKET_COLUMNS.get(name)
        if bucket_cols and HotKeys(df, bucket_cols, n_tasks=n_buckets).salts:
            log.warning("%s has a hot key and is not bucketed", name)
            bucket_cols = None
        if bucket_cols:
            write_bucketed(df, path, bucket_cols, n_buckets)
        elif partition_col := PARTITION_COLUMNS.get(name):
            df.hint("rebalance", partition_col).write.partitionBy(
                partition_col
            ).parquet(path)
        else:
            df.write.parquet(path)
