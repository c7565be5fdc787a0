"""Streaming readers for landing files and incremental micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import is_directory
from tallyhouse.sources.tables import SCHEMAS, loaded_table, read_table, table_path

# Split a backlog into micro-batches of about this size to limit reprocessing after a failure.
MAX_BYTES_PER_BATCH = 256 * 2**30


def read_landing_stream(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet or JSON Lines files from ``path`` using the schema of ``table``."""
    return (
        spark.readStream.format(file_format)
        .schema(SCHEMAS[table])
        .option("mode", "FAILFAST")
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        # By default, Spark ignores files more than a week older than the newest file seen.
        .option("maxFileAge", "36500d")
        .load(path)
    )


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a file stream."""
    path = table_path(data_dir, table)
    if loaded_table(spark, data_dir, table).exists():
        raise ValueError(
            f"{path} is replaced by every load, so it cannot be read as a stream"
        )
    if not is_directory(spark, path):
        # The streaming source rejects a single-file path but accepts a glob matching only that file.
        # A glob can also match nothing, so check that the file exists with a batch read first.
        read_table(spark, data_dir, table)
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return read_landing_stream(spark, path, table)


def process_new_files(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    output_mode: str = "append",
) -> None:
    """Process all files that arrived since the last checkpoint in ``job_dir``, then return."""
    (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
