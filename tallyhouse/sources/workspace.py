"""Checkpoints and scratch tables on storage that all executors share and that survives their loss."""

import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly so that later actions all see the same rows and partitions."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back.

    Iterative jobs use this rather than a checkpoint: a checkpoint inherits its plan's size
    estimate, which compounds with every join, whereas files give the optimizer their actual size.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def working_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table in the checkpoint directory and read it back."""
    return materialize_to_parquet(df, new_scratch_path(df.sparkSession, prefix))


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-")
