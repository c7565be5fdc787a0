"""Apply a Python function to a column in Arrow slices of bounded size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Converter = Callable[[pa.Array], pa.Array]


def map_arrow_slices(
    column: Column, converter_factory: Callable[[], Converter], return_type: str
) -> Column:
    """Apply a converter to each Arrow slice of ``column``, initializing it once per task.

    Memory usage scales with the slice size or the largest value, rather than the batch size. Spark
    keeps several off-heap copies of each batch, so this also sets a small Arrow batch size limit on
    the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    @F.arrow_udf(return_type)
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        converter = None
        for batch in batches:
            converter = converter or converter_factory()
            yield from map(converter, _iter_slices(batch))

    return convert_batches(column)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        midpoint = len(values) // 2
        yield from _iter_slices(values[:midpoint])
        yield from _iter_slices(values[midpoint:])
    elif len(values):
        yield values
