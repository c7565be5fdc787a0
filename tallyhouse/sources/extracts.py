"""Lossless CSV export and import of tables.

The dialect is RFC 4180 with LF or CRLF line endings, UTF-8 encoding and a header row. An empty
field is null and ``""`` is the empty string. Timestamps are ISO 8601 without a time zone.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped before a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_NTZ_PATTERN = r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?\z"


def write_extract(df: DataFrame, path: str) -> None:
    """Export ``df`` to a new directory of CSV files with LF line endings."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.csv(path, lineSep="\n")


def read_extract(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV extract. A header or value that does not match ``schema`` fails the job.

    The line ending is detected from the header. Large files are split across tasks unless a
    parallel scan finds a line break inside quotes, which makes a file non-splittable.
    """
    fields = StructType.fromDDL(schema).fields
    lines = spark.read.text(path, lineSep="\n")
    is_crlf = any(header.value.endswith("\r") for header in lines.take(1))
    has_string_fields = any(isinstance(field.dataType, StringType) for field in fields)
    quoted_lines = lines.filter(F.col("value").contains('"'))
    unbalanced_lines = quoted_lines.filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
    raw_df = spark.read.options(
        **_CSV_OPTIONS,
        # An explicit separator stops the reader from rewriting carriage returns in quoted text.
        lineSep="\r\n" if is_crlf else "\n",
        multiLine=has_string_fields and not unbalanced_lines.isEmpty(),
        mode="FAILFAST",
        enforceSchema=False,
        # Spark also reads "" as null, unless nullValue is a sentinel that never occurs in the data.
        nullValue=uuid.uuid4().hex,
    ).csv(
        path,
        schema=StructType([StructField(field.name, StringType()) for field in fields]),
    )
    return raw_df.select(*[_cast_strict(field).alias(field.name) for field in fields])


def _cast_strict(field: StructField) -> Column:
    """Cast a field to its type or fail. Spark's CSV parser would silently round excess digits."""
    text = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return text
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, DecimalType):
        value = F.when(
            text.rlike(rf"\A[+-]?\d*(\.\d{{0,{field.dataType.scale}}}0*)?\z"), value
        )
    elif isinstance(field.dataType, TimestampNTZType):
        value = F.when(text.rlike(_TIMESTAMP_NTZ_PATTERN), value)
    error_prefix = F.lit(
        f"Value does not fit {field.name} {field.dataType.simpleString()}: "
    )
    return F.when(
        text.isNotNull(), F.coalesce(value, F.raise_error(F.concat(error_prefix, text)))
    )
