"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(named(name), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without lambdas in ``func`` re-evaluating ``value`` per element."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid collisions with ``temp_columns``."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack_columns(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``new_columns``, replacing columns of the same name."""
    names = df.schema["row"].dataType.names
    new_names = {name.lower(): name for name in new_columns}
    input_columns = {
        new_names.get(name.lower(), name): F.col("row")[name] for name in names
    }
    return df.select(*_alias_columns(input_columns | new_columns))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
