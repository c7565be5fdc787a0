"""Operators for daily time series: tables with at most one row per key and calendar day.

Series length is bounded by the date range regardless of table size, so per-key windows are always
small. Aggregate raw observations to one row per key and day before using these operators.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import join_lookup


def forward_fill(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Add the columns of the latest series row for each row's key on or before its ``date_col``.

    Unmatched rows get nulls. The inputs are unioned and forward-filled to avoid a range join. All
    rows for a key are processed in one task, so use this for a few rows per key and date, and
    :func:`join_as_of` for larger inputs.
    """
    value_cols = [name for name in series.columns if name not in keys]
    points = series.select(
        *keys,
        F.col(series_date_col).alias(date_col),
        F.struct(*value_cols).alias("_point"),
    )
    is_input_row = F.col("_point").isNull()
    date_window = Window.partitionBy(*keys).orderBy(date_col, is_input_row)
    fill_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.unionByName(points, allowMissingColumns=True)
        .withColumn("_found", F.last("_point", ignorenulls=True).over(fill_window))
        .filter(is_input_row)
        .select(*df.columns, "_found.*")
    )


def get_values_as_of(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Return the series row in effect for each distinct key and date in ``df``, if one exists."""
    lookup_keys = df.select(*keys, date_col).dropna().distinct()
    return forward_fill(lookup_keys, series, keys, date_col, series_date_col).dropna(
        subset=[series_date_col]
    )


def join_as_of(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Left join each row to the series row in effect as of its ``date_col``.

    Each distinct key and date is looked up once and joined back with hot keys salted. Rows with a
    null key or date skip the shuffle. ``df`` is read several times, so materialize it first.
    """
    join_keys = [*keys, date_col]
    has_join_keys = reduce(and_, [F.col(name).isNotNull() for name in join_keys])
    keyed_df = df.filter(has_join_keys)
    joined_df = join_lookup(
        keyed_df,
        get_values_as_of(keyed_df, series, keys, date_col, series_date_col),
        join_keys,
        "left",
    )
    return joined_df.unionByName(df.filter(~has_join_keys), allowMissingColumns=True)


def fill_calendar(
    series: DataFrame,
    keys: Sequence[str],
    series_date_col: str,
    value_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Forward-fill to one row per key and ``report_date`` from ``start_date`` through ``end_date``.

    ``today`` is the value in effect on the report date. ``yesterday`` is the previous day's value,
    or null on the first day of a series. ``series_date_col`` is the effective date of ``today``.
    """
    date_window = Window.partitionBy(*keys).orderBy(series_date_col)
    intervals = series.withColumns(
        {
            "_before": F.lag(value_col).over(date_window),
            "_from": F.greatest(series_date_col, F.lit(start_date)),
            "_until": F.least(
                F.date_sub(F.lead(series_date_col).over(date_window), 1),
                F.lit(end_date),
            ),
        }
    ).filter(F.col("_from") <= F.col("_until"))
    is_effective_date = F.col("report_date") == F.col(series_date_col)
    return intervals.withColumn(
        "report_date", F.explode(F.sequence("_from", "_until"))
    ).select(
        *keys,
        "report_date",
        series_date_col,
        F.col(value_col).alias("today"),
        F.when(is_effective_date, F.col("_before"))
        .otherwise(F.col(value_col))
        .alias("yesterday"),
    )
