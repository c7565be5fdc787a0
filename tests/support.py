"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS, table_path


def make_arrow_table(
    schema: str, rows: Sequence[tuple], columns: str | None = None
) -> pa.Table:
    """Build an Arrow table with a DDL schema. Dates and decimals may be strings; omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    column_values = dict(
        zip(columns.split() if columns else arrow_schema.names, zip(*rows, strict=True))
    )

    def build_column(field: pa.Field) -> pa.Array:
        values = column_values.get(field.name, [None] * len(rows))
        if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
            strings = [None if value is None else str(value) for value in values]
            return pa.array(strings, pa.string()).cast(field.type)
        return pa.array(values, field.type)

    return pa.table(
        [build_column(field) for field in arrow_schema], schema=arrow_schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving result order."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def simulate_crash(after: int = 0):
    """Patch ``StoredTable.publish`` to allow ``after`` commits, then raise before publishing the next."""
    original_publish = StoredTable.publish
    allowed_commits = iter(range(after))

    def publish_or_raise(table: StoredTable, commit) -> None:
        if next(allowed_commits, None) is None:
            raise OSError("power cut")
        original_publish(table, commit)

    return mock.patch.object(StoredTable, "publish", publish_or_raise)


def connect_duckdb(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        parquet_glob = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{parquet_glob}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as running ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert sorted(result_df.columns) == sorted(expected.columns)
    aligned = expected.select(*[f'"{name}"' for name in result_df.columns])
    assert_same_rows(result_df.collect(), aligned.fetchall())


def assert_expected_rows(
    result_df: DataFrame, columns: str, expected: Iterable[tuple]
) -> None:
    """Assert that the given columns match hand-computed rows, comparing dates and timestamps as strings."""

    def normalize_row(row: tuple) -> tuple:
        values = (str(value) if isinstance(value, date) else value for value in row)
        return tuple(
            float(value) if type(value) in (int, Decimal) else value for value in values
        )

    assert_same_rows(
        map(normalize_row, collect_rows(result_df, *columns.split())),
        map(normalize_row, expected),
    )


def capture_executed_plans(
    spark: SparkSession, build_query: Callable[[], DataFrame]
) -> str:
    """Run a query and return the physical plans that scan files, including those of intermediate writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList(
            max(0, status_store.executionsCount() - 50), 50
        )
        executions = map(recent.apply, range(recent.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    previous_plans = get_recent_plans()
    with settings(spark, {"spark.sql.ui.explainMode": "simple"}):
        build_query().collect()
    plans = [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id not in previous_plans
    ]
    return "\n".join(
        plan.split("== Initial Plan ==")[0] for plan in plans if "FileScan" in plan
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets. Only floats get a tolerance, to allow for summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        if got != wanted:
            assert len(got) == len(wanted) and all(
                map(_values_match, got, wanted)
            ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
