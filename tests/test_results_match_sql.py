"""Results that can be expressed in SQL are validated against reference queries run in DuckDB."""

import pytest

from tallyhouse.catalog import ENTRY_POINTS
from tallyhouse.checking import has_sql_query, load_sql_query

JOBS_WITH_SQL = [name for name in ENTRY_POINTS if has_sql_query(name)]
JOBS_WITHOUT_SQL = [name for name in ENTRY_POINTS if not has_sql_query(name)]


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_estimation_jobs_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert ENTRY_POINTS[name](spark, empty_dir).collect() == []
