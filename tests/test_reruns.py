"""Every job that persists output can be rerun against the same output directory."""

import inspect

import pytest

from tallyhouse.catalog import ENTRY_POINTS
from tests.support import assert_same_rows

JOBS_WITH_OUTPUT_DIR = [
    name
    for name, job in ENTRY_POINTS.items()
    if "output_dir" in inspect.signature(job).parameters
]


@pytest.mark.parametrize("name", JOBS_WITH_OUTPUT_DIR)
def test_rerun_is_idempotent(spark, small_dir, tmp_path, name):
    def run_job() -> tuple[list, list]:
        result_df = ENTRY_POINTS[name](spark, small_dir, output_dir=str(tmp_path))
        rows = result_df.drop("old_rate", "action").collect()
        text_files = [
            path for path in tmp_path.rglob("part-*") if path.suffix in (".csv", ".txt")
        ]
        contents = [
            path.read_bytes() for path in text_files if path.parent.name != "metadata"
        ]
        return rows, sorted(b"".join(contents).splitlines())

    (first_rows, first_lines), (second_rows, second_lines) = run_job(), run_job()
    assert first_rows and second_lines == first_lines
    # The refresh job returns only changed rows, and nothing changes on the second run.
    assert_same_rows(
        second_rows, [] if name == "customer_value_refresh" else first_rows
    )
