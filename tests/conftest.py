"""Shared fixtures for the Spark session and test input tables."""

import os

import pyarrow.parquet as pq
import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.tables import SCHEMAS, table_path
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: spark.createDataFrame(
        make_arrow_table(schema, rows), schema
    )


@pytest.fixture(scope="session")
def table(spark):
    """Build an input table from its name, a subset of its columns, and rows."""

    def build(name, columns, rows):
        return spark.createDataFrame(
            make_arrow_table(SCHEMAS[name], rows, columns), SCHEMAS[name]
        )

    return build


@pytest.fixture(scope="session")
def data_folder(spark, tmp_path_factory):
    """Build a data directory from a column subset and rows per table. Omitted tables are empty."""

    def build(**tables):
        data_dir = str(tmp_path_factory.mktemp("data"))
        for name, schema in SCHEMAS.items():
            columns, rows = tables.get(name, (None, []))
            pq.write_table(
                make_arrow_table(schema, rows, columns), table_path(data_dir, name)
            )
        return data_dir

    return build
