"""Load CSV extracts of the sales tables into stored, typed tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructField

from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.stored import Commit
from tallyhouse.sources.tables import SALES_TABLES, SCHEMAS, loaded_table


def load_sales_tables(
    spark: SparkSession, extracts_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Load each ``extracts_dir/<table>`` into ``output_dir``, overwriting any previous load.

    Each table is registered as a temp view of the same name, and the order lines also as
    `` `Order Details` ``. A schema mismatch in any extract fails the job and leaves all five tables
    unchanged.
    """
    target_tables = {
        name: loaded_table(spark, output_dir, name) for name in SALES_TABLES
    }

    def stage_table(name: str) -> Commit:
        return target_tables[name].stage(
            read_extract(spark, f"{extracts_dir}/{name}", SCHEMAS[name])
        )

    for table, commit in zip(
        target_tables.values(), run_concurrently(spark, stage_table, SALES_TABLES)
    ):
        table.publish(commit)

    tables = {name: table.read() for name, table in target_tables.items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    tables["order_details"].createOrReplaceTempView("`Order Details`")
    return tables


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact per-column control totals for reconciliation with the source system."""
    column_profiles = [
        _profile_column(name, df, field)
        for name, df in tables.items()
        for field in df.schema
    ]
    return reduce(DataFrame.unionByName, column_profiles)


def _profile_column(table_name: str, df: DataFrame, field: StructField) -> DataFrame:
    """Scan a single column and derive all of its statistics from its value counts."""
    value, frequency = F.col("value"), F.col("count")
    is_string = isinstance(field.dataType, StringType)
    is_numeric = isinstance(field.dataType, (DecimalType, IntegralType))
    n_chars = (
        F.zeroifnull(F.sum(F.length(value) * frequency)) if is_string else F.lit(None)
    )
    is_measure = is_numeric and not field.name.endswith("_id")
    total = (
        F.sum(value * frequency.cast("decimal(18,0)")) if is_measure else F.lit(None)
    )
    value_counts = df.groupBy(F.col(field.name).alias("value")).count()
    return value_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        F.zeroifnull(F.sum(frequency)).alias("n_rows"),
        F.zeroifnull(F.sum(F.when(value.isNull(), frequency))).alias("n_nulls"),
        F.count(value).alias("n_distinct"),
        n_chars.cast("bigint").alias("n_chars"),
        total.cast("decimal(38,4)").alias("total"),
    )
