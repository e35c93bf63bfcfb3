"""Read source tables by name and write results as Parquet."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.names import quoted
from doorstep.session import run_concurrently
from doorstep.sources import files
from doorstep.sources.csv_files import read_csv
from doorstep.sources.schemas import (
    MULTI_LINE_TABLES,
    TABLE_SCHEMAS,
    Columns,
    conform_to_schema,
)


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the table's path: ``<folder>/<name>.parquet``, falling back to ``<name>.csv``."""
    for suffix in ("parquet", "csv"):
        path = files.join(folder, f"{name}.{suffix}")
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Columns | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a table's declared columns, raising ``SchemaError`` if one is missing or mistyped.

    CSV files are split across tasks unless their fields may contain line breaks, as in tables with
    free text. Pass ``multi_line`` to override the table's default.
    """
    columns = columns or TABLE_SCHEMAS[name]
    path = resolve_table_path(spark, folder, name)
    if path.endswith(".csv"):
        multi_line = name in MULTI_LINE_TABLES if multi_line is None else multi_line
        return read_csv(spark, path, columns, multi_line)
    return conform_to_schema(spark.read.parquet(path), columns, name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several source tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the Parquet table at ``path``, partitioned by the ``partition_by`` columns."""
    files.require_safe_to_overwrite(rows.sparkSession, path)
    (
        rows.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )


def store_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads from the written files."""
    write_parquet(rows, path, partition_by)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.selectExpr(*map(quoted, rows.columns))


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the reports to ``<folder>/<name>`` concurrently and return the stored tables."""
    spark = next(iter(reports.values())).sparkSession
    writes = (
        partial(store_parquet, reports[name], files.join(folder, name))
        for name in reports
    )
    return dict(zip(reports, run_concurrently(spark, *writes)))
