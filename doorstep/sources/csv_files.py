"""Read and write CSV tables with headers, using options that round-trip arbitrary text."""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.names import quoted
from doorstep.sources import files
from doorstep.sources.schemas import Columns, conform_to_schema, to_ddl

# RFC 4180: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size: multiline CSV files are not splittable, so each is read by a single task.
_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV table at ``path``. Every file has a header, and nulls are empty fields."""
    files.require_safe_to_overwrite(rows.sparkSession, path)
    (
        rows.write.mode("overwrite")
        .partitionBy(*partition_by)
        .options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE)
        .option("partitionOverwriteMode", "static")
        .csv(path)
    )


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to duplicate column names, comparing case-insensitively like Spark."""
    seen: dict[str, str] = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def read_written_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a table written by :func:`write_csv`. Lossless, except that empty strings become null.

    Setting ``lineSep`` explicitly stops the parser from normalising carriage returns inside fields.
    """
    return (
        spark.read.schema(to_ddl(columns))
        .options(**_CSV_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST")
        .csv(path)
        .selectExpr(*map(quoted, columns))
    )


def store_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a CSV table and return a DataFrame that reads from it."""
    write_csv(rows, path, partition_by)
    return read_written_csv(rows.sparkSession, path, dict(rows.dtypes))


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Columns | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read external CSV files with LF or CRLF line endings. Empty fields and NaN become null.

    Declared columns are matched by header name, ignoring order and case; a missing column or a
    type mismatch fails the job. Without ``columns`` the schema is inferred, which costs an extra
    scan. Pass ``multi_line=False`` when no field contains a line break, so that large files can be
    split across tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line, mode="FAILFAST")
    if columns is None:
        df = reader.csv(path, inferSchema=True)
    else:
        declared_types = {name.lower(): dtype for name, dtype in columns.items()}
        file_schema = {
            name: declared_types.get(name.lower(), "string")
            for name in reader.csv(path).columns
        }
        df = conform_to_schema(
            reader.csv(path, schema=to_ddl(file_schema), enforceSchema=False),
            columns,
            path,
        )
    return df.replace(
        float("nan"), None, [name for name, dtype in df.dtypes if dtype == "double"]
    )
