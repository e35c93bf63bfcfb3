"""Jobs that ingest uploads, audit the source tables, and write derived tables and exports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.functions.dates import in_months
from doorstep.operators import audit, facts, merging
from doorstep.operators.frames import union_with_label
from doorstep.plans.business.queries import ORDER_TABLES, SOURCE_TABLES
from doorstep.session import run_concurrently
from doorstep.sources import files, uploads
from doorstep.sources.csv_files import store_csv
from doorstep.sources.schemas import TABLE_SCHEMAS
from doorstep.sources.tables import (
    read_table,
    read_tables,
    store_parquet,
    write_reports,
    resolve_table_path,
    write_parquet,
)
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workspace import checkpointed, resolve_output_dir

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ingest_delivery_times_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded CSV lines into ``orders``, and write malformed lines to ``quarantine``.

    Duplicate orders and implausible values are loaded as is; cleaning happens downstream. Returns
    every line with its status.
    """
    schema = TABLE_SCHEMAS["delivery_times"]
    parsed = uploads.parse_lines(
        read_table(spark, input_dir, "delivery_time_lines"), schema
    )
    tables = {
        "orders": parsed.filter("is_valid").select("line_id", *schema),
        "quarantine": uploads.get_rejected_lines(parsed),
    }
    written = write_reports(
        tables, resolve_output_dir(spark, output_dir, "uploaded-orders")
    )
    by_status = {"loaded": written["orders"], "malformed": written["quarantine"]}
    return union_with_label(by_status, "status").select("line_id", "status", *schema)


def get_courier_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned courier table that roster uploads are merged into."""
    return VersionedTable(
        spark, files.join(folder, "couriers"), TABLE_SCHEMAS["delivery_persons"]
    )


def merge_courier_roster(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded rosters into the courier table, and return each courier's merge outcome.

    A courier's latest valid line overwrites the whole record. No rows are deleted, and invalid
    lines are written to ``quarantine``. The table is initialized from ``delivery_persons``.
    """
    lines, couriers = read_tables(spark, input_dir, "roster_lines", "delivery_persons")
    folder = resolve_output_dir(spark, output_dir, "courier-roster")
    table = get_courier_table(spark, folder)
    key = "delivery_person_id"
    parsed = uploads.parse_lines(lines, table.columns)
    valid_df = parsed.filter("is_valid").select("line_id", *table.columns)

    tasks = [
        partial(
            checkpointed,
            merging.get_latest_per_key(valid_df, key, "line_id").drop("line_id"),
        ),
        partial(
            write_parquet,
            uploads.get_rejected_lines(parsed),
            files.join(folder, "quarantine"),
        ),
    ]
    if table.version == 0:
        tasks.append(partial(table.replace, couriers))
    updates, *_ = run_concurrently(spark, *tasks)

    record_expr = f"struct({', '.join(table.columns)})"
    before_df = table.read().selectExpr(key, f"{record_expr} AS before")
    merging.upsert(table, updates, [key])
    outcome_expr = f"""CASE WHEN before IS NULL THEN 'inserted'
                       WHEN before <=> {record_expr} THEN 'unchanged'
                       ELSE 'updated' END AS outcome"""
    return (
        table.read()
        .join(before_df, key, "left")
        .selectExpr(*table.columns, outcome_expr)
    )


def delivery_data_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``audit``, with counts of duplicate, invalid, incomplete and unmatched source rows."""
    findings = audit.audit_tables(*read_tables(spark, input_dir, *SOURCE_TABLES))
    return store_parquet(
        findings, files.join(resolve_output_dir(spark, output_dir, "audit"), "audit")
    )


def order_facts_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    months: Sequence[int | None] | None = None,
) -> DataFrame:
    """Write ``order_facts``, the denormalized fact table for reporting, partitioned by month.

    If ``months`` is given (each as ``year * 100 + month``, or None for the null partition), only
    the deliveries in those months are read, and only their partitions are overwritten.
    """
    deliveries, orders, restaurants = read_tables(spark, input_dir, *ORDER_TABLES)
    path = files.join(
        resolve_output_dir(spark, output_dir, "order-facts"), "order_facts"
    )
    if months is None:
        facts_df = facts.order_facts(deliveries, orders, restaurants)
        return store_parquet(
            facts_df.hint("rebalance", "year_month"), path, ["year_month"]
        )

    filtered_deliveries = deliveries.filter(in_months("order_placed_at", months))
    facts_df = checkpointed(facts.order_facts(filtered_deliveries, orders, restaurants))
    for month in months:
        partition_df = facts_df.filter(col("year_month").eqNullSafe(month)).drop(
            "year_month"
        )
        write_parquet(
            partition_df, files.join(path, f"year_month={month or _NULL_PARTITION}")
        )
    return spark.read.schema(facts_df.schema).parquet(path).select(*facts_df.columns)


def csv_export_reload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the orders joined with their restaurants as CSV, and return the reloaded data."""
    tables = read_tables(spark, input_dir, "food_orders", "restaurants")
    joined = facts.orders_with_restaurants(*tables)
    return store_csv(
        joined,
        files.join(resolve_output_dir(spark, output_dir, "order-export"), "orders"),
    )


def csv_sink(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "delivery_persons",
) -> DataFrame:
    """Copy a source table to ``<table>.csv``, for tools that only read CSV."""
    path = _prepare_copy_path(spark, input_dir, output_dir, table, "csv")
    return store_csv(read_table(spark, input_dir, table), path)


def parquet_io(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "deliveries",
) -> DataFrame:
    """Copy a source table to ``<table>.parquet``, which is far faster to query than CSV."""
    path = _prepare_copy_path(spark, input_dir, output_dir, table, "parquet")
    return store_parquet(read_table(spark, input_dir, table), path)


def _prepare_copy_path(
    spark: SparkSession, input_dir: str, output_dir: str | None, table: str, suffix: str
) -> str:
    path = files.join(
        resolve_output_dir(spark, output_dir, "table-copy"), f"{table}.{suffix}"
    )
    if files.qualify_path(spark, path) == files.qualify_path(
        spark, resolve_table_path(spark, input_dir, table)
    ):
        raise ValueError(f"the copy would replace its own source, {path}")
    return path
