"""Data-quality checks on the four source tables. Nulls count as missing, never as bad or unknown.

Rows are aggregated by key before each join, so a frequent key joins only once and causes no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, xxhash64

from doorstep.operators.cleaning import MAX_MINUTES
from doorstep.operators.frames import union_all

# Row-level failure conditions, keyed by table name and check name.
_ROW_CHECKS = {
    "deliveries": {
        "bad_time": f"delivery_time_min <= 0 OR delivery_time_min > {MAX_MINUTES}",
        "bad_distance": "delivery_distance_km <= 0",
    },
    "food_orders": {"bad_amount": "order_value <= 0 OR items_count <= 0"},
}


def audit_tables(
    deliveries: DataFrame,
    orders: DataFrame,
    restaurants: DataFrame,
    couriers: DataFrame,
) -> DataFrame:
    """Return one row per table and check, with the total and failed row counts."""
    return union_all(
        [
            _run_row_checks("deliveries", deliveries, ("unknown_courier", couriers)),
            _run_row_checks("food_orders", orders, ("unknown_restaurant", restaurants)),
            _run_row_checks("restaurants", restaurants),
            _run_row_checks("delivery_persons", couriers),
            _check_delivery_keys(deliveries, orders),
        ]
    )


def _run_row_checks(
    table_name: str,
    df: DataFrame,
    foreign_key_check: tuple[str, DataFrame] | None = None,
) -> DataFrame:
    """Count rows with missing values, invalid values or unmatched foreign keys in one pass.

    ``foreign_key_check`` is a check name and a lookup table whose first column is the join key.
    """
    conditions = {
        "missing_value": " OR ".join(f"{column} IS NULL" for column in df.columns)
    }
    conditions |= _ROW_CHECKS.get(table_name, {})
    count_exprs = [
        expr(f"count_if({condition}) AS {check}")
        for check, condition in conditions.items()
    ]
    failure_exprs = {check: check for check in conditions}
    if foreign_key_check is None:
        counts_df = df.agg(expr("count(*) AS n"), *count_exprs)
    else:
        check, lookup_df = foreign_key_check
        join_key = lookup_df.columns[0]
        counts_df = (
            df.groupBy(join_key)
            .agg(expr("count(*) AS n"), *count_exprs)
            .join(lookup_df.selectExpr(join_key, "true AS known"), join_key, "left")
        )
        failure_exprs[check] = f"if({join_key} IS NOT NULL AND known IS NULL, n, 0)"
    return _aggregate_checks(
        counts_df,
        [
            (table_name, check, "n", n_failed)
            for check, n_failed in failure_exprs.items()
        ],
    )


def _check_delivery_keys(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Count duplicate rows, conflicting delivery keys, and unmatched deliveries and orders."""
    joined_df = _count_duplicates(deliveries, "recorded_at", "report").join(
        _count_duplicates(orders, "order_id", "order"), "delivery_id", "full"
    )
    orphan_orders_expr = "if(reports IS NULL AND delivery_id IS NOT NULL, orders, 0)"
    return _aggregate_checks(
        joined_df,
        [
            ("deliveries", "repeated_row", "reports", "reports - report_versions"),
            ("deliveries", "conflicting_key", "reports", "report_versions - 1"),
            ("deliveries", "no_order", "reports", "if(orders IS NULL, reports, 0)"),
            ("food_orders", "repeated_row", "orders", "orders - order_versions"),
            ("food_orders", "unknown_delivery", "orders", orphan_orders_expr),
        ],
    )


def _count_duplicates(df: DataFrame, key: str, column_prefix: str) -> DataFrame:
    """Count total and distinct rows per delivery.

    Rows with the same ``delivery_id`` and ``key`` should be exact duplicates. A 64-bit hash of the
    whole row checks this without shuffling every column.
    """
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return (
        df.groupBy("delivery_id", key, row_hash)
        .count()
        .groupBy("delivery_id")
        .agg(
            expr(f"sum(count) AS {column_prefix}s"),
            expr(f"count(*) AS {column_prefix}_versions"),
        )
    )


def _aggregate_checks(
    counts_df: DataFrame, checks: list[tuple[str, str, str, str]]
) -> DataFrame:
    """Aggregate checks given as (table name, check name, row count SQL, failure count SQL)."""
    stack_args = [
        f"'{table}', '{check}', zeroifnull(sum({n_rows})), zeroifnull(sum({n_failed}))"
        for table, check, n_rows, n_failed in checks
    ]
    return counts_df.selectExpr(
        f"stack({len(checks)}, {', '.join(stack_args)}) AS (table_name, check_name, n_rows, n_failed)"
    )
