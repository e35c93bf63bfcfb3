"""Test helpers for building small tables and comparing results against DuckDB."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from doorstep.operators.frames import create_local_df
from doorstep.settings import ORDER_FEATURE_SPEC
from doorstep.sources.schemas import TABLE_SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
}


def table(spark, name, rows, **shared):
    """Build a source table from dicts. Missing columns use their ``shared`` value, or null."""
    schema = TABLE_SCHEMAS[name]
    merged_rows = [shared | row for row in rows]
    assert all(row.keys() <= schema.keys() for row in merged_rows)
    return create_local_df(
        spark, [[row.get(column) for column in schema] for row in merged_rows], schema
    )


def generate_orders(count, seed=0):
    """Generate synthetic completed orders with delivery times based on features plus noise."""
    rng = np.random.default_rng(seed)
    weather_delays = {"Clear": 0, "Rainy": 8, "rainy": 9, "": 3, None: 5}
    rows = []
    for order_id in range(count):
        distance = int(rng.integers(1, 20))
        prep_time = int(rng.integers(5, 15))
        weather = list(weather_delays)[rng.choice(5, p=[0.5, 0.25, 0.05, 0.05, 0.15])]
        delivery_time = (
            10 + 3 * distance + prep_time + weather_delays[weather] + rng.normal(0, 3)
        )
        rows.append(
            {
                "order_id": order_id,
                "distance_km": float(distance),
                "weather": weather,
                "traffic_level": str(rng.choice(["Low", "High", "High "])),
                "time_of_day": str(rng.choice(["Morning", "Night"])),
                "vehicle_type": "Bike",
                "preparation_time_min": prep_time,
                "courier_experience_yrs": (
                    float(order_id % 7) if order_id % 10 else None
                ),
                "delivery_time_min": round(delivery_time),
            }
        )
    return rows


def write_tables(input_dir, **tables):
    """Write each DataFrame to ``input_dir`` as Parquet and return the directory path."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def collect_tuples(df, *columns):
    """Collect rows as tuples in result order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_by_key(df, *keys):
    """Collect rows into a dict indexed by ``keys``, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def reference_encode_features(train_pdf, input_pdf):
    """Impute, min-max scale and one-hot encode cleaned pandas data, fitting on ``train_pdf``."""
    features = {}
    for name in ORDER_FEATURE_SPEC.numeric:
        train_values = train_pdf[name].astype(float)
        imputed = input_pdf[name].astype(float).fillna(train_values.mean())
        features[name] = (imputed - train_values.min()) / (
            train_values.max() - train_values.min() or 1
        )
    for name in ORDER_FEATURE_SPEC.categorical:
        levels = sorted(set(train_pdf[name]))
        levels.remove("Unknown" if "Unknown" in levels else levels[0])
        features |= {
            f"{name}_{level}": (input_pdf[name] == level).astype(float)
            for level in levels
        }
    return pd.DataFrame(features)


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def connect_duckdb(input_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_same_rows(actual, expected, ordered=False, tolerance=1e-9):
    """Assert that rows match, ignoring order unless ``ordered``. Floats use ``tolerance``."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, input_dir, query, ordered=False):
    """Assert that ``df`` has the same schema and rows as a DuckDB query over the same tables."""
    expected = connect_duckdb(input_dir).sql(query)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == list(
        zip(expected.columns, map(str, expected.types))
    ), actual_schema
    assert_same_rows(df.collect(), expected.fetchall(), ordered)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*p, tolerance) for p in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]
