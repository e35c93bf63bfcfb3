import csv
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from doorstep.operators import audit
from doorstep.plans import get_sql_definition
from doorstep.plans.business.queries import SOURCE_TABLES
from doorstep.plans.ingestion import jobs, loads
from doorstep.sources import files, uploads
from doorstep.sources.csv_files import deduplicate_column_names, read_csv, store_csv
from doorstep.sources.schemas import TABLE_SCHEMAS, SchemaError
from doorstep.sources.tables import read_table, store_parquet
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    table,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        jobs.delivery_data_audit,
        jobs.order_facts_table,
        jobs.csv_export_reload,
        jobs.csv_sink,
        jobs.parquet_io,
        loads.upsert_deliveries,
    ],
)
def test_job_matches_sql_and_is_idempotent(spark, small_dir, tmp_path, job):
    sql = get_sql_definition(job.__name__)
    assert_matches_sql(job(spark, small_dir, str(tmp_path)), small_dir, sql)
    assert_matches_sql(job(spark, small_dir, str(tmp_path)), small_dir, sql)


def test_monthly_summary_matches_sql(spark, small_dir):
    summary_df = loads.refresh_monthly_summary(spark, small_dir)
    assert_matches_sql(
        summary_df, small_dir, get_sql_definition("refresh_monthly_summary")
    )


def test_audit_of_empty_tables_lists_every_check(spark):
    audit_df = audit.audit_tables(*(table(spark, name, []) for name in SOURCE_TABLES))
    assert collect_tuples(audit_df, "n_rows", "n_failed") == [(0, 0)] * 14


def list_data_files(directory):
    return {
        path.relative_to(directory) for path in Path(directory).rglob("part-*.parquet")
    }


def test_order_facts_overwrites_only_selected_partitions(spark, tiny_dir, tmp_path):
    jobs.order_facts_table(spark, tiny_dir, str(tmp_path))
    files_before = list_data_files(tmp_path)
    facts_df = jobs.order_facts_table(
        spark, tiny_dir, str(tmp_path), months=[202403, None]
    )
    changed_partitions = {
        path.parent.name for path in files_before ^ list_data_files(tmp_path)
    }
    assert changed_partitions == {
        "year_month=202403",
        "year_month=__HIVE_DEFAULT_PARTITION__",
    }
    assert_matches_sql(facts_df, tiny_dir, get_sql_definition("order_facts_table"))


def reference_parse_line(text, schema):
    """Parse a CSV line into typed values with the standard library; return ``None`` if malformed."""
    parsers = {
        "string": str,
        "bigint": int,
        "double": lambda field: None if field == "NaN" else float(field),
        "date": date.fromisoformat,
        "boolean": lambda field: bool(["false", "true"].index(field.lower())),
    }
    (fields,) = csv.reader([text])
    try:
        pairs = zip(fields, schema.values(), strict=True)
        values = tuple(
            parsers[dtype](field) if field else None for field, dtype in pairs
        )
    except ValueError:
        return None
    return None if values[0] is None else values


def read_data_lines(spark, data_dir, table_name):
    lines = sorted(read_table(spark, data_dir, table_name).collect())
    return [
        line for line in lines if line.line_no != 1 and line.line_text not in ("", "\r")
    ]


def test_csv_ingestion_matches_reference_parser(spark, small_dir, tmp_path):
    expected, malformed = [], []
    for line in read_data_lines(spark, small_dir, "delivery_time_lines"):
        values = reference_parse_line(line.line_text, TABLE_SCHEMAS["delivery_times"])
        status = "loaded" if values else "malformed"
        expected.append((line.line_id, status, *(values or [None] * 9)))
        malformed += [] if values else [line]
    jobs.ingest_delivery_times_csv(spark, small_dir, str(tmp_path))
    rerun_df = jobs.ingest_delivery_times_csv(spark, small_dir, str(tmp_path))
    assert_same_rows(rerun_df.collect(), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).collect(), malformed
    )


def create_roster_lines_df(spark, lines):
    rows = [
        {"line_id": n, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]
    return table(spark, "roster_lines", rows, file_name="upload.csv")


def test_parse_lines_validates_fields_against_schema(spark):
    # Synthetic test lines, most of them deliberately malformed.
    valid = {
        '"1","a,""b""", -2.5e1 ,2024-02-29,tRUE\r': (
            1,
            'a,"b"',
            -25.0,
            date(2024, 2, 29),
            True,
        ),
        ' +2 ,"",NaN,,': (2, None, None, None, None),
        "9223372036854775807, a\\\r ,.5,,False": (
            2**63 - 1,
            " a\\\r ",
            0.5,
            None,
            False,
        ),
        '3,"' + '"",' * 50_000 + '",7.,,': (3, '",' * 50_000, 7.0, None, None),
    }
    invalid = [
        "1,a,1,",
        "1,a,1,,,",
        ",a,1,,",
        " ,a,1,,",
        "1.0,a,1,,",
        "9223372036854775808,a,1,,",
    ]
    invalid += [
        f"1,a,{number},,"
        for number in ('"1,5"', "2 km", "1d", "Infinity", "1e999", " ")
    ]
    invalid += [
        f"1,a,1,{day},"
        for day in ("2023-02-29", "2024-2-1", "2024-02-01 ", "0000-01-01")
    ]
    invalid += [
        "1,a,1,,yes",
        "1,a,1,,True\r\r",
        "1" + "," * 50_000,
        "id,text,number,day,flag",
    ]
    schema = {
        "id": "bigint",
        "text": "string",
        "km": "double",
        "day": "date",
        "flag": "boolean",
    }
    lines_df = create_roster_lines_df(
        spark, ["1,header,1,,", "", "\r", *valid, *invalid]
    )
    parsed = collect_by_key(uploads.parse_lines(lines_df, schema), "line_text")
    expected = {text: (True, *values) for text, values in valid.items()}
    expected |= dict.fromkeys(invalid, (False, *[None] * 5))
    assert {text: row[4:] for text, row in parsed.items()} == expected


def test_roster_merge_matches_sequential_upserts(spark, small_dir, tmp_path):
    before = {
        row[0]: row
        for row in collect_tuples(read_table(spark, small_dir, "delivery_persons"))
    }
    lines = read_data_lines(spark, small_dir, "roster_lines")
    records = [
        reference_parse_line(line.line_text, TABLE_SCHEMAS["delivery_persons"])
        for line in lines
    ]
    after = before | {record[0]: record for record in records if record}

    def get_change_type(key):
        if key not in before:
            return "inserted"
        return "unchanged" if before[key] == after[key] else "updated"

    merged_df = jobs.merge_courier_roster(spark, small_dir, str(tmp_path))
    assert_same_rows(
        merged_df.collect(),
        [(*row, get_change_type(key)) for key, row in after.items()],
    )
    rerun_df = jobs.merge_courier_roster(spark, small_dir, str(tmp_path))
    assert_same_rows(
        rerun_df.collect(), [(*row, "unchanged") for row in after.values()]
    )
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count()
        == records.count(None)
        > 0
    )


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    # Synthetic restaurant names that exercise CSV writer and parser edge cases.
    names = [
        '"',
        '""',
        'a"b',
        '"a',
        'a"',
        "a,b",
        "\\",
        'a\\"',
        "\\n",
        " a ",
        " ",
        "\t",
        "#a",
    ]
    names += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\r",
        "\n",
        "\n\n",
        "\r\n",
        "a\x00b",
        "\x00",
        "\ufeffa",
    ]
    names += [
        "\u2028",
        "食堂 🍜",
        "null",
        "NaN",
        "name",
        "x" * 2_000_000,
        '",\n"',
        "",
        None,
    ]
    rows = [
        {"restaurant_id": str(n), "name": name, "area": name}
        for n, name in enumerate(names)
    ]
    restaurants_df = table(
        spark, "restaurants", rows, avg_preparation_time_min=0.1 + 0.2
    )
    rows = [
        {"order_id": 2**63 - 1 - n, "restaurant_id": str(n)}
        for n in range(len(names) + 1)
    ]
    orders_df = table(spark, "food_orders", rows, order_value=Decimal("-9999999999.99"))
    data_dir = write_tables(tmp_path, food_orders=orders_df, restaurants=restaurants_df)
    exported_df = jobs.csv_export_reload(spark, data_dir, data_dir)
    assert_matches_sql(exported_df, data_dir, get_sql_definition("csv_export_reload"))

    csv.field_size_limit(2**22)
    parsed_names = []
    for path in (tmp_path / "orders").glob("part-*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parsed_names += [row["name"] for row in csv.DictReader(file)]
    assert sorted(parsed_names) == sorted(name or "" for name in [*names, None])


def test_csv_export_round_trips_empty_table(spark, tmp_path):
    assert store_csv(table(spark, "restaurants", []), str(tmp_path / "none")).isEmpty()


def test_csv_tables_are_read_by_header_name(spark, tmp_path):
    text = "Is_Active,extra,NAME,delivery_person_id,region,hired_date\r\n"
    text += 'True,1,"a,\nb",7,,2024-01-31\r\n'
    (tmp_path / "delivery_persons.csv").write_bytes(
        (text + "False,NaN,c,8,North,\r\n").encode()
    )
    assert collect_tuples(read_table(spark, str(tmp_path), "delivery_persons")) == [
        (7, "a,\nb", None, date(2024, 1, 31), True),
        (8, "c", "North", None, False),
    ]
    path = str(tmp_path / "delivery_persons.csv")
    assert collect_tuples(read_csv(spark, path), "extra") == [(1.0,), (None,)]
    with pytest.raises(SchemaError, match="area is missing"):
        read_csv(spark, path, {"area": "string"})
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "restaurants")


def test_parquet_io_converts_csv_in_place_but_rejects_overwriting_source(
    spark, tiny_dir, tmp_path
):
    csv_rows = jobs.csv_sink(spark, tiny_dir, str(tmp_path), "deliveries").collect()
    converted_df = jobs.parquet_io(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(ValueError, match="its own source"):
        jobs.parquet_io(spark, str(tmp_path), f"file://{tmp_path}/")
    assert_same_rows(converted_df.collect(), csv_rows)
    assert_matches_sql(converted_df, tiny_dir, get_sql_definition("parquet_io"))


def test_column_names_are_deduplicated_case_insensitively():
    assert deduplicate_column_names(["a_Rain", "a_rain", "a_rain_2"]) == [
        "a_Rain",
        "a_rain_2",
        "a_rain_2_2",
    ]


def create_delivery_reports_df(spark, *reports):
    """Build a deliveries DataFrame from (id, order month, delivery time, day recorded) tuples."""
    rows = [
        {
            "delivery_id": delivery_id,
            "order_placed_at": month and datetime(2024, month, 1),
            "delivery_time_min": delivery_time,
            "recorded_at": datetime(2024, 12, day),
        }
        for delivery_id, month, delivery_time, day in reports
    ]
    return table(spark, "deliveries", rows)


FIRST_BATCH = [
    ("a", 1, 10.0, 1),
    ("a", 1, 10.0, 1),
    ("b", 2, 20.0, 5),
    ("c", 3, 30.0, 1),
]
SECOND_BATCH = [("a", None, None, 9), ("b", 4, 99.0, 2), ("d", 3, 50.0, 3)]
EXPECTED_LATEST_REPORTS = [
    ("a", None, None, 9),
    ("b", 2, 20.0, 5),
    ("c", 3, 30.0, 1),
    ("d", 3, 50.0, 3),
]


@pytest.mark.parametrize(
    "order", [(FIRST_BATCH, SECOND_BATCH, FIRST_BATCH), ([], SECOND_BATCH, FIRST_BATCH)]
)
def test_upsert_keeps_latest_report_regardless_of_batch_order(spark, tmp_path, order):
    for batch in order:
        loads.DeliveryStore(spark, str(tmp_path)).apply(
            create_delivery_reports_df(spark, *batch)
        )
    stored_df = loads.DeliveryStore(spark, str(tmp_path)).current.read()
    assert_same_rows(
        stored_df.collect(),
        create_delivery_reports_df(spark, *EXPECTED_LATEST_REPORTS).collect(),
    )


def test_upsert_is_atomic_and_summary_refreshes_incrementally(
    spark, tmp_path, monkeypatch
):
    store = loads.DeliveryStore(spark, str(tmp_path))
    store.apply(create_delivery_reports_df(spark, *FIRST_BATCH))
    store.refresh_summary()
    rows_before = store.current.read().collect()
    february_dirs = store.summary.current_folders(["202402"])

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_json", raise_interrupted)
        store.apply(create_delivery_reports_df(spark, *SECOND_BATCH))
    store = loads.DeliveryStore(spark, str(tmp_path))
    assert_same_rows(store.current.read().collect(), rows_before)

    store.apply(create_delivery_reports_df(spark, *SECOND_BATCH))
    store = loads.DeliveryStore(spark, str(tmp_path))
    assert store.refresh_summary() == ["202401", "202403", "none"]
    assert store.summary.current_folders(["202402"]) == february_dirs
    summary_rows = collect_tuples(
        store.summary.read(), "year_month", "n_deliveries", "avg_delivery_time_min"
    )
    assert_same_rows(
        summary_rows, [(202402, 1, 20.0), (202403, 2, 40.0), (None, 1, None)]
    )

    store.apply(create_delivery_reports_df(spark, *SECOND_BATCH))
    assert store.refresh_summary() == []


def test_publish_json_rejects_existing_version(spark, tmp_path):
    files.publish_json(spark, str(tmp_path / "1.json"), {"value": math.pi})
    with pytest.raises(FileExistsError):
        files.publish_json(spark, str(tmp_path / "1.json"), {})
    assert files.read_json(spark, str(tmp_path / "1.json")) == {"value": math.pi}


@pytest.mark.parametrize("store", [store_parquet, store_csv])
def test_write_overwrites_table_but_not_unrelated_files(spark, tmp_path, store):
    df = spark.range(4).selectExpr("id", "id % 2 AS side")
    path = tmp_path / "report"
    store(df, str(path))
    store(df, str(path), ["side"])
    (path / "_temporary").mkdir()
    assert store(df.filter("id = 0"), str(path)).count() == 1

    notes_path = path / "notes.txt"
    notes_path.write_text("keep")
    for target in (path, notes_path, tmp_path):
        with pytest.raises(FileExistsError):
            store(df, str(target))
    assert notes_path.read_text() == "keep"
