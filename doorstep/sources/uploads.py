"""Parse uploaded CSV lines against a declared schema and flag malformed lines.

Spark's CSV parser is too lenient for upload validation: it reads ``1d`` and ``Infinity`` as
numbers. It also fails the whole job on a line with too many fields. Lines are therefore split with
a regex, and each field is validated against its type's pattern before it is cast.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, isnull, lit, regexp_extract_all, rlike

from doorstep.functions.names import quoted
from doorstep.sources.schemas import Columns

# Matches a field and its trailing comma: either quoted (inner quotes doubled) or without commas.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Valid formats for non-empty fields, by data type. Numbers may have surrounding spaces.
_TYPE_PATTERNS = {
    "bigint": r" *[+-]?[0-9]+ *",
    "double": r" *([+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i)(true|false)",
}

LINEAGE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")


def parse_lines(lines_df: DataFrame, schema: Columns) -> DataFrame:
    """Parse lines into typed columns plus an ``is_valid`` flag, skipping headers and empty lines.

    A line is valid if it has one field per column, its first field is non-empty, and every
    non-empty field matches its type. Empty fields, NaN and all fields of invalid lines become null.
    """
    text = expr(r"left(line_text, length(line_text) - int(endswith(line_text, '\r')))")
    fields = regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN))
    raw_cols = [f"field_{i}" for i in range(len(schema))]
    checks = [expr(f"n_fields = {len(schema)} AND field_0 IS NOT NULL")]
    checks += [
        _is_of_type(f, dtype)
        for f, dtype in zip(raw_cols, schema.values())
        if dtype != "string"
    ]
    cast_exprs = [
        f"if(is_valid, {_cast_field(field, dtype)}, NULL) AS {quoted(name)}"
        for field, (name, dtype) in zip(raw_cols, schema.items())
    ]
    # The final single-row generator blocks predicate pushdown. Otherwise a downstream filter could
    # be pushed below the split and re-evaluate the regex for every field it references.
    return (
        lines_df.filter(r"line_no != 1 AND line_text NOT IN ('', '\r')")
        .select(*LINEAGE_COLUMNS, fields.alias("fields"))
        .selectExpr(
            *LINEAGE_COLUMNS,
            "size(fields) AS n_fields",
            *(
                f"{_unquote(f'get(fields, {i})')} AS {field}"
                for i, field in enumerate(raw_cols)
            ),
        )
        .withColumn("is_valid", reduce(and_, checks))
        .selectExpr(
            *LINEAGE_COLUMNS, f"struct(is_valid, {', '.join(cast_exprs)}) AS parsed"
        )
        .selectExpr(*LINEAGE_COLUMNS, "inline(array(parsed))")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their file name, line number and raw text."""
    return parsed_df.filter("NOT is_valid").select(*LINEAGE_COLUMNS)


def _unquote(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""


def _is_of_type(field: str, dtype: str) -> Column:
    value = f"try_cast({field} AS {dtype})"
    in_range = (
        f"abs({value}) != double('Infinity')"
        if dtype == "double"
        else f"{value} IS NOT NULL"
    )
    return isnull(field) | (
        rlike(field, lit(rf"\A{_TYPE_PATTERNS[dtype]}\z")) & expr(in_range)
    )


def _cast_field(field: str, dtype: str) -> str:
    value = f"try_cast({field} AS {dtype})"
    return f"nanvl({value}, NULL)" if dtype == "double" else value
