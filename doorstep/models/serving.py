"""Validation and scoring of delivery time prediction requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    when,
)

from doorstep.models.fitted import Models
from doorstep.operators.cleaning import is_plausible_distance
from doorstep.operators.dictionaries import Dictionaries
from doorstep.settings import ORDER_FEATURE_SPEC


def validate_requests(requests_df: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add ``failed_columns`` (in input column order) and ``is_valid`` to each request.

    The distance must be positive. Other numeric features must be non-negative, and categorical
    levels must have been seen in training; both may be null, since the models impute them.
    """
    failure_conditions = {name: col(name) < 0 for name in ORDER_FEATURE_SPEC.numeric}
    failure_conditions["distance_km"] = ~coalesce(is_plausible_distance(), lit(False))
    for name, size in dictionaries.sizes.items():
        failure_conditions[name] = isnotnull(name) & (col(f"{name}_code") == size)
    failed_columns = [
        when(failure_conditions[name], name)
        for name in requests_df.columns
        if name in failure_conditions
    ]
    return (
        dictionaries.with_codes(requests_df)
        .select(
            *requests_df.columns,
            array_compact(array(*failed_columns)).alias("failed_columns"),
        )
        .selectExpr("*", "size(failed_columns) = 0 AS is_valid")
    )


def build_responses(
    requests_df: DataFrame, model: Models, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one response per batch or streaming request, with status ``scored`` or ``rejected``.

    Only requests without a usable distance are rejected, and their prediction is null. ``model``
    must hold a single model.
    """
    flagged_df = requests_df.withColumn("usable", is_plausible_distance()).withColumn(
        "distance_km", expr("if(usable, distance_km, NULL)")
    )
    return model.predict(flagged_df, [*passthrough_columns, "usable"]).selectExpr(
        *passthrough_columns,
        "if(usable, 'scored', 'rejected') AS status",
        "if(usable, y_pred, NULL) AS y_pred",
    )
