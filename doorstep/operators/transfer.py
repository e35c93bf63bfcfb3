"""Leave-one-area-out validation: how well a model generalizes to an unseen area.

Deliveries are scanned once to compute each area's moments of distance (``x``) and time (``y``).
Leave-one-out sums are the global totals minus the area's own, which avoids a self-join on areas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, lit, when

from doorstep.operators.cleaning import is_plausible_time
from doorstep.sources.workspace import checkpointed

# Per-area means of the terms required for least squares.
_TERMS = {
    "x": "mean_x",
    "y": "mean_y",
    "xx": "cov_xx + mean_x * mean_x",
    "xy": "cov_xy + mean_x * mean_y",
    "yy": "cov_yy + mean_y * mean_y",
}


def area_transfer_check(deliveries: DataFrame) -> DataFrame:
    """For each area, evaluate a linear regression of time on distance fitted to all other areas.

    ``rmse_here_relative`` is the error after normalizing each distance by its area's mean, which
    may generalize better between compact and sprawling areas.
    """
    area_moments = checkpointed(
        deliveries.filter(is_plausible_time())
        .filter("delivery_distance_km > 0 AND customer_area IS NOT NULL")
        .selectExpr(
            "customer_area", "delivery_distance_km AS x", "delivery_time_min AS y"
        )
        .groupBy("customer_area")
        .agg(
            expr("count(*) AS n"),
            expr("min(x) AS min_x"),
            expr("max(x) AS max_x"),
            *(expr(f"avg({axis}) AS mean_{axis}") for axis in "xy"),
            *(
                expr(f"covar_pop({a}, {b}) AS cov_{a}{b}")
                for a, b in ("xx", "xy", "yy")
            ),
        )
    )
    normalized_moments = area_moments.withColumns(
        {
            "min_x": expr("if(min_x < max_x, min_x / mean_x, 1)"),
            "max_x": expr("if(min_x < max_x, max_x / mean_x, 1)"),
            "mean_x": lit(1.0),
            "cov_xx": expr("cov_xx / mean_x / mean_x"),
            "cov_xy": expr("cov_xy / mean_x"),
        }
    )
    relative_rmse = _compute_transfer_rmse(normalized_moments).selectExpr(
        "customer_area", "rmse_here AS rmse_here_relative"
    )
    return _compute_transfer_rmse(area_moments).join(relative_rmse, "customer_area")


def _compute_transfer_rmse(area_moments: DataFrame) -> DataFrame:
    """Compute each leave-one-out fit's training and held-out RMSE; null if it is not unique."""
    is_solvable = _leave_one_out_extreme(
        area_moments, "min_x", asc
    ) < _leave_one_out_extreme(area_moments, "max_x", desc)
    covariance = "(other_xy - other_x * other_y)"
    bias = "mean_y - other_y - slope * (mean_x - other_x)"
    mse_exprs = {
        "rmse_elsewhere": f"other_yy - other_y * other_y - slope * {covariance}",
        "rmse_here": f"cov_yy - 2 * slope * cov_xy + slope * slope * cov_xx + pow({bias}, 2)",
    }
    rmse_cols = [
        when(is_solvable, expr(f"sqrt(greatest({mse}, 0))")).alias(name)
        for name, mse in mse_exprs.items()
    ]
    return (
        _with_leave_one_out_means(area_moments)
        .withColumn(
            "slope", expr(f"try_divide({covariance}, other_xx - other_x * other_x)")
        )
        .select("customer_area", "n", *rmse_cols)
    )


def _with_leave_one_out_means(area_moments: DataFrame) -> DataFrame:
    """Add leave-one-out means as ``other_<term>``, centring first to limit cancellation error."""
    mean_cols = ["mean_x", "mean_y"]
    global_means = area_moments.selectExpr(
        *(f"zeroifnull(sum(n * {col}) / sum(n))" for col in mean_cols)
    ).first()
    centred_df = area_moments.withColumns(
        {col: F.col(col) - mean for col, mean in zip(mean_cols, global_means)}
    )

    sum_exprs = [f"zeroifnull(sum(n * ({term})))" for term in ["1", *_TERMS.values()]]
    n_rows, *totals = centred_df.selectExpr(*sum_exprs).first()
    leave_one_out_exprs = [
        f"try_divide({total!r}d - n * ({term}), {n_rows} - n) AS other_{name}"
        for (name, term), total in zip(_TERMS.items(), totals)
    ]
    return centred_df.selectExpr("*", *leave_one_out_exprs)


def _leave_one_out_extreme(area_moments: DataFrame, column: str, sort_order) -> Column:
    """Return the min or max of ``column`` over all other areas, depending on ``sort_order``.

    The area that holds the global extreme gets the second value in that order.
    """
    first, second, *_ = [
        row[column] for row in area_moments.orderBy(sort_order(column)).head(2)
    ] + [None] * 2
    return when(F.col(column) == first, second).otherwise(first).cast("double")
