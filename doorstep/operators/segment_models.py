"""Per-group least-squares regression, solved in SQL from each group's moments.

Partial aggregation reduces each group to its means and covariances, and the fits are projections
on that table, so the approach scales with both group size and the number of groups.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from doorstep.functions.names import quoted
from doorstep.sources.workspace import checkpointed

# A feature is collinear if earlier features leave at most this fraction of its variance unexplained.
_RANK_TOLERANCE = 1e-10


def fit_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label: str,
    min_rows: int = 5,
) -> DataFrame:
    """Fit a linear regression per group and compare its RMSE with a pooled model's on that group.

    Returns the group, ``n``, ``intercept``, a slope named after each feature, ``rmse`` and
    ``pooled_rmse``. Rows with a missing feature or label are dropped. A group's own fit is null if
    it has fewer than ``min_rows`` rows or no unique solution.
    """
    value_exprs = [f"double({quoted(name)})" for name in [*features, label]]
    n_features = len(features)
    moment_exprs = [f"grouping({quoted(group_col)}) = 1 AS pooled", "count(*) AS n"]
    moment_exprs.append(
        " AND ".join(f"min({x}) < max({x})" for x in value_exprs[:n_features])
        + " AS solvable"
    )
    moment_exprs += [f"avg({x}) AS mean_{i}" for i, x in enumerate(value_exprs)]
    for (i, left), (j, right) in combinations_with_replacement(
        enumerate(value_exprs), 2
    ):
        moment_exprs.append(f"covar_pop({left}, {right}) AS {_covariance_column(i, j)}")
    complete_df = df.dropna(subset=[*features, label])
    fits = _solve_normal_equations(
        checkpointed(
            complete_df.rollup(quoted(group_col)).agg(*map(F.expr, moment_exprs))
        ),
        n_features,
    )
    pooled_fit = fits.filter("pooled AND solvable").first()

    fit_cols = {"intercept": "intercept"} | {
        name: f"slope_{i}" for i, name in enumerate(features)
    }
    fit_cols["rmse"] = "rmse"
    return fits.filter("NOT pooled").selectExpr(
        quoted(group_col),
        "n",
        *(
            f"if(solvable AND n >= {min_rows:d}, {v}, NULL) AS {quoted(k)}"
            for k, v in fit_cols.items()
        ),
        f"{_rmse_expr(pooled_fit, n_features) if pooled_fit else 'double(NULL)'} AS pooled_rmse",
    )


def _rmse_expr(fit: Row, n_features: int) -> str:
    """Build a SQL expression for the RMSE of ``fit`` in each group.

    The residual is linear in the features and label, so its mean and variance follow from the
    group's moments.
    """
    weights = [f"{-fit[f'slope_{i}']!r}d" for i in range(n_features)] + ["1d"]
    mean = " + ".join(f"{weight} * mean_{i}" for i, weight in enumerate(weights))
    variance = " + ".join(
        f"{weights[i]} * {weights[j]} * {_covariance_column(i, j)}"
        for i, j in product(range(n_features + 1), repeat=2)
    )
    return f"sqrt(greatest({variance}, 0) + pow({mean} - ({fit.intercept!r}d), 2))"


def _covariance_column(i: int, j: int) -> str:
    return f"covariance_{min(i, j)}_{max(i, j)}"


def _solve_normal_equations(moments: DataFrame, n_features: int) -> DataFrame:
    """Run Gauss-Jordan elimination on the feature and label covariances, one pivot per feature."""
    matrix_indices = list(product(range(n_features + 1), repeat=2))
    fits = moments.withColumns(
        {f"m_{i}_{j}": F.expr(_covariance_column(i, j)) for i, j in matrix_indices}
    )
    for k in range(n_features):
        updates = {
            "solvable": f"solvable AND m_{k}_{k} > {_RANK_TOLERANCE} * {_covariance_column(k, k)}"
        }
        for i, j in matrix_indices:
            if j > k:
                scaled = f"try_divide(m_{k}_{j}, m_{k}_{k})"
                updates[f"m_{i}_{j}"] = (
                    scaled if i == k else f"m_{i}_{j} - m_{i}_{k} * {scaled}"
                )
        fits = fits.withColumns({name: F.expr(expr) for name, expr in updates.items()})
    return fits.selectExpr(
        "*",
        *(f"m_{i}_{n_features} AS slope_{i}" for i in range(n_features)),
        f"mean_{n_features}"
        + "".join(f" - m_{i}_{n_features} * mean_{i}" for i in range(n_features))
        + " AS intercept",
        f"sqrt(greatest(m_{n_features}_{n_features}, 0)) AS rmse",
    )
