"""Bivariate aggregates that return null for constant input instead of an error or numerical noise.

Merging partial variances can give a constant column a tiny nonzero variance, so constant columns
are detected by comparing their minimum and maximum.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from doorstep.functions.names import quoted


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    x, y = quoted(x_col), quoted(y_col)
    denominator = f"sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x}))"
    coefficient = f"greatest(-1d, least(1d, regr_sxy({y}, {x}) / ({denominator})))"
    return expr(
        f"if({_is_non_constant_sql(x, y)} AND {_is_non_constant_sql(y, x)} AND {denominator} > 0, {coefficient}, NULL)"
    )


def slope(response: str, predictor: str) -> Column:
    """Return the least-squares slope (with intercept), or null if the predictor is constant."""
    x, y = quoted(predictor), quoted(response)
    return expr(f"if({_is_non_constant_sql(x, y)}, regr_slope({y}, {x}), NULL)")


def _is_non_constant_sql(column: str, other_column: str) -> str:
    paired = f"if({other_column} IS NULL, NULL, {column})"
    return f"min({paired}) < max({paired})"
