"""Least squares and lasso regression.

Both objectives depend on the data only through the covariances of the inputs and the label. Spark
aggregates the sufficient statistics once, and they are reused for every fold and penalty.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from doorstep.functions.names import as_number, quoted
from doorstep.models.terms import Moments, TermSums
from doorstep.operators.encoding import Encoding, fit_levels
from doorstep.settings import FeatureSpec, Fit

_RANK_TOLERANCE = 1e-11
_LASSO_TOLERANCE = 1e-11
_LASSO_MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per encoded input."""

    encoding: Encoding
    intercept: float
    coefficients: list[float]

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> "LinearModel":
        return cls(
            Encoding.from_dict(data["encoding"]),
            data["intercept"],
            data["coefficients"],
        )

    def named_coefficients(self) -> list[tuple[str, float]]:
        return list(zip(self.encoding.input_names(), self.coefficients))

    def in_raw_units(
        self,
    ) -> tuple[float, dict[str, float], dict[tuple[str, str], float]]:
        """Return the baseline prediction, the unscaled slopes and the level effects.

        The baseline has numeric features at their means and categoricals at their reference levels.
        """
        weights = iter(self.coefficients)
        baseline = self.intercept
        slopes = {}
        for (name, stats), weight in zip(self.encoding.numeric.items(), weights):
            slopes[name] = weight / stats.width
            baseline += slopes[name] * (stats.mean - stats.lo) if weight else 0.0
        effects = {
            (n, level): w
            for (n, _, level), w in zip(self.encoding.dummy_levels(), weights)
        }
        return baseline, slopes, effects


def fit_linear(
    train_df: DataFrame, spec: FeatureSpec, fits: Sequence[Fit]
) -> dict[str, LinearModel]:
    """Fit each model, with its own encoding, on the rows outside its held-out ``fold``."""
    moments = cache(TermSums(train_df, spec).moments)
    return {
        fit.name: _solve_linear_model(moments(fit.held_out), fit.settings.alpha)
        for fit in fits
    }


def fit_plain_and_balanced(
    train_df: DataFrame, spec: FeatureSpec, balance_col: str, alpha: float
) -> tuple[dict[str, LinearModel], float]:
    """Fit a ``plain`` model and a ``balanced`` one that weights all ``balance_col`` levels equally.

    Both are solved from the same per-level aggregates and share the unweighted encoding. Also
    returns the weight of each level, in rows.
    """
    levels = fit_levels(train_df, [balance_col], spec.max_levels)
    sums = TermSums(
        train_df.withColumn("fold", Encoding({}, levels).code(balance_col)), spec
    )
    models = {
        "plain": _solve_linear_model(sums.moments(None), alpha),
        "balanced": _solve_linear_model(sums.moments(None, balanced=True), alpha),
    }
    return models, train_df.count() / len(levels[balance_col])


def predict_linear(
    df: DataFrame,
    models: Mapping[str, LinearModel],
    keep: Sequence[str],
    held_out: Mapping[str, int],
) -> DataFrame:
    """Score ``df`` and return the ``keep`` columns with ``model`` and ``y_pred``.

    All models share one SQL expression that looks up their parameters by model position, so the
    generated code stays small regardless of the number of models.
    """
    encodings = [model.encoding for model in models.values()]
    baselines, slopes, effects = zip(
        *(model.in_raw_units() for model in models.values())
    )
    levels = {
        n: sorted({v for e in encodings for v in e.levels[n]})
        for n in encodings[0].levels
    }

    def lookup_sql(values: Iterable[float], index: str = "position") -> str:
        return f"array({', '.join(f'{value!r}d' for value in values)})[{index}]"

    terms = [lookup_sql(baselines)]
    for name in encodings[0].numeric:
        mean = lookup_sql(encoding.numeric[name].mean or 0.0 for encoding in encodings)
        slope = lookup_sql(model_slopes[name] for model_slopes in slopes)
        terms.append(f"{slope} * zeroifnull({as_number(name)} - {mean})")
    for name, known_levels in levels.items():
        values = (
            model_effects.get((name, v), 0.0)
            for model_effects in effects
            for v in [*known_levels, None]
        )
        terms.append(
            lookup_sql(
                values, f"position * {len(known_levels) + 1} + {quoted(f'{name}_code')}"
            )
        )

    def model_positions_sql(fold: int | None) -> str:
        positions = (
            str(i) for i, name in enumerate(models) if held_out.get(name, fold) == fold
        )
        return f"array({', '.join(positions)})"

    applicable_models = model_positions_sql(None)
    for fold in set(held_out.values()):
        applicable_models = (
            f"if(fold = {fold}, {model_positions_sql(fold)}, {applicable_models})"
        )
    return (
        Encoding({}, levels)
        .with_codes(df)
        .withColumn("position", expr(f"explode({applicable_models})"))
        .select(
            *keep,
            get(lit(list(models)), "position").alias("model"),
            expr(" + ".join(terms)).alias("y_pred"),
        )
    )


def _solve_linear_model(moments: Moments, alpha: float) -> LinearModel:
    cov_xx = moments.covariance[:-1, :-1]
    cov_xy = moments.covariance[:-1, -1]
    weights = (
        _solve_lasso(cov_xx, cov_xy, alpha)
        if alpha
        else _solve_least_squares(cov_xx, cov_xy)
    )
    intercept = moments.means[-1] - weights @ moments.means[:-1]
    return LinearModel(moments.encoding, float(intercept), weights.tolist())


def _solve_least_squares(covariance: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve the normal equations, tolerating constant or collinear inputs."""
    weights = np.zeros(len(target))
    non_constant = np.flatnonzero(covariance.diagonal() > 0)
    stddev = np.sqrt(covariance.diagonal()[non_constant])
    correlation = covariance[np.ix_(non_constant, non_constant)] / np.outer(
        stddev, stddev
    )
    solution = np.linalg.lstsq(
        correlation, target[non_constant] / stddev, rcond=_RANK_TOLERANCE
    )[0]
    weights[non_constant] = solution / stddev
    return weights


def _solve_lasso(
    covariance: np.ndarray, target: np.ndarray, alpha: float
) -> np.ndarray:
    """Run coordinate descent until the KKT optimality conditions hold.

    Coordinate descent alone converges slowly when binary inputs are nearly collinear. Each sweep is
    therefore followed by an active-set step that moves the non-zero weights towards their joint
    optimum, stopping before any of them changes sign.
    """
    weights = np.zeros(len(target))
    tolerance = _LASSO_TOLERANCE * np.abs(target).max(initial=alpha)
    for _ in range(_LASSO_MAX_SWEEPS):
        for j in np.flatnonzero(covariance.diagonal() > 0):
            residual_cov = (
                target[j] - covariance[j] @ weights + covariance[j, j] * weights[j]
            )
            weights[j] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - alpha, 0)
                / covariance[j, j]
            )

        kkt_residual = target - covariance @ weights - alpha * np.sign(weights)
        if np.all(np.abs(kkt_residual) <= tolerance + alpha * (weights == 0)):
            return weights
        active = np.flatnonzero(weights)
        step = _solve_least_squares(
            covariance[np.ix_(active, active)], kkt_residual[active]
        )
        weights[active] += step / (-step / weights[active]).max(initial=1)
    raise ArithmeticError("the lasso did not converge")
