"""Model-agnostic cross-validation, validation curves and grid search.

Each routine declares all of its fits up front, so they are trained in shared passes and scored in
a single pass instead of one at a time. Input rows come from :mod:`doorstep.operators.splitting`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, substring_index

from doorstep.models.fitted import Models, fit_models
from doorstep.operators.evaluation import (
    METRICS,
    regression_metrics,
    train_and_test_errors,
)
from doorstep.operators.frames import create_local_df
from doorstep.operators.splitting import IS_TEST, IS_TRAIN
from doorstep.settings import (
    DEFAULT_PARAMETERS,
    Fit,
    ModelSettings,
    Parameters,
    apply_overrides,
)

_FOLD_SEPARATOR = " without fold "
# Beyond this precision, errors of equivalent models differ due to floating-point summation order.
_RELIABLE_DECIMALS = 10
_SEARCH_METRIC_COLUMNS = {
    "n_train": "bigint",
    "cv_rmse": "double",
    "is_best": "boolean",
    "test_rmse": "double",
}


def build_fold_fits(candidates: Mapping[str, ModelSettings], n_folds: int) -> list[Fit]:
    """Return one fit spec per candidate and held-out fold."""
    return [
        Fit(f"{name}{_FOLD_SEPARATOR}{fold}", settings, fold)
        for (name, settings), fold in product(candidates.items(), range(n_folds))
    ]


def parse_candidate_name(fit_name: str) -> Column:
    """Strip the fold suffix from a fit name column. Names without a suffix are unchanged."""
    return substring_index(fit_name, _FOLD_SEPARATOR, 1)


def cross_validate(
    df: DataFrame,
    candidates: Mapping[str, ModelSettings],
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Return every candidate's out-of-fold prediction for each training row."""
    train_df = df.filter(IS_TRAIN)
    fits = build_fold_fits(candidates, parameters.folds)
    models = fit_models(train_df, fits, parameters.columns, parameters.seed)
    return models.predict_labelled(train_df, "fold").withColumn(
        "model", parse_candidate_name("model")
    )


def fold_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute metrics per model and fold, plus their unweighted average as fold ``mean``."""
    return (
        regression_metrics(predictions_df, "model", "fold")
        .withColumn("fold", expr("explode(array(string(fold), 'mean'))"))
        .groupBy("model", "fold")
        .agg(F.sum("n").alias("n"), *(avg(metric).alias(metric) for metric in METRICS))
    )


@dataclass(frozen=True)
class ValidationCurves:
    """Validation curve points and their fitted models, which use the names in ``points``."""

    points: DataFrame
    models: Models


def validation_curves(
    df: DataFrame,
    base_settings: ModelSettings,
    sweeps: Mapping[str, Sequence[float]],
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> ValidationCurves:
    """Compute train and test RMSE, varying one hyperparameter of ``base_settings`` at a time."""
    points = [
        (param, float(value), replace(base_settings, **{param: value}))
        for param, values in sweeps.items()
        for value in values
    ]
    names = {settings: f"{param} {value}" for param, value, settings in points}
    fits = [Fit(name, settings) for settings, name in names.items()]
    models = fit_models(df.filter(IS_TRAIN), fits, parameters.columns, parameters.seed)

    errors_df = train_and_test_errors(models.predict_labelled(df, "dataset"))
    points_df = create_local_df(
        df.sparkSession,
        [(names[settings], param, value) for param, value, settings in points],
        {"model": "string", "param": "string", "param_value": "double"},
    )
    return ValidationCurves(points_df.join(errors_df, "model"), models)


def build_sweep_points(
    sweeps: Mapping[str, Mapping[str, Sequence[float]]], parameters: Parameters
) -> dict[tuple[str, str, float], ModelSettings]:
    """Map each (model, param, value) to its settings. Raises on an unknown model or param."""
    points = {
        (model, param, float(value)): apply_overrides(
            parameters.of(model), {param: value}
        )
        for model, model_sweeps in sweeps.items()
        for param, values in model_sweeps.items()
        for value in values
    }
    if not points:
        raise ValueError("there is nothing to sweep")
    return points


def cross_validated_curves(
    df: DataFrame,
    points: Mapping[tuple[str, str, float], ModelSettings],
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Compute train, test and cross-validation errors for points from :func:`build_sweep_points`.

    ``is_best`` marks the lowest ``cv_rmse`` in each sweep; ties go to the smaller parameter value.
    """
    names = {settings: " ".join(map(str, point)) for point, settings in points.items()}
    candidates = {name: settings for settings, name in names.items()}
    fits = [Fit(*pair) for pair in candidates.items()] + build_fold_fits(
        candidates, parameters.folds
    )
    models = fit_models(df.filter(IS_TRAIN), fits, parameters.columns, parameters.seed)

    def get_full_fit_metric(metric: str, split_filter: str) -> Column:
        return expr(
            f"max({metric}) FILTER (WHERE model = candidate AND {split_filter})"
        )

    errors_df = (
        regression_metrics(models.predict_labelled(df, "dataset"), "model", "dataset")
        .withColumn("candidate", parse_candidate_name("model"))
        .groupBy("candidate")
        .agg(
            get_full_fit_metric("n", IS_TRAIN).alias("n_train"),
            get_full_fit_metric("n", IS_TEST).alias("n_test"),
            lit(parameters.folds).alias("n_folds"),
            get_full_fit_metric("rmse", IS_TRAIN).alias("train_rmse"),
            get_full_fit_metric("rmse", IS_TEST).alias("test_rmse"),
            *(
                expr(f"avg({m}) FILTER (WHERE model != candidate) AS cv_{m}")
                for m in METRICS
            ),
        )
    )
    points_df = create_local_df(
        df.sparkSession,
        [(names[settings], *point) for point, settings in points.items()],
        {
            "candidate": "string",
            "model": "string",
            "param": "string",
            "param_value": "double",
        },
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY model, param ORDER BY cv_rmse, param_value)"
    )
    return (
        points_df.join(errors_df, "candidate")
        .withColumn("cv_rmse", F.round("cv_rmse", _RELIABLE_DECIMALS))
        .selectExpr("* EXCEPT (candidate)", f"{rank_expr} = 1 AS is_best")
    )


@dataclass(frozen=True)
class GridSearchResult:
    """Grid search output: one row per parameter combination, and the refitted best model."""

    results: DataFrame
    winner: Models


def grid_search(
    df: DataFrame,
    model_name: str,
    param_grid: Mapping[str, Sequence[float]],
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> GridSearchResult:
    """Cross-validate every combination in the grid, then refit the best on all training rows.

    Ties go to the earliest combination, so list each hyperparameter's values from the simplest
    model to the most flexible. Test rows are used only to report the best model's error.
    """
    base_settings = parameters.of(model_name)
    combinations = list(product(*param_grid.values()))
    candidates = {
        str(values): replace(base_settings, **dict(zip(param_grid, values)))
        for values in combinations
    }
    mean_metrics_df = fold_metrics(cross_validate(df, candidates, parameters)).filter(
        "fold = 'mean'"
    )
    scores = {row.model: row for row in mean_metrics_df.collect()}
    # Round first: floating-point summation order can change the last digits for equivalent models.
    best_name = min(candidates, key=lambda name: float(f"{scores[name].rmse:.11g}"))

    refit_spec = Fit(model_name, candidates[best_name])
    best_model = fit_models(
        df.filter(IS_TRAIN), [refit_spec], parameters.columns, parameters.seed
    )
    (test_metrics,) = regression_metrics(
        best_model.predict_labelled(df.filter(IS_TEST))
    ).collect()
    results = []
    for values, name in zip(combinations, candidates):
        test_rmse = test_metrics.rmse if name == best_name else None
        results.append(
            (*values, scores[name].n, scores[name].rmse, name == best_name, test_rmse)
        )
    int_params = {
        setting.name for setting in fields(base_settings) if setting.type is int
    }
    schema = {
        name: "int" if name in int_params else "double" for name in param_grid
    } | _SEARCH_METRIC_COLUMNS
    return GridSearchResult(
        create_local_df(df.sparkSession, results, schema), best_model
    )
