"""Model decay detection and champion/challenger retraining."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from doorstep.functions.dates import start_of_day
from doorstep.models.fitted import Models, fit_models
from doorstep.operators.cleaning import clean_orders
from doorstep.operators.evaluation import SQUARED_ERROR, paired_comparison, rank_models
from doorstep.operators.frames import create_local_df, union_all
from doorstep.operators.splitting import IS_TEST, IS_TRAIN, split_train_test
from doorstep.settings import DEFAULT_PARAMETERS, Fit, Parameters
from doorstep.sources import files
from doorstep.sources.tables import read_table, read_tables
from doorstep.sources.workspace import checkpointed, resolve_output_dir

_DECISION_COLUMNS = {
    "role": "string",
    "model": "string",
    "history_rmse": "double",
    "recent_rmse": "double",
    "recent_from": "date",
    "n_recent": "bigint",
    "has_decayed": "boolean",
    "is_champion": "boolean",
}


@dataclass(frozen=True)
class RetrainingPolicy:
    """Settings for decay detection and challenger promotion.

    The recent window covers the last ``recent_months`` calendar months of data. A difference in
    error is significant if it exceeds ``margin`` standard errors.
    """

    recent_months: int = 3
    margin: float = 2.0
    challengers: Sequence[str] = (
        "linear_regression",
        "lasso_regression",
        "categorical_boosting",
    )

    def recent_from(self, df: DataFrame) -> date:
        start_expr = f"add_months(trunc(date(max(ordered_at)), 'month'), {1 - self.recent_months:d})"
        return df.selectExpr(start_expr).first()[0] or date.today()


DEFAULT_POLICY = RetrainingPolicy()


class _Challenger(NamedTuple):
    role: str
    model: str
    history_rmse: float | None
    recent_rmse: float


def retrain_on_decay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deployed: str | None = None,
    policy: RetrainingPolicy = DEFAULT_POLICY,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Check a logged model for decay and, if it has decayed, evaluate challengers against it.

    ``deployed`` defaults to the best model before the recent window. Its historical and recent
    errors both come from its test predictions for clean orders. Challengers are fitted on recent
    training orders and on orders not yet logged. See :func:`run_champion_challenger` for the output.
    """
    prediction_log, orders = read_tables(
        spark, input_dir, "logged_predictions", "delivery_times"
    )
    orders = clean_orders(orders)
    recent_from = policy.recent_from(prediction_log)
    is_recent = _ordered_since(recent_from)
    test_df = prediction_log.filter(IS_TEST)
    test_df = test_df.filter(col("model") == deployed) if deployed else test_df
    test_df = checkpointed(test_df.join(orders, "order_id"))
    best = rank_models(test_df.filter(~is_recent)).first()
    if best is None:
        return create_local_df(spark, [], _DECISION_COLUMNS)

    eval_df = test_df.filter(col("model") == best.model).drop("model")
    train_df = orders.join(
        prediction_log.filter(~is_recent | expr(IS_TEST)), "order_id", "left_anti"
    )
    folder = resolve_output_dir(spark, output_dir, "retraining")
    return run_champion_challenger(
        best.model, eval_df, train_df, recent_from, folder, policy, parameters
    )


def retrain_on_served_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: RetrainingPolicy = DEFAULT_POLICY,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Check served predictions for model decay and promote a challenger if it performs better.

    The deployed model is evaluated on all clean orders that it scored. Challengers are fitted on
    the training split of the recent orders. See :func:`run_champion_challenger` for the output.
    """
    served = clean_orders(read_table(spark, input_dir, "served_orders"))
    recent_from = policy.recent_from(served)
    split_df = split_train_test(
        served, test_share=parameters.test_share, seed=parameters.seed
    )
    eval_df = split_df.filter("y_pred IS NOT NULL").selectExpr(
        "*", "double(delivery_time_min) AS y_true"
    )
    train_df = split_df.filter(_ordered_since(recent_from)).filter(IS_TRAIN)
    folder = resolve_output_dir(spark, output_dir, "retraining")
    return run_champion_challenger(
        "deployed", eval_df, train_df, recent_from, folder, policy, parameters
    )


def run_champion_challenger(
    deployed: str,
    eval_df: DataFrame,
    train_df: DataFrame,
    recent_from: date,
    folder: str,
    policy: RetrainingPolicy = DEFAULT_POLICY,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Keep or replace the deployed model based on its predictions (``y_pred``) in ``eval_df``.

    The model has decayed if its recent MSE exceeds its historical MSE by the policy's margin.
    Challengers are then fitted on ``train_df`` and compared with it on the recent test orders. The
    best challenger that outperforms it by the margin is saved under ``model``, and
    ``champion.json`` records the selected model.

    Returns one row per model, with ``recent_rmse`` computed on the ``n_recent`` orders of the last
    comparison. The result is empty unless there are at least two historical and two recent orders.
    """
    spark = eval_df.sparkSession
    is_recent = _ordered_since(recent_from)
    period_stats = eval_df.groupBy(is_recent.alias("is_recent")).agg(
        expr("count(*) AS n"),
        expr(f"avg({SQUARED_ERROR}) AS mse"),
        expr(f"var_samp({SQUARED_ERROR}) / count(*) AS noise"),
    )
    period_rows = sorted(period_stats.filter("n > 1").collect())
    if len(period_rows) < 2:
        return create_local_df(spark, [], _DECISION_COLUMNS)
    history, recent = period_rows
    has_decayed = recent.mse - history.mse > policy.margin * math.sqrt(
        recent.noise + history.noise
    )

    champion = _Challenger(
        "deployed", deployed, math.sqrt(history.mse), math.sqrt(recent.mse)
    )
    results, n_recent = [champion], recent.n
    challengers = (
        _train(train_df, policy.challengers, parameters) if has_decayed else None
    )
    if challengers and (
        comparisons := _compare_challengers(
            challengers, eval_df.filter(is_recent).filter(IS_TEST), policy
        )
    ):
        baseline, n_recent = (
            champion._replace(recent_rmse=comparisons[0].rmse_a),
            comparisons[0].n,
        )
        candidates = [
            _Challenger("challenger", row.model_b, None, row.rmse_b)
            for row in comparisons
        ]
        promotable = [
            candidate
            for candidate, row in zip(candidates, comparisons)
            if row.better_model == candidate.model
        ]
        champion = min(
            promotable, key=lambda candidate: candidate.recent_rmse, default=baseline
        )
        results = [baseline, *candidates]

    _record_champion(spark, folder, champion, challengers)
    rows = [
        (*result, recent_from, n_recent, has_decayed, result is champion)
        for result in results
    ]
    return create_local_df(spark, rows, _DECISION_COLUMNS)


def _ordered_since(day: date) -> Column:
    return col("ordered_at") >= start_of_day(lit(day))


def _train(
    orders: DataFrame, model_names: Sequence[str], parameters: Parameters
) -> Models | None:
    orders = checkpointed(orders)
    fit_specs = [Fit(name, parameters.of(name)) for name in model_names]
    if orders.isEmpty():
        return None
    return fit_models(orders, fit_specs, parameters.columns, parameters.seed)


def _compare_challengers(
    challengers: Models, test_df: DataFrame, policy: RetrainingPolicy
) -> list:
    """Run a paired comparison of each challenger against the deployed model.

    The deployed model is given an empty name so that it sorts first and is always ``model_a``.
    """
    baseline_df = test_df.select("order_id", "y_true", "y_pred", lit("").alias("model"))
    predictions = union_all(
        [baseline_df, challengers.predict(test_df, ["order_id", "y_true"])]
    )
    return sorted(
        paired_comparison(predictions, policy.margin).filter("model_a = ''").collect()
    )


def _record_champion(
    spark: SparkSession, folder: str, champion: _Challenger, challengers: Models | None
) -> None:
    promoted = champion.role == "challenger"
    if promoted:
        challengers.save(spark, champion.model, files.join(folder, "model"))
    record = {
        "model": champion.model,
        "test_rmse": champion.recent_rmse,
        "promoted": promoted,
    }
    files.write_json(spark, files.join(folder, "champion.json"), record)
