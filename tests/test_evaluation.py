import json
import math
from datetime import date, datetime

import numpy as np
import pytest

from doorstep.models.fitted import load_models
from doorstep.operators import calibration, evaluation, monitoring
from doorstep.plans import get_sql_definition
from doorstep.plans.evaluation import jobs, queries
from doorstep.plans.training.retraining import (
    RetrainingPolicy,
    retrain_on_decay,
    retrain_on_served_orders,
)
from doorstep.settings import MODELS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    generate_orders,
    table,
    collect_tuples,
    write_tables,
)

QUERIES_WITH_REFERENCE_SQL = [
    queries.regression_metrics,
    queries.paired_model_comparison,
    queries.segment_r2,
    queries.segment_r2_across_models,
    queries.predicted_vs_actual,
    queries.underprediction_by_duration,
    queries.monthly_model_error,
    queries.feature_drift,
    queries.eta_range_by_weather,
    jobs.select_champion_model,
]


def create_prediction_log(spark, pairs_by_model, dataset="Test"):
    rows = [
        {
            "order_id": order_id,
            "model": model,
            "y_true": float(actual),
            "y_pred": float(predicted),
        }
        for model, pairs in pairs_by_model.items()
        for order_id, (actual, predicted) in enumerate(pairs)
    ]
    return table(spark, "logged_predictions", rows, dataset=dataset)


def test_regression_metrics_for_known_values_and_edge_cases(spark):
    groups = {
        "plain": [(1, 1), (2, 2), (3, 4)],
        "single": [(4, 2)],
        "constant and right": [(0.1, 0.1)] * 3,
        "constant and wrong": [(2, 2), (2, 4)],
        "zero label": [(0, 1), (0, 1)],
    }
    assert_same_rows(
        evaluation.regression_metrics(
            create_prediction_log(spark, groups), "model"
        ).collect(),
        [
            ("plain", 3, 0.5, 1 / 3, 1 / 9, math.sqrt(1 / 3)),
            ("single", 1, None, 2.0, 0.5, 2.0),
            ("constant and right", 3, 1.0, 0.0, 0.0, 0.0),
            ("constant and wrong", 2, 0.0, 1.0, 0.5, math.sqrt(2)),
            ("zero label", 2, 0.0, 1.0, 2.0**52, 1.0),
        ],
    )


def test_model_summary_pivots_metrics_by_model(spark, small_dir):
    metrics = collect_by_key(
        queries.regression_metrics(spark, small_dir), "model", "dataset"
    )
    expected = [
        (
            dataset,
            metric.upper(),
            *(round(metrics[model, dataset][metric], 2) for model in MODELS),
        )
        for dataset in ("Train", "Test")
        for metric in evaluation.METRICS
    ]
    assert_same_rows(queries.model_summary(spark, small_dir).collect(), expected)


def test_model_summary_always_has_eight_rows(spark):
    log_df = create_prediction_log(
        spark, {"random_forest": [(1.125, 1)], "other": [(1, 9)]}
    )
    log_df = log_df.union(
        create_prediction_log(spark, {"random_forest": [(1, 9)]}, dataset="test")
    )
    summary = collect_by_key(evaluation.model_summary(log_df), "dataset", "metric")
    assert len(summary) == 8 and summary["Train", "MAE"][2:] == (0, *[None] * 5)
    assert summary["Test", "MAE"][2:] == (1, None, None, 0.12, None, None)


def test_champion_selection_breaks_ties_by_name_and_writes_json(spark, tmp_path):
    log_df = create_prediction_log(spark, {"b": [(1, 3)], "a": [(1, 3)], "B": [(1, 4)]})
    log_df = log_df.union(
        create_prediction_log(
            spark, {"b": [(1, 2)], "untested": [(1, 1)]}, dataset="Train"
        )
    )
    data_dir = write_tables(tmp_path, logged_predictions=log_df)
    assert collect_tuples(jobs.select_champion_model(spark, data_dir, data_dir)) == [
        ("a", None, 2.0, None, 1, True),
        ("b", 1.0, 2.0, 1.0, 2, False),
        ("B", None, 3.0, None, 3, False),
    ]
    assert json.loads((tmp_path / "champion.json").read_text()) == {
        "model": "a",
        "test_rmse": 2,
    }


def test_feature_drift_for_identical_disjoint_and_all_null_distributions(spark):
    train_df = table(
        spark, "delivery_times", [{"distance_km": km} for km in (1.0, 2.0, 2.0, 3.0)]
    )
    distances_by_month = {1: (1.0, 2.0, 2.0, 3.0), 2: (9.0,), 3: (3.0,), 4: (None,)}
    rows = [
        {
            "requested_at": datetime(2025, month, 1),
            "distance_km": km,
            "preparation_time_min": 1,
        }
        | ({"weather": "Hail"} if month == 2 else {})
        for month, distances in distances_by_month.items()
        for km in distances
    ]
    report_df = monitoring.feature_drift(train_df, table(spark, "eta_requests", rows))
    drift = collect_by_key(report_df, "feature", "year_month")
    assert [
        drift["distance_km", 202500 + month].drift for month in distances_by_month
    ] == [0, 1, 0.75, None]
    assert [drift["weather", 202500 + month].drift for month in distances_by_month] == [
        0,
        1,
        0,
        0,
    ]
    assert (
        drift["preparation_time_min", 202501][2:] == (0, 4, None) and len(drift) == 28
    )


def reference_isotonic_regression(x, y, x_eval):
    """Fit an isotonic regression with the min-max formula and interpolate it at `x_eval`.

    Each fitted value is the maximum over interval starts of the minimum interval mean over ends.
    """
    knots, knot_indices = np.unique(x, return_inverse=True)
    counts, sums = (np.cumsum([0, *np.bincount(knot_indices, w)]) for w in (None, y))
    fitted = np.full(len(knots), -np.inf)
    for start in range(len(knots)):
        means = (sums[start + 1 :] - sums[start]) / (
            counts[start + 1 :] - counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.interp(x_eval, knots, fitted)


def test_calibration_adjusts_only_rainy_predictions(spark, small_dir, tmp_path):
    joined = connect_duckdb(small_dir).sql(
        """SELECT order_id, model, coalesce(weather = 'Rainy', false) AS is_rainy, y_true, y_pred,
                  dataset
           FROM logged_predictions JOIN delivery_times USING (order_id)"""
    )
    expected = []
    for _, rows in joined.df().groupby("model"):
        train = rows[rows.is_rainy & (rows.dataset == "Train")]
        test = rows[rows.dataset == "Test"]
        calibrated = reference_isotonic_regression(
            train.y_pred, train.y_true, test.y_pred
        )
        test = test.assign(
            y_calibrated=np.where(test.is_rainy, calibrated, test.y_pred)
        )
        expected += test.drop(columns="dataset").itertuples(index=False)
    assert_same_rows(
        jobs.rainy_calibration(spark, small_dir, str(tmp_path)).collect(), expected
    )
    saved_df = spark.read.parquet(str(tmp_path / "calibration"))
    assert saved_df.select("model").distinct().count() == len(MODELS)


def test_isotonic_fit_is_exact_when_pool_count_exceeds_task_limit(spark, monkeypatch):
    monkeypatch.setattr(calibration, "MAX_POOLS_PER_TASK", 20)
    x = np.arange(-30.0, 60.0)
    y = np.where(x == 5, 300, x)
    segments_df = calibration.fit_isotonic(
        create_prediction_log(spark, {"rising": zip(y, x), "flat": [(7, 0)]})
    )
    x_eval = [-99, -0.0, *np.arange(-30.5, 61, 1.25)]
    eval_df = create_prediction_log(
        spark, {model: zip(x_eval, x_eval) for model in ("rising", "flat", "unknown")}
    )
    calibrated_pdf = (
        calibration.apply_isotonic(eval_df, segments_df)
        .toPandas()
        .sort_values("order_id")
    )
    actual = calibrated_pdf.groupby("model").y_calibrated.apply(list)
    assert actual["rising"] == pytest.approx(
        reference_isotonic_regression(x, y, x_eval)
    )
    assert actual["flat"] == [7] * len(x_eval) and actual["unknown"] == x_eval


def create_drifting_prediction_log(spark, output_dir, recent_error):
    """Write the orders and a year of logged predictions, and return the data directory.

    The better model's error changes from 1 to `recent_error` in the second half of the year.
    """
    orders, rows = generate_orders(900), []
    for order in orders[:600]:
        month = 1 + order["order_id"] // 50
        for model, error in {
            "better": recent_error if month > 6 else 1,
            "worse": 5,
        }.items():
            rows.append(
                {
                    "order_id": order["order_id"],
                    "model": model,
                    "dataset": "Train" if order["order_id"] % 5 else "Test",
                    "y_true": float(order["delivery_time_min"]),
                    "y_pred": float(order["delivery_time_min"] - error),
                    "ordered_at": datetime(2024, month, 1),
                }
            )
    log_df = table(spark, "logged_predictions", rows)
    return write_tables(
        output_dir,
        delivery_times=table(spark, "delivery_times", orders),
        logged_predictions=log_df,
    )


@pytest.mark.parametrize(
    "recent_error, n_rows, promoted", [(1, 1, False), (2, 2, False), (9, 2, True)]
)
def test_challenger_is_promoted_only_if_it_outperforms_decayed_model(
    spark, tmp_path, recent_error, n_rows, promoted
):
    data_dir = create_drifting_prediction_log(spark, tmp_path, recent_error)
    policy = RetrainingPolicy(recent_months=6, challengers=["lasso_regression"])
    results = retrain_on_decay(spark, data_dir, data_dir, policy=policy).collect()
    expected_values = (
        1.0,
        recent_error,
        date(2024, 7, 1),
        60,
        recent_error > 1,
        not promoted,
    )
    assert len(results) == n_rows and results[0] == (
        "deployed",
        "better",
        *expected_values,
    )
    assert json.loads((tmp_path / "champion.json").read_text())["promoted"] == promoted
    assert (tmp_path / "model").exists() == promoted
    if promoted:
        assert list(load_models(spark, [f"{data_dir}/model"]).linear) == [
            "lasso_regression"
        ]


def test_small_rmse_increase_is_not_flagged_as_decay(spark, tmp_path):
    rows = [
        order
        | {
            "ordered_at": datetime(2024, 1 + i // 50, 1),
            "y_pred": order["delivery_time_min"]
            + (i % 10) * (1.03 if i >= 450 else 1.0),
        }
        for i, order in enumerate(generate_orders(600))
    ]
    data_dir = write_tables(tmp_path, served_orders=table(spark, "served_orders", rows))
    (deployed,) = retrain_on_served_orders(spark, data_dir).collect()
    assert deployed.recent_rmse > deployed.history_rmse
    assert deployed.is_champion and not deployed.has_decayed


def test_all_default_challengers_outperform_decayed_model(spark, small_dir, tmp_path):
    results = collect_by_key(
        retrain_on_served_orders(spark, small_dir, str(tmp_path)), "model"
    )
    deployed = results.pop("deployed")
    assert set(results) == set(RetrainingPolicy().challengers) and deployed.has_decayed
    assert all(row.recent_rmse < deployed.recent_rmse for row in results.values())
    (champion,) = [row for row in results.values() if row.is_champion]
    assert champion.recent_rmse == min(row.recent_rmse for row in results.values())
    assert (
        json.loads((tmp_path / "model" / "model.json").read_text())["name"]
        == champion.model
    )
