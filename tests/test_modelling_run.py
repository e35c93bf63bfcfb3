from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from doorstep.models import fitted
from doorstep.models.fitted import Models
from doorstep.operators.encoding import get_stored_levels
from doorstep.plans.training import analysis, jobs
from doorstep.plans.training.queries import predict
from doorstep.plans.training.run import ModellingRun
from doorstep.settings import (
    BOOSTED_MODELS,
    DEFAULT_PARAMETERS,
    LINEAR_MODELS,
    MODELS,
    TREE_MODELS,
    LinearSettings,
    apply_overrides,
)
from doorstep.sources import ledger
from tests import trees as plain
from tests.support import (
    assert_same_rows,
    collect_by_key,
    reference_encode_features,
    generate_orders,
    rmse,
    table,
    write_tables,
)

FAST_CONFIG = apply_overrides(
    DEFAULT_PARAMETERS,
    {
        "folds": 3,
        "random_forest": {"trees": 8},
        "gradient_boosting": {"trees": 20, "learning_rate": 0.25},
        "categorical_boosting": {"iterations": 20, "learning_rate": 0.25},
    },
)


def write_random_orders(spark, data_dir, n_orders=501):
    return write_tables(
        data_dir,
        delivery_times=table(spark, "delivery_times", generate_orders(n_orders)),
    )


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_random_orders(spark, tmp_path_factory.mktemp("source"))


@pytest.fixture(scope="module")
def finished(spark, source, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("run"))
    jobs.train_and_report(spark, source, output_dir, FAST_CONFIG)
    return ModellingRun(spark, source, output_dir, FAST_CONFIG)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_prepare_inputs_fits_encoding_on_train_split_and_writes_all_outputs(
    spark, source, tmp_path
):
    jobs.prepare_model_inputs(spark, source, str(tmp_path))
    inputs_pdf = (
        jobs.prepare_model_inputs(spark, source, str(tmp_path))
        .orderBy("order_id")
        .toPandas()
    )
    assert inputs_pdf.dataset.value_counts().to_dict() == {"Train": 400, "Test": 101}
    expected = reference_encode_features(
        inputs_pdf[inputs_pdf.dataset == "Train"], inputs_pdf
    )
    assert np.stack(inputs_pdf.encoded) == pytest.approx(expected.to_numpy())

    def read_output(name):
        return spark.read.csv(
            str(tmp_path / "inputs" / name), header=True, inferSchema=True
        )

    assert [read_output(name).count() for name in ("cleaned", "split", "labels")] == [
        501
    ] * 3
    encoded_pdf = (
        read_output("encoded")
        .orderBy("order_id")
        .drop("order_id", "dataset")
        .toPandas()
    )
    assert encoded_pdf.to_numpy() == pytest.approx(expected.to_numpy())
    assert {"weather_Rainy", "weather_rainy_2", "traffic_level_High "} < set(
        encoded_pdf
    )
    native_df = spark.read.parquet(str(tmp_path / "inputs" / "native"))
    assert get_stored_levels(native_df)["weather"] == [
        "",
        "Clear",
        "Rainy",
        "Unknown",
        "rainy",
    ]


def test_summary_and_scores_match_written_predictions(finished):
    predictions_pdf = finished.predictions().toPandas()
    assert len(predictions_pdf) == 5 * 501
    assert (predictions_pdf.groupby("order_id").dataset.nunique() == 1).all()
    summary = collect_by_key(finished.summary(), "dataset", "metric")
    scores = collect_by_key(finished.scores(), "model")
    for (model, dataset), group in predictions_pdf.groupby(["model", "dataset"]):
        expected_rmse = rmse(group.y_true - group.y_pred)
        assert summary[dataset, "RMSE"][model] == round(expected_rmse, 2) < 6
        assert summary[dataset, "RMSE"].n_rows == len(group)
        if dataset == "Train":
            assert scores[model][1:3] == pytest.approx((400, expected_rmse))
    assert all(scores[model].cv_rmse is None for model in LINEAR_MODELS)
    for row in map(scores.get, TREE_MODELS):
        assert max(row.train_rmse, row.cv_mae) < row.cv_rmse < 6.5


def test_reports_cover_applicable_models(spark, finished):
    models_by_report = {
        "coefficients": LINEAR_MODELS,
        "feature_importance": TREE_MODELS,
        "shap_summary": TREE_MODELS,
        "shap_by_category": BOOSTED_MODELS,
        "training_scores": MODELS,
    }
    for name, models in models_by_report.items():
        report_df = spark.read.csv(finished.path("reports", name), header=True)
        assert {row.model for row in report_df.collect()} == set(models)


def test_resuming_completed_run_is_noop(finished):
    mtimes_before = get_file_mtimes(finished.output_dir)
    finished.run(resume=True)
    assert (
        finished.fitted == [] and get_file_mtimes(finished.output_dir) == mtimes_before
    )


def test_prediction_runs_standalone_from_output_dir(spark, finished):
    expected = finished.predictions().collect()
    model_mtimes = get_file_mtimes(finished.path("models"))
    prediction_mtimes = get_file_mtimes(finished.path("predictions"))
    rerun_df = jobs.predict_all_models(spark, None, finished.output_dir, FAST_CONFIG)
    assert_same_rows(rerun_df.collect(), expected)
    assert get_file_mtimes(finished.path("models")) == model_mtimes
    assert get_file_mtimes(finished.path("predictions")) != prediction_mtimes


def test_resume_refits_only_incomplete_models(
    spark, source, finished, tmp_path, monkeypatch
):
    incomplete_models = ["random_forest", "gradient_boosting"]
    original_save = Models.save

    def save_then_interrupt(models, session, name, model_dir):
        original_save(models, session, name, model_dir)
        if name in incomplete_models:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Models, "save", save_then_interrupt)
        ModellingRun(spark, source, str(tmp_path), FAST_CONFIG).run(resume=True)
    mtimes_before = get_file_mtimes(tmp_path / "inputs") | get_file_mtimes(
        tmp_path / "models" / "lasso_regression"
    )

    resumed_run = ModellingRun(spark, source, str(tmp_path), FAST_CONFIG)
    resumed_run.run(resume=True)
    assert (
        resumed_run.fitted == incomplete_models
        and mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    )
    assert_same_rows(
        resumed_run.predictions().collect(), finished.predictions().collect()
    )
    assert_same_rows(resumed_run.summary().collect(), finished.summary().collect())


def test_forest_fit_failure_preserves_other_models(
    spark, source, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fitted, "fit_forests", raise_interrupted)
        ModellingRun(spark, source, str(tmp_path), FAST_CONFIG).run(resume=True)
    resumed_run = ModellingRun(spark, source, str(tmp_path), FAST_CONFIG)
    resumed_run.run("predict", "predict")
    assert resumed_run.fitted == ["random_forest"]


def test_standalone_training_scores_match_full_run(spark, source, finished):
    scores_df = jobs.train_all_models(spark, source, None, FAST_CONFIG)
    assert_same_rows(scores_df.collect(), finished.scores().collect())
    train_pdf = finished.inputs().where("dataset = 'Train'").toPandas()
    x = reference_encode_features(train_pdf, train_pdf).assign(one=1.0)
    y = train_pdf.delivery_time_min
    expected_rmse = rmse(y - x @ np.linalg.lstsq(x, y)[0])
    assert collect_by_key(scores_df, "model")["linear_regression"][
        1:3
    ] == pytest.approx((400, expected_rmse))


def test_saved_model_reproduces_run_predictions(spark, source, finished):
    expected = finished.predictions().where("model = 'lasso_regression'").collect()
    for model_dir in (None, finished.path("models", "lasso_regression")):
        assert_same_rows(
            predict(spark, source, model_dir=model_dir).collect(), expected
        )


def test_analysis_matches_reference_and_does_not_modify_run(spark, finished, tmp_path):
    mtimes_before = get_file_mtimes(finished.output_dir)
    reports = analysis.write_run_analysis(spark, finished.output_dir, str(tmp_path))
    assert get_file_mtimes(finished.output_dir) == mtimes_before

    test_df = finished.inputs().where("dataset = 'Test'")
    test_pdf = finished.predictions().toPandas().merge(test_df.toPandas())
    expected = []
    for feature in ("traffic_level", "weather", "vehicle_type"):
        for (model, level), group in test_pdf.groupby(["model", feature]):
            r2 = 1 - rmse(group.y_true - group.y_pred) ** 2 / group.y_true.var(ddof=0)
            expected.append((model, feature, level, len(group), r2))
    assert_same_rows(reports["segment_r2"].collect(), expected)
    grid_counts_df = reports["predicted_vs_actual"].groupBy("model", "feature").sum("n")
    shap_counts_df = reports["shap_distribution"].groupBy("feature").sum("n")
    assert {row[-1] for row in grid_counts_df.collect() + shap_counts_df.collect()} == {
        101
    }

    forest = finished.models(["random_forest"]).trees.collect()
    shap_values = [
        plain.reference_shapley_values(forest, order) for order in test_df.collect()
    ]
    comparison = collect_by_key(reports["feature_comparison"], "feature")
    assert (
        set(comparison)
        == set(reference_encode_features(test_pdf, test_pdf))
        == set(dict(shap_counts_df.collect()))
    )
    for feature, row in comparison.items():
        expected_shap = np.mean(
            [abs(order_shap.get(feature, 0)) for order_shap in shap_values]
        )
        assert row.forest_mean_abs_shap == pytest.approx(expected_shap, abs=0.00051)
    with pytest.raises(FileNotFoundError, match="models/random_forest"):
        analysis.write_run_analysis(spark, str(tmp_path), str(tmp_path))


def test_parameter_or_input_change_invalidates_saved_models(spark, tmp_path):
    data_dir = write_random_orders(spark, tmp_path, 60)

    def resume_and_get_refitted(parameters):
        run = ModellingRun(
            spark, data_dir, str(tmp_path / "run"), parameters, LINEAR_MODELS
        )
        run.run(last="train", resume=True)
        return tuple(run.fitted)

    high_alpha_params = replace(
        DEFAULT_PARAMETERS, lasso_regression=LinearSettings(1.0)
    )
    assert resume_and_get_refitted(DEFAULT_PARAMETERS) == LINEAR_MODELS
    assert resume_and_get_refitted(high_alpha_params) == ("lasso_regression",)
    assert resume_and_get_refitted(replace(high_alpha_params, seed=1)) == LINEAR_MODELS
    write_random_orders(spark, tmp_path, 61)
    assert resume_and_get_refitted(replace(high_alpha_params, seed=1)) == LINEAR_MODELS
    assert not (tmp_path / "run" / "predictions").exists()


@pytest.mark.parametrize("with_checksum", [True, False])
def test_truncated_ledger_record_is_treated_as_incomplete(
    spark, tmp_path, with_checksum
):
    with ledger.making(spark, str(tmp_path), {"seed": 1}):
        assert not ledger.is_up_to_date(spark, str(tmp_path), {"seed": 1})
    assert ledger.is_up_to_date(spark, str(tmp_path), {"seed": 1})
    (record_path,), (checksum_path,) = tmp_path.glob("_*.json"), tmp_path.glob(".*.crc")
    record_path.write_text(record_path.read_text()[:5])
    if not with_checksum:
        checksum_path.unlink()
    assert not ledger.is_up_to_date(spark, str(tmp_path), {"seed": 1})


@pytest.mark.parametrize("roles", [{"numeric": []}, {"categorical": []}])
def test_run_supports_only_numeric_or_only_categorical_features(spark, source, roles):
    parameters = apply_overrides(FAST_CONFIG, {"columns": roles, "folds": 2})
    summary = collect_by_key(
        jobs.train_and_report(spark, source, None, parameters), "dataset", "metric"
    )
    assert all(summary["Train", "R2"][model] > 0 for model in MODELS)


@pytest.mark.parametrize(
    "changes",
    [
        {"trees": 5},
        {"random_forest": {"depth": 5}},
        {"random_forest": {"trees": 0}},
        {"folds": 1},
    ],
)
def test_unknown_or_invalid_overrides_are_rejected(changes):
    with pytest.raises(ValueError):
        apply_overrides(DEFAULT_PARAMETERS, changes)
