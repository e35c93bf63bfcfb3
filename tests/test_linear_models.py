import math

import numpy as np
import pytest

from doorstep.models.fitted import fit_models
from doorstep.models.serving import build_responses, validate_requests
from doorstep.operators import segment_models, transfer
from doorstep.operators.cleaning import clean_orders
from doorstep.operators.dictionaries import Dictionaries
from doorstep.operators.splitting import IS_TRAIN, assign_folds
from doorstep.plans import get_sql_definition
from doorstep.plans.explanation.queries import coefficient_table
from doorstep.plans.preparation.inputs import read_clean_orders, read_train_and_new
from doorstep.plans.training import queries
from doorstep.settings import ORDER_FEATURE_SPEC, Fit, LinearSettings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    reference_encode_features,
    generate_orders,
    rmse,
    table,
    collect_tuples,
)


def fit_reference_model(train_pdf, alpha):
    """Fit by least squares or proximal gradient descent; return coefficients and a predict function."""
    features = reference_encode_features(train_pdf, train_pdf).fillna(0)
    x = (features - features.mean()).to_numpy()
    y = train_pdf[ORDER_FEATURE_SPEC.label].to_numpy(float)
    weights = np.linalg.lstsq(x, y, rcond=1e-10)[0]
    gram, xty = x.T @ x / len(x), x.T @ y / len(x)
    for _ in range(50_000 if alpha else 0):
        updated_weights = weights + xty - gram @ weights
        prev_weights = weights
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - alpha, 0
        )
        if np.abs(weights - prev_weights).max() < 1e-12:
            break

    def predict(pdf):
        return (
            y.mean()
            + (reference_encode_features(train_pdf, pdf).fillna(0) - features.mean())
            @ weights
        )

    return dict(zip(features, weights)), predict


@pytest.mark.parametrize(
    "query, alpha", [(queries.linear_regression, 0), (queries.lasso_regression, 0.1)]
)
def test_predictions_and_coefficients_match_reference_model(
    spark, tiny_dir, query, alpha
):
    train_pdf, scoring_pdf = (
        df.toPandas() for df in read_train_and_new(spark, tiny_dir)
    )
    coefficients, predict = fit_reference_model(train_pdf, alpha)
    expected = zip(scoring_pdf.source, scoring_pdf.row_id, predict(scoring_pdf))
    predictions = collect_tuples(query(spark, tiny_dir), "source", "row_id", "y_pred")
    assert_same_rows(predictions, expected, tolerance=1e-7)

    coef_rows = (
        coefficient_table(spark, tiny_dir)
        .where(f"model = '{query.__name__}'")
        .collect()
    )
    assert {name: value for _, name, value in coef_rows} == pytest.approx(
        coefficients, abs=5.01e-4
    )


EDGE_CASE_OVERRIDES = {
    "twin categories": lambda row: {"time_of_day": row["traffic_level"]},
    "twin numbers": lambda row: {"courier_experience_yrs": 2 * row["distance_km"]},
    "constant number": lambda row: {
        "courier_experience_yrs": 0.1 if row["order_id"] % 3 else None
    },
    "absent number": lambda row: {"courier_experience_yrs": None},
    "far from zero": lambda row: {"distance_km": 1e9 + row["distance_km"]},
    "lone baseline": lambda row: {
        "time_of_day": row["time_of_day"] if row["order_id"] else None
    },
    "constant label": lambda row: {"delivery_time_min": 30},
}


@pytest.mark.parametrize("case", EDGE_CASE_OVERRIDES)
def test_fits_satisfy_kkt_conditions_on_edge_case_columns(spark, case):
    rows = [row | EDGE_CASE_OVERRIDES[case](row) for row in generate_orders(400)]
    train_df = clean_orders(table(spark, "delivery_times", rows))
    models = fit_models(
        train_df, [Fit(str(a), LinearSettings(a)) for a in (0.0, 1e-4, 0.1, 2.0)]
    )
    predictions_pdf = models.predict_labelled(train_df).toPandas()
    train_pdf = train_df.toPandas()
    features = reference_encode_features(train_pdf, train_pdf).fillna(0).to_numpy()
    for name, group in predictions_pdf.sort_values("order_id").groupby("model"):
        residual = (group.y_true - group.y_pred).to_numpy()
        neg_gradient = features.T @ residual / 400
        weights = np.array(models.linear[name].coefficients)
        assert abs(residual.mean()) < 1e-6
        assert np.abs(neg_gradient).max() <= float(name) + 1e-6
        active = weights != 0
        assert neg_gradient[active] == pytest.approx(
            float(name) * np.sign(weights[active]), abs=1e-6
        )


def test_fit_accepts_single_row_and_rejects_empty_input(spark):
    train_df = clean_orders(table(spark, "delivery_times", generate_orders(1)))
    fit_specs = [Fit("plain", LinearSettings()), Fit("lasso", LinearSettings(0.1))]
    predictions = fit_models(train_df, fit_specs).predict_labelled(train_df).collect()
    assert [row.y_pred for row in predictions] == [row.y_true for row in predictions]
    with pytest.raises(ValueError, match="no rows"):
        fit_models(train_df.where("false"), fit_specs)


@pytest.fixture(scope="module")
def folded(spark, tiny_dir):
    return assign_folds(read_clean_orders(spark, tiny_dir)).toPandas()


def reference_residuals(train_pdf, test_pdf, alpha):
    return test_pdf[ORDER_FEATURE_SPEC.label] - fit_reference_model(train_pdf, alpha)[
        1
    ](test_pdf)


def reference_fold_residuals(folds_pdf, alpha):
    train_pdf = folds_pdf[folds_pdf.dataset == "Train"]
    return [
        reference_residuals(
            train_pdf[train_pdf.fold != k], train_pdf[train_pdf.fold == k], alpha
        )
        for k in range(5)
    ]


def test_saved_model_predictions_match_in_memory_model(spark, tiny_dir):
    responses_df = queries.saved_model_scoring(spark, tiny_dir)
    expected_df = queries.lasso_regression(spark, tiny_dir).where("source = 'new'")
    scored_rows = collect_tuples(
        responses_df.where("status = 'scored'"), "request_id", "y_pred"
    )
    assert_same_rows(scored_rows, collect_tuples(expected_df, "row_id", "y_pred"))
    assert responses_df.count() == 300


def test_only_requests_with_invalid_distance_are_rejected(spark):
    orders_df = assign_folds(
        clean_orders(table(spark, "delivery_times", generate_orders(50)))
    )
    model = fit_models(orders_df.where(IS_TRAIN), [Fit("lasso", LinearSettings(0.1))])
    distances = [None, math.nan, 0.0, -1.0, 900.0]
    rows = [{"request_id": n, "distance_km": km} for n, km in enumerate(distances)]
    requests_df = table(
        spark, "eta_requests", rows, weather="Sleet", courier_experience_yrs=-1.0
    )
    responses = sorted(
        collect_tuples(build_responses(requests_df, model, ["request_id"]))
    )
    assert [row[1:] for row in responses[:4]] == [("rejected", None)] * 4
    assert responses[4][1] == "scored" and responses[4][2] > 1000

    results = validate_requests(
        requests_df, Dictionaries(orders_df, ORDER_FEATURE_SPEC.categorical)
    ).collect()
    assert results[0].failed_columns == [
        "distance_km",
        "weather",
        "courier_experience_yrs",
    ]
    assert results[4].failed_columns == ["weather", "courier_experience_yrs"]


@pytest.mark.parametrize(
    "query", [queries.validate_eta_requests, queries.area_transfer_check]
)
def test_query_matches_sql(spark, small_dir, query):
    assert_matches_sql(
        query(spark, small_dir), small_dir, get_sql_definition(query.__name__)
    )


def test_per_weather_models_match_least_squares(spark, small_dir):
    orders_pdf = read_clean_orders(spark, small_dir).toPandas().dropna()

    def build_xy(pdf):
        return (
            np.column_stack([np.ones(len(pdf)), pdf[list(ORDER_FEATURE_SPEC.numeric)]]),
            pdf[ORDER_FEATURE_SPEC.label],
        )

    pooled_coefs = np.linalg.lstsq(*build_xy(orders_pdf))[0]
    expected = []
    for weather, group in orders_pdf.groupby("weather"):
        x, y = build_xy(group)
        group_coefs = np.linalg.lstsq(x, y)[0]
        expected.append(
            (
                weather,
                len(group),
                *group_coefs,
                rmse(y - x @ group_coefs),
                rmse(y - x @ pooled_coefs),
            )
        )
    assert_same_rows(queries.per_weather_models(spark, small_dir).collect(), expected)


def test_groups_without_unique_fit_still_report_pooled_rmse(spark):
    rows = [("exact", a, a * a, 1.0 + 2 * a - a * a) for a in range(6)]
    rows += [("collinear", a, 3 * a, float(a % 2)) for a in range(6)]
    rows += [("constant", a, 7, float(a)) for a in range(6)]
    rows += [("few", a, a * a, float(a)) for a in range(4)] + [("few", 9, None, 1.0)]
    df = spark.createDataFrame(rows, "kind string, a int, b int, y double")
    fits = collect_by_key(
        segment_models.fit_per_group(df, "kind", ["a", "b"], "y"), "kind"
    )
    assert fits["exact"][2:6] == pytest.approx((1, 2, -1, 0), abs=1e-6)
    for kind in ("collinear", "constant", "few"):
        assert fits[kind][2:6] == (None,) * 4 and fits[kind].pooled_rmse > 0

    collinear_df = df.where("kind = 'collinear'")
    collinear_fit_df = segment_models.fit_per_group(
        collinear_df, "kind", ["a", "b"], "y"
    )
    assert collect_tuples(collinear_fit_df, "n", "pooled_rmse") == [(6, None)]


@pytest.mark.parametrize(
    "trips, expected",
    [
        ([], []),
        ([("a", 1.0), ("a", 2.0)], [("a", 2, None, None, None)]),
        (
            [("a", 1.0), ("a", 3.0), ("b", 0.1), ("b", 0.1), ("b", 0.1)],
            [("a", 2, None, None, None), ("b", 3, 0.0, 0.0, 19.0)],
        ),
        (
            [("a", 1.0), ("b", 1.0), ("c", 2.0)],
            [
                ("a", 1, 0.0, 0.0, None),
                ("b", 1, 0.0, 0.0, None),
                ("c", 1, None, None, None),
            ],
        ),
    ],
)
def test_area_transfer_requires_two_distinct_distances_in_other_areas(
    spark, trips, expected
):
    rows = [
        {
            "customer_area": area,
            "delivery_distance_km": km,
            "delivery_time_min": 5 + 10 * km,
        }
        for area, km in trips
    ]
    result_df = transfer.area_transfer_check(table(spark, "deliveries", rows))
    assert_same_rows(result_df.collect(), expected, tolerance=1e-6)
