import random
from collections import defaultdict

import numpy as np
import pytest

from doorstep.models import ensemble, explanation, scoring
from doorstep.operators.cleaning import clean_requests
from doorstep.plans.evaluation.queries import model_summary
from doorstep.plans.explanation import jobs, queries
from doorstep.plans.training.queries import predict, score_stored_trees
from doorstep.settings import BOOSTED_MODELS, MODELS, ORDER_FEATURE_SPEC, TREE_MODELS
from doorstep.sources.tables import read_table
from tests import trees as plain
from tests.support import (
    assert_same_rows,
    collect_by_key,
    generate_orders,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def ensembles():
    rng = random.Random(7)
    depths = dict(
        zip([*TREE_MODELS, "constant"], [(3, 5, 11), (0, 1, 3, 3), (0, 2, 6), (0, 0)])
    )
    return {
        model: [
            {
                "model": model,
                "weight": rng.uniform(-1, 1),
                "nodes": plain.generate_random_tree(rng, depth),
            }
            for depth in depths[model]
        ]
        for model in depths
    }


@pytest.mark.parametrize(
    "broadcast_limit", [10**6, 25, 1], ids=["broadcast", "mixed", "in pieces"]
)
def test_predictions_and_shapley_values_match_brute_force(
    spark, ensembles, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", broadcast_limit)
    monkeypatch.setattr(ensemble, "SMALL_TREE_NODES", 20)
    monkeypatch.setattr(scoring, "_PIECE_NODES", 40)
    rows = generate_orders(12)
    orders_df = table(spark, "delivery_times", rows)
    trees_df = plain.create_model_trees_df(spark, sum(ensembles.values(), []))
    predictions = collect_by_key(
        scoring.predict_trees(orders_df, trees_df, ["order_id"]), "order_id", "model"
    )
    explanations = collect_by_key(
        scoring.explain_trees(orders_df, trees_df, ["order_id"]), "order_id", "model"
    )
    assert len(predictions) == len(explanations) == len(rows) * len(ensembles)
    for (order_id, model), actual in explanations.items():
        model_trees = ensembles[model]
        row = rows[order_id]
        assert predictions[order_id, model].y_pred == pytest.approx(
            plain.predict(model_trees, row)
        )
        assert actual.base_value == pytest.approx(
            plain.predict(model_trees, row, known=())
        )
        assert actual.contributions == pytest.approx(
            plain.reference_shapley_values(model_trees, row), abs=1e-10
        )


def test_empty_trees_or_orders_return_empty_results(spark, ensembles):
    orders_df = table(spark, "delivery_times", generate_orders(3))
    trees_df = plain.create_model_trees_df(spark, ensembles["random_forest"])
    assert scoring.predict_trees(
        orders_df, trees_df.where("false"), ["order_id"]
    ).isEmpty()
    shap_sums_df = explanation.compute_shap_sums(
        orders_df.where("false"), trees_df, "order_id"
    )
    assert explanation.shap_summary(shap_sums_df).isEmpty()


def reference_feature_importance(model, trees):
    scores = defaultdict(list)
    for nodes in (tree["nodes"] for tree in trees):
        node_values = [
            plain.expected_tree_prediction(nodes, None, (), idx)
            for idx in range(len(nodes))
        ]
        splits = [
            (idx, node) for idx, node in enumerate(nodes) if node["feature"] is not None
        ]
        for idx, node in splits:
            children = node["left_child"], node["right_child"]
            score_by_model = {
                "random_forest": node["gain"]
                / sum(split["gain"] for _, split in splits),
                "gradient_boosting": node["gain"],
                "categorical_boosting": sum(
                    nodes[child]["cover"] * (node_values[child] - node_values[idx]) ** 2
                    for child in children
                ),
            }
            scores[node["feature"]].append(score_by_model[model])
    agg_fn = np.mean if model == "gradient_boosting" else np.sum
    scale = (100 if model == "categorical_boosting" else 1) / sum(
        map(agg_fn, scores.values())
    )
    return [
        (model, name, round(float(scale * agg_fn(split_scores)), 3))
        for name, split_scores in scores.items()
    ]


def test_feature_importance_matches_reference(spark, ensembles):
    result_df = explanation.feature_importance(
        plain.create_model_trees_df(spark, sum(ensembles.values(), []))
    )
    expected = [
        row
        for model in TREE_MODELS
        for row in reference_feature_importance(model, ensembles[model])
    ]
    assert_same_rows(result_df.collect(), expected)


def test_feature_importance_is_zero_when_gain_is_zero(spark):
    stump = plain.generate_random_tree(random.Random(1), 1)
    zero_gain_nodes = [
        node | {"gain" if node["feature"] else "leaf_value": 0.0} for node in stump
    ]
    trees = [
        {"model": model, "weight": 1.0, "nodes": zero_gain_nodes}
        for model in TREE_MODELS
    ]
    result_df = explanation.feature_importance(
        plain.create_model_trees_df(spark, trees)
    )
    assert collect_tuples(result_df, "importance") == [(0.0,)] * 3


@pytest.fixture(scope="module")
def contributions(spark, tiny_dir):
    requests_df = clean_requests(read_table(spark, tiny_dir, "eta_requests"))
    return (
        queries.shap_values(spark, tiny_dir).join(requests_df, "request_id").toPandas()
    )


def test_shap_values_and_base_value_sum_to_predictions(spark, tiny_dir, contributions):
    groups = contributions.groupby(["request_id", "model"])
    totals = groups.contribution.sum() + groups.base_value.first()
    expected = [(*key, total) for key, total in totals.items()]
    assert_same_rows(score_stored_trees(spark, tiny_dir).collect(), expected)


def test_stored_tree_predictions_match_reference_traversal(spark, tiny_dir):
    trees = read_table(spark, tiny_dir, "model_trees").collect()
    requests = collect_by_key(read_table(spark, tiny_dir, "eta_requests"), "request_id")
    predictions = score_stored_trees(spark, tiny_dir).collect()
    assert {row.model for row in predictions} == set(TREE_MODELS)
    for row in predictions:
        model_trees = [tree for tree in trees if tree.model == row.model]
        assert row.y_pred == pytest.approx(
            plain.predict(model_trees, requests[row.request_id])
        )


def test_predict_scores_train_and_test_splits_used_for_fitting(spark, tiny_dir):
    orders = collect_by_key(read_table(spark, tiny_dir, "delivery_times"), "order_id")
    predictions_pdf = predict(spark, tiny_dir).toPandas()
    assert set(predictions_pdf.model) == {"lasso_regression"}
    assert predictions_pdf.y_true.tolist() == [
        orders[i].delivery_time_min for i in predictions_pdf.order_id
    ]
    bias = (
        (predictions_pdf.y_true - predictions_pdf.y_pred)
        .groupby(predictions_pdf.dataset)
        .mean()
        .abs()
    )
    assert bias["Train"] < 1e-9 < bias["Test"]


def compute_mean_contributions(pdf):
    return round(pdf.contribution.mean(), 3), round(pdf.contribution.abs().mean(), 3)


def test_shap_summaries_match_mean_contributions(spark, tiny_dir, contributions):
    groups = contributions.groupby(["model", "feature"])
    expected_summary = [
        (*key, *compute_mean_contributions(rows)) for key, rows in groups
    ]
    assert_same_rows(queries.shap_summary(spark, tiny_dir).collect(), expected_summary)
    expected_by_category = [
        (model, feature, category, *compute_mean_contributions(category_rows))
        for (model, feature), rows in groups
        if model in BOOSTED_MODELS and feature in ORDER_FEATURE_SPEC.categorical
        for category, category_rows in rows.groupby(feature)
    ]
    assert_same_rows(
        queries.shap_by_category(spark, tiny_dir).collect(), expected_by_category
    )


@pytest.mark.parametrize("broadcast_limit", [10**6, 1], ids=["broadcast", "in pieces"])
def test_unused_categorical_feature_has_zero_contribution(
    spark, ensembles, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", broadcast_limit)
    orders_df = table(spark, "delivery_times", generate_orders(5))
    trees_df = plain.create_model_trees_df(spark, ensembles["gradient_boosting"])
    shap_sums_df = explanation.compute_shap_sums(orders_df, trees_df, "order_id").where(
        "feature = 'vehicle_type'"
    )
    by_category_df = explanation.shap_by_category(shap_sums_df)
    assert collect_tuples(by_category_df) == [
        ("gradient_boosting", "vehicle_type", "Bike", 0.0, 0.0)
    ]
    assert explanation.shap_summary(shap_sums_df).isEmpty()


def test_shap_distribution_bins_random_forest_contributions(
    spark, tiny_dir, contributions
):
    expected = []
    for feature, rows in contributions[contributions.model == "random_forest"].groupby(
        "feature"
    ):
        if feature in ORDER_FEATURE_SPEC.numeric:
            values = rows[feature]
        else:
            (column,) = [
                name
                for name in ORDER_FEATURE_SPEC.categorical
                if feature.startswith(name)
            ]
            values = rows[column] == feature.removeprefix(f"{column}_")
        lo = rows.contribution.min()
        hi = rows.contribution.max()
        bins = np.minimum(
            1 + np.floor(10 * (rows.contribution - lo) / (hi - lo or 1)), 10
        )
        for bin_id, bin_values in values.groupby(bins):
            mean = float(bin_values.mean()) if bin_values.count() else None
            expected.append((feature, int(bin_id), lo, hi, len(bin_values), mean))
    assert_same_rows(queries.shap_distribution(spark, tiny_dir).collect(), expected)


def test_model_reports_returns_and_writes_all_four_reports(spark, tiny_dir, tmp_path):
    expected = [
        ("model_summary", model, row.dataset, None, row.metric, row[model])
        for row in model_summary(spark, tiny_dir).collect()
        for model in MODELS
    ]
    jobs.model_reports(spark, tiny_dir, str(tmp_path))
    result_df = jobs.model_reports(spark, tiny_dir, str(tmp_path))
    for query in (
        queries.feature_importance,
        queries.shap_summary,
        queries.shap_by_category,
    ):
        report_df, name = query(spark, tiny_dir), query.__name__
        written_df = spark.read.csv(
            str(tmp_path / name), report_df.schema, header=True
        ).fillna("")
        assert_same_rows(
            collect_tuples(written_df, *report_df.columns), report_df.collect()
        )
        for row in map(lambda r: r.asDict(), report_df.collect()):
            keys = row.pop("model"), row.pop("feature"), row.pop("category_value", None)
            expected += [(name, *keys, *metric) for metric in row.items()]
    assert_same_rows(result_df.collect(), expected)


def test_feature_comparison_keeps_features_present_in_all_three_reports(
    spark, tiny_dir
):
    report_queries = (
        queries.coefficient_table,
        queries.feature_importance,
        queries.shap_summary,
    )
    coefficients, importance, shap = (
        collect_by_key(q(spark, tiny_dir), "model", "feature") for q in report_queries
    )
    expected = [
        (
            feature,
            coefficients["linear_regression", feature].coefficient,
            coefficients["lasso_regression", feature].coefficient,
            row.importance,
            *shap[model, feature][2:],
        )
        for (model, feature), row in importance.items()
        if model == "random_forest" and ("linear_regression", feature) in coefficients
    ]
    assert len(expected) > len(ORDER_FEATURE_SPEC.numeric)
    assert_same_rows(jobs.feature_comparison(spark, tiny_dir).collect(), expected)
