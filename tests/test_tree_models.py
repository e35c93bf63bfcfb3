from collections import defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, sin, xxhash64

from doorstep.models import boosting, cells, forest, selection
from doorstep.models.binning import fit_binning
from doorstep.models.bootstrap import Bootstrap
from doorstep.models.fitted import fit_models, load_models
from doorstep.models.label_statistics import compute_label_statistics
from doorstep.operators.cleaning import clean_orders
from doorstep.operators.evaluation import train_and_test_errors
from doorstep.operators.splitting import (
    IS_TEST,
    IS_TRAIN,
    assign_folds,
    split_train_test,
)
from doorstep.plans.preparation.inputs import read_clean_orders
from doorstep.plans.training import queries
from doorstep.settings import (
    ORDER_FEATURE_SPEC,
    SEED,
    CategoricalBoostingSettings,
    FeatureSpec,
    Fit,
    ForestSettings,
    GradientBoostingSettings,
    LinearSettings,
)
from tests import trees as plain
from tests.support import (
    assert_same_rows,
    collect_by_key,
    reference_encode_features,
    generate_orders,
    rmse,
    table,
    collect_tuples,
)

SMALL_MODEL_SETTINGS = {
    "forest": ForestSettings(trees=6, max_depth=7, min_samples_leaf=4),
    "gradient": GradientBoostingSettings(trees=20, learning_rate=0.3),
    "symmetric": CategoricalBoostingSettings(iterations=20, learning_rate=0.3),
}
FITS = [Fit(name, settings) for name, settings in SMALL_MODEL_SETTINGS.items()]


@pytest.fixture(scope="module")
def orders(spark):
    return assign_folds(
        clean_orders(table(spark, "delivery_times", generate_orders(600)))
    )


@pytest.fixture(scope="module")
def models(orders):
    return fit_models(orders.where(IS_TRAIN), FITS)


def collect_trees(models):
    trees_by_model = defaultdict(list)
    for tree in models.trees.orderBy("tree_id").collect():
        trees_by_model[tree.model].append(tree)
    return trees_by_model


def test_fitted_trees_are_well_formed_and_respect_settings(models):
    trees = collect_trees(models)
    assert {name: len(model_trees) for name, model_trees in trees.items()} == dict(
        zip(SMALL_MODEL_SETTINGS, [6, 21, 21])
    )
    for tree in sum(trees.values(), []):
        levels = list(plain.group_nodes_by_level(tree.nodes))
        assert sum(map(len, levels)) == len(tree.nodes)
        assert len(levels) - 1 <= (7 if tree.model == "forest" else 3)
        for node in tree.nodes:
            assert (
                (node.feature is None)
                == (node.leaf_value is not None)
                == (node.gain is None)
            )
            if node.feature is not None:
                children = tree.nodes[node.left_child], tree.nodes[node.right_child]
                assert node.cover == sum(child.cover for child in children) > 0
            assert (
                node.cover >= {"forest": 4, "gradient": 1, "symmetric": 0}[tree.model]
            )
        if tree.model == "symmetric":
            for level in levels:
                assert (
                    len({repr(node[:5]) for node in level if node.feature is not None})
                    <= 1
                )
    sample_sizes = {tree.nodes[0].cover for tree in trees["forest"]}
    assert len(sample_sizes) > 1 and all(abs(size - 480) < 100 for size in sample_sizes)


def test_boosted_leaf_values_are_regularized_mean_residuals(orders, models):
    rows = orders.where(IS_TRAIN).collect()
    base_tree, *trees = collect_trees(models)["gradient"]
    residuals = (
        np.array([row.delivery_time_min for row in rows])
        - base_tree.nodes[0].leaf_value
    )
    assert residuals.mean() == pytest.approx(0, abs=1e-5)
    for tree in trees:
        predictions = np.array(
            [plain.expected_tree_prediction(tree.nodes, row) for row in rows]
        )
        for leaf in (node for node in tree.nodes if node.feature is None):
            leaf_residuals = residuals[predictions == leaf.leaf_value]
            assert leaf.cover == len(leaf_residuals)
            assert leaf.leaf_value == pytest.approx(
                leaf_residuals.sum() / (len(leaf_residuals) + 1), abs=1e-4
            )
        residuals = residuals - tree.weight * predictions


def enumerate_candidate_splits(pdf, features):
    """Yield a mask per category subset and per numeric threshold, with missing values on either side."""
    for column in (pdf[name].to_numpy() for name in features):
        if column.dtype == object:
            first, *others = sorted(set(column))
            subsets = (
                subset
                for size in range(len(others))
                for subset in combinations(others, size)
            )
            yield from (np.isin(column, [first, *subset]) for subset in subsets)
        else:
            for threshold in np.unique(column[~np.isnan(column)]):
                yield from (column <= threshold, ~(column > threshold))


def fit_reference_tree(split_masks, target, weights, depth, l2=0, min_leaf=1):
    """Return the fitted values of a tree grown by exhaustive split search over individual rows."""
    n, total = weights.sum(), weights @ target
    left_n = split_masks @ weights
    left_total = split_masks @ (weights * target)
    scores = left_total**2 / np.maximum(left_n + l2, 1)
    scores += (total - left_total) ** 2 / np.maximum(n - left_n + l2, 1)
    scores *= np.minimum(left_n, n - left_n) >= min_leaf
    fitted = np.full(len(target), total / (n + l2))
    if depth and scores.max() > total**2 / (n + l2) * (1 + 1e-12):
        for child_mask in (split_masks[scores.argmax()], ~split_masks[scores.argmax()]):
            child_data = (
                split_masks[:, child_mask],
                target[child_mask],
                weights[child_mask],
            )
            fitted[child_mask] = fit_reference_tree(
                *child_data, depth - 1, l2, min_leaf
            )
    return fitted


def assert_matches_reference_boosting(train, spec, depth):
    pdf = train.toPandas()
    y = pdf[spec.label].to_numpy()
    split_masks = np.array([*enumerate_candidate_splits(pdf, spec.features)])
    expected = np.full(len(y), y.mean())
    for _ in range(8):
        expected += 0.3 * fit_reference_tree(
            split_masks, y - expected, np.ones(len(y)), depth, l2=1
        )
    fitted = fit_models(
        train, [Fit("boosted", GradientBoostingSettings(8, depth, 0.3))], spec
    )
    predictions = collect_tuples(fitted.predict(train, [spec.key]), spec.key, "y_pred")
    assert_same_rows(predictions, zip(pdf[spec.key].tolist(), expected), tolerance=1e-5)


@pytest.fixture(scope="module")
def untied(spark, tiny_dir):
    """Return orders with distances rounded to fit the bins and labels jittered to avoid tied splits."""
    rounded_df = read_clean_orders(spark, tiny_dir).withColumn(
        "distance_km", F.round("distance_km")
    )
    return rounded_df.withColumn(
        ORDER_FEATURE_SPEC.label, col(ORDER_FEATURE_SPEC.label) + sin("order_id")
    )


@pytest.mark.parametrize("depth", [3, 8])
def test_boosting_matches_greedy_reference_on_order_features(untied, depth):
    assert_matches_reference_boosting(untied, ORDER_FEATURE_SPEC, depth)


def test_boosting_matches_greedy_reference_on_sixteen_features(spark):
    rng = np.random.default_rng(3)
    feature_names = tuple("abcdefghijklmnop")
    x = rng.integers(0, 40, size=(500, 16)).astype(float)
    y = x.sum(axis=1) + x[:, 1] * x[:, 15] / 20 + rng.normal(0, 2, len(x))
    train = spark.createDataFrame(
        pd.DataFrame(x, columns=feature_names).assign(id=range(len(x)), y=y)
    )
    assert_matches_reference_boosting(
        train, FeatureSpec("id", "y", feature_names, ()), 4
    )


def test_forest_tree_matches_reference_tree_with_same_bootstrap_weights(untied):
    binning = fit_binning(untied, ORDER_FEATURE_SPEC)
    cell_hash = xxhash64(*binning.columns, lit(0), ORDER_FEATURE_SPEC.label).alias(
        "cell"
    )
    pdf = (
        binning.with_bins(binning.encoding.impute(untied))
        .select("*", cell_hash)
        .toPandas()
    )
    weights = Bootstrap(np.ones(len(pdf)), pdf.cell.to_numpy(), SEED).draw(0)
    encoded_pdf = reference_encode_features(pdf, pdf)
    feature_cols = [*binning.columns[:3], *encoded_pdf.columns[3:]]
    split_masks = np.array(
        [
            *enumerate_candidate_splits(
                encoded_pdf.join(pdf[feature_cols[:3]].astype(float)), feature_cols
            )
        ]
    )
    expected = fit_reference_tree(
        split_masks, pdf[ORDER_FEATURE_SPEC.label].to_numpy(), weights, 6, min_leaf=5
    )

    fitted = fit_models(untied, [Fit("forest", ForestSettings(1, 6, 5))])
    predictions = dict(
        collect_tuples(fitted.predict(untied, ["order_id"]), "order_id", "y_pred")
    )
    in_bag = weights > 0
    assert pdf.order_id.map(predictions)[in_bag].tolist() == pytest.approx(
        expected[in_bag]
    )


def test_level_wise_boosting_produces_same_trees(orders, monkeypatch):
    settings = GradientBoostingSettings(3, 2, 0.3), CategoricalBoostingSettings(
        2, 2, 0.3
    )
    fits = [Fit("gradient", settings[0], held_out=1), Fit("symmetric", settings[1])]
    expected = collect_trees(fit_models(orders.where(IS_TRAIN), fits))
    monkeypatch.setattr(boosting, "BLOCK_CELLS", 0)
    monkeypatch.setattr(boosting, "LEVELS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(cells, "BLOCK_CELLS", 100)
    monkeypatch.setattr(cells, "FAN_IN", 3)
    assert collect_trees(fit_models(orders.where(IS_TRAIN), fits)) == expected


def test_predictions_are_invariant_to_large_feature_offset(orders, models):
    shifted_df = orders.withColumn("distance_km", col("distance_km") + 1e6)
    predictions = fit_models(shifted_df.where(IS_TRAIN), FITS).predict(
        shifted_df, ["order_id"]
    )
    assert_same_rows(
        predictions.collect(), models.predict(orders, ["order_id"]).collect()
    )


def test_max_bins_sets_number_of_equal_frequency_bins(spark):
    train = spark.range(1024).selectExpr("id", "1e9 + pow(id, 2) AS x", "id AS y")
    fits = [
        Fit(str(n), GradientBoostingSettings(1, 9, 1.0, 0, max_bins=n))
        for n in (4, 256)
    ]
    predictions = fit_models(train, fits, FeatureSpec("id", "y", ("x",), ())).predict(
        train, ["id"]
    )
    bin_sizes = set(
        collect_tuples(predictions.groupBy("model", "y_pred").count(), "model", "count")
    )
    assert bin_sizes == {("4", 256), ("256", 4)}


def test_distinguishes_categories_with_equal_means_and_opposite_slopes(spark):
    train = spark.range(4000).selectExpr(
        "id", "id DIV 2 % 40 AS x", "string(id % 2) AS kind"
    )
    train = train.withColumn("y", expr("50 + if(kind = '0', x, 39 - x)"))
    fit = Fit("symmetric", CategoricalBoostingSettings())
    fitted = fit_models(train, [fit], FeatureSpec("id", "y", ("x",), ("kind",)))
    assert (
        rmse(
            [
                row.y_true - row.y_pred
                for row in fitted.predict_labelled(train).collect()
            ]
        )
        < 4
    )


def test_delegated_subtrees_match_histogram_based_subtrees(orders, models, monkeypatch):
    monkeypatch.setattr(forest, "MAX_DELEGATED_CELLS", 0)
    histogram_models = fit_models(orders.where(IS_TRAIN), FITS[:1])
    assert collect_trees(histogram_models)["forest"] == collect_trees(models)["forest"]


def test_trees_in_same_group_share_shuffled_cells(orders, monkeypatch):
    shuffle_bytes = []
    original_grouped = cells.Cells.grouped

    def spy_grouped(self, parts, *keys):
        if "grove" in keys:
            shuffle_bytes.append(parts.agg(F.sum(length("cells"))).first()[0])
        return original_grouped(self, parts, *keys)

    monkeypatch.setattr(cells.Cells, "grouped", spy_grouped)
    fits = [Fit("forest", ForestSettings(trees=32, max_depth=12, min_samples_leaf=4))]
    expected = collect_trees(fit_models(orders, fits))
    monkeypatch.setattr(forest._TreeState, "grove", property(lambda tree: tree.number))
    assert collect_trees(fit_models(orders, fits)) == expected
    assert shuffle_bytes[0] < shuffle_bytes[1] / 3


def test_models_are_independent_of_partitioning_and_test_rows(orders, models):
    label = expr(f"if({IS_TEST}, 299, delivery_time_min)")
    modified_df = orders.withColumn("delivery_time_min", label).repartition(5)
    assert collect_trees(
        fit_models(modified_df.where(IS_TRAIN), FITS)
    ) == collect_trees(models)


def test_save_and_load_preserves_predictions_for_edge_cases(spark, models, tmp_path):
    rows = [{"order_id": 1, "weather": "Sleet"}, {"order_id": 2, "distance_km": 1e300}]
    edge_case_df = table(spark, "delivery_times", rows)
    for name in SMALL_MODEL_SETTINGS:
        models.save(spark, name, str(tmp_path / name))
    reloaded = load_models(
        spark, [str(tmp_path / name) for name in SMALL_MODEL_SETTINGS]
    )
    predictions = reloaded.predict(edge_case_df, ["order_id"]).collect()
    assert len(predictions) == 6 and all(10 < row.y_pred < 100 for row in predictions)
    assert sorted(predictions) == sorted(
        models.predict(edge_case_df, ["order_id"]).collect()
    )


def test_boosters_distinguish_null_from_numeric_values(spark):
    train = spark.range(900).selectExpr(
        "id", "if(id % 9 = 0, NULL, id % 9 - 4) AS x", "if(id % 9 = 0, 90, 30) AS y"
    )
    fitted = fit_models(train, FITS[1:], FeatureSpec("id", "y", ("x",), ()))
    assert all(
        abs(row.y_true - row.y_pred) < 1
        for row in fitted.predict_labelled(train).collect()
    )


def test_models_fall_back_to_mean_when_no_split_exists(spark):
    train = spark.range(40).selectExpr(
        "id", "double(NULL) AS x", "'same' AS kind", "25 AS y"
    )
    fitted = fit_models(train, FITS, FeatureSpec("id", "y", ("x",), ("kind",)))
    assert_same_rows(
        collect_tuples(fitted.predict(train, ["id"]), "y_pred"), [(25.0,)] * 120
    )


def test_training_ignores_rows_with_null_labels(spark):
    train = spark.range(60).selectExpr("id", "id AS x", "if(id % 3 = 0, NULL, 25) AS y")
    fits = [*FITS, Fit("line", LinearSettings())]
    fitted = fit_models(train, fits, FeatureSpec("id", "y", ("x",), ()))
    assert_same_rows(
        collect_tuples(fitted.predict(train, ["id"]), "y_pred"), [(25.0,)] * 240
    )


def test_forest_on_two_rows_predicts_within_label_range(spark):
    train = spark.range(2).selectExpr("id", "id AS x", "40 + id AS y")
    spec = FeatureSpec("id", "y", ("x",), ())
    fitted = fit_models(train, [Fit("forest", ForestSettings())], spec)
    assert all(
        40 <= row.y_pred <= 41 for row in fitted.predict(train, ["id"]).collect()
    )


@pytest.mark.parametrize("rows_per_cell", [1, 3, 64, 65, 10**7])
def test_bootstrap_draws_are_poisson_and_independent_between_trees(rows_per_cell):
    hashes = np.random.default_rng(5).integers(-(2**63), 2**63 - 1, 200_000)
    bootstrap = Bootstrap(np.full(len(hashes), float(rows_per_cell)), hashes, seed=507)
    first = bootstrap.draw(0)
    second = bootstrap.draw(1)
    assert (first.mean(), first.var()) == pytest.approx((rows_per_cell,) * 2, rel=0.02)
    assert np.mean(first == 0) == pytest.approx(np.exp(-rows_per_cell), abs=0.005)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01
    assert np.array_equal(first, bootstrap.draw(0))


def test_target_encoding_excludes_labels_from_same_cohort():
    counts = np.array([[50.0, 50, 50, 1], [50, 50, 50, 0], [50, 50, 50, 0]])
    statistics = compute_label_statistics(counts, counts * [90, 10, 50, 290])
    assert np.argsort(statistics.final).tolist() == [1, 2, 0, 3]
    assert statistics.final[2] < statistics.unseen < statistics.final[0]
    assert np.argsort(statistics.fitting[:, :3]).tolist() == [[1, 2, 0]] * 3
    assert statistics.fitting[0, 3] == statistics.unseen - 1


def test_category_ranks_do_not_collide_across_cohorts():
    counts = np.full((8, 5), 40.0)
    statistics = compute_label_statistics(
        counts, np.random.default_rng(2).normal(50 * counts, 10 * np.sqrt(counts))
    )
    ranks_by_category = [
        set(ranks) for ranks in np.vstack([statistics.fitting, statistics.final]).T
    ]
    assert all(
        first.isdisjoint(second) for first, second in combinations(ranks_by_category, 2)
    )


def test_cross_validation_does_not_leak_held_out_labels(orders):
    modified_df = orders.withColumn(
        "delivery_time_min", expr("if(fold = 2, 300, delivery_time_min)")
    )
    held_out = selection.cross_validate(modified_df, SMALL_MODEL_SETTINGS).toPandas()
    assert (
        len(held_out) == 3 * 480
        and not held_out.duplicated(["order_id", "model"]).any()
    )
    means = held_out.groupby(["fold", "model"]).y_pred.mean()
    assert means[2].max() < 60 and means.drop(2).min() > 100


def test_validation_curve_points_with_shared_trees_match_separate_fits(orders, models):
    expected = collect_by_key(
        train_and_test_errors(models.predict_labelled(orders, "dataset")), "model"
    )
    param_grids = {
        "forest": {"trees": (6, 9), "max_depth": (7, 9), "min_samples_leaf": (4, 9)},
        "gradient": {"trees": (20, 33)},
    }
    for name, param_grid in param_grids.items():
        curves = selection.validation_curves(
            orders, SMALL_MODEL_SETTINGS[name], param_grid
        )
        points = collect_by_key(curves.points, "param", "param_value")
        for param, (base_value, other_value) in param_grid.items():
            assert points[param, base_value][-4:] == pytest.approx(
                expected[name][-4:], rel=1e-9
            )
            assert (
                abs(
                    points[param, other_value].train_rmse / expected[name].train_rmse
                    - 1
                )
                > 1e-9
            )


def test_larger_l2_penalty_shrinks_leaf_values(orders):
    stump = replace(SMALL_MODEL_SETTINGS["symmetric"], iterations=1, depth=1)
    fits = [Fit(str(l2), replace(stump, l2_leaf_reg=l2)) for l2 in (0, 240)]
    trees = collect_trees(fit_models(orders.where(IS_TRAIN), fits))
    unregularized, regularized = (
        trees[name][1].nodes[1].leaf_value for name in ("0", "240")
    )
    assert 0.4 < regularized / unregularized < 0.6


@pytest.fixture(scope="module")
def linear_test_rmse(spark, small_dir):
    df = split_train_test(read_clean_orders(spark, small_dir))
    linear_model = fit_models(df.where(IS_TRAIN), [Fit("line", LinearSettings())])
    return (
        train_and_test_errors(linear_model.predict_labelled(df, "dataset"))
        .first()
        .test_rmse
    )


@pytest.mark.parametrize(
    "query, allowance",
    [
        (queries.random_forest, 1.2),
        (queries.gradient_boosted_trees, 1.05),
        (queries.categorical_boosted_trees, 1.0),
    ],
)
def test_held_out_rmse_is_close_to_linear_baseline(
    spark, small_dir, linear_test_rmse, query, allowance
):
    predictions = query(spark, small_dir).toPandas()
    assert predictions.order_id.is_unique
    assert len(predictions) == read_clean_orders(spark, small_dir).count()
    held_out = predictions[predictions.dataset == "Test"]
    assert rmse(held_out.y_true - held_out.y_pred) <= allowance * linear_test_rmse
