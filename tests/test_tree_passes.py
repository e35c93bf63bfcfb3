"""Check the cost of large-table training passes and that their trees match the small-table path."""

import numpy as np
import pytest

from doorstep.models import boosting, cells, ensemble, forest, residuals
from doorstep.models.fitted import fit_models
from doorstep.operators.cleaning import clean_orders
from doorstep.operators.splitting import IS_TRAIN, assign_folds
from doorstep.settings import (
    CategoricalBoostingSettings,
    FeatureSpec,
    Fit,
    ForestSettings,
    GradientBoostingSettings,
)
from doorstep.sources.workspace import checkpointed
from tests import trees as plain
from tests.support import generate_orders, table


@pytest.fixture(scope="module")
def train(spark):
    orders = clean_orders(table(spark, "delivery_times", generate_orders(600)))
    return checkpointed(assign_folds(orders).filter(IS_TRAIN))


def force_large_data_path(monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_CELLS", 0)
    monkeypatch.setattr(cells, "BLOCK_CELLS", 200)
    monkeypatch.setattr(cells, "_PACKET_CELLS", 20)
    monkeypatch.setattr(cells, "FAN_IN", 3)


def trees(train, fits, *spec):
    return sorted(fit_models(train, fits, *spec).trees.collect())


def test_cell_query_count_is_independent_of_boosted_tree_count(train, monkeypatch):
    force_large_data_path(monkeypatch)
    query_counts = []
    original_map_blocks = cells.Cells.map_blocks

    def spy_map_blocks(*args):
        query_counts[-1] += 1
        return original_map_blocks(*args)

    monkeypatch.setattr(cells.Cells, "map_blocks", spy_map_blocks)
    for n in (1, 3):
        query_counts.append(0)
        fits = [
            Fit("a", GradientBoostingSettings(n)),
            Fit("b", CategoricalBoostingSettings(n)),
        ]
        assert len(trees(train, fits)) == 2 * (n + 1)
    assert query_counts[0] == query_counts[1]


def test_deep_boosted_trees_match_and_are_not_embedded_in_query_plan(
    train, monkeypatch, capsys
):
    fits = [
        Fit(str(depth), GradientBoostingSettings(2, depth, 0.3, 0))
        for depth in (2, 5, 10)
    ]
    expected = trees(train, fits)
    assert max(len(tree.nodes) for tree in expected) > 255
    force_large_data_path(monkeypatch)
    trees_df = fit_models(train, fits).trees
    trees_df.explain()
    assert "LocalTableScan" not in capsys.readouterr().out
    assert sorted(trees_df.collect()) == expected


def test_residuals_are_checkpointed_periodically(train, monkeypatch):
    fits = [
        Fit(str(n), CategoricalBoostingSettings(n, depth))
        for n, depth in [(5, 3), (2, 10)]
    ]
    expected = trees(train, fits)
    checkpoint_flags = []
    original_add_level = boosting._add_level

    def spy_add_level(state, growing):
        completed = original_add_level(state, growing)
        checkpoint_flags.append(state.table.isCheckpointed())
        return completed

    force_large_data_path(monkeypatch)
    monkeypatch.setattr(boosting, "_add_level", spy_add_level)
    monkeypatch.setattr(boosting, "LEVELS_PER_CHECKPOINT", 1)
    monkeypatch.setattr(residuals, "UPDATES_PER_CHECKPOINT", 8)
    assert trees(train, fits) == expected
    assert [
        level
        for level, is_checkpointed in enumerate(checkpoint_flags)
        if is_checkpointed
    ] == [8, 16]


def test_cells_are_not_split_by_fold_when_no_fold_is_held_out(spark, monkeypatch):
    cell_counts = []
    original_boost = boosting._boost_side_by_side

    def spy_boost(training_cells, boosters):
        cell_counts.append(training_cells.count)
        return original_boost(training_cells, boosters)

    monkeypatch.setattr(boosting, "_boost_side_by_side", spy_boost)
    df = spark.range(700).selectExpr(
        "id", "id % 7 AS x", "id AS y", "int(id % 5) AS fold"
    )
    fit_models(
        df, [Fit("a", GradientBoostingSettings(1))], FeatureSpec("id", "y", ("x",), ())
    )
    assert cell_counts == [7]


def test_fold_model_stores_residuals_only_for_its_training_rows(train, monkeypatch):
    fits = [
        Fit(str(fold), CategoricalBoostingSettings(2, 1), fold) for fold in range(5)
    ]
    expected = trees(train, fits)
    residual_counts = set()
    original_add_level = boosting._add_level

    def spy_add_level(state, growing):
        residual_counts.add(
            state.table.map(lambda block: int(block[1].sum()) * len(block[2])).sum()
        )
        return original_add_level(state, growing)

    force_large_data_path(monkeypatch)
    monkeypatch.setattr(boosting, "_add_level", spy_add_level)
    assert trees(train, fits) == expected
    assert residual_counts == {4 * train.count()}


def test_large_data_path_handles_high_cardinality_nulls_and_skew(spark, monkeypatch):
    df = spark.range(6000).selectExpr(
        "id",
        "if(id < 3000, id % 701, NULL) AS x",
        "string(if(id < 3000, id % 300, 0)) AS many",
        "string(if(id < 3000, id % 7, 0)) AS few",
        "id % 300 % 11 * (id % 7) + id % 701 DIV 50 AS y",
    )
    spec = FeatureSpec("id", "y", ("x",), ("many", "few"))
    fits = [
        Fit("a", GradientBoostingSettings(2)),
        Fit("b", CategoricalBoostingSettings(2)),
    ]
    expected = trees(df, fits, spec)
    force_large_data_path(monkeypatch)
    assert trees(df, fits, spec) == expected


def test_interrupted_fit_unpersists_residuals(train, monkeypatch):
    residual_rdds = []
    original_add_level = boosting._add_level

    def fail_on_third_call(state, growing):
        residual_rdds.append(state.table)
        if len(residual_rdds) == 3:
            raise InterruptedError
        return original_add_level(state, growing)

    force_large_data_path(monkeypatch)
    monkeypatch.setattr(boosting, "_add_level", fail_on_third_call)
    monkeypatch.setattr(boosting, "LEVELS_PER_CHECKPOINT", 1)
    with pytest.raises(InterruptedError):
        fit_models(train, [Fit("a", GradientBoostingSettings(2))])
    assert not any(rdd.is_cached for rdd in residual_rdds)


@pytest.fixture
def histograms_sent(monkeypatch):
    histogram_counts = []
    original_grouped = cells.Cells.grouped

    def spy_grouped(self, parts, *keys):
        if "first" in keys:
            histogram_counts.append(parts.count())
        return original_grouped(self, parts, *keys)

    monkeypatch.setattr(cells.Cells, "grouped", spy_grouped)
    return histogram_counts


def test_identical_forest_trees_share_one_histogram(train, histograms_sent):
    fits = [Fit(str(min_leaf), ForestSettings(3, 1, min_leaf)) for min_leaf in (1, 200)]
    assert sorted(trees(train, fits[:1]) + trees(train, fits[1:])) == trees(train, fits)
    assert len(set(histograms_sent)) == 1


def test_forest_aggregates_cell_chunks_before_shuffle(
    train, histograms_sent, monkeypatch
):
    fits = [Fit(str(fold), ForestSettings(2, 2, 5), fold) for fold in (None, 0, 3)]
    monkeypatch.setattr(cells, "_PACKET_CELLS", 20)
    expected = trees(train, fits)
    monkeypatch.setattr(cells, "BLOCK_CELLS", 30)
    monkeypatch.setattr(forest, "_RUN_CELLS", 30)
    assert trees(train, fits) == expected
    assert histograms_sent[:2] == histograms_sent[2:]


def test_top_levels_of_large_tree_use_vectorized_traversal(train, monkeypatch):
    trees_table = fit_models(
        train, [Fit("forest", ForestSettings(2, 20, 1))]
    ).trees.toArrow()
    assert min(map(len, trees_table["nodes"])) > ensemble.SMALL_TREE_NODES
    split_counts = []
    original_walk = ensemble.walk_small_tree

    def spy_walk(splits, goes_right):
        split_counts.append(len(splits))
        return original_walk(splits, goes_right)

    monkeypatch.setattr(ensemble, "walk_small_tree", spy_walk)
    (model,), (batch,) = (
        ensemble.to_ensembles(trees_table),
        train.toArrow().combine_chunks().to_batches(),
    )
    tree_records = trees_table.to_pylist()
    expected = [plain.predict(tree_records, row) for row in batch.to_pylist()]
    assert model.predict(*model.outcomes(batch)).tolist() == pytest.approx(expected)
    assert split_counts == [63, 63]


@pytest.fixture
def passes(monkeypatch):
    calls = []
    original_histograms = residuals.Residuals.histograms

    def spy_histograms(self, requests):
        calls.append(requests)
        return original_histograms(self, requests)

    monkeypatch.setattr(residuals.Residuals, "histograms", spy_histograms)
    return calls


def test_most_boosted_trees_need_a_single_pass(train, passes, monkeypatch):
    fits = [
        Fit("a", CategoricalBoostingSettings(20)),
        Fit("b", CategoricalBoostingSettings(6, 5)),
    ]
    expected = trees(train, fits)
    force_large_data_path(monkeypatch)
    assert trees(train, fits) == expected
    assert 20 <= len(passes) < 36


def test_wrong_histogram_forecast_does_not_change_trees_or_add_passes(
    train, passes, monkeypatch
):
    fits = [
        Fit("a", GradientBoostingSettings(4), 2),
        Fit("b", CategoricalBoostingSettings(4)),
    ]
    expected = trees(train, fits)
    original_histogram = boosting.Forecast.histogram

    def corrupt_histogram(self, tree):
        sums = original_histogram(self, tree)
        if tree.depth or len(passes) % 2:
            sums[:, 1] = sums[:, 1, ::-1] * (sums[:, 0] > 0)
        return sums

    force_large_data_path(monkeypatch)
    monkeypatch.setattr(boosting.Forecast, "histogram", corrupt_histogram)
    assert trees(train, fits) == expected
    assert 8 <= len(passes) <= 12


def test_each_cell_is_aggregated_once_across_fold_forests(train, monkeypatch):
    cell_counts = []
    original_add = forest.Histogram.add
    original_map_blocks = cells.Cells.map_blocks

    def spy_add(self, joint, position, weights):
        cell_counts.append(len(weights))
        original_add(self, joint, position, weights)

    def check_on_driver_and_map_blocks(self, func, schema):
        if "first" in schema:
            block = cells.Block.unpack(
                (row.cells for row in self.table.collect()), self.record
            )
            cell_counts.clear()
            assert len(list(func(block))) == 6
            assert sum(cell_counts) == self.count
        return original_map_blocks(self, func, schema)

    monkeypatch.setattr(forest, "MAX_DELEGATED_CELLS", 0)
    monkeypatch.setattr(forest.Histogram, "add", spy_add)
    monkeypatch.setattr(cells.Cells, "map_blocks", check_on_driver_and_map_blocks)
    trees(
        train,
        [Fit(str(fold), ForestSettings(1, 3, 5), fold) for fold in (None, *range(5))],
    )
    assert cell_counts


def test_fold_forest_is_identical_when_fitted_alone_or_with_other_folds(
    train, monkeypatch
):
    fits = [Fit(str(fold), ForestSettings(3, 6, 3), fold) for fold in (None, *range(5))]
    expected = trees(train, fits[3:4])
    monkeypatch.setattr(forest, "MAX_DELEGATED_CELLS", 0)
    assert [
        tree for tree in trees(train, fits) if tree.model == fits[3].name
    ] == expected


@pytest.mark.parametrize(
    "label, width", [("50 + id % 7", 4), ("1 + (id % 7 - 3) * 100000", 8)]
)
def test_residuals_use_four_bytes_per_model_when_lossless(
    spark, monkeypatch, label, width
):
    df = spark.range(700).selectExpr("id", "id % 7 AS x", f"{label} AS y")
    fits = [Fit("a", CategoricalBoostingSettings(3, 2))]
    spec = FeatureSpec("id", "y", ("x",), ())
    expected = trees(df, fits, spec)
    item_sizes = set()
    original_add_level = boosting._add_level

    def spy_add_level(state, growing):
        item_sizes.update(state.table.map(lambda block: block[2][0].itemsize).collect())
        return original_add_level(state, growing)

    force_large_data_path(monkeypatch)
    monkeypatch.setattr(boosting, "_add_level", spy_add_level)
    monkeypatch.setattr(boosting, "LEVELS_PER_CHECKPOINT", 1)
    assert trees(df, fits, spec) == expected
    assert max(item_sizes) == width


def test_boosted_split_scoring_is_vectorized_across_features(monkeypatch):
    call_counts = []
    original_score = boosting.SplitRule.score

    def spy_score(self, n, total):
        call_counts[-1] += 1
        return original_score(self, n, total)

    monkeypatch.setattr(boosting.SplitRule, "score", spy_score)
    histogram = np.array([[[5.0, 5, 5, 0]], [[-9, -8, 17, 0]]])
    for n_features in (1, 20):
        call_counts.append(0)
        root = boosting.BoostedTree.leaf(4)
        tree = root.deepened(
            [histogram] * n_features, ["number"] * n_features, boosting.SplitRule(1)
        )
        assert (tree.feature[0], tree.n.tolist()) == (0, [15, 10, 5])
    assert call_counts[0] == call_counts[1]


@pytest.mark.parametrize("cohorts", [1, 8])
def test_low_cardinality_splits_are_evaluated_with_comparisons(cohorts):
    class ComparisonOnlyArray(np.ndarray):
        tobytes = None

    codes = np.arange(7 * cohorts, dtype=np.uint8).view(ComparisonOnlyArray)
    evaluate_split = residuals.outcomes([codes])
    for bitmask in range(1, 2**7 - 1):
        directions = [bitmask >> category & 1 for category in range(7)] * cohorts
        assert evaluate_split((0, bytes(directions))).tolist() == directions
