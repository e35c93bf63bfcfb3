"""End-to-end job tests on the large-table code path, where each boosted tree takes about one pass."""

import pytest

from doorstep.cli import QUERIES
from doorstep.models import boosting, residuals
from doorstep.settings import DEFAULT_PARAMETERS, apply_overrides

NUM_TREES = 10
TOTAL_TREE_LEVELS = 3 * NUM_TREES
FAST_CONFIG = apply_overrides(
    DEFAULT_PARAMETERS,
    {
        "folds": 2,
        "random_forest": {"trees": 2, "max_depth": 2},
        "gradient_boosting": {"trees": NUM_TREES},
        "categorical_boosting": {"iterations": NUM_TREES},
    },
)


@pytest.fixture
def passes(monkeypatch):
    request_counts = []
    original_histograms = residuals.Residuals.histograms

    def spy_histograms(self, requests):
        request_counts.append(len(requests))
        return original_histograms(self, requests)

    monkeypatch.setattr(boosting, "BLOCK_CELLS", 0)
    monkeypatch.setattr(residuals.Residuals, "histograms", spy_histograms)
    return request_counts


def test_analyze_training_run_stays_within_pass_budget(spark, tiny_dir, passes):
    analysis_df = QUERIES["analyze_training_run"](
        spark, tiny_dir, parameters=FAST_CONFIG
    )
    assert analysis_df.select("report").distinct().count() == 5
    assert NUM_TREES <= len(passes) <= TOTAL_TREE_LEVELS * 2 / 3


def test_train_and_report_shares_passes_across_boosted_models(spark, tiny_dir, passes):
    assert (
        QUERIES["train_and_report"](spark, tiny_dir, parameters=FAST_CONFIG).count()
        == 8
    )
    assert passes[:NUM_TREES] == [2 * (1 + FAST_CONFIG.folds)] * NUM_TREES
    assert len(passes) <= TOTAL_TREE_LEVELS * 2 / 3


def test_retrain_on_decay_promotes_challenger_within_pass_budget(
    spark, tiny_dir, tmp_path, passes
):
    orders_df = spark.read.parquet(f"{tiny_dir}/delivery_times.parquet")
    orders_df.write.parquet(str(tmp_path / "delivery_times.parquet"))
    # Synthetic prediction log for a model whose recent predictions are off by 30 minutes.
    orders_df.filter("delivery_time_min IS NOT NULL").selectExpr(
        "order_id",
        "'lasso_regression' AS model",
        "if(order_id % 5 = 0, 'Test', 'Train') AS dataset",
        "double(delivery_time_min) AS y_true",
        "double(delivery_time_min + if(hash(order_id) % 4 = 0, 1, 30)) AS y_pred",
        "to_timestamp_ntz(if(hash(order_id) % 4 = 0, '2024-01-15', '2025-06-15')) AS ordered_at",
    ).write.parquet(str(tmp_path / "logged_predictions.parquet"))
    decision_rows = QUERIES["retrain_on_decay"](
        spark, str(tmp_path), parameters=FAST_CONFIG
    ).collect()
    assert [row.role for row in decision_rows if row.is_champion] == ["challenger"]
    assert NUM_TREES <= len(passes) <= TOTAL_TREE_LEVELS * 2 / 3
