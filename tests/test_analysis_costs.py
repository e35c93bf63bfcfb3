"""Tests for the data that the training analysis checkpoints for each test-set order."""

from doorstep.models.fitted import fit_models
from doorstep.operators.cleaning import clean_orders
from doorstep.plans.training import analysis
from doorstep.settings import DEFAULT_PARAMETERS, LINEAR_MODELS, Fit, ForestSettings
from doorstep.sources.workspace import checkpointed
from tests.support import generate_orders, table


def test_shap_values_are_checkpointed_without_feature_names(spark, monkeypatch):
    checkpointed_dtypes = []

    def checkpoint_spy(df):
        checkpointed_dtypes.append(dict(df.dtypes)["contributions"])
        return checkpointed(df)

    monkeypatch.setattr(analysis, "checkpointed", checkpoint_spy)
    orders = clean_orders(table(spark, "delivery_times", generate_orders(200)))
    fit_specs = [Fit(name, DEFAULT_PARAMETERS.of(name)) for name in LINEAR_MODELS]
    models = fit_models(
        orders, [*fit_specs, Fit("random_forest", ForestSettings(1, 1))]
    )
    comparison_rows = analysis._build_effect_reports(models, orders)[
        "feature_comparison"
    ].collect()

    assert checkpointed_dtypes == ["array<double>"]
    feature_names = models.linear["linear_regression"].encoding.input_names()
    assert sorted(row.feature for row in comparison_rows) == sorted(feature_names)
    nonzero_shap_features = [
        row.feature for row in comparison_rows if row.forest_mean_abs_shap
    ]
    assert nonzero_shap_features == [models.trees.first().nodes[0].feature]
