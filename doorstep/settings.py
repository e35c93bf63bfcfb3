"""Feature specification, model hyperparameters and their defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar

T = TypeVar("T")

SEED = 507
TEST_SHARE = 0.2
FOLDS = 5

# A node's path from the root must fit in a 64-bit integer.
MAX_DEPTH = 60

MAX_BINS = 256
MAX_LEVELS = 10_000
MAX_TERMS = 4096


@dataclass(frozen=True)
class FeatureSpec:
    """The key, label and feature columns of a dataset.

    Models keep their category levels in memory, and linear models are solved from a square matrix
    with one row per term. Fitting therefore fails fast above ``max_levels`` or ``max_terms`` rather
    than running out of memory.
    """

    key: str = "order_id"
    label: str = "delivery_time_min"
    numeric: tuple[str, ...] = (
        "distance_km",
        "preparation_time_min",
        "courier_experience_yrs",
    )
    categorical: tuple[str, ...] = (
        "weather",
        "traffic_level",
        "time_of_day",
        "vehicle_type",
    )
    max_levels: int = MAX_LEVELS
    max_terms: int = MAX_TERMS

    def __post_init__(self):
        columns = (self.key, self.label, *self.features)
        _require(len(set(columns)) == len(columns), "a column can have only one role")
        _require(len(self.features) > 0, "at least one feature is needed")

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def numeric_and_label(self) -> tuple[str, ...]:
        return (*self.numeric, self.label)

    def without(self, feature: str | None) -> "FeatureSpec":
        return replace(
            self,
            numeric=tuple(name for name in self.numeric if name != feature),
            categorical=tuple(name for name in self.categorical if name != feature),
        )


@dataclass(frozen=True)
class LinearSettings:
    """Linear model hyperparameters.

    The objective is ``SSE / 2n + alpha * sum(abs(coefficients))``, which reduces to ordinary least
    squares when ``alpha`` is 0.
    """

    alpha: float = 0.0

    def __post_init__(self):
        _require(self.alpha >= 0, "alpha cannot be negative")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees use bootstrap samples and no feature subsampling."""

    trees: int = 100
    max_depth: int = 5
    min_samples_leaf: int = 10
    max_bins: int = MAX_BINS

    def __post_init__(self):
        _require_positive(self, "trees", "max_depth", "min_samples_leaf", "max_bins")
        _require(self.max_depth <= MAX_DEPTH, f"max_depth cannot exceed {MAX_DEPTH}")


@dataclass(frozen=True)
class GradientBoostingSettings:
    """Hyperparameters for boosted trees that split categorical features on subsets of levels."""

    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.05
    l2_leaf_reg: float = 1.0
    max_bins: int = MAX_BINS

    def __post_init__(self):
        _require_positive(self, "trees", "max_depth", "learning_rate", "max_bins")
        _require(self.max_depth <= MAX_DEPTH, f"max_depth cannot exceed {MAX_DEPTH}")
        _require(self.l2_leaf_reg >= 0, "l2_leaf_reg cannot be negative")


@dataclass(frozen=True)
class CategoricalBoostingSettings:
    """Hyperparameters for boosted symmetric trees with target-encoded categorical features."""

    iterations: int = 200
    depth: int = 3
    learning_rate: float = 0.1
    l2_leaf_reg: float = 10.0
    max_bins: int = MAX_BINS

    def __post_init__(self):
        _require_positive(self, "iterations", "depth", "learning_rate", "max_bins")
        _require(self.depth <= MAX_DEPTH, f"depth cannot exceed {MAX_DEPTH}")
        _require(self.l2_leaf_reg >= 0, "l2_leaf_reg cannot be negative")


ModelSettings = (
    LinearSettings
    | ForestSettings
    | GradientBoostingSettings
    | CategoricalBoostingSettings
)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        _require(getattr(settings, name) > 0, f"{name} must be positive")


LINEAR_MODELS = ("linear_regression", "lasso_regression")
BOOSTED_MODELS = ("gradient_boosting", "categorical_boosting")
TREE_MODELS = ("random_forest", *BOOSTED_MODELS)
MODELS = LINEAR_MODELS + TREE_MODELS

ORDER_FEATURE_SPEC = FeatureSpec()


@dataclass(frozen=True)
class Parameters:
    """The full configuration of a modelling run, excluding its input data."""

    columns: FeatureSpec = ORDER_FEATURE_SPEC
    test_share: float = TEST_SHARE
    seed: int = SEED
    folds: int = FOLDS
    linear_regression: LinearSettings = LinearSettings()
    lasso_regression: LinearSettings = LinearSettings(alpha=0.1)
    random_forest: ForestSettings = ForestSettings()
    gradient_boosting: GradientBoostingSettings = GradientBoostingSettings()
    categorical_boosting: CategoricalBoostingSettings = CategoricalBoostingSettings()

    def __post_init__(self):
        _require(0 < self.test_share < 1, "test_share must lie between 0 and 1")
        _require(self.folds >= 2, "at least two folds are needed")

    def of(self, model: str) -> ModelSettings:
        """Return the hyperparameters for ``model``, which must be one of ``MODELS``."""
        _require(
            model in MODELS, f"unknown model {model}; choose from {', '.join(MODELS)}"
        )
        return getattr(self, model)


DEFAULT_PARAMETERS = Parameters()


def apply_overrides(settings: T, overrides: Mapping[str, Any]) -> T:
    """Return a copy of ``settings`` with overrides from a nested mapping, such as parsed YAML."""
    unknown_keys = set(overrides) - {field.name for field in fields(settings)}
    _require(not unknown_keys, f"unknown settings: {', '.join(sorted(unknown_keys))}")
    values = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        if is_dataclass(current):
            value = apply_overrides(current, value)
        values[name] = tuple(value) if isinstance(value, list) else value
    return replace(settings, **values)


@dataclass(frozen=True)
class Fit:
    """The name and hyperparameters of a model to train.

    If ``held_out`` is set, the model excludes that fold from training and predicts only that fold.
    """

    name: str
    settings: ModelSettings
    held_out: int | None = None
