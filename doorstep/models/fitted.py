"""Train any combination of models together, then apply, save and load them."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from doorstep.functions.names import as_number
from doorstep.models.binning import Binning, fit_binning
from doorstep.models.boosting import fit_boosted
from doorstep.models.forest import fit_forests
from doorstep.models.linear import LinearModel, fit_linear, predict_linear
from doorstep.models.scoring import predict_trees
from doorstep.operators.frames import union_all
from doorstep.session import run_concurrently
from doorstep.settings import (
    ORDER_FEATURE_SPEC,
    SEED,
    FeatureSpec,
    Fit,
    ForestSettings,
    LinearSettings,
    apply_overrides,
)
from doorstep.sources import files
from doorstep.sources.schemas import TABLE_SCHEMAS, to_ddl
from doorstep.sources.tables import write_parquet


@dataclass(frozen=True)
class Models:
    """Fitted models keyed by name. Each includes its own encoding, so it accepts raw features.

    ``trees`` has the ``model_trees`` schema, with thresholds in raw units and category levels
    stored by name.
    """

    spec: FeatureSpec
    linear: dict[str, LinearModel] = field(default_factory=dict)
    trees: DataFrame | None = None
    held_out: dict[str, int] = field(default_factory=dict)

    def __or__(self, other: "Models") -> "Models":
        """Merge two sets of models so that they can be scored in a single pass."""
        tree_dfs = [
            models.trees for models in (self, other) if models.trees is not None
        ]
        return Models(
            self.spec,
            self.linear | other.linear,
            union_all(tree_dfs) if tree_dfs else None,
            self.held_out | other.held_out,
        )

    def only(self, names: Iterable[str]) -> "Models":
        """Return only the models with the given names."""
        names = list(names)
        ensemble_names = [name for name in names if name not in self.linear]
        return Models(
            self.spec,
            {name: self.linear[name] for name in names if name in self.linear},
            (
                self.trees.filter(col("model").isin(ensemble_names))
                if ensemble_names
                else None
            ),
            {name: self.held_out[name] for name in names if name in self.held_out},
        )

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score the rows and return ``keep_cols``, ``model`` and ``y_pred``."""
        prediction_dfs = []
        # Schedule the tree tasks first so that the short linear tasks fill idle cores at the end.
        if self.trees is not None:
            prediction_dfs.append(
                predict_trees(
                    df, self.trees, keep_cols, self.spec.features, self.held_out
                )
            )
        if self.linear:
            prediction_dfs.append(
                predict_linear(df, self.linear, keep_cols, self.held_out)
            )
        return union_all(prediction_dfs)

    def predict_labelled(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Score the rows and return the key, ``model``, ``keep_cols``, ``y_true`` and ``y_pred``."""
        labelled_df = df.withColumn("y_true", expr(as_number(self.spec.label)))
        predictions_df = self.predict(
            labelled_df, [self.spec.key, *keep_cols, "y_true"]
        )
        return predictions_df.select(
            self.spec.key, "model", *keep_cols, "y_true", "y_pred"
        )

    def save(self, spark: SparkSession, name: str, folder: str) -> None:
        """Save the named model so that :func:`load_models` can load it in any session."""
        metadata = {"name": name, "columns": asdict(self.spec)}
        if name in self.linear:
            metadata["linear"] = self.linear[name].to_dict()
        else:
            write_parquet(
                self.only([name]).trees.hint("rebalance"), files.join(folder, "trees")
            )
        files.write_json(spark, files.join(folder, "model.json"), metadata)


def load_models(spark: SparkSession, folders: Iterable[str]) -> Models:
    """Load the models saved in ``folders``. All must have been fitted on the same columns."""
    specs, linear_models, tree_folders = set(), {}, []
    for folder in folders:
        metadata = files.read_json(spark, files.join(folder, "model.json"))
        specs.add(apply_overrides(ORDER_FEATURE_SPEC, metadata["columns"]))
        if "linear" in metadata:
            linear_models[metadata["name"]] = LinearModel.from_dict(metadata["linear"])
        else:
            tree_folders.append(files.join(folder, "trees"))
    if len(specs) != 1:
        raise ValueError("the models must share one set of column roles")
    reader = spark.read.schema(to_ddl(TABLE_SCHEMAS["model_trees"]))
    return Models(
        specs.pop(),
        linear_models,
        reader.parquet(*tree_folders) if tree_folders else None,
    )


def fit_models(
    train: DataFrame,
    fits: Sequence[Fit],
    spec: FeatureSpec = ORDER_FEATURE_SPEC,
    seed: int = SEED,
    on_fitted: Callable[[Models, list[str]], object] | None = None,
    boost_last: bool = False,
) -> Models:
    """Train all models in ``fits``, running the model families concurrently.

    Models in the same family share their passes over the data. Rows without a label are ignored.
    If any fit holds out a fold, ``train`` must have a ``fold`` column.

    ``on_fitted`` is called with each family's models and their names as soon as that family
    finishes, even if another one fails. With ``boost_last``, the boosted models, which take the
    longest, start only after all other families finish, so an earlier interrupt or exit does not
    have to wait for them.
    """
    fold_sql = "coalesce(fold, -1)" if "fold" in train.columns else "0"
    if fold_sql == "0" and any(fit.held_out is not None for fit in fits):
        raise ValueError("a fold cannot be held out of rows that have none")
    train = train.filter(f"{as_number(spec.label)} IS NOT NULL").withColumn(
        "fold", expr(fold_sql)
    )

    def build_and_notify(group_fits: list[Fit], **fitted) -> Models:
        held_out = {
            fit.name: fit.held_out for fit in group_fits if fit.held_out is not None
        }
        models = Models(spec, held_out=held_out, **fitted)
        if on_fitted:
            on_fitted(models, [fit.name for fit in group_fits])
        return models

    def fit_concurrently(
        fit_group: Callable, fit_specs: Iterable[Fit], group_key: Callable
    ) -> Models:
        groups = defaultdict(list)
        for fit in fit_specs:
            groups[group_key(fit.settings)].append(fit)
        tasks = (partial(fit_group, *group) for group in groups.items())
        return reduce(or_, run_concurrently(train.sparkSession, *tasks), Models(spec))

    def fit_trees(binning: Binning, is_forest: bool, group_fits: list[Fit]) -> Models:
        if is_forest:
            return build_and_notify(
                group_fits,
                trees=fit_forests(train, binning, spec.label, group_fits, seed),
            )
        return build_and_notify(
            group_fits, trees=fit_boosted(train, binning, spec, group_fits, seed)
        )

    get_binning = cache(partial(fit_binning, train, spec))

    def fit_with_bins(max_bins: int | None, group_fits: list[Fit]) -> Models:
        if max_bins is None:
            return build_and_notify(
                group_fits, linear=fit_linear(train, spec, group_fits)
            )
        fit_group = partial(fit_trees, get_binning(max_bins))
        return fit_concurrently(
            fit_group, group_fits, lambda settings: isinstance(settings, ForestSettings)
        )

    def fit_batch(fit_specs: list[Fit]) -> Models:
        return fit_concurrently(
            fit_with_bins,
            fit_specs,
            lambda settings: getattr(settings, "max_bins", None),
        )

    initial_fits, deferred_fits = [], []
    for fit in fits:
        is_boosted = not isinstance(fit.settings, LinearSettings | ForestSettings)
        (deferred_fits if boost_last and is_boosted else initial_fits).append(fit)
    try:
        models = fit_batch(initial_fits)
    except Exception:
        if on_fitted:
            fit_batch(deferred_fits)
        raise
    return models | fit_batch(deferred_fits)
