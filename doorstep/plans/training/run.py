"""The modelling pipeline: prepare the inputs, train the models, predict, and report.

Each stage reads the output of earlier stages, and all state is persisted in the output directory,
so stages can run separately and an interrupted run can be resumed::

    inputs/       cleaned, split, labels and encoded as CSV; native as Parquet; encoding.json
    models/       one directory per model, loadable from any session
    scores/       one directory per model, with its training error and cross-validation metrics
    predictions/  CSV, partitioned by model and dataset
    reports/      CSV: summary, training scores, coefficients, importances and Shapley means
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from doorstep.functions.names import quoted
from doorstep.models import explanation, selection
from doorstep.models.fitted import Models, fit_models, load_models
from doorstep.operators.encoding import fit_encoding
from doorstep.operators.evaluation import METRICS, model_summary, regression_metrics
from doorstep.operators.frames import create_local_df
from doorstep.operators.splitting import IS_TEST, IS_TRAIN, assign_folds
from doorstep.plans.explanation.jobs import publish_reports, build_tree_reports
from doorstep.plans.preparation.inputs import get_order_columns, read_clean_orders
from doorstep.session import run_concurrently, unsorted_writes
from doorstep.settings import DEFAULT_PARAMETERS, MODELS, TREE_MODELS, Fit, Parameters
from doorstep.sources import files, ledger
from doorstep.sources.csv_files import (
    deduplicate_column_names,
    read_written_csv,
    write_csv,
)
from doorstep.sources.schemas import to_ddl
from doorstep.sources.tables import resolve_table_path, write_parquet
from doorstep.sources.workspace import checkpointed

STAGES = ("prepare", "train", "predict", "report")

_SCORE_COLUMNS = {"model": "string", "n_train": "bigint", "train_rmse": "double"} | {
    f"cv_{metric}": "double" for metric in METRICS
}


class ModellingRun:
    """A resumable pipeline run over the completed orders in ``input_dir``.

    ``input_dir`` may be ``None`` if ``output_dir`` already contains the prepared inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str | None,
        output_dir: str,
        parameters: Parameters = DEFAULT_PARAMETERS,
        models: Sequence[str] = MODELS,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = str(output_dir)
        self.parameters = parameters
        self.spec = parameters.columns
        self.settings = {name: parameters.of(name) for name in models}
        self.fitted: list[str] = []

    def run(
        self, first: str = STAGES[0], last: str = STAGES[-1], resume: bool = False
    ) -> None:
        """Run stages ``first`` to ``last``, after building any missing or stale upstream outputs.

        With ``resume``, the selected stages also reuse any complete output built from the same
        input and parameters. ``fitted`` lists the models that were trained rather than reused.
        """
        start = STAGES.index(first)
        end = STAGES.index(last)
        if start > end:
            raise ValueError(f"{first} comes after {last}")
        # Skip scores in predict-only runs: cross-validation adds one fit per fold per tree model.
        train = partial(
            self._train, with_scores=(first, last) != ("predict", "predict")
        )
        with unsorted_writes(self.spark):
            for index, stage in enumerate(
                [self._prepare, train, self._predict, self._report]
            ):
                if index <= end:
                    stage(reuse=resume or index < start)

    def inputs(self) -> DataFrame:
        """Read the prepared orders, including their ``dataset`` and ``fold`` columns."""
        columns = get_order_columns(self.spec) | {"fold": "int", "dataset": "string"}
        return self.spark.read.schema(to_ddl(columns)).parquet(
            self.path("inputs", "native")
        )

    def models(self, names: Sequence[str] | None = None) -> Models:
        """Load the saved models in ``names``, or all of this run's models by default."""
        return load_models(
            self.spark, [self.path("models", n) for n in names or self.settings]
        )

    def scores(self) -> DataFrame:
        """Return each model's training RMSE and, for tree models, mean cross-validation metrics."""
        records = [
            files.read_json(self.spark, self.path("scores", name, "scores.json"))
            for name in self.settings
        ]
        return create_local_df(
            self.spark,
            [list(map(row.get, _SCORE_COLUMNS)) for row in records],
            _SCORE_COLUMNS,
        )

    def predictions(self) -> DataFrame:
        columns = {self.spec.key: get_order_columns(self.spec)[self.spec.key]}
        columns |= {
            "model": "string",
            "dataset": "string",
            "y_true": "double",
            "y_pred": "double",
        }
        return read_written_csv(self.spark, self.path("predictions"), columns)

    def summary(self) -> DataFrame:
        columns = {"dataset": "string", "metric": "string", "n_rows": "bigint"}
        columns |= dict.fromkeys(self.settings, "double")
        return read_written_csv(
            self.spark, self.path("reports", "model_summary"), columns
        )

    def path(self, *names: str) -> str:
        return files.join(self.output_dir, *names)

    def _prepare(self, reuse: bool) -> None:
        if reuse and ledger.is_up_to_date(
            self.spark, self.path("inputs"), self._input_ingredients
        ):
            return
        if self.input_dir is None:
            raise ValueError(
                "the model inputs have to be prepared, but no input folder is given"
            )
        spec, parameters = self.spec, self.parameters
        cleaned = read_clean_orders(self.spark, self.input_dir, spec)
        split_df = assign_folds(
            cleaned, spec.key, parameters.test_share, parameters.seed, parameters.folds
        )
        encoding = fit_encoding(split_df.filter(IS_TRAIN), spec)
        column_names = deduplicate_column_names(
            [spec.key, "dataset", *encoding.input_names()]
        )
        feature_exprs = [f"encoded[{index}]" for index in range(len(column_names) - 2)]
        encoded = encoding.with_encoded(split_df).selectExpr(
            quoted(spec.key), "dataset", *feature_exprs
        )

        inputs_path = partial(self.path, "inputs")
        partition_by = ["dataset"]
        labels = split_df.select(quoted(spec.key), quoted(spec.label), "dataset")
        with ledger.making(self.spark, inputs_path(), self._input_ingredients):
            files.write_json(
                self.spark, inputs_path("encoding.json"), encoding.to_dict()
            )
            run_concurrently(
                self.spark,
                lambda: write_csv(cleaned, inputs_path("cleaned")),
                lambda: write_csv(
                    split_df.drop("fold"), inputs_path("split"), partition_by
                ),
                lambda: write_csv(labels, inputs_path("labels"), partition_by),
                lambda: write_csv(
                    encoded.toDF(*column_names), inputs_path("encoded"), partition_by
                ),
                lambda: write_parquet(
                    encoding.with_codes(split_df), inputs_path("native"), partition_by
                ),
            )

    def _train(self, reuse: bool, with_scores: bool) -> None:
        def get_pending_models(output: str) -> list[str]:
            names = list(self.settings)
            return [
                n
                for n in names
                if not (reuse and self._is_current(f"{output}/{n}", [n]))
            ]

        to_fit = get_pending_models("models")
        to_score = get_pending_models("scores") if with_scores else []
        cv_settings = {
            name: self.settings[name] for name in to_score if name in TREE_MODELS
        }
        fit_specs = [Fit(name, self.settings[name]) for name in to_fit]
        fit_specs += selection.build_fold_fits(cv_settings, self.parameters.folds)
        train_df = self.inputs().filter(IS_TRAIN)

        def save_models(models: Models, names: list[str]) -> None:
            to_save = (name for name in names if name in to_fit)
            run_concurrently(
                self.spark,
                *(partial(self._save_model, models, name) for name in to_save),
            )

        fitted = fit_models(
            train_df,
            fit_specs,
            self.spec,
            self.parameters.seed,
            save_models,
            boost_last=True,
        )
        self.fitted += to_fit
        if to_score:
            self._save_scores(train_df, to_score, fitted.only(fitted.held_out))

    def _save_model(self, models: Models, name: str) -> None:
        with ledger.making(
            self.spark, self.path("models", name), self._ingredients([name])
        ):
            models.save(self.spark, name, self.path("models", name))

    def _save_scores(
        self, train_df: DataFrame, names: list[str], fold_models: Models
    ) -> None:
        """Compute and save each model's training RMSE and mean cross-validation metrics.

        Saved models predict all training rows and fold models only their held-out fold, so
        grouping the predictions by model yields both sets of metrics.
        """
        predictions = (self.models(names) | fold_models).predict_labelled(train_df)
        is_saved = col("model").isin(names)
        scores = (
            regression_metrics(predictions, "model")
            .groupBy(selection.parse_candidate_name("model").alias("model"))
            .agg(
                F.max(when(is_saved, col("n"))).alias("n_train"),
                F.max(when(is_saved, col("rmse"))).alias("train_rmse"),
                *(
                    avg(when(~is_saved, col(metric))).alias(f"cv_{metric}")
                    for metric in METRICS
                ),
            )
        )
        for row in scores.collect():
            scores_dir = self.path("scores", row.model)
            with ledger.making(self.spark, scores_dir, self._ingredients([row.model])):
                files.write_json(
                    self.spark, files.join(scores_dir, "scores.json"), row.asDict()
                )

    def _predict(self, reuse: bool) -> None:
        if reuse and self._is_current("predictions", self.settings):
            return
        predictions = self.models().predict_labelled(self.inputs(), "dataset")
        with ledger.making(
            self.spark, self.path("predictions"), self._ingredients(self.settings)
        ):
            write_csv(predictions, self.path("predictions"), ["model", "dataset"])

    def _report(self, reuse: bool) -> None:
        if reuse and self._is_current("reports", self.settings):
            return
        summary, reports = run_concurrently(
            self.spark,
            lambda: checkpointed(
                model_summary(self.predictions(), list(self.settings))
            ),
            self._feature_reports,
        )
        reports |= {
            "model_summary": summary,
            "training_scores": self.scores().hint("rebalance"),
        }
        with ledger.making(
            self.spark, self.path("reports"), self._ingredients(self.settings)
        ):
            publish_reports(reports, self.path("reports"))

    def _feature_reports(self) -> dict[str, DataFrame]:
        models, reports = self.models(), {}
        if models.linear:
            reports["coefficients"] = explanation.coefficient_table(
                self.spark, models.linear
            )
        if models.trees is not None:
            test_df = self.inputs().filter(IS_TEST)
            reports |= build_tree_reports(
                models.trees, test_df, self.spec.key, self.spec
            )
        return reports

    def _is_current(self, output: str, models: Sequence[str]) -> bool:
        return ledger.is_up_to_date(
            self.spark, self.path(output), self._ingredients(models)
        )

    def _ingredients(self, models: Sequence[str]) -> dict:
        """Return the lineage of these models' outputs: source fingerprint and relevant settings."""
        return self._input_ingredients | {
            name: asdict(self.settings[name]) for name in models
        }

    @cached_property
    def _input_ingredients(self) -> dict:
        if self.input_dir is None:
            fingerprint = (
                ledger.read_lineage(self.spark, self.path("inputs")) or {}
            ).get("source")
        else:
            orders_path = resolve_table_path(
                self.spark, self.input_dir, "delivery_times"
            )
            fingerprint = ledger.fingerprint_files(self.spark, orders_path)
        shared_params = {
            key: value
            for key, value in asdict(self.parameters).items()
            if key not in MODELS
        }
        return {"source": fingerprint, **shared_params}
