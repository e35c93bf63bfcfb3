"""Score a batch or streaming DataFrame with a table of saved trees, shipping models to the data.

Small models are sent to every task. Larger ones are flattened into shards in the shared directory,
and each task reads the shards sequentially for every large batch of its rows. Per-shard results
can be summed, since predictions and Shapley values are additive over trees.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from doorstep.functions.names import quoted
from doorstep.models.ensemble import Ensemble, to_ensembles
from doorstep.models.shapley import Explainer
from doorstep.operators.evaluation import MAX_MODELS
from doorstep.operators.frames import collect_at_most, create_local_df, spread
from doorstep.settings import ORDER_FEATURE_SPEC
from doorstep.sources import files
from doorstep.sources.schemas import to_ddl
from doorstep.sources.tables import store_parquet
from doorstep.sources.workspace import get_checkpoint_dir

MAX_BROADCAST_NODES = 500_000

_PIECE_NODES = 500_000

# Every node costs a few array operations per batch, so small batches are coalesced to
# _ROWS_PER_BATCH rows per held-out fold. _ROWS_PER_READING caps that target, and is used directly
# when each batch has to read the model shards.
_ROWS_PER_BATCH = 30_000
_ROWS_PER_READING = 300_000

# Per-row additive terms from a set of trees. The None key holds the prediction or base value, and
# the other keys hold per-feature contributions.
_Terms = dict[str | None, np.ndarray]


@dataclass(frozen=True)
class _Kernel:
    """A scoring operation. ``prepare`` turns an ensemble into a function from rows to terms.

    ``finish`` builds the output columns, declared in ``types``, from a model's summed terms.
    """

    prepare: Callable[[Ensemble], Callable[[pa.RecordBatch], _Terms]]
    finish: Callable[[_Terms], list]
    types: dict[str, str]


def predict_trees(
    df: DataFrame,
    trees: DataFrame,
    keep: Sequence[str],
    features: Sequence[str] = ORDER_FEATURE_SPEC.features,
    held_out: Mapping[str, int] | None = None,
    max_models: int = MAX_MODELS,
) -> DataFrame:
    """Score ``df`` and return the ``keep`` columns with ``model`` and ``y_pred``.

    A model listed in ``held_out`` scores only the rows in its held-out ``fold``.
    """
    kernel = _Kernel(_make_predictor, lambda terms: [terms[None]], {"y_pred": "double"})
    return _apply_kernel(
        kernel, df, trees, keep, features, dict(held_out or {}), max_models
    )


def explain_trees(
    df: DataFrame,
    trees: DataFrame,
    keep: Sequence[str],
    features: Sequence[str] = ORDER_FEATURE_SPEC.features,
    always: Sequence[str] = (),
    max_models: int = MAX_MODELS,
) -> DataFrame:
    """Return the ``keep`` columns with ``model``, ``base_value`` and ``contributions``.

    ``contributions`` maps each feature that the model splits on to its Shapley value. Features in
    ``always`` are always included and come first, with null if the model never splits on them.
    """
    types = {"base_value": "double", "contributions": "map<string, double>"}
    kernel = _Kernel(
        _make_explainer, partial(_build_explanation_columns, list(always)), types
    )
    return _apply_kernel(kernel, df, trees, keep, features, {}, max_models)


def _make_predictor(ensemble: Ensemble) -> Callable[[pa.RecordBatch], _Terms]:
    def predict(batch: pa.RecordBatch) -> _Terms:
        return {
            None: np.concatenate([*map(ensemble.predict, ensemble.outcomes(batch))])
        }

    return predict


def _make_explainer(ensemble: Ensemble) -> Callable[[pa.RecordBatch], _Terms]:
    explainer = Explainer(ensemble)

    def explain(batch: pa.RecordBatch) -> _Terms:
        contributions = np.hstack(
            [*map(explainer.contributions, ensemble.outcomes(batch))]
        )
        base_value = np.full(len(batch), explainer.base_value)
        return {None: base_value} | dict(zip(explainer.features, contributions))

    return explain


def _build_explanation_columns(always: list[str], terms: _Terms) -> list:
    base_value = terms.pop(None)
    features = dict.fromkeys([*always, *terms])
    n_rows = len(base_value)
    names = pa.array(features, pa.string())
    values = np.zeros((n_rows, len(features)))
    is_unused = np.array([feature not in terms for feature in features], bool)
    for i, feature in enumerate(features):
        values[:, i] = terms.get(feature, 0)
    contributions = pa.MapArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * len(names),
        names.take(np.tile(np.arange(len(names)), n_rows)),
        pa.array(
            values.ravel(), mask=np.tile(is_unused, n_rows) if is_unused.any() else None
        ),
    )
    return [base_value, contributions]


def _apply_kernel(
    kernel: _Kernel,
    df: DataFrame,
    trees: DataFrame,
    keep: Sequence[str],
    features: Sequence[str],
    held_out: dict[str, int],
    max_models: int,
) -> DataFrame:
    required_cols = dict.fromkeys([*keep, *features, *(["fold"] if held_out else [])])
    df = df.selectExpr(*map(quoted, required_cols))
    schema = to_ddl(dict(df.dtypes[: len(keep)]) | {"model": "string"} | kernel.types)

    sizes_df = trees.groupBy("model").agg(expr("sum(size(nodes)) AS nodes"))
    sizes = sorted(
        collect_at_most(sizes_df, max_models, "models"), key=lambda row: row.nodes
    )
    cumulative_nodes = accumulate(row.nodes for row in sizes)
    large_models = dict(
        row
        for row, nodes in zip(sizes, cumulative_nodes)
        if nodes > MAX_BROADCAST_NODES
    )
    small_models = to_ensembles(
        trees.filter(~col("model").isin(list(large_models))).toArrow()
    )
    shard_files = _write_model_shards(trees, large_models) if large_models else []
    score_partition = partial(
        _run_kernel, kernel, list(keep), held_out, small_models, shard_files
    )
    return spread(df).mapInArrow(score_partition, schema)


def _write_model_shards(trees: DataFrame, model_sizes: dict[str, int]) -> list[str]:
    """Write the given models as flattened Parquet shards and return the file URIs.

    Models fill the shards sequentially, so each model spans few shards.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"ensemble": [ensemble.pack() for ensemble in to_ensembles(shard)]}
        )

    spark = trees.sparkSession
    node_ranges = zip(
        model_sizes, accumulate(model_sizes.values(), initial=0), model_sizes.values()
    )
    node_ranges = create_local_df(
        spark, node_ranges, {"model": "string", "start": "bigint", "size": "bigint"}
    )
    shard_id = expr(f"int((start + pmod(xxhash64(tree_id), size)) DIV {_PIECE_NODES})")
    shards_df = (
        trees.join(broadcast(node_ranges), "model")
        .withColumn("piece", shard_id)
        .repartitionById(math.ceil(sum(model_sizes.values()) / _PIECE_NODES), "piece")
        .groupBy("piece")
        .applyInArrow(pack_shard, "ensemble binary")
    )
    output_dir = files.join(
        get_checkpoint_dir(spark), f"model-pieces-{uuid.uuid4().hex}"
    )
    return sorted(store_parquet(shards_df, output_dir).inputFiles())


def _read_model_shards(uris: Iterable[str]) -> Iterator[Ensemble]:
    for file_system, path in map(FileSystem.from_uri, uris):
        with ParquetFile(path, filesystem=file_system) as file:
            packed = file.read(use_threads=False)["ensemble"]
        yield from (Ensemble.unpack(shard.as_buffer()) for shard in packed)


def _run_kernel(
    kernel: _Kernel,
    keep: list[str],
    held_out: dict[str, int],
    small: list[Ensemble],
    piece_files: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def prepare_scorers(
        ensembles: Iterable[Ensemble],
    ) -> Iterator[tuple[str, Callable]]:
        return ((ensemble.model, kernel.prepare(ensemble)) for ensemble in ensembles)

    def filter_by_fold(batch: pa.RecordBatch, fold: int | None) -> pa.RecordBatch:
        return batch if fold is None else batch.filter(pc.equal(batch["fold"], fold))

    get_in_memory_scorers = cache(lambda: list(prepare_scorers(small)))
    n_rows = min(
        _ROWS_PER_BATCH * max(len(set(held_out.values())), 1), _ROWS_PER_READING
    )
    for batch in _coalesce_batches(
        batches, _ROWS_PER_READING if piece_files else n_rows
    ):
        get_fold_rows = cache(partial(filter_by_fold, batch))
        terms_by_model = defaultdict(dict)
        for model, scorer in chain(
            get_in_memory_scorers(), prepare_scorers(_read_model_shards(piece_files))
        ):
            if len(rows := get_fold_rows(held_out.get(model))):
                for name, term in scorer(rows).items():
                    terms_by_model[model][name] = (
                        terms_by_model[model].get(name, 0) + term
                    )
        for model, terms in terms_by_model.items():
            rows = get_fold_rows(held_out.get(model)).select(keep)
            columns = [
                *rows.columns,
                pa.repeat(model, len(rows)),
                *kernel.finish(terms),
            ]
            yield pa.record_batch(columns, [*keep, "model", *kernel.types])


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
