"""Cells and per-model residuals, cached in a layout suited to repeated boosting passes.

A pass does little work per cell, so query planning, shuffling and conversion dominate its cost. The
cells are therefore stored as an RDD of NumPy arrays, with about one partition per core. A pass is a
single stage in which each task streams its chunks of cells and returns one histogram per model.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Row

from doorstep.models.cells import Block, Cells, merge_partial_results
from doorstep.models.lookup import Lookup, narrowed, outcomes, merge_lookups
from doorstep.models.tally import PairHistogram, Histogram, joint_code

# Sized so that the arrays of one chunk fit in the CPU cache.
_PACKETS_PER_CHUNK = 128

# Checkpoint the residuals to the shared directory at this interval to truncate their lineage.
UPDATES_PER_CHECKPOINT = 16

# Cells of one fold: per-feature codes, row counts, per-model predictions and label sums. Predictions
# are stored as integer multiples of the model's unit, which takes half the space of residuals.
_ResidualChunk = tuple[list[np.ndarray], np.ndarray, dict[int, np.ndarray], np.ndarray]


class InitialPrediction(NamedTuple):
    """A model's initial prediction, the quantization ``unit`` of its steps, and its held-out fold."""

    constant: float
    unit: float
    held_out: int | None


class HistogramRequest(NamedTuple):
    """One model's work in a pass: subtract ``steps``, then aggregate cells by ``place`` bucket."""

    steps: list[Lookup]
    place: Lookup
    new_tally: Callable[[], Histogram]
    new_pair_tally: Callable[[], PairHistogram] | None = None


class Residuals:
    """Tracks each model's residuals outside its held-out fold, starting from a constant prediction.

    Call :meth:`release` to unpersist the cached RDDs.
    """

    def __init__(self, cells: Cells, starts: Mapping[int, InitialPrediction]):
        n_partitions = cells.streaming_tasks(len(starts))
        self.task_cells = cells.count // n_partitions
        packets = cells.table.repartition(n_partitions).rdd
        self._cached: list[RDD] = []
        self._updates = 0
        self._units = {model: start.unit for model, start in starts.items()}
        self._keep(
            packets.mapPartitions(partial(_build_chunks, cells.record, dict(starts)))
        )

    def histograms(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, list[np.ndarray]]:
        """Compute each model's requested histograms in a single pass over all cells."""
        partials_rdd = self.table.mapPartitionsWithIndex(
            partial(_build_histograms, requests, self._units)
        )
        merged = merge_partial_results(partials_rdd, _merge_histograms)
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return merged

    def subtract(self, steps: Mapping[int, list[Lookup]]) -> None:
        """Lazily subtract ``steps`` from the residuals, dropping any models not listed.

        The next pass materializes and caches the result.
        """
        self._keep(self.table.mapPartitions(partial(_apply_steps, steps)))
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self.table.checkpoint()

    def release(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def _keep(self, sheets: RDD) -> None:
        # The chunks are already serialized. This storage level avoids decompressing them every pass.
        self.table = sheets.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.append(self.table)


def _build_chunks(
    record: np.dtype, starts: dict, packets: Iterable[Row]
) -> Iterator[_ResidualChunk]:
    n_folds = len({start.held_out for start in starts.values()})
    for batch in batched(packets, _PACKETS_PER_CHUNK * min(n_folds, 4)):
        block = Block.unpack((packet.cells for packet in batch), record)
        for fold in np.unique(block.fold).tolist():
            fold_block = block.take(np.flatnonzero(block.fold == fold)).by_bins()
            preds = {
                model: _downcast_lossless(
                    np.full(len(fold_block.n), start.constant / start.unit)
                )
                for model, start in starts.items()
                if start.held_out != fold
            }
            yield [*map(narrowed, fold_block.bins)], narrowed(
                fold_block.n
            ), preds, _downcast_lossless(fold_block.total)


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Cast to int32 if that is lossless; otherwise return the values unchanged."""
    with np.errstate(invalid="ignore"):
        as_int32 = values.astype(np.int32)
    return as_int32 if np.array_equal(as_int32, values) else values


def _predict_chunk(
    chunk: _ResidualChunk, model: int, steps: list[Lookup], evaluate_test: Callable
) -> np.ndarray:
    """Return a new array of the model's predictions after applying ``steps``, in model units."""
    codes, _, prev_preds, _ = chunk
    preds = prev_preds[model].astype(float)
    for step in steps:
        preds += step(codes, evaluate_test)
    return preds


def _apply_steps(
    steps: Mapping[int, list[Lookup]], sheets: Iterable[_ResidualChunk]
) -> Iterator[_ResidualChunk]:
    steps = {model: merge_lookups(model_steps) for model, model_steps in steps.items()}
    for chunk in sheets:
        codes, counts, prev_preds, label_sums = chunk
        evaluate_test = outcomes(codes)
        preds = {
            m: _downcast_lossless(_predict_chunk(chunk, m, steps[m], evaluate_test))
            for m in prev_preds
            if m in steps
        }
        yield codes, counts, preds, label_sums


def _build_histograms(
    requests: Mapping[int, HistogramRequest],
    units: Mapping[int, float],
    task: int,
    sheets: Iterable[_ResidualChunk],
) -> Iterator[tuple[int, dict[int, list[np.ndarray]]]]:
    hists = {model: request.new_tally() for model, request in requests.items()}
    pair_hists = {
        model: request.new_pair_tally()
        for model, request in requests.items()
        if request.new_pair_tally
    }
    steps = {model: merge_lookups(request.steps) for model, request in requests.items()}
    for chunk in sheets:
        codes, counts, prev_preds, label_sums = chunk
        evaluate_test = outcomes(codes)
        weights = counts.astype(complex)
        label_sums = label_sums.astype(float)
        get_joint_code = cache(partial(joint_code, codes))
        scale_counts = cache(partial(np.multiply, counts))
        for model in prev_preds.keys() & requests.keys():
            bucket_lookup = requests[model].place
            preds = _predict_chunk(chunk, model, steps[model], evaluate_test)
            preds *= scale_counts(units[model])
            np.subtract(label_sums, preds, out=weights.imag)
            hists[model].add(
                get_joint_code,
                bucket_lookup(codes, evaluate_test) if bucket_lookup.tests else None,
                weights,
            )
            if model in pair_hists:
                pair_hists[model].add(codes, weights)
    yield task, {
        m: [by_model[m].sums() for by_model in (hists, pair_hists) if m in by_model]
        for m in requests
    }


def _merge_histograms(
    some: dict[int, list], others: dict[int, list]
) -> dict[int, list]:
    return {
        model: [*map(np.add, hists, others[model])] for model, hists in some.items()
    }
