"""Training rows pre-aggregated into cells, one per combination of binned feature values.

Rows with identical bins are indistinguishable to a tree, so a row count and a label sum represent
them exactly. The orders are scanned once to fit the bins and once to build the cells. Later passes
read only the cells, whose count is bounded regardless of the number of orders.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr, spark_partition_id

from doorstep.functions.names import as_number
from doorstep.sources.workspace import cached, checkpointed

# Default target number of cells per block. A task holds one block in memory at a time.
BLOCK_CELLS = 2**17

# Maximum number of cells per streaming task.
_MAX_STREAMED_CELLS = 2**23

# Cells per packed array. Packed arrays transfer to a task much faster than individual rows.
_PACKET_CELLS = 512

# Target size of a task's output batches.
_BATCH_BYTES = 2**20

# Chunk length and number of blocks merged per step when summing the per-block arrays.
_VALUES_PER_CHUNK = 2**13
FAN_IN = 64


@dataclass(frozen=True)
class Block:
    """One partition of cells, loaded within a task. ``bins`` has one row per feature."""

    bins: np.ndarray
    fold: np.ndarray
    hash: np.ndarray
    n: np.ndarray
    total: np.ndarray

    @classmethod
    def unpack(cls, packets: Iterable[bytes], record_dtype: np.dtype) -> "Block":
        cells = np.frombuffer(b"".join(packets), record_dtype)
        return cls(*(cells[name].T.copy() for name in record_dtype.names))

    def packed(self, record_dtype: np.dtype) -> np.ndarray:
        cells = np.empty(len(self.n), record_dtype)
        for name in record_dtype.names:
            cells[name] = getattr(self, name).T
        return cells

    def runs(self, size: int) -> Iterator["Block"]:
        """Sort the cells by fold and split them into even chunks of at most ``size`` cells."""
        order = np.argsort(self.fold, kind="stable")
        return map(self.take, np.array_split(order, math.ceil(len(order) / size)))

    def by_bins(self) -> "Block":
        """Sort the cells by bin, using the feature with the most bins as the primary sort key.

        Adjacent cells then update nearby histogram entries, which improves CPU cache locality.
        """
        return self.take(np.lexsort(self.bins[np.argsort(self.bins.max(axis=1))]))

    def take(self, indices: np.ndarray) -> "Block":
        return Block(*(values.take(indices, axis=-1) for values in vars(self).values()))

    def outside(self, fold: int | None) -> np.ndarray:
        """Return a training mask that is 0 for cells in the held-out fold and 1 otherwise."""
        return (
            np.ones(len(self.fold))
            if fold is None
            else (self.fold != fold).astype(float)
        )


@dataclass(frozen=True)
class Cells:
    """Packed cells, cached as one block per partition, along with their record dtype."""

    table: DataFrame
    record: np.dtype
    blocks: int
    count: int
    n_rows: float
    label_total: float

    def map_blocks(
        self, func: Callable[[Block], Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the rows it yields as a DataFrame."""
        record_dtype = self.record

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packets = (
                packet for batch in batches for packet in batch["cells"].to_pylist()
            )
            block = Block.unpack(packets, record_dtype)
            if len(block.n):
                yield from _to_record_batches(func(block))

        return self.table.mapInArrow(process_partition, schema)

    def map_as_one_block(
        self, func: Callable[[int, Block], pa.Table], n_tasks: int, schema: str
    ) -> DataFrame:
        """Run ``func`` once per task ID on a full copy of the cells, which must fit in a block."""
        record_dtype = self.record

        def run_task(key: tuple[pa.Scalar, ...], packets: pa.Table) -> pa.Table:
            return func(
                key[0].as_py(), Block.unpack(packets["cells"].to_pylist(), record_dtype)
            )

        replicated_df = self.table.selectExpr(
            "cells", f"explode(sequence(0, {n_tasks - 1})) AS task"
        )
        return (
            replicated_df.repartitionById(n_tasks, "task")
            .groupBy("task")
            .applyInArrow(run_task, schema)
        )

    def sum_blocks(
        self, func: Callable[[Block], Iterable[tuple[int, np.ndarray]]]
    ) -> dict[int, np.ndarray]:
        """Flatten the model-sized arrays that ``func`` yields and sum them by key across blocks."""
        schema = "key bigint, strip bigint, share bigint, sums binary"

        def iter_chunks(block: Block) -> Iterator[tuple]:
            for key, values in func(block):
                for start in range(0, values.size, _VALUES_PER_CHUNK):
                    yield key, start, values.flat[
                        start : start + _VALUES_PER_CHUNK
                    ].tobytes()

        def merge_chunks(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            row = [
                *(part.as_py() for part in group_key),
                sum_packed_arrays(batches, "sums").tobytes(),
            ]
            yield pa.record_batch(
                [[value] for value in row], ["key", "strip", "share", "sums"]
            )

        sums_df = self.map_blocks(iter_chunks, "key bigint, strip bigint, sums binary")
        sums_df = sums_df.withColumn("share", spark_partition_id())
        n_partials = self.blocks
        while n_partials > 1:
            bucketed_df = sums_df.withColumn("share", expr(f"share DIV {FAN_IN}"))
            sums_df = bucketed_df.groupBy("key", "strip", "share").applyInArrow(
                merge_chunks, schema
            )
            n_partials = math.ceil(n_partials / FAN_IN)
        chunks_by_key = defaultdict(list)
        for row in sorted(sums_df.collect()):
            chunks_by_key[row.key].append(row.sums)
        return {
            key: np.frombuffer(b"".join(chunks))
            for key, chunks in chunks_by_key.items()
        }

    def streaming_tasks(self, n_models: int) -> int:
        """Return the task count for a short pass: one per core per wave, given enough work."""
        cores = self.table.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(self.count / (cores * _MAX_STREAMED_CELLS))
        return min(math.ceil(self.count * n_models / (2 * BLOCK_CELLS)), waves * cores)

    def grouped(self, partials_df: DataFrame, *keys: str) -> GroupedData:
        """Group per-block results by ``keys`` using an explicit partition count.

        The results are small but expensive to process, so partitions must not be coalesced.
        ``sums`` scale with the number of blocks, and all other results with the number of cells.
        """
        n_partitions = self.blocks
        if "sums" not in partials_df.columns:
            n_partitions = max(n_partitions, math.ceil(self.count / BLOCK_CELLS))
        return partials_df.repartition(n_partitions, *keys).groupBy(*keys)


@contextmanager
def cached_cells(
    rows: DataFrame,
    bin_counts: Mapping[str, int],
    label: str,
    by_label: bool = False,
    block_cells: int | None = None,
) -> Iterator[Cells]:
    """Aggregate rows by ``fold`` and bin columns, and yield the cached cells.

    ``bin_counts`` maps each bin column to its number of bins. With ``by_label``, the label is also
    a grouping key. The cells are checkpointed before caching, so recovery from executor loss reads
    the checkpoint instead of rescanning the orders.
    """
    columns = list(bin_counts)
    bin_dtype = np.min_scalar_type(max(bin_counts.values()))
    record_dtype = np.dtype(
        [
            ("bins", bin_dtype, (len(columns),)),
            ("fold", "i4"),
            ("hash", "i8"),
            ("n", "f8"),
            ("total", "f8"),
        ]
    )

    def pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.empty(len(batch), record_dtype)
            cells["bins"] = np.column_stack([batch[name] for name in columns])
            for name in record_dtype.names[1:]:
                cells[name] = batch[name]
            packets = np.array_split(cells, math.ceil(len(cells) / _PACKET_CELLS))
            yield pa.record_batch(
                {
                    "cells": [packet.tobytes() for packet in packets],
                    "size": [len(packet) for packet in packets],
                    "n": [packet["n"].sum() for packet in packets],
                    "total": [packet["total"].sum() for packet in packets],
                }
            )

    (packed_cols, unpack_exprs), keys = _pack_bins(bin_counts), [
        "fold",
        *(["y"] if by_label else []),
    ]
    packed_df = checkpointed(
        rows.withColumns(packed_cols)
        .selectExpr(*packed_cols, "fold", f"{as_number(label)} AS y")
        .groupBy(*packed_cols, *keys)
        .agg(expr("count(*) AS n"), expr("sum(y) AS total"))
        .selectExpr(*unpack_exprs, *keys, "n", "total")
        .selectExpr(
            *columns,
            "fold",
            "n",
            "total",
            f"xxhash64({', '.join(columns + keys)}) hash",
        )
        .mapInArrow(pack_cells, "cells binary, size bigint, n double, total double")
    )
    ((n_cells, *totals),) = packed_df.selectExpr(
        "sum(size)", "sum(n)", "sum(total)"
    ).collect()
    if not n_cells:
        raise ValueError("there are no rows to fit a model on")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = _choose_block_count(n_cells, cores, block_cells or BLOCK_CELLS)
    with cached(packed_df.select("cells").repartition(n_blocks)) as cells_df:
        yield Cells(cells_df, record_dtype, n_blocks, n_cells, *totals)


def _pack_bins(bin_counts: Mapping[str, int]) -> tuple[dict[str, Column], list[str]]:
    """Return columns that bit-pack the bins into 64-bit words, and SQL expressions to unpack them.

    This reduces shuffle size, since a shuffled row uses eight bytes per column even for small values.
    """
    words = defaultdict(list)
    unpack_exprs = []
    word_index = 0
    bit_offset = 0
    for name, count in bin_counts.items():
        if bit_offset + (bits := count.bit_length()) > 63:
            word_index, bit_offset = word_index + 1, 0
        words[f"bin_word_{word_index}"].append(
            f"shiftleft(bigint({name}), {bit_offset})"
        )
        unpack_exprs.append(
            f"int(shiftright(bin_word_{word_index}, {bit_offset}) & {2**bits - 1}) AS {name}"
        )
        bit_offset += bits
    return {
        name: expr(" | ".join(parts)) for name, parts in words.items()
    }, unpack_exprs


def _choose_block_count(cells: int, cores: int, block_cells: int) -> int:
    """Choose enough blocks to bound the block size, adding more to use idle cores where it helps.

    Each block adds merge overhead, so the optimal count grows only with the square root of ``cells``.
    """
    min_blocks = math.ceil(cells / block_cells)
    if min_blocks > cores:
        return math.ceil(min_blocks / cores) * cores
    return max(min_blocks, min(math.isqrt(cells // 128) + 1, cores))


def merge_partial_results(partials: RDD, merge: Callable[[dict, dict], dict]) -> dict:
    """Tree-reduce ``(task index, result)`` pairs, one per task, with bounded fan-in."""
    while (n_partitions := partials.getNumPartitions()) > FAN_IN:
        rekeyed = partials.map(lambda pair: (pair[0] // FAN_IN, pair[1]))
        partials = rekeyed.reduceByKey(merge, math.ceil(n_partitions / FAN_IN))
    return reduce(merge, (result for _, result in partials.collect()))


def sum_packed_arrays(batches: Iterable[pa.RecordBatch], column: str) -> np.ndarray:
    """Sum the packed float64 arrays in ``column`` element-wise, reading one array at a time."""
    return sum(
        np.frombuffer(packed.as_buffer())
        for batch in batches
        for packed in batch[column]
    )


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about ``_BATCH_BYTES``. Each row must end in a packed array."""

    def to_batch(batch_rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            {str(index): column for index, column in enumerate(zip(*batch_rows))}
        )

    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[-1])
        if size >= _BATCH_BYTES:
            yield to_batch(buffer)
            buffer, size = [], 0
    if buffer:
        yield to_batch(buffer)
