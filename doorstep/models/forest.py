"""Random forests, grown level by level from histograms that Spark aggregates over blocks of cells.

All requested forests share each pass, and forests that differ only in tree count or depth share
their trees, so cross-validation or a full validation curve takes no more passes than one forest.
Deep in a tree, histograms become larger than the cells they summarize. Nodes that are small enough
are therefore delegated: their cells are shuffled to a single task, which grows the remaining
subtree for every tree in a tree group.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from doorstep.models.binning import Binning
from doorstep.models.bootstrap import Bootstrap
from doorstep.models.cells import (
    BLOCK_CELLS,
    Block,
    Cells,
    sum_packed_arrays,
    cached_cells,
)
from doorstep.models.growth import (
    DELEGATED,
    LEAF,
    OPEN,
    SplitCandidate,
    SplitRule,
    Splitter,
    node_depth,
    attach_subtrees,
    create_nodes,
)
from doorstep.models.lookup import Test, narrowed, outcomes
from doorstep.models.overlay import Overlay, merge_overlays
from doorstep.models.tally import Histogram, joint_code
from doorstep.settings import Fit
from doorstep.sources.schemas import TABLE_SCHEMAS, to_ddl
from doorstep.sources.workspace import checkpointed

# Blocks are large because each one emits a histogram per node. A task processes its block in chunks
# that fit in the CPU cache.
_BLOCK_CELLS, _RUN_CELLS = 2**20, 2**15

# Number of nodes per group when aggregating a level's histograms.
_NODES_PER_GROUP = 32

# Up to this many regions, counting cells one region at a time is faster than np.bincount.
_MAX_FEW_REGIONS = 10

# Maximum cells in a delegated node. The limit is also capped at a third of all cells.
MAX_DELEGATED_CELLS = 2**18

# Number of bootstrap samples whose trees form one tree group (``grove``).
SAMPLES_PER_TREE_GROUP = 16

# Delegation costs an extra pass. With at most this many levels left, it is only worthwhile if most
# nodes are small.
_FEW_LEVELS = 5

_SUBTREE_SCHEMA = "tree bigint, nodes binary"

_Batches = Iterator[pa.RecordBatch]
_Key = tuple[pa.Scalar, ...]


@dataclass
class _TreeState:
    """A partially grown tree.

    ``number`` selects its bootstrap sample, and ``fits`` lists the forests that share it.
    """

    number: int
    fits: list[Fit]
    nodes: np.ndarray

    @property
    def rule(self) -> SplitRule:
        return SplitRule(self.fits[0].settings.min_samples_leaf)

    @property
    def grove(self) -> int:
        return self.number // SAMPLES_PER_TREE_GROUP

    @property
    def max_depth(self) -> int:
        return max(fit.settings.max_depth for fit in self.fits)

    def marked(self, status: int) -> np.ndarray:
        return np.flatnonzero(self.nodes["split"] == status)


class _BootstrapSample(NamedTuple):
    """A block's bootstrap counts and node assignments for a group of identical trees."""

    trees: list[int]
    paths: np.ndarray  # paths of the selected nodes
    node: (
        np.ndarray
    )  # each cell's index into paths, or len(paths) if it is in no selected node
    n: np.ndarray  # number of times each cell is sampled
    grove: int

    def members(self) -> dict[int, np.ndarray]:
        """Return the indexes of the sampled cells in each node, keyed by node path."""
        n_nodes = len(self.paths)
        node_ids = np.where(self.n > 0, self.node, n_nodes).astype(
            np.min_scalar_type(n_nodes)
        )
        end_offsets = np.bincount(node_ids, minlength=n_nodes)[:n_nodes].cumsum()
        return dict(
            zip(
                self.paths.tolist(),
                np.split(np.argsort(node_ids, kind="stable"), end_offsets),
            )
        )


class _CellChunk:
    """A chunk of a block's cells, with the inputs that all trees share to update their histograms."""

    def __init__(self, cells: Block, seed: int):
        self.codes = [*map(narrowed, cells.bins)]
        self.labels = cells.total / cells.n
        self.joint = cache(partial(joint_code, self.codes))
        self.bootstrap = Bootstrap(cells.n, cells.hash, seed)

    def weights(self, sample_id: int) -> np.ndarray:
        """Return each cell's bootstrap count (real) and label sum (imaginary) for a ``Histogram``."""
        counts = self.bootstrap.draw(sample_id)
        weights = np.empty(len(self.labels), complex)
        weights.real = counts
        np.multiply(counts, self.labels, out=weights.imag)
        return weights


class _LevelHistograms:
    """Accumulates histograms for the open nodes of overlaid trees, one fold of a block at a time.

    ``sums`` maps each tree to an array with one row per node: the per-slot counts, the per-slot
    label sums, and the number of cells.
    """

    def __init__(
        self,
        overlay: Overlay,
        trees: list[_TreeState],
        tests: list[Test],
        bin_counts: list[int],
    ):
        self.place, n_places = overlay.places(tests)
        self.new_tally = partial(
            Histogram, [(n_bins, 1) for n_bins in bin_counts], n_places
        )
        self.reached = overlay.reached[overlay.wanted]
        self.held_out = {
            index: trees[index].fits[0].held_out for index in overlay.trees
        }
        width = 2 * sum(bin_counts) + 1
        self.sums = {
            i: np.zeros((len(trees[i].marked(OPEN)), width)) for i in overlay.trees
        }

    def learners(self, fold: int | None) -> set[int]:
        return {
            index
            for index, held_out in self.held_out.items()
            if fold is None or held_out != fold
        }

    def start_fold(self, cells: int) -> None:
        self.tally, self.cells = self.new_tally(cells), np.zeros(len(self.reached))

    def add(self, run: _CellChunk, get_outcome: Callable, weights: np.ndarray) -> None:
        region_ids = self.place(run.codes, get_outcome)
        n_regions = len(self.cells)
        self.tally.add(run.joint, region_ids if self.place.tests else None, weights)
        if n_regions <= _MAX_FEW_REGIONS:
            self.cells += [
                np.count_nonzero(region_ids == region) for region in range(n_regions)
            ]
        else:
            self.cells += np.bincount(region_ids, minlength=n_regions)[:n_regions]

    def end_fold(self, fold: int | None) -> None:
        """Add the per-region sums to every tree that trains on this fold."""
        slot_sums = self.tally.sums()[: len(self.cells)]
        training_trees = self.learners(fold)
        sums_by_region = np.column_stack([slot_sums.real, slot_sums.imag, self.cells])
        for (index, sums), nodes in zip(self.sums.items(), self.reached.T.tolist()):
            for node, region_sums in zip(nodes, sums_by_region):
                if node >= 0 and index in training_trees:
                    sums[node] += region_sums


def _chunks_by_fold(
    block: Block, trees: list[_TreeState], seed: int
) -> dict[int | None, list[_CellChunk]]:
    """Split a block into chunks keyed by held-out fold, with all remaining cells under ``None``."""
    folds = sorted({tree.fits[0].held_out for tree in trees} - {None})
    masks = {fold: block.fold == fold for fold in folds} | {
        None: ~np.isin(block.fold, folds)
    }
    fold_blocks = (
        (fold, block.take(np.flatnonzero(mask)))
        for fold, mask in masks.items()
        if mask.any()
    )
    return {
        fold: [
            _CellChunk(chunk, seed) for chunk in fold_block.by_bins().runs(_RUN_CELLS)
        ]
        for fold, fold_block in fold_blocks
    }


@dataclass
class _ForestState:
    """The levels grown so far for all trees, shipped to the executors with every job."""

    trees: list[_TreeState]
    splitter: Splitter
    seed: int

    def has(self, status: int) -> bool:
        return any(len(tree.marked(status)) for tree in self.trees)

    def alike(self, status: int, tree_group: int | None = None) -> list[list[int]]:
        """Group the indexes of identical trees that have nodes with the given status.

        If ``tree_group`` is set, only its trees are included. Trees that differ only in minimum
        leaf size are identical until that limit affects a split, so they can share computation.
        """
        identical_trees = defaultdict(list)
        for index, tree in enumerate(self.trees):
            if tree_group in (None, tree.grove) and len(tree.marked(status)):
                structure = tree.nodes["split"].tobytes()
                identical_trees[tree.number, tree.fits[0].held_out, structure].append(
                    index
                )
        return list(identical_trees.values())

    def samples(
        self, block: Block, status: int, tree_group: int | None = None
    ) -> Iterator[_BootstrapSample]:
        """Yield the block's bootstrap sample for each group of identical trees from :meth:`alike`."""
        bootstrap = Bootstrap(block.n, block.hash, self.seed)
        draw_sample = lru_cache(maxsize=1)(bootstrap.draw)
        get_train_mask = cache(block.outside)
        for indexes in self.alike(status, tree_group):
            tree = self.trees[indexes[0]]
            selected = tree.marked(status)
            index_map = np.full(len(tree.nodes), len(selected))
            index_map[selected] = np.arange(len(selected))
            node_ids = index_map.take(self.splitter.locate(tree.nodes, block.bins))
            counts = draw_sample(tree.number) * get_train_mask(tree.fits[0].held_out)
            yield _BootstrapSample(
                indexes, tree.nodes["path"][selected], node_ids, counts, tree.grove
            )


def fit_forests(
    train: DataFrame, binning: Binning, label_col: str, fits: Sequence[Fit], seed: int
) -> DataFrame:
    """Train the forests and return a DataFrame of their trees. ``train`` needs a ``fold`` column.

    Forests use the same preprocessing as the linear models: missing numeric values are mean-imputed
    and categories are one-hot encoded. Only rows with the same label are aggregated into a cell,
    which keeps the bootstrap exact.
    """
    fits_by_tree = defaultdict(list)
    for fit in fits:
        for tree_id in range(fit.settings.trees):
            fits_by_tree[tree_id, fit.settings.min_samples_leaf, fit.held_out].append(
                fit
            )
    trees = [
        _TreeState(key[0], tree_fits, create_nodes([1], split=OPEN))
        for key, tree_fits in fits_by_tree.items()
    ]
    trees.sort(key=lambda tree: tree.number)

    spark = train.sparkSession
    binned_df = binning.with_bins(binning.encoding.impute(train))
    bin_counts = dict(zip(binning.columns, binning.sizes.values()))
    with cached_cells(
        binned_df, bin_counts, label_col, by_label=True, block_cells=_BLOCK_CELLS
    ) as cells:
        state = _ForestState(trees, _build_splitter(binning), seed)
        while state.has(OPEN):
            _split_open_nodes(cells, state)
        for tree in trees:
            # On very small datasets a bootstrap sample can be empty; that tree predicts the mean.
            if tree.nodes["n"][0] == 0:
                tree.nodes = create_nodes([1], cells.n_rows, cells.label_total)

        subtrees_df = spark.range(len(trees), numPartitions=1).selectExpr(
            "id AS tree", "X'' AS nodes"
        )
        if state.has(DELEGATED):
            subtrees_df = subtrees_df.union(_grow_delegated_subtrees(cells, state))
        return checkpointed(_assemble_trees(cells.grouped(subtrees_df, "tree"), state))


def _build_splitter(binning: Binning) -> Splitter:
    feature_index = {name: position for position, name in enumerate(binning.sizes)}
    candidates = []
    for name, thresholds in binning.thresholds.items():
        mean = binning.encoding.numeric[name].mean
        for last_bin, threshold in enumerate(thresholds):
            condition = {"feature": name, "input_column": name}
            condition |= {"threshold": threshold, "null_left": mean <= threshold}
            candidates.append(
                SplitCandidate(feature_index[name], 0, last_bin, condition)
            )
    for name, code, level in binning.encoding.dummy_levels():
        condition = {
            "feature": f"{name}_{level}",
            "input_column": name,
            "left_levels": [level],
        }
        candidates.append(SplitCandidate(feature_index[name], code, code, condition))
    return Splitter(list(binning.sizes.values()), candidates)


def _split_open_nodes(cells: Cells, state: _ForestState) -> None:
    """Grow every tree by one level.

    Partial histograms are merged in a shuffle; only the chosen splits are collected to the driver.
    """
    splitter, n_blocks = state.splitter, cells.blocks
    delegation_limit = min(MAX_DELEGATED_CELLS, cells.count // 3)
    identical_trees = {indexes[0]: indexes for indexes in state.alike(OPEN)}
    tests = splitter.sides()
    bin_counts = np.diff(splitter.starts).tolist()

    def compute_histograms(block: Block) -> Iterator[tuple]:
        """Yield a block's partial histograms for the open nodes, once per group of identical trees."""
        chunks_by_fold = _chunks_by_fold(block, state.trees, state.seed)
        for sample_id, indexes in groupby(
            identical_trees, lambda index: state.trees[index].number
        ):
            overlays = merge_overlays(
                (Overlay.of(i, state.trees[i].nodes) for i in indexes), tests
            )
            levels = [
                _LevelHistograms(overlay, state.trees, tests, bin_counts)
                for overlay in overlays
            ]
            for fold, chunks in chunks_by_fold.items():
                if active_levels := [level for level in levels if level.learners(fold)]:
                    _accumulate_fold(active_levels, sample_id, fold, chunks)
            for index, sums in (
                item for level in levels for item in level.sums.items()
            ):
                for offset in range(0, len(sums), _NODES_PER_GROUP):
                    yield index, offset, sums[
                        offset : offset + _NODES_PER_GROUP
                    ].tobytes()

    def should_delegate(max_cells: np.ndarray, levels_left: int) -> np.ndarray:
        """Flag nodes that fit in one task and cost less to shuffle as cells than as histograms."""
        histogram_slots = (2**levels_left - 1) * splitter.n_slots * n_blocks
        is_small = max_cells <= min(delegation_limit, histogram_slots // 2)
        return is_small & (levels_left > _FEW_LEVELS or is_small.mean() >= 0.5)

    def choose_splits(key: _Key, batches: _Batches) -> _Batches:
        tree_index, offset = (part.as_py() for part in key)
        sums = sum_packed_arrays(batches, "sums")
        nodes = [
            split_nodes(state.trees[index], offset, sums)
            for index in identical_trees[tree_index]
        ]
        yield pa.record_batch({"tree": identical_trees[tree_index], "nodes": nodes})

    def split_nodes(tree: _TreeState, offset: int, sums: np.ndarray) -> bytes:
        paths = tree.nodes["path"][
            tree.marked(OPEN)[offset : offset + _NODES_PER_GROUP]
        ]
        sums = sums.reshape(len(paths), -1)
        nodes, children = splitter.split(
            paths, sums[:, :-1].reshape(len(paths), 2, -1), tree.rule
        )

        levels_left = tree.max_depth - node_depth(paths[0]) - 1
        if levels_left and len(children):
            max_cells = np.minimum(
                children["n"], np.repeat(sums[nodes["split"] >= 0, -1], 2)
            )
            children["split"] = np.where(
                should_delegate(max_cells, levels_left), DELEGATED, OPEN
            )
            children["split"][children["n"] < 2 * tree.rule.min_leaf] = LEAF
        return nodes.tobytes() + children.tobytes()

    partials_df = cells.map_blocks(
        compute_histograms, "tree bigint, first bigint, sums binary"
    )
    splits_df = cells.grouped(partials_df, "tree", "first").applyInArrow(
        choose_splits, _SUBTREE_SCHEMA
    )
    subtrees_by_tree = defaultdict(list)
    for index, nodes in splits_df.collect():
        subtrees_by_tree[index].append(nodes)
    for index, subtrees in subtrees_by_tree.items():
        state.trees[index].nodes = attach_subtrees(
            state.trees[index].nodes, OPEN, subtrees
        )


def _accumulate_fold(
    levels: list[_LevelHistograms],
    sample_id: int,
    fold: int | None,
    chunks: list[_CellChunk],
) -> None:
    for level in levels:
        level.start_fold(sum(len(chunk.labels) for chunk in chunks))
    for chunk in chunks:
        get_outcome = outcomes(chunk.codes)
        weights = chunk.weights(sample_id)
        for level in levels:
            level.add(chunk, get_outcome, weights)
    for level in levels:
        level.end_fold(fold)


def _grow_delegated_subtrees(cells: Cells, state: _ForestState) -> DataFrame:
    """Shuffle each delegated node's cells to a single task and grow its subtree there.

    The top levels of a forest's trees tend to be similar, so one task handles the same node path
    for a whole tree group. It receives each cell once and draws every tree's bootstrap sample
    locally.
    """
    record_dtype = cells.record

    def partition_block(block: Block) -> Iterator[tuple]:
        for run in block.runs(BLOCK_CELLS):
            yield from partition_chunk(run)

    def partition_chunk(run: Block) -> Iterator[tuple]:
        packed = run.packed(record_dtype)
        for tree_group, samples in groupby(
            state.samples(run, DELEGATED), attrgetter("grove")
        ):
            indexes_by_path = defaultdict(list)
            for sample in samples:
                for path, cell_indexes in sample.members().items():
                    indexes_by_path[path].append(cell_indexes)
            for path, cell_indexes in indexes_by_path.items():
                yield tree_group, path, packed.take(
                    np.unique(np.concatenate(cell_indexes))
                ).tobytes()

    def grow_subtrees(key: _Key, batches: _Batches) -> _Batches:
        tree_group, path = (part.as_py() for part in key)
        block = Block.unpack(
            (p for batch in batches for p in batch["cells"].to_pylist()), record_dtype
        )
        labels = block.total / block.n
        for sample in state.samples(block, DELEGATED, tree_group):
            if (cell_indexes := sample.members().get(path)) is None:
                continue
            bins = block.bins.take(cell_indexes, axis=1)
            counts = sample.n.take(cell_indexes)
            for index in sample.trees:
                tree = state.trees[index]
                levels_left = tree.max_depth - node_depth(path)
                nodes = state.splitter.grow(
                    path,
                    levels_left,
                    bins,
                    counts,
                    counts * labels[cell_indexes],
                    tree.rule,
                )
                yield pa.record_batch({"tree": [index], "nodes": [nodes.tobytes()]})

    node_cells_df = cells.map_blocks(
        partition_block, "grove bigint, path bigint, cells binary"
    )
    return cells.grouped(node_cells_df, "grove", "path").applyInArrow(
        grow_subtrees, _SUBTREE_SCHEMA
    )


def _assemble_trees(subtrees_by_tree: GroupedData, state: _ForestState) -> DataFrame:
    """Return a ``model_trees`` row per tree and forest, truncated to that forest's maximum depth."""

    def build_tree_rows(key: _Key, subtrees: pa.Table) -> pa.Table:
        tree = state.trees[key[0].as_py()]
        nodes = attach_subtrees(tree.nodes, DELEGATED, subtrees["nodes"].to_pylist())
        truncated_trees = []
        for fit in tree.fits:
            truncated = nodes[nodes["path"] >> fit.settings.max_depth <= 1]
            truncated["split"][truncated["path"] >> fit.settings.max_depth == 1] = LEAF
            truncated_trees.append(truncated)
        return pa.table(
            {
                "tree_id": [tree.number] * len(tree.fits),
                "model": [fit.name for fit in tree.fits],
                "weight": [1 / fit.settings.trees for fit in tree.fits],
                "nodes": state.splitter.stored(truncated_trees, tree.rule),
            }
        )

    return subtrees_by_tree.applyInArrow(
        build_tree_rows, to_ddl(TABLE_SCHEMAS["model_trees"])
    )
