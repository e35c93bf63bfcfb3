"""Greedy squared-error boosting, in which every node chooses among all bins of all features.

A pass over :mod:`doorstep.models.residuals` is shared by all requested models, and adds a level to
each one's tree at least. It sums up the nodes below the splits that :mod:`doorstep.models.forecast`
expects, so it adds up to three levels if the exact sums lead to the same splits.
Every few trees the cached residuals are brought up to date, so a pass replays only the trees since.

If all cells fit in one block, there is nothing to merge. Each model then gets a task of its own
that takes the same steps without a job in between, and the trees are the same.

Gradient boosting splits a category into sets of levels. Categorical boosting grows symmetric trees
and sees a level through its mean label, as :mod:`doorstep.models.label_statistics` describes.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from doorstep.functions.names import quoted
from doorstep.models.binning import Binning
from doorstep.models.boosted_tree import BoostedTree, FeatureKind
from doorstep.models.cells import BLOCK_CELLS, Block, Cells, cached_cells
from doorstep.models.forecast import FORECAST_LEVELS, Forecast
from doorstep.models.growth import STORED_NODE_TYPE, JointBins, SplitRule, Splitter
from doorstep.models.label_statistics import (
    N_COHORTS,
    LabelStatistics,
    compute_label_statistics,
)
from doorstep.models.lookup import Lookup
from doorstep.models.residuals import HistogramRequest, Residuals, InitialPrediction
from doorstep.models.tally import PairHistogram, Histogram
from doorstep.settings import CategoricalBoostingSettings, FeatureSpec, Fit
from doorstep.sources.schemas import TABLE_SCHEMAS, to_ddl
from doorstep.sources.workspace import checkpointed

# After this many passes, the finished trees are taken off the cached residuals.
LEVELS_PER_CHECKPOINT = 6

# A forecast that has been wrong this often is measured anew.
_MISSES_PER_FORECAST = 3

# A pass measures this many pairs of bins at most. A model that has more goes a level at a time.
_PAIRS_PER_PASS = 2**19

# While fitting, a tree's steps keep this many binary digits of the mean label. Residuals of
# whole-number labels then add up without rounding, so the trees do not depend on partitioning.
_STEP_BITS = 26


@dataclass(frozen=True)
class _BoosterConfig:
    """What sets a sequence of trees apart. Fits that differ only in length share one."""

    depth: int
    learning_rate: float
    rule: SplitRule
    held_out: int | None


class _Booster:
    """All that stays fixed for a sequence of trees. ``lengths`` gives each of its fits' tree count.

    ``label_sums`` holds, for each feature, the count and label sum of each of its codes.
    """

    def __init__(
        self,
        recipe: _BoosterConfig,
        lengths: dict[str, int],
        binning: Binning,
        label_sums: list,
    ):
        self.recipe = recipe
        self.lengths = lengths
        self.binning = binning
        self.names = list(binning.sizes)
        self.sizes = list(binning.sizes.values())
        self.n, self.total = label_sums[0].sum(axis=1)
        if not self.n:
            raise ValueError("there are no rows to fit a model on")
        self.step_unit = 2.0 ** (math.frexp(self.total / self.n)[1] - _STEP_BITS)
        self.start = self.rounded(self.total / self.n)

        self.kinds: list[FeatureKind] = []
        self.bin_of_code: list[np.ndarray] = []
        self.statistics: dict[str, LabelStatistics] = {}
        for feature, ((name, size), sums) in enumerate(
            zip(binning.sizes.items(), label_sums)
        ):
            kind = "number" if name in binning.thresholds else "levels"
            bins = np.arange(sums.shape[1]) % size
            if kind == "levels" and recipe.rule.symmetric:
                self.statistics[name] = found = compute_label_statistics(
                    *sums.reshape(2, -1, size)
                )
                kind, bins, self.sizes[feature] = (
                    "ranked levels",
                    found.fitting.ravel(),
                    found.size,
                )
            self.kinds.append(kind)
            self.bin_of_code.append(bins)

        self.layout = [
            (size, N_COHORTS if name in self.statistics else 1)
            for name, size in binning.sizes.items()
        ]
        features = zip(
            np.cumsum([0, *self.sizes]), self.bin_of_code, map(math.prod, self.layout)
        )
        self.slot_of_code = np.concatenate(
            [first + bins[:end] for first, bins, end in features]
        )

    @property
    def length(self) -> int:
        return max(self.lengths.values())

    def seedling(self) -> BoostedTree:
        return BoostedTree.leaf(max(self.sizes))

    def is_grown(self, tree: BoostedTree) -> bool:
        return tree.depth == self.recipe.depth or not tree.n_open

    def deepened(self, tree: BoostedTree, histogram: np.ndarray) -> BoostedTree:
        by_slot = histogram.reshape(tree.n_open, 2, -1).swapaxes(0, 1)
        by_feature = np.split(by_slot, np.cumsum(self.sizes[:-1], dtype=int), axis=2)
        return tree.deepened(by_feature, self.kinds, self.recipe.rule)

    def steps(self, tree: BoostedTree) -> np.ndarray:
        """What each node adds to the prediction of the cells that end there."""
        return self.rounded(
            self.recipe.learning_rate * self.recipe.rule.value(tree.n, tree.total)
        )

    def lookup(self, tree: BoostedTree, values: np.ndarray) -> Lookup:
        """A tree as it applies to the cells' codes, with a value for each node."""
        splits = {}
        for at in np.flatnonzero(tree.left != np.arange(len(tree.left))).tolist():
            feature = int(tree.feature[at])
            splits[at] = (
                feature,
                tree.goes_right[at].take(self.bin_of_code[feature]).tobytes(),
            )
        return Lookup(tree.left, splits, values)

    def rounded(self, values: np.ndarray) -> np.ndarray:
        return np.rint(values / self.step_unit) * self.step_unit

    def stored(self, tree: BoostedTree, rule: SplitRule | None = None) -> pa.Array:
        """A tree as one value of the ``nodes`` column of a table of saved trees."""
        values = (rule or self.recipe.rule).value(tree.n, tree.total)
        nodes = [
            {"cover": int(tree.n[at])}
            | (
                {"leaf_value": values[at]}
                if left == at
                else self._stored_split(tree, at)
            )
            for at, left in enumerate(tree.left.tolist())
        ]
        return pa.array([nodes], pa.list_(STORED_NODE_TYPE))

    def table(self, trees: Sequence[pa.Array]) -> pa.Table:
        """For each fit, a constant first tree and as many of the stored trees as it asks for."""
        mean = self.stored(BoostedTree.leaf(1, self.n, self.total), SplitRule(0))
        numbers = np.concatenate(
            [np.arange(length + 1) for length in self.lengths.values()]
        )
        return pa.table(
            {
                "tree_id": numbers,
                "model": [
                    name
                    for name, length in self.lengths.items()
                    for _ in range(length + 1)
                ],
                "weight": np.where(numbers > 0, float(self.recipe.learning_rate), 1.0),
                "nodes": pa.concat_arrays([mean, *trees]).take(numbers),
            }
        )

    def _stored_split(self, tree: BoostedTree, at: int) -> dict:
        name = self.names[tree.feature[at]]
        left = int(tree.left[at])
        goes_right, flipped = tree.goes_right[at, : self.sizes[tree.feature[at]]], False
        node = {"feature": name, "input_column": name, "gain": tree.gain[at]}
        if name in self.binning.thresholds:
            limits = [
                -sys.float_info.max,
                *self.binning.thresholds[name],
                sys.float_info.max,
            ]
            n_left = np.count_nonzero(~goes_right[:-1])
            node |= {"threshold": limits[n_left], "null_left": not goes_right[-1]}
        else:
            # An unlisted level goes right, so the side meant for unseen levels is stored there.
            if name in self.statistics:
                statistics = self.statistics[name]
                flipped = not goes_right[statistics.unseen]
                goes_right = goes_right[statistics.final]
            else:
                flipped = bool(tree.n[left] > tree.n[left + 1])
            levels = self.binning.encoding.levels[name]
            node["left_levels"] = [
                levels[code] for code in np.flatnonzero(goes_right == flipped)
            ]
        return node | {
            "left_child": left + flipped,
            "right_child": left + (not flipped),
        }


class _BlockView:
    """A block of cells as one booster sees it."""

    def __init__(self, booster: _Booster, block: Block):
        used = block.outside(booster.recipe.held_out)
        self.bins = np.array(
            [bins.take(of) for bins, of in zip(booster.bin_of_code, block.bins)]
        )
        self.joint = JointBins(Splitter(booster.sizes, []), self.bins)
        self.n = block.n * used
        self.off_mean = block.total * used - self.n * booster.start

    def histogram(
        self, tree: BoostedTree, node: np.ndarray, fitted: np.ndarray
    ) -> np.ndarray:
        """The open nodes' sums, given where the cells are and what earlier trees add for them."""
        place = np.maximum(node - (tree.first_open - 1), 0)
        residuals = self.off_mean - self.n * fitted
        return self.joint.histogram(place, tree.n_open + 1, self.n, residuals)[1:]


@dataclass
class _BoosterState:
    """A booster's tree in the making, and the finished ones that the cached residuals lack.

    ``measured`` has the histograms from which the tree's levels were decided.
    """

    booster: _Booster
    tree: BoostedTree
    recent: list[Lookup] = field(default_factory=list)
    measured: list[np.ndarray] = field(default_factory=list)
    forecast: Forecast | None = None
    misses: int = _MISSES_PER_FORECAST

    def guess(self) -> BoostedTree:
        """The tree with as many likely levels added as still leave it something to decide."""
        tree = self.tree
        while self.forecast and tree.depth < FORECAST_LEVELS:
            deeper = self.booster.deepened(tree, self.forecast.histogram(tree))
            if self.booster.is_grown(deeper):
                break
            tree = deeper
        return tree

    def request(
        self, guess: BoostedTree, task_cells: int, with_pairs: bool
    ) -> HistogramRequest:
        """Each end of the guess is a place. Cells in a finished leaf go to one more, if any."""
        booster, ends = self.booster, self._ends(guess)
        place = np.full(len(guess.n), len(ends), np.min_scalar_type(len(ends)))
        place[ends] = np.arange(len(ends))
        places = int(place[guess.left == np.arange(len(place))].max()) + 1
        tally = partial(Histogram, booster.layout, places, task_cells)
        pairs = partial(PairHistogram, booster.sizes, booster.bin_of_code, task_cells)
        lookup = booster.lookup(guess, place)
        return HistogramRequest(
            self.recent, lookup, tally, pairs if with_pairs else None
        )

    def advance(
        self, guess: BoostedTree, sums: np.ndarray, pairs: np.ndarray | None = None
    ) -> None:
        """Decide a level from the sums of the request, and more for as long as the guess holds."""
        booster = self.booster
        first = self.tree.first_open
        by_node = self._histograms(guess, sums)
        while not booster.is_grown(self.tree) and self.tree.is_top_of(guess):
            self.measured.append(
                by_node[self.tree.first_open - first : len(self.tree.n) - first]
            )
            self.tree = booster.deepened(self.tree, self.measured[-1])
        self.misses += self.tree.depth <= guess.depth
        if pairs is not None:
            self.forecast, self.misses = (
                Forecast(booster.sizes, pairs, self.measured[0][0]),
                0,
            )

    def finish_tree(self) -> BoostedTree:
        """Return the grown tree, and start the next."""
        tree = self.tree
        steps = self.booster.steps(self.tree)
        self.recent.append(self.booster.lookup(tree, steps / self.booster.step_unit))
        if self.forecast:
            self.forecast.subtract(tree, steps, np.concatenate(self.measured))
        self.tree, self.measured = self.booster.seedling(), []
        return tree

    def _ends(self, guess: BoostedTree) -> np.ndarray:
        """The undecided nodes that the guess does not split."""
        nodes = np.arange(self.tree.first_open, len(guess.n))
        return nodes[guess.left[nodes] == nodes]

    def _histograms(self, guess: BoostedTree, sums: np.ndarray) -> np.ndarray:
        """The counts and sums by bin of the open nodes, and of those guessed below them."""
        first = self.tree.first_open
        ends = self._ends(guess)
        by_slot = np.zeros((len(guess.n) - first, sum(self.booster.sizes)), complex)
        slots = (ends - first)[:, None] * by_slot.shape[1] + self.booster.slot_of_code
        np.add.at(by_slot.reshape(-1), slots.ravel(), sums[: len(slots)].ravel())
        for at in reversed(range(first, guess.first_open)):
            if (left := guess.left[at]) != at:
                by_slot[at - first] = by_slot[left - first] + by_slot[left + 1 - first]
        return np.stack([by_slot.real, by_slot.imag], axis=1)


def fit_boosted(
    train: DataFrame,
    binning: Binning,
    spec: FeatureSpec,
    fits: Sequence[Fit],
    seed: int,
) -> DataFrame:
    """Boost the models on rows that have a ``fold``, and return a table of their trees."""
    lengths: dict[_BoosterConfig, dict[str, int]] = defaultdict(dict)
    for fit in fits:
        recipe, length = _get_booster_config(fit)
        lengths[recipe][fit.name] = length
    cohorts = N_COHORTS if any(recipe.rule.symmetric for recipe in lengths) else 1
    code_counts = [
        size * (cohorts if name in binning.encoding.levels else 1)
        for name, size in binning.sizes.items()
    ]

    rows = _add_cohort_codes(binning.with_bins(train), binning, spec.key, seed, cohorts)
    if all(recipe.held_out is None for recipe in lengths):
        rows = rows.withColumn("fold", lit(0))
    with cached_cells(
        rows, dict(zip(binning.columns, code_counts)), spec.label
    ) as cells:
        sums = _compute_label_sums(
            cells, code_counts, list({recipe.held_out for recipe in lengths})
        )
        boosters = [
            _Booster(r, wanted, binning, sums[r.held_out])
            for r, wanted in lengths.items()
        ]
        boost = (
            _boost_side_by_side if cells.count <= BLOCK_CELLS else _boost_level_by_level
        )
        return boost(cells, boosters)


def _get_booster_config(fit: Fit) -> tuple[_BoosterConfig, int]:
    settings = fit.settings
    if isinstance(settings, CategoricalBoostingSettings):
        depth = settings.depth
        length = settings.iterations
        rule = SplitRule(0, settings.l2_leaf_reg, symmetric=True)
    else:
        depth = settings.max_depth
        length = settings.trees
        rule = SplitRule(1, settings.l2_leaf_reg)
    return _BoosterConfig(depth, settings.learning_rate, rule, fit.held_out), length


def _add_cohort_codes(
    rows: DataFrame, binning: Binning, key: str, seed: int, cohorts: int
) -> DataFrame:
    """Turn each category's bin into a code that also tells the row's cohort."""
    cohort = f"int(pmod(xxhash64('cohort', {seed:d}L, {quoted(key)}), {cohorts}))"
    codes = {
        column: expr(f"{column} + {size} * {cohort}")
        for column, (name, size) in zip(binning.columns, binning.sizes.items())
        if name in binning.encoding.levels
    }
    return rows.withColumns(codes)


def _compute_label_sums(
    cells: Cells, code_counts: list[int], held_out: list[int | None]
) -> dict:
    """Without each fold: for every feature, the count and label sum of each of its codes."""

    def by_code(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        codes = block.bins + np.cumsum([0, *code_counts[:-1]])[:, None]
        for key, used in enumerate(map(block.outside, held_out)):
            weights = (np.tile(of * used, len(codes)) for of in (block.n, block.total))
            yield key, np.array(
                [np.bincount(codes.ravel(), w, sum(code_counts)) for w in weights]
            )

    sums = cells.sum_blocks(by_code)
    ends = np.cumsum(code_counts[:-1], dtype=int)
    return {
        fold: np.hsplit(sums[key].reshape(2, -1), ends)
        for key, fold in enumerate(held_out)
    }


def _boost_level_by_level(cells: Cells, boosters: list[_Booster]) -> DataFrame:
    growing = {
        model: _BoosterState(b, b.seedling()) for model, b in enumerate(boosters)
    }
    finished = [[] for _ in boosters]
    starts = {
        m: InitialPrediction(b.start, b.step_unit, b.recipe.held_out)
        for m, b in enumerate(boosters)
    }
    residuals = Residuals(cells, starts)
    try:
        while growing:
            for _ in range(LEVELS_PER_CHECKPOINT):
                for model, tree in _add_level(residuals, growing) if growing else []:
                    finished[model].append(boosters[model].stored(tree))
                    if len(finished[model]) == boosters[model].length:
                        del growing[model]
            residuals.subtract(
                {model: progress.recent for model, progress in growing.items()}
            )
            for progress in growing.values():
                progress.recent = []
    finally:
        residuals.release()
    table = pa.concat_tables(
        booster.table(trees) for booster, trees in zip(boosters, finished)
    )
    return checkpointed(
        cells.table.sparkSession.createDataFrame(
            table, to_ddl(TABLE_SCHEMAS["model_trees"])
        )
    )


def _add_level(
    residuals: Residuals, growing: dict[int, _BoosterState]
) -> list[tuple[int, BoostedTree]]:
    """One job, which deepens every model's tree. Returns the trees that this completes."""
    guesses = {model: own.guess() for model, own in growing.items()}
    due = _select_models_to_forecast(growing)
    requests = {
        model: own.request(guesses[model], residuals.task_cells, model in due)
        for model, own in growing.items()
    }
    completed = []
    for model, sums in residuals.histograms(requests).items():
        progress = growing[model]
        progress.advance(guesses[model], *sums)
        if progress.booster.is_grown(progress.tree):
            completed.append((model, progress.finish_tree()))
    return completed


def _select_models_to_forecast(growing: dict[int, _BoosterState]) -> list[int]:
    """The models most in need of a new forecast, as many as a pass has room for."""
    slots = max(sum(own.booster.sizes) for own in growing.values())
    due = [
        model for model, own in growing.items() if own.misses >= _MISSES_PER_FORECAST
    ]
    return sorted(due, key=lambda model: -growing[model].misses)[
        : _PAIRS_PER_PASS // slots**2
    ]


def _boost_side_by_side(cells: Cells, boosters: list[_Booster]) -> DataFrame:
    def boost(model: int, block: Block) -> pa.Table:
        booster = boosters[model]
        view = _BlockView(boosters[model], block)
        fitted, trees = np.zeros(len(block.n)), []
        for _ in range(booster.length):
            tree = booster.seedling()
            node = np.zeros(len(block.n), np.intp)
            while not booster.is_grown(tree):
                tree = booster.deepened(tree, view.histogram(tree, node, fitted))
                node = tree.descend(node, view.bins)
            fitted += booster.steps(tree).take(node)
            trees.append(booster.stored(tree))
        return booster.table(trees)

    return checkpointed(
        cells.map_as_one_block(
            boost, len(boosters), to_ddl(TABLE_SCHEMAS["model_trees"])
        )
    )
