"""Second-order boosted trees on rows that stay in Spark, many fits side by side.

Rows are kept as blocks of binned values with the margins of all fits that leave
out the same fold.  Each tree level of these fits is one aggregation of gradients
per (fit, node, input, bin), whose size doesn't depend on the number of rows.  Of two sibling nodes only the
lighter one is summed; the other is the rest of their parent.  Inputs with few
bins share a code, so that one count serves all of them.  A missing value
goes to whichever side gains more.  Inputs are standardised on the fit's own
rows.

Gradients are rounded to multiples of ``1 / UNIT``, so that their sums are exact,
and a row's hash decides which trees sample it.  A fit therefore doesn't depend
on how its rows are partitioned, and rows that make up a single block can give
each fit a task of its own with the same result.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import require_checkpoint_dir

BINS = 64
UNIT = float(1 << 20)
# Combinations of bins that a code shared by several inputs can have.
CODES = 1024
# Rows of a block, and trees between two checkpoints of the margins.
BLOCK_ROWS = 100_000
CHECKPOINT_TREES = 25
# With fewer blocks than this, a fit in one task is faster than a job per tree level.
SPREAD_BLOCKS = 2
# Numbers of a tree level that the driver adds up itself, which saves a shuffle.
FEW_NUMBERS = 4_000_000
NO_FOLD = -1


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 200
    depth: int = 6
    rate: float = 0.1
    sampling: float = 0.8
    seed: int = 42
    leaf_penalty: float = 1.0
    least_weight: float = 5.0


@dataclass(frozen=True)
class Fit:
    """One model to grow on all rows outside the fold ``held``."""

    settings: BoostingSettings
    held: int = NO_FOLD


@dataclass
class BoostedTrees:
    """Nodes as parallel arrays; ``feature`` is -1 at leaves."""

    means: np.ndarray
    scales: np.ndarray
    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    missing_left: np.ndarray
    leaf: np.ndarray
    margins: np.ndarray | None = None


@dataclass(frozen=True)
class Binning:
    """Scaling of every input and the thresholds between its bins, for one left-out fold."""

    means: np.ndarray
    scales: np.ndarray
    edges: list[np.ndarray]

    def bins(self, values: np.ndarray) -> PackedBins:
        """Bin of each value; bin 0 holds missing values."""
        out = np.zeros(values.shape[::-1], np.uint8)
        for i, column in enumerate(((values - self.means) / self.scales).T):
            out[i] = np.where(np.isnan(column), 0, 1 + np.searchsorted(self.edges[i], column, side="right"))
        return PackedBins.of_bins(out, np.array([len(edges) + 2 for edges in self.edges], int))


@dataclass(frozen=True)
class PackedBins:
    """Bins of all inputs, with one row of ``codes`` for each of the ``groups`` of inputs.

    ``widths`` are the bins of each input, ``places`` its group and position there.
    """

    widths: np.ndarray
    groups: list[list[int]]
    places: dict[int, tuple[int, int]]
    codes: np.ndarray

    @classmethod
    def of_bins(cls, bins: np.ndarray, widths: np.ndarray) -> PackedBins:
        groups: list[list[int]] = []
        for i in np.argsort(widths, kind="stable").tolist():
            if not groups or widths[groups[-1]].prod() * widths[i] > CODES:
                groups.append([])
            groups[-1].append(i)
        codes = [np.ravel_multi_index(tuple(bins[group]), widths[group]).astype(np.uint16) for group in groups]
        return cls(widths, groups, {i: (g, at) for g, group in enumerate(groups) for at, i in enumerate(group)},
                   np.array(codes).reshape(len(groups), bins.shape[1]))

    def goes_left(self, column: int, cut: int, missing_left: bool, rows: np.ndarray) -> np.ndarray:
        """Whether each of ``rows`` is left of a cut through one input."""
        group, at = self.places[column]
        left = np.arange(self.widths[column]) <= cut + 1
        left[0] = missing_left
        shape = self.widths[self.groups[group]]
        by_code = np.broadcast_to(left.reshape([-1 if i == at else 1 for i in range(len(shape))]), shape).ravel()
        return by_code.take(self.codes[group].take(rows))

    def sums(self, layout: Layout, nodes: int, node: np.ndarray, rows: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
        """Sums of each of ``weights`` by ``node`` and bin, laid out as ``layout``."""
        sums = np.empty((len(weights), nodes, layout.widths.sum() + 1))
        starts = dict(zip(layout.columns.tolist(), (np.cumsum(layout.widths) - layout.widths).tolist(), strict=True))
        for group, codes in zip(self.groups, self.codes, strict=True):
            asked = [(1 + at, starts[i], self.widths[i]) for at, i in enumerate(group) if i in starts]
            if not asked:
                continue
            shape = self.widths[group]
            cell = node * shape.prod() + codes.take(rows)
            for order, x in enumerate(weights):
                joint = np.bincount(cell, x, nodes * shape.prod()).reshape(nodes, *shape)
                for axis, start, width in asked:
                    others = tuple(a for a in range(1, joint.ndim) if a != axis)
                    sums[order, :, start:start + width] = joint.sum(axis=others)
        for order, x in enumerate(weights):
            sums[order, :, -1] = np.bincount(node, x, nodes)
        return sums


@dataclass(frozen=True)
class Block:
    """Some rows: ``bins`` by left-out fold, and ``margins`` with one row per fit."""

    bins: dict[int, PackedBins]
    labels: np.ndarray
    folds: np.ndarray
    marks: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class Layout:
    """Where the sums of the chosen ``columns`` lie in a node's row of sums, which ends with the node's total.

    ``widths`` are the bins of each column, ``cuts`` the places of all bins after
    which a column can be cut and ``missing`` that column's place of missing values.
    """

    columns: np.ndarray
    widths: np.ndarray
    cuts: np.ndarray
    missing: np.ndarray
    of: np.ndarray

    @classmethod
    def of_columns(cls, columns: np.ndarray, edges: np.ndarray) -> Layout:
        counts = edges[columns]
        widths = counts + 2
        starts = np.repeat(np.cumsum(widths) - widths, counts)
        within = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        return cls(columns, widths, starts + 1 + within, starts, np.repeat(columns, counts))


@dataclass
class Tree:
    """A tree over bins.

    ``open`` are the nodes that may still be split: pairs of siblings, or the root.
    ``sums`` are their gradients by order, node and bin, once known.
    """

    layout: Layout | None
    feature: np.ndarray = field(default_factory=lambda: np.array([-1]))
    cut: np.ndarray = field(default_factory=lambda: np.array([0]))
    missing_left: np.ndarray = field(default_factory=lambda: np.array([False]))
    left: np.ndarray = field(default_factory=lambda: np.array([-1]))
    right: np.ndarray = field(default_factory=lambda: np.array([-1]))
    grad: np.ndarray = field(default_factory=lambda: np.zeros(1))
    hess: np.ndarray = field(default_factory=lambda: np.zeros(1))
    open: np.ndarray = field(default_factory=lambda: np.array([0]))
    sums: np.ndarray | None = None

    def leaves(self, settings: BoostingSettings) -> np.ndarray:
        return settings.rate * self.grad / (self.hess + settings.leaf_penalty)

    def lighter(self) -> np.ndarray:
        """The open nodes to sum: the root, or the lighter one of each pair."""
        if len(self.open) == 1:
            return self.open
        pairs = self.open.reshape(-1, 2)
        return pairs[np.arange(len(pairs)), self.hess[pairs].argmin(axis=1)]

    def rows_of(self, nodes: np.ndarray, bins: PackedBins, rows: np.ndarray) -> list[np.ndarray]:
        """Those of ``rows`` that reach each of ``nodes``."""
        needed = np.zeros(len(self.feature), bool)
        needed[nodes] = True
        for node in np.flatnonzero(self.feature >= 0)[::-1]:
            needed[node] |= needed[self.left[node]] | needed[self.right[node]]
        at = {0: rows}
        for node in np.flatnonzero(needed & (self.feature >= 0)):
            here = at[node]
            goes_left = bins.goes_left(self.feature[node], self.cut[node], self.missing_left[node], here)
            if needed[self.left[node]]:
                at[self.left[node]] = here[goes_left]
            if needed[self.right[node]]:
                at[self.right[node]] = here[~goes_left]
        return [at[node] for node in nodes]

    def add_sums(self, summed: np.ndarray) -> None:
        """Take the sums of the :meth:`lighter` nodes; their siblings' are what remains of the parents'."""
        if self.sums is None:
            self.sums, (self.grad, self.hess) = summed, summed[:, :, -1]
            return
        light = (self.open.reshape(-1, 2) == self.lighter()[:, None]).ravel()
        both = np.empty((2, len(self.open), summed.shape[2]))
        both[:, light], both[:, ~light] = summed, self.sums - summed
        self.sums = both

    def split(self, settings: BoostingSettings) -> None:
        """Split the open nodes where that gains most; the children are open then."""
        gain, at, missing_left, grad, hess = _best_cuts(self.sums, self.layout, settings)
        nodes = np.flatnonzero(gain > 1e-9)
        at, parents, layout = at[nodes], self.open[nodes], self.layout
        left = len(self.feature) + 2 * np.arange(len(nodes))
        self.feature[parents], self.cut[parents] = layout.of[at], layout.cuts[at] - layout.missing[at] - 1
        self.missing_left[parents], self.left[parents], self.right[parents] = missing_left[nodes], left, left + 1
        for name, part in (("grad", grad[nodes]), ("hess", hess[nodes])):
            own = getattr(self, name)
            setattr(self, name, np.append(own, np.stack([part, own[parents] - part], axis=1).ravel()))
        more = 2 * len(nodes)
        for name, value in (("feature", -1), ("cut", 0), ("missing_left", False), ("left", -1), ("right", -1)):
            setattr(self, name, np.append(getattr(self, name), np.full(more, value)))
        self.open, self.sums = len(self.feature) - more + np.arange(more), self.sums[:, nodes]


def _best_cuts(sums: np.ndarray, layout: Layout, settings: BoostingSettings) -> tuple[np.ndarray, ...]:
    """Gain, place in ``layout.cuts``, missing side and left sums of each node's best split."""
    nodes = np.arange(sums.shape[1])
    best = np.full(len(nodes), -np.inf), nodes * 0, nodes < 0, nodes * 0.0, nodes * 0.0
    if not len(layout.cuts):
        return best
    total, running = sums[:, :, -1:], np.cumsum(sums, axis=2)
    known = running[:, :, layout.cuts] - running[:, :, layout.missing]
    for missing_left in (False, True):
        left = known + sums[:, :, layout.missing] if missing_left else known
        rest = total - left
        gain = sum(sign * x[0] ** 2 / (x[1] + settings.leaf_penalty) for sign, x in ((1, left), (1, rest), (-1, total)))
        gain[(left[1] < settings.least_weight) | (rest[1] < settings.least_weight)] = -np.inf
        at = gain.argmax(axis=1)
        found = gain[nodes, at], at, np.full(len(at), missing_left), *left[:, nodes, at]
        # Among equal gains the first input counts, and missing values go right.
        better = (found[0] > best[0]) | ((found[0] == best[0]) & (layout.of[at] < layout.of[best[1]]))
        best = tuple(np.where(better, new, old) for new, old in zip(found, best, strict=True))
    return best


def _sampled(marks: np.ndarray, seed: int, number: int, share: float) -> np.ndarray:
    """Whether tree ``number`` uses each row, by a mix of the row's hash."""
    x = marks ^ np.random.default_rng((seed, number)).integers(0, 1 << 63, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) < share * (1 << 53)


def _level_sums(block: Block, fits: list[Fit], number: int, asked: dict[int, Tree]) -> Iterator[tuple]:
    """``(fit, sums)``: gradients by order, node to sum and bin."""
    used: dict[tuple, np.ndarray] = {}
    for i, tree in asked.items():
        settings, held = fits[i].settings, fits[i].held
        sample = held, settings.seed, settings.sampling
        if sample not in used:
            used[sample] = np.flatnonzero(((block.folds != held) | (held == NO_FOLD))
                                          & _sampled(block.marks, settings.seed, number, settings.sampling))
        bins, nodes = block.bins[held], tree.lighter()
        parts = tree.rows_of(nodes, bins, used[sample])
        rows, node = np.concatenate(parts), np.repeat(np.arange(len(nodes)), [len(x) for x in parts])
        p = 1 / (1 + np.exp(-block.margins[i].take(rows)))
        weights = [np.round(x * UNIT) / UNIT for x in (block.labels.take(rows) - p, p * (1 - p))]
        yield i, bins.sums(tree.layout, len(nodes), node, rows, weights)


def _with_trees(block: Block, fits: list[Fit], trees: dict[int, Tree]) -> Block:
    """Add the trees' leaves to the margins."""
    margins, every = block.margins.copy(), np.arange(len(block.labels))
    for i, tree in trees.items():
        ends = np.flatnonzero(tree.feature < 0)
        for rows, leaf in zip(tree.rows_of(ends, block.bins[fits[i].held], every), tree.leaves(fits[i].settings)[ends],
                              strict=True):
            margins[i, rows] += leaf
    return replace(block, margins=margins)


def _held_right(block: Block, fits: list[Fit]) -> np.ndarray:
    """Rightly predicted rows and all rows of each fit's held fold."""
    held = [block.folds == fit.held for fit in fits]
    return np.array([[((m[h] > 0) == (block.labels[h] == 1)).sum(), h.sum()]
                     for m, h in zip(block.margins, held, strict=True)])


def _added(pairs: Iterable[tuple]) -> dict:
    """Sum of the arrays of each key."""
    out: dict = defaultdict(float)
    for key, value in pairs:
        out[key] = out[key] + value
    return out


class LocalRows:
    """Blocks in this process."""

    def __init__(self, blocks: list[Block]):
        self.blocks = blocks

    def sums(self, step: Callable[[Block], Iterable[tuple]], numbers: int = 0) -> dict:
        return _added(pair for block in self.blocks for pair in step(block))

    def update(self, step: Callable[[Block], Block]) -> None:
        self.blocks = [step(block) for block in self.blocks]


class SparkRows:
    """Blocks on the executors."""

    def __init__(self, blocks: RDD, fits: int):
        self.blocks, self.before, self.updates = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER), None, 0
        self.fits = fits

    def sums(self, step: Callable[[Block], Iterable[tuple]], numbers: int = 0) -> dict:
        """Sums over all blocks; each partition has ``numbers`` numbers."""
        parts = self.blocks.mapPartitions(lambda blocks: _added(pair for block in blocks for pair in step(block)).items())
        if numbers * parts.getNumPartitions() <= FEW_NUMBERS:
            out = _added(parts.collect())
        else:
            # There is one key per fit.
            out = parts.reduceByKey(np.add, self.fits).collectAsMap()
        if self.before is not None:
            self.before.unpersist()
            self.before = None
        return out

    def update(self, step: Callable[[Block], Block]) -> None:
        self.updates += 1
        self.before, self.blocks = self.blocks, self.blocks.map(step).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if self.updates % CHECKPOINT_TREES == 0:
            self.blocks.checkpoint()


def grow(rows: LocalRows | SparkRows, fits: list[Fit], binnings: dict[int, Binning],
         report_at: Iterable[int] = ()) -> tuple[list[BoostedTrees], dict[int, np.ndarray]]:
    """Grow all fits together.

    Also returns, for each number of trees in ``report_at``, the share of the
    held fold that each fit predicts rightly at that point (NaN for a fit that has fewer).
    """
    inputs = len(next(iter(binnings.values())).edges)
    edges = {held: np.array([len(e) for e in binning.edges], int) for held, binning in binnings.items()}
    grown: list[list[Tree]] = [[] for _ in fits]
    reports = {}
    for number in range(max(fit.settings.trees for fit in fits)):
        trees = {}
        for i, fit in enumerate(fits):
            if number < fit.settings.trees:
                random = np.random.default_rng((fit.settings.seed, number, 1))
                columns = random.permutation(inputs)[:max(1, round(fit.settings.sampling * inputs))]
                trees[i] = Tree(Layout.of_columns(np.sort(columns), edges[fit.held]))
        for level in range(max(1, *(fits[i].settings.depth for i in trees))):
            asked = {i: tree for i, tree in trees.items() if len(tree.open) and level < max(1, fits[i].settings.depth)}
            if not asked:
                break
            numbers = sum(2 * len(tree.lighter()) * (int(tree.layout.widths.sum()) + 1) for tree in asked.values())
            for i, sums in rows.sums(partial(_level_sums, fits=fits, number=number, asked={
                    i: replace(tree, sums=None) for i, tree in asked.items()}), numbers).items():
                trees[i].add_sums(sums)
            for i, tree in asked.items():
                if tree.sums is None:
                    # Without any rows a tree is a single leaf.
                    tree.open = tree.open[:0]
                elif fits[i].settings.depth:
                    tree.split(fits[i].settings)
        for tree in trees.values():
            tree.sums = tree.layout = None
        for i, tree in trees.items():
            grown[i].append(tree)
        rows.update(partial(_with_trees, fits=fits, trees=trees))
        if number + 1 in report_at:
            right = rows.sums(lambda block: [(0, _held_right(block, fits))])[0]
            reports[number + 1] = np.where([fit.settings.trees > number for fit in fits],
                                           right[:, 0] / np.maximum(right[:, 1], 1), np.nan)
    return [_model(g, fit.settings, binnings[fit.held]) for g, fit in zip(grown, fits, strict=True)], reports


def _model(trees: list[Tree], settings: BoostingSettings, binning: Binning) -> BoostedTrees:
    def joined(values: Callable[[Tree], np.ndarray]) -> np.ndarray:
        return np.concatenate([values(t) for t in trees]) if trees else np.empty(0)

    return BoostedTrees(
        binning.means, binning.scales, np.repeat(np.arange(len(trees)), [len(t.feature) for t in trees]),
        joined(lambda t: np.arange(len(t.feature))), joined(lambda t: t.feature),
        joined(lambda t: np.array([binning.edges[f][c] if f >= 0 else np.nan for f, c in zip(t.feature, t.cut)])),
        joined(lambda t: t.left), joined(lambda t: t.right), joined(lambda t: t.missing_left),
        joined(lambda t: np.where(t.feature < 0, t.leaves(settings), 0.0)))


def _edges(values: np.ndarray, mean: float, scale: float) -> np.ndarray:
    """Thresholds halfway between neighbouring values."""
    scaled = np.unique((np.asarray(values, float) - mean) / scale)
    return (scaled[1:] + scaled[:-1]) / 2


def fit(values: np.ndarray, labels: np.ndarray, settings: BoostingSettings) -> BoostedTrees:
    """Fit to a float matrix in memory (missing cells are NaN) and 0/1 labels."""
    known = [column[~np.isnan(column)] for column in values.T]
    means = np.array([c.mean() if len(c) else 0.0 for c in known])
    scales = np.array([c.std() if len(c) else 0.0 for c in known])
    scales[scales == 0] = 1.0
    picked = [u if len(u := np.unique(c)) <= BINS else np.quantile(c, np.linspace(0, 1, BINS), method="nearest")
              for c in known]
    binning = Binning(means, scales, [_edges(*x) for x in zip(picked, means, scales, strict=True)])
    count = len(values)
    rows = LocalRows([Block({NO_FOLD: binning.bins(values)}, labels, np.zeros(count, int),
                            np.arange(count, dtype=np.uint64), np.zeros((1, count)))])
    model = grow(rows, [Fit(settings)], {NO_FOLD: binning})[0][0]
    return replace(model, margins=rows.blocks[0].margins[0])


def _summaries(batches: Iterator[pd.DataFrame], inputs: list[str]) -> Iterator[pd.DataFrame]:
    """Count, mean, squared deviations and up to ``BINS + 1`` distinct values of each input in each fold."""
    few: dict = defaultdict(lambda: np.empty(0))
    moments: dict = defaultdict(lambda: np.zeros((3, len(inputs))))
    for batch in batches:
        values, folds = batch[inputs].to_numpy(np.float64), batch["fold"].to_numpy()
        for fold in np.unique(folds):
            columns = np.ascontiguousarray(values[folds == fold].T)
            known = ~np.isnan(columns)
            n = known.sum(axis=1)
            means = np.where(known, columns, 0).sum(axis=1) / np.maximum(n, 1)
            squares = (np.where(known, columns - means[:, None], 0) ** 2).sum(axis=1)
            moments[fold] = _joined_moments(np.stack([moments[fold], [n, means, squares]]))
            for i, (column, there) in enumerate(zip(columns, known, strict=True)):
                if len(few[fold, i]) <= BINS:
                    few[fold, i] = np.union1d(few[fold, i], pd.unique(column[there]))[:BINS + 1]
    yield pd.DataFrame([(fold, i, *moments[fold][:, i], x) for (fold, i), x in few.items()],
                       columns=["fold", "input", "n", "mean", "squares", "x"])


def _joined_moments(parts: np.ndarray) -> np.ndarray:
    """Count, mean and squared deviations of all ``parts`` together, which hold these three of each input."""
    n, means, squares = parts.swapaxes(0, 1)
    mean = (n * means).sum(axis=0) / np.maximum(n.sum(axis=0), 1)
    return np.array([n.sum(axis=0), mean, (squares + n * (means - mean) ** 2).sum(axis=0)])


def _value_counts(table: DataFrame, inputs: dict[int, str]) -> pd.DataFrame:
    """Rows by fold, input and value; values equal in their first four digits count as the largest of them.

    So there are at most some thousand values per power of ten, and unlike with
    a quantile sketch the order of the rows doesn't matter.
    """
    cells = table.select("fold", F.inline(F.array(*[
        F.struct(F.lit(i).alias("input"), F.col(c).alias("x")) for i, c in inputs.items()]))).where("x is not null")
    size = F.when(F.col("x") != 0, F.floor(F.log10(F.abs("x")))).otherwise(0)
    return cells.groupBy("fold", "input", size.alias("size"), F.round(F.col("x") / F.pow(F.lit(10.0), size - 3)).alias("digits")) \
        .agg(F.max("x").alias("x"), F.count(F.lit(1)).alias("n")).toPandas()


def binnings_of(table: DataFrame, inputs: list[str], helds: list[int]) -> dict[int, Binning]:
    """Scaling and bins of ``inputs`` on the rows outside each of the folds ``helds``.

    Every value has a bin of its own if there are at most ``BINS``; otherwise
    bins hold about equally many rows.
    """
    by_fold = table.mapInPandas(partial(_summaries, inputs=inputs),
                                "fold int, input int, n double, mean double, squares double, x array<double>") \
        .groupBy("fold", "input").agg(F.array_distinct(F.flatten(F.collect_list("x"))).alias("x"),
                                      F.sort_array(F.collect_list(F.array("n", "mean", "squares"))).alias("moments")).collect()
    values: dict[int, set] = defaultdict(set)
    for row in by_fold:
        values[row.input].update(row.x)
    many = {i: c for i, c in enumerate(inputs) if len(values[i]) > BINS}
    counts = _value_counts(table, many) if many else None
    out = {}
    for held in helds:
        few: dict[int, set] = defaultdict(set)
        moments: dict[int, list] = defaultdict(list)
        for row in by_fold:
            if held == NO_FOLD or row.fold != held:
                few[row.input].update(row.x)
                moments[row.input] += row.moments
        n, means, squares = np.array([_joined_moments(np.array(moments[i] or [[0.0] * 3])[:, :, None])[:, 0]
                                      for i in range(len(inputs))]).reshape(-1, 3).T
        scales = np.sqrt(squares / np.maximum(n, 1))
        scales[scales == 0] = 1.0
        edges = [_edges(list(few[i]), means[i], scales[i]) for i in range(len(inputs))]
        for i in many:
            if len(few[i]) > BINS:
                own = counts[(counts["input"] == i) & ((counts["fold"] != held) | (held == NO_FOLD))].groupby("x")["n"].sum()
                x, upto = own.index.to_numpy(), own.cumsum().to_numpy()
                at = np.unique(np.searchsorted(upto, np.ceil(np.linspace(0, 1, BINS) * upto[-1])))[:-1]
                # Between neighbouring values, so that no value lies on a threshold.
                edges[i] = ((x[at] + x[at + 1]) / 2 - means[i]) / scales[i]
        out[held] = Binning(means, scales, edges)
    return out


def _blocks(batches: Iterator[pd.DataFrame], inputs: list[str], binnings: dict[int, Binning], fits: int
            ) -> Iterator[pd.DataFrame]:
    """The partition's rows as pickled blocks of at least ``BLOCK_ROWS`` rows, but for the last."""
    def block(tables: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(tables)
        values = rows[inputs].to_numpy(np.float64)
        return pd.DataFrame({"block": [pickle.dumps(Block(
            {held: binning.bins(values) for held, binning in binnings.items()}, rows["label"].to_numpy(np.int8),
            rows["fold"].to_numpy(np.int16), rows["mark"].to_numpy(np.int64).view(np.uint64),
            np.zeros((fits, len(rows)))))]})

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BLOCK_ROWS:
            yield block(waiting)
            waiting = []
    if waiting:
        yield block(waiting)


def fit_rows(table: DataFrame, inputs: list[str], fits: list[Fit], report_at: Iterable[int] = ()
             ) -> tuple[list[BoostedTrees], dict[int, np.ndarray]]:
    """:func:`grow` on all rows of ``table``: double ``inputs``, ``label``, ``fold`` and the hash ``mark``."""
    require_checkpoint_dir(table.sparkSession)
    # Every level of a group of fits is a job over all blocks, so all groups together have as many partitions as can run at once.
    helds = sorted({fit.held for fit in fits})
    each_has = -(-table.sparkSession.sparkContext.defaultParallelism // len(helds))
    table = table.repartition(each_has * len(helds)).persist(StorageLevel.MEMORY_AND_DISK)
    alone = table.count() < SPREAD_BLOCKS * BLOCK_ROWS
    binnings = binnings_of(table, inputs, helds)

    def blocks(rows: DataFrame, helds: list[int], width: int) -> RDD:
        return rows.mapInPandas(partial(_blocks, inputs=inputs, binnings={held: binnings[held] for held in helds}, fits=width),
                                "block binary").rdd.map(lambda row: pickle.loads(row.block))

    if alone:
        few = table.sparkSession.sparkContext.broadcast(blocks(table.coalesce(1), helds, 1).collect())
        table.unpersist()
        each = table.sparkSession.sparkContext.parallelize(fits, len(fits)).map(
            lambda fit: grow(LocalRows(few.value), [fit], binnings, report_at)).collect()
        return [models[0] for models, _ in each], {
            n: np.array([reports[n][0] if n in reports else np.nan for _, reports in each]) for n in report_at}

    def grown(held: int) -> tuple[list[BoostedTrees], dict[int, np.ndarray]]:
        mine = [fit for fit in fits if fit.held == held]
        rows = SparkRows(blocks(table.coalesce(each_has), [held], len(mine)), len(mine))
        try:
            return grow(rows, mine, {held: binnings[held]}, report_at)
        finally:
            for kept in (rows.before, rows.blocks):
                if kept is not None:
                    kept.unpersist()

    # Fits that leave out the same fold share their bins. The groups grow side by side, so that
    # cores sum the gradients of one while another waits for its next level.
    try:
        with ThreadPoolExecutor(len(helds)) as pool:
            groups = [pool.submit(inheritable_thread_target(table.sparkSession)(partial(grown, held))) for held in helds]
            found = [group.result() for group in groups]
    finally:
        table.unpersist()
    order = np.argsort([i for held in helds for i, fit in enumerate(fits) if fit.held == held])
    models = [model for models, _ in found for model in models]
    return [models[i] for i in order], {
        n: np.concatenate([reports.get(n, np.full(len(models), np.nan)) for models, reports in found])[order] for n in report_at}


def margins_of(model: BoostedTrees, values: np.ndarray) -> np.ndarray:
    """Margin of every row of a float matrix."""
    scaled = (values - model.means) / model.scales
    starts = np.flatnonzero(model.node == 0)
    first = np.repeat(starts, np.diff([*starts, len(model.node)]))
    total = np.zeros(len(values))
    for start in starts:
        at = np.full(len(values), start)
        while (inner := np.flatnonzero(model.feature[at] >= 0)).size:
            node = at[inner]
            value = scaled[inner, model.feature[node]]
            left = np.where(np.isnan(value), model.missing_left[node], value < model.threshold[node])
            at[inner] = first[node] + np.where(left, model.left[node], model.right[node])
        total += model.leaf[at]
    return total
