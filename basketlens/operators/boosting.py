"""Gradient-boosted trees from histograms of binned features.

A level of a tree needs only sums per node, feature and bin. Rows that share all
their bins are therefore put together once there are many: what is left is one
cell for each combination that occurs, however many rows there are. A task grows
all trees from these by itself. If too many combinations occur, the cells stay
where they are, dealt over tasks that each send their sums, so neither a task nor
the driver ever holds all of them.

Trees lower the variance of the loss's negative gradient, and leaves hold its mean.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct rows from which on those with the same bins are put together.
MERGED_FROM = 25_000
#: Distinct rows or cells from which on they are dealt over several tasks.
ROWS_PER_TASK = 1_000_000
#: Trees after which the rows are kept with their new scores.
_KEEP_EVERY = 8
_TREE = "feature array<long>, threshold array<double>, value array<double>, gain array<double>"


@dataclass(frozen=True)
class TreeParams:
    """Boosting settings: trees, depth, learning rate, row and feature sampling."""

    trees: int = 200
    depth: int = 5
    learning_rate: float = 0.05
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    max_bins: int = 256
    seed: int = 42


@dataclass
class Trees:
    """One row per tree: inner nodes breadth first, then leaves; a row goes right when above the threshold.

    ``gain`` has, per feature, by how much its splits lowered the squared error.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def raw(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """The sum of all trees for each row."""
        rows = np.stack([np.asarray(c, float) for c in columns])
        at, out = np.arange(rows.shape[1]), np.zeros(rows.shape[1])
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(at), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[feature[node], at] > threshold[node])
            out += value[node - inner]
        return out

    def predict(self, columns: Sequence[str], probability: bool) -> Column:
        """The prediction from the named columns: class 1's probability, or the value."""

        @F.pandas_udf("double")
        def score(*values: pd.Series) -> pd.Series:
            total = self.raw(values)
            return pd.Series(0.5 * (1 + np.tanh(total)) if probability else total)

        return score(*columns)

    def table(self, spark) -> DataFrame:
        """One row per tree, for :meth:`of`."""
        rows = zip(range(len(self.feature)), *(x.tolist() for x in (self.feature, self.threshold, self.value, self.gain)), strict=True)
        return spark.createDataFrame(list(rows), f"tree int, {_TREE}")

    @classmethod
    def of(cls, rows: Sequence) -> Trees:
        return cls(*(np.array([r[c] for r in rows]) for c in ("feature", "threshold", "value", "gain")))


def _cuts(data: DataFrame, columns: Sequence[str], bins: int) -> list[np.ndarray]:
    """Per column the thresholds tried: between all its values if these are few, else between quantiles."""
    grid = np.linspace(0, 1, bins).tolist()
    found = data.agg(
        *[F.percentile_approx(c, grid, 20 * bins).alias(c) for c in columns],
        *[F.approx_count_distinct(c).alias(f"n{i}") for i, c in enumerate(columns)],
    ).first().asDict()
    few = [c for i, c in enumerate(columns) if found[f"n{i}"] <= bins]
    if few:
        found |= data.agg(*[F.collect_set(c).alias(c) for c in few]).first().asDict()
    cuts = []
    for c in columns:
        points = np.unique(np.array(found[c] or [], float))
        if len(points) > bins:
            points = points[np.linspace(0, len(points) - 1, bins).astype(int)]
        cuts.append((points[:-1] + points[1:]) / 2)
    return cuts


def _merged(data: DataFrame, columns: Sequence[str], cuts: list[np.ndarray], by_label: bool) -> DataFrame:
    """One row for all those that no cut tells apart, with the smallest values among them and the mean label.

    ``by_label`` keeps rows with different labels apart.
    """
    cells = [f"_bin{i}" for i in range(len(columns))]
    schema = ", ".join(f"{c} double" for c in (*columns, "_label", "_weight")) + "".join(f", {c} int" for c in cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.searchsorted(c, batch.column(i)).astype(np.int32) for i, c in enumerate(cuts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *cells])

    placed = data.select(*columns, "_label", "_weight").mapInArrow(place, schema)
    same = [*cells, "_label"] if by_label else cells
    label = [] if by_label else [(F.sum(F.col("_label") * F.col("_weight")) / F.sum("_weight")).alias("_label")]
    rows = placed.groupBy(*same).agg(*[F.min(c).alias(c) for c in columns], *label, F.sum("_weight").alias("_weight"))
    return rows.select(*columns, "_label", "_weight", F.xxhash64(*same).alias("_key"))


def _draws(keys: np.ndarray, round_: int) -> np.ndarray:
    """A number from 0 to 1 for each key, other ones in each round."""
    x = keys + np.uint64((round_ + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


@dataclass
class _Share:
    """The rows of one task, and their scores after the first ``done`` trees."""

    binned: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    keys: np.ndarray
    score: np.ndarray
    done: int = 0
    #: Tree and level last asked for, and the rows' nodes there; the next level starts from them.
    reached: tuple[int, int, np.ndarray] | None = None

    def node(self, grown: _Grown, tree: int, level: int) -> np.ndarray:
        """Each row's node on a level of a tree, counted from the left."""
        if self.reached and self.reached[0] == tree and self.reached[1] <= level:
            _, begin, node = self.reached
        else:
            begin, node = 0, np.zeros(len(self.label), np.int64)
        at = np.arange(len(self.label))
        for above in range(begin, level):
            inner = node + 2**above - 1
            node = 2 * node + (self.binned[grown.feature[tree][inner], at] > grown.cut[tree][inner])
        self.reached = (tree, level, node)
        return node

    def after(self, grown: _Grown, trees: int) -> _Share:
        """The same rows with the scores that the first ``trees`` trees give."""
        while self.done < trees:
            self.score = self.score + grown.value[self.done][self.node(grown, self.done, grown.depth)]
            self.done += 1
            self.reached = None
        return self

    def sums(self, grown: _Grown, tree: int, level: int, bins: int, classes: bool, params: TreeParams) -> np.ndarray:
        """Rows and summed gradient per feature and bin, of the root or of each left child on the level."""
        self.after(grown, tree)
        if tree == 0:
            slope = self.label
        elif classes:
            slope = 2 * self.label * (1 - np.tanh(self.label * self.score))
        else:
            slope = 2 * (self.label - self.score)
        taken = self.weight
        if params.row_fraction < 1:
            taken = np.floor(taken * params.row_fraction + _draws(self.keys, params.seed * params.trees + tree))
        node = self.node(grown, tree, level)
        left = np.flatnonzero(node % 2 == 0)
        taken, slope, first = taken[left], slope[left], node[left] // 2 * bins
        size = max(1, 2**level // 2) * bins
        cells = [first + column[left] for column in self.binned]
        return np.array([[np.bincount(c, w, size) for c in cells] for w in (taken, taken * slope)])


class _Grown:
    """Trees in the making: split features and bins, and leaf values."""

    def __init__(self, trees: int, depth: int) -> None:
        self.depth = depth
        self.feature = np.zeros((trees, 2**depth - 1), np.int16)
        self.cut = np.zeros((trees, 2**depth - 1), np.int16)
        self.value = np.zeros((trees, 2**depth))


def _boost(cuts: list[np.ndarray], params: TreeParams, sums: Callable[[_Grown, int, int, int], np.ndarray]) -> Trees:
    """Grows the trees; ``sums`` adds up what :meth:`_Share.sums` gives for all rows."""
    width, depth = len(cuts), params.depth
    bins = max(len(c) for c in cuts) + 1
    # A count, because a fraction is rounded up and 0.8 of three features would be all of them.
    tried = max(1, int(params.feature_fraction * width))
    grown = _Grown(params.trees, depth)
    threshold = np.full(grown.feature.shape, np.inf)
    gain = np.zeros((params.trees, width))
    for tree in range(params.trees):
        chance = np.random.default_rng([params.seed, tree])
        for level in range(depth):
            here = 2**level
            part = sums(grown, tree, level, bins).reshape(2, width, -1, bins)
            # A right child has what its sibling leaves of their parent.
            each = part if level == 0 else np.stack([part, each - part], 3).reshape(2, width, here, bins)
            count, left = each.cumsum(3)
            count_all, all_ = count[..., -1:], left[..., -1:]
            rest, right = count_all - count, all_ - left
            base = all_**2 / np.maximum(count_all, 1)
            gains = left**2 / np.maximum(count, 1) + right**2 / np.maximum(rest, 1) - base
            gains[(count < 0.5) | (rest < 0.5)] = 0
            gains[chance.random((width, here)).argsort(0).argsort(0) >= tried] = 0
            nodes = np.arange(here)
            pick, cut = np.divmod(gains.transpose(1, 0, 2).reshape(here, -1).argmax(1), bins)
            won = gains[pick, nodes, cut]
            split = won > 1e-12 * base[0, :, 0]
            cut[~split] = bins - 1  # all go left
            inner = slice(here - 1, 2 * here - 1)
            grown.feature[tree, inner], grown.cut[tree, inner] = pick, cut
            threshold[tree, inner] = [cuts[k][b] if s else np.inf for k, b, s in zip(pick, cut, split, strict=True)]
            np.add.at(gain[tree], pick[split], won[split])
        sides = [s[pick, nodes, cut] / np.maximum(c[pick, nodes, cut], 1) for s, c in ((left, count), (right, rest))]
        grown.value[tree] = np.column_stack(sides).ravel() * (params.learning_rate if tree else 1)
    return Trees(grown.feature.astype(np.int64), threshold, grown.value, gain)


def fit_trees(rows: DataFrame, columns: Sequence[str], label: str, classes: bool, params: TreeParams) -> Trees:
    """Boosted trees for ``label`` from double ``columns``: log loss on labels 0 and 1 if ``classes``, else squared error.

    Equal rows are put together and counted. Rows without a label are left out.
    """
    columns = list(columns)
    data = rows.where(F.col(label).isNotNull()).select(*columns, F.col(label).cast("double").alias("_label"))
    data = data.groupBy(*columns, "_label").agg(F.count("*").cast("double").alias("_weight"))
    data = data.withColumn("_key", F.xxhash64(*columns, "_label")).persist()
    kept = [data]
    try:
        n = data.count()
        if not n:
            raise ValueError(f"no row has a {label} to learn from")
        cuts = _cuts(data, columns, params.max_bins)
        if n > MERGED_FROM:
            # The mean stands for several labels only if squared error counts all of their rows.
            data = _merged(data, columns, cuts, classes or params.row_fraction < 1).persist()
            kept.append(data)
            n = data.count()
        names = data.columns

        def share(batches: Iterator[pa.RecordBatch]) -> _Share | None:
            held = [[np.asarray(c) for c in batch.columns] for batch in batches if batch.num_rows]
            if not held:
                return None
            values = dict(zip(names, map(np.concatenate, zip(*held, strict=True)), strict=True))
            order = np.argsort(values["_key"], kind="stable")
            binned = np.stack([np.searchsorted(c, values[name][order]) for name, c in zip(columns, cuts, strict=True)])
            target = values["_label"][order]
            target = 2 * target - 1 if classes else target
            keys = values["_key"][order].view(np.uint64)
            return _Share(binned.astype(np.int16), target, values["_weight"][order], keys, np.zeros(len(order)))

        def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = share(batches)
            trees = _boost(cuts, params, lambda *level: own.sums(*level, classes, params))
            lists = [pa.array(list(x)) for x in (trees.feature, trees.threshold, trees.value, trees.gain)]
            yield pa.RecordBatch.from_arrays(lists, ["feature", "threshold", "value", "gain"])

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if own := share(batches):
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(own)], pa.binary())], ["share"])

        if n <= ROWS_PER_TASK:
            return Trees.of(data.repartition(1).mapInArrow(grow, _TREE).collect())
        # Every level waits for the slowest task, so all cores take a share.
        dealt = data.repartition(data.sparkSession.sparkContext.defaultParallelism).mapInArrow(pack, "share binary").rdd.map(lambda row: pickle.loads(row[0]))
        return _boost_dealt(dealt, cuts, classes, params)
    finally:
        for one in kept:
            one.unpersist()


def _boost_dealt(shares: RDD[_Share], cuts: list[np.ndarray], classes: bool, params: TreeParams) -> Trees:
    """:func:`_boost` over rows that stay in their tasks."""
    kept = [shares.persist()]

    def sums(grown: _Grown, tree: int, level: int, bins: int) -> np.ndarray:
        if level == 0 and tree and tree % _KEEP_EVERY == 0:
            kept.append(kept[-1].map(lambda own: own.after(grown, tree)).persist())
        total = sum(kept[-1].map(lambda own: own.sums(grown, tree, level, bins, classes, params)).collect())
        if len(kept) > 2:  # the newest is in memory by now, and the one before is there to remake it
            kept.pop(0).unpersist()
        return total

    try:
        return _boost(cuts, params, sums)
    finally:
        for one in kept:
            one.unpersist()
