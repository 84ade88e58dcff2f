"""Second-order boosted trees for two classes, fitted on gradient histograms in Spark tasks.

Features are cut at quantiles into at most 255 bins. For each level of a tree, the first and second
derivatives of the log loss are summed by node, feature and bin, and the best splits follow from these sums.

A small table is fitted in one task. The bins of a larger one are cached in several partitions. Each level is
then a short job in which every partition sums its own rows. So rows never move, and what reaches Spark's
driver depends on the number of bins, not of rows. A lost partition is computed anew from the trees so far.

A split's gain is that of its two leaves under an L2 penalty on their values. Rows that lack the split's
feature go to the side that gains more from them; where no training row lacks it, to the heavier side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cropscope.session import ship_library

# Margins of cached rows are computed from all trees after every so many, otherwise from those before the last tree.
CHAINED_TREES = 25
# From so many rows, every second histogram is found by subtraction. With fewer, rounding could decide between equal splits.
HALVED_ROWS = 100_000
PENALTY = 1.0
LEAST_WEIGHT = 1.0
_MISSING = 255
_SCHEMA = "tree int, node int, feature int, threshold double, missing_left boolean, value double, cover double"
_FIELDS = ("feature", "threshold", "missing_left", "value", "cover")


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as arrays of shape (trees, nodes): node i has the children 2i + 1 and 2i + 2.

    ``feature`` is -1 at leaves and unused nodes. A row goes left if its value is at most ``threshold``.
    ``value`` is the node's log-odds as a leaf, and ``cover`` the second derivatives of its training rows.
    """

    features: tuple[str, ...]
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def margin(self, x: np.ndarray, n_trees: int | None = None) -> np.ndarray:
        """Log-odds of class 1 for the rows of ``x`` (NaN where missing), by the first ``n_trees`` trees."""
        out = np.zeros(len(x))
        trees = np.arange(len(self.feature))[:n_trees]
        for start in range(0, len(x), 512):
            rows = x[start : start + 512]
            node = np.zeros((len(rows), len(trees)), np.int64)
            while True:
                split = self.feature[trees, node]
                inner = split >= 0
                if not inner.any():
                    break
                held = np.take_along_axis(rows, np.maximum(split, 0), axis=1)
                left = np.where(np.isnan(held), self.missing_left[trees, node], held <= self.threshold[trees, node])
                node = np.where(inner, 2 * node + 2 - left, node)
            out[start : start + 512] = self.value[trees, node].sum(axis=1)
        return out

    def probability(self, n_trees: int | None = None) -> Column:
        """Probability of class 1 for a row with the model's feature columns."""

        @F.pandas_udf("double")
        def score(*columns: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(np.float64) for c in columns])
            return pd.Series(1 / (1 + np.exp(-self.margin(x, n_trees))))

        return score(*[F.col(f).cast("double") for f in self.features])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per node. A save that was stopped leaves no ``_SUCCESS`` file, and is replaced by the next."""
        trees, nodes = (a.ravel().tolist() for a in np.indices(self.feature.shape))
        rows = list(zip(trees, nodes, *(getattr(self, f).ravel().tolist() for f in _FIELDS)))
        spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, features: Sequence[str]) -> BoostedTrees:
        return _from_rows(spark.read.parquet(path).toPandas(), features)


def _from_rows(rows: pd.DataFrame, features: Sequence[str]) -> BoostedTrees:
    rows = rows.sort_values(["tree", "node"])
    shape = (rows["tree"].nunique(), -1) if len(rows) else (0, 1)
    return BoostedTrees(tuple(features), *(rows[f].to_numpy().reshape(shape) for f in _FIELDS))


def _to_rows(trees: Sequence[_Tree]) -> pd.DataFrame:
    rows = [pd.DataFrame({"tree": i, "node": np.arange(len(t.feature)), **{f: getattr(t, f) for f in _FIELDS}}) for i, t in enumerate(trees)]
    return pd.concat(rows) if rows else pd.DataFrame(columns=["tree", "node", *_FIELDS])


def _best_splits(grad: np.ndarray, hess: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node: gain, feature, bin and whether missing rows go left, from sums of shape (nodes, features, bins)."""
    g, h = grad[:, :1].sum(axis=2, keepdims=True), hess[:, :1].sum(axis=2, keepdims=True)
    gl, hl = np.cumsum(grad[..., :_MISSING], axis=2), np.cumsum(hess[..., :_MISSING], axis=2)
    seen = hl[..., -1]
    quality = []
    for missing_left in (False, True) if hess[..., _MISSING].any() else (False,):
        if missing_left:
            gl, hl = gl + grad[..., _MISSING:], hl + hess[..., _MISSING:]
        gr, hr = g - gl, h - hl
        both = gl * gl / (hl + PENALTY) + gr * gr / (hr + PENALTY)
        both[(hl < LEAST_WEIGHT) | (hr < LEAST_WEIGHT)] = 0
        quality.append(both)
    flat = np.stack(quality, axis=1).reshape(len(grad), -1)
    best = flat.argmax(axis=1)
    side, feature, at = np.unravel_index(best, (len(quality), grad.shape[1], _MISSING))
    node, whole = np.arange(len(grad)), h[:, 0, 0]
    left = hess[node, feature].cumsum(axis=1)[node, at]
    gain = flat[node, best] - g[:, 0, 0] ** 2 / (whole + PENALTY)
    return gain, feature, at, np.where(seen[node, feature] >= whole * (1 - 1e-12), 2 * left >= whole, side == 1)


def _histograms(bins: np.ndarray, rows: np.ndarray, own: np.ndarray, grad: np.ndarray, hess: np.ndarray, width: int) -> np.ndarray:
    """Sums of both derivatives by node, feature and bin, of shape (2, nodes, features, bins).

    One feature is summed at a time, so the work space is a few numbers per row, not per row and feature.
    """
    sums = np.empty((2, width, len(bins), 256))
    start, whole = own * 256, len(rows) == bins.shape[1]
    for f, held in enumerate(bins):
        at = start + (held if whole else held[rows])
        for derivative, weights in enumerate((grad, hess)):
            sums[derivative, :, f] = np.bincount(at, weights, width * 256).reshape(width, 256)
    return sums


class _Tree(NamedTuple):
    """Arrays over the nodes of one tree, as in :class:`BoostedTrees`; ``cut`` is the last bin that goes left."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    cut: np.ndarray


class _Places:
    """The nodes that rows have reached in a tree. Rows at a leaf stay there and are no longer among ``rows``."""

    def __init__(self, bins: np.ndarray):
        self.bins, self.level = bins, 0
        self.node, self.rows = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])

    def reach(self, tree: _Tree, level: int) -> _Places:
        for self.level in range(self.level + 1, level + 1):
            self.rows = self.rows[tree.feature[self.node[self.rows]] >= 0]
            mine = self.node[self.rows]
            held = self.bins[tree.feature[mine], self.rows]
            self.node[self.rows] = 2 * mine + 2 - np.where(held == _MISSING, tree.missing_left[mine], held <= tree.cut[mine])
        return self

    def sums(self, grad: np.ndarray, hess: np.ndarray, chosen: np.ndarray | None, by_bin: bool) -> np.ndarray:
        """Sums of both derivatives by node of this level (of the ``chosen`` only, if given), and by feature and bin if wanted."""
        rows, width = self.rows, 2**self.level
        own = self.node[rows] - (width - 1)
        if chosen is not None:
            place = np.full(width, -1)
            place[chosen] = np.arange(len(chosen))
            own, width = place[own], len(chosen)
            rows, own = rows[own >= 0], own[own >= 0]
        if by_bin:
            return _histograms(self.bins, rows, own, grad[rows], hess[rows], width)
        return np.stack([np.bincount(own, s[rows], width) for s in (grad, hess)])


def _derivatives(y: np.ndarray, weight: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-margin))
    return weight * (p - y), np.maximum(weight * p * (1 - p), 1e-16)


def _grow_tree(sums: Callable[[_Tree, int, np.ndarray | None], np.ndarray], cuts: list[np.ndarray], depth: int, rate: float, halved: bool) -> _Tree:
    """One tree. ``sums(tree, level, chosen)`` adds up the derivatives of all rows, as :meth:`_Places.sums` does for some."""
    size = 2 ** (depth + 1) - 1
    tree = _Tree(np.full(size, -1), np.zeros(size), np.zeros(size, bool), np.zeros(size), np.zeros(size), np.zeros(size, np.int64))
    for level in range(depth + 1):
        first, width = 2**level - 1, 2**level
        if level and halved:
            parent = first // 2 + split
            left_bins = np.arange(256) <= tree.cut[parent, None]
            left_bins[:, _MISSING] = tree.missing_left[parent]
            held = above[:, split, tree.feature[parent]]
            left = (held * left_bins).sum(axis=2)
            right = held.sum(axis=2) - left
        if level == depth:
            if level and halved:
                totals = np.zeros((2, width))
                totals[:, 2 * split], totals[:, 2 * split + 1] = left, right
            else:
                totals = sums(tree, level, None)
        else:
            if level and halved:
                # Of two children only the lighter is summed; the other is what remains of their parent.
                light = 2 * split + (left[1] > right[1])
                both = np.zeros((2, width, *above.shape[2:]))
                both[:, light] = sums(tree, level, light)
                both[:, light ^ 1] = above[:, split] - both[:, light]
                above = both
            else:
                above = sums(tree, level, None)
            totals = above[:, :, 0].sum(axis=2)
        here = slice(first, first + width)
        tree.value[here], tree.cover[here] = -rate * totals[0] / (totals[1] + PENALTY), totals[1]
        able = np.flatnonzero(totals[1] >= 2 * LEAST_WEIGHT)
        if level == depth or not len(able):
            break
        gain, best, cut, missing_left = _best_splits(*above[:, able])
        good = gain > 1e-6
        split = able[good]
        if not len(split):
            break
        at = first + split
        tree.feature[at], tree.cut[at], tree.missing_left[at] = best[good], cut[good], missing_left[good]
        tree.threshold[at] = [cuts[f][c] if c < len(cuts[f]) else np.inf for f, c in zip(best[good], cut[good])]
    return tree


def _grow(
    bins: np.ndarray, y: np.ndarray, weight: np.ndarray, margin: np.ndarray, cuts: list[np.ndarray], n_trees: int, depth: int, rate: float,
    added: Callable[[np.ndarray], np.ndarray] = lambda part: part,
) -> list[_Tree]:
    """The next ``n_trees`` trees, from rows held here. ``bins`` has a line per feature; ``added`` adds sums of other rows, if any."""
    trees = []
    halved = added(np.array([float(len(y))]))[0] >= HALVED_ROWS
    for _ in range(n_trees):
        derivatives, places = _derivatives(y, weight, margin), _Places(bins)
        tree = _grow_tree(
            lambda tree, level, chosen: added(places.reach(tree, level).sums(*derivatives, chosen, level < depth)), cuts, depth, rate, halved
        )
        margin += tree.value[places.reach(tree, depth).node]
        trees.append(tree)
    return trees


def _advance(part: tuple[np.ndarray, ...], trees: list[_Tree], depth: int) -> tuple[np.ndarray, ...]:
    """Rows as (bins, labels, weights, margins), with ``trees`` added to their margins."""
    bins, y, weight, margin = part
    return bins, y, weight, sum((t.value[_Places(bins).reach(t, depth).node] for t in trees), margin)


def _part_sums(part: tuple[np.ndarray, ...], tree: _Tree, level: int, chosen: np.ndarray | None, depth: int) -> np.ndarray:
    bins, *rest = part
    return _Places(bins).reach(tree, level).sums(*_derivatives(*rest), chosen, level < depth)


def _grow_spread(parts: RDD, cuts: list[np.ndarray], n_trees: int, depth: int, rate: float) -> list[_Tree]:
    """``n_trees`` trees from rows spread over the partitions of ``parts``, each with one tuple as in :func:`_advance`."""
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    halved = parts.map(lambda part: len(part[1])).sum() >= HALVED_ROWS
    trees, old, now = [], parts, parts
    try:
        for _ in range(n_trees):
            tree = _grow_tree(
                lambda tree, level, chosen: reduce(np.add, now.map(lambda part: _part_sums(part, tree, level, chosen, depth)).collect()),
                cuts, depth, rate, halved,
            )
            trees.append(tree)
            # Margins come from those before the last tree, but now and then from all trees, which keeps lineages short.
            source, new = (now, [tree]) if len(trees) % CHAINED_TREES else (parts, list(trees))
            if old is not parts:
                old.unpersist()
            # The next tree's first sums compute the new margins, so the ones before are kept until then.
            old, now = now, source.map(lambda part, new=new: _advance(part, new, depth)).persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        for held in (now, old, parts):
            held.unpersist()
    return trees


def fit_trees(
    rows: DataFrame, features: Sequence[str], label: str, weight: str, n_trees: int, depth: int, rate: float, max_bins: int = 256, tasks: int = 1,
) -> BoostedTrees:
    """Fit on ``rows`` in ``tasks`` tasks. A null or NaN feature is missing; labels are 0 and 1."""
    ship_library(rows.sparkSession)
    features = list(features)
    rows = rows.select(*[F.nanvl(F.col(f).cast("double"), F.lit(None)).alias(f) for f in features], F.col(label).cast("double").alias("__y"), F.col(weight).cast("double").alias("__w"))
    levels = [i / (min(max_bins, 256) - 1) for i in range(1, min(max_bins, 256) - 1)]
    cuts = [np.unique(q) for q in rows.approxQuantile(features, levels, 0.1 / len(levels))]

    def binned(batches: Iterator[pd.DataFrame]) -> tuple[np.ndarray, ...]:
        bins, y, w = [np.zeros((len(features), 0), np.uint8)], [np.zeros(0)], [np.zeros(0)]
        for batch in batches:
            x = batch[features].to_numpy(np.float64)
            held = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)])
            bins.append(np.where(np.isnan(x.T), _MISSING, held).astype(np.uint8))
            y.append(batch["__y"].to_numpy())
            w.append(batch["__w"].to_numpy())
        return np.concatenate(bins, axis=1), np.concatenate(y), np.concatenate(w)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, y, w = binned(batches)
        yield _to_rows(_grow(bins, y, w, np.zeros(len(y)), cuts, n_trees, depth, rate))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame([[a.tobytes() for a in binned(batches)]], columns=["bins", "y", "w"])

    def unpack(row: Row) -> tuple[np.ndarray, ...]:
        y, w = np.frombuffer(row["y"]), np.frombuffer(row["w"])
        return np.frombuffer(row["bins"], np.uint8).reshape(len(features), len(y)), y, w, np.zeros(len(y))

    if tasks == 1:
        return _from_rows(rows.coalesce(1).mapInPandas(grow, _SCHEMA).toPandas(), features)
    parts = rows.repartition(tasks).mapInPandas(pack, "bins binary, y binary, w binary").rdd.map(unpack)
    return _from_rows(_to_rows(_grow_spread(parts, cuts, n_trees, depth, rate)), features)
