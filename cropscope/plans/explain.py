"""Path-dependent TreeSHAP for the boosted-tree model, as a distributed job.

The saved ensemble is flattened to one record per leaf: its value, and for each distinct feature on its
path the interval the feature must fall in, whether a missing value passes, and the product of the cover
fractions of its splits. That table is at most trees x 2^depth rows, so it is broadcast, and each executor
attributes its own rows batch by batch in ``mapInPandas``.

For a leaf of value v with path features j, cover products z_j and indicators o_j (1 when the
row satisfies all of j's splits), the leaf adds to feature i

    v * (o_i - z_i) * integral_0^1 prod_{j != i} (z_j + (o_j - z_j) t) dt

which is the Shapley value of the leaf's product-form value function (Lundberg, Erion and Lee,
2018). The integrand is a polynomial of degree below the depth, so Gauss-Legendre quadrature
with ceil(depth / 2) nodes is exact. Values are in log-odds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropscope.plans.boosting import BoostedTrees
from cropscope.plans.features import FEATURES
from cropscope.session import ship_library


def leaf_table(spark: SparkSession, model_path: str, n_features: int) -> dict[str, np.ndarray]:
    """Flatten a saved model into padded per-leaf arrays.

    Returns ``value`` (L), ``feat`` (L, D), ``lo`` and ``hi`` (L, D) interval bounds
    (x in (lo, hi]), ``gap`` (L, D) for whether a missing value passes, ``z`` (L, D) cover products and
    ``base`` (the expected margin in log-odds). Padding slots use feature index ``n_features`` with
    z = 1 and an unbounded interval.
    """
    trees = BoostedTrees.load(spark, model_path, [str(i) for i in range(n_features)])
    leaves = []
    for t in range(len(trees.feature)):
        stack = [(0, [])]
        while stack:
            node, path = stack.pop()
            feature = int(trees.feature[t, node])
            if feature < 0:
                leaves.append((float(trees.value[t, node]), path))
                continue
            for left in (True, False):
                child = 2 * node + 2 - left
                step = (feature, float(trees.threshold[t, node]), left, bool(trees.missing_left[t, node]) == left)
                stack.append((child, [*path, (*step, float(trees.cover[t, child] / trees.cover[t, node]))]))
    depth = max([len({p[0] for p in path}) for _, path in leaves] + [1])
    n = len(leaves)
    value, feat = np.zeros(n), np.full((n, depth), n_features, dtype=np.int64)
    lo, hi, z = np.full((n, depth), -np.inf), np.full((n, depth), np.inf), np.ones((n, depth))
    gap = np.ones((n, depth), bool)
    for li, (v, path) in enumerate(leaves):
        value[li] = v
        slots: dict[int, int] = {}
        for f, thr, left, passes, frac in path:
            s = slots.setdefault(f, len(slots))
            feat[li, s] = f
            z[li, s] *= frac
            gap[li, s] &= passes
            if left:
                hi[li, s] = min(hi[li, s], thr)
            else:
                lo[li, s] = max(lo[li, s], thr)
    base = float(np.sum(value * np.prod(z, axis=1)))
    return {"value": value, "feat": feat, "lo": lo, "hi": hi, "gap": gap, "z": z, "base": np.array(base)}


def _met(x: np.ndarray, feat: np.ndarray, lo: np.ndarray, hi: np.ndarray, gap: np.ndarray, used: np.ndarray) -> np.ndarray:
    """For each row and leaf, a number whose bit s tells whether the row satisfies the leaf's slot s (padding always is)."""
    bits = (1 << np.arange(feat.shape[1])).astype(np.min_scalar_type(2 ** feat.shape[1] - 1))
    met = np.tile((~np.isin(feat, used) * bits).sum(axis=1, dtype=bits.dtype), (len(x), 1))
    for f in used:
        leaf, slot = np.nonzero(feat == f)
        low, high = lo[leaf, slot], hi[leaf, slot]
        ends = np.unique(np.concatenate([low, high]))
        ends = ends[np.isfinite(ends)]
        # All values between two ends satisfy the same slots, so the upper end stands for them; the last line is for gaps.
        upper = np.append(ends, np.inf)[:, None]
        table = np.zeros((len(ends) + 2, len(feat)), met.dtype)
        table[:, leaf] = np.vstack([(upper > low) & (upper <= high), gap[leaf, slot]]) * bits[slot]
        held = x[:, f]
        met |= np.take(table, np.where(np.isnan(held), len(ends) + 1, np.searchsorted(ends, held)), axis=0)
    return met


def _leaf_shares(o: np.ndarray, z: np.ndarray, value: np.ndarray) -> np.ndarray:
    """What leaves add to the features in their slots, for indicators ``o`` and cover products ``z`` of shape (n, slots)."""
    t, w = np.polynomial.legendre.leggauss(max(1, math.ceil(z.shape[1] / 2)))
    diff, ones, acc = o - z, np.ones((len(z), 1)), np.zeros(z.shape)
    for tq, wq in zip((t + 1.0) / 2.0, w / 2.0):
        fac = z + diff * tq
        # Product over the other path features: prefix times suffix products.
        pre = np.cumprod(np.hstack([ones, fac[:, :-1]]), axis=1)
        suf = np.cumprod(np.hstack([ones, fac[:, :0:-1]]), axis=1)[:, ::-1]
        acc += wq * pre * suf
    return value[:, None] * diff * acc


def shap_matrix(x: np.ndarray, leaves: dict[str, np.ndarray], n_features: int, block: int = 64, chunk: int = 256) -> np.ndarray:
    """SHAP values (rows x n_features) of feature matrix ``x`` (NaN for missing).

    What a leaf adds depends only on which of its slots a row satisfies. So it is computed once for each
    combination that occurs among the rows, and looked up for every row.
    """
    n_leaves, depth = leaves["feat"].shape
    out = np.zeros((len(x), n_features))
    for first in range(0, n_leaves, block):
        value, feat, lo, hi, gap, z = (leaves[k][first:first + block] for k in ("value", "feat", "lo", "hi", "gap", "z"))
        used = np.unique(feat[feat < n_features])
        if not len(used):
            continue
        code = _met(x, feat, lo, hi, gap, used) + (np.arange(len(feat)) << depth)
        place = np.zeros(len(feat) << depth, np.int64)
        place[code] = 1
        found = np.flatnonzero(place)
        place[found] = np.arange(len(found))
        leaf = found >> depth
        shares = _leaf_shares((found[:, None] >> np.arange(depth)) & 1, z[leaf], value[leaf])
        onehot = (feat.reshape(-1, 1) == used).astype(float)
        for start in range(0, len(x), chunk):
            rows = slice(start, start + chunk)
            part = np.take(shares, place[code[rows]], axis=0)
            out[rows, used] += part.reshape(len(part), -1) @ onehot
    return out


def shap_values(spark: SparkSession, df: DataFrame, model_path: str, features: Sequence[str] = FEATURES,
                key: str = "ID") -> DataFrame:
    """Long table ``(key, feature, shap)`` for every row of ``df`` and every feature."""
    ship_library(spark)
    feats = list(features)
    leaves = leaf_table(spark, model_path, len(feats))
    bc = spark.sparkContext.broadcast(leaves)

    def attribute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lv = bc.value
        for b in batches:
            x = b[feats].astype("float64").to_numpy()
            out = pd.DataFrame(shap_matrix(x, lv, len(feats)), columns=feats)
            out.insert(0, key, b[key].to_numpy())
            yield out

    # The training table is small in bytes, so it may sit in one partition; the attribution is heavy.
    rows = df.select(key, *[F.col(f).cast("double") for f in feats]).repartition(spark.sparkContext.defaultParallelism, key)
    schema = ", ".join([f"`{key}` string", *[f"`{f}` double" for f in feats]])
    # Python returns one row per site, and Spark makes the long table of it, so keys and names are not repeated in Python.
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("shap")) for f in feats])
    return rows.mapInPandas(attribute, schema).select(key, F.inline(pairs))


def base_value(spark: SparkSession, model_path: str, n_features: int = len(FEATURES)) -> float:
    """Expected log-odds margin over the training cover: SHAP values of a row add up to margin - base."""
    return float(leaf_table(spark, model_path, n_features)["base"])


def shap_importance(shap: DataFrame) -> DataFrame:
    """Mean absolute SHAP value per feature, rank 1 for the largest (ties by name)."""
    imp = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    return imp.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), "feature")).cast("int"))
