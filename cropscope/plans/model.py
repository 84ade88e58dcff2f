"""Class-weighted boosted-tree cropland classifier: folds, fitting, scoring and model storage.

The model is the boosted trees of :mod:`cropscope.plans.boosting`, which send rows with gaps a learned
way, so scoring rows are scored as they are. Positives are weighted by
negatives/positives, computed once on the whole training table. Fitted models are saved in the
workspace under a fingerprint of their training rows and settings, so the training job, the
scoring job and later runs share one fit instead of repeating it.
"""

from __future__ import annotations

import hashlib
import math
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.plans.boosting import BoostedTrees, fit_trees
from cropscope.plans.features import FEATURES
from cropscope.session import ship_library, work_path
from cropscope.sources.feature_store import exists

# Training rows that one task of a fit holds at most.
ROWS_PER_TASK = 1_000_000
# From so many training rows, a fit is spread over several tasks. Every level of a tree is then a job of its own, which
# takes a smaller table longer than one task that grows all trees.
SPREAD_ROWS = ROWS_PER_TASK


@dataclass(frozen=True)
class BoostingParams:
    """Settings of the boosted-tree classifier."""

    n_trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.05
    max_bins: int = 256
    seed: int = 42


def class_balance(train: DataFrame, label: str = "label") -> DataFrame:
    """One row: positive and negative counts and the weight of a positive row."""
    return train.agg(
        F.count(F.when(F.col(label) == 1, F.lit(1))).alias("n_pos"),
        F.count(F.when(F.col(label) == 0, F.lit(1))).alias("n_neg"),
    ).withColumn(
        "weight", F.when(F.col("n_pos") == 0, F.lit(1.0)).otherwise(F.col("n_neg") / F.col("n_pos"))
    )


def with_class_weight(train: DataFrame, balance: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight``: the positive weight on label-1 rows, 1.0 on the others."""
    one = F.lit(1).alias("__one")
    w = F.broadcast(balance.select(one, F.col("weight").alias("__w")))
    return (
        train.select("*", one).join(w, "__one")
        .withColumn("weight", F.when(F.col(label) == 1, F.col("__w")).otherwise(F.lit(1.0)))
        .drop("__one", "__w")
    )


def label_distribution(train: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label, rank 1 for the most frequent; ties rank the smaller label first."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), label)).cast("int"))


def shuffled_rank(rows: DataFrame, groups: list[str], key: str, seed: int) -> DataFrame:
    """Add ``rank``, from 0, of each row in its group, in the order of ``md5("<seed>:<key>")``, then the key.

    The rank comes from hash-bucket counts turned into offsets plus a row number within each bucket,
    so no task sorts a whole group.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    rows = rows.withColumn("__h", h).withColumn("__b", F.conv(F.substring("__h", 1, 3), 16, 10).cast("int"))
    counts = rows.groupBy(*groups, "__b").agg(F.count(F.lit(1)).alias("__c"))
    before = F.sum("__c").over(Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("__off", F.coalesce(before, F.lit(0))).drop("__c")
    rn = F.row_number().over(Window.partitionBy(*groups, "__b").orderBy("__h", key))
    return rows.join(offsets, [*groups, "__b"]).withColumn("rank", F.col("__off") + rn - 1).drop("__h", "__b", "__off")


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 42, key: str = "ID", label: str = "label") -> DataFrame:
    """Add ``fold`` in ``0..k-1``, keeping each class's fold sizes within one of each other.

    The shuffled rows of a class are dealt round-robin.
    """
    return shuffled_rank(train, [label], key, seed).withColumn("fold", (F.col("rank") % k).cast("int")).drop("rank")


def settings_key(params: BoostingParams) -> str:
    """A short name for these settings, to keep results under different ones apart."""
    return hashlib.sha256(repr(sorted(asdict(params).items())).encode()).hexdigest()[:10]


def fingerprint(df: DataFrame, params: BoostingParams, extra: str = "") -> tuple[str, int]:
    """Content hash of ``df`` (order-independent) and the settings, and the row count."""
    cols = sorted(df.columns)
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))).first()
    text = f"{row[0]}:{row[1]}:{sorted(asdict(params).items())}:{extra}"
    return hashlib.sha256(text.encode()).hexdigest()[:20], int(row[0])


def fit(
    train: DataFrame, params: BoostingParams, label: str = "label", n_rows: int | None = None, features=FEATURES, at_once: int = 1,
) -> BoostedTrees:
    """Fit on weighted rows (``weight`` column present). Fits that run ``at_once`` share the cores."""
    train = train.persist()
    try:
        n_rows = train.count() if n_rows is None else n_rows
        cores = train.sparkSession.sparkContext.defaultParallelism
        tasks = 1 if n_rows < SPREAD_ROWS else max(cores // at_once, math.ceil(n_rows / ROWS_PER_TASK))
        return fit_trees(train, features, label, "weight", params.n_trees, params.max_depth, params.learning_rate, params.max_bins, tasks)
    finally:
        train.unpersist()


# Models already loaded in this process, by saved path (the path names their exact content).
_LOADED: dict[str, BoostedTrees] = {}


def fit_or_load(spark, train: DataFrame, params: BoostingParams, name: str, label: str = "label",
                features=FEATURES, at_once: int = 1) -> tuple[BoostedTrees, str]:
    """Load the model saved for exactly these rows and settings, or fit and save it.

    A save that was stopped half-way doesn't count; the model is then fitted again.
    """
    key, n_rows = fingerprint(train, params, name)
    path = work_path(spark, "models", f"{name}-{key}")
    if path not in _LOADED:
        if not exists(spark, os.path.join(path, "_SUCCESS")):
            fit(train, params, label, n_rows, features, at_once).save(spark, path)
        _LOADED[path] = BoostedTrees.load(spark, path, features)
    return _LOADED[path], path


def score(model: BoostedTrees, df: DataFrame, keep=("ID",)) -> DataFrame:
    """``keep`` columns plus class-1 ``probability`` and ``prediction`` (probability > 0.5)."""
    ship_library(df.sparkSession)
    return df.select(*keep, model.probability().alias("probability")).withColumn(
        "prediction", (F.col("probability") > F.lit(0.5)).cast("int")
    )


def prepared_training(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Training rows with class weight and fold, ready for cross-validation."""
    return stratified_folds(with_class_weight(train, class_balance(train)), k, seed)


def out_of_fold(spark, folded: DataFrame, params: BoostingParams, k: int = 5, parallelism: int = 5, folds: list[int] | None = None) -> DataFrame:
    """Held-out probability of every row (of ``folds`` only, if given) from the model fitted on the other folds.

    The k fits are independent Spark jobs and run concurrently from a small thread pool.
    """
    folded = folded.persist()
    folds = list(range(k)) if folds is None else folds
    at_once = max(1, min(parallelism, len(folds)))

    def one(i: int) -> DataFrame:
        model, _ = fit_or_load(spark, folded.where(F.col("fold") != i).drop("fold"), params, f"fold{i}", at_once=at_once)
        return score(model, folded.where(F.col("fold") == i), keep=("ID", "label", "fold"))

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        parts = list(pool.map(one, folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
