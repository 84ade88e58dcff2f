"""Choosing the classifier's settings, and judging it without labels that leak between folds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.plans import metrics, model
from cropscope.session import cut_lineage, ship_library

QUALITY = ["accuracy", "f1", "recall", "precision", "roc_auc"]


def compare_settings(
    spark: SparkSession, train: DataFrame, tree_counts: tuple[int, ...], depths: tuple[int, ...], k: int, params: model.BoostingParams,
) -> list[tuple]:
    """Mean held-out ``roc_auc`` and ``f1`` in ``k`` folds of every combination of tree count and depth.

    The first trees of a long fit are those of a shorter one. So each fold is fitted once for each depth, with
    the highest tree count, and scored after every count.
    """
    ship_library(spark)
    folded = model.prepared_training(train, k, params.seed).persist()
    tasks = list(product(depths, range(k)))

    def held_out(task: tuple[int, int]) -> list[DataFrame]:
        depth, fold = task
        chosen = replace(params, n_trees=max(tree_counts), max_depth=depth)
        fitted, _ = model.fit_or_load(spark, folded.where(F.col("fold") != fold).drop("fold"), chosen, f"fold{fold}", at_once=len(tasks))
        own = folded.where(F.col("fold") == fold)
        return [
            own.select(F.lit(n).alias("n_trees"), F.lit(depth).alias("max_depth"), "fold", "label", fitted.probability(n).alias("score"))
            for n in tree_counts
        ]

    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        scored = reduce(DataFrame.unionByName, [part for parts in pool.map(held_out, tasks) for part in parts])
    group = ["n_trees", "max_depth"]
    scored = scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    found = metrics.classification_metrics(cut_lineage(scored), [*group, "fold"]).groupBy(*group).agg(F.avg("roc_auc").alias("roc_auc"), F.avg("f1").alias("f1"))
    held = {(r["n_trees"], r["max_depth"]): (r["roc_auc"], r["f1"]) for r in found.collect()}
    folded.unpersist()
    return [(n, d, *held.get((n, d), (None, None))) for n in tree_counts for d in depths]


def _deal(sizes: dict[int, int], k: int) -> dict[int, tuple[list[int], list[int]]]:
    """Folds for groups of each size, largest first, each to the fold with the fewest rows so far.

    ``sizes`` counts the groups of each size. Once the folds differ by no more than one group, groups of
    one size go round in a fixed order. The result for a size is the folds of its first groups and that order.
    """
    filled, plan = [0] * k, {}
    for size in sorted(sizes, reverse=True):
        first, left = [], sizes[size]
        while left and max(filled) - min(filled) > size:
            fold = filled.index(min(filled))
            filled[fold] += size
            first.append(fold)
            left -= 1
        order = sorted(range(k), key=lambda f: (filled[f], f))
        for place, fold in enumerate(order):
            filled[fold] += size * (left // k + (place < left % k))
        plan[size] = first, order
    return plan


def grouped_folds(train: DataFrame, group: str, k: int = 5, seed: int = 42, label: str = "label") -> DataFrame:
    """Add ``fold`` in ``0..k-1`` so that all rows of a ``group`` share one, and class shares stay close.

    For each class, the rows of any two folds differ by at most the size of its largest group. A group has
    one label. Which groups go where depends on ``seed`` and the groups' names only.
    """
    groups = train.groupBy(group, label).agg(F.count("*").alias("size"))
    counts: dict[int, dict[int, int]] = {}
    for r in groups.groupBy(label, "size").count().collect():  # one row per different group size
        counts.setdefault(r[label], {})[r["size"]] = r["count"]
    rows = [
        (value, size, first, order) for value, sizes in counts.items() for size, (first, order) in _deal(sizes, k).items()
    ]
    kind = train.schema[label].dataType.simpleString()
    plan = train.sparkSession.createDataFrame(rows, f"{label} {kind}, size long, first array<int>, turns array<int>")
    ranked = model.shuffled_rank(groups, [label, "size"], group, seed).join(F.broadcast(plan), [label, "size"])
    later = F.get("turns", ((F.col("rank") - F.size("first")) % k).cast("int"))
    fold = F.when(F.col("rank") < F.size("first"), F.get("first", F.col("rank").cast("int"))).otherwise(later)
    return train.join(ranked.select(group, fold.alias("fold")), group)


def grouped_metrics(spark: SparkSession, folded: DataFrame, group: str, params: model.BoostingParams, k: int) -> DataFrame:
    """Counts and held-out metrics of every fold; metrics are NULL for an empty fold or if the other folds lack a class."""
    sizes = folded.groupBy("fold").agg(
        F.count_distinct(group).alias("n_points"), F.count("*").alias("n_sites"), F.sum("label").cast("long").alias("n_cropland")
    )
    held = {r["fold"]: r[1:] for r in sizes.collect()}
    held = {fold: held.get(fold, (0, 0, 0)) for fold in range(k)}
    total, crops = (sum(r[i] for r in held.values()) for i in (1, 2))
    out = spark.createDataFrame([(f, *r) for f, r in held.items()], "fold int, n_points long, n_sites long, n_cropland long")
    usable = [f for f, (_, n, c) in held.items() if n and 0 < crops - c < total - n]
    weighted = model.with_class_weight(folded.drop(group), model.class_balance(folded))
    scored = model.out_of_fold(spark, weighted, params, k, folds=usable) if usable else None
    if scored is None:
        return out.select("*", *[F.lit(None).cast("double").alias(q) for q in QUALITY])
    found = metrics.classification_metrics(cut_lineage(scored).withColumnRenamed("probability", "score"), ["fold"])
    return out.join(found.select("fold", *QUALITY), "fold", "left")
