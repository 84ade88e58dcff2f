"""Classification metrics as grouped aggregates: confusion counts, ratios and exact ROC AUC.

Exact AUC needs, for every positive, the number of negatives scoring below it. Rows are first
reduced to one per distinct (group, score); those are cut into score buckets at approximate
quantiles, so the running count of negatives is a window over the few bucket totals plus a
window inside each bucket, and no single task ever sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of score buckets for the AUC running sum.
AUC_BUCKETS = 1024

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, groups: Sequence[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn, accuracy, precision, recall and f1 of class 1 per group."""
    lab, pr = F.col(label), F.col(pred)
    counts = [
        F.count(F.when((lab == 1) & (pr == 1), F.lit(1))).alias("tp"),
        F.count(F.when((lab == 0) & (pr == 1), F.lit(1))).alias("fp"),
        F.count(F.when((lab == 1) & (pr == 0), F.lit(1))).alias("fn"),
        F.count(F.when((lab == 0) & (pr == 0), F.lit(1))).alias("tn"),
    ]
    c = df.groupBy(*groups).agg(*counts) if groups else df.agg(*counts)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.withColumns({
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
    })


def roc_auc(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score",
            buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact ROC AUC per group, ties worth half; NULL for a group without both classes."""
    g = list(groups)
    per_score = df.groupBy(*g, score).agg(
        F.count(F.when(F.col(label) == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col(label) == 0, F.lit(1))).alias("neg"),
    )
    splits = sorted(set(per_score.approxQuantile(score, [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))))
    splits = [float("-inf"), *[s for s in splits if s not in (float("-inf"), float("inf"))], float("inf")]
    if len(splits) > 2:
        per_score = Bucketizer(splits=splits, inputCol=score, outputCol="bucket").transform(per_score)
    else:
        per_score = per_score.withColumn("bucket", F.lit(0.0))
    totals = per_score.groupBy(*g, "bucket").agg(F.sum("neg").alias("bneg"))
    below_bucket = F.coalesce(
        F.sum("bneg").over(Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = totals.withColumn("neg_before", below_bucket).drop("bneg")
    within = F.coalesce(
        F.sum("neg").over(Window.partitionBy(*g, "bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    ranked = per_score.withColumn("below", within).join(offsets, [*g, "bucket"])
    contrib = F.col("pos") * (F.col("neg_before") + F.col("below") + F.col("neg") / 2.0)
    aggs = [F.sum(contrib).alias("s"), F.sum("pos").alias("p"), F.sum("neg").alias("n")]
    out = ranked.groupBy(*g).agg(*aggs) if g else ranked.agg(*aggs)
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("s") / (F.col("p").cast("double") * F.col("n")))
    return out.select(*g, auc.alias("roc_auc"))


def classification_metrics(df: DataFrame, groups: Sequence[str] = (), label: str = "label",
                           pred: str = "prediction", score: str = "score") -> DataFrame:
    """Confusion counts, accuracy, precision, recall, f1 and roc_auc per group."""
    c = confusion(df, groups, label, pred)
    a = roc_auc(df, groups, label, score)
    if groups:
        return c.join(a, list(groups))
    one = F.lit(1).alias("__one")
    return c.select("*", one).join(a.select("*", one), "__one").drop("__one")


def metric_summary(per_group: DataFrame, metrics: Sequence[str], count_name: str) -> DataFrame:
    """Unweighted mean, population deviation and number of non-NULL groups per metric."""
    long = per_group.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("m")
    ).select("m.metric", "m.v")
    names = per_group.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    stats = long.groupBy("metric").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"), F.count("v").cast("int").alias(count_name)
    )
    return names.join(stats, "metric", "left").select(
        "metric", "mean", "std", F.coalesce(F.col(count_name), F.lit(0)).alias(count_name)
    )
