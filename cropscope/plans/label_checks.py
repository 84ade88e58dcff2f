"""How far survey labels reach, which of them look wrong, and whether a model holds in another region."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropscope.operators.percentiles import exact_percentiles
from cropscope.plans import metrics, model
from cropscope.session import cut_lineage, ship_library

DISTANCE_LEVELS = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}
# Distances in degrees are small; a power of two spreads them over more value buckets without rounding.
_SCALE = float(2**20)
_RANK_BUCKETS = 4096


def distance_profile(labels: DataFrame, regions: DataFrame, limit: float) -> DataFrame:
    """Site counts and exact distance percentiles per region; a region without sites has 0 and NULLs.

    ``labels`` has one row per site with ``region_id`` and ``distance``; ``n_within`` counts sites at
    distance ``limit`` or less.
    """
    d = F.col("distance")
    counts = labels.groupBy("region_id").agg(
        F.count("*").alias("n_sites"), F.count(F.when(d <= limit, 1)).alias("n_within"),
        F.min(d).alias("distance_min"), F.max(d).alias("distance_max"),
    )
    scaled = labels.select("region_id", (d * _SCALE).alias("distance"))
    levels = exact_percentiles(scaled, "region_id", ["distance"], DISTANCE_LEVELS)
    names = [f"distance_{p}" for p in DISTANCE_LEVELS]
    return (
        regions.select("region_id").join(counts, "region_id", "left").join(levels, "region_id", "left")
        .fillna(0, ["n_sites", "n_within"])
        .select("region_id", "n_sites", "n_within", "distance_min", *[(F.col(n) / _SCALE).alias(n) for n in names], "distance_max")
    )


def suspect_points(held_out: DataFrame, sites: DataFrame) -> DataFrame:
    """Survey points by the mean held-out probability of their own class, lowest (rank 1) first.

    ``held_out`` has each training site's ``label`` and ``probability``; ``sites`` its ``point_id`` and
    ``label_distance``. Equal agreement ranks the lower ``point_id`` first. Ranks come from counts per
    range of agreement and an order within each range, so no task sorts all points.
    """
    own = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    points = held_out.join(sites, "ID").groupBy("point_id", F.col("label").alias("Cropland")).agg(
        F.count("*").alias("n_sites"), F.min("label_distance").alias("min_distance"), F.avg(own).alias("agreement")
    ).withColumn("part", F.floor(F.col("agreement") * _RANK_BUCKETS))
    sizes = points.groupBy("part").agg(F.count("*").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("agreement", "point_id"))
    # At most one row per range of agreement.
    return points.withColumn("place", place).join(F.broadcast(before), "part").select(
        "point_id", "Cropland", "n_sites", "min_distance", "agreement", (F.col("before") + F.col("place")).alias("rank")
    )


def region_transfer(spark: SparkSession, rows: DataFrame, params: model.BoostingParams) -> DataFrame:
    """Metrics of each region's rows under a model fitted on all other regions' rows.

    ``rows`` is the training table with ``region_id``. Metrics are NULL where the other regions lack
    one of the two classes. There is one fit per survey region, of which there are a handful.
    """
    weighted = model.with_class_weight(rows, model.class_balance(rows))
    sizes = rows.groupBy("region_id").agg(F.count("*").alias("n"), F.sum("label").alias("positive")).collect()
    total, positive = sum(s["n"] for s in sizes), sum(s["positive"] for s in sizes)
    regions = [s for s in sizes if s["region_id"] is not None]
    usable = [s["region_id"] for s in regions if 0 < positive - s["positive"] < total - s["n"]]

    def held_out(region: int) -> DataFrame:
        own = F.col("region_id").eqNullSafe(region)
        others = weighted.where(~own).drop("region_id")
        fitted, _ = model.fit_or_load(spark, others, params, f"without-region-{region}", at_once=len(usable))
        return model.score(fitted, rows.where(own), keep=("region_id", "label"))

    ship_library(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(usable))) as pool:
        scored = list(pool.map(held_out, usable))
    names = ["accuracy", "f1", "recall", "precision", "roc_auc"]
    out = spark.createDataFrame(
        [(s["region_id"], total - s["n"], s["n"]) for s in regions], "region_id int, n_train bigint, n_test bigint"
    )
    if not scored:
        return out.select("*", *[F.lit(None).cast("double").alias(n) for n in names])
    held = cut_lineage(reduce(DataFrame.unionByName, scored)).withColumnRenamed("probability", "score")
    found = metrics.classification_metrics(held, ["region_id"])
    return out.join(found.select("region_id", *names), "region_id", "left")
