"""Per-site statistics maintained over streams of observations.

Arrival order does not matter to any of these results: late acquisitions simply update their
site, and no watermark drops them. Two patterns are used.

* Statistics with a fixed-size running state (counts, means, deviations, extremes, peak day)
  are Structured Streaming aggregations keyed by site, emitted in update mode and upserted
  into a bucketed site table.
* The full 41-feature row needs exact percentiles and least-squares slopes over all of a site's
  rows. Each micro-batch appends its rows to a per-batch folder of the observation store and
  recomputes features for the sites it touched from all their stored rows, then upserts them.

Progress and state live in checkpoint folders, and every write is keyed by the batch ID, so a
restarted query neither loses nor double counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cropscope.functions import OPTICAL_INDICES, vh_vv_ratio
from cropscope.operators.aggregates import green_count, max_doy, with_obs_date
from cropscope.plans.features import site_features
from cropscope.sources import feature_store


SHUFFLE_CONF = "spark.sql.shuffle.partitions"


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    """Run the stream until no input is left.

    Every batch loads and saves the state of all partitions, and a site's state is small. So a new stream has
    two partitions for each core, if the session doesn't ask for fewer; a restarted one keeps its number.
    """
    usual = spark.conf.get(SHUFFLE_CONF)
    spark.conf.set(SHUFFLE_CONF, min(int(usual), 2 * spark.sparkContext.defaultParallelism))
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(SHUFFLE_CONF, usual)  # the started stream has its own copy of the settings
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ndvi_site_stats_stream(spark: SparkSession, optical: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep NDVI mean, deviation, extremes, amplitude, peak day, green count and rows per site."""
    rows = with_obs_date(optical.where(F.col("ID").isNotNull()).withColumn("NDVI", OPTICAL_INDICES["NDVI"]()))
    stats = rows.groupBy("ID").agg(
        F.avg("NDVI").alias("NDVI_mean"), F.stddev_samp("NDVI").alias("NDVI_std"),
        F.min("NDVI").alias("NDVI_min"), F.max("NDVI").alias("NDVI_max"),
        max_doy(), green_count(), F.count(F.lit(1)).alias("n_rows"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("NDVI_amplitude", F.col("NDVI_max") - F.col("NDVI_min"))
        feature_store.upsert(spark, out, table)

    _run(spark, stats.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return feature_store.read(spark, table).select(
        "ID", "NDVI_mean", "NDVI_std", "NDVI_min", "NDVI_max", "NDVI_amplitude", "NDVI_max_doy",
        "NDVI_green_count", "n_rows",
    )


def radar_site_stats_stream(spark: SparkSession, radar: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep mean, sample deviation, minimum and maximum of VH, VV and their ratio per site."""
    rows = radar.where(F.col("ID").isNotNull()).withColumn("VH_VV_ratio", vh_vv_ratio())
    aggs = []
    for c in ("VH", "VV", "VH_VV_ratio"):
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"),
                 F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    stats = rows.groupBy("ID").agg(*aggs, F.count(F.lit(1)).alias("n_rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        feature_store.upsert(spark, batch, table)

    _run(spark, stats.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    cols = [f"{c}_{s}" for c in ("VH", "VV", "VH_VV_ratio") for s in ("mean", "std", "min", "max")]
    return feature_store.read(spark, table).select("ID", *cols, "n_rows")


def site_features_stream(
    spark: SparkSession, optical: DataFrame, radar: DataFrame, store: str, table: str, checkpoint: str
) -> DataFrame:
    """Keep the 41-feature site table current as optical and radar rows stream in.

    ``optical`` and ``radar`` are streaming DataFrames with the raw column names. Each batch's
    rows are stored under ``store/<sensor>/batch=<id>/bucket=<b>`` (overwritten on replay), and
    the features of the sites it touched are recomputed from all their stored rows, reading only
    the site-hash buckets those sites fall in.
    """
    o_cols, r_cols = optical.columns, radar.columns
    tagged = optical.select(F.lit("optical").alias("sensor"), F.to_json(F.struct(*o_cols)).alias("row"), "ID").unionByName(
        radar.select(F.lit("radar").alias("sensor"), F.to_json(F.struct(*r_cols)).alias("row"), "ID")
    )
    o_schema = optical.schema
    r_schema = radar.schema

    # A sensor without any row so far has no data files to take a schema from.
    stored_schema = {
        name: StructType([*schema.fields, StructField("batch", LongType()), StructField("bucket", IntegerType())])
        for name, schema in (("optical", o_schema), ("radar", r_schema))
    }
    buckets = feature_store.DEFAULT_BUCKETS

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for sensor, schema in (("optical", o_schema), ("radar", r_schema)):
            part = batch.where(F.col("sensor") == sensor).select(F.from_json("row", schema).alias("r")).select("r.*")
            part = part.withColumn("bucket", feature_store.bucket_of("ID", buckets))
            feature_store.write_buckets(part, os.path.join(store, sensor, f"batch={batch_id}"), buckets)
        touched = batch.where(F.col("ID").isNotNull()).select("ID").distinct().persist()
        # At most ``buckets`` values, so the stored rows are read only from the touched buckets.
        hit = [r[0] for r in touched.select(feature_store.bucket_of("ID", buckets)).distinct().collect()]
        stored = {
            sensor: spark.read.schema(stored_schema[sensor]).parquet(os.path.join(store, sensor)).where(F.col("bucket").isin(hit)).join(touched, "ID", "left_semi")
            for sensor in ("optical", "radar")
        }
        feature_store.upsert(spark, site_features(stored["optical"], stored["radar"]), table)
        touched.unpersist()
        batch.unpersist()

    _run(spark, tagged.writeStream.foreachBatch(publish), checkpoint)
    return feature_store.read(spark, table)
