"""Data-quality reports over the raw tables: coverage, repeats, overlaps, lags and label clashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.functions import OPTICAL_INDICES, parse_iso_date
from cropscope.sources.tables import BANDS


def sensor_coverage(optical: DataFrame, radar: DataFrame, key: str = "ID") -> DataFrame:
    """Rows per site in each sensor, 0 where a sensor never saw the site."""
    o = optical.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("optical_rows"))
    r = radar.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("radar_rows"))
    return o.join(r, key, "full").select(
        key, F.coalesce("optical_rows", F.lit(0)).alias("optical_rows"), F.coalesce("radar_rows", F.lit(0)).alias("radar_rows")
    )


def label_conflicts(points: DataFrame) -> DataFrame:
    """Exact coordinates held by several points whose labels include both 0 and 1."""
    return (
        points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.count(F.when(F.col("Cropland") == 1, F.lit(1))).alias("n_cropland"),
            F.count(F.when(F.col("Cropland") == 0, F.lit(1))).alias("n_other"),
        )
        .where((F.col("n_points") >= 2) & (F.col("n_cropland") > 0) & (F.col("n_other") > 0))
    )


def null_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: its 1-based position, NULL count and the table's row count."""
    wide = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.when(F.col(f).isNull(), F.lit(1))).alias(f) for f in features])
    stack = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f).alias("n_null")) for i, f in enumerate(features)])
    ).alias("s")
    return wide.select(stack, "__n").select("s.feature", "s.position", "s.n_null", F.col("__n").alias("n_rows"))


def ingest_lag_profile(optical: DataFrame, radar: DataFrame, key: str = "ID") -> DataFrame:
    """Rows and distinct sites per sensor and whole days from acquisition to load."""

    def one(df: DataFrame, sensor: str) -> DataFrame:
        d = parse_iso_date("date")
        lag = F.datediff(F.to_date("ingested_at"), d)
        return (
            df.where(d.isNotNull())
            .groupBy(lag.alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_sites"))
            .select(F.lit(sensor).alias("sensor"), "lag_days", "n_rows", "n_sites")
        )

    return one(optical, "optical").unionByName(one(radar, "radar"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring twice or more, with their copy count.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, as row identity needs.
    """
    cols = df.columns
    # Only rows whose hash repeats travel whole; the long texts of all others stay where they are.
    hashed = df.withColumn("__hash", F.xxhash64(*cols))
    again = hashed.groupBy("__hash").agg(F.count("*").alias("n")).where("n > 1")
    return (
        hashed.join(again, "__hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("ID", "date", "scene", F.col("ingested_at").cast("timestamp").alias("ingested_at"), "copies")
    )


def site_date_overlaps(optical: DataFrame, key: str = "ID") -> DataFrame:
    """(site, date text) pairs with two or more rows that differ in some band."""
    ndvi = OPTICAL_INDICES["NDVI"]()
    bands = F.struct(*[F.col(b) for b in BANDS])
    rows = optical.where(F.col(key).isNotNull() & F.col("date").isNotNull())
    # Band combinations are counted per (site, date) first, so the distinct count is a plain sum.
    per_combo = rows.groupBy(key, "date", bands.alias("bands")).agg(
        F.count(F.lit(1)).alias("c"), F.max(ndvi).alias("hi"), F.min(ndvi).alias("lo")
    )
    return (
        per_combo.groupBy(key, "date")
        .agg(
            F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
            (F.max("hi") - F.min("lo")).alias("NDVI_range"),
        )
        .where((F.col("n_rows") >= 2) & (F.col("n_distinct") >= 2))
    )
