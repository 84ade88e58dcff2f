"""Irregular observations of both sensors as one aligned monthly series per site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.functions import parse_iso_date
from cropscope.functions.indices import ndvi


def monthly_series(optical: DataFrame, radar: DataFrame, bands: Sequence[str], key: str = "ID") -> DataFrame:
    """One row per site and month, from the first month with a valid date in either table to the last.

    Bands and NDVI come from the month's greenest optical row, which is the one least clouded; ties go
    to the earliest date, then to the lower band values. Radar values are monthly means. Months without
    observations have counts of 0 and NULL values. Sites whose dates are all invalid keep their rows.
    """
    month = F.trunc(parse_iso_date("date"), "month")
    o = optical.where(F.col(key).isNotNull()).withColumns({"month": month, "day": parse_iso_date("date"), "NDVI": ndvi()})
    r = radar.where(F.col(key).isNotNull()).withColumn("month", month)

    greenest = F.min(F.when(F.col("NDVI").isNotNull(), F.struct((-F.col("NDVI")).alias("down"), "day", *bands, "NDVI")))
    by_month = o.where(F.col("month").isNotNull()).groupBy(key, "month").agg(F.count("*").alias("n_optical"), greenest.alias("best"))
    radar_by_month = r.where(F.col("month").isNotNull()).groupBy(key, "month").agg(
        F.count("*").alias("n_radar"), F.avg("VH").alias("VH"), F.avg("VV").alias("VV")
    )

    # The span counts rows without a site too. Only its two ends reach the driver.
    months = optical.select(month.alias("month")).unionByName(radar.select(month.alias("month")))
    first, last = months.agg(F.min("month"), F.max("month")).first()
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = o.select(key).unionByName(r.select(key)).distinct().select(key, F.explode(span).alias("month"))
    return grid.join(by_month, [key, "month"], "left").join(radar_by_month, [key, "month"], "left").select(
        key, "month", F.coalesce("n_optical", F.lit(0)).alias("n_optical"), *[F.col(f"best.{c}").alias(c) for c in (*bands, "NDVI")],
        F.coalesce("n_radar", F.lit(0)).alias("n_radar"), "VH", "VV",
    )
