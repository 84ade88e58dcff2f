"""Per-site model features: aggregations per sensor, fused by a full outer join.

The optical side computes its statistics and season features (peak day, trend, green count) in one
``groupBy("ID").agg`` and joins the exact percentiles, which :mod:`cropscope.operators.percentiles`
finds without ever holding a whole site in one task. The radar side takes one aggregation. Both
results are hash-partitioned on ``ID``, so the join that fuses them reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropscope.functions import OPTICAL_INDICES, vh_vv_ratio
from cropscope.operators.aggregates import (
    PERCENTILES,
    green_count,
    max_doy,
    ndvi_amplitude,
    ndvi_slope,
    with_obs_date,
)
from cropscope.operators.percentiles import exact_percentiles

PERCENTILE_COLUMNS = ("NDVI", "B12", "B11", "B3")

# The 41 model features, in model order.
FEATURES = [
    "NDVI_max", "NDVI_slope", "NDVI_amplitude", "NDVI_p90", "NDVI_p75", "NDVI_p25", "NDVI_p10",
    "NDVI_green_count", "NDVI_mean", "NDVI_std", "NDVI_min", "NDVI_max_doy",
    "VH_VV_ratio_max", "VH_VV_ratio_mean", "VH_VV_ratio_std", "VH_mean", "VH_std", "VV_mean", "VV_std",
    "B12_max", "B12_p90", "B12_p75", "B12_p25", "B12_p10",
    "B11_max", "B11_p90", "B11_p75", "B11_p25", "B11_p10",
    "B3_max", "B3_p90", "B3_p75", "B3_p25", "B3_p10",
    "B4_max", "B4_mean", "B4_std", "EVI_max", "EVI_mean", "NDSI_max", "NDSI_mean",
]

_STAT = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}


def _stat(col: str, name: str) -> Column:
    return _STAT[name](F.col(col)).alias(f"{col}_{name}")


def optical_rows(optical: DataFrame, key: str = "ID") -> DataFrame:
    """Optical rows with a site key, the eight indices and the parsed ``obs_date``."""
    o = optical.where(F.col(key).isNotNull())
    return with_obs_date(o.withColumns({n: build() for n, build in OPTICAL_INDICES.items()}))


def radar_rows(radar: DataFrame, key: str = "ID") -> DataFrame:
    """Radar rows with a site key and ``VH_VV_ratio``."""
    return radar.where(F.col(key).isNotNull()).withColumn("VH_VV_ratio", vh_vv_ratio())


def optical_site_stats(
    optical: DataFrame, key: str = "ID", percentile_cols=PERCENTILE_COLUMNS, with_position: bool = False,
) -> DataFrame:
    """All optical features of the 41: one aggregation per site, joined with its percentiles.

    ``with_position`` also returns the site's mean position (``lat``, ``lon``) from the same
    aggregation, so labelling needs no second pass over the optical rows.
    """
    rows = optical_rows(optical, key)
    aggs = [
        _stat("NDVI", "max"), ndvi_slope(), ndvi_amplitude(), green_count(),
        _stat("NDVI", "mean"), _stat("NDVI", "std"), _stat("NDVI", "min"), max_doy(),
        _stat("B12", "max"), _stat("B11", "max"), _stat("B3", "max"),
        _stat("B4", "max"), _stat("B4", "mean"), _stat("B4", "std"),
        _stat("EVI", "max"), _stat("EVI", "mean"), _stat("NDSI", "max"), _stat("NDSI", "mean"),
    ]
    if with_position:
        aggs += [F.avg("translated_lat").alias("lat"), F.avg("translated_lon").alias("lon")]
    return rows.groupBy(key).agg(*aggs).join(exact_percentiles(rows, key, percentile_cols, PERCENTILES), key, "left")


def site_percentiles(optical: DataFrame, key: str = "ID", percentile_cols=PERCENTILE_COLUMNS) -> DataFrame:
    """Exact p10, p25, p75 and p90 per site; a site without any value keeps a row of NULLs."""
    rows = optical_rows(optical, key)
    return rows.select(key).distinct().join(exact_percentiles(rows, key, percentile_cols, PERCENTILES), key, "left")


def radar_site_stats(radar: DataFrame, key: str = "ID") -> DataFrame:
    """Radar features of the 41: ratio max/mean/std, VH and VV mean/std."""
    return radar_rows(radar, key).groupBy(key).agg(
        _stat("VH_VV_ratio", "max"), _stat("VH_VV_ratio", "mean"), _stat("VH_VV_ratio", "std"),
        _stat("VH", "mean"), _stat("VH", "std"), _stat("VV", "mean"), _stat("VV", "std"),
    )


def site_features(
    optical: DataFrame, radar: DataFrame, key: str = "ID", with_position: bool = False,
) -> DataFrame:
    """The 41 features per site; a site seen by one sensor keeps NULLs for the other.

    With ``with_position`` the mean optical ``lat`` and ``lon`` follow the features, and
    ``__optical`` marks sites that have optical rows.
    """
    o = optical_site_stats(optical, key, with_position=with_position)
    r = radar_site_stats(radar, key)
    extra = ["lat", "lon", "__optical"] if with_position else []
    if with_position:
        o = o.withColumn("__optical", F.lit(True))
    return o.join(r, key, "full").select(key, *FEATURES, *extra)


def null_feature_count(features=FEATURES) -> Column:
    """Number of NULL values among ``features`` in a row."""
    return sum((F.col(f).isNull().cast("int") for f in features), F.lit(0))
