"""Per-site aggregates of the observation tables.

All of these run as one ``groupBy(key).agg(...)`` per sensor. Every aggregate used here
(mean, sample deviation, min, max, counts, ``regr_slope`` and ``min_by``)
supports partial aggregation, so a hot site holding a large share of all rows is combined
map-side in every task before the shuffle instead of being funnelled raw into one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cropscope.functions import OPTICAL_INDICES, parse_iso_date, vh_vv_ratio

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9}
GREEN_NDVI = 0.3
STATISTICS = ("mean", "std", "min", "max")
OPTICAL_INDEX_NAMES = list(OPTICAL_INDICES)


def add_optical_indices(df: DataFrame) -> DataFrame:
    """Add the eight optical indices and band ratios to every row."""
    return df.withColumns({name: build() for name, build in OPTICAL_INDICES.items()})


def add_radar_ratio(df: DataFrame) -> DataFrame:
    """Add ``VH_VV_ratio`` to every radar row."""
    return df.withColumn("VH_VV_ratio", vh_vv_ratio())


def stat(col: str, name: str) -> Column:
    """One named statistic of ``col``, aliased ``<col>_<name>``; NULLs are skipped."""
    c = F.col(col)
    expr = {
        "mean": F.avg(c),
        "std": F.stddev_samp(c),
        "min": F.min(c),
        "max": F.max(c),
    }[name]
    return expr.alias(f"{col}_{name}")


def four_stats(cols: Iterable[str], stats: Iterable[str] = STATISTICS) -> list[Column]:
    return [stat(c, s) for c in cols for s in stats]


def _explode_percentiles(col: str) -> list[Column]:
    return [F.col(f"__pct_{col}")[i].alias(f"{col}_{n}") for i, n in enumerate(PERCENTILES)]


def ndvi_amplitude(v: str = "NDVI") -> Column:
    return (F.max(v) - F.min(v)).alias(f"{v}_amplitude")


def peak_date(v: str = "NDVI", date: str = "obs_date") -> Column:
    """Date of the highest value among rows with value and date; ties take the earliest date."""
    valid = F.col(v).isNotNull() & F.col(date).isNotNull()
    order = F.when(valid, F.struct((-F.col(v)).alias("neg"), F.col(date).alias("d")))
    return F.min_by(F.col(date), order)


def peak_value(v: str = "NDVI", date: str = "obs_date") -> Column:
    """Highest value among rows that also carry a date."""
    return F.max(F.when(F.col(date).isNotNull(), F.col(v)))


def ndvi_slope(v: str = "NDVI", date: str = "obs_date") -> Column:
    """Least-squares change of ``v`` per day.

    0 for a site with exactly one row; NULL when any row lacks the value or the date, or when
    all dates are equal.
    """
    x = F.unix_date(F.col(date)).cast("double")
    complete = F.count(F.when(F.col(v).isNotNull() & F.col(date).isNotNull(), F.lit(1)))
    return (
        F.when(F.count(F.lit(1)) == 1, F.lit(0.0))
        .when(complete < F.count(F.lit(1)), F.lit(None).cast("double"))
        .when(F.min(date) == F.max(date), F.lit(None).cast("double"))
        .otherwise(F.regr_slope(F.col(v), x))
    ).alias(f"{v}_slope")


def green_count(v: str = "NDVI", threshold: float = GREEN_NDVI) -> Column:
    """Rows (not dates) with the value strictly above ``threshold``."""
    return F.count(F.when(F.col(v) > F.lit(threshold), F.lit(1))).alias(f"{v}_green_count")


def max_doy(v: str = "NDVI", date: str = "obs_date") -> Column:
    return F.dayofyear(peak_date(v, date)).alias(f"{v}_max_doy")


def with_obs_date(df: DataFrame, date: str = "date") -> DataFrame:
    """Add ``obs_date``: the row's acquisition day, parsed when given as text."""
    dtype = dict(df.dtypes)[date]
    d = F.col(date).cast("date") if dtype in ("date", "timestamp", "timestamp_ntz") else parse_iso_date(date)
    return df.withColumn("obs_date", d)


def summarize_by_key(df: DataFrame, key: str = "ID", exclude: Iterable[str] = ("translated_lat", "translated_lon")) -> DataFrame:
    """Mean, sample deviation, min and max of every numeric column but ``key`` and ``exclude``.

    NULL keys are ignored and NaN counts as NULL.
    """
    skip = set(exclude) | {key}
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]
    clean = df.where(F.col(key).isNotNull()).select(
        key, *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in cols]
    )
    return clean.groupBy(key).agg(*four_stats(cols))


def optical_stats(optical: DataFrame, bands: Iterable[str], key: str = "ID") -> DataFrame:
    """Four statistics of every band and of the eight indices per site."""
    o = add_optical_indices(optical.where(F.col(key).isNotNull()))
    return o.groupBy(key).agg(*four_stats([*bands, *OPTICAL_INDEX_NAMES]))


def radar_stats(radar: DataFrame, key: str = "ID") -> DataFrame:
    """Four statistics of VH, VV and their ratio per site."""
    r = add_radar_ratio(radar.where(F.col(key).isNotNull()))
    return r.groupBy(key).agg(*four_stats(["VH", "VV", "VH_VV_ratio"]))


def site_centroids(optical: DataFrame, key: str = "ID") -> DataFrame:
    """Mean latitude and longitude of each site's optical rows."""
    return (
        optical.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg("translated_lat").alias("lat"), F.avg("translated_lon").alias("lon"))
    )


def ndvi_range(optical: DataFrame, key: str = "ID") -> DataFrame:
    """NDVI amplitude and mean position of each site."""
    o = add_optical_indices(optical.where(F.col(key).isNotNull()))
    return o.groupBy(key).agg(ndvi_amplitude(), F.avg("translated_lat").alias("lat"), F.avg("translated_lon").alias("lon"))


def ndvi_season_summary(optical: DataFrame, key: str = "ID") -> DataFrame:
    o = with_obs_date(add_optical_indices(optical.where(F.col(key).isNotNull())))
    return o.groupBy(key).agg(ndvi_amplitude(), max_doy(), ndvi_slope(), green_count())


def ndvi_peak_day(optical: DataFrame, key: str = "ID") -> DataFrame:
    o = with_obs_date(add_optical_indices(optical.where(F.col(key).isNotNull())))
    out = o.groupBy(key).agg(
        peak_date().alias("peak_date"),
        peak_value().alias("NDVI_max"),
    )
    return out.select(key, "peak_date", F.dayofyear("peak_date").alias("NDVI_max_doy"), "NDVI_max")


def ndvi_slope_table(optical: DataFrame, key: str = "ID") -> DataFrame:
    o = with_obs_date(add_optical_indices(optical.where(F.col(key).isNotNull())))
    return o.groupBy(key).agg(ndvi_slope(), F.count(F.lit(1)).alias("n_rows"))


def approx_site_percentiles(optical: DataFrame, cols=("NDVI", "B12", "B11", "B3"), key: str = "ID",
                            accuracy: int = 10_000) -> DataFrame:
    """Percentiles from fixed-size quantile sketches; each value is one of the site's values.

    The sketches merge map-side, so even a site holding a large share of all rows never needs
    its values in one place.
    """
    o = add_optical_indices(optical.where(F.col(key).isNotNull()))
    levels = list(PERCENTILES.values())
    aggs = [F.percentile_approx(F.col(c), levels, accuracy).alias(f"__pct_{c}") for c in cols]
    out = o.groupBy(key).agg(*aggs)
    return out.select(key, *[c for col in cols for c in _explode_percentiles(col)])
