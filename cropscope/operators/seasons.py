"""Clear optical rows, and each site's growing season from a smooth yearly NDVI curve.

The curve is a constant with two yearly waves, fitted by least squares. Its normal equations need only sums over
the rows, so tasks combine them before the shuffle and a site's state never grows. One cloudy
row that slips through moves such a curve little, where it can decide a maximum alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.functions.indices import ndsi, ndvi
from cropscope.session import ship_library

_TERMS = 5
_SEASON = "peak_day int, NDVI_high double, NDVI_low double, start_day int, end_day int, season_days int"


def screen_optical(
    optical: DataFrame, bands: Sequence[str], snow_index: float = 0.4, snow_green: float = 1000.0, cloud_red: float = 2500.0,
) -> DataFrame:
    """``optical`` with all bands as reflectance times 10000, ``rescaled`` and ``quality``.

    A row whose largest band lies between 0 and 10 holds fractions and is rescaled. ``quality`` is ``no_data``
    (no band above 0), ``unknown`` (B3, B4 or B11 missing), ``snow``, ``cloud`` or ``clear``, the first that applies.
    """
    largest = F.greatest(*bands)
    fractions = F.coalesce((largest > 0) & (largest < 10), F.lit(False))
    rows = optical.withColumn("rescaled", fractions)
    rows = rows.withColumns({b: F.when(F.col("rescaled"), F.col(b) * 10000).otherwise(F.col(b)) for b in bands})
    quality = (
        F.when(F.coalesce(F.greatest(*bands) <= 0, F.lit(True)), "no_data")
        .when(F.col("B3").isNull() | F.col("B4").isNull() | F.col("B11").isNull(), "unknown")
        .when((ndsi() > snow_index) & (F.col("B3") > snow_green), "snow")
        .when(F.col("B4") > cloud_red, "cloud")
        .otherwise("clear")
    )
    return rows.select(*optical.columns, "rescaled", quality.alias("quality"))


def yearly_waves(day: np.ndarray) -> np.ndarray:
    """The curve's terms for days of the year, one row each."""
    x = 2 * np.pi * day / 365.25
    return np.stack([np.ones(len(x)), np.cos(x), np.sin(x), np.cos(2 * x), np.sin(2 * x)], axis=1)


def season_of(curves: np.ndarray) -> pd.DataFrame:
    """Peak, extremes and season of yearly curves (one row each, days 1 to 365).

    The season is the run of days around the peak on which the curve is at least halfway up; it may
    reach across the turn of the year.
    """
    days, peak, high, low = curves.shape[1], curves.argmax(axis=1), curves.max(axis=1), curves.min(axis=1)
    around = (peak[:, None] + np.arange(days)) % days
    below = np.take_along_axis(curves, around, axis=1) < ((high + low) / 2)[:, None]
    whole = ~below.any(axis=1)  # a flat curve is in season all year
    after = np.where(whole, days - 1 - peak, below.argmax(axis=1) - 1)
    before = np.where(whole, peak, below[:, ::-1].argmax(axis=1))
    return pd.DataFrame({
        "peak_day": peak + 1, "NDVI_high": high, "NDVI_low": low, "start_day": (peak - before) % days + 1,
        "end_day": (peak + after) % days + 1, "season_days": before + after + 1,
    })


def season_timing(screened: DataFrame, key: str = "ID", least_months: int = 8) -> DataFrame:
    """Start, peak and end of every site's growing season from its clear rows, all years together.

    ``screened`` comes from :func:`screen_optical` and has a typed ``date``. Sites whose clear rows fall in fewer
    than ``least_months`` calendar months, or all have the same NDVI, have only ``n_used``.
    """
    ship_library(screened.sparkSession)
    x = F.dayofyear("date") * (2 * np.pi / 365.25)
    terms = [F.lit(1.0), F.cos(x), F.sin(x), F.cos(2 * x), F.sin(2 * x)]
    used = (F.col("quality") == "clear") & F.col("B4").isNotNull() & F.col("B8").isNotNull()
    rows = screened.select(
        key, used.alias("used"), F.when(used, ndvi()).alias("v"), F.month("date").alias("month"),
        *[t.alias(f"t{i}") for i, t in enumerate(terms)],
    )
    fitted = F.col("v").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(fitted, c)), F.lit(0.0))
    products = [total(F.col(f"t{i}") * F.col(f"t{j}")) for i in range(_TERMS) for j in range(_TERMS) if i <= j]
    months = reduce(lambda a, b: a + b, [F.max(F.when(fitted & (F.col("month") == m), 1).otherwise(0)) for m in range(1, 13)])
    sums = rows.groupBy(key).agg(
        F.count_if("used").alias("n_used"), ((months >= least_months) & (F.min("v") < F.max("v"))).alias("enough"),
        F.array(*products).alias("products"), F.array(*[total(F.col(f"t{i}") * F.col("v")) for i in range(_TERMS)]).alias("targets"),
    )

    @F.pandas_udf(_SEASON)
    def fit(products: pd.Series, targets: pd.Series) -> pd.DataFrame:
        gram = np.zeros((len(products), _TERMS, _TERMS))
        upper = np.triu_indices(_TERMS)
        gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = np.stack(products.to_list())
        weights = np.linalg.solve(gram, np.stack(targets.to_list())[:, :, None])[:, :, 0]
        return season_of(weights @ yearly_waves(np.arange(1, 366)).T)

    found = sums.where("enough").select(key, "n_used", fit("products", "targets").alias("season")).select(key, "n_used", "season.*")
    rest = sums.where("not coalesce(enough, false)").select(key, "n_used")
    return found.unionByName(rest, allowMissingColumns=True)
