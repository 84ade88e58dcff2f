"""Spectral indices and band ratios as JVM-side Column expressions.

Every denominator carries the small constant ``EPS`` added last, so that 0/0 does not occur for
all-zero pixels. A denominator that is still exactly zero (for example a negative band sum that
cancels ``EPS``) yields NULL through ``try_divide`` instead of raising under ANSI mode.
NaN inputs are turned into NULL first, so they never poison averages or win a maximum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-6


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_double(col: str | Column) -> Column:
    """Cast to double and map NaN to NULL."""
    c = _c(col).cast("double")
    return F.when(~F.isnan(c), c)


def norm_diff(a: str | Column, b: str | Column) -> Column:
    """(a - b) / (a + b + EPS)."""
    a, b = _c(a), _c(b)
    return F.try_divide(a - b, a + b + F.lit(EPS))


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / (b + EPS)."""
    return F.try_divide(_c(a), _c(b) + F.lit(EPS))


def ndvi(b8="B8", b4="B4") -> Column:
    """Normalised difference vegetation index."""
    return norm_diff(b8, b4)


def ndwi(b8="B8", b11="B11") -> Column:
    """Normalised difference water index, near-infrared against short-wave infrared."""
    return norm_diff(b8, b11)


def ndsi(b3="B3", b11="B11") -> Column:
    """Normalised difference snow index."""
    return norm_diff(b3, b11)


def savi(b8="B8", b4="B4") -> Column:
    """Soil-adjusted vegetation index with L = 0.5, bands used as read."""
    b8, b4 = _c(b8), _c(b4)
    return F.try_divide(F.lit(1.5) * (b8 - b4), b8 + b4 + F.lit(0.5) + F.lit(EPS))


def evi(b8="B8", b4="B4", b2="B2") -> Column:
    """Enhanced vegetation index, bands used as read and not clipped."""
    b8, b4, b2 = _c(b8), _c(b4), _c(b2)
    return F.try_divide(
        F.lit(2.5) * (b8 - b4),
        b8 + F.lit(6.0) * b4 - F.lit(7.5) * b2 + F.lit(1.0) + F.lit(EPS),
    )


def vh_vv_ratio(vh="VH", vv="VV") -> Column:
    """Radar cross-polarisation ratio VH / (VV + EPS), in the dB units as read."""
    return ratio(vh, vv)


# The eight optical indices and ratios added to every optical row, by output name.
OPTICAL_INDICES = {
    "NDVI": lambda: ndvi(),
    "NDWI": lambda: ndwi(),
    "SAVI": lambda: savi(),
    "EVI": lambda: evi(),
    "NDSI": lambda: ndsi(),
    "B4_B3": lambda: ratio("B4", "B3"),
    "B3_B2": lambda: ratio("B3", "B2"),
    "B11_B12": lambda: ratio("B11", "B12"),
}
