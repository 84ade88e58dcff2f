"""Column builders: spectral indices, NaN handling and date parsing."""

from cropscope.functions.dates import day_of_year, day_ordinal, parse_iso_date
from cropscope.functions.indices import (
    EPS,
    OPTICAL_INDICES,
    clean_double,
    evi,
    ndsi,
    ndvi,
    ndwi,
    norm_diff,
    ratio,
    savi,
    vh_vv_ratio,
)

__all__ = [
    "EPS", "OPTICAL_INDICES", "clean_double", "day_of_year", "day_ordinal", "evi", "ndsi",
    "ndvi", "ndwi", "norm_diff", "parse_iso_date", "ratio", "savi", "vh_vv_ratio",
]
