"""Date parsing and day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Days from 0001-01-01 (day 1) to 1970-01-01, so that ordinals count like a proleptic calendar.
ORDINAL_OF_EPOCH = 719163


def parse_iso_date(col: str | Column) -> Column:
    """Strict ``YYYY-MM-DD`` text to DATE; anything else (NULL, other layouts, 2021-02-30) is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def day_of_year(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.dayofyear(c)


def day_ordinal(col: str | Column) -> Column:
    """Whole days since 0001-01-01 counted from 1."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_date(c) + F.lit(ORDINAL_OF_EPOCH)
