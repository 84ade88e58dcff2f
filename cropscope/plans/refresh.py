"""Incremental refresh of a stored site feature table.

Rows loaded at or after a point in time identify the sites that changed. Only those sites'
features are recomputed, from all of their rows, and upserted by key; every other stored row is
left as it is. Features are recomputed from scratch per touched site, so running the refresh
again, or after a failure part way, converges to the same table.

The same split of rows by load time measures feature drift: how much each late site's features
moved between the table built before the late rows and the table built with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.plans.features import FEATURES, site_features
from cropscope.session import cut_lineage
from cropscope.sources import feature_store

# Default load time that splits a stored feature table from the rows folded in by a refresh.
REFRESH_CUTOFF = "2021-06-01 00:00:00"


def refresh_features(spark: SparkSession, optical: DataFrame, radar: DataFrame, table: str, since: str,
                     key: str = "ID", time_col: str = "ingested_at") -> None:
    """Recompute and upsert the features of every site with a row loaded at or after ``since``."""
    touched = late_row_counts(optical, radar, since, key, time_col).select(key)
    o, r = (rows_of_sites(rows, touched, key, time_col) for rows in (optical, radar))
    feature_store.upsert(spark, site_features(o, r, key), table, key)


# A site's rows are looked up in so many parts.
PARTS = 16


def rows_of_sites(rows: DataFrame, sites: DataFrame, key: str, time_col: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``sites``, a table with that one column.

    A plain semi-join brings all rows of a site to one task, and the aggregations after it then keep them
    there. So rows are dealt by load time as well, and each site is listed once for every part.
    """
    part = F.pmod(F.xxhash64(F.col(time_col)), F.lit(PARTS)).cast("int")
    listed = sites.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("__part", part).join(listed, [key, "__part"], "left_semi").drop("__part")


def late_row_counts(optical: DataFrame, radar: DataFrame, since: str, key: str = "ID",
                    time_col: str = "ingested_at") -> DataFrame:
    """Sites with a row loaded at or after ``since``: ``new_optical_rows`` and ``new_radar_rows``.

    Each sensor is counted by its own partial aggregation before the two are combined, so a site
    with many late rows reaches the final grouping as one row per map task.
    """
    new = F.col(time_col) >= F.to_timestamp(F.lit(since))

    def counted(rows: DataFrame, optical_side: bool) -> DataFrame:
        one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
        return rows.where(new & F.col(key).isNotNull()).select(
            key, (one if optical_side else zero).alias("o"), (zero if optical_side else one).alias("r")
        )

    return counted(optical, True).unionByName(counted(radar, False)).groupBy(key).agg(
        F.sum("o").alias("new_optical_rows"), F.sum("r").alias("new_radar_rows")
    )


# Relative change below this counts as no change (both windows agree up to rounding).
DRIFT_TOLERANCE = 1e-9


def _relative_change(before: Column, after: Column) -> Column:
    """``|after - before| / max(|before|, |after|)``; 0 when both are 0, NULL if either is NULL."""
    scale = F.greatest(F.abs(before), F.abs(after))
    present = before.isNotNull() & after.isNotNull()
    return F.when(present, F.when(scale == 0, F.lit(0.0)).otherwise(F.abs(after - before) / scale))


def feature_drift(optical: DataFrame, radar: DataFrame, since: str, key: str = "ID",
                  time_col: str = "ingested_at") -> DataFrame:
    """How each site's features moved when the rows loaded at or after ``since`` arrived.

    One row per site with a late row: the late row counts per sensor, ``new_site`` (no row
    before ``since``), ``changed_features`` (features whose value appeared, vanished or moved by
    more than ``DRIFT_TOLERANCE`` relative), ``max_rel_change`` over features present in both
    windows and ``most_moved_feature`` (first in feature order on ties; NULL when nothing moved).

    Only the late sites' rows are read for the two feature builds. The late site list (one row
    per site) is materialised once in the checkpoint folder and reused by every semi-join, which
    adaptive execution broadcasts when the list is small and runs as a shuffle join otherwise.
    The comparison is staged over three projections so each stays within generated-code limits.
    """
    late = cut_lineage(late_row_counts(optical, radar, since, key, time_col))
    ids = late.select(key)
    o, r = (rows_of_sites(rows, ids, key, time_col) for rows in (optical, radar))
    old = F.col(time_col) < F.to_timestamp(F.lit(since))
    after = site_features(o, r, key)
    before = site_features(o.where(old), r.where(old), key).select(
        key, F.lit(True).alias("__seen"), *[F.col(f).alias(f"__b_{f}") for f in FEATURES]
    )
    both = late.join(after, key, "left").join(before, key, "left")

    def a(f: str) -> Column:
        return F.col(f).cast("double")

    def b(f: str) -> Column:
        return F.col(f"__b_{f}").cast("double")

    def rel(f: str) -> Column:
        return F.col(f"__r_{f}")

    counts = ["new_optical_rows", "new_radar_rows"]
    compared = both.select(
        key, *counts, F.col("__seen").isNull().alias("new_site"),
        *[_relative_change(b(f), a(f)).alias(f"__r_{f}") for f in FEATURES],
        *[(a(f).isNull() != b(f).isNull()).alias(f"__m_{f}") for f in FEATURES],
    )
    changed = [
        F.when(F.col(f"__m_{f}") | (rel(f) > DRIFT_TOLERANCE), 1).otherwise(0) for f in FEATURES
    ]
    summed = compared.select(
        key, *counts, "new_site",
        sum(changed[1:], changed[0]).cast("int").alias("changed_features"),
        F.greatest(*[rel(f) for f in FEATURES]).alias("max_rel_change"),
        *[rel(f) for f in FEATURES],
    )
    top = F.col("max_rel_change")
    most = F.coalesce(*[F.when(rel(f) == top, F.lit(f)) for f in FEATURES])
    return summed.select(
        key, *counts, "new_site", "changed_features", "max_rel_change",
        F.when(top > 0, most).alias("most_moved_feature"),
    )
