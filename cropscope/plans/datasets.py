"""Training and scoring tables built from the site features.

Training: every site with optical rows is placed at the mean of its optical positions and takes
the label of the nearest survey point; radar-only and unplaced sites drop out, and after the cut
to the 41 features any row with a gap is dropped. Scoring: observations are first narrowed to
the requested sites by a semi-join, so the aggregation only sees their rows, and gaps are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.operators.aggregates import site_centroids
from cropscope.operators.spatial import nearest_point
from cropscope.plans.features import FEATURES, null_feature_count, site_features
from cropscope.session import cut_lineage


def site_labels(optical: DataFrame, points: DataFrame, key: str = "ID") -> DataFrame:
    """Nearest survey point of each placed site: ``key, point_id, region_id, Cropland, distance``."""
    return nearest_point(site_centroids(optical, key), points, key)


def labelled_features(features: DataFrame, labels: DataFrame, key: str = "ID") -> DataFrame:
    """Features of labelled sites with ``label`` and ``label_distance``; gaps still present."""
    return features.join(
        labels.select(key, F.col("Cropland").alias("label"), F.col("distance").alias("label_distance"), "point_id", "region_id"),
        key,
        "inner",
    )


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL among the 41 features and the label."""
    return df.dropna("any", subset=[*FEATURES, "label"])


def training_table(
    optical: DataFrame,
    radar: DataFrame,
    points: DataFrame,
    key: str = "ID",
    exclude_ids: DataFrame | None = None,
    max_distance: float | None = None,
    keep_label_point: bool = False,
    sites: DataFrame | None = None,
) -> DataFrame:
    """Labelled training rows: ``key``, the 41 features, ``label`` (and ``label_distance``).

    ``exclude_ids`` (a table with ``key``) and ``max_distance`` are opt-in rules applied before
    incomplete rows are dropped; with either set the distance to the labelling point is kept.
    ``keep_label_point`` also keeps ``label_distance`` and the labelling point's ``point_id`` and ``region_id``.
    ``sites`` holds the features of all sites with their positions, if the caller has them already.
    """
    if exclude_ids is not None:
        # Every site is featured and labelled by itself, so excluded ones need not be aggregated at all.
        out = requested_ids(exclude_ids, key)
        if sites is None:
            optical, radar = optical.join(out, key, "left_anti"), radar.join(out, key, "left_anti")
        else:
            sites = sites.join(out, key, "left_anti")
    feats = cut_lineage(site_features(optical, radar, key, with_position=True)) if sites is None else sites
    labels = nearest_point(feats.select(key, "lat", "lon"), points, key)
    df = labelled_features(feats.drop("lat", "lon", "__optical"), labels, key)
    if max_distance is not None:
        df = df.where(F.col("label_distance") <= F.lit(max_distance))
    df = complete_rows(df).withColumn("label", F.col("label").cast("int"))
    cols = [key, *FEATURES, "label"]
    if exclude_ids is not None or max_distance is not None or keep_label_point:
        cols.append("label_distance")
    if keep_label_point:
        cols += ["point_id", "region_id"]
    return df.select(*cols)


def requested_ids(requests: DataFrame, key: str = "ID") -> DataFrame:
    """Distinct requested keys, compared exactly as stored."""
    return requests.where(F.col(key).isNotNull()).select(key).distinct()


def scoring_table(
    optical: DataFrame, radar: DataFrame, requests: DataFrame, key: str = "ID", sites: DataFrame | None = None
) -> DataFrame:
    """The 41 features of each requested site that either sensor observed, gaps kept.

    ``sites`` holds the features of all sites, if the caller has them already.
    """
    ids = requested_ids(requests, key)
    if sites is not None:
        return sites.select(key, *FEATURES).join(ids, key, "left_semi")
    o = optical.join(ids, key, "left_semi")
    r = radar.join(ids, key, "left_semi")
    return site_features(o, r, key)


def training_exclusions(
    optical: DataFrame, radar: DataFrame, points: DataFrame, key: str = "ID"
) -> DataFrame:
    """Why each observed site is missing from the training table, first reason first."""
    feats = cut_lineage(site_features(optical, radar, key, with_position=True))
    labels = nearest_point(feats.select(key, "lat", "lon"), points, key)
    df = feats.join(labels.select(key, "Cropland"), key, "left").withColumn("n_null_features", null_feature_count())
    reason = (
        F.when(F.col("__optical").isNull(), F.lit("radar_only"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_position"))
        .when(F.col("Cropland").isNull(), F.lit("no_label"))
        .when(F.col("n_null_features") > 0, F.lit("incomplete"))
    )
    return df.select(key, reason.alias("reason"), F.col("n_null_features").cast("int")).where(
        F.col("reason").isNotNull()
    )
