"""Ready-to-run jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet input tables
(``optical_obs``, ``radar_obs``, ``survey_points``, ``survey_regions``, ``score_requests``,
``answer_template``) and returns a DataFrame. Jobs that write output put it under the session's
workspace (see :mod:`cropscope.session`).
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.functions import day_of_year, day_ordinal, parse_iso_date
from cropscope.operators import aggregates as agg
from cropscope.operators import quality, seasons, series
from cropscope.operators.spatial import nearest_point
from cropscope.plans import datasets, explain, features, label_checks, metrics, model, refresh, stages, submission, tuning
from cropscope.plans.features import FEATURES, null_feature_count, site_features
from cropscope.plans.refresh import REFRESH_CUTOFF
from cropscope.session import cut_lineage, work_path
from cropscope.sources import feature_store, tables


def _optical(spark: SparkSession, base: str) -> DataFrame:
    return tables.optical_raw(spark, base)


def _radar(spark: SparkSession, base: str) -> DataFrame:
    return tables.radar_raw(spark, base)


def _points(spark: SparkSession, base: str) -> DataFrame:
    return tables.survey_points(tables.read_table(spark, base, "survey_points"), tables.read_table(spark, base, "survey_regions"))


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return tables.score_requests(tables.read_table(spark, base, "score_requests"))


def _output(spark: SparkSession, base: str, *parts: str) -> str:
    """Where a job keeps its result for the tables of ``base``; a rerun on the same folder replaces it."""
    return work_path(spark, "by-input", hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16], *parts)


# Ingest ---------------------------------------------------------------------------------------

def ingest_optical(spark: SparkSession, base: str) -> DataFrame:
    """Typed optical observations, written to the workspace; rows without a site or a valid date go to a table beside it."""
    tables.write_table(optical_quarantine(spark, base), _output(spark, base, "tables", "optical_quarantine"))
    out = _output(spark, base, "tables", "optical")
    tables.write_table(tables.ingest_optical(tables.read_table(spark, base, "optical_obs")), out)
    return spark.read.parquet(out)


def ingest_radar(spark: SparkSession, base: str) -> DataFrame:
    """Typed radar observations, written to the workspace; rows without a site or a valid date go to a table beside it."""
    tables.write_table(radar_quarantine(spark, base), _output(spark, base, "tables", "radar_quarantine"))
    out = _output(spark, base, "tables", "radar")
    tables.write_table(tables.ingest_radar(tables.read_table(spark, base, "radar_obs")), out)
    return spark.read.parquet(out)


def optical_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Optical rows set aside by the ingest, with the reason."""
    return tables.optical_quarantine(tables.read_table(spark, base, "optical_obs"))


def radar_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Radar rows set aside by the ingest, with the reason."""
    return tables.radar_quarantine(tables.read_table(spark, base, "radar_obs"))


def ingest_survey_points(spark: SparkSession, base: str) -> DataFrame:
    """Both regions' survey points stacked, deleted records skipped."""
    out = _output(spark, base, "tables", "survey_points")
    tables.write_table(_points(spark, base), out)
    return spark.read.parquet(out)


def requested_sites(spark: SparkSession, base: str) -> DataFrame:
    """Distinct requested IDs with their request count and first request time."""
    return _requests(spark, base).groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("requested_at").alias("first_requested_at")
    )


def unscored_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requested IDs seen by neither sensor.

    The observation tables are first narrowed to the requested IDs by a semi-join, so only the
    few matching keys, not every observation, reach the final anti-join.
    """
    req = _requests(spark, base)
    ids = datasets.requested_ids(req)
    seen = (
        _optical(spark, base).select("ID").join(ids, "ID", "left_semi")
        .unionByName(_radar(spark, base).select("ID").join(ids, "ID", "left_semi"))
        .distinct()
    )
    return req.join(seen, "ID", "left_anti").groupBy("ID").agg(F.count(F.lit(1)).alias("n_requests"))


# Row-level operators ---------------------------------------------------------------------------

def optical_indices(spark: SparkSession, base: str) -> DataFrame:
    """The eight indices on every optical row."""
    o = agg.add_optical_indices(_optical(spark, base))
    return o.select("ID", "date", "scene", "ingested_at", *agg.OPTICAL_INDEX_NAMES)


def radar_ratio(spark: SparkSession, base: str) -> DataFrame:
    """VH/VV ratio on every radar row."""
    r = agg.add_radar_ratio(_radar(spark, base))
    return r.select("ID", "date", "orbit", "ingested_at", "VH", "VV", "VH_VV_ratio")


def observation_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct date text with its parsed date, day of year, ordinal and row counts."""
    o = _optical(spark, base).where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("optical_rows"))
    r = _radar(spark, base).where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("radar_rows"))
    d = parse_iso_date("date")
    return o.join(r, "date", "full").select(
        "date", d.alias("obs_date"), day_of_year(d).alias("day_of_year"), day_ordinal(d).alias("date_ordinal"),
        F.coalesce("optical_rows", F.lit(0)).alias("optical_rows"),
        F.coalesce("radar_rows", F.lit(0)).alias("radar_rows"),
    )


def requested_observations(spark: SparkSession, base: str) -> DataFrame:
    """Optical and radar rows of requested sites, before any aggregation."""
    ids = datasets.requested_ids(_requests(spark, base))
    o = agg.add_optical_indices(_optical(spark, base).join(ids, "ID", "left_semi")).select(
        F.lit("optical").alias("sensor"), "ID", "date", "ingested_at", "NDVI",
        F.lit(None).cast("double").alias("VH_VV_ratio"),
    )
    r = agg.add_radar_ratio(_radar(spark, base).join(ids, "ID", "left_semi")).select(
        F.lit("radar").alias("sensor"), "ID", "date", "ingested_at",
        F.lit(None).cast("double").alias("NDVI"), "VH_VV_ratio",
    )
    return o.unionByName(r)


# Per-site aggregates ----------------------------------------------------------------------------

def sensor_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Optical and radar row counts per site."""
    return quality.sensor_coverage(_optical(spark, base), _radar(spark, base))


def optical_stats(spark: SparkSession, base: str) -> DataFrame:
    """Four statistics of the ten bands and the eight indices per site."""
    return agg.optical_stats(_optical(spark, base), tables.BANDS)


def monthly_site_series(spark: SparkSession, base: str) -> DataFrame:
    """Both sensors as one row per site and calendar month, clouds suppressed, for time-series models."""
    return series.monthly_series(_optical(spark, base), _radar(spark, base), tables.BANDS)


def screen_optical(spark: SparkSession, base: str) -> DataFrame:
    """Typed optical rows on one reflectance scale, marked as clear, cloudy, snowy, unknown or without data.

    The clear rows are also written as an ``optical_obs`` table, which can replace the raw one in every feature job.
    """
    out = _output(spark, base, "screened")
    typed = tables.ingest_optical(tables.read_table(spark, base, "optical_obs"))
    tables.write_table(seasons.screen_optical(typed, tables.BANDS), f"{out}/all")
    rows = spark.read.parquet(f"{out}/all")
    clear = rows.where("quality = 'clear'").withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    tables.write_table(clear.select(*tables.OPTICAL_SCHEMA), tables.table_path(f"{out}/clear", "optical_obs"))
    return rows


def season_timing(spark: SparkSession, base: str) -> DataFrame:
    """Start, peak and end of every site's growing season, from a yearly curve through its clear rows."""
    typed = tables.ingest_optical(tables.read_table(spark, base, "optical_obs"))
    return seasons.season_timing(seasons.screen_optical(typed, tables.BANDS))


def radar_stats(spark: SparkSession, base: str) -> DataFrame:
    """Four statistics of VH, VV and their ratio per site."""
    return agg.radar_stats(_radar(spark, base))


def summarize_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Four statistics of every numeric non-coordinate optical column per site."""
    return agg.summarize_by_key(tables.read_table(spark, base, "optical_obs"), "ID")


def site_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact percentiles of NDVI, B12, B11 and B3 per site."""
    return features.site_percentiles(_optical(spark, base))


def ndvi_season_summary(spark: SparkSession, base: str) -> DataFrame:
    """NDVI amplitude, peak day, trend and green row count per site."""
    return agg.ndvi_season_summary(_optical(spark, base))


def ndvi_peak_day(spark: SparkSession, base: str) -> DataFrame:
    """Peak NDVI value, date and day of year per site."""
    return agg.ndvi_peak_day(_optical(spark, base))


def ndvi_slope(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares NDVI trend per day per site."""
    return agg.ndvi_slope_table(_optical(spark, base))


def site_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Mean optical position per site."""
    return agg.site_centroids(_optical(spark, base))


def site_features_job(spark: SparkSession, base: str) -> DataFrame:
    """The 41 model features per site."""
    return site_features(_optical(spark, base), _radar(spark, base))


# Labels ------------------------------------------------------------------------------------------

def nearest_label(spark: SparkSession, base: str) -> DataFrame:
    """Label of the survey point nearest each site's centroid, with the distance."""
    return datasets.site_labels(_optical(spark, base), _points(spark, base)).select("ID", "point_id", "Cropland", "distance")


def label_distance_profile(spark: SparkSession, base: str, limit: float = 0.01) -> DataFrame:
    """Distances from sites to their labelling points per region, to choose how far a label may reach."""
    regions = tables.survey_regions(tables.read_table(spark, base, "survey_regions"))
    return label_checks.distance_profile(datasets.site_labels(_optical(spark, base), _points(spark, base)), regions, limit)


def label_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Exact survey spots whose points disagree on the label."""
    return quality.label_conflicts(_points(spark, base))


# Training and scoring tables -----------------------------------------------------------------------

def training_features(spark: SparkSession, base: str) -> DataFrame:
    """Labelled, complete training rows, written as CSV with a header to the workspace."""
    df = datasets.training_table(_optical(spark, base), _radar(spark, base), _points(spark, base))
    out = _output(spark, base, "tables", "training_features")
    tables.write_table(df, out, fmt="csv")
    return tables.read_feature_csv(spark, out, with_label=True)


def scoring_features(spark: SparkSession, base: str) -> DataFrame:
    """The 41 features of each requested, observed site, written as CSV with a header."""
    df = datasets.scoring_table(_optical(spark, base), _radar(spark, base), _requests(spark, base))
    out = _output(spark, base, "tables", "scoring_features")
    tables.write_table(df, out, fmt="csv")
    return tables.read_feature_csv(spark, out)


def training_exclusions(spark: SparkSession, base: str) -> DataFrame:
    """Why each observed site is missing from the training table."""
    return datasets.training_exclusions(_optical(spark, base), _radar(spark, base), _points(spark, base))


def training_features_held_out(spark: SparkSession, base: str, max_distance: float = 0.01) -> DataFrame:
    """Training rows without requested sites or labels farther than ``max_distance``."""
    return datasets.training_table(
        _optical(spark, base), _radar(spark, base), _points(spark, base),
        exclude_ids=_requests(spark, base), max_distance=max_distance,
    )


def training_preview(spark: SparkSession, base: str) -> DataFrame:
    """The five training rows with the smallest IDs."""
    df = datasets.training_table(_optical(spark, base), _radar(spark, base), _points(spark, base))
    return df.orderBy("ID").limit(5)


def feature_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """NULL count of each feature over the scoring table."""
    df = datasets.scoring_table(_optical(spark, base), _radar(spark, base), _requests(spark, base))
    return quality.null_counts(df, FEATURES)


def request_training_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Requested sites that also sit in the training table."""
    req = requested_sites(spark, base).where(F.col("ID").isNotNull()).select("ID", "n_requests")
    o, r = (rows.join(req.select("ID"), "ID", "left_semi") for rows in (_optical(spark, base), _radar(spark, base)))
    train = datasets.training_table(o, r, _points(spark, base))
    return train.select("ID", "label").join(req, "ID")


def shared_label_points(spark: SparkSession, base: str) -> DataFrame:
    """Survey points labelling two or more training sites."""
    train = datasets.training_table(_optical(spark, base), _radar(spark, base), _points(spark, base), keep_label_point=True)
    return (
        train.groupBy("point_id")
        .agg(F.count(F.lit(1)).alias("n_sites"), F.first("label").alias("Cropland"), F.max("label_distance").alias("max_distance"))
        .where(F.col("n_sites") >= 2)
        .select("point_id", "Cropland", "n_sites", "max_distance")
    )


# Data quality -------------------------------------------------------------------------------------

def ingest_lag_profile(spark: SparkSession, base: str) -> DataFrame:
    """Days between acquisition and load, per sensor."""
    return quality.ingest_lag_profile(_optical(spark, base), _radar(spark, base))


def repeated_optical_rows(spark: SparkSession, base: str) -> DataFrame:
    """Optical rows loaded more than once with identical content."""
    return quality.repeated_rows(tables.read_table(spark, base, "optical_obs"))


def site_date_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Site-dates with several differing optical rows."""
    return quality.site_date_overlaps(_optical(spark, base))



# Model -------------------------------------------------------------------------------------------

def _sites(spark: SparkSession, base: str) -> DataFrame:
    """Features and position of every site, materialised once for jobs that both train and score on them."""
    return cut_lineage(site_features(_optical(spark, base), _radar(spark, base), with_position=True))


def _training(spark: SparkSession, base: str, sites: DataFrame | None = None) -> DataFrame:
    """The training table, materialised once so the model steps that share it do not rebuild it."""
    return cut_lineage(datasets.training_table(_optical(spark, base), _radar(spark, base), _points(spark, base), sites=sites))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Positive and negative training rows and the weight of a positive row."""
    return model.class_balance(_training(spark, base))


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Training rows per class, most frequent first."""
    return model.label_distribution(_training(spark, base))


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Fold of each training row: five class-balanced folds, seed 42."""
    return model.stratified_folds(_training(spark, base)).select("ID", "label", "fold")


def oof_predictions(
    spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams(), k: int = 5
) -> DataFrame:
    """Held-out probability of each training row from the model fitted on the other folds."""
    folded = model.prepared_training(_training(spark, base), k)
    return model.out_of_fold(spark, folded, params, k).select("ID", "label", "fold", "probability", "prediction")


def cv_model_metrics(
    spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams(), k: int = 5
) -> DataFrame:
    """Accuracy, f1, recall, precision and ROC AUC of each fold's held-out rows."""
    # The metrics read the predictions several times.
    oof = cut_lineage(oof_predictions(spark, base, params, k)).withColumnRenamed("probability", "score")
    m = metrics.classification_metrics(oof, ["fold"])
    return m.select("fold", "accuracy", "f1", "recall", "precision", "roc_auc")


def cv_metric_summary(
    spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams(), k: int = 5
) -> DataFrame:
    """Mean and population deviation of each fold metric."""
    per_fold = cv_model_metrics(spark, base, params, k)
    return metrics.metric_summary(per_fold, ["accuracy", "f1", "recall", "precision", "roc_auc"], "n_folds")


def tune_classifier(
    spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams(), k: int = 3,
    tree_counts: tuple[int, ...] = (50, 200), depths: tuple[int, ...] = (3, 6),
) -> DataFrame:
    """Cross-validated quality of each tree count and depth; the best (``chosen``) is fitted on all rows and saved.

    The highest ``roc_auc`` wins, then fewer trees, then the lower depth.
    """
    train = _training(spark, base)
    found = tuning.compare_settings(spark, train, tree_counts, depths, k, params)
    best = max(found, key=lambda r: (r[2] is not None, r[2] or 0.0, -r[0], -r[1]))
    final_model(spark, base, replace(params, n_trees=best[0], max_depth=best[1]), train)
    rows = [(n, d, k, auc, f1, (n, d) == best[:2]) for n, d, auc, f1 in found]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, n_folds int, roc_auc double, f1 double, chosen boolean")


def point_grouped_cv(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams(), k: int = 5) -> DataFrame:
    """Held-out quality per fold when all sites of one survey point share a fold, so that no label leaks.

    Each site's point and fold are written to the workspace.
    """
    rows = _training_with_points(spark, base).select("ID", *FEATURES, "label", "point_id")
    folds = _output(spark, base, "tables", "point_folds")
    tuning.grouped_folds(rows, "point_id", k).select("ID", "point_id", "fold").write.mode("overwrite").parquet(folds)
    folded = rows.join(spark.read.parquet(folds).select("ID", "fold"), "ID")
    return tuning.grouped_metrics(spark, folded, "point_id", params, k)


def _training_with_points(spark: SparkSession, base: str) -> DataFrame:
    """The training table with each row's labelling point, its region and distance, materialised once."""
    o, r, p = _optical(spark, base), _radar(spark, base), _points(spark, base)
    return cut_lineage(datasets.training_table(o, r, p, keep_label_point=True))


def region_transfer_metrics(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """Quality in each survey region of a model fitted on the other regions only."""
    return label_checks.region_transfer(spark, _training_with_points(spark, base).drop("label_distance", "point_id"), params)


def suspect_survey_points(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """Survey points ranked by how strongly held-out predictions contradict their label."""
    rows = _training_with_points(spark, base)
    oof = model.out_of_fold(spark, model.prepared_training(rows.select("ID", *FEATURES, "label")), params)
    return label_checks.suspect_points(oof, rows.select("ID", "point_id", "label_distance"))


def feature_selection(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """All 104 candidate features ranked by SHAP, to choose the model's features anew for new data."""
    o = _optical(spark, base)
    table = optical_stats(spark, base)
    for other in (site_percentiles(spark, base), radar_stats(spark, base), ndvi_season_summary(spark, base)):
        table = table.join(other, "ID")
    candidates = [c for c in table.columns if c != "ID"]
    labels = datasets.site_labels(o, _points(spark, base)).select("ID", F.col("Cropland").cast("int").alias("label"))
    rows = cut_lineage(table.join(labels, "ID").dropna("any"))
    weighted = model.with_class_weight(rows, model.class_balance(rows))
    _, path = model.fit_or_load(spark, weighted, params, "candidates", features=candidates)
    ranking = explain.shap_importance(explain.shap_values(spark, rows, path, candidates))
    return ranking.select(
        "feature", "mean_abs_shap", "rank", F.col("feature").isin(FEATURES).alias("in_model"), F.lit(rows.count()).cast("bigint").alias("n_rows")
    )


def final_model(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams(),
                train: DataFrame | None = None):
    """The classifier fitted on all training rows (loaded when already saved) and its path."""
    train = _training(spark, base) if train is None else train
    return model.fit_or_load(spark, model.with_class_weight(train, model.class_balance(train)), params, "final")


def final_model_scores(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """The final model's probability and class for each of its training rows."""
    train = _training(spark, base)
    fitted, _ = final_model(spark, base, params, train)
    return model.score(fitted, train, keep=("ID", "label"))


def shap_values(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """SHAP value of every feature for every training row, in log-odds."""
    train = _training(spark, base)
    _, path = final_model(spark, base, params, train)
    return explain.shap_values(spark, train, path)


def shap_importance(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """Features ranked by mean absolute SHAP value."""
    return explain.shap_importance(shap_values(spark, base, params))


def scoring_probabilities(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """Class-1 probability for every row of the scoring table, gaps scored as they are."""
    sites = _sites(spark, base)
    fitted, _ = final_model(spark, base, params, _training(spark, base, sites))
    feats = datasets.scoring_table(_optical(spark, base), _radar(spark, base), _requests(spark, base), sites=sites)
    feats = feats.withColumn("n_null_features", null_feature_count().cast("int"))
    return model.score(fitted, feats, keep=("ID", "n_null_features")).select("ID", "probability", "n_null_features")


def _answer(spark: SparkSession, base: str, predictions: DataFrame, name: str) -> DataFrame:
    template = tables.answer_template(tables.read_table(spark, base, "answer_template"))
    out = _output(spark, base, "answers", name)
    answer = submission.align_to_template(template, predictions)
    submission.write_answer(answer, out)
    return tables.read_csv_by_name(spark, out, dict(answer.dtypes), multiline=True, missing=())


def predict_cropland(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """Cropland class of each requested, observed site in the answer template's layout."""
    p = scoring_probabilities(spark, base, params).select("ID", (F.col("probability") > 0.5).cast("int").alias("Cropland"))
    return _answer(spark, base, p, "predict_cropland")


def submission_layout(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in classes (NDVI amplitude above 0.3) aligned to the answer template."""
    feats = datasets.scoring_table(_optical(spark, base), _radar(spark, base), _requests(spark, base))
    p = feats.select("ID", F.coalesce((F.col("NDVI_amplitude") > 0.3).cast("int"), F.lit(0)).alias("Cropland"))
    return _answer(spark, base, p, "submission_layout")


def cropland_map(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """Class and probability of every observed site, with its position."""
    sites = _sites(spark, base)
    fitted, _ = final_model(spark, base, params, _training(spark, base, sites))
    scored = model.score(fitted, sites, keep=("ID", "lat", "lon"))
    return scored.select("ID", "lat", "lon", "probability", F.col("prediction").alias("Cropland"))


def share_by_region(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Sites and cropland sites per region; a region without sites has counts of 0 and a NULL share."""
    counts = sites.groupBy("region_id").agg(F.count(F.lit(1)).alias("n_sites"), F.sum("Cropland").cast("bigint").alias("n_cropland"))
    filled = regions.select("region_id").join(counts, "region_id", "left").fillna(0, ["n_sites", "n_cropland"])
    return filled.withColumn("share", F.when(F.col("n_sites") > 0, F.col("n_cropland") / F.col("n_sites")))


def cropland_share_by_region(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """Share of mapped sites predicted cropland inside each survey region's box."""
    m = cropland_map(spark, base, params).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    regions = tables.survey_regions(tables.read_table(spark, base, "survey_regions"))
    inside = F.col("lat").between(F.col("min_lat"), F.col("max_lat")) & F.col("lon").between(F.col("min_lon"), F.col("max_lon"))
    # The region table holds one box per survey area, a fixed handful of rows.
    return share_by_region(m.join(F.broadcast(regions), inside), regions)


# Rule metrics ------------------------------------------------------------------------------------

def _rule_scores(spark: SparkSession, base: str) -> DataFrame:
    """NDVI amplitude and label of every site with both, from one aggregation of the optical rows."""
    sites = cut_lineage(agg.ndvi_range(_optical(spark, base)))
    labels = nearest_point(sites.select("ID", "lat", "lon"), _points(spark, base))
    return (
        sites.join(labels, "ID")
        .where(F.col("NDVI_amplitude").isNotNull() & F.col("Cropland").isNotNull())
        .select(
            "ID", "region_id", F.col("NDVI_amplitude").alias("score"), F.col("Cropland").alias("label"),
            (F.col("NDVI_amplitude") > 0.3).cast("int").alias("prediction"),
        )
    )


RULE_COLUMNS = ["tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "roc_auc"]


def amplitude_rule_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the NDVI-amplitude rule against survey labels over all sites."""
    return metrics.classification_metrics(_rule_scores(spark, base)).select(*RULE_COLUMNS)


def rule_metrics_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the NDVI-amplitude rule per survey region."""
    return metrics.classification_metrics(_rule_scores(spark, base), ["region_id"]).select("region_id", *RULE_COLUMNS)


def rule_metric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population deviation of each rule metric across regions."""
    return metrics.metric_summary(rule_metrics_by_region(spark, base), list(metrics.METRICS), "n_groups")


# Approximate variants ----------------------------------------------------------------------------

def approx_site_percentiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per-site percentiles from mergeable fixed-size sketches (rank error about 1/accuracy)."""
    return agg.approx_site_percentiles(_optical(spark, base), accuracy=accuracy)


def approx_sites_per_month(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sites and exact rows per sensor and month."""
    def one(df: DataFrame, sensor: str) -> DataFrame:
        d = parse_iso_date("date")
        return (
            df.where(F.col("ID").isNotNull() & d.isNotNull())
            .groupBy(F.trunc(d, "month").alias("month"))
            .agg(F.approx_count_distinct("ID", rsd).alias("n_sites"), F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(sensor).alias("sensor"), "month", "n_sites", "n_rows")
        )
    return one(_optical(spark, base), "optical").unionByName(one(_radar(spark, base), "radar"))


def approx_nearest_label(spark: SparkSession, base: str, rel_slack: float = 0.1, abs_slack: float = 1e-4) -> DataFrame:
    """A survey point at most 10% (plus 1e-4 degrees) farther than the nearest one, per site."""
    o = _optical(spark, base)
    return nearest_point(agg.site_centroids(o), _points(spark, base), rel_slack=rel_slack, abs_slack=abs_slack).select(
        "ID", "point_id", "Cropland", "distance"
    )


# Incremental refresh and exports -------------------------------------------------------------------

def refresh_site_features(spark: SparkSession, base: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Build the site table from rows loaded before ``cutoff``, then fold in the later rows."""
    path = _output(spark, base, "tables", "site_features_store")
    o, r = _optical(spark, base), _radar(spark, base)
    before = F.col("ingested_at") < F.to_timestamp(F.lit(cutoff))
    feature_store.replace(spark, site_features(o.where(before), r.where(before)), path)
    refresh.refresh_features(spark, o, r, path, since=cutoff)
    return feature_store.read(spark, path).select("ID", *FEATURES)


def site_feature_drift(spark: SparkSession, base: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Per site with rows loaded at or after ``cutoff``: how far its features moved because of them."""
    return refresh.feature_drift(_optical(spark, base), _radar(spark, base), since=cutoff)


def feature_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Export the site feature table as CSV with a header and read it back by column name."""
    path = _output(spark, base, "exports", "site_features_csv")
    tables.write_table(site_features(_optical(spark, base), _radar(spark, base)), path, fmt="csv")
    return tables.read_feature_csv(spark, path)


# Whole jobs ---------------------------------------------------------------------------------------

def build_feature_tables(spark: SparkSession, base: str) -> DataFrame:
    """Write the training and scoring tables in one run and report their row counts."""
    o, r, p, q = _optical(spark, base), _radar(spark, base), _points(spark, base), _requests(spark, base)
    train_path = _output(spark, base, "tables", "training_features")
    score_path = _output(spark, base, "tables", "scoring_features")
    tables.write_table(datasets.training_table(o, r, p), train_path, fmt="csv")
    tables.write_table(datasets.scoring_table(o, r, q), score_path, fmt="csv")
    train = tables.read_feature_csv(spark, train_path, with_label=True)
    scoring = tables.read_feature_csv(spark, score_path)
    incomplete = F.count(F.when(null_feature_count() > 0, F.lit(1)))
    return train.agg(
        F.lit("training").alias("table"), F.count(F.lit(1)).alias("n_rows"), incomplete.alias("n_incomplete"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("n_label_1"),
    ).unionByName(
        scoring.agg(
            F.lit("scoring").alias("table"), F.count(F.lit(1)).alias("n_rows"), incomplete.alias("n_incomplete"),
            F.lit(None).cast("bigint").alias("n_label_1"),
        )
    )


def train_and_evaluate(
    spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams(), k: int = 5
) -> DataFrame:
    """Cross-validate in ``k`` folds, fit and save the final model, rank features by SHAP; return the CV summary."""
    train = _training(spark, base)
    folded = model.prepared_training(train, k)
    # The final fit does not depend on the fold fits, so it runs alongside them.
    with ThreadPoolExecutor(max_workers=1) as pool:
        final = pool.submit(final_model, spark, base, params, train)
        oof = cut_lineage(model.out_of_fold(spark, folded, params, k)).withColumnRenamed("probability", "score")
        per_fold = metrics.classification_metrics(oof, ["fold"]).select("fold", "accuracy", "f1", "recall", "precision", "roc_auc")
        report = _output(spark, base, "reports", f"{model.settings_key(params)}-{k}")
        per_fold.write.mode("overwrite").parquet(f"{report}/cv_fold_metrics")
        _, path = final.result()
    ranking = explain.shap_importance(explain.shap_values(spark, train, path))
    ranking.write.mode("overwrite").parquet(f"{report}/shap_importance")
    per_fold = spark.read.parquet(f"{report}/cv_fold_metrics")
    return metrics.metric_summary(per_fold, ["accuracy", "f1", "recall", "precision", "roc_auc"], "n_folds")


def end_to_end_predictions(spark: SparkSession, base: str, params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """Raw observations and survey points to the written answer, resuming at the last finished stage."""
    run = stages.Run(spark, work_path(spark, "runs", stages.run_key(spark, base, params)))
    o, r, p, q = _optical(spark, base), _radar(spark, base), _points(spark, base), _requests(spark, base)
    train = run.table("training_features", lambda: datasets.training_table(o, r, p))
    scoring = run.table("scoring_features", lambda: datasets.scoring_table(o, r, q))
    with ThreadPoolExecutor(max_workers=1) as pool:
        final = pool.submit(model.fit_or_load, spark, model.with_class_weight(train, model.class_balance(train)), params, "final")
        run.table("cv_fold_metrics", lambda: metrics.classification_metrics(
            model.out_of_fold(spark, model.prepared_training(train), params).withColumnRenamed("probability", "score"), ["fold"]
        ).select("fold", "accuracy", "f1", "recall", "precision", "roc_auc"))
        fitted, _ = final.result()
    template = tables.answer_template(tables.read_table(spark, base, "answer_template"))

    def answer() -> DataFrame:
        scored = model.score(fitted, scoring, keep=("ID",)).select("ID", F.col("prediction").alias("Cropland"))
        return submission.align_to_template(template, scored)

    out = run.table("answer", answer)
    path = run.path("answer_csv")
    if not run.done("answer_csv"):
        submission.write_answer(out, path)
        run.mark("answer_csv")
    return tables.read_csv_by_name(spark, path, dict(out.dtypes), multiline=True, missing=())
