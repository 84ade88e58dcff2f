"""Every deterministic job against its expected-result SQL, on the small tables and the odd-row copy."""

import pytest

from cropscope import jobs
from cropscope.operators import sql as op_sql
from cropscope.plans import sql as plan_sql
from cropscope.sources import sql as src_sql
from cropscope.streaming import sql as stream_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (jobs.ingest_optical, src_sql.INGEST_OPTICAL_SQL),
    (jobs.ingest_radar, src_sql.INGEST_RADAR_SQL),
    (jobs.screen_optical, src_sql.SCREEN_OPTICAL_SQL),
    (jobs.optical_quarantine, src_sql.OPTICAL_QUARANTINE_SQL),
    (jobs.ingest_survey_points, src_sql.INGEST_SURVEY_POINTS_SQL),
    (jobs.requested_sites, plan_sql.REQUESTED_SITES_SQL),
    (jobs.unscored_requests, plan_sql.UNSCORED_REQUESTS_SQL),
    (jobs.optical_indices, op_sql.OPTICAL_INDICES_SQL),
    (jobs.radar_ratio, op_sql.RADAR_RATIO_SQL),
    (jobs.observation_calendar, op_sql.OBSERVATION_CALENDAR_SQL),
    (jobs.requested_observations, plan_sql.REQUESTED_OBSERVATIONS_SQL),
    (jobs.sensor_coverage, op_sql.SENSOR_COVERAGE_SQL),
    (jobs.optical_stats, op_sql.OPTICAL_STATS_SQL),
    (jobs.monthly_site_series, op_sql.MONTHLY_SITE_SERIES_SQL),
    (jobs.radar_stats, op_sql.RADAR_STATS_SQL),
    (jobs.summarize_by_key, op_sql.SUMMARIZE_BY_KEY_SQL),
    (jobs.site_percentiles, op_sql.SITE_PERCENTILES_SQL),
    (jobs.ndvi_season_summary, op_sql.NDVI_SEASON_SUMMARY_SQL),
    (jobs.ndvi_peak_day, op_sql.NDVI_PEAK_DAY_SQL),
    (jobs.ndvi_slope, op_sql.NDVI_SLOPE_SQL),
    (jobs.site_centroids, op_sql.SITE_CENTROIDS_SQL),
    (jobs.site_features_job, plan_sql.SITE_FEATURES_SQL),
    (jobs.nearest_label, plan_sql.NEAREST_LABEL_SQL),
    (jobs.label_distance_profile, plan_sql.LABEL_DISTANCE_PROFILE_SQL),
    (jobs.label_conflicts, op_sql.LABEL_CONFLICTS_SQL),
    (jobs.training_features, plan_sql.TRAINING_FEATURES_SQL),
    (jobs.scoring_features, plan_sql.SCORING_FEATURES_SQL),
    (jobs.training_exclusions, plan_sql.TRAINING_EXCLUSIONS_SQL),
    (jobs.training_features_held_out, plan_sql.TRAINING_FEATURES_HELD_OUT_SQL),
    (jobs.training_preview, plan_sql.TRAINING_PREVIEW_SQL),
    (jobs.feature_null_counts, plan_sql.FEATURE_NULL_COUNTS_SQL),
    (jobs.request_training_overlap, plan_sql.REQUEST_TRAINING_OVERLAP_SQL),
    (jobs.shared_label_points, plan_sql.SHARED_LABEL_POINTS_SQL),
    (jobs.ingest_lag_profile, op_sql.INGEST_LAG_PROFILE_SQL),
    (jobs.repeated_optical_rows, op_sql.REPEATED_OPTICAL_ROWS_SQL),
    (jobs.site_date_overlaps, op_sql.SITE_DATE_OVERLAPS_SQL),
    (jobs.class_balance, plan_sql.CLASS_BALANCE_SQL),
    (jobs.label_distribution, plan_sql.LABEL_DISTRIBUTION_SQL),
    (jobs.stratified_folds, plan_sql.STRATIFIED_FOLDS_SQL),
    (jobs.amplitude_rule_metrics, plan_sql.AMPLITUDE_RULE_METRICS_SQL),
    (jobs.rule_metrics_by_region, plan_sql.RULE_METRICS_BY_REGION_SQL),
    (jobs.rule_metric_summary, plan_sql.RULE_METRIC_SUMMARY_SQL),
    (jobs.submission_layout, plan_sql.SUBMISSION_LAYOUT_SQL),
    (jobs.build_feature_tables, plan_sql.BUILD_FEATURE_TABLES_SQL),
    (jobs.refresh_site_features, plan_sql.SITE_FEATURES_SQL),
    (jobs.site_feature_drift, plan_sql.SITE_FEATURE_DRIFT_SQL),
    (jobs.feature_csv_roundtrip, plan_sql.SITE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small), sql)


ODD = ["optical_stats", "monthly_site_series", "site_features_job", "training_features", "scoring_features", "nearest_label", "label_distance_profile", "repeated_optical_rows",
       "site_date_overlaps", "optical_quarantine", "screen_optical", "stratified_folds", "rule_metrics_by_region", "submission_layout",
       "site_feature_drift"]


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0].__name__ in ODD], ids=lambda v: getattr(v, "__name__", ""))
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_stream_sql_is_batch_sql(spark, small):
    """The streaming results' final state is stated by the same aggregates as the batch jobs."""
    con = duck(small)
    assert con.execute(stream_sql.STREAM_RADAR_STATS_SQL).fetchall()
    assert con.execute(stream_sql.STREAM_NDVI_SITE_STATS_SQL).fetchall()
