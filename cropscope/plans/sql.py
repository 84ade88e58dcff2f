"""Expected-result SQL (DuckDB dialect) for the feature, dataset and rule-metric jobs.

The queries are built from shared fragments so every one spells out the same definitions of
the 41 features and of the nearest-point label. Pairs of sites and points are enumerated here
because this is a statement of the answer for tests, not a plan for large data.
"""

from cropscope.operators.sql import (
    GREEN_COUNT_EXPR,
    NDVI_SLOPE_EXPR,
    OPTICAL_CTE,
    PEAK_DATE_EXPR,
    RADAR_CTE,
)
from cropscope.plans.features import FEATURES
from cropscope.plans.refresh import REFRESH_CUTOFF
from cropscope.sources.sql import SURVEY_POINTS_CTE

RADAR_FEATURES = [f for f in FEATURES if f.startswith(("VH_", "VV_"))]


def _optical_feature_expr(f: str) -> str:
    col, _, stat = f.rpartition("_")
    if f == "NDVI_slope":
        return NDVI_SLOPE_EXPR
    if f == "NDVI_amplitude":
        return "max(NDVI) - min(NDVI)"
    if f == "NDVI_green_count":
        return GREEN_COUNT_EXPR
    if f == "NDVI_max_doy":
        return f"CAST(dayofyear({PEAK_DATE_EXPR}) AS INTEGER)"
    if stat.startswith("p"):
        q = {"p10": "0.1", "p25": "0.25", "p75": "0.75", "p90": "0.9"}[stat]
        return f"quantile_cont({col}, {q})"
    return {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}[stat] + f"({col})"


def site_features_cte(optical_where: str = "TRUE", radar_where: str = "TRUE", name: str = "site_features",
                      sources: bool = True) -> str:
    """CTEs ending in ``name``: the 41 features of sites whose rows pass the filters.

    With ``sources`` the cleaned ``optical`` and ``radar`` row CTEs come first; leave it off to
    add a second feature build to a query that already has them.
    """
    o_cols = ",\n    ".join(f"{_optical_feature_expr(f)} AS {f}" for f in FEATURES if f not in RADAR_FEATURES)
    r_cols = ",\n    ".join(f"{_optical_feature_expr(f)} AS {f}" for f in RADAR_FEATURES)
    sel = ", ".join(f"r.{f}" if f in RADAR_FEATURES else f"o.{f}" for f in FEATURES)
    head = f"{OPTICAL_CTE},\n{RADAR_CTE},\n" if sources else ""
    return f"""{head}{name}_o AS (
  SELECT ID,
    {o_cols}
  FROM optical WHERE ID IS NOT NULL AND ({optical_where}) GROUP BY ID
),
{name}_r AS (
  SELECT ID,
    {r_cols}
  FROM radar WHERE ID IS NOT NULL AND ({radar_where}) GROUP BY ID
),
{name} AS (
  SELECT coalesce(o.ID, r.ID) AS ID, {sel}
  FROM {name}_o o FULL OUTER JOIN {name}_r r ON o.ID = r.ID
)"""


# Nearest survey point to each site's mean optical position; ties by region, record, point.
NEAREST_CTE = f"""{SURVEY_POINTS_CTE},
centroids AS (
  SELECT ID, avg(translated_lat) AS lat, avg(translated_lon) AS lon FROM optical WHERE ID IS NOT NULL GROUP BY ID
),
nearest AS (
  SELECT c.ID, p.point_id, p.region_id, p.Cropland,
    (c.lat - p.lat) * (c.lat - p.lat) + (c.lon - p.lon) * (c.lon - p.lon) AS d2
  FROM centroids c, points p
  WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.ID ORDER BY d2, p.region_id, p.record_no, p.point_id) = 1
)"""

FEATURE_LIST = ", ".join(FEATURES)
ALL_PRESENT = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
NULL_COUNT = " + ".join(f"CAST({f} IS NULL AS INTEGER)" for f in FEATURES)

SITE_FEATURES_SQL = f"""
WITH {site_features_cte()}
SELECT * FROM site_features
"""

NEAREST_LABEL_SQL = f"""
WITH {OPTICAL_CTE}, {NEAREST_CTE}
SELECT ID, point_id, Cropland, sqrt(d2) AS distance FROM nearest
"""

LABEL_DISTANCE_PROFILE_SQL = f"""
WITH {OPTICAL_CTE}, {NEAREST_CTE}
SELECT g.region_id, count(n.ID) AS n_sites, count(n.ID) FILTER (WHERE sqrt(n.d2) <= 1e-2) AS n_within,
  min(sqrt(n.d2)) AS distance_min,
  {", ".join(f"quantile_cont(sqrt(n.d2), {p / 100}) AS distance_p{p}" for p in (10, 25, 50, 75, 90, 95, 99))},
  max(sqrt(n.d2)) AS distance_max
FROM survey_regions g LEFT JOIN nearest n ON n.region_id = g.region_id GROUP BY g.region_id
"""

TRAINING_CTE = f"""{site_features_cte()}, {NEAREST_CTE},
training AS (
  SELECT f.*, n.Cropland AS label, sqrt(n.d2) AS label_distance, n.point_id
  FROM site_features f JOIN nearest n ON f.ID = n.ID
  WHERE n.Cropland IS NOT NULL AND {ALL_PRESENT}
)"""

TRAINING_FEATURES_SQL = f"""
WITH {TRAINING_CTE}
SELECT ID, {FEATURE_LIST}, label FROM training
"""

TRAINING_PREVIEW_SQL = f"""
WITH {TRAINING_CTE}
SELECT ID, {FEATURE_LIST}, label FROM training ORDER BY ID LIMIT 5
"""

REQUESTED_IDS = "ID IN (SELECT ID FROM score_requests)"

SCORING_FEATURES_SQL = f"""
WITH {site_features_cte(REQUESTED_IDS, REQUESTED_IDS)}
SELECT * FROM site_features
"""

TRAINING_FEATURES_HELD_OUT_SQL = f"""
WITH {TRAINING_CTE}
SELECT ID, {FEATURE_LIST}, label, label_distance FROM training
WHERE ID NOT IN (SELECT ID FROM score_requests) AND label_distance <= 0.01
"""

TRAINING_EXCLUSIONS_SQL = f"""
WITH {site_features_cte()}, {NEAREST_CTE},
judged AS (
  SELECT f.ID, {NULL_COUNT} AS n_null_features,
    CASE WHEN c.ID IS NULL THEN 'radar_only'
         WHEN c.lat IS NULL OR c.lon IS NULL THEN 'no_position'
         WHEN n.Cropland IS NULL THEN 'no_label'
         WHEN {NULL_COUNT} > 0 THEN 'incomplete' END AS reason
  FROM site_features f LEFT JOIN centroids c ON f.ID = c.ID LEFT JOIN nearest n ON f.ID = n.ID
)
SELECT ID, reason, n_null_features FROM judged WHERE reason IS NOT NULL
"""

FEATURE_NULL_COUNTS_SQL = f"""
WITH {site_features_cte(REQUESTED_IDS, REQUESTED_IDS)},
long AS (
  UNPIVOT (SELECT {", ".join(f"CAST({f} IS NULL AS INTEGER) AS {f}" for f in FEATURES)} FROM site_features)
  ON {FEATURE_LIST} INTO NAME feature VALUE is_null
),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{f}', {i + 1})" for i, f in enumerate(FEATURES))}) AS t(feature, position))
SELECT l.feature, CAST(p.position AS INTEGER) AS position, CAST(sum(is_null) AS BIGINT) AS n_null,
  (SELECT count(*) FROM site_features) AS n_rows
FROM long l JOIN pos p ON l.feature = p.feature GROUP BY l.feature, p.position
"""

REQUESTED_SITES_SQL = """
SELECT ID, count(*) AS n_requests, min(requested_at) AS first_requested_at FROM score_requests GROUP BY ID
"""

UNSCORED_REQUESTS_SQL = """
SELECT ID, count(*) AS n_requests FROM score_requests
WHERE ID NOT IN (SELECT ID FROM optical_obs WHERE ID IS NOT NULL)
  AND ID NOT IN (SELECT ID FROM radar_obs WHERE ID IS NOT NULL)
GROUP BY ID
"""

REQUESTED_OBSERVATIONS_SQL = f"""
WITH {OPTICAL_CTE}, {RADAR_CTE}
SELECT 'optical' AS sensor, ID, date, ingested_at, NDVI, CAST(NULL AS DOUBLE) AS VH_VV_ratio
FROM optical WHERE {REQUESTED_IDS}
UNION ALL
SELECT 'radar' AS sensor, ID, date, ingested_at, CAST(NULL AS DOUBLE) AS NDVI, VH_VV_ratio
FROM radar WHERE {REQUESTED_IDS}
"""

REQUEST_TRAINING_OVERLAP_SQL = f"""
WITH {TRAINING_CTE}
SELECT t.ID, t.label, count(*) AS n_requests FROM training t JOIN score_requests r ON t.ID = r.ID GROUP BY t.ID, t.label
"""

SHARED_LABEL_POINTS_SQL = f"""
WITH {TRAINING_CTE}
SELECT point_id, any_value(label) AS Cropland, count(*) AS n_sites, max(label_distance) AS max_distance
FROM training GROUP BY point_id HAVING count(*) >= 2
"""

CLASS_BALANCE_SQL = f"""
WITH {TRAINING_CTE},
c AS (SELECT count(CASE WHEN label = 1 THEN 1 END) AS n_pos, count(CASE WHEN label = 0 THEN 1 END) AS n_neg FROM training)
SELECT n_pos, n_neg, CASE WHEN n_pos = 0 THEN 1e0 ELSE n_neg / n_pos END AS weight FROM c
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH {TRAINING_CTE}
SELECT label, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS rank
FROM training GROUP BY label
"""

STRATIFIED_FOLDS_SQL = f"""
WITH {TRAINING_CTE}
SELECT ID, label,
  CAST((row_number() OVER (PARTITION BY label ORDER BY md5('42:' || ID), ID) - 1) % 5 AS INTEGER) AS fold
FROM training
"""

# Stand-in scores for rule metrics: NDVI amplitude against the nearest point's label.
RULE_CTE = f"""{site_features_cte()}, {NEAREST_CTE},
scored AS (
  SELECT f.ID, n.region_id, f.NDVI_amplitude AS score, n.Cropland AS label,
    CASE WHEN f.NDVI_amplitude > 3e-1 THEN 1 ELSE 0 END AS pred
  FROM site_features f JOIN nearest n ON f.ID = n.ID
  WHERE f.NDVI_amplitude IS NOT NULL AND n.Cropland IS NOT NULL
)"""


def rule_metrics_sql(group: str | None) -> str:
    """Confusion counts, ratios and exact ROC AUC of the amplitude rule, per ``group`` or overall."""
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    on = f"USING ({group})" if group else "ON TRUE"
    return f"""
WITH {RULE_CTE},
conf AS (
  SELECT {g}
    count(CASE WHEN label = 1 AND pred = 1 THEN 1 END) AS tp, count(CASE WHEN label = 0 AND pred = 1 THEN 1 END) AS fp,
    count(CASE WHEN label = 1 AND pred = 0 THEN 1 END) AS fn, count(CASE WHEN label = 0 AND pred = 0 THEN 1 END) AS tn
  FROM scored {"GROUP BY " + group if group else ""}
),
per_score AS (
  SELECT {g} score, count(CASE WHEN label = 1 THEN 1 END) AS pos, count(CASE WHEN label = 0 THEN 1 END) AS neg
  FROM scored GROUP BY {g} score
),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER ({part}ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
),
auc AS (
  SELECT {g} sum(pos * (below + neg / 2e0)) AS s, sum(pos) AS p, sum(neg) AS n FROM ranked {"GROUP BY " + group if group else ""}
)
SELECT {g} tp, fp, fn, tn,
  (tp + tn) / (tp + fp + fn + tn) AS accuracy,
  coalesce((tp / nullif(tp + fp, 0)), 0e0) AS precision,
  coalesce((tp / nullif(tp + fn, 0)), 0e0) AS recall,
  coalesce((2 * tp / nullif(2 * tp + fp + fn, 0)), 0e0) AS f1,
  CASE WHEN p > 0 AND n > 0 THEN s / (p * n) END AS roc_auc
FROM conf JOIN auc {on}
"""


AMPLITUDE_RULE_METRICS_SQL = rule_metrics_sql(None)
RULE_METRICS_BY_REGION_SQL = rule_metrics_sql("region_id")

RULE_METRIC_SUMMARY_SQL = f"""
WITH m AS ({RULE_METRICS_BY_REGION_SQL}),
long AS (UNPIVOT m ON accuracy, precision, recall, f1, roc_auc INTO NAME metric VALUE v)
SELECT k.metric, avg(v) AS mean, stddev_pop(v) AS std, CAST(count(v) AS INTEGER) AS n_groups
FROM (VALUES ('accuracy'), ('precision'), ('recall'), ('f1'), ('roc_auc')) AS k(metric)
LEFT JOIN long ON k.metric = long.metric GROUP BY k.metric
"""

SUBMISSION_LAYOUT_SQL = f"""
WITH {site_features_cte(REQUESTED_IDS, REQUESTED_IDS)}
SELECT f.ID, t.note, CASE WHEN f.NDVI_amplitude > 3e-1 THEN 1 ELSE 0 END AS Cropland
FROM site_features f LEFT JOIN answer_template t ON f.ID = t.ID
"""

BUILD_FEATURE_TABLES_SQL = f"""
WITH {TRAINING_CTE},
scoring AS (SELECT * FROM site_features WHERE {REQUESTED_IDS})
SELECT 'training' AS "table", count(*) AS n_rows, CAST(0 AS BIGINT) AS n_incomplete,
  count(CASE WHEN label = 1 THEN 1 END) AS n_label_1 FROM training
UNION ALL
SELECT 'scoring', count(*), count(CASE WHEN NOT ({ALL_PRESENT}) THEN 1 END), CAST(NULL AS BIGINT) FROM scoring
"""


def site_feature_drift_sql(cutoff: str) -> str:
    """Late sites' feature change between the build before ``cutoff`` and the build with all rows."""
    late = f"ingested_at >= TIMESTAMP '{cutoff}'"
    early = f"ingested_at < TIMESTAMP '{cutoff}'"

    def rel(f: str) -> str:
        b, a = f"CAST(b.{f} AS DOUBLE)", f"CAST(a.{f} AS DOUBLE)"
        return (f"CASE WHEN {b} IS NULL OR {a} IS NULL THEN NULL WHEN greatest(abs({b}), abs({a})) = 0 THEN 0.0 "
                f"ELSE abs({a} - {b}) / greatest(abs({b}), abs({a})) END")

    rels = ",\n    ".join(f"{rel(f)} AS rel_{f}" for f in FEATURES)
    flags = ",\n    ".join(f"CAST((b.{f} IS NULL) <> (a.{f} IS NULL) AS INTEGER) AS moved_{f}" for f in FEATURES)
    changed = " + ".join(f"CASE WHEN moved_{f} = 1 OR rel_{f} > 1e-9 THEN 1 ELSE 0 END" for f in FEATURES)
    top = "greatest(" + ", ".join(f"rel_{f}" for f in FEATURES) + ")"
    first = " ".join(f"WHEN rel_{f} = {top} THEN '{f}'" for f in FEATURES)
    return f"""
WITH {site_features_cte(name="after_rows")},
{site_features_cte(early, early, name="before_rows", sources=False)},
late AS (
  SELECT ID, CAST(sum(o) AS BIGINT) AS new_optical_rows, CAST(sum(r) AS BIGINT) AS new_radar_rows FROM (
    SELECT ID, 1 AS o, 0 AS r FROM optical WHERE ID IS NOT NULL AND {late}
    UNION ALL
    SELECT ID, 0 AS o, 1 AS r FROM radar WHERE ID IS NOT NULL AND {late}
  ) GROUP BY ID
),
compared AS (
  SELECT l.ID, l.new_optical_rows, l.new_radar_rows, b.ID IS NULL AS new_site,
    {rels},
    {flags}
  FROM late l LEFT JOIN after_rows a ON a.ID = l.ID LEFT JOIN before_rows b ON b.ID = l.ID
)
SELECT ID, new_optical_rows, new_radar_rows, new_site,
  CAST({changed} AS INTEGER) AS changed_features,
  {top} AS max_rel_change,
  CASE WHEN {top} > 0 THEN CASE {first} END END AS most_moved_feature
FROM compared
"""


SITE_FEATURE_DRIFT_SQL = site_feature_drift_sql(REFRESH_CUTOFF)
