"""Expected-result SQL (DuckDB dialect) for the ingest jobs, over the raw tables as views."""

from cropscope.operators.sql import BAND_NAMES, _clean

VALID_DATE = "regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL"

INGEST_OPTICAL_SQL = f"""
SELECT ID, CAST(date AS DATE) AS date, {_clean("translated_lat")}, {_clean("translated_lon")},
  {", ".join(_clean(b) for b in BAND_NAMES)}, scene, ingested_at
FROM optical_obs WHERE ID IS NOT NULL AND {VALID_DATE}
"""

# Bands on one scale, and whether a row shows the ground. greatest() skips NULLs.
_SCALED = ", ".join(f"CASE WHEN rescaled THEN {b} * 10000 ELSE {b} END AS {b}" for b in BAND_NAMES)
SCREEN_OPTICAL_SQL = f"""
WITH typed AS ({INGEST_OPTICAL_SQL}),
marked AS (SELECT *, coalesce(greatest({", ".join(BAND_NAMES)}) > 0 AND greatest({", ".join(BAND_NAMES)}) < 10, false) AS rescaled FROM typed),
scaled AS (SELECT ID, date, translated_lat, translated_lon, {_SCALED}, scene, ingested_at, rescaled FROM marked)
SELECT *, CASE
  WHEN coalesce(greatest({", ".join(BAND_NAMES)}), 0) <= 0 THEN 'no_data'
  WHEN B3 IS NULL OR B4 IS NULL OR B11 IS NULL THEN 'unknown'
  WHEN (B3 - B11) / (B3 + B11 + 1e-6) > 0.4 AND B3 > 1000 THEN 'snow'
  WHEN B4 > 2500 THEN 'cloud' ELSE 'clear' END AS quality
FROM scaled
"""

INGEST_RADAR_SQL = f"""
SELECT ID, CAST(date AS DATE) AS date, {_clean("translated_lat")}, {_clean("translated_lon")},
  {_clean("VH")}, {_clean("VV")}, orbit, ingested_at
FROM radar_obs WHERE ID IS NOT NULL AND {VALID_DATE}
"""

OPTICAL_QUARANTINE_SQL = f"""
SELECT CASE WHEN ID IS NULL THEN 'null_id' ELSE 'bad_date' END AS reason, ID, date, scene, ingested_at
FROM optical_obs WHERE ID IS NULL OR date IS NULL OR NOT ({VALID_DATE})
"""

# Survey points of both regions, deleted records skipped, coordinates from the point geometry.
SURVEY_POINTS_CTE = """
points AS (
  SELECT p.point_id, r.region_id, p.record_no, p.Cropland,
    CASE WHEN isnan(p.geometry.y) THEN NULL ELSE p.geometry.y END AS lat,
    CASE WHEN isnan(p.geometry.x) THEN NULL ELSE p.geometry.x END AS lon
  FROM survey_points p LEFT JOIN survey_regions r ON p.source_file = r.source_file
  WHERE NOT p.deleted
)"""

INGEST_SURVEY_POINTS_SQL = f"""
WITH {SURVEY_POINTS_CTE}
SELECT point_id, region_id, record_no, Cropland, lat, lon FROM points
"""
