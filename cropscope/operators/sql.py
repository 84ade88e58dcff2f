"""Expected-result SQL (DuckDB dialect) stating what the row-level and per-site operators return.

Each constant is a complete query over the raw tables registered as views under their own
names. Tests run them in DuckDB and compare with the Spark jobs. Shared common table
expressions are kept as fragments so every query spells out the same cleaning rules.
"""

BAND_NAMES = ["B2", "B3", "B4", "B5", "B6", "B7", "B8", "B8A", "B11", "B12"]


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Optical rows with NaN as NULL, the parsed date and the eight indices.
OPTICAL_CTE = f"""
optical_clean AS (
  SELECT ID, date, scene, ingested_at,
    {_clean("translated_lat")}, {_clean("translated_lon")},
    {", ".join(_clean(b) for b in BAND_NAMES)},
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(date AS DATE) END AS obs_date
  FROM optical_obs
),
optical AS (
  SELECT *,
    (B8 - B4) / nullif(B8 + B4 + 1e-6, 0) AS NDVI,
    (B8 - B11) / nullif(B8 + B11 + 1e-6, 0) AS NDWI,
    15e-1 * (B8 - B4) / nullif(B8 + B4 + 5e-1 + 1e-6, 0) AS SAVI,
    25e-1 * (B8 - B4) / nullif(B8 + 6e0 * B4 - 75e-1 * B2 + 1e0 + 1e-6, 0) AS EVI,
    (B3 - B11) / nullif(B3 + B11 + 1e-6, 0) AS NDSI,
    B4 / nullif(B3 + 1e-6, 0) AS B4_B3,
    B3 / nullif(B2 + 1e-6, 0) AS B3_B2,
    B11 / nullif(B12 + 1e-6, 0) AS B11_B12
  FROM optical_clean
)"""

# Radar rows with NaN as NULL and the backscatter ratio.
RADAR_CTE = f"""
radar AS (
  SELECT ID, date, orbit, ingested_at, {_clean("translated_lat")}, {_clean("translated_lon")},
    {_clean("VH")}, {_clean("VV")},
    CASE WHEN isnan(VH) OR isnan(VV) THEN NULL ELSE VH / nullif(VV + 1e-6, 0) END AS VH_VV_ratio
  FROM radar_obs
)"""

OPTICAL_INDICES_SQL = f"""
WITH {OPTICAL_CTE}
SELECT ID, date, scene, ingested_at, NDVI, NDWI, SAVI, EVI, NDSI, B4_B3, B3_B2, B11_B12 FROM optical
"""

RADAR_RATIO_SQL = f"""
WITH {RADAR_CTE}
SELECT ID, date, orbit, ingested_at, VH, VV, VH_VV_ratio FROM radar
"""


def _four(c: str) -> str:
    return (f"avg({c}) AS {c}_mean, stddev_samp({c}) AS {c}_std, "
            f"min({c}) AS {c}_min, max({c}) AS {c}_max")


RADAR_STATS_SQL = f"""
WITH {RADAR_CTE}
SELECT ID, {_four("VH")}, {_four("VV")}, {_four("VH_VV_ratio")}
FROM radar WHERE ID IS NOT NULL GROUP BY ID
"""

SUMMARIZE_BY_KEY_SQL = f"""
WITH {OPTICAL_CTE}
SELECT ID, {", ".join(_four(b) for b in BAND_NAMES)}
FROM optical WHERE ID IS NOT NULL GROUP BY ID
"""

INDEX_NAMES = ["NDVI", "NDWI", "SAVI", "EVI", "NDSI", "B4_B3", "B3_B2", "B11_B12"]

OPTICAL_STATS_SQL = f"""
WITH {OPTICAL_CTE}
SELECT ID, {", ".join(_four(c) for c in BAND_NAMES + INDEX_NAMES)}
FROM optical WHERE ID IS NOT NULL GROUP BY ID
"""

# Every site in every month; bands of the month's greenest row, ties to the earliest date, then lower bands.
MONTHLY_SITE_SERIES_SQL = f"""
WITH {OPTICAL_CTE}, {RADAR_CTE},
radar_dated AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(date AS DATE) END AS obs_date FROM radar
),
dates AS (SELECT obs_date FROM optical UNION ALL SELECT obs_date FROM radar_dated),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(obs_date)), date_trunc('month', max(obs_date)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM dates
),
sites AS (SELECT ID FROM optical WHERE ID IS NOT NULL UNION SELECT ID FROM radar WHERE ID IS NOT NULL),
o AS (
  SELECT ID, CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) OVER (PARTITION BY ID, date_trunc('month', obs_date)) AS n,
    {", ".join(f"CASE WHEN NDVI IS NOT NULL THEN {b} END AS {b}" for b in BAND_NAMES)}, NDVI
  FROM optical WHERE ID IS NOT NULL AND obs_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ID, date_trunc('month', obs_date)
    ORDER BY NDVI DESC NULLS LAST, obs_date, {", ".join(f"{b} NULLS FIRST" for b in BAND_NAMES)}) = 1
),
r AS (
  SELECT ID, CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) AS n, avg(VH) AS VH, avg(VV) AS VV
  FROM radar_dated WHERE ID IS NOT NULL AND obs_date IS NOT NULL GROUP BY ALL
)
SELECT s.ID, m.month, coalesce(o.n, 0) AS n_optical, {", ".join(f"o.{b}" for b in BAND_NAMES)}, o.NDVI,
  coalesce(r.n, 0) AS n_radar, r.VH, r.VV
FROM sites s CROSS JOIN months m
LEFT JOIN o ON o.ID = s.ID AND o.month = m.month
LEFT JOIN r ON r.ID = s.ID AND r.month = m.month
"""

PERCENTILE_LEVELS = [("p10", 1), ("p25", 2), ("p75", 3), ("p90", 4)]


def _pcts(c: str) -> str:
    lst = f"quantile_cont({c}, [0.1, 0.25, 0.75, 0.9])"
    return ", ".join(f"{lst}[{i}] AS {c}_{n}" for n, i in PERCENTILE_LEVELS)


SITE_PERCENTILES_SQL = f"""
WITH {OPTICAL_CTE}
SELECT ID, {_pcts("NDVI")}, {_pcts("B12")}, {_pcts("B11")}, {_pcts("B3")}
FROM optical WHERE ID IS NOT NULL GROUP BY ID
"""

# Season features of NDVI per site, as expressions over the grouped optical rows.
NDVI_SLOPE_EXPR = """CASE WHEN count(*) = 1 THEN 0e0
  WHEN count(CASE WHEN NDVI IS NOT NULL AND obs_date IS NOT NULL THEN 1 END) < count(*) THEN NULL
  WHEN min(obs_date) = max(obs_date) THEN NULL
  ELSE regr_slope(NDVI, CAST(obs_date - DATE '1970-01-01' AS DOUBLE)) END"""
PEAK_DATE_EXPR = """first(obs_date ORDER BY NDVI DESC, obs_date ASC)
  FILTER (WHERE NDVI IS NOT NULL AND obs_date IS NOT NULL)"""
GREEN_COUNT_EXPR = "count(CASE WHEN NDVI > 3e-1 THEN 1 END)"

NDVI_SEASON_SUMMARY_SQL = f"""
WITH {OPTICAL_CTE}
SELECT ID, max(NDVI) - min(NDVI) AS NDVI_amplitude,
  CAST(dayofyear({PEAK_DATE_EXPR}) AS INTEGER) AS NDVI_max_doy,
  {NDVI_SLOPE_EXPR} AS NDVI_slope,
  {GREEN_COUNT_EXPR} AS NDVI_green_count
FROM optical WHERE ID IS NOT NULL GROUP BY ID
"""

NDVI_PEAK_DAY_SQL = f"""
WITH {OPTICAL_CTE}
SELECT ID, {PEAK_DATE_EXPR} AS peak_date,
  CAST(dayofyear({PEAK_DATE_EXPR}) AS INTEGER) AS NDVI_max_doy,
  max(NDVI) FILTER (WHERE obs_date IS NOT NULL) AS NDVI_max
FROM optical WHERE ID IS NOT NULL GROUP BY ID
"""

NDVI_SLOPE_SQL = f"""
WITH {OPTICAL_CTE}
SELECT ID, {NDVI_SLOPE_EXPR} AS NDVI_slope, count(*) AS n_rows
FROM optical WHERE ID IS NOT NULL GROUP BY ID
"""

SITE_CENTROIDS_SQL = f"""
WITH {OPTICAL_CTE}
SELECT ID, avg(translated_lat) AS lat, avg(translated_lon) AS lon
FROM optical WHERE ID IS NOT NULL GROUP BY ID
"""

SENSOR_COVERAGE_SQL = """
WITH o AS (SELECT ID, count(*) AS n FROM optical_obs WHERE ID IS NOT NULL GROUP BY ID),
     r AS (SELECT ID, count(*) AS n FROM radar_obs WHERE ID IS NOT NULL GROUP BY ID)
SELECT coalesce(o.ID, r.ID) AS ID, coalesce(o.n, 0) AS optical_rows, coalesce(r.n, 0) AS radar_rows
FROM o FULL OUTER JOIN r ON o.ID = r.ID
"""

OBSERVATION_CALENDAR_SQL = """
WITH o AS (SELECT date, count(*) AS n FROM optical_obs WHERE date IS NOT NULL GROUP BY date),
     r AS (SELECT date, count(*) AS n FROM radar_obs WHERE date IS NOT NULL GROUP BY date),
     d AS (SELECT coalesce(o.date, r.date) AS date, coalesce(o.n, 0) AS optical_rows, coalesce(r.n, 0) AS radar_rows
           FROM o FULL OUTER JOIN r ON o.date = r.date),
     p AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS obs_date FROM d)
SELECT date, obs_date, CAST(dayofyear(obs_date) AS INTEGER) AS day_of_year,
  CAST(obs_date - DATE '1970-01-01' + 719163 AS INTEGER) AS date_ordinal, optical_rows, radar_rows
FROM p
"""

LABEL_CONFLICTS_SQL = """
WITH p AS (
  SELECT geometry.y AS lat, geometry.x AS lon, Cropland FROM survey_points
  WHERE NOT deleted AND geometry IS NOT NULL AND NOT isnan(geometry.y) AND NOT isnan(geometry.x)
)
SELECT lat, lon, count(*) AS n_points,
  count(CASE WHEN Cropland = 1 THEN 1 END) AS n_cropland, count(CASE WHEN Cropland = 0 THEN 1 END) AS n_other
FROM p GROUP BY lat, lon
HAVING count(*) >= 2 AND count(CASE WHEN Cropland = 1 THEN 1 END) > 0 AND count(CASE WHEN Cropland = 0 THEN 1 END) > 0
"""

INGEST_LAG_PROFILE_SQL = """
WITH o AS (SELECT 'optical' AS sensor, ID, date, ingested_at FROM optical_obs),
     r AS (SELECT 'radar' AS sensor, ID, date, ingested_at FROM radar_obs),
     a AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS d
           FROM (SELECT * FROM o UNION ALL SELECT * FROM r))
SELECT sensor, CAST(CAST(ingested_at AS DATE) - d AS INTEGER) AS lag_days, count(*) AS n_rows, count(DISTINCT ID) AS n_sites
FROM a WHERE d IS NOT NULL GROUP BY ALL
"""

REPEATED_OPTICAL_ROWS_SQL = f"""
SELECT ID, date, scene, ingested_at, count(*) AS copies FROM optical_obs
GROUP BY ID, date, translated_lat, translated_lon, {", ".join(BAND_NAMES)}, scene, ingested_at
HAVING count(*) >= 2
"""

SITE_DATE_OVERLAPS_SQL = f"""
WITH {OPTICAL_CTE},
combos AS (
  SELECT ID, date, count(*) AS c, max(NDVI) AS hi, min(NDVI) AS lo FROM optical
  WHERE ID IS NOT NULL AND date IS NOT NULL
  GROUP BY ID, date, {", ".join(BAND_NAMES)}
)
SELECT ID, date, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct, max(hi) - min(lo) AS NDVI_range
FROM combos GROUP BY ID, date HAVING sum(c) >= 2 AND count(*) >= 2
"""
