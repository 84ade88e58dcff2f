"""Expected-result SQL (DuckDB dialect) for the final state of the streaming per-site statistics.

Once every row has arrived, a streaming result must equal the batch aggregate over the table.
"""

from cropscope.operators.sql import GREEN_COUNT_EXPR, OPTICAL_CTE, PEAK_DATE_EXPR, RADAR_CTE, _four

STREAM_NDVI_SITE_STATS_SQL = f"""
WITH {OPTICAL_CTE}
SELECT ID, avg(NDVI) AS NDVI_mean, stddev_samp(NDVI) AS NDVI_std, min(NDVI) AS NDVI_min, max(NDVI) AS NDVI_max,
  max(NDVI) - min(NDVI) AS NDVI_amplitude, CAST(dayofyear({PEAK_DATE_EXPR}) AS INTEGER) AS NDVI_max_doy,
  {GREEN_COUNT_EXPR} AS NDVI_green_count, count(*) AS n_rows
FROM optical WHERE ID IS NOT NULL GROUP BY ID
"""

STREAM_RADAR_STATS_SQL = f"""
WITH {RADAR_CTE}
SELECT ID, {_four("VH")}, {_four("VV")}, {_four("VH_VV_ratio")}, count(*) AS n_rows
FROM radar WHERE ID IS NOT NULL GROUP BY ID
"""
