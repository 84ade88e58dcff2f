"""Approximate queries stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from cropscope import jobs
from cropscope.functions import OPTICAL_INDICES, parse_iso_date


def test_approx_percentiles_are_site_values_within_rank_bound(spark, small):
    approx = {r["ID"]: r for r in jobs.approx_site_percentiles(spark, small).collect()}
    o = jobs._optical(spark, small).where(F.col("ID").isNotNull()).withColumn("NDVI", OPTICAL_INDICES["NDVI"]())
    values = {}
    for r in o.select("ID", "NDVI", "B12", "B11", "B3").collect():
        for c in ("NDVI", "B12", "B11", "B3"):
            if r[c] is not None:
                values.setdefault((r["ID"], c), []).append(r[c])
    for (site, c), vals in values.items():
        vals.sort()
        n = len(vals)
        prev = -math.inf
        for name, q in (("p10", 0.1), ("p25", 0.25), ("p75", 0.75), ("p90", 0.9)):
            got = approx[site][f"{c}_{name}"]
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, (site, c, name)
            target = q * (n - 1)
            assert min(abs(i - target) for i in ranks) <= max(0.01 * n, 1.0), (site, c, name)
            assert got >= prev
            prev = got


def test_approx_sites_per_month_within_five_percent(spark, small):
    got = {(r["sensor"], r["month"]): r for r in jobs.approx_sites_per_month(spark, small).collect()}
    for sensor, df in (("optical", jobs._optical(spark, small)), ("radar", jobs._radar(spark, small))):
        d = parse_iso_date("date")
        exact = (
            df.where(F.col("ID").isNotNull() & d.isNotNull())
            .groupBy(F.trunc(d, "month").alias("month"))
            .agg(F.count_distinct("ID").alias("n"), F.count(F.lit(1)).alias("rows"))
            .collect()
        )
        for r in exact:
            g = got[(sensor, r["month"])]
            assert abs(g["n_sites"] - r["n"]) <= 0.05 * r["n"]
            assert g["n_rows"] == r["rows"]
