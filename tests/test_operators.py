"""Hand-made cases for the per-site aggregates, metrics, folds and the nearest-point join."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropscope.functions import clean_double
from cropscope.operators import aggregates as agg
from cropscope.operators import percentiles
from cropscope.operators.percentiles import exact_percentiles
from cropscope.operators.spatial import candidate_pairs, nearest_point
from cropscope.plans import features as fe
from cropscope.plans import metrics, model

BAND_ROW = "ID string, date string, B2 double, B3 double, B4 double, B8 double, B11 double, B12 double"


def optical(spark, rows):
    return spark.createDataFrame(rows, BAND_ROW)


def ndvi_row(site, date, v):
    # B8 and B4 chosen so that (B8 - B4) / (B8 + B4 + 1e-6) is v up to 1e-9.
    return (site, date, 1.0, 1.0, 1000.0 * (1 - v), 1000.0 * (1 + v), 1.0, 1.0)


def test_season_summary_example(spark):
    rows = [ndvi_row("S", f"2021-03-{d:02d}", v) for d, v in ((1, 0.1), (11, 0.7), (21, 0.7), (31, 0.3))]
    r = agg.ndvi_season_summary(optical(spark, rows)).first()
    assert r["NDVI_amplitude"] == pytest.approx(0.6, abs=1e-6)
    assert r["NDVI_max_doy"] == 70  # 2021-03-11; the tie at 0.7 goes to the earlier date
    assert r["NDVI_slope"] == pytest.approx(0.006, abs=1e-6)
    assert r["NDVI_green_count"] == 2


def test_slope_edge_cases(spark):
    rows = [
        ndvi_row("one", "2021-01-01", 0.5),
        ndvi_row("same_day", "2021-01-01", 0.2), ndvi_row("same_day", "2021-01-01", 0.4),
        ndvi_row("gap", "2021-01-01", 0.2), ("gap", None, 1.0, 1.0, 1.0, 2.0, 1.0, 1.0),
    ]
    got = {r["ID"]: r["NDVI_slope"] for r in agg.ndvi_slope_table(optical(spark, rows)).collect()}
    assert got == {"one": 0.0, "same_day": None, "gap": None}


def test_percentile_interpolates(spark):
    rows = [("S", "2021-01-01", 1.0, v, 1.0, 1.0, 1.0, 1.0) for v in (1.0, 2.0, 4.0, 8.0)]
    r = fe.site_percentiles(optical(spark, rows), percentile_cols=("B3",)).first()
    assert r["B3_p25"] == pytest.approx(1.75)


def test_exact_percentiles_match_builtin(spark):
    rng = random.Random(7)
    rows = []
    for site, n in (("hot", 3000), ("mid", 37), ("one", 1)):
        for _ in range(n):
            rows.append((site, rng.choice([rng.random() * 100, float(rng.randint(0, 5))])))
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "ID string, v double")
    levels = {"p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9}
    exact = exact_percentiles(df, "ID", ["v"], levels)
    want = df.groupBy("ID").agg(F.percentile("v", list(levels.values())).alias("p"))
    got = {r["ID"]: r for r in exact.collect()}
    for r in want.collect():
        if r["p"] is None:
            assert r["ID"] not in got or got[r["ID"]]["v_p10"] is None
            continue
        for i, name in enumerate(levels):
            assert got[r["ID"]][f"v_{name}"] == pytest.approx(r["p"][i], rel=1e-12, abs=1e-12)


def test_percentiles_of_infinite_huge_and_repeated_values(spark):
    inf = float("inf")
    groups = {
        "inf": [1.0, 2.0, inf], "both": [-inf, -3.0, 0.0, 5.0, 9.0, 11.0, 12.0, 13.0, 14.0, 15.0, inf],
        "huge": [1e308, 1.5e308, -1e308, 0.1], "same": [7.0] * 500 + [8.0], "one": [0.25],
    }
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "ID string, v double")
    levels = {"p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9}
    got = {r["ID"]: r for r in exact_percentiles(df, "ID", ["v"], levels).collect()}
    for r in df.groupBy("ID").agg(F.percentile("v", list(levels.values())).alias("p")).collect():
        assert [got[r["ID"]][f"v_{n}"] for n in levels] == [pytest.approx(x, rel=1e-12) for x in r["p"]], r["ID"]


def test_auc_and_confusion_example(spark):
    rows = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.5), (0, 0.2), (1, 0.1)]
    df = spark.createDataFrame(rows, "label int, score double").withColumn(
        "prediction", (F.col("score") > 0.5).cast("int")
    )
    r = metrics.classification_metrics(df).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 1, 2, 1)
    assert r["f1"] == pytest.approx(4 / 7)
    assert r["roc_auc"] == pytest.approx(0.5625)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.3, 0), (1, 0.8, 1)], "label int, score double, prediction int")
    assert metrics.classification_metrics(df).first()["roc_auc"] is None


def test_auc_buckets_agree_with_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 40))) for _ in range(500)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = metrics.roc_auc(df, [], buckets=16).first()["roc_auc"]
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(want)


def test_metric_summary_example(spark):
    df = spark.createDataFrame([(0.6,), (0.8,), (None,)], "roc_auc double")
    r = metrics.metric_summary(df, ["roc_auc"], "n_folds").first()
    assert (r["mean"], r["n_folds"]) == (pytest.approx(0.7), 2)
    assert r["std"] == pytest.approx(0.1)


def test_folds_are_balanced_and_stable(spark):
    rows = [(f"ID_{i:05d}", int(i % 3 == 0)) for i in range(1003)]
    df = spark.createDataFrame(rows, "ID string, label int")
    a = {r["ID"]: r["fold"] for r in model.stratified_folds(df).collect()}
    b = {r["ID"]: r["fold"] for r in model.stratified_folds(df.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b and len(a) == 1003
    for lab in (0, 1):
        sizes = [sum(1 for (i, f) in a.items() if f == k and int(int(i[3:]) % 3 == 0) == lab) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_class_balance_without_positives(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0)], "ID string, label int")
    r = model.class_balance(df).first()
    assert (r["n_pos"], r["n_neg"], r["weight"]) == (0, 2, 1.0)


def brute_nearest(sites, points):
    out = {}
    for sid, lat, lon in sites:
        best = min(
            ((lat - p[4]) ** 2 + (lon - p[5]) ** 2, p[1], p[2], p[0]) for p in points
        )
        out[sid] = (best[3], math.sqrt(best[0]))
    return out


def test_nearest_point_equals_brute_force(spark):
    rng = random.Random(11)
    points = []
    for i in range(300):
        region = 1 if i < 200 else 2
        cx, cy = (42.5, 63.9) if region == 1 else (49.8, 58.0)
        lat, lon = round(cx + rng.gauss(0, 0.2), 3), round(cy + rng.gauss(0, 0.2), 3)
        points.append((i, region, i, rng.randint(0, 1), lat, lon))
    points.append((1000, 2, 5, 1, points[0][4], points[0][5]))  # same spot as point 0, other region
    sites = [(f"S{i}", rng.uniform(41, 51), rng.uniform(56, 66)) for i in range(200)]
    sites.append(("on_point", points[0][4], points[0][5]))
    p = spark.createDataFrame(points, "point_id long, region_id int, record_no long, Cropland int, lat double, lon double")
    s = spark.createDataFrame(sites, "ID string, lat double, lon double")
    got = {r["ID"]: (r["point_id"], r["distance"]) for r in nearest_point(s, p).collect()}
    want = brute_nearest(sites, points)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0], k
        assert got[k][1] == pytest.approx(want[k][1], abs=1e-12)
    assert got["on_point"][0] == 0


def test_distant_sites_meet_few_points(spark):
    rng = random.Random(3)
    points = [(i, 1, i, 1, rng.random(), rng.random()) for i in range(1000)]
    points += [(1000 + i, 1, i, 1, float("inf"), None) for i in range(5)]
    sites = [(f"S{i}", 50 + rng.random(), 80 + rng.random()) for i in range(500)]
    sites += [(f"E{i}", 0.5, 80.0 + i) for i in range(500)] + [("nowhere", None, 1.0)]
    p = spark.createDataFrame(points, "point_id long, region_id int, record_no long, Cropland int, lat double, lon double")
    s = spark.createDataFrame(sites, "ID string, lat double, lon double")
    spots = p.where("lon is not null").select(F.col("lat").alias("plat"), F.col("lon").alias("plon"))
    assert candidate_pairs(s.where("lat is not null"), spots, "ID").count() < 20_000
    got = {r["ID"]: r["point_id"] for r in nearest_point(s, p).collect()}
    assert got == {k: v[0] for k, v in brute_nearest(sites[:-1], points[:1000]).items()}
    assert nearest_point(s, p.limit(0)).count() == 0


def test_approx_nearest_within_slack(spark):
    rng = random.Random(5)
    points = [(i, 1, i, 1, rng.uniform(0, 1), rng.uniform(0, 1)) for i in range(200)]
    sites = [(f"S{i}", rng.uniform(-1, 2), rng.uniform(-1, 2)) for i in range(100)]
    p = spark.createDataFrame(points, "point_id long, region_id int, record_no long, Cropland int, lat double, lon double")
    s = spark.createDataFrame(sites, "ID string, lat double, lon double")
    got = {r["ID"]: r["distance"] for r in nearest_point(s, p, rel_slack=0.1, abs_slack=1e-4).collect()}
    want = brute_nearest(sites, points)
    for k, (_, d) in want.items():
        assert got[k] <= 1.1 * d + 1e-4 + 1e-12


def test_indices_null_and_zero(spark):
    rows = [("z", "2021-01-01", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), ("n", "2021-01-01", None, 1.0, 1.0, float("nan"), 1.0, 1.0)]
    df = optical(spark, rows).withColumn("B8", clean_double("B8"))
    out = {r["ID"]: r for r in agg.add_optical_indices(df).collect()}
    assert all(out["z"][c] == 0.0 for c in agg.OPTICAL_INDEX_NAMES)
    assert out["n"]["EVI"] is None and out["n"]["NDVI"] is None and out["n"]["SAVI"] is None
    assert out["n"]["NDSI"] == pytest.approx(0.0, abs=1e-6)


def test_features_do_not_depend_on_row_order_or_partitioning(spark, small):
    from cropscope import jobs

    o, r = jobs._optical(spark, small), jobs._radar(spark, small)
    a = {x["ID"]: x for x in fe.site_features(o, r).collect()}
    b = {x["ID"]: x for x in fe.site_features(o.repartition(5).orderBy(F.rand(3)), r.repartition(3)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for f in fe.FEATURES:
            assert (a[k][f] is None and b[k][f] is None) or a[k][f] == pytest.approx(b[k][f], rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_percentile_laws(spark, seed):
    rng = random.Random(seed)
    rows = [("S%d" % rng.randint(0, 6), "2021-01-01", 1.0, rng.choice([None, rng.uniform(0, 1e4)]), 1.0, 1.0, 1.0, 1.0)
            for _ in range(300)]
    out = fe.site_percentiles(optical(spark, rows), percentile_cols=("B3",)).collect()
    by_site = {}
    for row in rows:
        if row[3] is not None:
            by_site.setdefault(row[0], []).append(row[3])
    for r in out:
        vals = by_site.get(r["ID"])
        if not vals:
            assert r["B3_p10"] is None
            continue
        ps = [r["B3_p10"], r["B3_p25"], r["B3_p75"], r["B3_p90"]]
        assert min(vals) <= ps[0] <= ps[1] <= ps[2] <= ps[3] <= max(vals)
        assert ps[1] == pytest.approx(float(np.percentile(vals, 25)))


def _drift_input(spark):
    bands = "ID string, date string, B2 double, B3 double, B4 double, B8 double, B11 double, B12 double, ingested_at timestamp"
    radar_cols = "ID string, date string, VH double, VV double, ingested_at timestamp"
    t = F.to_timestamp
    opt = spark.createDataFrame([
        ("ID_A", "2021-01-05", 500.0, 600.0, 400.0, 3000.0, 1500.0, 900.0, None),
        ("ID_A", "2021-03-05", 520.0, 640.0, 380.0, 3500.0, 1400.0, 880.0, None),
        ("ID_A", "2021-08-05", 510.0, 630.0, 900.0, 1000.0, 1600.0, 950.0, None),
        ("ID_B", "2021-02-05", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
        (None, "2021-02-05", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None),
    ], bands).withColumn("ingested_at", t(F.concat(F.col("date"), F.lit(" 12:00:00"))))
    rad = spark.createDataFrame([
        ("ID_A", "2021-01-06", -18.0, -11.0, None),
        ("ID_C", "2021-07-06", -20.0, None, None),
    ], radar_cols).withColumn("ingested_at", t(F.concat(F.col("date"), F.lit(" 12:00:00"))))
    return opt, rad


def test_drift_from_nothing_marks_every_site_new(spark):
    from cropscope.plans.refresh import feature_drift

    opt, rad = _drift_input(spark)
    got = {r.ID: r for r in feature_drift(opt, rad, "2020-01-01 00:00:00").collect()}
    feats = {r.ID: r for r in fe.site_features(opt, rad).collect()}
    assert set(got) == {"ID_A", "ID_B", "ID_C"}
    for site, row in got.items():
        assert row.new_site
        assert row.changed_features == sum(feats[site][f] is not None for f in fe.FEATURES)
        assert row.max_rel_change is None and row.most_moved_feature is None
    assert (got["ID_A"].new_optical_rows, got["ID_A"].new_radar_rows) == (3, 1)


def test_drift_counts_only_late_sites(spark):
    from cropscope.plans.refresh import feature_drift

    opt, rad = _drift_input(spark)
    assert feature_drift(opt, rad, "2022-01-01 00:00:00").count() == 0
    rows = feature_drift(opt, rad, "2021-06-01 00:00:00").collect()
    got = {r.ID: r for r in rows}
    assert set(got) == {"ID_A", "ID_C"}
    assert not got["ID_A"].new_site and got["ID_C"].new_site
    assert (got["ID_A"].new_optical_rows, got["ID_A"].new_radar_rows) == (1, 0)
    assert got["ID_A"].changed_features > 0 and got["ID_A"].max_rel_change > 0
    assert got["ID_A"].most_moved_feature in fe.FEATURES


def test_rows_of_a_large_site_are_looked_up_in_several_tasks(spark):
    from cropscope.plans.refresh import rows_of_sites

    rows = spark.range(4000).select(
        F.when(F.col("id") % 10 == 0, F.lit("other")).otherwise(F.lit("large")).alias("ID"), F.timestamp_seconds("id").alias("loaded")
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = rows_of_sites(rows, spark.createDataFrame([("large",)], "ID string"), "ID", "loaded")
        held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert sum(held) == 3600
    assert max(held) < 2400


def test_percentiles_move_each_value_once(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "ID string, v double")
    plan = exact_percentiles(df, "ID", ["v"], {"p50": 0.5})._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert moves and not any(" v#" in line.split("hashpartitioning(")[1].split(")")[0] for line in moves)


def test_gathered_and_spread_percentiles_agree(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(site, rng.choice([None, float("nan"), -0.5, rng.random()]), rng.random()) for site, n in (("large", 60), ("small", 9)) for _ in range(n)]
    df = spark.createDataFrame([*rows, ("half", None, 2.0), ("none", None, None), (None, 1.0, 1.0)], "ID string, a double, b double")
    levels = {"p10": 0.1, "p75": 0.75}
    found = []
    for limit in (0, 20, 1000):
        monkeypatch.setattr(percentiles, "GATHERED_ROWS", limit)
        found.append(sorted(map(str, exact_percentiles(df, "ID", ["a", "b"], levels).collect())))
    assert len(found[0]) == 3 and found[0] == found[1] == found[2]


def test_values_of_ordinary_sites_are_not_ranked_one_by_one(spark):
    df = spark.range(4000).select((F.col("id") % 100).cast("string").alias("ID"), F.rand(1).alias("v"))
    out = exact_percentiles(df, "ID", ["v"], {"p50": 0.5})
    assert len(out.collect()) == 100
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Window" not in plan
