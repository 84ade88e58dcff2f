"""Streaming per-site statistics: a stop and restart between waves neither loses nor repeats rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cropscope.operators import aggregates as agg
from cropscope.plans.datasets import scoring_table
from cropscope.plans.features import FEATURES, site_features
from cropscope.sources import tables
from cropscope.streaming.site_stats import ndvi_site_stats_stream, radar_site_stats_stream, site_features_stream


def _wave(spark, base, name, rows, schema, landing):
    df = spark.createDataFrame(rows, schema)
    df.write.mode("overwrite").parquet(os.path.join(base, name))
    for f in os.listdir(os.path.join(base, name)):
        if f.endswith(".parquet"):
            os.rename(os.path.join(base, name, f), os.path.join(landing, f"{name}-{f}"))
    return df


RADAR = "ID string, date string, translated_lat double, translated_lon double, VH double, VV double, orbit string, ingested_at timestamp"


def _radar_rows(start, n):
    # Made-up radar rows: site keys repeat across waves, one row has a NaN and one is a late acquisition.
    out = []
    for i in range(start, start + n):
        vh = float("nan") if i == 3 else -10.0 - i % 7
        out.append((f"ID_{i % 5}", "2021-01-%02d" % (1 + i % 28), 1.0, 2.0, vh, -5.0 - i % 3, "ASCENDING", None))
    return out


def test_radar_stream_restart_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    schema = spark.createDataFrame([], RADAR).schema
    a = _wave(spark, root, "w1", _radar_rows(0, 40), RADAR, landing)
    stream = tables.bind_by_name(spark.readStream.schema(schema).parquet(landing), tables.RADAR_SCHEMA)
    radar_site_stats_stream(spark, stream, table, ckpt)
    b = _wave(spark, root, "w2", _radar_rows(40, 30), RADAR, landing)
    stream = tables.bind_by_name(spark.readStream.schema(schema).parquet(landing), tables.RADAR_SCHEMA)
    got = {r["ID"]: r for r in radar_site_stats_stream(spark, stream, table, ckpt).collect()}
    batch = agg.radar_stats(tables.bind_by_name(a.unionByName(b), tables.RADAR_SCHEMA))
    want = {r["ID"]: r for r in batch.collect()}
    assert got.keys() == want.keys()
    assert sum(r["n_rows"] for r in got.values()) == 70
    for k, w in want.items():
        for c in batch.columns[1:]:
            assert got[k][c] == pytest.approx(w[c], rel=1e-9, abs=1e-12) if w[c] is not None else got[k][c] is None


def test_files_of_a_stream_do_not_grow_with_the_shuffle_setting(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.createDataFrame([(f"ID_{i}", -10.0, -5.0) for i in range(2000)], "ID string, VH double, VV double").write.parquet(landing)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 100)
        stream = spark.readStream.schema("ID string, VH double, VV double").parquet(landing)
        assert radar_site_stats_stream(spark, stream, table, ckpt).count() == 2000
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    state = [d for d in os.listdir(os.path.join(ckpt, "state", "0")) if d.isdigit()]
    assert len(state) <= 2 * spark.sparkContext.defaultParallelism
    buckets = [d for d in os.listdir(table) if d.startswith("bucket=")]
    assert len(buckets) == 64
    assert all(len([f for f in os.listdir(os.path.join(table, b)) if f.endswith(".parquet")]) == 1 for b in buckets)


def test_ndvi_and_feature_streams_match_batch(spark, small):
    root = tempfile.mkdtemp(prefix="stream-")
    raw_o = tables.read_table(spark, small, "optical_obs")
    raw_r = tables.read_table(spark, small, "radar_obs")
    lo, lr = os.path.join(root, "lo"), os.path.join(root, "lr")
    cut = F.col("ingested_at") < F.lit("2021-03-01").cast("timestamp")
    for df, landing in ((raw_o, lo), (raw_r, lr)):
        df.where(cut).write.parquet(landing)
    so = tables.bind_by_name(spark.readStream.schema(raw_o.schema).parquet(lo), tables.OPTICAL_SCHEMA)
    sr = tables.bind_by_name(spark.readStream.schema(raw_r.schema).parquet(lr), tables.RADAR_SCHEMA)
    args = (os.path.join(root, "store"), os.path.join(root, "features"), os.path.join(root, "ckpt-f"))
    site_features_stream(spark, so, sr, *args)
    ndvi_site_stats_stream(spark, so, os.path.join(root, "ndvi"), os.path.join(root, "ckpt-n"))
    for df, landing in ((raw_o, lo), (raw_r, lr)):
        df.where(~cut).write.mode("append").parquet(landing)
    so = tables.bind_by_name(spark.readStream.schema(raw_o.schema).parquet(lo), tables.OPTICAL_SCHEMA)
    sr = tables.bind_by_name(spark.readStream.schema(raw_r.schema).parquet(lr), tables.RADAR_SCHEMA)
    got = {r["ID"]: r for r in site_features_stream(spark, so, sr, *args).collect()}
    ndvi = {r["ID"]: r for r in ndvi_site_stats_stream(spark, so, os.path.join(root, "ndvi"), os.path.join(root, "ckpt-n")).collect()}
    want = {r["ID"]: r for r in site_features(tables.optical_raw(spark, small), tables.radar_raw(spark, small)).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        for f in FEATURES:
            assert (w[f] is None and got[k][f] is None) or got[k][f] == pytest.approx(w[f], rel=1e-9, abs=1e-12)
    season = {r["ID"]: r for r in agg.ndvi_season_summary(tables.optical_raw(spark, small)).collect()}
    assert ndvi.keys() == season.keys()
    for k, s in season.items():
        assert ndvi[k]["NDVI_green_count"] == s["NDVI_green_count"]
        assert ndvi[k]["NDVI_max_doy"] == s["NDVI_max_doy"]
