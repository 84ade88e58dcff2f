"""Shapefile decoding, CSV export by name, the bucketed site table and the answer layout."""

import os
import struct
import tempfile

import pytest
from pyspark.sql import functions as F

from cropscope.sources import feature_store, tables
from cropscope.sources.shapefile import ShapeTypeError, decode_dbf, decode_points, ingest_point_shapefiles
from cropscope.plans.submission import RepeatedTemplateIdError, align_to_template


def _shp(records):
    body = b""
    for n, rec in enumerate(records, start=1):
        content = struct.pack("<i", rec[0]) + (struct.pack("<dd", rec[1], rec[2]) if rec[0] == 1 else b"")
        body += struct.pack(">2i", n, len(content) // 2) + content
    head = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(body) // 2) + struct.pack("<2i", 1000, 1) + bytes(64)
    return head + body


def _dbf(rows):
    fields = [("point_id", 10), ("record_no", 10), ("Cropland", 3)]
    rec_len = 1 + sum(w for _, w in fields)
    head = struct.pack("<B3BIHH20x", 3, 100, 1, 1, len(rows), 32 + 32 * len(fields) + 1, rec_len)
    desc = b"".join(struct.pack("<11sc4xBB14x", n.encode(), b"N", w, 0) for n, w in fields)
    body = b""
    for deleted, vals in rows:
        body += (b"*" if deleted else b" ") + b"".join(("" if v is None else str(v)).rjust(w).encode() for v, (_, w) in zip(vals, fields))
    return head + desc + b"\r" + body + b"\x1a"


def test_decode_points_and_attributes():
    shp = _shp([(1, 63.5, 42.3), (0,), (1, -1.0, 2.0)])
    assert decode_points(shp) == [(63.5, 42.3), (None, None), (-1.0, 2.0)]
    names, rows = decode_dbf(_dbf([(False, [7, 1, 1]), (True, [8, 2, 0]), (False, [9, 3, None])]))
    assert names == ["point_id", "record_no", "Cropland"]
    assert rows == [(False, [7, 1, 1]), (True, [8, 2, 0]), (False, [9, 3, None])]


def test_non_point_shape_is_an_error():
    bad = _shp([(1, 0.0, 0.0)])
    bad = bad[:108] + struct.pack("<i", 5) + bad[112:]
    with pytest.raises(ShapeTypeError):
        decode_points(bad)


def test_ingest_pairs_files_and_skips_deleted(spark):
    folder = tempfile.mkdtemp(prefix="shp-")
    for stem, recs, attrs in (
        ("north", [(1, 10.0, 50.0), (0,)], [(False, [1, 1, 1]), (False, [2, 2, 0])]),
        ("south", [(1, 11.0, 40.0), (1, 12.0, 41.0)], [(True, [3, 1, 1]), (False, [4, 2, None])]),
    ):
        with open(os.path.join(folder, f"{stem}.shp"), "wb") as fh:
            fh.write(_shp(recs))
        with open(os.path.join(folder, f"{stem}.dbf"), "wb") as fh:
            fh.write(_dbf(attrs))
    regions = spark.createDataFrame([(1, "north.shp"), (2, "south.shp")], "region_id int, source_file string")
    got = sorted(tuple(r) for r in ingest_point_shapefiles(spark, folder, regions).collect())
    assert got == [(1, 1, 1, 1, 50.0, 10.0), (2, 1, 2, 0, None, None), (4, 2, 2, None, 41.0, 12.0)]


def test_csv_reads_by_name_and_missing_tokens(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("extra,b,a\nx,NA,1\ny,nan,\nz,2.5,3\n")
    df = tables.read_csv_by_name(spark, path, {"a": "int", "b": "double"})
    assert sorted(df.collect(), key=lambda r: str(r)) == sorted(
        [(1, None), (None, None), (3, 2.5)], key=lambda r: str(tuple(r))
    )
    with pytest.raises(tables.MissingColumnError):
        tables.read_csv_by_name(spark, path, {"c": "int"})


def test_bind_by_name_ignores_order_and_fails_on_absent(spark):
    df = spark.createDataFrame([(2.0, "b", "a")], "VV double, ID string, date string")
    with pytest.raises(tables.MissingColumnError):
        tables.bind_by_name(df, tables.RADAR_SCHEMA)
    ok = tables.bind_by_name(df, {"ID": "string", "VV": "double"})
    assert ok.first() == ("b", 2.0)


def test_upsert_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    base = spark.createDataFrame([(f"S{i}", float(i)) for i in range(50)], "ID string, v double")
    feature_store.replace(spark, base, path, buckets=8)
    upd = spark.createDataFrame([("S1", 100.0), ("NEW", 7.0)], "ID string, v double")
    feature_store.upsert(spark, upd, path, buckets=8)
    feature_store.upsert(spark, upd, path, buckets=8)
    got = {r["ID"]: r["v"] for r in feature_store.read(spark, path).collect()}
    assert len(got) == 51 and got["S1"] == 100.0 and got["NEW"] == 7.0 and got["S2"] == 2.0


def test_template_alignment(spark):
    template = spark.createDataFrame([("A", 0, "n1"), ("B", None, None), ("T", 0, "only")], "ID string, Cropland int, note string")
    preds = spark.createDataFrame([("A", 1), ("B", 0), ("C", 1)], "ID string, Cropland int")
    got = sorted(tuple(r) for r in align_to_template(template, preds).collect())
    assert got == [("A", "n1", 1), ("B", None, 0), ("C", None, 1)]
    dup = template.unionByName(template.where(F.col("ID") == "A"))
    with pytest.raises(RepeatedTemplateIdError):
        align_to_template(dup, preds)


def test_raw_csv_scan_binds_by_name(spark):
    path = tempfile.mkdtemp(prefix="radar-csv-")
    with open(os.path.join(path, "part.csv"), "w") as fh:
        # Made-up radar rows with columns in another order and an extra column.
        fh.write("VV,orbit,ID,VH,date,translated_lon,translated_lat,ingested_at,extra\n")
        fh.write("-5.5,ASCENDING,ID_AAAAAA,-12.0,2021-01-02,63.1,42.2,2021-01-03 00:00:00,x\n")
        fh.write("NA,DESCENDING,ID_BBBBBB,NaN,2021-01-05,,42.3,2021-01-06 00:00:00,y\n")
    rows = {r["ID"]: r for r in tables.read_raw(spark, path, tables.RADAR_SCHEMA, fmt="csv").collect()}
    assert rows["ID_AAAAAA"]["VV"] == -5.5 and rows["ID_AAAAAA"]["VH"] == -12.0
    assert rows["ID_BBBBBB"]["VV"] is None and rows["ID_BBBBBB"]["VH"] is None
    assert rows["ID_BBBBBB"]["translated_lon"] is None and rows["ID_BBBBBB"]["translated_lat"] == 42.3
