"""Parallel ingest of point shapefiles (ESRI Shapefile, 1998 technical description).

Every ``.shp`` file and its ``.dbf`` attribute table are read as whole binary rows with
``binaryFile``, paired by path stem, and decoded on executors in ``mapInPandas``; files are
spread over tasks, so many regions or tiles load in parallel. Record n of the shapes pairs with
row n of the attribute table; records flagged deleted in the attribute table are skipped after
pairing. Null shapes give NULL coordinates; any shape type other than a point is an error.

Layout used: a 100-byte header; then per record an 8-byte big-endian header (record number,
content length in 16-bit words) followed by a little-endian shape type and, for a point, x and
y as little-endian doubles. The attribute table is dBASE III: a 32-byte header with the record
count, header length and record length, 32-byte field descriptors ended by 0x0D, then
fixed-width records whose first byte is ``*`` for a deleted row.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.session import ship_library

SHAPE_NULL = 0
SHAPE_POINT = 1


class ShapeTypeError(ValueError):
    """A shapefile holds a shape that is not a point."""


def decode_points(shp: bytes) -> list[tuple[float | None, float | None]]:
    """(x, y) of every record, in record order; NULL shapes give ``(None, None)``."""
    out = []
    pos = 100
    while pos + 8 <= len(shp):
        _, words = struct.unpack(">ii", shp[pos:pos + 8])
        content = shp[pos + 8:pos + 8 + 2 * words]
        (kind,) = struct.unpack("<i", content[:4])
        if kind == SHAPE_NULL:
            out.append((None, None))
        elif kind == SHAPE_POINT:
            x, y = struct.unpack("<dd", content[4:20])
            out.append((x, y))
        else:
            raise ShapeTypeError(f"shape type {kind} is not a point")
        pos += 8 + 2 * words
    return out


def decode_dbf(dbf: bytes) -> tuple[list[str], list[tuple[bool, list]]]:
    """Field names and, per record, (deleted, values). Numeric fields become int or float."""
    n_records, header_len, record_len = struct.unpack("<IHH", dbf[4:12])
    fields = []
    pos = 32
    while dbf[pos] != 0x0D:
        desc = dbf[pos:pos + 32]
        name = desc[:11].split(b"\x00")[0].decode("ascii")
        fields.append((name, chr(desc[11]), desc[16], desc[17]))
        pos += 32
    rows = []
    for i in range(n_records):
        rec = dbf[header_len + i * record_len: header_len + (i + 1) * record_len]
        deleted = rec[:1] == b"*"
        values, off = [], 1
        for _, kind, length, decimals in fields:
            raw = rec[off:off + length].decode("latin-1").strip()
            off += length
            if kind in ("N", "F"):
                values.append(None if raw == "" else (float(raw) if decimals or "." in raw else int(raw)))
            else:
                values.append(raw)
        rows.append((deleted, values))
    return [f[0] for f in fields], rows


POINT_COLUMNS = "source_file string, record_no bigint, point_id bigint, Cropland int, lon double, lat double"


def _decode_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        out = []
        for source, shp, dbf in zip(b["source_file"], b["shp"], b["dbf"]):
            shapes = decode_points(bytes(shp))
            names, rows = decode_dbf(bytes(dbf))
            if len(shapes) != len(rows):
                raise ValueError(f"{source}: {len(shapes)} shapes but {len(rows)} attribute rows")
            for n, ((x, y), (deleted, values)) in enumerate(zip(shapes, rows), start=1):
                if deleted:
                    continue
                attrs = dict(zip(names, values))
                out.append({
                    "source_file": source, "record_no": attrs.get("record_no", n), "point_id": attrs.get("point_id"),
                    "Cropland": attrs.get("Cropland"), "lon": x, "lat": y,
                })
        yield pd.DataFrame(out, columns=["source_file", "record_no", "point_id", "Cropland", "lon", "lat"])


def read_point_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """All point records of the shapefiles under ``folder``, deleted records skipped."""
    ship_library(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{shp,dbf}").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    stem = F.regexp_replace(name, r"\.(shp|dbf)$", "")
    ext = F.regexp_extract(name, r"\.(shp|dbf)$", 1)
    parts = files.select(stem.alias("stem"), ext.alias("ext"), "content")
    shp = parts.where(F.col("ext") == "shp").select("stem", F.col("content").alias("shp"))
    dbf = parts.where(F.col("ext") == "dbf").select("stem", F.col("content").alias("dbf"))
    pairs = shp.join(dbf, "stem").select(F.concat("stem", F.lit(".shp")).alias("source_file"), "shp", "dbf")
    return pairs.mapInPandas(_decode_pairs, POINT_COLUMNS)


def ingest_point_shapefiles(spark: SparkSession, folder: str, regions: DataFrame) -> DataFrame:
    """Point table ``point_id, region_id, record_no, Cropland, lat, lon`` from shapefiles.

    ``regions`` maps ``source_file`` to ``region_id``; it holds one row per survey area.
    """
    pts = read_point_shapefiles(spark, folder)
    return pts.join(F.broadcast(regions.select("source_file", "region_id")), "source_file", "left").select(
        "point_id", F.col("region_id").cast("int"), "record_no", F.col("Cropland").cast("int"),
        F.when(~F.isnan("lat"), F.col("lat")).alias("lat"), F.when(~F.isnan("lon"), F.col("lon")).alias("lon"),
    )
