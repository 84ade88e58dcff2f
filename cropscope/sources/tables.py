"""Typed ingest of the raw observation, survey and request tables.

Raw tables are read by column *name* and cast to a declared type, so a file whose columns come
in another order still binds correctly, and a missing required column fails loudly instead of
silently shifting values. NaN becomes NULL on entry. Site keys are kept byte for byte.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.functions import clean_double, parse_iso_date

BANDS = ["B2", "B3", "B4", "B5", "B6", "B7", "B8", "B8A", "B11", "B12"]
COORDS = ["translated_lat", "translated_lon"]

# Declared raw layouts: column name -> Spark type.
OPTICAL_SCHEMA = {
    "ID": "string", "date": "string", "translated_lat": "double", "translated_lon": "double",
    **{b: "double" for b in BANDS}, "scene": "string", "ingested_at": "timestamp",
}
RADAR_SCHEMA = {
    "ID": "string", "date": "string", "translated_lat": "double", "translated_lon": "double",
    "VH": "double", "VV": "double", "orbit": "string", "ingested_at": "timestamp",
}
SURVEY_POINT_SCHEMA = {
    "point_id": "bigint", "source_file": "string", "record_no": "bigint", "Cropland": "int",
    "geometry": "struct<x:double,y:double>", "deleted": "boolean",
}
SURVEY_REGION_SCHEMA = {
    "region_id": "int", "source_file": "string", "region_name": "string", "min_lat": "double",
    "max_lat": "double", "min_lon": "double", "max_lon": "double",
}
REQUEST_SCHEMA = {"ID": "string", "batch": "string", "requested_at": "timestamp"}
TEMPLATE_SCHEMA = {"ID": "string", "Cropland": "int"}


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def bind_by_name(df: DataFrame, schema: dict[str, str], keep_extra: bool = False) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Doubles have NaN mapped to NULL. Raises ``MissingColumnError`` listing absent columns.
    """
    present = set(df.columns)
    missing = [c for c in schema if c not in present]
    if missing:
        raise MissingColumnError(f"missing required columns: {missing}")
    cols: list[Column] = []
    for name, typ in schema.items():
        c = F.col(f"`{name}`")
        cols.append((clean_double(c) if typ == "double" else c.cast(typ)).alias(name))
    if keep_extra:
        cols += [F.col(f"`{c}`") for c in df.columns if c not in schema]
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, schema: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """A raw table at ``path`` bound by name to ``schema``.

    ``fmt`` is any Spark file format; for ``csv`` the file needs a header, every field is read as
    text and the tokens in ``MISSING_TOKENS`` become NULL before casting.
    """
    if fmt == "csv":
        text = read_csv_by_name(spark, path, {name: "string" for name in schema}, multiline=True)
        return bind_by_name(text, schema)
    return bind_by_name(spark.read.format(fmt).load(path), schema)


def optical_raw(spark: SparkSession, base: str) -> DataFrame:
    """Raw optical rows bound by name; date still text, NaN as NULL."""
    return bind_by_name(read_table(spark, base, "optical_obs"), OPTICAL_SCHEMA)


def radar_raw(spark: SparkSession, base: str) -> DataFrame:
    """Raw radar rows bound by name; date still text, NaN as NULL."""
    return bind_by_name(read_table(spark, base, "radar_obs"), RADAR_SCHEMA)


def _typed(df: DataFrame) -> DataFrame:
    """Keep rows with a site and a valid ISO date, with ``date`` parsed to DATE."""
    d = parse_iso_date("date")
    return df.where(F.col("ID").isNotNull() & d.isNotNull()).withColumn("date", d)


def _quarantine(df: DataFrame) -> DataFrame:
    """Rows set aside by ingest, with the first reason that applies."""
    reason = (
        F.when(F.col("ID").isNull(), F.lit("null_id"))
        .when(parse_iso_date("date").isNull(), F.lit("bad_date"))
    )
    return (
        df.select(reason.alias("reason"), "ID", "date", *[c for c in df.columns if c not in ("ID", "date")])
        .where(F.col("reason").isNotNull())
    )


def ingest_optical(df_raw: DataFrame) -> DataFrame:
    """Typed optical observations: every row with a site and a valid date, repeats kept."""
    return _typed(bind_by_name(df_raw, OPTICAL_SCHEMA))


def ingest_radar(df_raw: DataFrame) -> DataFrame:
    """Typed radar observations: every row with a site and a valid date, repeats kept."""
    return _typed(bind_by_name(df_raw, RADAR_SCHEMA))


def optical_quarantine(df_raw: DataFrame) -> DataFrame:
    """Optical rows ingest sets aside: reason, ID, date text, scene, ingested_at."""
    q = _quarantine(bind_by_name(df_raw, OPTICAL_SCHEMA))
    return q.select("reason", "ID", "date", "scene", "ingested_at")


def radar_quarantine(df_raw: DataFrame) -> DataFrame:
    """Radar rows ingest sets aside: reason, ID, date text, orbit, ingested_at."""
    q = _quarantine(bind_by_name(df_raw, RADAR_SCHEMA))
    return q.select("reason", "ID", "date", "orbit", "ingested_at")


def survey_points(points_raw: DataFrame, regions_raw: DataFrame) -> DataFrame:
    """Stacked, non-deleted survey points with region, label and (lat, lon).

    A NULL geometry keeps the point with NULL coordinates. The regions table is tiny and fixed
    (one row per survey area), so it is broadcast.
    """
    pts = bind_by_name(points_raw, SURVEY_POINT_SCHEMA)
    regions = bind_by_name(regions_raw, SURVEY_REGION_SCHEMA).select("region_id", "source_file")
    return (
        pts.where(~F.col("deleted"))
        .join(F.broadcast(regions), "source_file", "left")
        .select(
            "point_id", "region_id", "record_no", "Cropland",
            clean_double(F.col("geometry.y")).alias("lat"),
            clean_double(F.col("geometry.x")).alias("lon"),
        )
    )


def survey_regions(regions_raw: DataFrame) -> DataFrame:
    return bind_by_name(regions_raw, SURVEY_REGION_SCHEMA)


def score_requests(df_raw: DataFrame) -> DataFrame:
    return bind_by_name(df_raw, REQUEST_SCHEMA)


def answer_template(df_raw: DataFrame) -> DataFrame:
    """Answer template bound by name; extra columns pass through."""
    return bind_by_name(df_raw, TEMPLATE_SCHEMA, keep_extra=True)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> None:
    """Write ``df`` to ``path``, replacing earlier output."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", header).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(path)
    else:
        w.format(fmt).save(path)


# Text tokens read as missing in exported CSV files.
MISSING_TOKENS = ("", "NA", "nan")
# Stands for an empty field without quotes while reading, to tell it from an empty text.
_NO_VALUE = "\x01"


def feature_schema(with_label: bool = False) -> dict[str, str]:
    """Column types of the 41-feature table (plus ``label`` for training rows)."""
    from cropscope.plans.features import FEATURES

    types = {"ID": "string"}
    for f in FEATURES:
        types[f] = {"NDVI_green_count": "bigint", "NDVI_max_doy": "int"}.get(f, "double")
    if with_label:
        types["label"] = "int"
    return types


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Every column of a CSV with a header, as text; NULL where a field is empty without quotes.

    ``multiline`` allows line breaks inside fields, at the price of one task per file.
    """
    return (
        spark.read.option("header", True).option("inferSchema", False).option("multiLine", multiline)
        .option("escape", '"').option("nullValue", _NO_VALUE).csv(path)
    )


def read_csv_by_name(
    spark: SparkSession, path: str, schema: dict[str, str], multiline: bool = False, missing: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Read CSV with a header, binding columns by header name and casting to ``schema``.

    Extra columns are ignored, column order in the file does not matter, and the tokens in
    ``missing`` become NULL, as does a field that is empty without quotes. An absent required column raises ``MissingColumnError``.
    """
    raw = read_csv_text(spark, path, multiline)
    absent = [c for c in schema if c not in raw.columns]
    if absent:
        raise MissingColumnError(f"missing required columns: {absent}")
    cols = []
    for name, typ in schema.items():
        c = F.col(f"`{name}`")
        c = F.when(~c.isin(*missing), c) if missing else c
        cols.append(c.cast(typ).alias(name))
    return raw.select(*cols)


def read_feature_csv(spark: SparkSession, path: str, with_label: bool = False) -> DataFrame:
    """A feature table exported by :func:`write_table` as CSV."""
    return read_csv_by_name(spark, path, feature_schema(with_label))
