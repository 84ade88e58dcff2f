"""Whole jobs that start from files as users hold them: CSV exports and point shapefiles.

CSV columns are bound by header name, so their order and further columns do not matter. Each function
takes the paths of its inputs and of the folder for its output, and replaces output of an earlier run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropscope.plans import datasets, model, submission
from cropscope.session import cut_lineage
from cropscope.sources import tables
from cropscope.sources.shapefile import read_point_shapefiles

_PLACE = {"ID": "string", "date": "string", "translated_lat": "double", "translated_lon": "double"}
OPTICAL_COLUMNS = _PLACE | {band: "double" for band in tables.BANDS}
RADAR_COLUMNS = _PLACE | {"VH": "double", "VV": "double"}


def _rows(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    """Rows of CSV files. A field may hold line breaks, so Spark reads a file as a whole: exports should come in several."""
    return tables.bind_by_name(tables.read_csv_by_name(spark, path, schema, multiline=True), schema)


def label_points(spark: SparkSession, folder: str) -> DataFrame:
    """Survey points of one shapefile per region; regions are numbered by file name."""
    points = read_point_shapefiles(spark, folder)
    # One row per shapefile.
    regions = points.select("source_file").distinct().withColumn("region_id", F.row_number().over(Window.orderBy("source_file")))
    return points.join(F.broadcast(regions), "source_file").drop("source_file")


def features_from_files(spark: SparkSession, optical: str, radar: str, requests: str, shapefiles: str, out: str) -> DataFrame:
    """Write the training and the scoring table as CSV under ``out``; return the training table.

    ``optical``, ``radar`` and ``requests`` are CSV files or folders of them, ``shapefiles`` a folder.
    Empty fields, ``NA`` and ``nan`` are missing values. An absent required column is an error.
    """
    o, r = _rows(spark, optical, OPTICAL_COLUMNS), _rows(spark, radar, RADAR_COLUMNS)
    wanted = _rows(spark, requests, {"ID": "string"})
    training = os.path.join(out, "training_features")
    tables.write_table(datasets.training_table(o, r, label_points(spark, shapefiles)), training, fmt="csv")
    tables.write_table(datasets.scoring_table(o, r, wanted), os.path.join(out, "scoring_features"), fmt="csv")
    return tables.read_feature_csv(spark, training, with_label=True)


def answer_from_files(
    spark: SparkSession, training: str, scoring: str, template: str, out: str, params: model.BoostingParams = model.BoostingParams()
) -> DataFrame:
    """Fit on the training CSV, score the scoring CSV and write the answer in the template's layout.

    The template may lack ``Cropland``; its other columns are text that comes back unchanged. A repeated
    template ID is an error.
    """
    train = cut_lineage(tables.read_feature_csv(spark, training, with_label=True))
    fitted, _ = model.fit_or_load(spark, model.with_class_weight(train, model.class_balance(train)), params, "final")
    scored = model.score(fitted, tables.read_feature_csv(spark, scoring)).select("ID", F.col("prediction").alias("Cropland"))
    answer = submission.align_to_template(tables.read_csv_text(spark, template, multiline=True), scored)
    path = os.path.join(out, "answer")
    submission.write_answer(answer, path)
    return tables.read_csv_by_name(spark, path, dict(answer.dtypes), multiline=True, missing=())
