"""The answer file: predictions attached to the answer template by site ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RepeatedTemplateIdError(ValueError):
    """The answer template lists a site ID more than once."""


def align_to_template(template: DataFrame, predictions: DataFrame, key: str = "ID", target: str = "Cropland") -> DataFrame:
    """One row per predicted ID with the template's other columns attached by ID.

    Predicted IDs missing from the template get NULL extras; template-only IDs are left out and
    the template's own placeholder ``target`` is discarded. A repeated template ID is an error.
    """
    repeated = template.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise RepeatedTemplateIdError(f"answer template repeats {key} {repeated[0][key]!r}")
    extras = template.drop(target)
    cols = [c for c in extras.columns if c != key]
    return predictions.select(key, target).join(extras, key, "left").select(key, *cols, F.col(target).cast("int"))


def write_answer(answer: DataFrame, path: str) -> None:
    """Write the answer as CSV with a header, ordered by ID, replacing earlier output."""
    answer.orderBy(F.col(answer.columns[0])).write.mode("overwrite").option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)
