"""What all operators need of a session: small batches for Python, and stored intermediate tables.

Tables lie in the shared folder, so that lost executors never cost earlier work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cropscope.session import ship_library, work_path


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare(spark: SparkSession) -> None:
    """Make the package known to Python workers, and hand them texts in batches of 4 MB.

    A batch takes up its size several times over, in the JVM and in Python. A size that the session
    already sets stays.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the workspace and read it back."""
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
