"""A site-keyed Parquet table that is updated in place, one hash bucket at a time.

Rows are stored partitioned by ``bucket = pmod(xxhash64(key), buckets)``. Every write first brings the rows
of a bucket together, so that a bucket is one file and not one for each task. An upsert rewrites only
the buckets holding updated keys: their merged content is staged first and then swapped in
with dynamic partition overwrite, so untouched buckets are never read or written and rerunning
an upsert with the same rows leaves the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.session import cut_lineage, work_path

DEFAULT_BUCKETS = 64


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder that holds anything. Storage errors are raised."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(p) and len(fs.listStatus(p)) > 0
    )


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _gathered(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.repartition(min(buckets, 2 * rows.sparkSession.sparkContext.defaultParallelism), "bucket")


def write_buckets(rows: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS, dynamic: bool = False) -> None:
    """Write ``rows``, which have a ``bucket``, with one file for each bucket. A task writes several small ones.

    With ``dynamic`` only the buckets found in ``rows`` are replaced, else the whole folder.
    """
    out = _gathered(rows, buckets).write.mode("overwrite").partitionBy("bucket")
    out.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)


def read(spark: SparkSession, path: str, key: str = "ID") -> DataFrame:
    """The stored rows, without the bucket column."""
    return spark.read.parquet(path).drop("bucket")


def upsert(spark: SparkSession, updates: DataFrame, path: str, key: str = "ID", buckets: int = DEFAULT_BUCKETS) -> None:
    """Insert or replace the rows of ``updates`` by ``key``; other rows stay untouched."""
    upd = cut_lineage(_gathered(updates.withColumn("bucket", bucket_of(key, buckets)), buckets))  # used several times below
    if not exists(spark, path):
        write_buckets(upd, path, buckets)
        return
    # At most ``buckets`` values, so only the folders of touched buckets are listed and read.
    touched = [r[0] for r in upd.select("bucket").distinct().collect()]
    current = spark.read.parquet(path).where(F.col("bucket").isin(touched))
    merged = current.join(upd.select(key), key, "left_anti").unionByName(upd)
    stage = work_path(spark, "staging", uuid.uuid4().hex)
    write_buckets(merged, stage, buckets)
    write_buckets(spark.read.parquet(stage), path, buckets, dynamic=True)
    _delete_own(spark, stage)


def replace(spark: SparkSession, rows: DataFrame, path: str, key: str = "ID", buckets: int = DEFAULT_BUCKETS) -> None:
    """Write ``rows`` as the whole table."""
    write_buckets(rows.withColumn("bucket", bucket_of(key, buckets)), path, buckets)
