"""Resumable job stages: each stage's output is written once and reused after a restart."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession


def run_key(spark: SparkSession, base: str, params) -> str:
    """Identity of a run: its input folder, the input files' sizes and times, and the settings."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    text = "|".join(sorted(parts)) + repr(sorted(asdict(params).items()))
    return hashlib.sha256(text.encode()).hexdigest()[:20]


class Run:
    """Stage outputs of one run under ``root``; a stage with a completion marker is not redone."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def done(self, name: str) -> bool:
        jvm, fs = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(name) + ".done"))

    def mark(self, name: str) -> None:
        jvm, fs = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(self.path(name) + ".done"), True).close()

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage's table: read back when finished before, else built, written and marked."""
        if not self.done(name):
            build().write.mode("overwrite").parquet(self.path(name))
            self.mark(name)
        return self.spark.read.parquet(self.path(name))
