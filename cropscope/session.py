"""Shared storage for a job: where intermediate tables, models and checkpoints live.

On a cluster the folder named by ``spark.checkpoint.dir`` is shared by every executor, so it is
where jobs write lineage-cutting tables, saved models and streaming checkpoints. The setting is
read from the session; ``cropscope.workspace.dir`` (settable at run time) takes precedence, to
give one application its own sub-folder. Only a local session with neither gets a fresh private
folder, as in tests; a cluster session without them is a configuration error.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORKSPACE_CONF = "cropscope.workspace.dir"


def workspace(spark: SparkSession) -> str:
    """Root folder for this application's intermediate output."""
    conf = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not conf:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        conf = tempfile.mkdtemp(prefix="cropscope-")
        spark.conf.set(WORKSPACE_CONF, conf)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(conf, "rdd-checkpoints"))
    return conf


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path under the workspace, e.g. ``work_path(spark, "models", "final")``."""
    return os.path.join(workspace(spark), *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so lost executors never replay its plan."""
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per session).

    Jobs that run Python on executors (SHAP attribution, shapefile decoding) call this; on a
    cluster that already installs the package it only adds a small zip to the session.
    """
    import io
    import uuid
    import zipfile

    if spark.conf.get("cropscope.library.shipped", "false") == "true":
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = work_path(spark, "lib", f"cropscope-{uuid.uuid4().hex[:12]}.zip")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set("cropscope.library.shipped", "true")
