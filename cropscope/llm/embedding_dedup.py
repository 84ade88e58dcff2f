"""Near-duplicate embeddings by random-hyperplane hashing, exact cosines and connected components.

A vector's signs against random hyperplanes form its code in each of several hash tables. Vectors
with equal codes are compared by their exact cosine. The number of hyperplanes grows with the
logarithm of the table, which keeps buckets small, and the number of tables follows from it, so that
a pair right at the threshold is missed with a probability of at most ``miss``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.bucket_links import bucket_links, link_classes
from cropscope.llm.storage import prepare, stored


def hash_plan(n: int, threshold: float, miss: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables for ``n`` vectors."""
    planes = min(max(math.ceil(math.log2(max(n, 2) / 64)), 8), 24)
    meet = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(miss) / math.log1p(-meet))


def unit_vector(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length one in double precision; None if it is null, zero or not all finite."""
    if vector is None or not len(vector):
        return None
    v = np.asarray(vector, np.float64)
    largest = np.abs(v).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    v = v / largest
    return v / np.sqrt(v @ v)


def embedding_classes(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    threshold: float = 0.93, miss: float = 1e-5, block_rows: int = 512,
) -> DataFrame:
    """One row per row of ``vectors``: its key, ``n_links``, ``component_id`` and ``kept``.

    Only vectors with the same non-null label and number of components are compared. Vectors that
    are null, empty, zero, or hold null or non-finite components link with nothing, and form a
    component of their own. Equal vectors with equal labels are one item with several copies.
    """
    prepare(vectors.sparkSession)
    planes, tables = hash_plan(vectors.count(), threshold, miss)

    @F.pandas_udf("binary")
    def unit(column: pd.Series) -> pd.Series:
        found = [unit_vector(v) for v in column]
        return pd.Series([None if v is None else v.tobytes() for v in found], dtype=object)

    @F.pandas_udf("binary")
    def codes(column: pd.Series) -> pd.Series:
        held, out = [np.frombuffer(v) for v in column], []
        for size in {len(v) for v in held}:
            normals = np.random.default_rng(size).normal(size=(size, tables * planes))
            at = [i for i, v in enumerate(held) if len(v) == size]
            signs = (np.stack([held[i] for i in at]) @ normals > 0).reshape(len(at), tables, planes)
            out += zip(at, (signs @ (1 << np.arange(planes))).astype(np.int32))
        return pd.Series([c.tobytes() for _, c in sorted(out, key=lambda x: x[0])], dtype=object)

    @F.pandas_udf("array<int>")
    def listed(column: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(c, np.int32) for c in column], dtype=object)

    def compare(table: int, left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = (np.stack([np.frombuffer(d, np.int32, tables) for d in side]) for side in (left, right))
        x, y = (np.stack([np.frombuffer(d[4 * tables :]) for d in side]) for side in (left, right))
        linked = x @ y.T >= threshold
        for earlier in range(table):
            linked &= a[:, earlier][:, None] != b[:, earlier]
        return linked

    rows = vectors.select(F.col(key).alias("key"), F.col(label).cast("string").alias("label"), unit(F.col(vector)).alias("unit"))
    comparable = F.col("label").isNotNull() & F.col("unit").isNotNull()
    node = F.md5(F.concat(F.col("label").cast("binary"), F.lit("\n").cast("binary"), F.col("unit")))
    rows = stored(rows.withColumn("node", F.when(comparable, node)), "vectors")
    items = stored(
        rows.where("node is not null").groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("key").alias("least_key"), F.first("label").alias("label"), F.first("unit").alias("unit"))
        .withColumn("codes", codes("unit")),
        "items",
    )
    hashed = items.select("node", "label", F.length("unit").alias("size"), F.posexplode(listed("codes")).alias("hash_table", "code"))
    hashed = hashed.select("node", "hash_table", F.xxhash64("label", "size", "hash_table", "code").alias("bucket"))
    data = items.select("node", F.col("copies").alias("weight"), F.concat("codes", "unit").alias("data"))
    found = stored(bucket_links(hashed, data, compare, block_rows), "links")
    classes = link_classes(items, found)
    component = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("class_id"))
    return rows.select("key", "node").join(classes, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"),
    )
