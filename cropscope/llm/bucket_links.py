"""Links between the members of hash buckets, without ever listing all pairs of a bucket.

Similarity joins put similar items into common buckets of several hash tables. Buckets with the
same members are compared once. A large bucket is cut into blocks, and every pair of blocks is a
task's work of its own, so that one huge group spreads over the cluster. A task compares whole
blocks as matrices and returns, for each item, the number of its links and one item that it hangs
together with: enough for exact link counts and connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.components import connected_components

Compare = Callable[[int, list[bytes], list[bytes]], np.ndarray]
_KEYS = ["bucket", "low", "high"]


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """Whole groups of rows with equal keys, from batches sorted by key."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = {c: batch[c].to_numpy() for c in batch.columns}
        if held:
            rows = {c: np.concatenate([held[c], v]) for c, v in rows.items()}
        new = np.zeros(len(rows["bucket"]), bool)
        for k in _KEYS:
            new[1:] |= rows[k][1:] != rows[k][:-1]
        cuts = [0, *np.flatnonzero(new)]
        for a, b in zip(cuts, cuts[1:]):
            yield {c: v[a:b] for c, v in rows.items()}
        held = {c: v[cuts[-1] :] for c, v in rows.items()}
    if held and len(held["bucket"]):
        yield held


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Smallest row that each of ``n`` rows hangs together with, by links between left and right rows."""
    root = np.arange(n)
    while True:
        was = root.copy()
        at_left = np.where(linked, root[right], n).min(axis=1, initial=n)
        np.minimum.at(root, left, at_left)
        at_right = np.where(linked, root[left][:, None], n).min(axis=0, initial=n)
        np.minimum.at(root, right, at_right)
        if (root == was).all():
            return root


def bucket_links(tables: DataFrame, items: DataFrame, compare: Compare, block_rows: int) -> DataFrame:
    """Rows ``node``, ``links`` and ``root``; the links of a node are to be summed over its rows.

    ``tables`` holds ``node``, ``hash_table`` (int) and ``bucket`` (long); ``items`` holds ``node``,
    ``weight`` (how many links a link to it counts for) and ``data`` (binary).
    ``compare(hash_table, left, right)`` returns the matrix of links between two lists of data.
    It must leave out pairs that already share a bucket in a lower table, so that each link is
    found once.
    """
    buckets = tables.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("hash_table").alias("hash_table"), F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("members")
    ).where("n > 1")
    once = buckets.groupBy("n", "first", "members").agg(F.min(F.struct("hash_table", "bucket")).alias("b"))
    blocks = once.select("b.*", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node", F.lit(3)), F.col("blocks")).cast("int")
    placed = (
        tables.select("node", "bucket").join(blocks, "bucket")
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "hash_table", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    kind = tables.schema["node"].dataType.simpleString()

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in _groups(batches):
            one_block = g["low"][0] == g["high"][0]
            left = np.flatnonzero(g["own"] == g["low"])
            right = left if one_block else np.flatnonzero(g["own"] == g["high"])
            if not len(left) or not len(right):
                continue
            data = g["data"]
            linked = compare(int(g["hash_table"][0]), [data[i] for i in left], [data[i] for i in right])
            if one_block:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            n, weight = np.zeros(len(data), np.int64), g["weight"].astype(np.int64)
            n[left] = linked @ weight[right]
            if not one_block:
                n[right] = linked.T @ weight[left]
            root, some = _roots(linked, left, right, len(data)), n > 0
            yield pd.DataFrame({"node": g["node"][some], "links": n[some], "root": g["node"][root[some]]})

    return (
        placed.join(items, "node").repartition(*_KEYS).sortWithinPartitions(*_KEYS)
        .mapInPandas(link, f"node {kind}, links long, root {kind}")
    )


def link_classes(items: DataFrame, found: DataFrame) -> DataFrame:
    """``node``, ``class_id``, ``n_links`` and ``keeper`` of every item, from the rows of ``bucket_links``.

    ``items`` holds ``node``, ``copies`` (equal rows that it stands for) and ``least_key`` (their
    smallest key). ``class_id`` is the smallest key that links connect, and ``keeper`` marks the node
    it comes from. ``n_links`` counts the rows, copies included, that a row of the node is directly
    linked to.
    """
    groups = connected_components(found.select("node", "root"))
    direct = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = items.join(groups, "node", "left").join(direct, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min(F.struct(F.col("least_key").isNull(), "least_key", "node")).alias("least"))
    return known.join(least, "component").select(
        "node", F.col("least.least_key").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), (F.col("least.node") == F.col("node")).alias("keeper"),
    )
