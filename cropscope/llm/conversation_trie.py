"""Trie of the common beginnings of conversations, with totals over every subtree.

A node stands for one sequence of first turns, and its members are the conversations that start with it.
Totals come from a centroid decomposition of the forest of parent edges. Each component is split at a
node that leaves parts of at most half its weight. What lies at and below that node is summed once and
added to the nodes on the path from it to the component's top; then the parts are split in turn. The
number of rounds grows with the logarithm of the number of conversations, however long they are.

Spark splits the components that hold many conversations, all at once in each round. Those that are
small enough are dealt out to tasks, which split them further by the same method.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.llm.storage import prepare, stored

_BATCH_ROWS = 50_000


def subtree_totals(parent: np.ndarray, depth: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` over the subtree of every node; ``parent`` is -1 at the tops."""
    above, total = parent.copy(), np.zeros_like(values)
    size = np.ones(len(parent), np.int64)
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1) if len(parent) else []:
        inner = level[above[level] >= 0]
        np.add.at(size, above[inner], size[inner])
    left = np.arange(len(parent))
    top = np.empty(len(parent), np.int64)
    while len(left):
        top[left] = np.where(above[left] >= 0, above[left], left)
        while (top[top[left]] != top[left]).any():
            top[left] = top[top[left]]
        # The smallest subtree with at least half of a component's nodes; all such lie on one path.
        heavy = left[2 * size[left] >= size[top[left]]]
        heavy = heavy[np.lexsort((size[heavy], top[heavy]))]
        centroid = heavy[np.append(True, top[heavy][1:] != top[heavy][:-1])]
        is_centroid = np.zeros(len(parent), bool)
        is_centroid[centroid] = True
        # Removing them makes their children the tops of new components, whose totals are summed.
        left = left[~is_centroid[left]]
        cut = left[(above[left] >= 0) & is_centroid[above[left]]]
        above[cut] = -1
        top[left] = np.where(above[left] >= 0, above[left], left)
        while (top[top[left]] != top[left]).any():
            top[left] = top[top[left]]
        part = np.zeros_like(values)
        np.add.at(part, top[left], values[left])
        below = values.copy()
        np.add.at(below, parent[cut], part[cut])
        total[centroid] += below[centroid]
        at, source = above[centroid], centroid
        while len(at := at[on := at >= 0]):
            source = source[on]
            np.add.at(total, at, below[source])
            np.subtract.at(size, at, size[source])
            at = above[at]
    return total


def _whole_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``top``, in frames that hold whole components."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _BATCH_ROWS:
            rows = pd.concat(held)
            last = rows["top"].to_numpy() == rows["top"].iloc[-1]
            if not last.all():
                yield rows[~last]
            held = [rows[last]]
    if held:
        yield pd.concat(held)


def _totals_in_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _whole_components(batches):
        rows = rows.reset_index(drop=True)
        place = pd.Series(rows.index, index=rows["node"])
        parent = place.reindex(rows["parent"]).fillna(-1).to_numpy().astype(np.int64)
        parent[(rows["node"] == rows["top"]).to_numpy()] = -1
        total = subtree_totals(parent, rows["depth"].to_numpy(), rows[["leaves", "tokens"]].to_numpy())
        yield pd.DataFrame({"node": rows["node"], "leaves": total[:, 0], "tokens": total[:, 1]})


def _split(state: DataFrame, big: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split every component in ``big`` at its centroid: what is left, and totals to add to nodes."""
    state = state.join(big, "top")
    centroids = stored(
        state.where("2 * weight >= all_weight").groupBy("top")
        .agg(F.max_by(F.struct("node", "conv", "depth", "weight"), "depth").alias("c"), F.min("depth").alias("top_depth")),
        "centroids",
    )
    at = paths.select(F.col("conv").alias("__conv"), F.col("depth").alias("__depth"), F.col("node").alias("__node"), "next")
    same = (F.col("conv") == F.col("__conv")) & (F.col("c.depth") == F.col("__depth"))
    under = (F.col("depth") >= F.col("c.depth")) & F.col("__node").eqNullSafe(F.col("c.node"))
    parts = stored(state.join(centroids, "top").join(at, same, "left").withColumn("under", under).drop("__conv", "__depth", "__node"), "parts")
    below = parts.where("under").groupBy("top").agg(F.sum("leaves").alias("leaves"), F.sum("tokens").alias("tokens"))
    rising = centroids.join(below, "top").join(at, F.col("c.conv") == F.col("__conv")).where("__depth between top_depth and c.depth")
    rising = stored(rising.select(F.col("__node").alias("node"), "leaves", "tokens", F.col("c.weight").alias("gone")), "rising")
    rest = parts.where("node != c.node").join(rising.select("node", "gone"), "node", "left")
    rest = rest.withColumn("top", F.when(F.col("under"), F.col("next")).otherwise(F.col("top")))
    rest = rest.withColumn("weight", F.col("weight") - F.coalesce("gone", F.lit(0)))
    return stored(rest.select("node", "parent", "conv", "depth", "weight", "leaves", "tokens", "top"), "components"), rising.drop("gone")


def _ends_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined keys of the conversations that end at each node.

    Keys are joined where ranges of them lie, so that the one task that must read all of a node's keys in
    order only meets long pieces of text.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for node, rows in groupby(zip(batch["node"], batch["conv"]), itemgetter(0)):
                keys = [key for _, key in rows]
                found.append((node, keys[0], ",".join(map(str, keys))))
            yield pd.DataFrame(found, columns=["node", "first", "keys"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, text in zip(batch["node"], batch["keys"]):
                if key != node:
                    done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            yield pd.DataFrame([d for d in done if d[0] is not None], columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})

    kind = ends.schema["conv"].dataType.simpleString()
    pieces = ends.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInPandas(join, f"node string, first {kind}, keys string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digest, "node string, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
    role: str = "role", text: str = "text", most_in_task: int = 2000,
) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one at ``depth`` 0 on.

    A node is named by ``key``, its smallest member, and ``depth``, its number of turns. ``parent_<key>``
    is the smallest member of its parent. ``n_convs`` counts members, ``n_children`` children and
    ``n_leaves`` the childless nodes of its subtree. ``saved_tokens`` are the words that need no second
    encoding if members share them: over the subtree, the words of each node's last text times its
    members but one. ``ends_sha256`` digests the keys of the members that end here.

    Turns follow ``order``, nulls first; turns that share it stand in a fixed order of their own. Null roles
    and texts count as empty. ``conversations`` may name more keys, of conversations without turns.
    Rows without a key are left out. Keys must be whole numbers. No rows give no nodes.

    Components of up to ``most_in_task`` conversations are finished in one task.
    """
    prepare(turns.sparkSession)
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    turns = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conv"), F.lit(1).alias("said"), F.col(order).alias("turn"), F.xxhash64(*said).alias("one"),
        F.xxhash64(*said[::-1]).alias("two"), F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    keys = turns.select("conv")
    if conversations is not None:
        keys = keys.union(conversations.where(F.col(key).isNotNull()).select(key))
    starts = keys.distinct().selectExpr("conv", "0 as said", "null as turn", "0L as one", "0L as two", "0L as words")
    ordered = Window.partitionBy("conv").orderBy("said", F.col("turn").asc_nulls_first(), "one", "two")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = starts.union(turns).withColumn("depth", F.row_number().over(ordered).cast("long") - 1)
    # Hashes of all turns up to here, each with its place, make the name of the beginning.
    name = [F.hex(F.bit_xor(F.xxhash64("depth", c)).over(so_far)) for c in ("one", "two")]
    rows = rows.withColumn("node", F.concat_ws("-", *name))
    paths = stored(
        rows.select("conv", "depth", "node", F.lead("node").over(ordered).alias("next"), F.lag("node").over(ordered).alias("parent"), "words"), "paths"
    )
    nodes = paths.groupBy("node", "parent", "depth").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.first("words").alias("words"), F.max("next").isNull().cast("long").alias("leaves")
    )
    nodes = stored(nodes.withColumn("tokens", (F.col("n_convs") - 1) * F.col("words")), "nodes")

    root = nodes.where("depth = 0").first()
    state = nodes.select("node", "parent", "conv", "depth", F.col("n_convs").alias("weight"), "leaves", "tokens", F.lit(root and root["node"]).alias("top"))
    small, added = [], []
    while True:
        whole = state.where("node = top").select("top", F.col("weight").alias("all_weight"))
        big = stored(whole.where(F.col("all_weight") > most_in_task), "large")
        if big.isEmpty():
            small.append(state)
            break
        small.append(state.join(big, "top", "left_anti").select(state.columns))
        state, totals = _split(state, big, paths)
        added.append(totals)
    totals = small[0]
    for more in small[1:]:
        totals = totals.union(more)
    totals = totals.repartition("top").sortWithinPartitions("top").mapInPandas(_totals_in_tasks, "node string, leaves long, tokens long")
    for more in added:
        totals = totals.union(more)
    totals = totals.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("tokens").alias("saved_tokens"))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    ends = _ends_hashes(paths.where("next is null").select("node", "conv"))
    found = nodes.join(totals, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
    return found.select(
        F.col("conv").alias(key), "depth", F.col("parent_conv").alias(f"parent_{key}"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
