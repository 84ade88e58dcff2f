"""Jaccard self-join of texts on word n-grams, with Bayesian pruning of candidates.

Texts become sets of hashed word five-grams. MinHash values, cut into bands, propose candidates. A
candidate pair's values are then compared a few at a time; with a uniform prior, the matches so far
give the probability that the similarity reaches the threshold, and the pair is dropped as soon as
that falls below a small tolerance. The rest is verified on the full sets.

Equal texts are joined as one item that counts for all its copies, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropscope.llm.bucket_links import bucket_links, link_classes
from cropscope.llm.characters import in_chunks, mix, words_of
from cropscope.llm.key_filter import possible_members
from cropscope.llm.storage import prepare, stored

BANDS, ROWS = 20, 4
HASHES = BANDS * ROWS
STEP = 16
_SEEDS = np.random.default_rng(17).integers(1, 2**63, (2, HASHES), dtype=np.uint64) | np.uint64(1)


def ngrams(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word n-grams of all texts in order, and their number per text.

    A text of fewer than ``n`` words has one n-gram of all its words; one without words has none.
    """
    _, _, word, count = words_of(texts)
    stop = np.repeat(np.cumsum(count), count)
    at = np.arange(len(word))
    total = np.zeros(len(word), np.uint64)
    for k in range(n):
        later = np.minimum(at + k, len(word) - 1)
        total = mix(total + np.where(at + k < stop, word[later], 0).astype(np.uint64) + np.uint64(k))
    first = at == stop - np.repeat(count, count)
    return total[(at + n <= stop) | first], np.where(count > 0, np.maximum(count - n + 1, 1), 0)


def _sketch(texts: list[str], n: int) -> list[bytes | None]:
    out: list[bytes | None] = []
    for a, b in in_chunks([len(t) for t in texts], 300_000, 2048):
        grams, count = ngrams(texts[a:b], n)
        some = count > 0
        least = np.zeros((int(some.sum()), HASHES), np.uint32)
        if len(grams):
            starts = (np.cumsum(count) - count)[some]
            for k in range(HASHES):
                least[:, k] = np.minimum.reduceat((grams * _SEEDS[0, k] + _SEEDS[1, k]) >> np.uint64(32), starts)
        rows = iter(least)
        out += [next(rows).tobytes() if s else None for s in some]
    return out


@lru_cache
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For every ``STEP`` compared hashes, the fewest matches that keep a pair in the running."""
    x = (np.arange(4000) + 0.5) / 4000
    out = []
    for h in range(STEP, HASHES + 1, STEP):
        for m in range(h + 1):
            p = m * np.log(x) + (h - m) * np.log1p(-x)
            p = np.exp(p - p.max())
            if p[x >= threshold].sum() / p.sum() >= tolerance:
                break
        out.append(m)
    return tuple(out)


def _unpack(data: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    size = 4 * HASHES
    return np.stack([np.frombuffer(d, np.uint32, HASHES) for d in data]), [np.frombuffer(d, np.uint64, offset=size) for d in data]


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all left with all right sets."""
    grams, column = np.unique(np.concatenate(left + right), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    common = np.isin(np.arange(len(grams)), column[row < len(left)]) & np.isin(np.arange(len(grams)), column[row >= len(left)])
    place, keep = np.cumsum(common) - 1, common[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total, width = np.zeros((len(left), len(right)), np.float32), 8192
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(left) + len(right), min(width, int(common.sum()) - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        total += held[: len(left)] @ held[len(left) :].T
    return total


def links_between(table: int, left: list[bytes], right: list[bytes], threshold: float, tolerance: float) -> np.ndarray:
    """Which pairs reach the threshold and share no band before ``table``."""
    (a, a_sets), (b, b_sets) = _unpack(left), _unpack(right)
    alive = np.ones((len(a), len(b)), bool)
    for band in range(table):
        same = np.ones_like(alive)
        for k in range(band * ROWS, (band + 1) * ROWS):
            same &= a[:, k][:, None] == b[:, k]
        alive &= ~same
    i, j = np.nonzero(alive)
    matches = np.zeros(len(i), np.int64)
    for step, least in enumerate(least_matches(threshold, tolerance)):
        at = slice(step * STEP, (step + 1) * STEP)
        matches = matches + (a[i, at] == b[j, at]).sum(axis=1)
        keep = matches >= least
        i, j, matches = i[keep], j[keep], matches[keep]
    linked = np.zeros_like(alive)
    if len(i):
        rows, columns = np.unique(i), np.unique(j)
        shared = _shared([a_sets[r] for r in rows], [b_sets[c] for c in columns])
        both = np.array([len(s) for s in a_sets])[i] + np.array([len(s) for s in b_sets])[j]
        common = shared[np.searchsorted(rows, i), np.searchsorted(columns, j)].astype(np.float64)
        linked[i, j] = common >= threshold * (both - common) - 1e-9
    return linked


def text_key(text: Column) -> Column:
    """Digest under which equal texts meet; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def ngram_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8,
    tolerance: float = 1e-6, block_rows: int = 384,
) -> DataFrame:
    """One row per text: its digest ``node``, ``class_id``, ``n_links`` and ``keeper``.

    ``class_id`` is the smallest key among all documents that links connect, and ``keeper`` says
    whether the document of that key has this text. ``n_links`` counts the documents, copies
    included, that a document with this text is directly linked to. Texts without words link to
    their exact copies only; null and empty texts are copies of each other.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("node", text_key(F.col("text")))

    @F.pandas_udf("binary")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series(_sketch(texts.tolist(), n), dtype=object)

    @F.pandas_udf("binary")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(ngrams([t], n)[0]).tobytes() for t in texts], dtype=object)

    @F.pandas_udf("array<long>")
    def bands(sketches: pd.Series) -> pd.Series:
        held = np.stack([np.frombuffer(s, np.uint32) for s in sketches]).reshape(len(sketches), BANDS, ROWS).astype(np.uint64)
        total = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(sketches), 1), np.uint64)
        for k in range(ROWS):
            total = mix(total + held[:, :, k])
        return pd.Series(list(total.view(np.int64)))

    texts = stored(
        docs.select("key", "node", sketch("text").alias("sketch")).groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("key").alias("least_key"), F.first("sketch").alias("sketch"))
        .withColumnRenamed("node", "digest").withColumn("node", F.monotonically_increasing_id()),
        "texts",
    )
    tables = texts.where("sketch is not null").select("node", F.posexplode(bands("sketch")).alias("hash_table", "bucket"))
    tables = stored(tables, "bands")
    shared = tables.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    candidates = tables.join(shared, "bucket").select("node").distinct()
    wanted = stored(texts.join(candidates, "node").select("node", "digest", "sketch", "copies"), "candidates")
    likely = possible_members(docs.withColumnRenamed("node", "digest"), F.col("digest"), wanted.select("digest")).where("__possible")
    sets = likely.join(wanted, "digest").groupBy("node").agg(*[F.first(c).alias(c) for c in ("text", "sketch", "copies")])
    items = sets.select("node", F.col("copies").alias("weight"), F.concat("sketch", grams("text")).alias("data"))

    def compare(table: int, left: list[bytes], right: list[bytes]) -> np.ndarray:
        return links_between(table, left, right, threshold, tolerance)

    found = stored(bucket_links(tables, items, compare, block_rows), "links")
    return link_classes(texts, found).join(texts.select("node", "digest"), "node").drop("node").withColumnRenamed("digest", "node")


def keep_one_per_class(docs: DataFrame, classes: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of ``docs`` that stand for their class in ``classes``, with their columns unchanged.

    Of rows that repeat both key and text, one stays.
    """
    classes = stored(classes, "classes")
    crowded = classes.where("not keeper or n_links > 0").select("node")
    marked = possible_members(docs.withColumn("__text", text_key(F.col(text))), F.col("__text"), crowded)
    keepers = classes.where("keeper").select(F.col("node").alias("__node"), F.col("class_id").alias("__class"))
    same = (F.col("__text") == F.col("__node")) & F.col(key).eqNullSafe(F.col("__class"))
    chosen = marked.where("__possible").join(keepers, same, "left_semi").dropDuplicates(["__text", key])
    return marked.where("not __possible").unionByName(chosen).select(docs.columns)
