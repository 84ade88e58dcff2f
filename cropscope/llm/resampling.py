"""Draw the documents that look most like a target collection, by importance resampling.

Texts become bags of word n-grams, hashed into a fixed number of buckets. Each bucket's share among
the target texts, against its share among all documents, gives the gain of its n-grams. A document's
weight is their mean gain. A random number made from its key is added, so that taking the highest sums
draws documents without replacement, likelier the higher their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropscope.llm.characters import in_chunks
from cropscope.llm.prefix_crc import ngram_crcs
from cropscope.llm.storage import prepare, stored


def ngram_buckets(docs: DataFrame, key: str, text: str, most_words: int, buckets: int) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and the bucket of every n-gram (``buckets``, 32-bit integers)."""
    prepare(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for a, b in in_chunks([len(t) for t in texts], 1_000_000, 4096):
                crcs, features, words = ngram_crcs(texts[a:b], most_words)
                ends = pa.py_buffer(np.cumsum(np.append(0, 4 * features)).astype(np.int32))
                held = pa.Array.from_buffers(pa.binary(), b - a, [None, ends, pa.py_buffer((crcs % np.uint32(buckets)).astype("<u4"))])
                columns = [batch.column("key").slice(a, b - a), pa.array(words), pa.array(features), held]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "n_words", "n_features", "buckets"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(find, f"key {kind}, n_words long, n_features long, buckets binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all rows fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column("buckets"):
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u4"), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, rounded down.

    Every bucket counts as if it held one n-gram more, so that none is empty.
    """
    size, s, t = float(len(source)), source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, the same for a key in every run."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2**32)))


def importance_ranks(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
    percent: int = 25, min_words: int = 20, most_words: int = 2, buckets: int = 10_000, seed: int = 7,
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the rows with at least ``min_words`` words and a key, ``percent`` in a hundred are drawn: those
    with the highest scores, ties going to the smaller key. ``rank`` counts them from 1 and is null for
    all others. A text without words, also a null one, weighs 0. A row with a null key has no score.
    Rows that repeat a key are drawn one by one. An empty ``target`` is allowed.
    """
    features = stored(ngram_buckets(docs, key, text, most_words, buckets), "features")
    wanted = stored(ngram_buckets(target.withColumn("__none", F.lit(0)), "__none", target_text, most_words, buckets), "target")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    @F.arrow_udf("long")
    def weigh(rows: pa.Array) -> pa.Array:
        sets = [np.frombuffer(r.as_buffer(), "<u4") for r in rows]
        return pa.array([int(gains[s].sum()) // len(s) if len(s) else 0 for s in sets], pa.int64())

    weighed = features.select("key", "n_words", "n_features", weigh("buckets").alias("weight")).withColumn("score", F.col("weight") + _noise("key", seed))
    # Sorted by ranges, a row's rank is its place in its part plus the rows of all parts before it.
    weighed = weighed.withColumn("__out", (F.col("n_words") < min_words) | F.col("score").isNull())
    order = ["__out", F.desc("score"), "key"]
    placed = stored(weighed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", F.monotonically_increasing_id()), "scores")
    part = F.shiftright("__row", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if(~F.col("__out")).alias("able")).collect())
    drawn = percent * sum(r["able"] for r in sizes) // 100
    before = np.cumsum([0] + [r["n"] for r in sizes]).tolist()
    parts = docs.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "__part long, __before long")
    rank = F.col("__before") + F.col("__row").bitwiseAND(2**33 - 1) + 1
    ranked = placed.join(F.broadcast(parts), part == F.col("__part"))
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resampled(docs: DataFrame, ranks: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose keys ``ranks`` has drawn, with their columns unchanged."""
    return docs.join(ranks.where("rank is not null").select(key), key, "left_semi").select(docs.columns)
