"""Best-fit packing of tokenised documents into training sequences of fixed capacity.

An item above a third of the capacity shares its sequence with at most one other such item, so
these are matched first: from the largest down, each with the largest partner that still fits. Smaller
items then go, again from the largest down, to the sequence whose gap is the tightest fit.

Items of one length are interchangeable. So the plan is made for the histogram of lengths, which has at
most one entry per possible length whatever the number of documents, and Spark gives every item
its place by its rank among the items of its length.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.llm.characters import in_chunks, release_memory
from cropscope.llm.storage import prepare, stored

_CACHED = 600_000
#: White space and the solid text after it, up to punctuation that follows a letter. Byte-level BPE
#: splits texts at all of these places first, so it never merges across them. Special strings such as
#: <|endoftext|> start with a mark and hold no space, so they stay whole.
_SPACE = r"[^\S\x1c-\x1f]*"
_CHUNK = re.compile(_SPACE + r"[^\W\d_]++(?=[.,;:!?|&%$*#])|" + _SPACE + r"[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class ChunkedTokenizer:
    """Encodes texts chunk by chunk and remembers the ids of recent chunks.

    Special strings inside a text get their special ids, as the library does by default.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._ids: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [_CHUNK.findall(t) for t in texts]
        wanted = set().union(*split)
        new = list(wanted.difference(self._ids))
        if len(self._ids) + len(new) > _CACHED:
            self._ids.clear()
            new = list(wanted)
        for start in range(0, len(new), 20_000):
            some = new[start : start + 20_000]
            for chunk, found in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                ids = found.ids
                self._ids[chunk] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(self._ids.__getitem__, chunks)) for chunks in split]


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, in pieces of at most ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Only longer documents are cut; their first
    piece takes what is left over. A null text counts as empty, and yields just the end id.
    """
    prepare(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = ChunkedTokenizer(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            keys, texts = batch["key"].to_numpy(), [t or "" for t in batch["text"]]
            for a, b in in_chunks([len(t) for t in texts], 2_000_000, 2000):
                out = []
                for k, ids in zip(keys[a:b], tokenizer.encode_all(texts[a:b])):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    out += [(k, i, x, y - x, ids[4 * x : 4 * y]) for i, (x, y) in enumerate(zip(cuts, cuts[1:]))]
                yield pd.DataFrame(out, columns=["key", "piece", "start", "length", "ids"])
        del tokenizer
        release_memory()

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        encode, f"key {kind}, piece int, start long, length long, ids binary"
    )
    return pieces.withColumnRenamed("key", key)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` items of each length, as runs of equal sequences.

    A run (length, rank, n, sequence, offset) puts the items of that length with ranks from ``rank``
    on, ``n`` in all, at ``offset`` of the sequences from ``sequence`` on, one in each.
    """
    left = [0] * (capacity + 1)
    for length, n in counts.items():
        left[length] = n
    used, runs, gaps, sequences = [0] * (capacity + 1), [], {}, 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], n, sequence, offset))
        used[length] += n
        left[length] -= n

    third = capacity // 3
    for size in range(capacity, third, -1):
        while left[size]:
            fits = range(min(size, capacity - size), third, -1)
            partner = next((p for p in fits if left[p] > (p == size)), 0)
            n = left[size] // 2 if partner == size else min(left[size], left[partner]) if partner else left[size]
            put(size, n, sequences, 0)
            if partner:
                put(partner, n, sequences, size)
            gaps.setdefault(capacity - size - partner, []).append((sequences, n))
            sequences += n
    for size in range(third, 0, -1):
        while left[size]:
            gap = next((g for g in range(size, capacity + 1) if gaps.get(g)), 0)
            if gap:
                first, n = gaps[gap].pop()
            else:
                gap, first, n = capacity, sequences, -(-left[size] // (capacity // size))
                sequences += n
            each = min(gap // size, left[size])
            full = min(n, left[size] // each)
            if full < n:
                gaps.setdefault(gap, []).append((first + full, n - full))
            for i in range(each):
                put(size, full, first, capacity - gap + i * size)
            gaps.setdefault(gap - each * size, []).append((first, full))
    return runs


def pack(items: DataFrame, length: str = "length", capacity: int = 2048) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``, replacing columns of these names.

    Lengths must lie between 1 and ``capacity``. Within a sequence, items follow each other without
    a gap from offset 0. Every row is an item of its own, also one that repeats another.
    """
    prepare(items.sparkSession)
    items = items.drop("sequence_id", "offset")
    names = items.columns
    rows = stored(items.withColumn("__row", F.monotonically_increasing_id()), "pieces").withColumn("__part", F.shiftright("__row", 33))
    counts = stored(rows.groupBy("__part", F.col(length).alias("__length")).agg(F.count("*").alias("__n")), "lengths")
    histogram = {r["__length"]: r["n"] for r in counts.groupBy("__length").agg(F.sum("__n").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(histogram, capacity)), np.int64).reshape(-1, 5)
    order = (runs[:, 0] << 44) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(order, (lengths.to_numpy().astype(np.int64) << 44) + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 3] + ranks.to_numpy() - runs[at, 1], "offset": runs[at, 4]})

    before = F.sum("__n").over(Window.partitionBy("__length").orderBy("__part")) - F.col("__n")
    counts = counts.select(F.col("__part").alias("__p"), F.col("__length"), before.alias("__before"))
    within = F.row_number().over(Window.partitionBy("__part", length).orderBy("__row")) - 1
    ranked = rows.withColumn("__within", within).join(counts, (F.col("__part") == F.col("__p")) & (F.col(length) == F.col("__length")))
    return ranked.select(*names, place(F.col(length), F.col("__before") + F.col("__within")).alias("__at")).select(*names, "__at.*")
