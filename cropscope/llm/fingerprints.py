"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

A text is cut into paragraphs: lines, and within long lines at words that their hash marks, so that a
local edit leaves the other cuts alone. Each paragraph's digest is added to three cells of a sketch; a
cell keeps a count, the XOR of its digests and the XOR of their checks. Subtracting the sketches of two
versions cancels what they share. Cells left with a single digest give it away, and removing it from
its other cells frees more, until the differing digests are all recovered. If some cells stay mixed,
the comparison is repeated with sketches of twice the size.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.characters import code_points, in_chunks, mix, words_of
from cropscope.llm.storage import prepare

CELLS = 32
_HASHES = 3
_ROUNDS = 64
_PLACE = np.random.default_rng(23).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
_LAST = 2**63 - 1


def paragraph_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit digest of every distinct paragraph, sorted by both."""
    codes = code_points("\n".join(texts) + "\n")
    start, _, word, count = words_of(texts)
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])
    cut = codes == 10
    marked = np.flatnonzero(word >> np.uint64(61) == 0)
    cut[(start + np.repeat(begin[:-1], count))[marked]] = True  # a paragraph ends with its marked word's first letter
    ends = np.flatnonzero(cut)
    starts = np.concatenate([[0], ends[:-1] + 1])
    offset = np.arange(len(codes)) - np.repeat(starts, ends + 1 - starts)
    digest = mix(np.add.reduceat((codes + np.uint64(1)) * _PLACE[offset & 4095], starts))
    owner = np.searchsorted(begin, starts, side="right") - 1
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1]))
    return owner[new], digest[new]


def _cells(digest: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The cell of each digest in every third of a sketch."""
    part = size // _HASHES
    for k in range(_HASHES):
        yield k * part + (mix(digest + np.uint64(k + 1)) % np.uint64(part)).astype(np.int64)


def _check(digest: np.ndarray) -> np.ndarray:
    return mix(digest ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)


class Sketches:
    """Sketches of ``n`` texts, ``size`` cells each."""

    def __init__(self, owner: np.ndarray, digest: np.ndarray, n: int, size: int) -> None:
        self.n, self.size = n, size
        self.count, self.keys, self.checks = np.zeros(n * size, np.int32), np.zeros(n * size, np.uint64), np.zeros(n * size, np.uint64)
        self.add(owner, digest, np.ones(len(owner), np.int32))

    def add(self, owner: np.ndarray, digest: np.ndarray, sign: np.ndarray) -> None:
        check = _check(digest)
        for cell in _cells(digest, self.size):
            at = owner * self.size + cell
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.keys, at, digest)
            np.bitwise_xor.at(self.checks, at, check)

    def packed(self) -> list[str]:
        """Each sketch as text."""
        cells = np.zeros((self.n, self.size), [("count", "<i2"), ("key", "<u8"), ("check", "<u4")])
        for name, held in (("count", self.count), ("key", self.keys), ("check", self.checks)):
            cells[name] = held.reshape(self.n, self.size)
        return [base64.b64encode(row.tobytes()).decode() for row in cells]

    def minus(self, other: "Sketches") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner and digest of all that differs, and which texts were recovered completely. Uses up this object."""
        self.count -= other.count
        self.keys ^= other.keys
        self.checks ^= other.checks
        owners, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for _ in range(_ROUNDS):  # a false single cell could go round for ever; its text then counts as not recovered
            at = np.flatnonzero(np.abs(self.count) == 1)
            at = at[self.checks[at] == _check(self.keys[at])]
            if not len(at):
                break
            owner, digest, sign = at // self.size, self.keys[at], self.count[at]
            order = np.lexsort((digest, owner))
            owner, digest, sign = owner[order], digest[order], sign[order]
            new = np.append(True, (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1]))
            owner, digest, sign = owner[new], digest[new], sign[new]
            owners.append(owner)
            digests.append(digest)
            self.add(owner, digest, -sign)
        mixed = (self.count != 0) | (self.keys != 0)
        return np.concatenate(owners), np.concatenate(digests), ~mixed.reshape(self.n, self.size).any(axis=1)


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int, size: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """Owner and digest of every paragraph that is in only one of two versions of ``n`` texts."""
    size -= size % _HASHES
    owners, digests, open_ = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], np.arange(n)
    while len(open_):
        place = np.full(n, -1)
        place[open_] = np.arange(len(open_))
        sides = [Sketches(place[o][keep], d[keep], len(open_), size) for o, d in (a, b) for keep in [place[o] >= 0]]
        owner, digest, whole = sides[0].minus(sides[1])
        owners.append(open_[owner[whole[owner]]])
        digests.append(digest[whole[owner]])
        open_, size = open_[~whole], 2 * size
    return np.concatenate(owners), np.concatenate(digests)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Jaccard similarity (0 to 1) of the paragraphs of two versions, from the recovered differences."""
    differ = np.bincount(differences(a, b, n)[0], minlength=n)
    total = np.bincount(a[0], minlength=n) + np.bincount(b[0], minlength=n)
    return (total - differ) / (total + differ)


def _with_next(docs: DataFrame, key: str, text: str, part_chars: int) -> DataFrame:
    """Rows in runs of ascending keys, each run followed by the first row of the next run (``extra``)."""
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("order", F.coalesce(F.col("key").cast("long"), F.lit(_LAST)))
    parts = max(2, (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars)
    bounds = docs.approxQuantile("order", [i / parts for i in range(1, parts)], 0.1 / parts)
    splits = [-float("inf"), *sorted(set(bounds or [0.0])), float("inf")]
    docs = Bucketizer(splits=splits, inputCol="number", outputCol="run").transform(docs.withColumn("number", F.col("order").cast("double"))).drop("number")
    heads = sorted((r["run"], r["first"]) for r in docs.groupBy("run").agg(F.min("order").alias("first")).collect())
    follows = [(first, heads[i - 1][0]) for i, (_, first) in enumerate(heads)]
    spark = docs.sparkSession
    extra = docs.drop("run").join(F.broadcast(spark.createDataFrame(follows, "order long, run double")), "order")  # one row per run
    both = docs.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))
    return both.repartition("run").sortWithinPartitions("run", "extra", "order", "text")


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", part_chars: int = 8_000_000) -> DataFrame:
    """Fingerprints of every text and of a version whose second half the next text's beginning replaces.

    The next text is that of the next larger key, and the first text's after the last. Null texts
    are empty; null keys come last. See ``Sketches.packed`` for the fingerprints' form.
    """
    prepare(docs.sparkSession)

    def compare(texts: list[str], following: list[str]) -> dict[str, list | np.ndarray]:
        n = len(texts)
        edited = [t[: len(t) - len(t) // 2] + f[: len(t) // 2] for t, f in zip(texts, following)]
        own, new, next_ = (paragraph_digests(x) for x in (texts, edited, following))
        size = CELLS - CELLS % _HASHES
        return {
            "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
            "fingerprint": Sketches(*own, n, size).packed(), "edited_fingerprint": Sketches(*new, n, size).packed(),
            "near_edited": likeness(own, new, n), "near_next": likeness(own, next_, n),
        }

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            held = rows.iloc[-1:]
            extra, texts, keys = rows["extra"].to_numpy(), rows["text"].tolist(), rows["key"]
            for a, b in in_chunks([len(t) for t in texts[:-1]], 1_000_000, 1000):
                at = [i for i in range(a, b) if not extra[i]]
                if at:
                    found = compare([texts[i] for i in at], [texts[i + 1] for i in at])
                    yield pd.DataFrame({"key": keys.iloc[at].to_numpy(), **found})

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    rows = _with_next(docs, key, text, part_chars).select("key", "text", "extra")
    return rows.mapInPandas(sketch, schema).withColumnRenamed("key", key)
