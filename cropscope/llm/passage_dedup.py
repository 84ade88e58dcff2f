"""Removal of passages of ``min_words`` or more words that occur in more than one place.

Words are normalised to letters and digits in lower case; a Chinese character or kana is a word of
its own. Lines are compared first: those with equal digests are grouped, the one with the lowest
document key, and the earliest place in it, stays, and the others are removed.

What then repeats stands inside lines or runs across them. For this, every run of exactly ``min_words``
words that isn't all removed yet, here called a window, is compared with all others. By the same order
one stays, and the others add up to the full common passage, word by word.

Most windows occur once, and are left out before any are shuffled. Each window is marked by the least
hash among its runs of half the length. Equal windows have equal marks, so only windows whose mark
occurs more than once can be repeated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropscope.llm.characters import in_chunks, mix, words_of
from cropscope.llm.key_filter import possible_members
from cropscope.llm.storage import prepare, stored

_MOST_BITS = 28
_CHUNK_CHARS = 1_000_000
_LINE = re.compile(r"[^\n]+")


def _span_hashes(word: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit digest of the words from each ``first`` up to before each ``stop``."""
    # Prefix sums of word hashes times powers of an odd number give each run's digest at once.
    power = np.cumprod(np.full(len(word), np.uint64(0x9E3779B97F4A7C15)))
    back = np.cumprod(np.full(len(word), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))))
    total = np.concatenate([[np.uint64(0)], np.cumsum(word * power)])
    return mix(mix((total[stop] - total[first]) * back[first]))


def _run_hashes(word: np.ndarray, n: int) -> np.ndarray:
    """64-bit digest of the ``n`` words from each word on; the last ``n - 1`` places hold zero."""
    out = np.zeros(len(word), np.uint64)
    if len(word) >= n:
        first = np.arange(len(word) - n + 1)
        out[: len(first)] = _span_hashes(word, first, first + n)
    return out


def _sliding(x: np.ndarray, n: int, pick: Callable[..., np.ndarray]) -> np.ndarray:
    """``pick`` (minimum or maximum) over the ``n`` values from each place on, or as many as there are."""
    x, size = x.copy(), 1
    while size < n:
        step = min(size, n - size)
        x[:-step] = pick(x[:-step], x[step:])
        size += step
    return x


def _is_cut(start: np.ndarray, count: np.ndarray, cuts: list[np.ndarray | None]) -> np.ndarray:
    """Which words, given by their starts and their number per text, lie in the spans cut from their text."""
    some = [(i, np.sort(c)) for i, c in enumerate(cuts) if c is not None]
    if not some:
        return np.zeros(len(start), bool)
    spans = np.concatenate([c for _, c in some])
    text = np.repeat([i for i, _ in some], [len(c) for _, c in some]) << 32
    at = (np.repeat(np.arange(len(count)), count) << 32) + start
    before = np.searchsorted(text + (spans >> 32), at, side="right")
    return at < np.append(0, text + (spans & 0xFFFFFFFF))[before]


def _windows(texts: list[str], cuts: list[np.ndarray | None], min_words: int) -> tuple[np.ndarray, ...]:
    """Words of all texts (start, end, hash), first word and text number of every window, and marks.

    The last two arrays are the mark of every window and the marks at each place where one stands.
    Windows of words that are all cut already are left out.
    """
    start, end, word, count = words_of(texts, split=True)
    half = max(1, min_words // 2)
    reach = min_words - half + 1
    whole = np.arange(len(word)) + min_words <= np.repeat(np.cumsum(count), count)
    left = np.cumsum(np.append(0, ~_is_cut(start, count, cuts)))
    whole[: max(len(word) - min_words + 1, 0)] &= left[min_words:] > left[:-min_words]
    short = _run_hashes(word, half)
    mark = np.where(whole, _sliding(short, reach, np.minimum), np.uint64(0)) if len(word) else short
    # A place holds a mark if it has the least hash of any window around it.
    highest = _sliding(np.concatenate([np.zeros(reach - 1, np.uint64), mark]), reach, np.maximum)[: len(word)]
    first = np.flatnonzero(whole)
    owner = np.repeat(np.arange(len(texts)), count)[first]
    return start, end, word, first, owner, mark[first], short[(highest == short) & (highest > 0)]


def _repeated_marks(texts: DataFrame, min_words: int) -> np.ndarray:
    """Bitmap of the marks that stand in more than one place, by their lowest bits."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, cuts = batch["text"].tolist(), batch["cuts"].tolist()
            for a, b in in_chunks([len(t) for t in values], _CHUNK_CHARS, 4096):
                yield pd.DataFrame({"mark": _windows(values[a:b], cuts[a:b], min_words)[-1].view(np.int64)})

    marks = texts.select("text", "cuts").mapInPandas(find, "mark long").groupBy("mark").agg(F.count("*").alias("n"))
    marks = stored(marks.where("n > 1").select("mark"), "marks")
    bits = 2 ** min(_MOST_BITS, max(15, (16 * marks.count()).bit_length()))
    slot = F.pmod("mark", F.lit(bits)) + 1
    rows = marks.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((bits // 2**15, 2**12), np.uint8)
    for r in rows.collect():
        table[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return table.reshape(-1)


def _candidates(texts: list[str], cuts: list[np.ndarray | None], rank: np.ndarray, marks: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Text number, start, end, digest and ``settled`` of spans that may have to go.

    A span is a window, or a run of windows that are settled: each repeats one of a text with a lower
    rank, or of an earlier place, among ``texts``. So a passage in very many texts leaves few windows
    to compare.
    """
    start, end, word, first, owner, mark, _ = _windows(texts, cuts, min_words)
    slot = mark & np.uint64(8 * len(marks) - 1)
    likely = (marks[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
    first, owner = first[likely], owner[likely]
    digest = _run_hashes(word, min_words)[first]
    order = np.lexsort((first, rank[owner], digest))
    fresh = np.append(True, digest[order][1:] != digest[order][:-1])[: len(order)]
    model = np.empty(len(order), np.int64)
    model[order] = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    settled = (rank[owner] != rank[owner[model]]) | (first >= first[model] + min_words)
    joins = settled[1:] & settled[:-1] & (first[1:] == first[:-1] + 1) & (owner[1:] == owner[:-1])
    opens, closes = np.append(True, ~joins)[: len(first)], np.append(~joins, True)[-len(first) :] if len(first) else np.zeros(0, bool)
    # Settled spans meet no others, so their digests only spread them over tasks.
    digest = np.where(settled, mix(digest + np.arange(len(digest), dtype=np.uint64)), digest)
    return owner[opens], start[first[opens]], end[first[closes] + min_words - 1], digest[opens], settled[opens]


def _merged(spans: np.ndarray) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch joined into one."""
    out: list[list[int]] = []
    for a, b in sorted(spans.tolist()):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def _repeated_lines(source: DataFrame, min_words: int) -> DataFrame:
    """``key``, ``version``, ``start`` and ``end`` of lines of ``min_words`` or more words that repeat an earlier one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_chunks([len(t) for t in texts], _CHUNK_CHARS, 16_384):
                lines = np.array([(i, *m.span()) for i, t in enumerate(texts[a:b]) for m in _LINE.finditer(t)], np.int64).reshape(-1, 3)
                start, _, word, count = words_of(texts[a:b], split=True)
                at = (np.repeat(np.arange(b - a), count) << 32) + start
                first, stop = (np.searchsorted(at, (lines[:, 0] << 32) + lines[:, k]) for k in (1, 2))
                long = stop - first >= min_words
                rows = pa.Table.from_batches([batch.slice(a, b - a)]).select(["key", "version"]).take(lines[long, 0])
                digest = _span_hashes(word, first[long], stop[long]).view(np.int64)
                for name, values, kind in (("start", lines[long, 1], pa.int32()), ("end", lines[long, 2], pa.int32()), ("digest", digest, pa.int64())):
                    rows = rows.append_column(name, pa.array(values).cast(kind))
                yield from rows.to_batches(max_chunksize=100_000)

    lines = source.mapInArrow(find, f"key {source.schema['key'].dataType.simpleString()}, version long, start int, end int, digest long")
    lines = stored(lines, "lines")
    order = F.struct(F.col("key").isNull().alias("no_key"), "key", "version", "start")
    first = lines.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    stays = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("version") == F.col("first.version")) & (F.col("start") == F.col("first.start"))
    return stored(lines.join(first, "digest").where(~stays).select("key", "version", "start", "end"), "repeated-lines")


def _packed() -> Column:
    """All spans of a group, each as one number."""
    return F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("end"))


def _with_cuts(source: DataFrame, lines: DataFrame) -> DataFrame:
    """``source`` with ``cuts``, the spans that ``lines`` removes from each text. Only texts with cuts are shuffled."""
    cuts = lines.groupBy(F.col("key").alias("__key"), F.col("version").alias("__version")).agg(_packed().alias("cuts"))
    marked = possible_members(source, F.col("version"), lines.select("version"))
    same = F.col("key").eqNullSafe(F.col("__key")) & (F.col("version") == F.col("__version"))
    touched = marked.where("__possible").join(cuts, same, "left").select(*source.columns, "cuts")
    return marked.where("not __possible").select(*source.columns, F.lit(None).cast("array<long>").alias("cuts")).union(touched)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 20) -> DataFrame:
    """Spans to remove, which may overlap: ``key``, ``version``, ``start`` and ``end`` (code points in the original text).

    Of equal lines and windows, the one with the lowest key stays, then the one that starts first, and so
    do windows that overlap it. Documents with a null key rank last. ``version`` is a hash of the text, which
    tells apart different texts that share a key; rows with the same key and text count as one document.
    """
    prepare(docs.sparkSession)
    source = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    lines = _repeated_lines(source, min_words)
    source = _with_cuts(source, lines)
    marks = docs.sparkSession.sparkContext.broadcast(_repeated_marks(source, min_words))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = batch.column("text").to_pylist(), [None if c is None else np.array(c) for c in batch.column("cuts").to_pylist()]
            for a, b in in_chunks([len(t) for t in texts], _CHUNK_CHARS, 16_384):
                ids = pa.Table.from_batches([batch.slice(a, b - a)]).select(["key", "version"])
                order = pc.sort_indices(ids, [("key", "ascending"), ("version", "ascending")], null_placement="at_end").to_numpy()
                same = [pc.fill_null(pc.equal(c.take(order[1:]), c.take(order[:-1])), False).to_numpy() for c in ids.columns]
                rank = np.empty(b - a, np.int64)
                rank[order] = np.cumsum(np.append(0, ~(same[0] & same[1])))
                owner, start, end, digest, settled = _candidates(texts[a:b], cuts[a:b], rank, marks.value, min_words)
                rows = ids.take(owner).combine_chunks()
                for name, values, kind in (("start", start, pa.int32()), ("end", end, pa.int32()), ("digest", digest.view(np.int64), pa.int64()), ("settled", settled, pa.bool_())):
                    rows = rows.append_column(name, pa.array(values).cast(kind))
                yield from rows.to_batches(max_chunksize=100_000)

    kind = docs.schema[key].dataType.simpleString()
    found = source.mapInArrow(find, f"key {kind}, version long, start int, end int, digest long, settled boolean")
    equal = Window.partitionBy("digest", "settled").orderBy(F.col("key").isNull(), "key", "version", "start")
    found = found.withColumn("first", F.first(F.struct("key", "version", "end")).over(equal))
    kept = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("version") == F.col("first.version")) & (F.col("start") < F.col("first.end"))
    return found.where(F.col("settled") | ~kept).select("key", "version", "start", "end").union(lines).withColumnRenamed("key", key)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 20, removed: str = "removed") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and their original offsets in the column ``removed``.

    It holds an array of (start, end) in code points, empty for untouched documents. A null text
    stays null. White space around a cut shrinks to its first character. An input column of the same
    name is replaced.
    """
    spans = repeated_spans(docs, key, text, min_words)
    spans = spans.groupBy(F.col(key).alias("__key"), "version").agg(_packed().alias("__spans"))

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for value, spans in zip(texts, found):
            if spans is None or not isinstance(value, str):
                out.append((value, []))
                continue
            packed = np.unique(np.asarray(spans, np.int64))
            joined = _merged(np.stack([packed >> 32, packed & 0xFFFFFFFF], axis=1))
            parts, at = [], 0
            for a, b in joined:
                parts.append(value[at:a])
                at = b
                while at < len(value) and not value[at].isalnum() and not value[at].isspace():
                    at += 1  # the passage's closing punctuation goes with it
                if not parts[-1] or parts[-1][-1].isspace():
                    while at < len(value) and value[at].isspace():
                        at += 1
            parts.append(value[at:])
            out.append(("".join(parts), [{"start": a, "end": b} for a, b in joined]))
        return pd.DataFrame(out, columns=["text", "removed"])

    cut = cut.asNondeterministic()  # else a filter on the result would cut every text twice
    rest = [c for c in docs.columns if c not in (text, removed)]
    spans = spans.withColumnRenamed("version", "__version")
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(text) == F.col("__version"))
    joined = docs.join(spans, same, "left")
    cleaned = joined.select(*rest, F.when(F.col("__spans").isNotNull(), cut(F.col(text), F.col("__spans"))).alias("__cut"), F.col(text).alias("__text"))
    return cleaned.select(
        *[F.when(F.col("__cut").isNotNull(), F.col("__cut.text")).otherwise(F.col("__text")).alias(text) if c == text else F.col(c) for c in docs.columns if c != removed],
        F.coalesce("__cut.removed", F.array().cast("array<struct<start:int,end:int>>")).alias(removed),
    )
