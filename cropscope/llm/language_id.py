"""Language identification by the nearest of several TF-IDF centroids per language.

Texts become vectors of hashed letter trigrams, weighted by inverse document frequency and scaled
to unit length. Each language is summarised by a few centroids, found by spherical k-means over a
bounded sample, so that a language with several registers isn't averaged into one. A text takes
the language of the most similar centroid, and is rejected when even that one is too far away for
a text of its length: short texts are less similar to any centroid than long ones.

Document frequencies come from every training text. Only the clustering works on a sample, of
about ``sample_per_language`` different texts for each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropscope.llm.characters import code_points, in_chunks
from cropscope.llm.storage import prepare, stored

DIMENSIONS = 4096
UNDETERMINED = "und"
_PIECE = 500_000
_LEVELS = 13
_FEW = 20
_LIKE_LETTER = re.compile(r"[^\W\d_]")
_RESULT = "lang_pred string, score double, rejected boolean"
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def has_letter(text: str) -> bool:
    """Whether a text holds a letter of any script; signs such as ½ or ² are none."""
    return any(m[0].isalpha() for m in _LIKE_LETTER.finditer(text))


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed letter trigrams, one row for each text. Case and punctuation don't count."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    pieces, owner = [], []
    for i, text in enumerate(texts):
        padded = f" {text.lower()} "
        for start in range(0, max(1, len(padded) - 2), _PIECE):  # two characters overlap, so no trigram is lost
            pieces.append(padded[start : start + _PIECE + 2])
            owner.append(i)
    for a, b in in_chunks([len(p) for p in pieces], _PIECE, 128):
        codes = code_points("".join(pieces[a:b]))
        codes = np.where(_is_letter()[codes], codes, 0).astype(np.uint32)
        ids = np.repeat(np.arange(b - a), [len(p) for p in pieces[a:b]])
        hashed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
        inside = (codes[1:-1] != 0) & (ids[:-2] == ids[2:])
        slot = ids[1:-1][inside] * DIMENSIONS + (hashed[inside] >> np.uint32(20))
        counts = np.bincount(slot, minlength=(b - a) * DIMENSIONS).reshape(b - a, DIMENSIONS)
        np.add.at(out, np.asarray(owner[a:b]), counts.astype(np.float32))
    return out


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def _levels(counts: np.ndarray) -> np.ndarray:
    """Length class of every text: the binary logarithm of its number of different trigrams."""
    return np.log2(np.maximum(np.count_nonzero(counts, axis=1), 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids with their language and, by length class, the least similarity at which they accept a text."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accept: np.ndarray
    fallback: str | None

    def classify(self, texts: pd.Series) -> pd.DataFrame:
        n = len(texts)
        values = [t if isinstance(t, str) else "" for t in texts]
        lang, score, rejected = [UNDETERMINED] * n, np.zeros(n), np.ones(n, bool)
        lettered = [i for i, t in enumerate(values) if self.languages and has_letter(t)]
        for a in range(0, len(lettered), 256):
            rows = lettered[a : a + 256]
            counts = trigram_counts([values[i] for i in rows])
            similar = _weighted(counts, self.idf) @ self.centroids.T
            best = similar.argmax(axis=1)
            for i, k, s, level in zip(rows, best, similar[np.arange(len(rows)), best], _levels(counts)):
                lang[i] = self.languages[k] if s > 0 else self.fallback
                score[i], rejected[i] = min(max(float(s), 0.0), 1.0), s < self.accept[k, level]
        return pd.DataFrame({"lang_pred": lang, "score": score, "rejected": rejected})


def _document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """How many texts hold each trigram slot, summed over tasks in Spark, and the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            values = batch.iloc[:, 0].tolist()
            n += len(values)
            for a in range(0, len(values), 256):
                seen += (trigram_counts(values[a : a + 256]) > 0).sum(axis=0)
        yield pd.DataFrame({"slot": np.arange(-1, DIMENSIONS), "n": np.concatenate([[n], seen])})

    rows = docs.select(text).mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(DIMENSIONS + 1, np.int64)
    for r in rows:
        frequency[r["slot"] + 1] = r["n"]
    return frequency[1:], int(frequency[0])


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids by spherical k-means from far-apart starts."""
    centres = [vectors.mean(axis=0)]
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[np.max(vectors @ np.stack(centres).T, axis=1).argmin()])
    c = np.stack(centres)
    for _ in range(rounds):
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)
        nearest = (vectors @ c.T).argmax(axis=1)
        c = np.stack([vectors[nearest == j].mean(axis=0) if (nearest == j).any() else c[j] for j in range(len(c))])
    return c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)


def _least_similarities(sample: DataFrame, idf: np.ndarray, centroids: np.ndarray, languages: list[str]) -> np.ndarray:
    """For every centroid and length class, the similarity below which a text is rejected.

    It lies a tenth below the lowest hundredth of the sampled texts of the language. Each also counts
    with its first half, quarter and so on, so that short lengths are well covered. Lengths with few
    texts are judged by half the similarity, since little is known of them.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.array(languages, object)
        for batch in batches:
            parts = [(lang, t[: len(t) >> k]) for lang, t in zip(batch["lang"], batch["text"]) for k in range(len(t).bit_length())]
            parts = [p for p in parts if has_letter(p[1])]
            for a in range(0, len(parts), 256):
                lang = np.array([p[0] for p in parts[a : a + 256]], object)
                counts = trigram_counts([p[1] for p in parts[a : a + 256]])
                similar = np.where(lang[:, None] == own[None, :], _weighted(counts, idf) @ centroids.T, -1).max(axis=1)
                yield pd.DataFrame({"lang": lang, "level": _levels(counts), "similar": similar.astype(float)})

    rows = sample.select("lang", "text").mapInPandas(compare, "lang string, level int, similar double").groupBy("lang", "level")
    low = {(r["lang"], r["level"]): r for r in rows.agg(F.count("*").alias("n"), F.percentile("similar", F.lit(0.01)).alias("low")).collect()}
    out = np.zeros((len(languages), _LEVELS))
    for i, lang in enumerate(languages):
        usual = 0.0
        for level in range(_LEVELS):
            r = low.get((lang, level))
            if r and r["n"] >= _FEW:
                usual = out[i, level] = 0.9 * r["low"]
            else:
                out[i, level] = (min(usual or r["low"], r["low"]) if r else usual) / 2
    return out


def training_sample(known: DataFrame, per_language: int) -> DataFrame:
    """About 1.2 times ``per_language`` different texts of each language, or all if there are fewer."""
    share = F.lit(1.0)
    for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect():
        share = F.when(F.col("lang") == r["lang"], min(1.0, 1.2 * per_language / r["n"])).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(10**15)) < share * 10**15)
    return stored(chosen.select("lang", "text").distinct(), "language-sample")


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", sample_per_language: int = 500, centroids: int = 4
) -> LanguageModel:
    """Learn centroids from labelled texts. Rows without text, letters or a language teach nothing.

    Without any usable row the model has no languages, and classifies every text as ``und``.
    """
    prepare(docs.sparkSession)
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    frequency, n = _document_frequencies(known, "text")
    idf = (np.log((1 + n) / (1 + frequency)) + 1).astype(np.float32)
    sample = training_sample(known, sample_per_language)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.iloc[a : a + 256]
                v = _weighted(trigram_counts(part["text"].tolist()), idf)
                yield pd.DataFrame({"lang": part["lang"].tolist(), "vector": [x.tobytes() for x in v]})

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        c = _cluster(np.stack([np.frombuffer(v, np.float32) for v in sorted(group["vector"])]), centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [x.astype(np.float32).tobytes() for x in c]})

    found = (
        sample.mapInPandas(vectors, "lang string, vector binary")
        .groupBy("lang").applyInPandas(centres, "lang string, centre binary")
        .collect()
    )
    found.sort(key=lambda r: (r["lang"], bytes(r["centre"])))
    matrix = np.stack([np.frombuffer(r["centre"], np.float32) for r in found]) if found else np.zeros((0, DIMENSIONS), np.float32)
    fallback = max(sorted(sizes), key=sizes.get) if sizes else None
    languages = [r["lang"] for r in found]
    return LanguageModel(idf, matrix, languages, _least_similarities(sample, idf, matrix, languages), fallback)


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for a text column.

    Null texts and texts without a letter are ``und`` with score 0, and rejected.
    """

    @F.pandas_udf(_RESULT)
    def classify(texts: pd.Series) -> pd.DataFrame:
        return model.classify(texts)

    return classify(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``; columns of these names are replaced."""
    prepare(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*kept, language_of(model, F.col(text)).alias("__language")).select(*kept, "__language.*")
