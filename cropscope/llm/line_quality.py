"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is the make-up of its own characters and of the lines
before and after it, and a transition score ties neighbours together. Forward-backward gives each
line's probability of being good; their mean, weighted by line length, is the document's share of
good text. A logistic curve, fitted on the same training documents, turns that share into a score.

Training labels exist for documents only. All lines of a good document count as good. Those of a
bad one start as bad; once a first model is fitted, its lines that look good by themselves are
relabelled, and the model is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.characters import code_points, hash_words, in_chunks
from cropscope.llm.storage import prepare

_OTHER, _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL = range(7)
_OWN = 10
_BLOCK = 128
_classes: list[np.ndarray] = []


def _character_classes() -> np.ndarray:
    if not _classes:
        table = np.zeros(0x10000, np.uint8)
        for c in range(0xFFFF):
            s = chr(c)
            if s.islower():
                table[c] = _LOWER
            elif s.isupper():
                table[c] = _UPPER
            elif s.isdigit():
                table[c] = _DIGIT
            elif s.isspace():
                table[c] = _SPACE
            elif s in ".,;:'\"-()?":
                table[c] = _STOP
            elif c < 0x2E80 and not s.isalnum():
                table[c] = _SYMBOL
        _classes.append(table)
    return _classes[0]


def _repeats(codes: np.ndarray, line: np.ndarray, n: int) -> np.ndarray:
    """For each line, how many characters stand in words equal to the word before."""
    starts, ends, word = hash_words(codes)
    same = np.flatnonzero(word[1:] == word[:-1]) + 1
    return np.bincount(line[starts[same]], weights=(ends - starts)[same], minlength=n)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line in order, each line's length, and the number of lines per text."""
    features, lengths = [], []
    for a, b in in_chunks([len(t) + 1 for t in texts], 1_000_000, 4096):
        codes = code_points("\n".join(texts[a:b]))
        ends = codes == 10
        line = np.cumsum(ends) - ends
        n = int(ends.sum()) + 1
        kinds = _character_classes()[np.minimum(codes, 0xFFFF)]
        repeated = _repeats(codes, line, n)
        count = np.bincount(line * 7 + kinds, minlength=n * 7).reshape(n, 7).astype(np.float64)
        count[: n - 1, _SPACE] -= 1  # the line feed itself
        total = count.sum(axis=1)
        solid = np.maximum(total - count[:, _SPACE], 1)
        shares = count[:, [_OTHER, _LOWER, _UPPER, _DIGIT, _STOP, _SYMBOL]] / solid[:, None]
        word = np.minimum(solid / (count[:, _SPACE] + 1), 30) / 10
        features.append(np.column_stack([shares, repeated / solid, np.log1p(total) / 5, word, total == 0]))
        lengths.append(total)
    lines = np.array([t.count("\n") + 1 for t in texts], np.int64)
    if not texts:
        return np.zeros((0, _OWN)), np.zeros(0), lines
    return np.concatenate(features), np.concatenate(lengths), lines


def _with_neighbours(own: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after, flags for the ends, and a constant."""
    first = np.zeros(len(own), bool)
    last = np.zeros(len(own), bool)
    stops = np.cumsum(lines)
    first[stops - lines], last[stops - 1] = True, True
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(last[:, None], 0, np.roll(own, -1, axis=0))
    return np.column_stack([own, before, after, first, last, np.ones(len(own))])


def _chains(lines: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of chains of like length: a padded matrix of line positions, and which cells hold a line."""
    starts = np.cumsum(lines) - lines
    order = np.argsort(lines, kind="stable")
    a = 0
    while a < len(order):
        b = a + 1
        while b < len(order) and lines[order[b]] * (b + 1 - a) <= 500_000 and lines[order[b]] <= 2 * lines[order[a]] + 8:
            b += 1
        rows = order[a:b]
        step = np.arange(lines[rows].max())
        held = step < lines[rows][:, None]
        yield np.where(held, starts[rows][:, None] + step, 0), held
        a = b


def _pass(e: np.ndarray, held: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of good from the lines up to each line, and from those after it."""
    f, b = e.copy(), np.zeros_like(e)
    for i in range(1, e.shape[1]):
        f[:, i] += np.logaddexp(t[0, 1], t[1, 1] + f[:, i - 1]) - np.logaddexp(t[0, 0], t[1, 0] + f[:, i - 1])
    for i in range(e.shape[1] - 2, -1, -1):
        later = e[:, i + 1] + b[:, i + 1]
        back = np.logaddexp(t[1, 0], t[1, 1] + later) - np.logaddexp(t[0, 0], t[0, 1] + later)
        b[:, i] = np.where(held[:, i + 1], back, 0)
    return f, b


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass(frozen=True)
class LineQualityModel:
    """Feature scaling, emission weights, transition scores and the final logistic curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    curve: tuple[float, float]

    def line_probabilities(self, own: np.ndarray, lines: np.ndarray) -> np.ndarray:
        e = ((_with_neighbours(own, lines) - self.mean) / self.scale) @ self.weights
        out = np.zeros(len(own))
        for at, held in _chains(lines):
            f, b = _pass(e[at], held, self.transitions)
            out[at[held]] = _sigmoid(f + b)[held]
        return out

    def good_share(self, texts: list[str]) -> np.ndarray:
        """Mean probability of good over lines, weighted by length; empty lines weigh as one character."""
        own, length, lines = line_features(texts)
        if not len(lines):
            return np.zeros(0)
        p, weight, starts = self.line_probabilities(own, lines), np.maximum(length, 1), np.cumsum(lines) - lines
        return np.add.reduceat(p * weight, starts) / np.add.reduceat(weight, starts)

    def score(self, texts: list[str]) -> np.ndarray:
        return _sigmoid(self.curve[0] + self.curve[1] * self.good_share(texts))


def _fit_chain(x: np.ndarray, y: np.ndarray, lines: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood for labelled chains by Adam, with a small penalty on the weights."""
    theta = np.zeros(x.shape[1] + 4)
    m, v, groups = np.zeros_like(theta), np.zeros_like(theta), list(_chains(lines))
    for step in range(1, rounds + 1):
        t = theta[-4:].reshape(2, 2)
        e, p, gt = x @ theta[:-4], np.zeros(len(x)), np.zeros((2, 2))
        for at, held in groups:
            f, b = _pass(e[at], held, t)
            p[at[held]] = _sigmoid(f + b)[held]
            pair = held[:, 1:]
            if pair.any():
                left, right = f[:, :-1][pair], (e[at] + b)[:, 1:][pair]
                joint = np.stack([t[0, 0] + 0 * left, t[0, 1] + right, t[1, 0] + left, t[1, 1] + left + right])
                joint = np.exp(joint - joint.max(axis=0))
                was = 2 * y[at[:, :-1][pair]] + y[at[:, 1:][pair]]
                gt += (np.bincount(was, minlength=4) - (joint / joint.sum(axis=0)).sum(axis=1)).reshape(2, 2)
        g = np.concatenate([x.T @ (y - p), gt.ravel()]) / len(x) - 1e-4 * theta
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        theta = theta + 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def _fit_curve(share: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the document's label on its share of good text, by Newton steps."""
    x, w = np.column_stack([np.ones(len(share)), share]), np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ w)
        h = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        w = w + np.linalg.solve(h, x.T @ (good - p) - 1e-2 * w)
    return float(w[0]), max(float(w[1]), 0.0)


def fit_line_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    sample_documents: int = 4000, rounds: int = 150, blocks_per_document: int = 8,
) -> LineQualityModel:
    """Fit on a sample of about ``sample_documents`` labelled documents.

    A sampled document of more than ``blocks_per_document`` blocks of 128 lines teaches that many evenly
    spaced ones, so that the sample's size stays bounded; scoring always reads every line. Labels
    other than 0 and 1 and documents labelled both ways are left out. With no usable label, every
    document scores one half.
    """
    prepare(docs.sparkSession)
    usable = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
        .agg(F.min(label).alias("good"), F.max(label).alias("other")).where("good = other").drop("other")
    )
    n = usable.count()
    chosen = usable.where(F.pmod(F.xxhash64("key", F.lit(11)), F.lit(1_000_003)) < min(1.0, sample_documents / max(n, 1)) * 1_000_003)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, length, lines = line_features([t or "" for t in batch["text"]])
            starts, out = np.cumsum(lines) - lines, []
            for i, (start, count) in enumerate(zip(starts, lines)):
                blocks = -(-count // _BLOCK)
                for k in np.unique(np.linspace(0, blocks - 1, min(blocks, blocks_per_document)).astype(int)):
                    at = slice(start + k * _BLOCK, start + min((k + 1) * _BLOCK, count))
                    out.append((int(batch["good"].iloc[i]), own[at].astype(np.float32).tobytes(), length[at].astype(np.float32).tobytes()))
            yield pd.DataFrame(out, columns=["good", "own", "length"])

    rows = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "key")  # at most about sample_documents rows
        .select("text", "good").mapInPandas(features, "good int, own binary, length binary").collect()
    )
    width = 3 * _OWN + 3
    if not rows:
        return LineQualityModel(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)), (0.0, 0.0))
    rows.sort(key=lambda r: (r["good"], bytes(r["own"])))
    own = np.concatenate([np.frombuffer(r["own"], np.float32).reshape(-1, _OWN) for r in rows]).astype(np.float64)
    length = np.concatenate([np.frombuffer(r["length"], np.float32) for r in rows])
    lines = np.array([len(r["length"]) // 4 for r in rows])
    good = np.array([r["good"] for r in rows])
    x = _with_neighbours(own, lines)
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3)
    mean[-1], scale[-1] = 0, 1
    x, y = (x - mean) / scale, np.repeat(good, lines)
    weights, transitions = _fit_chain(x, y, lines, rounds)
    looks_good, bad = x @ weights > 0, np.repeat(good == 0, lines)
    starts = np.cumsum(lines) - lines
    some_bad = np.repeat(np.add.reduceat((~looks_good).astype(int), starts) > 0, lines)
    weights, transitions = _fit_chain(x, np.where(bad & some_bad, looks_good, y).astype(int), lines, rounds)
    model = LineQualityModel(mean, scale, weights, transitions, (0.0, 0.0))
    p, weight = model.line_probabilities(own, lines), np.maximum(length, 1)
    share = np.add.reduceat(p * weight, starts) / np.add.reduceat(weight, starts)
    return LineQualityModel(mean, scale, weights, transitions, _fit_curve(share, good))


def score_quality(docs: DataFrame, model: LineQualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the quality score (0 to 1, higher is better) in column ``out``, replacing one of that name.

    A null or empty text counts as a single empty line.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([t if isinstance(t, str) else "" for t in texts]))

    return docs.withColumn(out, score(F.col(text)))
