"""SentencePiece encoding and decoding as a search through a weighted transducer.

The transducer is built from a model file. Its normaliser marks spaces, and its arcs read a piece each, or the
bytes of a character where no piece fits. Composed with an input, its arcs form a lattice over the
input's positions, and the tropical shortest path through it is the segmentation.

In a unigram model an arc costs the piece's negative log probability. In a byte-pair model a state also remembers
the last piece, and an arc costs nothing if the merge rules leave the two neighbours as they are, and
infinitely much if they would have merged across them, so exactly one path has a finite weight.
States are settled from left to right, so no path is ever enumerated.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.characters import in_chunks
from cropscope.llm.storage import prepare

_MARK = "▁"
#: Punctuation that most models never join to a letter before it.
_STOPS = ".,;:!?|&%$*#"
_LETTER = r"[^\W\d_]"
_CACHED = 300_000
_PAIRS = 300_000
_NORMAL, _BYTE, _USER = 1, 6, 4
_UNIGRAM, _BYTE_PAIR = 1, 2
#: What a character without a piece costs more than the rarest piece of a unigram model.
_UNKNOWN = 10.0


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
        else:
            size = number() if kind == 2 else 4 if kind == 5 else 8
            yield key >> 3, data[at : at + size]
            at += size


class PieceTransducer:
    """The compiled model. Supports unigram and byte-pair models with byte fallback and an identity character map."""

    def __init__(self, model: bytes) -> None:
        self.pieces: list[str] = []
        self._rank: dict[str, float] = {}
        self._id: dict[str, int] = {}
        self._bytes: dict[int, int] = {}
        trainer, normaliser = {}, {}
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                text, kind = piece[1].decode("utf-8"), piece.get(3, _NORMAL)
                if kind == _BYTE:
                    self._bytes[int(text[3:5], 16)] = len(self.pieces)
                elif kind == _NORMAL:
                    self._id[text] = len(self.pieces)
                    self._rank[text] = -float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0])
                elif kind == _USER:
                    raise ValueError("models with user-defined pieces aren't supported")
                self.pieces.append(text)
            elif number == 2:
                trainer |= dict(_fields(value))
            elif number == 3:
                normaliser |= dict(_fields(value))
        kind = trainer.get(3, _UNIGRAM)
        if kind not in (_UNIGRAM, _BYTE_PAIR) or len(self._bytes) != 256 or normaliser.get(2):
            raise ValueError("only unigram and byte-pair models with byte fallback and no character map are supported")
        self._path = self._cheapest_path if kind == _UNIGRAM else self._merged_path
        self._unknown = max(self._rank.values(), default=0.0) + _UNKNOWN
        if any("\n" in p or _MARK in p.lstrip(_MARK) for p in self._id):
            raise ValueError("pieces that reach across words or lines aren't supported")
        stops = "".join(c for c in _STOPS if not any(re.search(_LETTER + re.escape(c), p) for p in self._id))
        word = f"{_MARK}*{_LETTER}++(?=[{re.escape(stops)}])|" if stops else ""
        #: Spaces and the solid text after them, up to such punctuation, or a line feed. No piece reaches across two of these.
        self._chunk = re.compile(f"{word}{_MARK}*[^{_MARK}\n]+|{_MARK}+|\n")
        self._prefix, self._squeeze = bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))
        self._arcs = ahocorasick.Automaton()
        for piece in self._id:
            self._arcs.add_word(piece, piece)
        self._arcs.make_automaton()
        self._parts: dict[str, list[str] | None] = {}
        self._free: dict[tuple[str, str], bool] = {}
        self._chunks: dict[str, bytes] = {}

    def normalise(self, text: str) -> str:
        """``text`` with spaces marked, and a mark before a text that isn't empty if the model asks for it."""
        if self._squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        return (_MARK if self._prefix and text else "") + text.replace(" ", _MARK)

    def _merge(self, text: str, fewest: int = 1) -> list[str]:
        """Pieces left of ``text`` after merging its characters by rank, leftmost first among equals."""
        parts = list(text)
        while len(parts) > fewest:
            ranks = [self._rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == np.inf:
                break
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _merged_from(self, piece: str) -> list[str] | None:
        """The two pieces whose merge makes ``piece``; None for a single character."""
        if piece not in self._parts:
            self._parts[piece] = self._merge(piece, 2) if len(piece) > 1 else None
        return self._parts[piece]

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from characters ends in exactly these two pieces.

        Undoes the merges of both sides from the last one on. At each stage the two pieces at the
        border must not have been mergeable before the merge just undone.
        """
        if not left.strip(_MARK):  # runs of spaces have merges of equal rank, whose order depends on the place
            return self._merge(left + right) == [left, right]
        a, b, answer = left, right, True
        # A merge across the border would have won against anything ranked behind it, and in a tie if it stands further left.
        before = (np.inf, 0)
        while True:
            across = self._rank.get(a + b)
            if across is not None and (across, 1) < before:
                answer = False
                break
            x, y = self._merged_from(a), self._merged_from(b)
            if x is None and y is None:
                break
            if y is None or (x is not None and self._rank[a] >= self._rank[b] and a != b):
                before, a = (self._rank[a], 0), x[1]
            else:
                before, b = (self._rank[b], 2), y[0]
        return answer

    def _cheapest_path(self, chunk: str) -> tuple[list[str], list[int]]:
        """The last piece of the cheapest path to each position, and where it starts; of equal paths, that with the longest one."""
        ending: list[list[str]] = [[] for _ in range(len(chunk) + 1)]
        for at, piece in self._arcs.iter(chunk):
            ending[at + 1].append(piece)
        last, starts, cost = [""] * (len(chunk) + 1), list(range(-1, len(chunk))), [0.0]
        for end in range(1, len(chunk) + 1):
            least = np.inf if chunk[end - 1] in self._id else cost[end - 1] + self._unknown
            for piece in ending[end]:
                total = cost[end - len(piece)] + self._rank[piece]
                if total < least or (total == least and not last[end]):
                    least, last[end], starts[end] = total, piece, end - len(piece)
            cost.append(least)
        return last, starts

    def _merged_path(self, chunk: str) -> tuple[list[str], list[int]]:
        """The last piece of the only path of finite weight to each position, and where it starts."""
        free = self._free
        last, starts = [""] * (len(chunk) + 1), list(range(-1, len(chunk)))
        for at, piece in self._arcs.iter(chunk):
            end = at + 1
            if last[end]:
                continue
            start = end - len(piece)
            if start:
                # A character that no piece holds is an arc of its own and never merges.
                pair = (last[start] or chunk[start - 1], piece)
                apart = free.get(pair)
                if apart is None:
                    if len(free) > _PAIRS:
                        free.clear()
                    apart = free[pair] = self._stays_apart(*pair)
                if not apart:
                    continue
            last[end], starts[end] = piece, start
        return last, starts

    def _settle(self, chunks: Iterable[str]) -> None:
        """Remember the ids of the shortest path through each chunk."""
        known = self._id
        for chunk in chunks:
            last, starts = self._path(chunk)
            ids, at = [], len(chunk)
            while at:
                piece = last[at]
                ids += [known[piece]] if piece else [self._bytes[b] for b in reversed(chunk[at - 1].encode("utf-8"))]
                at = starts[at]
            ids.reverse()
            self._chunks[chunk] = struct.pack(f"={len(ids)}i", *ids)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [self._chunk.findall(self.normalise(t)) for t in texts]
        wanted = set().union(*split)
        new = wanted.difference(self._chunks)
        if len(self._chunks) + len(new) > _CACHED:
            self._chunks.clear()
            new = wanted
        self._settle(new)
        return [np.frombuffer(b"".join(map(self._chunks.__getitem__, chunks)), np.int32) for chunks in split]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of ``text``."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids: the transducer run backwards. Byte pieces join into characters."""
        raw = {v: bytes([k]) for k, v in self._bytes.items()} if not hasattr(self, "_raw") else self._raw
        if not hasattr(self, "_raw"):
            raw = self._raw = [raw.get(i, p.replace(_MARK, " ").encode()) for i, p in enumerate(self.pieces)]
        text = b"".join([raw[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces`` (ids) and ``decoded`` (whether decoding them gives the text back).

    A null text has null in both columns, and an empty one has no pieces. Columns of these names
    are replaced.
    """
    prepare(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = f.read()

    @F.pandas_udf("pieces array<int>, decoded boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        transducer = PieceTransducer(model)
        for batch in batches:
            for a, b in in_chunks([len(t or "") for t in batch], 1_000_000, 10_000):
                texts = batch.iloc[a:b].tolist()
                ids = [None if t is None else i for t, i in zip(texts, transducer.encode_all([t or "" for t in texts]))]
                back = [None if t is None else transducer.decode(i) == t for t, i in zip(texts, ids)]
                yield pd.DataFrame({"pieces": pd.Series(ids, dtype=object), "decoded": pd.Series(back, dtype=object)})

    kept = [c for c in docs.columns if c not in ("pieces", "decoded")]
    return docs.select(*kept, encode(F.col(text)).alias("__encoded")).select(*kept, "__encoded.*")
