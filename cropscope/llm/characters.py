"""Vectorised views of text as code points, shared by the operators that look at characters."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

#: The C library's call that returns freed memory to the system; not every library has it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def code_points(text: str) -> np.ndarray:
    """Unicode code points of ``text`` as unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def release_memory() -> None:
    """Return freed memory to the system. Python workers live on for later stages, and would keep it from them."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def in_chunks(lengths: Sequence[int], most_chars: int, most_rows: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that together stay near ``most_chars`` (a longer text is alone).

    After the last one, the memory that their arrays took is released.
    """
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and (total + n > most_chars or i - start >= most_rows):
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)
    release_memory()


_tables: dict[str, np.ndarray] = {}


def _word_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: whether it belongs to a word, and its lower case; by place in a word: a multiplier."""
    if not _tables:
        chars = [chr(c) for c in range(0x10000)]
        _tables["word"] = np.fromiter((c.isalnum() for c in chars), bool, 0x10000)
        _tables["word"][0xFFFF] = True  # stands for everything beyond the basic plane
        _tables["lower"] = np.fromiter((ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars), np.uint64, 0x10000)
        _tables["place"] = np.random.default_rng(5).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
    return _tables["word"], _tables["lower"], _tables["place"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _stands_alone(codes: np.ndarray) -> np.ndarray:
    """Which code points are Chinese characters or kana, written without spaces between words."""
    out = np.zeros(len(codes), bool)
    if len(codes) and codes.max() >= 0x3040:
        for a, b in ((0x3040, 0x3100), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xF900, 0xFB00), (0x20000, 0x40000)):
            out |= (codes >= a) & (codes < b)
    return out


def hash_words(codes: np.ndarray, split: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word: a run of letters and digits, whatever its case.

    With ``split``, each Chinese character or kana is a word of its own.
    """
    is_word, lower, place = _word_tables()
    short = np.minimum(codes, 0xFFFF)
    inside = is_word[short]
    edge = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if split and (alone := _stands_alone(codes) & inside).any():
        between = np.flatnonzero((alone[1:] | alone[:-1]) & inside[1:] & inside[:-1]) + 1
        starts, ends = np.union1d(starts, between), np.union1d(ends, between)
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    at = np.flatnonzero(inside)
    size = ends - starts
    first = np.cumsum(size) - size
    offset = np.arange(len(at)) - np.repeat(first, size)
    value = np.where(short[at] == 0xFFFF, codes[at].astype(np.uint64), lower[short[at]])
    return starts, ends, mix(np.add.reduceat(value * place[offset & 4095], first))


def words_of(texts: Sequence[str], split: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the words of several texts, offsets within each text, and words per text."""
    starts, ends, hashes = hash_words(code_points("\n".join(texts)), split)
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])
    owner = np.searchsorted(begin, starts, side="right") - 1
    return starts - begin[owner], ends - begin[owner], hashes, np.bincount(owner, minlength=len(texts))[: len(texts)]
