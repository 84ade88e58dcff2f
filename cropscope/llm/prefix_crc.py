"""CRC-32 of any run of words, from running CRCs of the text before and after it.

A CRC is linear over GF(2). Appending n bytes to a text shifts the contribution of everything before them by
8n bits. So the CRC of a substring is that of the prefix up to its end, with the shifted CRC of the
prefix before it cancelled out. One scan stores the running CRC after every word; no n-gram is ever
put together.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import accumulate

import numpy as np

_POLYNOMIAL = 0xEDB88320
_SHORT = 64
#: Every byte as it counts in words: digits, letters in lower case and all bytes beyond ASCII; a space for the rest.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_tables: list[np.ndarray] = []


def _shift(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its values for each of the four bytes, to every element."""
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def _shift_tables() -> list[np.ndarray]:
    """Tables for shifts by 0 to 63 bytes, all in one, and for shifts by 64, 128, 256 ... bytes."""
    if not _tables:
        one = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            one = np.where(one & 1, one >> 1 ^ np.uint32(_POLYNOMIAL), one >> 1).astype(np.uint32)
        every = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
        short = [every]
        for _ in range(_SHORT):
            every = one[every & 255] ^ every >> 8
            short.append(every)
        _tables.append(np.stack(short[:_SHORT], axis=1).reshape(4, -1))
        while len(_tables) < 27:
            _tables.append(every)
            every = _shift(every, every)
    return _tables


def shifted(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """What each ``crc`` contributes to the CRC of its text followed by ``n_bytes`` more bytes."""
    short, *doubled = _shift_tables()
    low = (n_bytes % _SHORT).astype(np.uint32) << 8
    out = short[0][low | crc & 255] ^ short[1][low | crc >> 8 & 255] ^ short[2][low | crc >> 16 & 255] ^ short[3][low | crc >> 24]
    high, k = n_bytes // _SHORT, 0
    while (high >> k).any():
        at = np.flatnonzero(high >> k & 1)
        out[at] = _shift(doubled[k], out[at])
        k += 1
    return out


def ngram_crcs(texts: Sequence[bytes], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``most`` consecutive words, then runs and words per text.

    Words are runs of ASCII digits and letters, in lower case, and of bytes beyond ASCII. The words of a
    run count as joined by one space. Results stand in the order of the texts.
    """
    words = [t.translate(_NORMAL).split() for t in texts]
    count = np.fromiter(map(len, words), np.int64, len(words))
    scan = b" ".join(w for t in words for w in t).replace(b" ", b"\0 ").split(b"\0") if count.any() else []
    n = len(scan)
    size = np.fromiter(map(len, scan), np.int64, n)
    after = np.fromiter(accumulate(scan, lambda crc, word: zlib.crc32(word, crc), initial=0), np.uint32, n + 1)
    # The text before a word ends with a space, but for the very first word.
    before = shifted(after[:-1], np.ones(n, np.int64)) ^ np.uint32(zlib.crc32(b" "))
    before[:1] = 0
    size[1:] -= 1
    end = np.cumsum(size + 1)
    start = end - size
    left = np.repeat(np.cumsum(count), count) - np.arange(n)
    found, owners, owner = [], [], np.repeat(np.arange(len(texts)), count)
    for k in range(1, most + 1):
        first = np.flatnonzero(left >= k)
        last = first + k - 1
        found.append(after[last + 1] ^ shifted(before[first], end[last] - start[first]))
        owners.append(owner[first])
    order = np.argsort(np.concatenate(owners), kind="stable") if most > 1 else slice(None)
    total = sum(np.maximum(count - k + 1, 0) for k in range(1, most + 1))
    return np.concatenate(found)[order], total, count
