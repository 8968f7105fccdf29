"""Hashes of words and of word windows, computed with numpy for a whole text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    out = values * _ODD
    out ^= out >> np.uint64(32)
    out *= _ODD2
    out ^= out >> np.uint64(29)
    return out


#: A value for each byte, and 0 for ASCII characters other than letters and digits.
_BYTES = np.where([b >= 128 or chr(b).isalnum() for b in range(256)], mix(np.arange(1, 257, dtype=np.uint64)), np.uint64(0))
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, for texts of up to 2 ** ``bits`` bytes."""
    up, down = np.full(1 << bits, _ODD), np.full(1 << bits, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word; words are runs of letters and digits, case ignored.

    Signs of Latin-1, general punctuation and CJK punctuation separate words as ASCII signs do. All
    words are hashed at once, as differences of one running sum of weighted bytes.
    """
    data = (text or "").lower().encode("utf-8", "replace")
    raw = np.frombuffer(data, np.uint8)
    values = _BYTES[raw]
    for lead, width, second in ((0xC2, 2, range(0x80, 0xC0)), (0xE2, 3, (0x80, 0x81)), (0xE3, 3, (0x80,))):
        if lead in data:
            at = np.flatnonzero(raw == lead)
            at = at[np.isin(raw[at + 1], second)]
            for i in range(width):
                values[at + i] = 0
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = values != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    up, down = _powers(max(17, len(raw).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values * up[: len(raw)], out=total[1:])
    starts, ends = edges[::2], edges[1::2]
    return mix((total[ends] - total[starts]) * down[starts])


def window_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``offsets`` (rising, from 0) after each position where they all exist."""
    count = len(words) - offsets[-1]
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for offset in offsets:
        out *= _ODD
        out += words[offset : offset + count]
    return mix(out)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text of fewer words counts as one run; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(window_hashes(words, tuple(range(min(size, len(words))))))
