"""Vectorised hashing of word shingles and character n-grams."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Texts are hashed in parts of about this many words or characters, which bounds memory.
PART = 1 << 18


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64)] * 2


def _powers(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for the next text."""
    if len(_POWERS[0]) <= length:
        size = 1 << length.bit_length()
        _POWERS[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, _INVERSE)]
    return _POWERS


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a UTF-8 text.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A text
    with fewer than ``width`` words has its whole word sequence as one shingle; a
    text without words, or a null text, has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.int64)
    width, parts = min(width, len(words)), []
    for first in range(0, len(words) - width + 1, PART):
        line = np.frombuffer(b" ".join(words[first : first + PART + width - 1]), np.uint8)
        gaps = np.flatnonzero(line == 32)
        starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(line)]
        power, inverse = _powers(len(line))
        total = np.r_[np.uint64(0), np.cumsum(_BYTE_KEYS[line] * power[: len(line)])]
        starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
        parts.append(np.unique(_mixed((total[ends] - total[starts]) * inverse[starts])))
    return (parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))).view(np.int64)


def ngram_bins(text: str, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Bin numbers below ``2**bits`` of all character n-grams of a text, in lower case.

    Runs of white space count as one space, and the text starts and ends with one.
    """
    line = f" {' '.join(text.lower().split())} "
    found = []
    for first in range(0, len(line), PART):
        codes = np.frombuffer(line[first : first + PART + max(sizes) - 1].encode("utf-32-le", "replace"), np.uint32)
        rolled = codes * np.uint32(0x9E3779B1)
        for size in range(1, max(sizes) + 1):
            if size > 1:
                if len(codes) < size:
                    break
                rolled = rolled[:-1] * np.uint32(0x85EBCA6B) + codes[size - 1 :] * np.uint32(0xC2B2AE35)
            if size in sizes:
                kept = rolled[:PART] ^ (rolled[:PART] >> np.uint32(15))
                found.append((kept * np.uint32(0x2C1B3C6D + 2 * size)) >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


class DistinctBins:
    """Finds the distinct bins of many texts in linear time, with one reused table."""

    def __init__(self, sizes: tuple[int, ...], bits: int):
        self.sizes, self.bits = sizes, bits
        self._last = np.zeros(1 << bits, np.int32)

    def __call__(self, text: str) -> np.ndarray:
        bins = ngram_bins(text, self.sizes, self.bits)
        order = np.arange(len(bins), dtype=np.int32)
        self._last[bins] = order
        return bins[self._last[bins] == order]
