"""Hashes of the words of many texts at once, in numpy, for the operators on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Texts are hashed in runs of about this many bytes, whose arrays fit a processor's cache.
RUN_BYTES = 1 << 18

#: ASCII letters in lower case; white space as 0.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13, 32]] = 0


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word of all texts in order, and the number of words of each text.

    Words are runs of characters other than white space; ASCII letters count in lower case.
    """
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = _FOLD[np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)]
    size = 1 << max(len(raw) - 1, 1).bit_length()
    if size not in _cache:
        _cache.clear()
        _cache[size] = _powers(_BASE, size), _powers(_INVERSE, size)
    up, down = _cache[size]
    sums = np.cumsum(raw * up[:len(raw)], dtype=np.uint64)
    word = raw != 0
    starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
    ends = np.flatnonzero(word[:-1] & ~word[1:])
    hashes = mix((sums[ends] - sums[starts - 1]) * down[starts]
                 + (ends - starts).astype(np.uint64))
    bounds = np.cumsum([len(d) + 1 for d in data])
    return hashes, np.diff(np.searchsorted(starts, bounds), prepend=0)


def runs(texts: list[str], limit: int = RUN_BYTES) -> Iterator[slice]:
    """Slices of neighbouring texts of about ``limit`` characters together."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= limit:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and owners of all runs of ``width`` words that lie within one text.

    A shorter text with at least one word has one shingle at its first word.
    """
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    owners = np.repeat(np.arange(len(counts)), sizes)
    first = np.cumsum(counts) - counts
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owners]
    return places, owners


def combine(hashes: np.ndarray, counts: np.ndarray, places: np.ndarray, owners: np.ndarray,
            width: int) -> np.ndarray:
    """One hash per shingle from its words' hashes; words past the text's end count as 0."""
    ends = np.cumsum(counts)[owners]
    total = np.zeros(len(places), np.uint64)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    for i in range(width):
        own = np.where(places + i < ends, padded[places + i], np.uint64(0))
        total = total * np.uint64(_BASE) + own
    return mix(total)
