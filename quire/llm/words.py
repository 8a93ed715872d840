"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

A word is a run of bytes other than ASCII white space, letters A-Z in lower
case.  Hashes are the same in every process, so tasks can exchange them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _geometric(ratio: int, n: int) -> np.ndarray:
    out = np.full(n, ratio, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        n = max(n, CHUNK_BYTES + 1)
        _powers = _geometric(_BASE, n), _geometric(_INVERSE, n)
    return _powers


def chunks(texts: list[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters; one text is never cut."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin
    (one more offset than texts).  A null text has no words."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer((b" " + b" ".join(parts) + b" ").translate(LOWER), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    begins = np.cumsum([1] + [len(p) + 1 for p in parts])
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has an empty set.
    """
    for a, b in chunks(texts):
        words, at = word_hashes(texts[a:b])
        long = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for j in range(width):
            long = long * _WORD_STEP + words[j:j + len(long)]
        long = mix(long)
        for s, e in zip(at[:-1], at[1:]):
            if e - s >= width:
                yield np.unique(long[s:e - width + 1])
            elif e > s:
                whole = np.array([e - s], np.uint64)
                for j in range(s, e):
                    whole = whole * _WORD_STEP + words[j:j + 1]
                yield mix(whole)
            else:
                yield np.empty(0, np.uint64)
