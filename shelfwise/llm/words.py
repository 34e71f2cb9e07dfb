"""Hashes of words and of word shingles for many texts at once, in numpy.

Words are runs of anything but blanks and the control characters 9 to 13,
with A-Z in lower case.  A word's 64-bit hash comes from sums over prefixes of
the joined texts, so no word is ever cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_rng = np.random.default_rng(20)
BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
PLACE = [np.uint64(x | 1) for x in _rng.integers(1, 1 << 63, 64).tolist()]
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
CHUNK = 250_000  # bytes hashed at once, which takes some 20 times as much memory; a longer text is hashed alone

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about CHUNK bytes."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text) > CHUNK:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text) + 1
    if some:
        yield some


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (with the end as last entry)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[data] * up[:len(data)])])
    edge = np.flatnonzero(np.diff(BLANK[data], prepend=True))
    starts, ends = edge[::2], edge[1::2]
    found = mix((sums[ends] - sums[starts]) * down[starts])
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return found, np.searchsorted(starts, text_starts)


def shingle_sets(texts: Iterable[bytes], size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``size`` words.

    A text with fewer words has one shingle, all of them; without words it has none.
    """
    for some in chunks(texts):
        found, at = hash_words(some)
        whole = np.zeros(max(0, len(found) - size + 1), np.uint64)
        for k in range(size):
            whole += found[k:k + len(whole)] * PLACE[k]
        whole = mix(whole)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= size:
                yield np.unique(whole[a:b - size + 1])
            elif b > a:
                short = sum(int(h) * int(PLACE[k]) for k, h in enumerate(found[a:b])) + int(PLACE[10 + b - a])
                yield mix(np.array([short % (1 << 64)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
