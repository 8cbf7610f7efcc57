"""Vectorised 64-bit hashes of words and word shingles.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]


@lru_cache(maxsize=1)  # the next short texts free the table of a long one
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to 2**bits - 1 of the base and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, where each text's words begin
    (one more entry than texts), and the words' lengths."""
    joined = b" ".join(texts) + b" "
    raw = np.frombuffer(joined, np.uint8)
    power, inverse = _powers(max(19, len(raw).bit_length()))
    space = _SPACE[raw]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * power[: len(raw)], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    return hashes, np.searchsorted(start, offsets), end - start


def _longest_first(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    rank = (63 - np.minimum(lengths, 63)).astype(np.uint64)
    return rank << np.uint64(58) | hashes >> np.uint64(6)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has an empty set.  A hash begins with the length of its
    shingle, longest first: long shingles are rare, so a set's first ones are
    those that few other texts hold.
    """
    hashes, first, lengths = hash_words(texts)
    turns = [np.uint64(pow(_BASE, 2 * j + 3, 2**64)) for j in range(width)]
    if len(hashes) >= width:
        n = len(hashes) - width + 1
        joint = np.zeros(n, np.uint64)
        for j, turn in enumerate(turns):
            joint += hashes[j: n + j] * turn
        total = np.concatenate([[0], np.cumsum(lengths)])
        joint = _longest_first(mix(joint), total[width:] - total[:n])
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            sets.append(np.unique(joint[a: b - width + 1]))
        elif b > a:
            short = sum((hashes[a + j: a + j + 1] * turns[j] for j in range(b - a)),
                        np.full(1, b - a, np.uint64))
            sets.append(_longest_first(mix(short), lengths[a:b].sum()))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
