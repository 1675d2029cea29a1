"""Sets of hashed word shingles, computed for a whole batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from learnmart.llm.batches import flat

_random = np.random.default_rng(20)
BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[65:91] = BYTES[97:123]  # A-Z count as a-z
PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit moves all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the text it stands in. White space parts words."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Sums of byte values times powers give every word's polynomial as a difference.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * _powers(BASE, len(data)))))
    hashes = mix((sums[stop] - sums[start]) * _powers(INVERSE, len(data))[start])
    return hashes, np.searchsorted(at, start, "right") - 1


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingles of ``words`` words as ``(hash, text number)``, by text and then by hash.

    A text with fewer words is one shingle, one without words has none.
    """
    data, at = flat(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    word, text = _words(data, at)
    n = len(word)
    begin = np.searchsorted(text, text)  # the first word of the same text
    count = np.searchsorted(text, text, "right") - begin
    place = np.arange(n)
    first = np.flatnonzero((place - begin + words <= count) | ((place == begin) & (count < words)))
    hashes = np.zeros(len(first), np.uint64)
    for k in range(words):
        there = np.minimum(first + k, n - 1)
        same = (first + k < n) & (text[there] == text[first])
        hashes += np.where(same, word[there] * PLACES[k], np.uint64(0))
    hashes, owner = mix(hashes), text[first]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]


def digests(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Two 64-bit sums per text, equal for equal sets."""
    out = np.zeros((texts, 2), np.uint64)
    if len(hashes):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        for k in range(2):
            out[owner[starts], k] = np.add.reduceat(mix(hashes * PLACES[40 + k]), starts)
    return out


def super_minhash(hashes: np.ndarray, owner: np.ndarray, texts: int, size: int) -> np.ndarray:
    """``size`` values per text, of which two texts share a part equal to their sets' similarity.

    Each element visits all places in an order of its own and offers its turn
    plus a random fraction, so one element never wins two places with the same
    turn; that correlation lowers the variance. A text is finished as soon as
    all its places are taken, as later turns can only offer more. ``size`` must
    be a prime: then ``turn * step + begin`` visits every place once.
    """
    free = np.iinfo(np.uint64).max
    out = np.full(texts * size, free, np.uint64)
    open_texts = np.unique(owner)
    begin, step = (hashes >> np.uint64(7)) % np.uint64(size), mix(hashes) % np.uint64(size - 1) + np.uint64(1)
    base = owner * size
    for turn in range(size):
        if not len(open_texts):
            break
        offer = (np.uint64(turn) << np.uint64(48)) | (mix(hashes + np.uint64(turn * BASE % (1 << 64))) >> np.uint64(16))
        place = (begin + np.uint64(turn) * step) % np.uint64(size)
        np.minimum.at(out, base + place.astype(np.int64), offer)
        short = (out.reshape(texts, size)[open_texts] == free).any(axis=1)
        if not short.all():
            left = np.zeros(texts, bool)
            left[open_texts[short]] = True
            open_texts, more = open_texts[short], left[owner]
            hashes, owner, begin, step, base = hashes[more], owner[more], begin[more], step[more], base[more]
    return out.reshape(texts, size)
