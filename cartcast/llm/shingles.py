"""Sets of word shingles and their MinHash signatures, with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of every word, computed once per worker."""

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A to Z lower-cased. Words are runs of
    anything but ASCII white space."""
    return np.fromiter(map(_hashes.__getitem__, (text or "").encode("utf-8", "replace").lower().split()), np.uint64)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text. A shorter
    text is one shingle as a whole, and one without words has none."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ words[i:i + len(out)]) * _MIX
        out ^= out >> np.uint64(31)
    return np.unique(out)


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted distinct arrays."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common, len(both) - common


class MinHash:
    """Signatures of ``length`` values of ``bits`` bits for shingle sets."""

    def __init__(self, length: int, bits: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(1 << 31, size=(length, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = rng.integers(1 << 32, size=(length, 1), dtype=np.uint32)
        self.shift = np.uint32(32 - bits)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        folded = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), np.iinfo(np.uint32).max, np.uint32)
        for at in range(0, len(folded), 2048):
            values = folded[at:at + 2048] * self.factors
            values ^= self.offsets
            np.minimum(least, values.min(axis=1), out=least)
        return (least * np.uint32(0x9E3779B1)) >> self.shift
