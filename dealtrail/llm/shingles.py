"""Word shingles of a text as 64-bit hashes, computed for the whole text at once."""

from __future__ import annotations

import numpy as np
import xxhash

from dealtrail.llm.common import SPACE

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes:
    """64-bit hashes of words; each distinct word is hashed once. The cache is emptied once its words hold ``most`` bytes."""

    def __init__(self, most: int = 8_000_000):
        self.most, self.held, self.cache = most, 0, {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        try:
            return np.array([*map(self.cache.__getitem__, words)], np.uint64)
        except KeyError:
            if self.held > self.most:
                self.cache.clear()
                self.held = 0
            new = set(words).difference(self.cache)
            self.held += sum(map(len, new))
            self.cache.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
        return np.array([*map(self.cache.__getitem__, words)], np.uint64)


class Shingler:
    def __init__(self, size: int):
        self.size, self.hashes = size, WordHashes()

    def __call__(self, text: bytes) -> np.ndarray:
        """Sorted distinct hashes of the ``size``-word shingles of ``text`` with A-Z lower-cased.

        A text of fewer words is one shingle; a text without words has none.
        """
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes, k = self.hashes(words), min(self.size, len(words))
        out = np.full(len(hashes) - k + 1, k, np.uint64)
        for i in range(k):
            out = scrambled(out * _MIX[i % len(_MIX)] + hashes[i : len(hashes) - k + 1 + i])
        return np.unique(out)


# A word's hash is the sum of its bytes' values, each times a power of an odd number for its place.
# Capitals A-Z have the values of small letters, and white space has none.
_SPACE = np.isin(np.arange(256), np.frombuffer(SPACE, np.uint8))
_VALUES = np.random.default_rng(20240601).integers(0, 2**64, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_VALUES[_SPACE] = 0
_PIECE = 1 << 18


def _powers(base: int) -> np.ndarray:
    steps = np.full(_PIECE, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(0x9E3779B97F4A7C15), _powers(pow(0x9E3779B97F4A7C15, -1, 2**64))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of ``text`` with A-Z lower-cased, computed for many words at once.

    Long texts are worked through in pieces that end between words; only a word longer than a piece
    is hashed by itself.
    """
    data, out, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        part = data[at : at + _PIECE]
        space = _SPACE[part]
        if at + len(part) < len(data) and not _SPACE[data[at + len(part)]]:  # a word goes on behind the piece
            ends = np.flatnonzero(space)
            if not len(ends):
                end = at + _PIECE
                while end < len(data) and not _SPACE[data[end : end + _PIECE]].any():
                    end += _PIECE
                end = min(len(data), end + int(_SPACE[data[end : end + _PIECE]].argmax())) if end < len(data) else len(data)
                out.append(np.array([xxhash.xxh3_64_intdigest(text[at:end].lower())], np.uint64))
                at = end
                continue
            part, space = part[: ends[-1] + 1], space[: ends[-1] + 1]
        starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
        if len(starts):
            out.append(scrambled(np.add.reduceat(_VALUES[part] * _UP[: len(part)], starts) * _DOWN[starts]))
        at += len(part)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of ``text``, as by :class:`Shingler` but for
    their values."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    k = min(size, len(hashes))
    out = np.full(len(hashes) - k + 1, k, np.uint64)
    for i in range(k):
        out = scrambled(out * _MIX[i % len(_MIX)] + hashes[i : len(hashes) - k + 1 + i])
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]
