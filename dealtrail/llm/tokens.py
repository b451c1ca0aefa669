"""Token ids of whole texts, encoding each distinct piece of text once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

# A space after a visible Latin character always starts a new token in vocabularies that split
# their input at word borders, so texts can be cut there and the pieces encoded apart.
# _VISIBLE[a, b]: UTF-8 bytes a, b end in such a character (! to ~, ¡ to ɏ without the soft hyphen).
_VISIBLE = np.zeros((256, 256), bool)
_VISIBLE[:, ord("!") : ord("~") + 1] = True
for _c in range(ord("¡"), ord("ɏ") + 1):
    _VISIBLE[tuple(chr(_c).encode())] = _c != 0xAD


def cut_at_borders(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pieces of all texts in order, and the number of pieces before each text and after the last."""
    raw = [x.encode() for x in texts]
    data = b"".join(raw)
    ends = np.cumsum([0, *map(len, raw)])
    codes = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(codes == ord(" "))
    starts = np.zeros(len(data) + 1, bool)
    starts[spaces[_VISIBLE[codes[spaces - 2], codes[spaces - 1]]]] = True
    starts[ends] = True
    at = np.flatnonzero(starts)
    pieces = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.searchsorted(at, ends)


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` file that splits at word borders.

    ``encode`` returns the ids as little-endian unsigned 32-bit integers, equal to those of
    ``Tokenizer.encode(text, add_special_tokens=False)``, so a text that spells out a special token has
    that token's id there. Most words repeat, so a cache of pieces saves most of the encoding; it is emptied
    once its pieces hold ``most`` characters.
    """

    def __init__(self, path: str, most: int = 16_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most, self.held = most, 0
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces, first = cut_at_borders(texts)
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.held > self.most:
            self.cache.clear()
            self.held = 0
        found = list(map(self.cache.get, distinct))
        new = [k for k, x in enumerate(found) if x is None]
        for k in range(0, len(new), 5_000):
            part = [distinct[n] for n in new[k : k + 5_000]]
            # Given as words of one text, the pieces are still encoded apart, with less work for each.
            e = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            data = np.array(e.ids, "<u4").tobytes()
            at = (4 * np.searchsorted(np.array(e.word_ids, np.int64), np.arange(len(part) + 1))).tolist()
            for n, piece, start, end in zip(new[k : k + 5_000], part, at, at[1:]):
                found[n] = self.cache[piece] = data[start:end]
            self.held += sum(map(len, part))
        ids = pa.array(found, pa.large_binary()).take(pieces.indices)
        at = np.frombuffer(ids.buffers()[1], np.int64)[first].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(at, at[1:])]


def encoder(path: str) -> PieceEncoder:
    """This process's encoder for ``path``, so later tasks of a Python worker reuse its cache."""
    # Spark already runs a task on every core; threads of the tokenizer would only compete with them.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


_ENCODERS: dict[str, PieceEncoder] = {}
