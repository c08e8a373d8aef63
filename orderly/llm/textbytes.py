"""Vectorized word handling on UTF-8 bytes, for use inside Spark tasks.

Words are runs of characters other than space and the ASCII controls 9-13.
All of these are single bytes in UTF-8, so whole batches of texts are split,
lower-cased (A-Z only) and hashed with numpy, without a Python object per
word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 18

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if _powers["n"] < n:
        size = max(n, CHUNK_BYTES * 2)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def mix64(x: np.ndarray) -> np.ndarray:
    """Finalizer of splitmix64: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def encode(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts as byte strings, about ``limit`` bytes at a time; a
    longer text forms its own chunk."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        data = encode(text)
        if part and size + len(data) > limit:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data) + 1
    if part:
        yield part


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``shingles``."""
    return map(np.unique, shingles(texts, width))


def shingles(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """Per text, the 64-bit hashes of its ``width``-word shingles in text
    order, A-Z lower-cased. A text with fewer words has one shingle, the whole
    word sequence; one without words has none."""
    for part in chunks(texts):
        data = np.frombuffer(b" ".join(part) + b" ", dtype=np.uint8).copy()
        ends = np.cumsum([len(p) + 1 for p in part])
        data[(data >= 65) & (data <= 90)] += 32
        word = _IS_WORD[data]
        after_word = np.zeros(len(data), dtype=bool)
        after_word[1:] = word[:-1]
        # Keep word bytes and one separator behind each word.
        kept = np.flatnonzero(word | after_word)
        separator = ~word[kept]
        stops = np.flatnonzero(separator)
        doc_words = np.searchsorted(kept[stops], ends)  # words up to the end of each text
        canonical = data[kept].astype(np.uint64) + np.uint64(1)
        canonical[separator] = 33
        up, down = _power_tables(len(canonical) + 1)
        prefix = np.zeros(len(canonical) + 1, dtype=np.uint64)
        np.cumsum(canonical * up[: len(canonical)], out=prefix[1:])
        starts = np.concatenate(([0], stops[:-1] + 1)) if len(stops) else stops

        def span(first, last):
            return mix64((prefix[stops[last]] - prefix[starts[first]]) * down[starts[first]])

        windows = max(len(stops) - width + 1, 0)
        hashes = span(np.arange(windows), np.arange(windows) + width - 1)
        begin = 0
        for end in doc_words:
            if end - begin >= width:
                yield hashes[begin : end - width + 1]
            elif end > begin:
                yield span(np.array([begin]), np.array([end - 1]))
            else:
                yield np.empty(0, dtype=np.uint64)
            begin = end
