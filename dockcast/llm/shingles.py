"""Hashed word shingles of whole texts, computed over Arrow string buffers with numpy.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's set holds its distinct 5-word shingles as sorted 64-bit hashes; a text of
fewer words has one element, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] += np.uint64(32)
_VALUE[_SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _weights(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_PLACE = _weights(1 << 12)
_ORDER = _weights(WIDTH)


def _word_hashes(data: np.ndarray, doc_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in a run of concatenated texts, and each word's first byte."""
    space = _SPACE[data]
    first = ~space
    after_word = first[:-1].copy()
    after_word[doc_starts[(doc_starts > 0) & (doc_starts < len(data))] - 1] = False
    first[1:] &= ~after_word
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    data, offset = data[starts[0]:], starts[0]
    place = np.arange(len(data)) - np.repeat(starts - offset, np.diff(starts - offset, append=len(data)))
    longest = int(place.max()) + 1
    weights = _PLACE if longest <= len(_PLACE) else _weights(longest)
    return mix(np.add.reduceat(_VALUE[data] * weights[place], starts - offset)), starts


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, start of each text and end of the last) in bounded pieces."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + max_bytes, "right")) - 1)
        yield begin, data[offsets[begin]: offsets[end]], offsets[begin: end + 1] - offsets[begin]
        begin = end


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, data, bounds in text_chunks(texts):
        words, starts = _word_hashes(data, bounds[:-1]) if len(data) else (np.empty(0, np.uint64), np.empty(0, int))
        of_doc = np.searchsorted(starts, bounds)
        if len(words) >= WIDTH:
            n = len(words) - WIDTH + 1
            runs = mix(sum(words[k: k + n] * _ORDER[k] for k in range(WIDTH)))
        for a, b in zip(of_doc[:-1].tolist(), of_doc[1:].tolist(), strict=True):
            if b - a >= WIDTH:
                values = np.sort(runs[a: b - WIDTH + 1])
                keep = np.empty(len(values), bool)
                keep[0] = True
                np.not_equal(values[1:], values[:-1], out=keep[1:])
                yield values[keep]
            elif b > a:
                yield mix(np.array([np.sum(words[a:b] * _ORDER[: b - a]) + np.uint64(b - a)], np.uint64))
            else:
                yield np.empty(0, np.uint64)
