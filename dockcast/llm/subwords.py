"""Words of whole texts and their hashed character n-grams, for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockcast.llm.shingles import mix

SLICE_BYTES = 1 << 21
_PUNCTUATION = ".,;:!?\"'()[]{}<>*_-"


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in turn, in pieces of bounded size; a longer text is a piece of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(start, end - start)
        start = end


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-cased words without outer punctuation, the word at each place, and each text's bounds in the places."""
    words = pc.ascii_split_whitespace(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(words).to_numpy(), out=bounds[1:])
    coded = words.flatten().dictionary_encode()
    bare = pc.utf8_trim(coded.dictionary, characters=_PUNCTUATION).dictionary_encode()
    return bare.dictionary, bare.indices.to_numpy()[coded.indices.to_numpy()], bounds


def grams_of(words: pa.Array, sizes: Sequence[int], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's character n-grams, with marks at its ends, and the word of each."""
    marked = "".join([f"<{word}>" for word in words.to_pylist()])
    letters = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    multipliers = mix(np.arange(1, max(sizes) + 1, dtype=np.uint64)) | np.uint64(1)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    ends = np.repeat(np.cumsum(lengths), lengths)
    word = np.repeat(np.arange(len(lengths)), lengths)
    found, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for n in sizes:
        if len(letters) >= n:
            whole = np.flatnonzero(np.arange(len(letters) - n + 1) + n <= ends[: len(letters) - n + 1])
            gram = sum(letters[whole + k] * multipliers[k] for k in range(n))
            found.append((mix(gram + np.uint64(n)) % np.uint64(buckets)).astype(np.int64))
            owners.append(word[whole])
    return np.concatenate(found), np.concatenate(owners)
