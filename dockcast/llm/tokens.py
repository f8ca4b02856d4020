"""Token ids of whole texts from a word-level BPE vocabulary file."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _gather(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[bounds[r]:bounds[r + 1]]`` one after another, and their new bounds."""
    sizes = bounds[rows + 1] - bounds[rows]
    out = np.zeros(len(rows) + 1, np.int64)
    np.cumsum(sizes, out=out[1:])
    return values[np.arange(out[-1]) + np.repeat(bounds[rows] - out[:-1], sizes)], out


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The white-space separated words of each text, coded, and each text's bounds in them."""
    words = pc.ascii_split_whitespace(texts)
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(words).to_numpy(), out=bounds[1:])
    return words.flatten().dictionary_encode(), bounds


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves and the other bytes from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (byte for byte in range(256) if byte not in visible)
    return {byte: 256 + place for place, byte in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class WordEncoder:
    """Encodes texts through their distinct words.

    For lower-casing vocabularies whose pre-tokenizer splits at white space and
    between letters and punctuation, the ids of a text are those of its words in
    turn. Each distinct word is encoded once and remembered; the memory is emptied
    once it holds ``max_words``.
    """

    def __init__(self, vocabulary_file: str, max_words: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary_file)
        self._model = self._tokenizer.model
        self._max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._ends = array("I"), array("q", [0])

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self._known) >= self._max_words:
            self._forget()
        known, ids, ends = self._known, self._ids, self._ends
        for word in words:
            if word not in known:
                known[word] = len(ends) - 1
                if word.isalpha() and max(word) < "\u0250" and word == word.lower():  # Latin: nothing to normalize or split
                    letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
                    ids.extend([token.id for token in self._model.tokenize(letters)])
                else:
                    ids.extend(self._tokenizer.encode(word, add_special_tokens=False).ids)
                ends.append(len(ids))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the bounds of each text in them."""
        words, of_text = _words(texts.cast(pa.large_string()).fill_null(""))
        parts, of_word = _words(
            pc.replace_substring_regex(pc.ascii_lower(words.dictionary), r"([a-z])([.,])", r"\1 \2")
        )
        place = self._places(parts.dictionary.to_pylist())
        ids, of_part = _gather(np.array(self._ids, np.uint32), np.array(self._ends), place)
        ids, by_part = _gather(ids, of_part, parts.indices.to_numpy())
        ids, by_word = _gather(ids, by_part[of_word], words.indices.to_numpy())
        return ids, by_word[of_text]
