"""Word-piece counts of whole texts in linear time."""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.columns import without
from dockcast.llm.tokens import BYTE_LETTERS


class PieceCounter:
    """Counts greedy longest-match pieces without building them.

    States are the prefixes of the vocabulary's pieces. Where a state cannot go on with
    a letter, its failure link leads to the state that remains once the longest pieces
    are popped off its front; how many are popped is known beforehand, so each letter
    costs constant time on average. Every letter of the vocabulary is a piece; other
    letters count as one piece each.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = {piece for piece in pieces if piece}
        pieces |= {letter for piece in pieces for letter in piece}
        self._next: list[dict[str, int]] = [{}]
        whole = set()
        for piece in pieces:
            state = 0
            for letter in piece:
                if letter not in self._next[state]:
                    self._next[state][letter] = len(self._next)
                    self._next.append({})
                state = self._next[state][letter]
            whole.add(state)
        self._link, self._popped = [0] * len(self._next), [0] * len(self._next)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for letter, state in self._next[parent].items():
                waiting.append(state)
                if state in whole:
                    self._popped[state] = 1
                    continue
                at, popped = self._link[parent], self._popped[parent]
                while letter not in self._next[at]:
                    at, popped = self._link[at], popped + self._popped[at]
                self._link[state], self._popped[state] = self._next[at][letter], popped

    def count(self, word: str) -> int:
        state = total = 0
        for letter in word:
            while state and letter not in self._next[state]:
                total += self._popped[state]
                state = self._link[state]
            if letter in self._next[state]:
                state = self._next[state][letter]
            else:
                total += 1
        while state:
            total += self._popped[state]
            state = self._link[state]
        return total

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Pieces of each text; each distinct word is counted once."""
        words = pc.ascii_split_whitespace(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
        coded = words.flatten().dictionary_encode()
        each = np.array([self.count(word) for word in coded.dictionary.to_pylist()], np.int64)
        before = np.concatenate([[0], np.cumsum(each[coded.indices.to_numpy()])])
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())]).astype(np.int64)
        return before[ends[1:]] - before[ends[:-1]]


def read_pieces(vocabulary_file: str) -> set[str]:
    """The pieces of a byte-level vocabulary file as text, without word-end marks or cut characters."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    bytes_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    pieces = set()
    for piece in vocabulary:
        letters = piece.removesuffix("</w>")
        raw = bytes(bytes_of.get(ord(letter), ord(letter) & 255) for letter in letters)
        text = raw.decode("utf-8", "replace")
        if "�" not in text:
            pieces.add(text)
    return pieces


def count_pieces(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_tokens``, the word pieces of each whole text, lower-cased and split at white space.

    Null and empty texts have none; repeated rows are treated alike; a column named
    n_tokens is replaced. The vocabulary is shared with all tasks; its size does not
    depend on the documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.counts(texts))

    return docs.select(*without(docs, "n_tokens"), count(F.col("text").cast("string")).alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many word pieces every document has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_pieces(docs, read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    return counted.select("doc_id", "n_tokens")
