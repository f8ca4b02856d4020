"""Packing of tokenized documents into sequences of fixed capacity."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.llm.scratch import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SALTS = 256


def _pieces(vocabulary_file: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from dockcast.llm.tokens import WordEncoder

        encoder = WordEncoder(vocabulary_file)
        for batch in batches:
            ids, bounds = encoder.encode(batch.column("text"))
            sizes = np.diff(bounds) + 1
            count = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            end = np.uint32(end_id).tobytes()
            sums = [
                crc32(ids[a: min(a + n, b)]) if a + n <= b else crc32(end, crc32(ids[a:b]))
                for a, n, b in zip((bounds[row] + start).tolist(), length.tolist(), bounds[row + 1].tolist(), strict=True)
            ]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return cut


def _pair(free: np.ndarray, gap: int) -> list[int]:
    """Two free lengths that add up to ``gap``, the longer one as long as possible."""
    longer = np.arange(gap - 1, (gap - 1) // 2, -1)
    shorter = gap - longer
    fits = np.flatnonzero((free[longer] > 0) & (free[shorter] > (longer == shorter)))
    return [int(longer[fits[0]]), int(shorter[fits[0]])] if len(fits) else []


def _exact_fill(free: np.ndarray, gap: int) -> list[int]:
    """One, two or three free lengths that fill ``gap`` exactly, if any do."""
    if free[gap]:
        return [gap]
    if pair := _pair(free, gap):
        return pair
    there = (free[: gap + 1] > 0).astype(float)
    pair_sums = np.fft.irfft(np.fft.rfft(there, 2 * gap + 2) ** 2)[: gap + 1] > 0.5
    for first in np.flatnonzero((there > 0) & pair_sums[::-1])[::-1].tolist():
        free[first] -= 1
        pair = _pair(free, gap - first)
        free[first] += 1
        if pair:
            return [first, *pair]
    return []


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Split ``counts[length]`` pieces into sequences of capacity ``len(counts) - 1``.

    Returns (number of sequences, lengths in each). The longest length left opens a
    sequence; its gap is filled by one to three lengths that fill it exactly, or
    takes the longest that fits and tries again. Each plan is used as often as the
    counts allow, so the work depends on the distinct lengths, not on the pieces.
    """
    left, plans = counts.astype(np.int64).copy(), []
    capacity = len(counts) - 1
    while left.any():
        lengths: list[int] = []
        free, gap = left.copy(), capacity
        while gap and free[: gap + 1].any():
            more = _exact_fill(free, gap) if lengths else []
            for length in more or [int(np.flatnonzero(free[: gap + 1])[-1])]:
                free[length] -= 1
                gap -= length
                lengths.append(length)
        used = Counter(lengths)
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= times * n
        plans.append((times, lengths))
    return plans


def _places(plans: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """For each run of equally long pieces of one plan: where it begins and its places."""
    rows, taken, sequence = [], Counter(), 0
    for times, lengths in plans:
        offset = 0
        for length, n in sorted(Counter(lengths).items(), reverse=True):
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += times * n
            offset += n * length
        sequence += times
    rows.sort()
    length, rank, each, first, offset = np.array(rows, np.int64).reshape(-1, 5).T
    return {"key": (length << 48) | rank, "rank": rank, "each": each, "first": first, "offset": offset}


def pack(docs: DataFrame, vocabulary_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document's tokens are the ids of its whole text and ``end_id``. Only documents
    longer than ``capacity`` are cut, into full pieces and a rest. Returns a row per
    piece: doc_id, piece, start, length, ids_crc32 (over little-endian 32-bit ids),
    sequence_id, offset. A null or empty text is ``end_id`` alone; repeated rows and
    rows without an id are packed like any other; no rows give no rows.

    Only the number of pieces of each length, at most ``capacity`` figures, reaches
    the driver. Pieces of one length are numbered in ``SALTS`` groups, so that a length
    shared by most documents is not numbered by one task.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = materialize(named.mapInArrow(_pieces(vocabulary_file, capacity, end_id), PIECES), "pieces")
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS)))
    groups = pieces.groupBy("length", "salt").count()
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = _places(plan_sequences(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(places["key"], (length.to_numpy() << 48) | rank.to_numpy(), "right") - 1
        turn, slot = np.divmod(rank.to_numpy() - places["rank"][at], places["each"][at])
        return pd.DataFrame({"sequence_id": places["first"][at] + turn, "offset": places["offset"][at] + slot * length})

    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(groups, ["length", "salt"])
    return ranked.withColumn("place", place("length", F.col("rank") + F.col("before"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 4096 tokens."""
    return pack(
        spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
