"""Toxicity scores from averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.columns import without
from dockcast.llm.samples import labelled_texts
from dockcast.llm.subwords import grams_of, slices, words_of

BUCKETS = 1 << 19
GRAMS = (3, 4, 5)
PASSAGE_WORDS = 10


def _passages(place: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into passages of ``PASSAGE_WORDS`` words.

    Returns the text of each passage, a row of words per passage, and which of these
    count. A passage counts each of its words once and averages over all places, empty
    ones being neutral, so that a short rest or a repeated word is no more extreme than
    other text. A text without words has one empty passage.
    """
    words = np.diff(bounds)
    count = np.maximum(-(-words // PASSAGE_WORDS), 1)
    table = np.full(count.sum() * PASSAGE_WORDS, -1)
    table[np.arange(len(place)) + np.repeat((np.cumsum(count) - count) * PASSAGE_WORDS - bounds[:-1], words)] = place
    table = np.sort(table.reshape(-1, PASSAGE_WORDS), axis=1)
    counts = table >= 0
    counts[:, 1:] &= table[:, 1:] != table[:, :-1]
    return np.repeat(np.arange(len(words)), count), table, counts


def _mean(values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owners, values, n) / np.maximum(np.bincount(owners, minlength=n), 1)


@dataclass
class ToxicityModel:
    """``subwords`` holds each bucket's embedding projected on the toxic class.

    ``verdict`` weighs 1, the worst passage of a text and the logarithm of its number of
    passages, since the worst of many harmless passages looks worse than the only one.
    """

    subwords: np.ndarray
    bias: float
    verdict: np.ndarray | None = None

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        words, place, bounds = words_of(texts)
        buckets, owners = grams_of(words, GRAMS, BUCKETS)
        word_scores = _mean(self.subwords[buckets], owners, len(words))
        text, table, counts = _passages(place, bounds)
        logits = np.where(counts, np.append(word_scores, 0)[table], 0).sum(1) / PASSAGE_WORDS + self.bias
        worst = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(texts))))
        return np.column_stack([np.ones(len(texts)), np.clip(worst, -20, 20), np.log(np.bincount(text))])

    def evidence(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate([np.empty((0, 3)), *map(self._evidence, slices(texts))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.verdict is None:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-self.evidence(texts) @ self.verdict))


def _logistic(rows: np.ndarray, target: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression on a few columns, by Newton steps with a unit penalty on squares."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-rows @ weights))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.eye(len(weights))
        weights += np.linalg.solve(curve, rows.T @ (target - chance) - weights)
    return weights


def fit(
    texts: pa.Array, labels: np.ndarray, dim: int = 4, epochs: int = 40, rate: float = 0.3, min_texts: int = 3, decay: float = 0.025, seed: int = 7
) -> ToxicityModel:
    """Train subword embeddings and softmax together (full-batch Adam).

    Words in fewer than ``min_texts`` training texts count in the averages but teach nothing. The
    limit does not grow with the sample, as each insult may be rare; weight decay holds rare words back.
    """
    words, place, bounds = words_of(texts)
    text, table, counts = _passages(place, bounds)
    toxic, n_docs = labels[text], len(text)
    share = 1 / np.bincount(text)[text]  # long texts teach no more than short ones
    share /= share.sum()
    doc, word = np.nonzero(counts)[0], table[counts]
    seen = np.unique(text[doc] * len(words) + word) % max(len(words), 1)
    common = np.flatnonzero(np.bincount(seen, minlength=len(words)) >= min_texts)
    known = np.isin(word, common)
    doc, word = doc[known], np.searchsorted(common, word[known])
    buckets, owners = grams_of(words.take(pa.array(common)), GRAMS, BUCKETS)
    features, column = np.unique(buckets, return_inverse=True)
    n_words, n_features = len(common), len(features)
    per_word = 1 / np.maximum(np.bincount(owners, minlength=n_words), 1)

    target = np.stack([1 - toxic, toxic])
    start = np.random.default_rng(seed).normal(0, 1, (2, dim))
    weights = [np.zeros((dim, n_features)), start, np.log(np.maximum(target @ share, 1e-6))]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, epochs + 1):
        embedding, softmax, bias = weights
        by_word = np.stack([np.bincount(owners, row[column], n_words) * per_word for row in embedding])
        by_doc = np.stack([np.bincount(doc, row[word], n_docs) for row in by_word]) / PASSAGE_WORDS
        logits = softmax @ by_doc + bias[:, None]
        chance = np.exp(logits - logits.max(0))
        error = (chance / chance.sum(0) - target) * share
        to_word = np.stack([np.bincount(word, row[doc], n_words) * per_word for row in softmax.T @ error / PASSAGE_WORDS])
        to_subword = np.stack([np.bincount(column, row[owners], n_features) for row in to_word]) + decay / n_docs * embedding
        slopes = (to_subword, error @ by_doc.T, error.sum(1))
        for w, slope, m, v, pace in zip(weights, slopes, first, second, (rate, 0.01, 0.01), strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    embedding, softmax, bias = weights
    subwords = np.zeros(BUCKETS, np.float32)
    subwords[features] = (softmax[1] - softmax[0]) @ embedding
    model = ToxicityModel(subwords, float(bias[1] - bias[0]))
    model.verdict = _logistic(model.evidence(texts), labels)
    return model


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all texts of a task, as one row; none without texts."""
    if found := [batch for batch in batches if len(batch)]:
        sample = pa.Table.from_batches(found)
        model = fit(sample["text"].combine_chunks(), sample["label"].to_numpy())
        yield pa.record_batch([pa.array([model.subwords.tobytes()]), pa.array([model.bias]), pa.array([model.verdict.tolist()])], ["subwords", "bias", "verdict"])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 4000, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on at most ``max_texts`` labelled documents outside the held-out third, chosen by a hash of their ids.

    Longer texts than ``max_chars`` characters don't teach; both bounds keep the sample
    within the memory of the task that fits the model. Only the model reaches the driver. Rows without an id, text or label teach nothing; without
    any labelled text the model scores 0.
    """
    known = labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("double").alias("label"))
    sample = labelled_texts(docs, known, max_texts, max_chars).repartition(1).sortWithinPartitions("doc_id")
    model = sample.select("text", "label").mapInArrow(_fit_in_task, "subwords binary, bias double, verdict array<double>").first()
    if model is None:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return ToxicityModel(np.frombuffer(model.subwords, np.float32), model.bias, np.array(model.verdict))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every whole text.

    A text is judged by its worst passage, less strictly the more passages it has. Null and empty texts score as text
    without any known word; columns named score or predicted are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    scored = docs.select(*without(docs, "score", "predicted"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
