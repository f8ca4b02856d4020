"""The language of a text, by sparse logistic regression on its character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.columns import without
from dockcast.llm.samples import labelled_sample
from dockcast.llm.subwords import grams_of, slices, words_of

BUCKETS = 1 << 16
GRAMS = (1, 2, 3)
UNKNOWN = "und"


def _text_grams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's n-gram buckets and the share of its n-grams that each has."""
    found = []
    for part in slices(texts, 1 << 18):
        words, place, bounds = words_of(part)
        buckets, owners = grams_of(words, GRAMS, BUCKETS)
        by_word = np.argsort(owners, kind="stable")
        first = np.searchsorted(owners[by_word], np.arange(len(words) + 1))
        buckets = buckets[by_word]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            word, times = np.unique(place[start:end], return_counts=True)
            sizes = first[word + 1] - first[word]
            inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            counts = np.bincount(buckets[np.repeat(first[word], sizes) + inner], np.repeat(times, sizes), BUCKETS)
            seen = np.flatnonzero(counts)
            found.append((seen, counts[seen] / max(counts.sum(), 1)))
    return found


def _softmax(logits: np.ndarray) -> np.ndarray:
    chance = np.exp(logits - logits.max(0))
    return chance / chance.sum(0)


@dataclass
class LanguageModel:
    """``weights`` holds a row per language and a column per n-gram, document frequencies included."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """A row per language and a column per text: the mean weight of the text's n-grams."""
        parts = [np.zeros((len(self.languages), 0))]
        for part in slices(texts):
            words, place, bounds = words_of(part)
            buckets, owners = grams_of(words, GRAMS, BUCKETS)
            text = np.repeat(np.arange(len(part)), np.diff(bounds))
            grams = np.bincount(text, np.bincount(owners, minlength=len(words))[place], len(part))
            by_word = (np.bincount(owners, row[buckets], len(words)) for row in self.weights)
            parts.append(np.stack([np.bincount(text, row[place], len(part)) for row in by_word]) / np.maximum(grams, 1))
        return np.concatenate(parts, axis=1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its probability."""
        chance = _softmax(self.logits(texts) / self.temperature)
        return chance.argmax(0), chance.max(0)


def _follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int, epochs: int, rate: float, sparsity: float, decay: float
) -> np.ndarray:
    """Weights of a softmax regression by follow-the-regularised-leader, one text at a time.

    ``sparsity`` is the penalty on absolute weights, which keeps most of them at zero, and
    ``decay`` the one on their squares. Each weight has its own pace, by its past gradients.
    """
    pull, power = np.zeros((n_labels, BUCKETS)), np.zeros((n_labels, BUCKETS))

    def leader(pull: np.ndarray, power: np.ndarray) -> np.ndarray:
        return -np.sign(pull) * np.maximum(np.abs(pull) - sparsity, 0) / ((1 + np.sqrt(power)) / rate + decay)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for n in order.permutation(len(rows)):
            grams, values = rows[n]
            past = power[:, grams]
            weights = leader(pull[:, grams], past)
            error = _softmax(weights @ values)
            error[labels[n]] -= 1
            slope = np.outer(error, values)
            power[:, grams] = past + slope**2
            pull[:, grams] += slope - (np.sqrt(past + slope**2) - np.sqrt(past)) / rate * weights
    return leader(pull, power)


def fit(
    texts: pa.Array, labels: list[str], epochs: int = 4, rate: float = 10.0, sparsity: float = 0.002, decay: float = 0.001
) -> LanguageModel:
    """Learn languages from labelled texts.

    Features are the shares of hashed n-grams times their inverse document frequencies.
    Every fifth text is kept out of training; on these the temperature, by which all
    logits are divided, is set to the value of least log loss. As few texts can't prove a
    model right every time, each language counts as seen once more than it was.
    """
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rows = _text_grams(texts)
    teach = np.arange(len(rows)) % 5 > 0 if len(rows) >= 5 else np.ones(len(rows), bool)
    seen = np.bincount(np.concatenate([rows[n][0] for n in np.flatnonzero(teach)]), minlength=BUCKETS)
    rarity = np.log((1 + teach.sum()) / (1 + seen)) + 1
    weighted = [(grams, values * rarity[grams]) for n, (grams, values) in enumerate(rows) if teach[n]]
    weights = _follow_the_leader(weighted, target[teach], len(languages), epochs, rate, sparsity, decay) * rarity
    model = LanguageModel(languages, weights.astype(np.float32))
    if not teach.all():
        aside = np.flatnonzero(~teach)
        logits = np.stack([weights[:, rows[n][0]] @ rows[n][1] for n in aside], axis=1)
        truth = (np.eye(len(languages))[target[aside]].T * len(aside) + 1) / (len(aside) + len(languages))
        loss = {t: -(truth * np.log(np.maximum(_softmax(logits / t), 1e-30))).sum() for t in np.geomspace(0.01, 100, 161)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_language(docs: DataFrame, max_texts: int = 10_000, per_label: int = 500, max_chars: int = 10_000) -> LanguageModel:
    """Fit on at most ``per_label`` documents of each language, and ``max_texts`` in all, outside the held-out fifth.

    Longer texts than ``max_chars`` characters don't teach; the bounds keep the sample
    within the driver's memory. Rows without an id, text or language teach nothing.
    """
    known = docs.where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, known, max_texts, max_chars, per_label)
    if not len(sample):
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32))
    return fit(sample["text"].combine_chunks(), sample["label"].to_pylist())


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the likeliest language of each whole text, and its probability ``score``.

    A null text and one without any letter are ``und`` with score 0, as is every text if
    the model saw none. Columns named lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, chance = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(shared.value.languages).take(pa.array(best)), pa.array(chance)], ["lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.struct(*without(docs, "lang_pred", "score")).alias("row"), F.when(lettered, predict("text")).alias("found"))
    return found.select(
        "row.*", F.coalesce("found.lang_pred", F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce("found.score", F.lit(0.0)).alias("score")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = predict_language(docs.select("doc_id", "text"), train_language(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
