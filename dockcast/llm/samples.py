"""Bounded training samples of labelled texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, max_texts: int, max_chars: int, per_label: int | None = None) -> DataFrame:
    """Id, text and label of at most ``max_texts`` labelled documents, those with the smallest id hashes.

    ``labels`` holds ``doc_id`` and ``label`` of the documents that may be learned from.
    With ``per_label``, no label has more texts than that (1,000 at most), and labels
    take turns. Only texts of up to ``max_chars`` characters teach, so that one process can hold the
    sample. Ids are chosen first, without their texts, and only the chosen texts are
    moved. Of rows that repeat an id, one counts.
    """
    short = docs.where(F.length("text") <= max_chars)
    known = labels.dropna().join(short.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    place = [F.xxhash64("doc_id"), "doc_id"]
    if per_label:
        turn = F.row_number().over(Window.partitionBy("label").orderBy(*place))
        known = known.withColumn("turn", turn).where(F.col("turn") <= min(per_label, 1000))
        place = ["turn", "label"]
    chosen = known.orderBy(*place).limit(max_texts).select("doc_id", "label")
    texts = short.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_texts: int, max_chars: int, per_label: int | None = None) -> pa.Table:
    """Fetch ``labelled_texts`` to the driver, in the order of their ids."""
    return labelled_texts(docs, labels, max_texts, max_chars, per_label).orderBy("doc_id").select("text", "label").toArrow()
