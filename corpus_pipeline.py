"""Prepare a document corpus for language-model training, from raw rows to packed sequences.

Every stage takes (spark, docs, folder) and returns a DataFrame; its result is written
and read again before the next stage. All stages but the last return the columns of
``docs``. A missing text is an empty one, and stays where no stage has a reason to
reject it; rows that repeat an id are documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.contamination import find_benchmark_passages
from dockcast.llm.lines import drop_repeated_lines
from dockcast.llm.neardup import near_duplicates
from dockcast.llm.packing import pack
from dockcast.llm.scratch import materialize
from dockcast.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that a model learned from the labelled ones calls toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that at least ten documents share."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one of smallest id.

    Rows that repeat an id, or have none, are told apart by a number of their own.
    """
    numbered = materialize(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered.select(F.col("row_number").alias("doc_id"), "text"))
    members = numbered.select("row_number", "doc_id").join(groups.withColumnRenamed("doc_id", "row_number"), "row_number")
    first = F.min_by("row_number", F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")).alias("row_number")
    kept = members.groupBy("component_id").agg(first).select("row_number")
    return numbered.join(kept, "row_number", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("n_hit = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents in sequences of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
