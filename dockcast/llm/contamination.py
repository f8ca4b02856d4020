"""Search of benchmark passages in a corpus through a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.llm.columns import ascii_lower, without
from dockcast.llm.scratch import materialize

_BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"


def _words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, in their own case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _terms(docs: DataFrame) -> DataFrame:
    """Every word of every document with its place, counted from 0."""
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_words(F.col("text"))).alias("pos", "word"))
    return words.select("doc_id", "text_hash", "pos", ascii_lower(F.col("word")).alias("term"))


def _anchors(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """The two rarest places of each window of each item, by how often the corpus holds their terms."""
    places = items.select("item", F.posexplode("words").alias("place", "term"))
    terms = materialize(places.select("term").distinct(), "terms")
    counts = materialize(_terms(docs).join(terms, "term").groupBy("term").count(), "term-counts")
    ranked = places.join(counts, "term", "left").select("item", "place", "term", F.coalesce("count", F.lit(0)).alias("count"))
    starts = items.select("item", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("window"))).alias("start"), "window")
    inside = starts.join(ranked, "item").where("place >= start AND place < start + window")
    rarest = Window.partitionBy("item", "start").orderBy("count", "place")
    chosen = inside.withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
    return chosen.groupBy("item", "place", "term").agg(F.collect_set("start").alias("starts"))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Items with words: a key, the id, the lower-cased words and the length of a window."""
    lowered = F.transform(_words(F.col("text")), ascii_lower)
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), lowered.alias("words"))
    rows = rows.where(F.size("words") > 0).distinct()
    return rows.select(
        F.xxhash64("item_id", "words").alias("item"), "item_id", "words", F.least(F.lit(window), F.size("words")).alias("window")
    )


def _matches(found: Column) -> Column:
    """Where the item's windows stand in the document along the alignment ``found``."""

    def equal(start: Column) -> Column:
        at = start + found["shift"]
        return (at >= 0) & (F.slice("words", F.greatest(at, F.lit(0)) + 1, found["window"]) == F.slice(found["words"], start + 1, found["window"]))

    return F.transform(
        F.filter(F.sequence(F.lit(0), F.size(found["words"]) - found["window"]), equal), lambda start: start + found["shift"]
    )


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Find every window of ``window`` consecutive item words in every document.

    Items of fewer words are one window; items without words match nothing, items
    without an id are found under an empty one. Adds ``n_words``, ``n_hit`` (words
    inside any occurrence) and ``items`` (ids of the items found, sorted); columns of
    these names are replaced. Documents without words, null texts included, have
    zeros and no items. Repeated rows each get the full result.

    The index stores where the corpus holds the two rarest terms of each window.
    Shifted by the term's place in its item, both lists must meet in one alignment of
    item and document; only these alignments are compared word by word.
    """
    items = materialize(_windows(items, window), "items")
    anchors = materialize(_anchors(items, docs, window), "anchors")
    postings = materialize(_terms(docs).join(anchors.select("term").distinct(), "term"), "postings")
    aligned = postings.join(anchors, "term").select(
        "doc_id", "text_hash", "item", (F.col("pos") - F.col("place")).alias("shift"), "place", "starts"
    )
    alignments = (
        aligned.groupBy("doc_id", "text_hash", "item", "shift")
        .agg(F.flatten(F.collect_list("starts")).alias("all"))
        .join(items, "item")
        .where((F.size("all") > F.size(F.array_distinct("all"))) | (F.col("window") == 1))  # both terms of a window meet
    )
    per_document = alignments.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("item_id", "shift", "words", "window")).alias("found")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").alias("text"))
    joined = rows.join(per_document, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    words = _words(F.col("text"))
    joined = joined.select(
        "row", "found", F.size(words).alias("n_words"), F.when(F.col("found").isNotNull(), F.transform(words, ascii_lower)).alias("words")
    )
    matched = joined.withColumn(
        "matches",
        F.transform("found", lambda x: F.struct(x["item_id"].alias("item_id"), x["window"].alias("window"), _matches(x).alias("starts"))),
    )
    hits = F.flatten(
        F.transform("matches", lambda m: F.flatten(F.transform(m["starts"], lambda s: F.sequence(s, s + m["window"] - 1))))
    )
    ids = F.transform(F.filter("matches", lambda m: F.size(m["starts"]) > 0), lambda m: m["item_id"])
    rest = [F.col(f"row.{name}") for name in without(docs, "n_words", "n_hit", "items")]
    return matched.select(
        *rest,
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(F.size(F.array_distinct(hits)), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(ids)), F.array().cast("array<string>")).alias("items"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
