"""Removal of lines that many documents repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.columns import ascii_lower, without

_BLANKS = " \t\n\x0b\x0c\r"


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line whose key stands in at least ``min_documents`` documents.

    A line's key is the line without ASCII white space at its ends, A-Z
    lower-cased; keys shorter than ``min_chars`` code points never go. Lines are
    compared by a 64-bit hash of the key. Returns the rows of ``docs`` with
    ``text`` holding the remaining lines and two new columns, ``n_lines`` (before)
    and ``n_dropped``; columns of these names are replaced.

    A null text counts as one empty line and comes back empty. Repeated rows stay,
    and count as one document; so do all rows without an id.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    key = ("doc_id", "text_hash")
    hashed = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.transform(lines, _line_hash(min_chars))).alias("pos", "line"),
    ).where("line IS NOT NULL")
    repeated = (
        hashed.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("with_id"), F.max(F.col("doc_id").isNull().cast("int")).alias("without_id"))
        .where(F.col("with_id") + F.col("without_id") >= min_documents)
        .select("line")
    )
    dropped = (
        hashed.join(repeated, "line")
        .groupBy(*key)
        .agg(F.collect_set("pos").alias("dropped"))
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "dropped")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    result = rows.join(
        dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left"
    ).select(
        "row",
        F.when(F.col("dropped").isNull(), F.array_join("lines", "\n"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    rest = [F.col(f"row.{name}") for name in without(docs, "text", "n_lines", "n_dropped")]
    return result.select(*rest, "text", "n_lines", "n_dropped")


def _line_hash(min_chars: int):
    def of(line):
        stripped = F.btrim(line, F.lit(_BLANKS))
        return F.when(F.length(stripped) >= min_chars, F.xxhash64(ascii_lower(stripped)))

    return of


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them many documents repeat, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
