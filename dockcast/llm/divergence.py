"""How far the sources of each language differ in their words.

Words are counted per language and source inside the tasks that read the texts. Pairs of
sources are then compared in a cube of cells: a cell is one block of sources against
another over one block of terms. It gets its slice of the counts from both blocks, sums up
its part of every pair's divergence, and a last sum over the blocks of terms completes them.
No task holds all terms or all sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.llm.scratch import materialize
from dockcast.llm.shingles import text_chunks

ONE = 1_000_000_000
CHUNK_BYTES = 1 << 24
BLOCK_SOURCES = 16
BLOCK_TERMS = 1 << 14
GROUP = ["lang", "source"]

# What each byte of UTF-8 text becomes: a small letter, a byte of a longer letter, or a gap.
_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a"): ord("z") + 1] = _LETTER[ord("A"): ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group, summed over pieces of bounded size."""
    for batch in batches:
        lang, source = (batch.column(k).dictionary_encode() for k in (0, 1))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for first, data, bounds in text_chunks(batch.column(2), CHUNK_BYTES):
            texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.tobytes()), pa.py_buffer(_LETTER[data]))
            words = pc.ascii_split_whitespace(texts)
            text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
            coded = words.flatten().dictionary_encode()
            n = max(len(coded.dictionary), 1)
            in_text, times = np.unique(text * n + coded.indices.to_numpy(), return_counts=True)
            found, place = np.unique(group[first + in_text // n] * n + in_text % n, return_inverse=True)
            owner = found // n
            counted = pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(owner // len(source.dictionary))),
                    source.dictionary.take(pa.array(owner % len(source.dictionary))),
                    coded.dictionary.take(pa.array(found % n)).cast("string"),
                    pa.array(np.bincount(place, times, len(found)).astype(np.int64)),
                    pa.array(np.bincount(place, minlength=len(found))),
                ],
                ["lang", "source", "term", "n", "docs"],
            )
            yield counted.filter(pc.not_equal(counted["term"], ""))


def _kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """One row per language and term in enough documents: its count ``n`` and its counts by source."""
    rows = docs.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    # Dealt out by term, so that both sums need one shuffle; the tasks have added up most already.
    by_source = rows.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return materialize(by_term.where(F.col("docs") >= min_docs).drop("docs"), "source-terms")


def _share(n, size, whole_division):
    """``1 + floor(ONE * (n + 1) / size)`` of numbers, arrays or columns.

    By long division in steps of a thousand, as the product may not fit in 64 bits.
    """
    result, rest = 1, n + 1
    for unit in (1_000_000, 1_000, 1):
        result = result + whole_division(rest * 1000, size) * unit
        rest = rest * 1000 % size
    return result


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every language and source with the denominators of its own shares and of its language's."""
    counts = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("own"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all"))
    groups = docs.select(*GROUP).distinct().join(counts, GROUP, "left").join(langs, "lang", "left").na.fill(0)
    return groups.select(*GROUP, "terms", (F.col("own") + F.col("terms")).alias("size"), (F.col("all") + F.col("terms")).alias("lang_size"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _typical_terms(kept: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The terms by which each source stands out most from its language."""
    counts = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources")).join(sizes, GROUP)
    shares = counts.select(
        *GROUP, F.col("term").alias("item"), _share(F.col("n"), F.col("size"), _div).alias("p"), _share(F.col("lang_n"), F.col("lang_size"), _div).alias("q")
    )
    apart = F.col("p") - F.col("q")
    return _ranked(shares.where("p > q").withColumn("value", _div(apart * apart, F.col("q"))), "term").where(F.col("rank") <= top)


CELL = ["lang", "a", "b", "terms_block"]


def _compare(slices: pa.Table, members: pa.Table) -> pa.Table:
    """A cell's part of the divergence of each source of one block from each of the other."""
    names, block = members["source"].combine_chunks(), members["block"].to_numpy()
    size = np.maximum(members["size"].to_numpy(), 1)
    lists = slices["sources"].combine_chunks()
    counts = lists.flatten()
    n = np.zeros((len(names), len(lists)), np.int64)
    n[pc.index_in(counts.field("source"), names).to_numpy(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())] = counts.field("n").to_numpy()
    p = _share(n, size[:, None], np.floor_divide)
    unseen, missing = _share(np.zeros_like(size), size, np.floor_divide), members["terms"][0].as_py() - len(lists)
    within = members["a"][0] == members["b"][0]
    found = []
    for item in range(len(names)):
        others = np.flatnonzero(np.arange(len(names)) != item if within else block != block[item])
        value = ((p[others] - p[item]) ** 2 // p[item]).sum(1) + (unseen[others] - unseen[item]) ** 2 // unseen[item] * missing
        found.append((others, np.full(len(others), item), value))
    source, item, value = (np.concatenate(x) for x in zip(*found, strict=True))
    lang = pa.repeat(members["lang"][0], len(value))
    return pa.table([lang, names.take(pa.array(source)), names.take(pa.array(item)), pa.array(value)], ["lang", "source", "item", "value"])


def _source_pairs(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """The divergence of every source from every other of its language."""
    most = sizes.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms")).agg(F.max("sources"), F.max("terms")).first()
    source_blocks, term_blocks = (max(-(-(found or 0) // room), 1) for found, room in zip(most, (BLOCK_SOURCES, BLOCK_TERMS), strict=True))

    def source_block(source: Column) -> Column:
        return F.pmod(F.xxhash64(source), F.lit(source_blocks)).cast("int")

    def cells(block: Column) -> Column:
        """The cells in which a block of sources meets each block, itself included."""
        every = F.array(*[F.lit(n) for n in range(source_blocks)])
        return F.transform(every, lambda other: F.struct(F.least(block, other).alias("a"), F.greatest(block, other).alias("b")))

    terms = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(term_blocks)).cast("int").alias("terms_block"), "sources")
    in_cells = terms.select("*", F.explode(F.array_distinct(F.flatten(F.transform("sources", lambda s: cells(source_block(s["source"])))))).alias("cell"))
    slices = in_cells.select(
        "lang", "cell.a", "cell.b", "terms_block",
        F.filter("sources", lambda s: source_block(s["source"]).isin(F.col("cell.a"), F.col("cell.b"))).alias("sources"),
    )
    per_block = terms.groupBy("lang", "terms_block").agg(F.count("*").alias("terms"))
    members = (
        sizes.select(*GROUP, "size", source_block(F.col("source")).alias("block"), F.explode(F.array(*[F.lit(n) for n in range(term_blocks)])).alias("terms_block"))
        .join(per_block, ["lang", "terms_block"], "left")
        .na.fill(0)
        .select("*", F.inline(cells(F.col("block"))))
    )
    parts = slices.groupBy(*CELL).cogroup(members.groupBy(*CELL)).applyInArrow(_compare, "lang string, source string, item string, value long")
    return _ranked(parts.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")), "pair")


def compare_sources(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Rank, for each source, the others of its language by divergence, and the terms that set it apart.

    A term is a run of letters (A-Z in either case, and everything beyond ASCII); a language
    keeps the terms that stand in ``min_docs`` of its documents. A source's share of a term is
    ``p = 1 + floor(10**9 * (count + 1) / (all its terms + number of kept terms))``, and it
    differs from shares q by the sum of ``(p - q)**2 / q``, each rounded down.

    Returns lang, source, ``part`` ('pair' or 'term'), ``item`` (the other source, or a term),
    ``value`` and ``rank``. Pairs have every rank; terms that are commoner in the source than in
    its language have the first ``top``. Equal values go by the bytes of the item.

    Null texts, languages and sources are empty ones, and repeated rows count each time. A
    source without terms still has its pairs; where a language keeps no term they have value 0.
    An empty table gives no rows. One language keeps a row per term with its counts by source.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in (*GROUP, "text")])
    kept = _kept_terms(docs, min_docs)
    sizes = materialize(_sizes(docs, kept), "source-sizes")
    return _source_pairs(kept, sizes).unionByName(_typical_terms(kept, sizes, top))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all sources of the document table, language by language."""
    return compare_sources(spark.read.parquet(f"{folder}/documents.parquet"))
