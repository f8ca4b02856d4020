"""Document quality from rules that vote, weighed by how far they can be trusted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.scratch import materialize

_BLANKS = " \t\n\x0b\x0c\r"

# A rule votes 1 (good) where its first condition holds, 0 (bad) where its second does,
# and abstains (2) otherwise.
RULES = {
    "length": ("n_words >= 80", "n_words < 50"),
    "repetition": ("n_repeat_words < 0.1 * n_words", "n_repeat_words > 0.3 * n_words"),
    "lines": ("n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
    "symbols": ("n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "word_length": ("word_chars BETWEEN 3 * n_words AND 10 * n_words", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    "capitals": ("n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    "variety": ("n_distinct > 0.3 * n_words", "n_distinct < 0.15 * n_words"),
    "punctuation": ("n_marks < 0.02 * n_words", "n_marks > 0.1 * n_words"),
}


# What is believed of a good text before any vote is seen: it votes bad on a given rule once in
# a hundred times, good mostly, and else abstains. The belief weighs as much as all good texts.
GOOD_VOTES = np.array([0.01, 0.89, 0.1])
# A kind of bad text votes like good ones on all rules but its own, until more texts than this say otherwise.
ALIKE = 10
NEVER = -1000.0  # as a log-likelihood


def _covered(places: Column) -> Column:
    """Words under 3-word windows that begin at the sorted ``places``."""
    return F.aggregate(
        F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3)))), F.lit(0), lambda n, x: n + x
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and counts over each whole text; a null text has no words and no lines.

    ``n_repeat_words`` counts the words of 3-word windows that stand at least twice in
    the text, ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        text.alias("text"),
        F.array_remove(F.split(text, r"[ \t-\r]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "").alias("lines"),
    )
    words = F.col("words")
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    rows = rows.withColumn("windows", windows)
    sorted_windows = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("placed", F.when(repeats, sorted_windows))  # only few texts need the sort
    placed = F.col("placed")
    twice = F.filter(
        placed, lambda x, k: (x["h"] == F.get(placed, k + 1)["h"]) | (F.get(placed, k - 1)["h"] == x["h"])
    )
    rows = rows.withColumn("places", F.array_sort(F.transform(twice, lambda x: x["i"])))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(_covered(F.col("places")), F.lit(0)),
        "n_lines": F.size("lines"),
        "n_distinct": F.size(F.array_distinct("words")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count("text", F.lit(r"!!|\?\?|\.\.\.| \| ")),
    }
    return rows.select("doc_id", *[count.cast("long").alias(name) for name, count in counts.items()])


def fit_votes(patterns: list[Row], rounds: int = 50) -> np.ndarray:
    """Estimate how good texts and several kinds of bad ones vote, by expectation-maximisation.

    ``patterns`` holds each combination of votes and its count, at most 3 ** rules of
    them. Junk mostly breaks one or two rules and passes the others, so each rule starts
    a kind of bad text of its own, from all texts that break it. A rule that good texts
    break now and then loses its kind to them; one that breaks often, or along with
    others, keeps it. A text that breaks no rule is a good one. Returns the log-likelihood
    of each vote by kind, rule and vote, the good texts first, with the logarithm of each
    kind's share spread over its rules.
    """
    rules = len(RULES)
    cast = np.eye(3)[np.array([row["votes"] for row in patterns], int).reshape(-1, rules)]
    counts = np.array([row["count"] for row in patterns], float)
    broken = cast[:, :, 0]
    belongs = np.hstack([broken.sum(1, keepdims=True) == 0, broken]).astype(float)
    for _ in range(rounds):
        weights = belongs / belongs.sum(1, keepdims=True) * counts[:, None]
        sizes = weights.sum(0)
        tables = np.einsum("pk,prv->krv", weights, cast)
        tables[0] = (tables[0] + (sizes[0] + 1) * GOOD_VOTES) / (2 * sizes[0] + 1)
        tables[1:] = (tables[1:] + ALIKE * tables[0]) / (sizes[1:, None, None] + ALIKE)
        tables = np.log(tables)
        for rule in range(rules):
            tables[rule + 1, rule] = 0, NEVER, NEVER
        tables += (np.log((sizes + 1e-9) / (sizes + 1e-9).sum()) / rules)[:, None, None]
        belongs = np.exp(np.einsum("krv,prv->pk", tables, cast))
    return tables


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each document's counts, the probability that it is good, and whether to keep it.

    Returns doc_id, the counts of ``text_statistics``, ``base_failed`` (under 50 words,
    or more than half of them repeated), ``quality`` and ``kept``. How far each rule can
    be trusted is estimated from the votes on all documents that pass those two, with no
    labels, so one bad vote need not condemn a text. Null and empty texts fail;
    repeated rows and rows without an id are judged like any other.
    """
    votes = F.array(
        *[F.when(F.expr(good), 1).when(F.expr(bad), 0).otherwise(2) for good, bad in RULES.values()]
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = materialize(text_statistics(docs).withColumn("votes", votes).withColumn("base_failed", failed), "votes")
    good, *bad = (
        F.exp(sum((F.get(F.array(*map(F.lit, rule)), F.get("votes", F.lit(at))) for at, rule in enumerate(kind)), F.lit(0.0)))
        for kind in fit_votes(judged.where("NOT base_failed").groupBy("votes").count().collect()).tolist()
    )
    return (
        judged.withColumn("quality", good / (good + sum(bad, F.lit(0.0))))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
        .drop("votes")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document's quality."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
