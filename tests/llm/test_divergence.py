"""Divergence of sources against a plain version in Python integers."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from dockcast.llm import divergence
from dockcast.llm.divergence import compare_sources

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang, seen in docs.items():
        kept = [term for term, n in seen.items() if n >= 3]
        own = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}

        p = {s: shares(c) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(r, sum((p[s][t] - p[r][t]) ** 2 // p[r][t] for t in kept)) for r in own if r != s]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, values, last in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:last]
                found += [(lang, s, part, item, value, n) for n, (item, value) in enumerate(ranked, 1)]
    return sorted(found)


def compare(spark, rows, top=5):
    table = pa.table([pa.array([row[k] for row in rows], pa.string()) for k in range(3)], ["text", "lang", "source"])
    frame = spark.createDataFrame(table).selectExpr("*", "1 AS n", "'x' AS term").repartition(3)
    found = compare_sources(frame, top=top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(row) for row in found.collect()) == plain_divergence(rows, top)


@pytest.mark.parametrize("blocks", [(16, 1 << 14), (2, 7)])
def test_equals_plain_version_in_one_cell_and_in_many(spark, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", blocks[0])
    monkeypatch.setattr(divergence, "BLOCK_TERMS", blocks[1])
    pick = random.Random(3)
    words = ["The", "the", "ÉTÉ", "été", "a-b", "x1y", "don't", "日本", *[f"{a}{b}" for a in "abcdefg" for b in "hijkl"]]
    rows = [(" ".join(pick.choices(words, k=pick.randrange(30))), pick.choice(["en", "de"]), f"s{pick.randrange(7)}") for _ in range(150)]
    odd = [(None, "en", "s1"), ("", "en", "silent"), ("the été", None, None), ("the", None, "s1"), ("only here", "fr", "s1"), ("nor here", "fr", "s2"), ("word " * 30_000, "en", "s2")]
    compare(spark, rows + odd + odd)


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_of_counts_that_need_more_than_64_bits():
    n, size = 7 * 10**13 + 1, 9 * 10**14 + 7
    assert divergence._share(n, size, lambda a, b: a // b) == 1 + 10**9 * (n + 1) // size
    assert size * 1000 < 2**63
