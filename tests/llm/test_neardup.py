import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dockcast.llm import neardup
from dockcast.llm.neardup import near_duplicates

from .conftest import ODD, words


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows):
    sets, root = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 4 * len(a & b) >= 3 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    groups = {}
    for (doc_id, _), r in zip(rows, root):
        groups.setdefault(r, []).append(doc_id)
    return {doc_id: (len(s), min(groups[r])) for (doc_id, _), s, r in zip(rows, sets, root)}


@pytest.mark.parametrize("block", [neardup.BLOCK, 3])
def test_components_match_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    rows, doc_id = [], 100
    for base in range(12):
        text = words(base, 40 + 10 * base).split()
        for copy in range(14):
            changed = list(text)
            for k in range(copy // 3):
                changed[(copy * 11 + k * 17) % len(text)] = f"new{copy}x{k}"
            rows.append((doc_id, " ".join(changed)))
            doc_id -= 1 if base % 2 else -1
        doc_id += 200
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_odd_rows(documents):
    got = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(ODD)).collect())
    assert got == [(0, 0, None), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 56, 6), (6, 56, 6), (7, 1, 7), (8, 1, 8)]
    assert near_duplicates(documents([])).count() == 0


def test_large_tiles_are_dealt_out_whole(spark):
    # 200 nodes of one root and 100 nodes apart share a tile; two others share a small one.
    root = {node: 0 if node < 200 else node for node in range(302)}
    rows = [(1 if node < 300 else 2, node, root[node]) for node in root]
    groups = {}
    for r in neardup._dealt(spark.createDataFrame(rows, "tile long, node long, root long"), 20).collect():
        groups.setdefault(r["tile"], []).append((r["node"], r["side"]))
    assert max(map(len, groups.values())) < 100
    met = [
        (min(a, b), max(a, b)) for group in groups.values() for (a, s), (b, t) in combinations(group, 2) if root[a] != root[b] and (s != t or s == 2)
    ]
    assert sorted(met) == [(a, b) for a, b in combinations(range(302), 2) if root[a] != root[b] and (a < 300) == (b < 300)]


def test_a_common_key_is_handed_on_as_it_comes():
    read = []

    def batches():
        for k in range(5):
            read.append(k)
            yield pa.record_batch([pa.array(np.full(10, 7)), pa.array(np.arange(10) + 10 * k)], ["key", "node"])

    found = neardup._shared(batches())
    assert len(next(found)) == 10 and read == [0]
    assert {node for batch in found for node in batch.column("node").to_pylist()} >= set(range(10, 50))


def test_joins_move_pairs_and_not_all_texts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = neardup._kept_by_node(spark.createDataFrame([(n, f"text {n % 3}") for n in range(9)] * 2, "node long, text string"))
    try:
        links = neardup._links(spark.createDataFrame([(3, 0), (5, 1), (8, 2)], "a long, b long"), texts)
        assert sorted(map(tuple, links.collect())) == [(3, 0), (8, 2)]
        assert links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("ENSURE_REQUIREMENTS") == 2
    finally:
        texts.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_levels_follow_how_many_texts_hold_an_element():
    texts = pa.array([f"a b c d e {words(n, 40)}" for n in range(50)])
    blocks = neardup._counter_blocks(iter([pa.record_batch([texts], ["text"])]))
    slots, levels = next(neardup._levels(blocks)).columns
    table = neardup._level_table(dict(zip(slots.to_pylist(), levels.to_pylist())))
    counter = int(next(neardup.shingle_sets(pa.array(["a b c d e"])))[0]) >> 38
    assert table[counter >> 1] >> 4 * (counter & 1) & 15 == int(2 * np.log2(51))


def test_levels_hold_the_counts_of_one_slot_at_a_time():
    texts = pa.array([" ".join(f"{n}x{k}" for k in range(300)) for n in range(100)])
    blocks = list(neardup._counter_blocks(iter([pa.record_batch([texts], ["text"])])))
    tracemalloc.start()
    slots, _ = next(neardup._levels(iter(blocks))).columns
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(slots) == neardup.SLOTS and peak < 40 << 20


def test_each_slot_is_counted_once_over_many_tasks(documents):
    rows = [(n, f"a b c d e {words(n, 40)}") for n in range(50)]
    blocks = neardup._counter_blocks(iter([pa.record_batch([pa.array([text for _, text in rows])], ["text"])]))
    slots, levels = next(neardup._levels(blocks)).columns
    assert neardup._commonness(documents(rows).repartition(7)) == dict(zip(slots.to_pylist(), levels.to_pylist()))
