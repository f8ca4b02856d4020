"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two texts link when the Jaccard similarity of their 5-word shingle sets is at least
3/4. The join never compares all pairs, yet finds every link between different texts:

1. Texts with equal sets share a node, the hash of the set; only nodes are joined.
2. Of sets that similar, the first quarter of each (under any common order) has an
   element in common. The order goes by how many texts hold an element, rarest first, so
   that a passage shared by a third of all documents brings no groups of that size.
3. Nodes that share such an element form a tile; elements with the same two smallest nodes
   make one tile. A large tile is dealt out in blocks, and every two blocks that may hold a
   new link meet in a group of their own, so that no task needs a whole tile. A first round
   checks each node only against the smallest nodes of tiles, the two that it met most often;
   groups of copies mostly connect there. Nodes of a tile that are still apart are compared
   by hashed bitmaps, whose bit counts bound the overlap from above. The second round checks
   the most promising pair of each group connected so far, the third every pair that may
   still be similar, both by intersecting the sorted sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from dockcast.llm.components import connected_components
from dockcast.llm.scratch import materialize
from dockcast.llm.shingles import mix, shingle_sets

SLOTS = 1024  # groups of counters; each holds 2**16 of them
TEXTS = 2000  # texts whose sets are held at once
BLOCK = 1024  # nodes of a tile that are dealt out together, about
HELD = 1 << 20  # candidate pairs held before they are handed on, about
SMALL = 32  # nodes up to which a tile is compared together with others

Batches = Iterator[pa.RecordBatch]


def _node(values: np.ndarray) -> int:
    """A set's node: a 64-bit hash of its elements."""
    return int(mix(np.array([np.sum(mix(values)) ^ np.uint64(len(values))], np.uint64)).view(np.int64)[0])


def _profiles(batches: Batches) -> Batches:
    for batch in batches:
        sets = [(len(values), _node(values)) for values in shingle_sets(batch.column("text"))]
        n, node = zip(*sets, strict=True) if sets else ((), ())
        yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(node, pa.int64())], ["doc_id", "n_shingles", "node"])


def _new_sets(batches: Batches) -> Iterator[list[tuple[int, np.ndarray]]]:
    """(node, set) of non-empty texts, some texts at a time; a set repeated within the task comes once."""
    seen: set[int] = set()
    for batch in batches:
        for begin in range(0, len(batch), TEXTS):
            found = []
            for values in shingle_sets(batch.column("text").slice(begin, TEXTS)):
                if len(values) and (node := _node(values)) not in seen:
                    seen.add(node)
                    found.append((node, values))
            yield found


def _counter_blocks(batches: Batches) -> Batches:
    """The counters that a batch's elements add to, by slot: each one's distance from the last, all low bytes before all high ones.

    Nearly all high bytes are then zero, so that the shuffle can compress them.
    """
    for found in _new_sets(batches):
        if found:
            counters = np.sort(np.concatenate([values for _, values in found]) >> np.uint64(38))
            slots = (counters >> np.uint64(16)).astype(np.int64)
            bounds = np.searchsorted(slots, np.arange(SLOTS + 1))
            used = np.flatnonzero(np.diff(bounds))
            low = counters.astype(np.uint16)
            steps = np.diff(low, prepend=np.uint16(0))
            steps[bounds[used]] = low[bounds[used]]
            planes = steps.view(np.uint8).reshape(-1, 2)
            yield pa.record_batch(
                [pa.array(used, pa.int32()), pa.array([planes[bounds[k]: bounds[k + 1]].T.tobytes() for k in used], pa.binary())], ["slot", "block"]
            )


def _levels(batches: Batches) -> Batches:
    """Per slot, each counter's level from 0 (rare) to 15 (common, against the mean), 4 bits each, compressed.

    Rows come sorted by slot, so that only one slot's counts are held, however many slots a task gets.
    """
    slots, packed = [], []
    rows = ((slot, block) for batch in batches for slot, block in zip(batch.column("slot").to_pylist(), batch.column("block"), strict=True))
    for slot, blocks in groupby(rows, itemgetter(0)):
        n = np.zeros(1 << 16, np.int64)
        for _, block in blocks:
            planes = np.frombuffer(block.as_buffer(), np.uint8).reshape(2, -1)
            values = np.cumsum(planes[0] + planes[1] * np.int64(256))
            n += np.bincount(values, minlength=1 << 16)
        level = np.minimum(2 * np.log2(1 + n / max(n.mean(), 1)), 15).astype(np.uint8)
        slots.append(slot)
        packed.append(pa.compress((level[::2] | level[1::2] << 4).tobytes(), "zstd", asbytes=True))
    yield pa.record_batch([pa.array(slots, pa.int32()), pa.array(packed, pa.binary())], ["slot", "levels"])


def _commonness(docs: DataFrame) -> dict[int, bytes]:
    """The levels of every hashed element by slot, at most 32 MB."""
    blocks = docs.select("text").mapInArrow(_counter_blocks, "slot int, block binary")
    found = blocks.repartition("slot").sortWithinPartitions("slot").mapInArrow(_levels, "slot int, levels binary").toArrow()
    return dict(zip(found["slot"].to_pylist(), found["levels"].to_pylist(), strict=True))


def _level_table(common: dict[int, bytes]) -> np.ndarray:
    table = np.zeros((SLOTS, 1 << 15), np.uint8)
    for slot, levels in common.items():
        table[slot] = np.frombuffer(pa.decompress(levels, table.shape[1], "zstd"), np.uint8)
    return table.reshape(-1)


def _prefixes(common):
    """The elements by which a set can meet those similar to it: the rarest quarter."""

    def of(batches: Batches) -> Batches:
        table = _level_table(common.value)
        for found in _new_sets(batches):
            keys, sizes = [], []
            for _, values in found:
                counter = values >> np.uint64(38)
                level = table[counter >> np.uint64(1)] >> (counter & np.uint64(1)).astype(np.uint8) * 4 & 15
                size = len(values) - -(-3 * len(values) // 4) + 1
                keys.append(values[np.argsort(level, kind="stable")[:size]])
                sizes.append(size)
            yield pa.record_batch(
                [
                    pa.array(np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)),
                    pa.array(np.repeat(np.array([node for node, _ in found], np.int64), sizes)),
                ],
                ["key", "node"],
            )

    return of


def _shared(batches: Batches) -> Batches:
    """The nodes of each key that several share, with the smallest of them; rows come sorted by key and node.

    A tile is named by the two smallest nodes of a key, so that the many keys of a group
    of copies name few tiles, and rows are handed on as they come.
    """
    key = node = np.empty(0, np.int64)  # the last key may go on in the next batch: its two smallest nodes
    for batch in batches:
        key = np.concatenate([key, batch.column("key").to_numpy()])
        node = np.concatenate([node, batch.column("node").to_numpy()])
        if not len(key):
            continue
        new = np.append(True, (np.diff(key) != 0) | (np.diff(node) != 0))
        key, node = key[new], node[new]
        first = np.flatnonzero(np.append(True, np.diff(key) != 0))
        sizes = np.diff(first, append=len(key))
        second = node[first + (sizes > 1)].view(np.uint64)
        tile = mix(mix(node[first].view(np.uint64)) + second).view(np.int64)
        several = np.repeat(sizes > 1, sizes)
        yield pa.record_batch([pa.array(x[several]) for x in (np.repeat(tile, sizes), node, np.repeat(node[first], sizes))], ["tile", "node", "hub"])
        key, node = key[first[-1]:][:2], node[first[-1]:][:2]


def _bitmap(values: np.ndarray) -> bytes:
    """One bit for each hashed element, in a power of two of at least four times as many bits."""
    bits = np.zeros(max(64, 1 << (4 * len(values) - 1).bit_length()), np.uint8)
    bits[(values & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _texts_of(wanted):
    """Text, set size and bitmap of the nodes that the hashed bitmap ``wanted`` marks."""

    def of(batches: Batches) -> Batches:
        marks, seen = wanted.value, set()
        for batch in batches:
            rows = []
            for place, values in enumerate(shingle_sets(batch.column("text"))):
                if len(values):
                    node = _node(values)
                    mark = (node >> 3) & (len(marks) - 1)
                    if marks[mark] >> (node & 7) & 1 and node not in seen:
                        seen.add(node)
                        rows.append((node, len(values), _bitmap(values), place))
            node, n, bits, place = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.record_batch(
                [pa.array(node, pa.int64()), pa.array(n, pa.int64()), pa.array(bits, pa.binary()), batch.column("text").take(pa.array(place, pa.int64()))],
                ["node", "n", "bits", "text"],
            )

    return of


def _marks(nodes: DataFrame) -> np.ndarray:
    """A hashed bitmap of fixed size (8 MB) that marks the nodes; others may be marked too."""
    place = F.shiftrightunsigned("node", 3).bitwiseAND(F.lit((1 << 23) - 1))
    found = nodes.groupBy(place.cast("int").alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(node & 7 as int))")).cast("short").alias("bits")).toArrow()
    marks = np.zeros(1 << 23, np.uint8)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.uint8)
    return marks


@F.arrow_udf(BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts' sorted shingle sets overlap enough."""
    result = []
    for x, y in zip(shingle_sets(a), shingle_sets(b), strict=True):
        shared = len(np.intersect1d(x, y, assume_unique=True))
        result.append(4 * shared >= 3 * (len(x) + len(y) - shared))
    return pa.array(result, pa.bool_())


def _fold(bits: np.ndarray, width: int) -> np.ndarray:
    while bits.shape[1] > width:
        half = bits.shape[1] // 2
        bits = bits[:, :half] | bits[:, half:]
    return bits


Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]  # rows i and j, and the most their similarity can be


def _meet(side_a: np.ndarray, side_b: np.ndarray) -> np.ndarray:
    """Whether rows are compared: those of two blocks across, those of a single one (side 2) among themselves."""
    return (side_a != side_b) | (side_a == 2)


def _tile_pairs(side: np.ndarray, root: np.ndarray, n: np.ndarray, bits: list[bytes], every: bool) -> Iterator[Pairs]:
    """Pairs of one group that are apart so far and may be similar by size and bit counts; rows are sorted by size.

    Unless ``every`` pair is wanted, the best one of each row in each block.
    """
    for begin in range(0, len(n), BLOCK):
        mine = slice(begin, min(begin + BLOCK, len(n)))
        last = int(np.searchsorted(n, 4 * n[mine][-1] // 3, "right"))
        width = len(bits[begin]) // 8
        rows = np.vstack([_fold(np.frombuffer(x, np.uint64)[None], width) for x in bits[mine]])
        for other in range(begin, last, BLOCK):
            yours = slice(other, min(other + BLOCK, last))
            columns = np.vstack([_fold(np.frombuffer(x, np.uint64)[None], width) for x in bits[yours]])
            missing = np.zeros((len(rows), len(columns)), np.int64)
            for k in range(width):
                missing += np.bitwise_count(rows[:, None, k] & ~columns[None, :, k])
            most = n[mine, None] - missing  # no more elements than these are shared
            total = n[mine, None] + n[None, yours]
            fits = (7 * most >= 3 * total) & (root[mine, None] != root[None, yours]) & _meet(side[mine, None], side[None, yours])
            fits &= np.arange(begin, mine.stop)[:, None] < np.arange(other, yours.stop)[None]
            if every:
                i, j = np.nonzero(fits)
            else:
                bound = np.where(fits, most / total, 0)
                i = np.concatenate([np.arange(len(rows)), bound.argmax(0)])
                j = np.concatenate([bound.argmax(1), np.arange(len(columns))])
                i, j = i[fits[i, j]], j[fits[i, j]]
            yield begin + i, other + j, most[i, j] / total[i, j]


def _small_tile_pairs(tile: np.ndarray, side: np.ndarray, root: np.ndarray, node: np.ndarray, n: np.ndarray, bits: list[bytes]) -> Pairs:
    """All such pairs of all groups of at most ``SMALL`` nodes at once; rows are sorted by group and size."""
    found = []
    for step in range(1, SMALL):
        alike = (tile[step:] == tile[:-step]) & (3 * n[step:] <= 4 * n[:-step])
        i = np.flatnonzero(alike & (root[step:] != root[:-step]) & _meet(side[step:], side[:-step]))
        found.append(np.stack([i, i + step]))
    pairs = _once(np.concatenate(found, axis=1), node)
    bound = np.zeros(pairs.shape[1])
    for k, (i, j) in enumerate(pairs.T.tolist()):
        a, b, width = int.from_bytes(bits[i], "little"), int.from_bytes(bits[j], "little"), 8 * len(bits[i])
        if len(bits[j]) > len(bits[i]):  # at most twice as long
            b = b >> width | b & (1 << width) - 1
        most, total = n[i] - (a & ~b).bit_count(), n[i] + n[j]
        bound[k] = most / total if 7 * most >= 3 * total else 0
    return *pairs[:, bound > 0], bound[bound > 0]


def _once(pairs: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Row pairs without those that name the same two nodes again."""
    both = np.sort(node[pairs], axis=0).view(np.uint64)
    return pairs[:, np.unique(mix(both[0]) + both[1], return_index=True)[1]]


def _best_of_roots(pairs: np.ndarray, bound: np.ndarray, root: np.ndarray) -> np.ndarray:
    """For each root, its pair of highest bound."""
    order = np.argsort(-np.tile(bound, 2), kind="stable")
    _, first = np.unique(root[pairs].reshape(-1)[order], return_index=True)
    return pairs[:, np.unique(order[first] % max(len(bound), 1))]


def _tiles(every: bool):
    """Candidate pairs of each group of nodes, with their roots; rows come sorted by group and size."""

    def pairs(table: pa.Table) -> Batches:
        tile, side, root, node, n = (table[name].to_numpy() for name in ("tile", "side", "root", "node", "n"))
        bits = table["bits"].to_pylist()

        def chosen(found: list[Pairs]) -> pa.RecordBatch:
            i, j, bound = (np.concatenate(column) for column in zip(*found, strict=True))
            both = np.stack([i, j])
            both = _once(both if every else _best_of_roots(both, bound, root), node)
            a, b = np.where(node[both[0]] > node[both[1]], both, both[::-1])
            return pa.record_batch([pa.array(x) for x in (node[a], node[b], root[a], root[b])], ["a", "b", "root_a", "root_b"])

        bounds = np.flatnonzero(np.diff(tile, prepend=tile[0] - 1, append=tile[-1] + 1))
        sizes = np.diff(bounds)
        small = np.flatnonzero(np.repeat(sizes <= SMALL, sizes))
        i, j, bound = _small_tile_pairs(tile[small], side[small], root[small], node[small], n[small], [bits[k] for k in small])
        found = [(small[i], small[j], bound)]
        for k in np.flatnonzero(sizes > SMALL):
            rows = slice(bounds[k], bounds[k + 1])
            for i, j, bound in _tile_pairs(side[rows], root[rows], n[rows], bits[rows], every):
                found.append((rows.start + i, rows.start + j, bound))
                if sum(len(bound) for *_, bound in found) > HELD:
                    yield chosen(found)
                    found = []
        if found:
            yield chosen(found)

    def of(batches: Batches) -> Batches:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            tile = rest["tile"].to_numpy()
            if len(tile) and tile[0] != tile[-1]:
                end = int(np.searchsorted(tile, tile[-1]))
                yield from pairs(rest.slice(0, end))
                rest = rest.slice(end)
        if rest is not None and len(rest):
            yield from pairs(rest)

    return of


def _dealt(apart: DataFrame, block: int) -> DataFrame:
    """Deal the nodes of each tile that holds several roots into groups of at most about 2 * ``block`` nodes.

    Any two nodes of a tile with different roots meet in one group. Nodes of the root
    that most of a large tile has are never compared with each other, so their blocks
    only meet those of the other nodes. Returns ``tile`` (now the group), side, root and node.
    """
    per_root = apart.groupBy("tile", "root").count()
    tiles = per_root.groupBy("tile").agg(
        F.count("*").alias("roots"), F.sum("count").alias("nodes"), F.max(F.struct("count", "root")).alias("main")
    ).where("roots > 1")
    large = F.col("nodes") > block
    tiles = tiles.select(
        "tile",
        F.when(large, F.col("main.root")).alias("main"),
        F.when(large, F.ceil((F.col("nodes") - F.col("main.count")) / block)).otherwise(1).alias("others"),
        F.when(large, F.ceil(F.col("main.count") / block)).otherwise(0).alias("mains"),
    )
    place = F.xxhash64("node")
    in_main = F.col("root").eqNullSafe(F.col("main"))
    mine = F.when(in_main, F.col("others") + F.pmod(place, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(place, F.col("others")))
    rows = apart.join(tiles, "tile").select("tile", "root", "node", "others", "mains", in_main.alias("in_main"), mine.alias("mine"))
    last = F.when(F.col("in_main"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    met = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("met"))
    return met.select(
        F.xxhash64("tile", F.least("mine", "met"), F.greatest("mine", "met")).alias("tile"),
        F.when(F.col("mine") == F.col("met"), 2).otherwise((F.col("mine") < F.col("met")).cast("int")).alias("side"),
        "root",
        "node",
    )


def _candidates(shared: DataFrame, roots: DataFrame, texts: DataFrame, every: bool) -> DataFrame:
    """Pairs of nodes that share a tile, have different roots and may be similar."""
    apart = shared.join(roots, "node", "left").select("tile", "node", F.coalesce("root", "node").alias("root"))
    groups = _dealt(apart, BLOCK).join(texts.select("node", "n", "bits"), "node").select("tile", "side", "root", "node", "n", "bits")
    in_order = groups.repartition("tile").sortWithinPartitions("tile", "n")
    return in_order.mapInArrow(_tiles(every), "a long, b long, root_a long, root_b long").distinct()


def _kept_by_node(texts: DataFrame) -> DataFrame:
    """One text per node, dealt out once by node: joins then move pairs to the texts, and not all texts to the pairs."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartition(parts, "node").dropDuplicates(["node"]).persist(StorageLevel.DISK_ONLY)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose texts are similar."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(_similar("text_a", "text_b")).select(pairs.columns)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every document.

    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Null texts and texts without words have no shingles and link with
    nothing. Rows that repeat an id are documents of their own; rows without an id
    link like others but never name a component. Columns of the two names are replaced.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    profiles = materialize(named.mapInArrow(_profiles, "doc_id long, n_shingles long, node long"), "profiles")
    common = spark.sparkContext.broadcast(_commonness(named))
    keys = named.select("text").mapInArrow(_prefixes(common), "key long, node long")
    in_order = keys.repartition("key").sortWithinPartitions("key", "node")
    shared = in_order.mapInArrow(_shared, "tile long, node long, hub long").groupBy("tile", "node", "hub").agg(F.count("*").alias("times"))
    shared = materialize(shared, "shared")
    common.destroy()

    wanted = spark.sparkContext.broadcast(_marks(shared))
    texts = named.select("text").mapInArrow(_texts_of(wanted), "node long, n long, bits binary, text string")
    texts = _kept_by_node(texts)
    often = Window.partitionBy("a").orderBy(F.desc("times"), "b")
    met = shared.where("node <> hub").groupBy(F.col("node").alias("a"), F.col("hub").alias("b")).agg(F.sum("times").alias("times"))
    stars = met.withColumn("rank", F.row_number().over(often)).where("rank <= 2").select("a", "b")
    roots = connected_components(_links(stars, texts))
    for every in (False, True):
        pairs = materialize(_candidates(shared, roots, texts, every), "pairs")
        links = _links(pairs, texts).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        roots = connected_components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    texts.unpersist()
    wanted.destroy()
    members = profiles.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = members.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and the component of near-duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
