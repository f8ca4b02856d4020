"""Vector clusters against a plain version in Python integers."""

import hashlib
import math
import random

import pyarrow as pa

from dockcast.llm.clusters import cluster_vectors


def plain_clusters(rows, d, k, rounds, seed):
    def usable(v):
        return v is not None and len(v) == d and all(x is not None and math.isfinite(x) for x in v)

    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if usable(v)]
    first = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in vectors if i is not None)
    centroids = [v for _, v in first[:k]]

    def distance(v, c):
        return sum((x - y) ** 2 for x, y in zip(v, c, strict=True))

    def nearest(v):
        return min((distance(v, c), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in vectors:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(xs) // len(m) for xs in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, *nearest(v)[::-1]) for i, v in vectors]
    inertia = [sum(x for _, c, x in found if c == n) for n in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, x, inertia[c], sum(inertia), names[c]) for i, c, x in found), key=str)


def compare(spark, rows, d=3, k=4, rounds=3, seed=1):
    table = pa.table([[i for i, _ in rows], pa.array([v for _, v in rows], pa.list_(pa.float32()))], ["vec_id", "embedding"])
    frame = spark.createDataFrame(table).selectExpr("*", "'x' AS cluster", "1 AS size").repartition(3)
    found = cluster_vectors(frame, dimensions=d, k=k, rounds=rounds, seed=seed)
    columns = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    assert found.columns == ["vec_id", "embedding", "size", *columns[1:]]
    assert sorted((tuple(r) for r in found.select(*columns).collect()), key=str) == plain_clusters(rows, d, k, rounds, seed)


def test_groups_equal_plain_version(spark):
    pick = random.Random(5)
    rows = [(n, [pick.gauss(n % 4, 0.4) for _ in range(3)]) for n in range(300)]
    compare(spark, rows)
    compare(spark, rows, k=9, rounds=1, seed=8)


def test_ties_and_repeated_vectors(spark):
    """On a coarse grid many vectors lie as near to one centroid as to another."""
    pick = random.Random(6)
    compare(spark, [(n // 2, [pick.randrange(3) / 64 for _ in range(3)]) for n in range(200)], k=6)
    compare(spark, [(n, [0.5, 0.5, 0.5]) for n in range(40)])


def test_unusable_vectors_are_left_out(spark):
    good = [(n, [n / 9, 1.0, -n / 7]) for n in range(30)]
    odd = [(50, None), (51, []), (52, [1.0]), (53, [1.0, None, 2.0]), (54, [math.nan, 0.0, 0.0]), (55, [0.0, math.inf, 0.0]), (None, [0.1, 0.2, 0.3])]
    compare(spark, good + odd)
    compare(spark, good[:2])


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert cluster_vectors(frame).count() == 0
