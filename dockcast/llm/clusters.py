"""Groups of similar vectors: k-means in whole numbers, so that every run gives the same groups.

Each task assigns its own vectors and adds them up per group; only these sums, one row
per task and group, are shuffled. The centroids are the only thing the driver holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from dockcast.llm.columns import without

SCALE = 64
# Beyond this, a squared distance may not fit in 64 bits.
LARGEST = 1 << 26
_CELLS = 1 << 18
_ADDED = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


class Centroids:
    """Numbered centroids with the bisector of every pair of them.

    A vector x is nearer to i than to j, or as near, when ``normal[i, j] @ x`` is at most
    ``threshold[i, j]``. The bisectors take k * k * dimensions numbers, which suits up to
    a few hundred centroids.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.normal = 2 * (points[None] - points[:, None])
        lengths = (points**2).sum(1)
        self.threshold = lengths[None] - lengths[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smaller one of equals, and the squared distance to it.

        Each vector holds a tournament: the winner so far meets the next centroid at their
        bisector, so that k - 1 signs decide. The winner so far has the smaller number and
        also wins on the bisector itself.
        """
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.points)):
            side = np.einsum("nd,nd->n", self.normal[best, rival], vectors)
            best[side > self.threshold[best, rival]] = rival
        return best, ((vectors - self.points[best]) ** 2).sum(1)


def _whole_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and these vectors in whole numbers."""
    usable = pc.equal(pc.list_value_length(column), dimensions).fill_null(False).to_numpy(zero_copy_only=False)
    values = column.filter(pa.array(usable)).flatten().cast("float64").to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    with np.errstate(invalid="ignore"):
        scaled = np.floor(values * SCALE)
        fits = (np.abs(scaled) <= LARGEST).all(1)
    usable[usable] = fits
    return usable, scaled[fits].astype(np.int64)


def _slices(batch: pa.RecordBatch, dimensions: int) -> Iterator[pa.RecordBatch]:
    rows = max(_CELLS // dimensions, 1)
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def _assigned(frame: DataFrame, column: str, dimensions: int, centroids: Centroids) -> DataFrame:
    """Add cluster and distance to the rows that hold a usable vector."""
    shared = frame.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, dimensions):
                usable, vectors = _whole_vectors(part.column(column), dimensions)
                cluster, distance = shared.value.nearest(vectors)
                kept = part.filter(pa.array(usable))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(cluster, pa.int32()), pa.array(distance)], [*kept.schema.names, "cluster", "distance"]
                )

    schema = StructType([*frame.schema.fields]).add("cluster", IntegerType()).add("distance", LongType())
    return frame.mapInArrow(assign, schema)


def _totals(frame: DataFrame, column: str, dimensions: int, centroids: Centroids) -> dict[int, list[int]]:
    """The vector sum of every non-empty cluster, then its size and summed distance."""
    shared = frame.sparkSession.sparkContext.broadcast(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros((len(shared.value.points), dimensions + 2), np.int64)
            for part in _slices(batch, dimensions):
                _, vectors = _whole_vectors(part.column(0), dimensions)
                cluster, distance = shared.value.nearest(vectors)
                rows = np.column_stack([vectors, np.ones_like(distance), distance])
                for number in np.unique(cluster):
                    total[number] += rows[cluster == number].sum(0)
            found = np.flatnonzero(total[:, dimensions])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(list(total[found]), pa.list_(pa.int64()))], ["cluster", "total"])

    sums = frame.select(column).mapInArrow(add_up, "cluster int, total array<long>").select("cluster", F.posexplode("total").alias("place", "value"))
    totals: dict[int, list[int]] = {}
    for cluster, _, value in sorted(sums.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38, 0)"))).collect()):
        totals.setdefault(cluster, []).append(int(value))
    return totals


def _first_centroids(frame: DataFrame, key: str, column: str, dimensions: int, k: int, seed: int) -> np.ndarray:
    """The usable vectors whose keys have the smallest hashes; equal keys go by their values."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask, vectors = _whole_vectors(batch.column(1), dimensions)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(mask)), pa.array(list(vectors), pa.list_(pa.int64()))], ["place", "vector"])

    vectors = frame.where(F.col(key).isNotNull()).select(place, column).mapInArrow(usable, "place string, vector array<long>")
    rows = vectors.orderBy("place", "vector").limit(k).collect()
    return np.array([row["vector"] for row in rows], np.int64).reshape(-1, dimensions)


def cluster_vectors(
    frame: DataFrame, key: str = "vec_id", column: str = "embedding", dimensions: int = 64, k: int = 16, rounds: int = 3, seed: int = 1
) -> DataFrame:
    """Group vectors around ``k`` centroids.

    Vectors count in steps of 1/64 (``floor(64 * x)``). The first centroids are the vectors
    whose keys have the smallest hashes. Each round assigns all vectors and moves every
    centroid that has any to their mean, rounded down; then all vectors are assigned for good.

    Adds ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all vectors; null where 64 bits can't hold the sum) and
    ``centroid_sha256``; columns of these names are replaced.

    Rows whose vector is null, has another length, or holds a null, NaN, infinite or larger
    value than a million are left out. Rows without a key are grouped, but start no group.
    Repeated rows count each time. With fewer than ``k`` vectors there are as many groups as
    vectors; without any, the result is empty.
    """
    frame = frame.select(*without(frame, *_ADDED))
    points = _first_centroids(frame, key, column, dimensions, k, seed)
    if not len(points):
        points = np.zeros((1, dimensions), np.int64)
    for _ in range(rounds):
        totals = _totals(frame, column, dimensions, Centroids(points))
        points = points.copy()
        for cluster, (*total, size, _) in totals.items():
            points[cluster] = [x // size for x in total]
    final = Centroids(points)
    inertia = {cluster: values[-1] for cluster, values in _totals(frame, column, dimensions, final).items()}
    name = {c: hashlib.sha256(",".join(map(str, points[c].tolist())).encode()).hexdigest() for c in range(len(points))}

    def per_cluster(values: dict[int, object]) -> F.Column:
        return F.element_at(F.array(*[F.lit(str(values.get(c, 0))) for c in range(len(points))]), F.col("cluster") + 1)

    return _assigned(frame, column, dimensions, final).select(
        "*",
        per_cluster(inertia).try_cast("long").alias("cluster_inertia"),
        F.lit(str(sum(inertia.values()))).try_cast("long").alias("inertia"),
        per_cluster(name).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings into 16 clusters and describe each vector's cluster."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return cluster_vectors(vectors).drop("embedding")
