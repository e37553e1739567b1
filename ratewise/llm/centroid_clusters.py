"""Clusters of vectors around centroids, which each vector looks up in a vantage-point tree.

Every round builds the tree over the centroids anew and sends it to the tasks.  A vector
visits the tree's nodes in order of their least possible distance and stops once that is
above the best distance found; a node that might just equal it is still visited, so that
ties go to the smaller centroid number.  All distances that decide are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.frames import stored
from ratewise.llm.vectors import add_groups, integer_vectors, matrix, totals_over

#: Bounds kept at once while a slice of vectors searches the tree.
BOUNDS_AT_ONCE = 1 << 20


class VantagePointTree:
    """Nearest centroids.  A node holds one centroid; of the others below it, the nearer half
    goes to its first child and the farther half to its second."""

    def __init__(self, points: np.ndarray):
        count = len(points)
        self.points = points
        self.point = np.zeros(count, int)
        self.child = np.full((count, 2), -1)
        # Least and greatest distance from a node's centroid to those of each child.
        self.least, self.most = np.zeros((2, count, 2))
        todo = [(np.arange(count), -1, 0)]
        for node in range(count):
            members, parent, side = todo.pop()
            if parent >= 0:
                self.child[parent, side] = node
            self.point[node], rest = members[0], members[1:]
            away = np.sqrt(((points[rest] - points[members[0]]) ** 2).sum(axis=1))
            order = np.argsort(away, kind="stable")
            half = (len(rest) + 1) // 2
            for side, part in enumerate((order[:half], order[half:])):
                if len(part):
                    self.least[node, side], self.most[node, side] = away[part[0]], away[part[-1]]
                    todo.append((rest[part], node, side))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector: number of the nearest centroid, and the squared distance."""
        step = max(1, BOUNDS_AT_ONCE // len(self.points))
        parts = [self._search(vectors[i:i + step]) for i in range(0, len(vectors), step)]
        return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, int),) * 2

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number = np.full(len(vectors), len(self.points))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        # Least possible distance by vector and node; infinite while out of reach and after the visit.
        bound = np.full((len(vectors), len(self.points)), np.inf)
        bound[:, 0] = 0
        active = np.arange(len(vectors))
        while True:
            node = bound[active].argmin(axis=1)
            open_ = bound[active, node] ** 2 <= best[active]
            active, node = active[open_], node[open_]
            if not len(active):
                return number, best
            bound[active, node] = np.inf
            point = self.point[node]
            distance = ((vectors[active] - self.points[point]) ** 2).sum(axis=1)
            better = (distance < best[active]) | ((distance == best[active]) & (point < number[active]))
            best[active[better]], number[active[better]] = distance[better], point[better]
            away = np.sqrt(distance)
            for side in (0, 1):
                has = self.child[node, side] >= 0
                least, most = self.least[node[has], side], self.most[node[has], side]
                gap = np.maximum(away[has] - most, least - away[has])
                # Square roots are rounded, so bounds give way a little.
                gap -= 1e-9 * (away[has] + most)
                bound[active[has], self.child[node[has], side]] = np.maximum(gap, 0)


def cluster_vectors(vectors: DataFrame, dims: int, clusters: int = 8, rounds: int = 10, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``cluster`` and squared ``distance``, and the centroids.

    Components are scaled to integers (see :func:`integer_vectors`, which also says what is
    left out).  The first centroids are the vectors whose ids have the smallest SHA-256 together
    with ``seed``.  Each round moves every centroid to the floor of its vectors' mean; one without
    vectors stays.  With fewer vectors than ``clusters``, each starts one; without any, the
    result is empty.  Rows that repeat an id count one by one.
    """
    kept = stored(integer_vectors(vectors.withColumnRenamed(id_col, "id"), vector_col, dims, ("id",)),
                  "integer-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dims)

    for _ in range(rounds if len(first) else 0):
        tree = VantagePointTree(centroids)

        def add(totals: np.ndarray, batch: pa.RecordBatch, tree=tree) -> None:
            rows = matrix(batch.column("vector"), dims)
            add_groups(totals, tree.nearest(rows)[0], np.column_stack([rows, np.ones(len(rows), np.int64)]))

        totals = totals_over(kept, (len(centroids), dims + 1), add)
        used = totals[:, -1] > 0
        centroids[used] = totals[used, :-1] // totals[used, -1:]

    tree = VantagePointTree(centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            number, distance = tree.nearest(matrix(batch.column("vector"), dims))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(number, pa.int32()), pa.array(distance, pa.int64())],
                ["id", "cluster", "distance"])

    id_type = kept.schema["id"].dataType.simpleString()
    found = stored(kept.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters")
    return found.withColumnRenamed("id", id_col), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its cluster and distance, with figures of the cluster and of the whole."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    found, centroids = cluster_vectors(vectors, dims=64)
    inertia = {r["cluster"]: r["inertia"]
               for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row per centroid.
    about = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()),
          hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
         for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
