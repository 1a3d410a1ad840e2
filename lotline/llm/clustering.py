"""K-means over integer vectors, using the threshold algorithm for nearest-centroid search.

The centroids are sorted along each dimension. The search scans every sorted list outward from the vector's own
value and computes the exact distance to each centroid it visits. The sum of the squared gaps at the current scan
positions is a lower bound on the distance to any unvisited centroid, so the search stops once that sum exceeds
the best distance (Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2001).

Vectors are never shuffled. In each iteration every task emits one partial sum per cluster and dimension, so
skewed cluster sizes add no cost. Only the centroids are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import as_id, materialize
from lotline.llm.vectors import to_matrix, quantize
from lotline.runtime import task_count_for_rows

_VECTORS_PER_TASK = 250_000
# Maximum element counts for search arrays: those fully scanned at each step, and those used only for lookups.
_CELLS, _TABLE_CELLS = 1 << 16, 1 << 21
_SENTINEL_DISTANCE = np.int64(1 << 62)


@dataclass(frozen=True)
class KMeansConfig:
    """K-means parameters. Each embedding component ``x`` is quantized to ``floor(scale * x)``.

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, in hash order.
    """

    clusters: int
    dimensions: int
    iterations: int = 10
    scale: float = 1024
    seed: int = 0

    def __post_init__(self):
        if min(self.clusters, self.dimensions) < 1:
            raise ValueError("at least one cluster and one dimension are needed")


class ClusteringResult(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    ``members`` has ``vec_id``, ``cluster`` and the squared ``distance`` to its centroid. ``clusters`` has
    ``cluster``, ``centroid``, ``size`` and ``inertia``, the sum of its members' distances.
    """

    members: DataFrame
    clusters: DataFrame


class NearestCentroids(NamedTuple):
    """Each vector's nearest ``cluster``, squared ``distance``, and number of distance computations (``measured``)."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class CentroidLists:
    """Index of centroids sorted along each dimension. Each list is padded with a sentinel at both ends."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        order = np.argsort(centroids.T, axis=1, kind="stable")
        self._numbers = np.pad(order, ((0, 0), (1, 1))).ravel()
        self._values = np.pad(
            np.sort(centroids.T, axis=1),
            ((0, 0), (1, 1)),
            constant_values=(-_SENTINEL_DISTANCE, _SENTINEL_DISTANCE),
        )

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for each row, breaking ties by the lowest cluster id."""
        num_clusters, num_dims = self.centroids.shape
        chunk_size = max(
            min(_CELLS // num_dims, _TABLE_CELLS // max(num_clusters, 1)), 1
        )
        results = [
            self._walk(vectors[start : start + chunk_size])
            for start in range(0, max(len(vectors), 1), chunk_size)
        ]
        return NearestCentroids(*map(np.concatenate, zip(*results)))

    def _walk(self, vectors: np.ndarray) -> NearestCentroids:
        """Run the threshold search. Each step visits one entry per vector and dimension, for any centroid count."""
        num_clusters = len(self.centroids)
        values = self._values.ravel()
        cluster, best_dist, num_evaluated = (
            np.full(len(vectors), fill, np.int64)
            for fill in (num_clusters, _SENTINEL_DISTANCE, 0)
        )
        visited = np.zeros(len(vectors) * num_clusters, np.int32)
        right = np.stack(
            [np.searchsorted(*pair) for pair in zip(self._values, vectors.T)], axis=1
        )
        right += np.arange(len(self._values)) * (num_clusters + 2)
        left, active = right - 1, np.arange(len(vectors))
        while len(active):
            queries = vectors[active]
            left_gap = queries - values[left]
            right_gap = values[right] - queries
            gaps = np.minimum(left_gap, right_gap)
            # An unvisited centroid exactly at the bound could still win a tie, so stop only when the bound is greater.
            can_improve = np.einsum("ij,ij->i", gaps, gaps) <= best_dist[active]
            active = active[can_improve]
            left = left[can_improve]
            right = right[can_improve]
            move_left = (left_gap <= right_gap)[can_improve]

            candidates = (
                active[:, None] * num_clusters
                + self._numbers[np.where(move_left, left, right)]
            )
            vector_idx, centroid_idx = np.divmod(
                _mark_newly_visited(candidates.ravel(), visited), num_clusters
            )
            distances = self._measure(vectors, vector_idx, centroid_idx)
            prev_best_dist = best_dist[active]
            np.minimum.at(best_dist, vector_idx, distances)
            cluster[active[best_dist[active] < prev_best_dist]] = num_clusters
            np.minimum.at(
                cluster,
                vector_idx,
                np.where(
                    distances == best_dist[vector_idx], centroid_idx, num_clusters
                ),
            )
            num_evaluated += np.bincount(vector_idx, minlength=len(vectors))

            has_more = num_evaluated[active] < num_clusters
            active = active[has_more]
            move_left = move_left[has_more]
            left = left[has_more] - move_left
            right = right[has_more] + ~move_left
        return NearestCentroids(cluster, best_dist, num_evaluated)

    def _measure(
        self, vectors: np.ndarray, vector_idx: np.ndarray, centroid_idx: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(vector_idx), np.int64)
        chunk_size = max(_CELLS // vectors.shape[1], 1)
        for start in range(0, len(vector_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            diffs = vectors[vector_idx[chunk]] - self.centroids[centroid_idx[chunk]]
            distances[chunk] = np.einsum("ij,ij->i", diffs, diffs)
        return distances


def cluster_vectors(
    embeddings: DataFrame,
    config: KMeansConfig,
    initial_centroids: np.ndarray | None = None,
) -> ClusteringResult:
    """Run k-means on a DataFrame of ``vec_id`` and ``embedding``. Arithmetic is exact, so results are deterministic.

    Each iteration moves every centroid to the floor of its members' mean; an empty cluster keeps its centroid. Ties
    go to the lowest cluster id. To warm-start from an earlier clustering at the same scale, for example after the
    table has grown, pass its centroids as ``initial_centroids``; cluster ids are then preserved.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are dropped. Every
    other row, including duplicates, has equal weight and produces one output row. Rows with a null id are chosen
    last as initial centroids. With fewer vectors than clusters there is one cluster per vector, and empty input
    returns two empty DataFrames. Extra columns are ignored.
    """
    if initial_centroids is not None and initial_centroids.shape != (
        config.clusters,
        config.dimensions,
    ):
        raise ValueError(
            f"{config.clusters} centroids of {config.dimensions} dimensions are needed to start from"
        )
    spark = embeddings.sparkSession
    vectors = materialize(
        quantize(
            embeddings, config.scale, as_id("vec_id"), dimensions=config.dimensions
        )
    )
    vectors = vectors.coalesce(
        task_count_for_rows(spark, vectors.count(), _VECTORS_PER_TASK)
    )
    centroids = (
        _init_centroids(vectors, config)
        if initial_centroids is None
        else initial_centroids.astype(np.int64)
    )
    for _ in range(config.iterations if len(centroids) else 0):
        centroids, prev_centroids = _update_centroids(vectors, centroids), centroids
        if np.array_equal(centroids, prev_centroids):
            break

    members = materialize(assign_clusters(vectors, centroids))
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    centroid_data = {
        "cluster": np.arange(len(centroids)),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
    }
    clusters = spark.createDataFrame(
        pa.table(centroid_data), "cluster int, centroid array<bigint>"
    )
    return ClusteringResult(
        members, clusters.join(cluster_stats, "cluster", "left").fillna(0)
    )


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``vec_id``, nearest ``cluster`` and squared ``distance`` for quantized vectors, including new ones."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CentroidLists(broadcast_centroids.value)
        for batch in batches:
            cluster, distance, _ = index.nearest(
                to_matrix(batch["vector"], index.centroids.shape[1])
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": np.int32(cluster),
                    "distance": distance,
                }
            )

    return vectors.select("vec_id", "vector").mapInArrow(
        assign_partition, "vec_id bigint, cluster int, distance bigint"
    )


def _mark_newly_visited(indices: np.ndarray, visited: np.ndarray) -> np.ndarray:
    """Mark indices as visited and return the new ones, deduplicated: only one marker per index survives the write."""
    indices = indices[visited[indices] == 0]
    visited[indices] = markers = np.arange(1, len(indices) + 1, dtype=visited.dtype)
    return indices[visited[indices] == markers]


def _init_centroids(vectors: DataFrame, config: KMeansConfig) -> np.ndarray:
    sort_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    ).alias("lot")
    sampled = (
        vectors.select(sort_key, "vector")
        .orderBy(F.asc_nulls_last("lot"), "vector")
        .limit(config.clusters)
    )
    return np.array([row.vector for row in sampled.collect()], np.int64).reshape(
        -1, config.dimensions
    )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. A constant 1 is appended to each vector so that the sums include cluster sizes."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)
    num_clusters, num_dims = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CentroidLists(broadcast_centroids.value)
        sums = np.zeros((num_clusters, num_dims + 1), np.int64)
        for batch in batches:
            matrix = to_matrix(batch["vector"], num_dims)
            cluster = index.nearest(matrix).cluster
            order = np.argsort(cluster)
            cluster_ids, starts = np.unique(cluster[order], return_index=True)
            sums[cluster_ids] += np.add.reduceat(
                np.pad(matrix[order], ((0, 0), (0, 1)), constant_values=1), starts
            )
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_idx, "total": sums.ravel()[nonzero_idx]})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "cell bigint, total bigint"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    broadcast_centroids.unpersist()
    sums = np.zeros((num_clusters, num_dims + 1), np.int64)
    sums.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    sizes = sums[:, -1:]
    return np.where(sizes > 0, sums[:, :-1] // np.maximum(sizes, 1), centroids)
