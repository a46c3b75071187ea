"""Exact k-means on integer vectors, with geometric pruning of distance computations (Rysavy and Hamerly, SDM 2016).

Each vector keeps a lower bound on its distance to every centroid other than its own. When a centroid
moves, the triangle inequality would subtract its full drift from every bound. However, each cluster
has a bounding sphere, and a centroid moving past or away from it needs a much smaller decrement.
Only vectors whose updated bound no longer guarantees their assignment are compared with all centroids.

Vectors are never shuffled. Each pass writes them and their bounds to shared scratch storage, and only
per-cluster aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, posexplode, sha2
from pyspark.sql.types import StructType

from stagedoor.llm.arrays import numbers
from stagedoor.llm.texts import broadcast_model
from stagedoor.operators.combine import create_small_dataframe
from stagedoor.storage import files
from stagedoor.storage.scratch import write_and_reload, create_scratch_folder

# Centroids are broadcast to every task, so their total number of components is capped.
MAX_CENTROID_VALUES = 1 << 24

_STATE_SCHEMA = "vec_id bigint, point array<int>, cluster int, distance bigint, lower double, scanned boolean"
_CELLS_PER_SCAN = 1 << 20
# Each step loosens the bounds by this relative margin, which far exceeds floating-point rounding error.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids`` and ``assignments`` (each vector's ``vec_id``, ``cluster`` and squared ``distance``).

    ``inertia`` is the sum of squared distances per cluster. ``scanned`` is the number of vectors that
    were compared with all centroids in each pass.
    """

    centroids: np.ndarray
    assignments: DataFrame
    inertia: list[int]
    scanned: list[int]

    def clusters(self) -> DataFrame:
        """Return one row per ``cluster`` with its ``centroid`` and ``cluster_inertia``."""
        rows = zip(range(len(self.centroids)), self.centroids.tolist(), self.inertia)
        schema = "cluster int, centroid array<bigint>, cluster_inertia bigint"
        return create_small_dataframe(self.assignments.sparkSession, rows, schema)


def quantize_embeddings(
    vectors: DataFrame, dimensions: int, scale: int = 256
) -> DataFrame:
    """Return the ``vec_id`` and integer ``point`` of each valid ``embedding``, quantized as ``floor(scale * x)``.

    An embedding is valid if it has exactly ``dimensions`` components, all non-null and finite. Other
    columns are ignored. A component large enough to overflow 64-bit distances raises an error.
    """
    limit = math.isqrt(2**61 // dimensions) - 1
    overflow_error = f"raise_error('a component times {scale} exceeds {limit}; choose a smaller scale')"
    component = f"if(abs(double(x)) <= {limit} / {scale}, int(floor({scale} * double(x))), {overflow_error})"
    all_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('infinity'), false))"
    )
    valid_df = vectors.filter(f"array_size(embedding) = {dimensions} AND {all_finite}")
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", f"transform(embedding, x -> {component}) AS point"
    )


def cluster_points(
    points: DataFrame, clusters: int, iterations: int, seed: int = 0
) -> ClusteringResult:
    """Run Lloyd's algorithm on the output of ``quantize_embeddings``, followed by a final assignment pass.

    Centroids are initialized to the points with the smallest SHA-256 of '<seed>:<vec_id>', with null
    ids last and ties broken by point. The number of clusters is capped at the number of points, so
    empty input returns none. Each point is assigned to the nearest centroid, with ties going to the
    lowest index. Each centroid is updated to the floored mean of its points, or left unchanged if
    its cluster is empty. Duplicate rows are all counted and returned.
    """
    points, spark = points.select("vec_id", "point"), points.sparkSession
    seed_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    first_row = points.first()
    if first_row is None:
        empty_df = create_small_dataframe(
            spark, [], "vec_id bigint, cluster int, distance bigint"
        )
        return ClusteringResult(np.zeros((0, 0), np.int64), empty_df, [], [])
    if not 0 < clusters * len(first_row.point) <= MAX_CENTROID_VALUES:
        raise ValueError(
            f"all centroids together must have from 1 to {MAX_CENTROID_VALUES} components"
        )
    seeds = (
        points.orderBy(seed_hash.asc_nulls_last(), "point").limit(clusters).collect()
    )

    step = _AssignmentStep(np.array([row.point for row in seeds], np.int64))
    folder = None
    scan_counts = []
    for remaining in range(iterations, -1, -1):
        previous_folder = folder
        folder = create_scratch_folder(spark, "clusters")
        points = write_and_reload(step.applied_to(points), folder)
        if previous_folder:
            files.delete_if_owned(spark, previous_folder)
        stats = _aggregate_clusters(points, step.centroids.shape)
        scan_counts.append(int(stats["scanned"][:, 0].sum()))
        if remaining:
            sizes, old = stats["size"], step.centroids
            new = np.where(sizes > 0, stats["sum"] // np.maximum(sizes, 1), old)
            step = _AssignmentStep(
                new, lower_bound_decrements(old, new, np.sqrt(stats["farthest"][:, 0]))
            )
    assignments = points.select("vec_id", "cluster", "distance")
    return ClusteringResult(
        step.centroids, assignments, stats["inertia"][:, 0].tolist(), scan_counts
    )


def max_distance_decrease(
    centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Bound how much closer each centroid gets to any point in a sphere when it moves from ``old`` to ``new``.

    With the origin at the midpoint of the move, a point's distance decreases by at most the drift
    times the cosine of its angle to the move direction, and by at most twice its projection onto that
    direction. The smallest angle over the sphere is that of a tangent in the plane through the
    sphere's centre and the centroid's two positions.
    """
    displacement = (new - old).astype(np.float64)
    offset = centre - (old + new) / 2
    drift = np.linalg.norm(displacement, axis=1)
    centre_dist = np.linalg.norm(offset, axis=1)
    direction = displacement / np.where(drift > 0, drift, 1)[:, None]
    projection = np.einsum("ij,ij->i", offset, direction)
    perpendicular_dist = np.linalg.norm(
        offset - projection[:, None] * direction, axis=1
    )
    radius = radius * (1 + _BOUND_TOLERANCE) + _BOUND_TOLERANCE
    half_angle = np.where(
        centre_dist > radius, np.arcsin(radius / np.maximum(centre_dist, radius)), np.pi
    )
    angle = np.maximum(np.arctan2(perpendicular_dist, projection) - half_angle, 0)
    return (
        np.maximum(np.minimum(drift * np.cos(angle), 2 * (projection + radius)), 0)
        + _BOUND_TOLERANCE * drift
    )


def lower_bound_decrements(
    old: np.ndarray, new: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return the amount to subtract from each cluster's lower bounds after the other centroids move."""
    decreases = (
        np.delete(max_distance_decrease(old[i], radii[i], old, new), i)
        for i in range(len(old))
    )
    return np.array(
        [cluster_decreases.max(initial=0) for cluster_decreases in decreases]
    )


@dataclass(frozen=True)
class _AssignmentStep:
    """One assignment pass. ``losses`` holds the lower bound decrements; the first pass has no bounds, so it is None."""

    centroids: np.ndarray
    losses: np.ndarray | None = None

    def applied_to(self, points: DataFrame) -> DataFrame:
        load_step = broadcast_model(points.sparkSession, self)
        schema = StructType.fromDDL(_STATE_SCHEMA)
        max_rows = max(1, _CELLS_PER_SCAN // max(self.centroids.shape))

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = load_step()
            for chunk in (
                batch.slice(start, max_rows)
                for batch in batches
                for start in range(0, len(batch), max_rows)
            ):
                yield pa.record_batch(
                    [chunk["vec_id"], chunk["point"], *step._assign(chunk)],
                    names=schema.names,
                )

        return points.mapInArrow(assign, schema)

    def _assign(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        points = (
            numbers(batch["point"].flatten()).astype(np.int64).reshape(len(batch), -1)
        )
        cluster = np.zeros(len(points), np.int32)
        lower_bound = np.zeros(len(points))
        if self.losses is not None:
            cluster = numbers(batch["cluster"]).copy()
            lower_bound = (
                numbers(batch["lower"]) * (1 - _BOUND_TOLERANCE) - self.losses[cluster]
            )
        distance = _squared_norms(points - self.centroids[cluster])
        needs_scan = np.sqrt(distance) >= lower_bound

        to_scan = points[needs_scan]
        distances = (
            _squared_norms(to_scan)[:, None]
            - 2 * to_scan @ self.centroids.T
            + _squared_norms(self.centroids)
        )
        cluster[needs_scan], distance[needs_scan] = distances.argmin(
            axis=1
        ), distances.min(axis=1)
        lower_bound[needs_scan] = (
            np.sqrt(np.partition(distances, 1)[:, 1])
            if len(self.centroids) > 1
            else np.inf
        )
        return cluster, distance, lower_bound, needs_scan


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _aggregate_clusters(
    state: DataFrame, shape: tuple[int, int]
) -> dict[str, np.ndarray]:
    """Collect cluster statistics as cluster-by-axis matrices. Only the component ``sum`` varies by axis."""
    aggs = {
        "sum": F.sum("value"),
        "size": count("*"),
        "farthest": F.max("distance"),
        "inertia": F.sum("distance"),
        "scanned": count_if("scanned"),
    }
    components = state.select(
        "cluster", "distance", "scanned", posexplode("point").alias("axis", "value")
    )
    result = (
        components.groupBy("cluster", "axis")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .toArrow()
    )
    stats = {name: np.zeros(shape, np.int64) for name in aggs}
    for name, matrix in stats.items():
        matrix[numbers(result["cluster"]), numbers(result["axis"])] = numbers(
            result[name]
        )
    return stats
