"""Exact k-means on whole-number vectors that skips the distances geometry rules out.

Every vector keeps a lower bound of its distance to all centroids but its own.
When the centroids move, the bound is loosened only by as much as one of them
can have come nearer to the sphere around the vector's cluster, which is often
far less than it moved.  Vectors whose own centroid is nearer than the bound
keep their cluster; the others are compared with all centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.session import require_checkpoint_dir

#: Components from here on are left out: their squares would not fit a long.
MOST = 1 << 27
_STATE = "vec_id {kind}, point array<int>, cluster int, distance long, bound double"


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number rows, points by centres."""
    largest = max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53:
        # Every term is a whole number that a double holds exactly.
        p, c = points.astype(np.float64), centres.astype(np.float64)
        return ((p * p).sum(axis=1)[:, None] - 2 * (p @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector of it.

    The vectors of cluster i lie within ``radius[i]`` of ``old[i]``.  A vector,
    the old and the new place of a centroid span a plane.  In it, the points
    that the centroid came nearer to by d or more lie inside a branch of a
    hyperbola, and so between its asymptotes, which meet half-way of the move.
    A point seen from there under the angle a to the move has therefore been
    approached by at most the move's length times cos(a), and by nothing from
    90 degrees on.  The sphere's smallest angle gives the bound.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    moves = new - old
    drift = np.linalg.norm(moves, axis=1)
    sight = old[:, None, :] - (old + new) / 2
    away = np.linalg.norm(sight, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((sight * moves).sum(axis=2) / (away * drift), -1, 1))
        width = np.where(away > radius[:, None], np.arcsin(np.minimum(radius[:, None] / away, 1)), np.pi)
    nearer = drift * np.maximum(np.cos(np.maximum(np.nan_to_num(angle) - width, 0)), 0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1)


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)


def _assign(centres: np.ndarray, loosened: np.ndarray):
    """Moves every vector to its nearest centroid, the smaller number where two are equally near."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points, cluster = _points(batch), batch.column("cluster").to_numpy().copy()
            # The slack covers rounding, so that a tie is never taken for a clear case.
            bound = batch.column("bound").to_numpy() - loosened[cluster]
            bound -= 1e-9 * (1 + np.abs(bound))
            distance = ((points - centres[cluster]) ** 2).sum(axis=1)
            unsure = np.flatnonzero(~(np.sqrt(distance) < bound))
            if len(unsure):
                every = squared_distances(points[unsure], centres)
                nearest = every.argmin(axis=1)
                cluster[unsure], distance[unsure] = nearest, every[np.arange(len(unsure)), nearest]
                bound[unsure] = np.sqrt(np.partition(every, 1, axis=1)[:, 1]) if len(centres) > 1 else np.inf
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("point"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(bound)],
                names=["vec_id", "point", "cluster", "distance", "bound"],
            )

    return run


def _add_up(clusters: int):
    """One row per partition and cluster: number of vectors, largest and summed distance, summed components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, furthest, inertia = (np.zeros(clusters, np.int64) for _ in range(3))
        sums = None
        for batch in batches:
            if not len(batch):
                continue
            points, cluster, distance = _points(batch), batch.column("cluster").to_numpy(), batch.column("distance").to_numpy()
            sums = np.zeros((clusters, points.shape[1]), np.int64) if sums is None else sums
            np.add.at(sums, cluster, points)
            np.add.at(count, cluster, 1)
            np.add.at(inertia, cluster, distance)
            np.maximum.at(furthest, cluster, distance)
        if sums is not None:
            columns = [np.arange(clusters, dtype=np.int32), count, furthest, inertia]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(list(sums), pa.list_(pa.int64()))], names=["cluster", "n", "furthest", "inertia", "sums"]
            )

    return run


def _summed(state: DataFrame, clusters: int, length: int) -> np.ndarray:
    """The clusters' rows of ``_add_up``, added up over all partitions."""
    parts = state.mapInArrow(_add_up(clusters), "cluster int, n long, furthest long, inertia long, sums array<long>")
    added = parts.groupBy("cluster").agg(
        F.sum("n"), F.max("furthest"), F.sum("inertia"), *[F.sum(F.get("sums", F.lit(k))) for k in range(length)]
    )
    return np.array([tuple(r)[1:] for r in added.orderBy("cluster").collect()], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Rows ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``, one for each usable vector.

    Each component x becomes the whole number floor(``scale`` * x).  The first
    centroids are the vectors whose ids have the smallest SHA-256 together
    with ``seed``.  In each of the ``rounds``, every vector goes to its nearest
    centroid (ties to the smaller number), and each centroid moves to the
    floored mean of its vectors; one without vectors stays.  After a last
    assignment, ``distance`` is the squared distance to the centroid and the
    inertias are its sums over the cluster and over all.

    Usable are the rows of ``vectors`` (``vec_id, embedding``) with exactly
    ``length`` components, none null or infinite or NaN, or so large that its
    square exceeds a long.  Repeated rows count each.  A row without
    ``vec_id`` is clustered but never a first centroid.  With fewer vectors
    than ``clusters`` each is a first centroid; without any the result is
    empty.  Other columns are ignored.
    """
    require_checkpoint_dir(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < MOST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = vectors.where((F.size("embedding") == length) & sound).select("vec_id", whole.alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id IS NOT NULL").orderBy(order, "point").limit(clusters).select("point").collect()
    centres = np.array([r["point"] for r in first], dtype=np.int64).reshape(-1, length)

    schema = _STATE.format(kind=vectors.schema["vec_id"].dataType.simpleString())
    start = kept.select("*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.lit(0.0).alias("bound"))
    if not len(centres):
        start = start.limit(0)
    # Each round's vectors follow from the last one's without a shuffle, so lost ones are made anew in place.
    state, loosened = start, np.zeros(max(1, len(centres)))
    for turn in range(rounds + 1):
        last, state = state, state.mapInArrow(_assign(centres, loosened), schema).persist()
        sums = _summed(state, len(centres), length)
        last.unpersist()
        if not len(sums) or turn == rounds:
            break
        count, moved = sums[:, :1], centres.copy()
        np.floor_divide(sums[:, 3:], count, out=moved, where=count > 0)
        loosened = loosening(centres, moved, np.sqrt(sums[:, 1]))
        centres = moved

    total = int(sums[:, 2].sum()) if len(sums) else 0
    rows = [(k, int(sums[k, 2]), total, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centres.tolist())]
    about = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    result = state.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    ).checkpoint()
    state.unpersist()
    return result
