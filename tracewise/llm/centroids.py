"""Exact k-means on whole numbers, with bounds that spare most distances.

For each vector two bounds are kept: how far its own centroid is at most, and any other
at least. When centroids move, the second bound must be loosened. The vectors of a
cluster lie in a sphere around its old centroid. How much nearer a moved centroid can
have come to any point of that sphere is a question in the plane through the sphere's
centre and the old and new places of the centroid; the answer is mostly well below the
distance moved. Vectors whose bounds no longer settle the matter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import read, stored
from tracewise.llm.vector_blocks import (STEP, is_finite, pass_over, scratch_tables, squared_distances,
                                         store_blocks, total_sums, unpack, whole_numbers)

CLUSTERS, ROUNDS, SIZE, SCALE = 8, 10, 64, 1024
SLACK = 1e-9  # relative; more than the rounding errors of the bounds
STATE = "block long, cluster binary, upper binary, lower binary, sums array<long>"


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, by how much any other centroid can have come nearer to a vector of it.

    ``radius``: of the sphere around each old centroid that holds the cluster's vectors.
    With m halfway between the old and new place of a centroid that moved by d, a point x
    comes nearer by at most d * cos(angle at m between x and the new place). Over the
    sphere that angle is least at a tangent from m, in the plane of m, the move and the centre.
    """
    old, new = old.astype(float), new.astype(float)
    move = new - old
    moved = np.sqrt((move ** 2).sum(axis=1))
    to_centre = old[:, None] - (old + new)[None] / 2
    away = np.sqrt((to_centre ** 2).sum(axis=2))
    along = (to_centre * move).sum(axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(along / (away * moved), -1, 1))
        tangent = np.arcsin(np.clip(radius[:, None] / away, 0, 1))
        nearer = moved * np.cos(np.clip(angle - tangent, 0, np.pi / 2))
    nearer = np.where(away > radius[:, None] * (1 + SLACK), nearer, moved)
    nearer = np.where(moved > 0, nearer, 0.0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1, initial=0)


def scanned(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of ties), its distance and that of the next."""
    near = np.empty(len(vectors), np.uint8 if len(centroids) <= 256 else np.uint32)
    upper, lower = np.empty(len(vectors)), np.full(len(vectors), np.inf)
    for at in range(0, len(vectors), STEP):
        squares = squared_distances(vectors[at:at + STEP], centroids)
        best = near[at:at + STEP] = squares.argmin(axis=1)
        rows = np.arange(len(best))
        upper[at:at + STEP] = np.sqrt(squares[rows, best].astype(float)) * (1 + SLACK)
        if len(centroids) > 1:
            squares = squares.astype(float)
            squares[rows, best] = np.inf
            lower[at:at + STEP] = np.sqrt(squares.min(axis=1)) * (1 - SLACK)
    return near, upper, lower


def reassigned(vectors: np.ndarray, near: np.ndarray, upper: np.ndarray, lower: np.ndarray,
               old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Assignments and bounds after the centroids moved, and which vectors had to be compared."""
    radius = np.zeros(len(old))
    np.maximum.at(radius, near, upper)
    moved = np.sqrt(((new - old).astype(float) ** 2).sum(axis=1)) * (1 + SLACK)
    between = np.sqrt(squared_distances(new, new).astype(float))
    np.fill_diagonal(between, np.inf)
    halfway = between.min(axis=1) / 2 * (1 - SLACK)
    upper = upper + moved[near]
    lower = (lower - loosening(old, new, radius)[near] * (1 + SLACK)) - SLACK
    unclear = np.flatnonzero(upper >= np.maximum(lower, halfway[near]))
    near = near.copy()
    near[unclear], upper[unclear], lower[unclear] = scanned(vectors[unclear], new)
    return near, upper, lower, unclear


def added(sums: np.ndarray, vectors: np.ndarray, near: np.ndarray, sign: int = 1) -> None:
    """Add vectors to the sums of their clusters; the last column counts them."""
    for cluster in np.unique(near):
        chosen = vectors[near == cluster]
        sums[cluster, :-1] += sign * chosen.sum(axis=0, dtype=np.int64)
        sums[cluster, -1] += sign * len(chosen)


def _round(old: np.ndarray | None, new: np.ndarray):
    """A pass that assigns all vectors and sums those that changed their cluster, in and out."""
    k, size = new.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "cluster", "upper", "lower", "sums"]
        sums = np.zeros((k, size + 1), np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors = unpack(row["packed"], row["rows"], size)
            if old is None:
                near, upper, lower = scanned(vectors, new)
                added(sums, vectors, near)
            else:
                before = np.frombuffer(row["cluster"], np.uint8 if k <= 256 else np.uint32)
                near, upper, lower, _ = reassigned(
                    vectors, before, np.frombuffer(row["upper"]), np.frombuffer(row["lower"]), old, new)
                changed = near != before
                added(sums, vectors[changed], before[changed], -1)
                added(sums, vectors[changed], near[changed])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]]), *(pa.array([a.tobytes()]) for a in (near, upper, lower)),
                 pa.array([None], pa.list_(pa.int64()))], names)
        none = pa.array([None], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), none, none, none, pa.array([sums.ravel().tolist()])], names)

    return run


def _outcome(centroids: np.ndarray, id_col: str):
    """A pass that returns each vector's id, cluster and exact squared distance."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids = batch[id_col][at].values
                vectors = unpack(batch["packed"][at].as_py(), len(ids), size)
                near = np.frombuffer(batch["cluster"][at].as_py(), np.uint8 if k <= 256 else np.uint32)
                apart = ((vectors - centroids[near]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(near, pa.int32()), pa.array(apart)],
                                                 [id_col, "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE,
                    scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Vectors take part if they have ``size`` components, all finite; a component x counts as
    ``floor(scale * x)``, and a centroid is the floor of its vectors' mean, so the result is the
    same however the rows are spread. The first centroids are the vectors with the smallest
    hashes of ``3:<id>``; centroids without vectors stay. Of equally near centroids the first
    counts. Fewer vectors than clusters make fewer clusters, none an empty result. Rows with
    the same id are separate vectors; other columns are ignored.

    Returns (id, cluster, squared distance) for each vector, and the centroids.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(id_col), F.col(vector_col)).filter(
        (F.size(vector_col) == size) & is_finite(F.col(vector_col)))
    counted = Observation()
    order = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.observe(counted, F.count("*").alias("rows")).orderBy(order, vector_col).limit(clusters).collect()
    kind = dict(kept.dtypes)[id_col]
    if not first:
        return spark.createDataFrame([], f"`{id_col}` {kind}, cluster int, distance long"), np.zeros((0, size), int)
    centroids = whole_numbers([row[vector_col] for row in first], scale)

    with scratch_tables(spark, "clusters") as tables:
        blocks = store_blocks(kept, vector_col, size, scale, counted.get["rows"], f"{tables}.vectors")
        counted_blocks = blocks.withColumn("rows", F.size(id_col))
        state, before = None, None
        sums = np.zeros((len(centroids), size + 1), np.int64)
        for turn in range(rounds + 1):
            state = pass_over(counted_blocks, ["packed", "rows"], state, _round(before, centroids), STATE,
                              f"{tables}.state_{turn}")
            sums += total_sums(state, sums.size).reshape(sums.shape)
            before, counts = centroids, sums[:, -1:]
            moved = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)
            if turn == rounds or (moved == centroids).all():
                break
            centroids = moved
        found = blocks.select("block", "packed", id_col).join(state.select("block", "cluster"), "block").mapInArrow(
            _outcome(centroids, id_col), f"`{id_col}` {kind}, cluster int, distance long")
        return stored(found, "clusters"), centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the spread of its cluster and of all, and its centroid's digest."""
    found, centroids = cluster_vectors(read(spark, tables_dir, "embeddings"))
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(row.cluster_inertia for row in spread)
    texts = [",".join(map(str, centroid)) for centroid in centroids.tolist()]
    known = spark.createDataFrame([(r.cluster, r.cluster_inertia, total, texts[r.cluster]) for r in spread],
                                  "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"))
