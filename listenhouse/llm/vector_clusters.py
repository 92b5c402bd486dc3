"""Group vectors around centroids (k-means), in exact integer arithmetic.

Most vectors stay with their centroid from one round to the next, and bounds tell which
without measuring the way to other centroids. When the bounds were last set, each vector noted
its distance to every centroid. A centroid that has moved since can have come closer by the
length of its way at most. Seen from its old place, though, a cluster's sphere fills a
cone, and a step that leaves the cone at an angle brings the centroid closer to the vectors in
the sphere by no more than the step's part along the cone's edge. That is all the planar geometry
of the sphere's centre and the step allows, and often far less than the whole way. A vector
that is nearer to its own centroid than all loosened bounds stays; only the others are compared
with all centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenhouse.workspace import fresh_location

LIMIT = 1 << 27
"""Scaled components lie below this, so that squared distances are exact in 64 bits."""
RESET_SHARE = 0.2
"""The bounds are set anew once more than this share of all vectors had to be compared."""
ROUNDING = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, a column for each centroid."""
    return np.stack([np.square(vectors - c).sum(axis=1) for c in centroids], axis=1)


def closest_approach(centres: np.ndarray, radii: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """By how much centroid ``j`` may have come closer to the vectors of cluster ``i``, as a matrix.

    ``centres`` are the old places of all centroids and the middles of the clusters' spheres
    with ``radii``; ``moved`` are the new places. A centroid that went away has a negative
    entry, which tightens its bounds.
    """
    steps = (moved - centres).astype(float)
    lengths = np.sqrt(np.square(steps).sum(axis=1))
    gaps = (centres[:, None] - centres[None]).astype(float)  # from centroid j to sphere i
    ways = np.sqrt(np.square(gaps).sum(axis=2))
    outside = ways > radii[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        turn = np.arccos(np.clip((gaps * steps[None]).sum(axis=2) / (ways * lengths[None]), -1, 1))
        cone = np.arcsin(np.clip(radii[:, None] / ways, 0, 1))
    edge = np.where(outside & (lengths > 0)[None], np.maximum(turn - cone, 0), 0)
    return lengths[None] * np.cos(edge)


def assign(
    vectors: np.ndarray, clusters: np.ndarray, noted: np.ndarray, closer: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the first of equals), the squared distance, and how many were compared.

    ``noted`` are the distances to all centroids from when ``clusters`` was right.
    """
    distances = np.square(vectors - centroids[clusters]).sum(axis=1)
    bounds = noted * (1 - ROUNDING) - closer[clusters] - ROUNDING
    bounds[np.arange(len(bounds)), clusters] = np.inf
    unsure = np.flatnonzero(np.sqrt(distances) * (1 + ROUNDING) >= bounds.min(axis=1))
    every = squared_distances(vectors[unsure], centroids)
    clusters = clusters.copy()
    clusters[unsure] = every.argmin(axis=1)
    distances[unsure] = every.min(axis=1)
    return clusters, distances, len(unsure)


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Bounds:
    """Vectors with the bounds that were set when the centroids were at ``centres``.

    ``rows`` has each vector's ``cluster`` and its distances to all centroids, ``noted``;
    ``radii`` are the largest distances within each cluster.
    """

    rows: DataFrame
    centres: np.ndarray
    radii: np.ndarray


def set_bounds(vectors: DataFrame, centres: np.ndarray) -> Bounds:
    """Compare all vectors with all centroids and store what the bounds need."""
    dims = centres.shape[1]
    kind = vectors.schema["vec_id"].dataType.simpleString()
    names = ["vec_id", "vector", "cluster", "noted"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = squared_distances(_matrix(batch, "vector", dims), centres)
            starts = pa.array(np.arange(len(every) + 1, dtype=np.int32) * len(centres))
            noted = pa.ListArray.from_arrays(starts, pa.array(np.sqrt(every).ravel()))
            nearest = pa.array(every.argmin(axis=1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), nearest, noted], names=names)

    path = fresh_location(vectors.sparkSession, "clusters")
    schema = f"vec_id {kind}, vector array<long>, cluster int, noted array<double>"
    vectors.select("vec_id", "vector").mapInArrow(measure, schema).write.parquet(path)
    rows = vectors.sparkSession.read.parquet(path)
    radii = np.zeros(len(centres))
    for row in rows.groupBy("cluster").agg(F.max(F.array_min("noted")).alias("radius")).collect():  # one for each centroid
        radii[row["cluster"]] = row["radius"] * (1 + ROUNDING)
    return Bounds(rows, centres, radii)


def _means(bounds: Bounds, centroids: np.ndarray) -> tuple[np.ndarray, float]:
    """The floored means of the vectors nearest to each centroid, and the share that was compared."""
    k, dims = centroids.shape
    closer = closest_approach(bounds.centres, bounds.radii, centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts, compared = np.zeros((k, dims), np.int64), np.zeros(k, np.int64), 0
        for batch in batches:
            vectors = _matrix(batch, "vector", dims)
            clusters, _, looked_up = assign(vectors, batch.column("cluster").to_numpy(), _matrix(batch, "noted", k), closer, centroids)
            compared += looked_up
            counts += np.bincount(clusters, minlength=k)
            for c in range(k):
                totals[c] += vectors[clusters == c].sum(axis=0)
        # Components by number; the two counts stand before them.
        numbers = np.column_stack([counts, np.full(k, compared), totals])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(k, dtype=np.int32), dims + 2)),
                pa.array(np.tile(np.arange(-2, dims, dtype=np.int32), k)),
                pa.array(numbers.ravel()),
            ],
            names=["cluster", "component", "part"],
        )

    parts = bounds.rows.select("vector", "cluster", "noted").mapInArrow(add, "cluster int, component int, part long")
    sums = np.zeros((k, dims + 2), object)
    total = F.sum(F.col("part").cast("decimal(38,0)")).alias("total")
    for row in parts.groupBy("cluster", "component").agg(total).collect():  # k times the components
        sums[row["cluster"], row["component"] + 2] = int(row["total"])
    means = centroids.copy()
    for c in range(k):
        if sums[c, 0]:
            means[c] = [int(s) // int(sums[c, 0]) for s in sums[c, 2:]]
    return means, sums[0, 1] / max(1, sums[:, 0].sum())


def scaled_vectors(table: DataFrame, vector: str, dims: int, scale: int) -> DataFrame:
    """Rows whose ``vector`` has ``dims`` finite components, each as ``floor(scale * component)``.

    Fails on a scaled component of ``LIMIT`` or more, whose distances 64 bits couldn't hold.
    """
    whole = (F.size(vector) == dims) & F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))
    )
    scaled = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    kept = table.where(F.coalesce(whole, F.lit(False))).select("vec_id", scaled.alias("vector"))
    fits = F.forall("vector", lambda x: F.abs(x) < LIMIT)
    return kept.withColumn("vector", F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit("vector component too large"))))


def first_centroids(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    """The vectors whose ids, after ``seed``, have the smallest hashes; fewer if there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def cluster_vectors(
    table: DataFrame, vector: str = "embedding", k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: str = "3:"
) -> DataFrame:
    """Assign the vectors of ``table`` to ``k`` centroids that were moved ``rounds`` times.

    The result has ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, the
    distances' sums ``cluster_inertia`` and ``inertia``, and ``centroid_sha256`` of the centroid's
    components. Of equally near centroids the first counts, and one without vectors stays where
    it is. Rows whose vector is null, has another length or a component that is null or not
    finite are left out; repeated rows and null ids count like others. Other columns are
    ignored. Without vectors the result is empty.
    """
    spark: SparkSession = table.sparkSession
    vectors = scaled_vectors(table, vector, dims, scale)
    kind = table.schema["vec_id"].dataType.simpleString()
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return spark.createDataFrame(
            [], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    bounds = set_bounds(vectors, centroids)
    for _ in range(rounds):
        centroids, compared = _means(bounds, centroids)
        if compared > RESET_SHARE:
            bounds = set_bounds(bounds.rows, centroids)
    closer = closest_approach(bounds.centres, bounds.radii, centroids)
    final = centroids

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old, noted = batch.column("cluster").to_numpy(), _matrix(batch, "noted", len(final))
            clusters, distances, _ = assign(_matrix(batch, "vector", dims), old, noted, closer, final)
            columns = [batch.column("vec_id"), pa.array(clusters.astype(np.int32)), pa.array(distances)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    path = fresh_location(spark, "clusters")
    bounds.rows.mapInArrow(settle, f"vec_id {kind}, cluster int, distance long").write.parquet(path)
    settled = spark.read.parquet(path)
    sums = {r["cluster"]: r["inertia"] for r in settled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = [(c, inertia, sum(sums.values()), digests[c]) for c, inertia in sums.items()]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return settled.join(F.broadcast(about), "cluster").select(  # one row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
