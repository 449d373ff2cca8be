"""K-means clustering that looks again only at vectors whose nearest centre may have changed.

After a vector's distances to all centres are known, the gap between the second nearest and
the nearest one says how far the centres may move before another can be nearer.  Every
cluster keeps its vectors ordered by the accumulated centre movement at which that gap is used
up: a heap.  A round pops the vectors whose gap has expired, measures them exactly and pushes
them into the heap of their nearest centre; all others are not even read.

The heaps are written tables, ordered by cluster and expiry, so popping is a range filter that
Parquet's statistics serve.  Movement only grows, so an entry leaves its heap for good once the
range has passed it and no table is ever rewritten.  Vectors and centres are integers, which
makes all distances, sums and ties exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from deckmart.llm.staging import staged

CENTRES, ROUNDS, DIMENSIONS = 40, 5, 64

#: Sums of squares below this bound are exact in double precision.
_EXACT = 1 << 51


def integer_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = 256) -> DataFrame:
    """(vec_id, point): vectors scaled and rounded down to integers.

    Vectors of another length, and those with a null or non-finite component, are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.filter((F.size("embedding") == dimensions) & ~bad).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def first_centres(points: DataFrame, count: int = CENTRES, seed: str = "2") -> np.ndarray:
    """The vectors whose hashed ids come first; fewer when the table is smaller."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(order.asc_nulls_last(), "point").limit(count).collect()
    return np.array([r["point"] for r in rows], np.int64)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all centres.

    One matrix product where double precision holds every sum, else one centre at a time.
    """
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(centres).max(initial=0)))
    if 4 * points.shape[1] * largest * largest < _EXACT:
        a, b = points.astype(np.float64), centres.astype(np.float64)
        return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    return np.stack([((points - c) ** 2).sum(1) for c in centres], 1)


def _measured(rows: DataFrame, centres: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Heap entries of (vec_id, point, cluster): the nearest centre and when that expires."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("point").flatten().to_numpy(zero_copy_only=False)
            far = squared_distances(points.reshape(-1, centres.shape[1]), centres)
            every = np.arange(len(far))
            nearest = far.argmin(1)
            upper = np.sqrt(far[every, nearest].astype(np.float64))
            far = far.astype(np.float64)
            far[every, nearest] = np.inf
            lower = np.sqrt(far.min(1))
            # rounding may only make an entry expire early
            slack = 1e-9 * (upper + np.where(np.isinf(lower), 0, lower) + moved[nearest])
            expires = moved[nearest] + np.maximum(lower - upper - slack, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("point"), batch.column("cluster"),
                 pa.array(nearest, pa.int32()), pa.array(expires)],
                ["vec_id", "point", "was", "cluster", "expires"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    entries = rows.select("vec_id", "point", "cluster").mapInArrow(
        measure, f"vec_id {id_type}, point array<long>, was int, cluster int, expires double")
    return staged(entries.sortWithinPartitions("cluster", "expires"), "vector-heaps")


def _within(low: np.ndarray | None, high: np.ndarray) -> Column:
    """Entries that expire before ``high`` and not before ``low``, by cluster."""
    return reduce(lambda a, b: a | b, [
        (F.col("cluster") == c) & (F.col("expires") < float(high[c])) & (F.col("expires") >= float(low[c]))
        for c in range(len(high))])


def _changes(entries: DataFrame, dimensions: int) -> DataFrame:
    """What moved vectors add to and take from the size and sum of each cluster."""
    sides = F.array(F.struct(F.col("cluster"), F.lit(1).alias("sign")),
                    F.struct(F.col("was").alias("cluster"), F.lit(-1).alias("sign")))
    return (entries.filter(~F.col("was").eqNullSafe(F.col("cluster")))
            .select("point", F.explode(sides).alias("side")).filter("side.cluster is not null")
            .groupBy("side.cluster").agg(
                F.sum("side.sign").alias("size"),
                *[F.sum(F.col("side.sign") * F.col("point")[i]).alias(f"s{i}") for i in range(dimensions)]))


def cluster(points: DataFrame, centres: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Assign every (vec_id, point) to its nearest centre after ``rounds`` updates.

    Returns (vec_id, point, cluster) and the final centres.  A centre becomes the mean of
    its vectors, rounded down; one without vectors stays.  Of equally near centres the one
    with the smaller number wins.  Repeated rows count as often as they occur.
    """
    count, dimensions = centres.shape
    moved = np.zeros(count)
    sizes, sums = np.zeros(count, np.int64), np.zeros(centres.shape, np.int64)
    heaps = [_measured(points.withColumn("cluster", F.lit(None).cast("int")), centres, moved)]
    for _ in range(rounds):
        for row in _changes(heaps[-1], dimensions).collect():  # at most one row per centre
            sizes[row[0]] += row[1]
            sums[row[0]] += np.array(row[2:], np.int64)
        updated = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centres)
        steps = np.sqrt(((updated - centres) ** 2).sum(1).astype(np.float64))
        others = np.array([np.delete(steps, c).max(initial=0.0) for c in range(count)])
        centres, before, moved = updated, moved, moved + (steps + others) * (1 + 1e-12)
        expired = reduce(DataFrame.unionByName, [h.filter(_within(before, moved)) for h in heaps])
        heaps.append(_measured(expired, centres, moved))
    alive = _within(moved, np.full(count, np.inf)) | (F.col("expires") == float("inf"))
    return reduce(DataFrame.unionByName, [h.filter(alive) for h in heaps]).select(
        "vec_id", "point", "cluster"), centres


def cluster_report(embeddings: DataFrame, count: int = CENTRES, rounds: int = ROUNDS) -> DataFrame:
    """One row per usable vector with its cluster, squared distance and the inertia.

    Unusable vectors (see ``integer_vectors``) are left out; an empty table gives no rows; a
    null ``vec_id`` is an id like any other but never starts a cluster before a known one.
    Other columns of ``embeddings`` are ignored.
    """
    points = staged(integer_vectors(embeddings), "vectors")
    centres = first_centres(points, count)
    schema = "cluster int, centre array<long>, centroid_sha256 string"
    if not len(centres):
        centres = np.zeros((1, DIMENSIONS), np.int64)
    assigned, centres = cluster(points, centres, rounds)
    names = [(c, v, hashlib.sha256(",".join(map(str, v)).encode()).hexdigest())
             for c, v in enumerate(centres.tolist())]
    final = F.broadcast(embeddings.sparkSession.createDataFrame(names, schema))  # one row per centre
    gaps = F.zip_with("point", "centre", lambda a, b: (a - b) * (a - b))
    rows = staged(assigned.join(final, "cluster").select(
        "vec_id", "cluster", F.aggregate(gaps, F.lit(0).cast("long"), lambda s, x: s + x).alias("distance"),
        "centroid_sha256"), "vector-clusters")
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = rows.agg(F.sum("distance")).scalar()
    return rows.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")
