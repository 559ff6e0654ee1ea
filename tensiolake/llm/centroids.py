"""Exact k-means on whole-number vectors with bounds that spare most distances.

Each vector keeps its nearest and second-nearest centroid, its distance to the first and a lower
bound on its distance to all others. A round looks again only at vectors whose bounds, widened by how
far the centroids moved, no longer settle the question. Their search starts from the closer of the
two remembered centroids and walks that centroid's neighbours outwards. It ends at the edge of a
ball that shrinks with every better centroid found. Distances are compared as whole numbers, so ties
and sums are exact and a rerun gives the same clusters.

Vectors stay on the executors. Only the centroids and their sums, whose number is a parameter, pass the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.session import work_root

#: Components are held within this size, so squared distances fit in 64 bits.
LARGEST = 2 ** 27
#: Room for the rounding of bounds, which are floating-point numbers.
SLACK = 1e-9
STATE = "near int, second int, upper double, lower double"


class Centroids:
    """Centroids with, for each, all others sorted by distance, and how far each has just moved."""

    def __init__(self, rows: np.ndarray, before: np.ndarray | None = None):
        self.rows = rows
        gaps = np.sqrt([squares(rows, row) for row in rows])
        np.fill_diagonal(gaps, -1)  # itself first, also among equal centroids
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.half_gap = self.gaps[:, 1] / 2 if len(rows) > 1 else np.array([np.inf])
        self.moved = np.zeros(len(rows)) if before is None else np.sqrt(squares(rows, before))
        fastest = np.argsort(-self.moved, kind="stable")
        self.others_moved = np.full(len(rows), self.moved[fastest[0]])
        self.others_moved[fastest[0]] = self.moved[fastest[1]] if len(rows) > 1 else 0

    def assign(self, points: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring each point's nearest and second centroid and its bounds up to date, in place."""
        upper += self.moved[near]
        lower -= self.others_moved[near]
        open_ = np.flatnonzero(self._unsettled(near, upper, lower))
        upper[open_] = np.sqrt(squares(points[open_], self.rows[near[open_]]))
        open_ = open_[self._unsettled(near[open_], upper[open_], lower[open_])]
        if open_.size:
            best, other, least, next_ = self._search(points[open_], near[open_], second[open_])
            near[open_], second[open_] = best, other
            upper[open_], lower[open_] = np.sqrt(least), np.sqrt(next_)

    def _unsettled(self, near, upper, lower):
        return upper * (1 + SLACK) + SLACK >= np.maximum(lower, self.half_gap[near])

    def _search(self, points, first, second):
        best, other = first.copy(), second.copy()
        least, next_ = squares(points, self.rows[best]), squares(points, self.rows[other])
        swap = (next_ < least) | (next_ == least) & (other < best)
        best[swap], other[swap] = second[swap], first[swap]
        least[swap], next_[swap] = next_[swap], least[swap]
        start, reach, known = best.copy(), np.sqrt(least), other.copy()
        left = np.arange(len(points))
        for step in range(1, len(self.rows)):
            ball = (reach[left] + np.sqrt(next_[left])) * (1 + SLACK) + SLACK
            left = left[self.gaps[start[left], step] <= ball]
            if not left.size:
                break
            new = self.order[start[left], step]
            fresh = new != known[left]
            at, new = left[fresh], new[fresh]
            far = squares(points[at], self.rows[new])
            first_now = (far < least[at]) | (far == least[at]) & (new < best[at])
            second_now = ~first_now & (far < next_[at])
            win, rest = at[first_now], at[second_now]
            other[win], next_[win] = best[win], least[win]
            best[win], least[win] = new[first_now], far[first_now]
            other[rest], next_[rest] = new[second_now], far[second_now]
        return best, other, least, next_


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows, in whole numbers."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and point (floor of each component times ``scale``) of the vectors with ``size`` finite components."""
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform("embedding", lambda v: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), v.cast("double") * scale))).cast("int"))
    return vectors.where((F.size("embedding") == size) & usable).select("vec_id", whole.alias("point"))


def _points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _assigner(centroids: Centroids):
    def assign(batches):
        for batch in batches:
            state = [batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("near", "second", "upper", "lower")]
            centroids.assign(_points(batch, centroids.rows.shape[1]), *state)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("point"), *map(pa.array, state)],
                                             names=["vec_id", "point", "near", "second", "upper", "lower"])

    return assign


def _measurer(centroids: Centroids):
    assign = _assigner(centroids)

    def measure(batches):
        for batch in assign(batches):
            near = batch.column("near").to_numpy()
            far = squares(_points(batch, centroids.rows.shape[1]), centroids.rows[near])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("near"), pa.array(far)], names=["vec_id", "cluster", "distance"])

    return measure


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Cluster the vectors with exactly ``size`` finite components: ``rounds`` rounds of k-means, then a last assignment.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Each component counts as
    floor(``scale`` * component), held within ``LARGEST``. Centroids start as the ``clusters`` vectors (all, if
    fewer) with the smallest SHA-256 of ``seed:vec_id``, in that order. A vector goes to the nearest centroid, ties
    to the smaller number. A centroid becomes the exact floor of its vectors' mean, or stays if it has none.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distance summed over the cluster
    and over all; null beyond 64 bits) and centroid_sha256 (of the final components, joined by commas). Null,
    shorter, longer and non-finite vectors are left out. Rows that repeat a vec_id each count; those without
    one start a centroid only if others are too few. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, size, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = points.orderBy(digest.asc_nulls_last(), "point").limit(clusters).collect()
    table = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return points.selectExpr("vec_id", "0 as cluster", "0L as distance").join(spark.createDataFrame([], table), "cluster").select(
            "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    centroids = Centroids(np.array([row.point for row in first], np.int64))
    id_type, folder = dict(points.dtypes)["vec_id"], work_root(spark)
    state = points.selectExpr("*", "0 as near", f"{min(1, len(first) - 1)} as second", "double('infinity') as upper", "0d as lower")
    sums = [F.sum(F.col("point")[i]).alias(str(i)) for i in range(size)]
    for number in range(rounds):
        state.mapInArrow(_assigner(centroids), f"vec_id {id_type}, point array<int>, {STATE}").write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        rows = centroids.rows.copy()
        for near, count, *total in state.groupBy("near").agg(F.count("*"), *sums).collect():  # one row per centroid
            rows[near] = [x // count for x in total]
        centroids = Centroids(rows, centroids.rows)
    state.mapInArrow(_measurer(centroids), f"vec_id {id_type}, cluster int, distance long").write.parquet(f"{folder}/clusters")
    found = spark.read.parquet(f"{folder}/clusters")
    inertia = {cluster: int(total) for cluster, total in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    held = lambda total: total if total < 2 ** 63 else None
    each = [(cluster, held(total), held(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids.rows[cluster].tolist())).encode()).hexdigest())
            for cluster, total in inertia.items()]
    return found.join(F.broadcast(spark.createDataFrame(each, table)), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
