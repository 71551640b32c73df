"""K-means over integer vectors with exact results, by bounds that spare most distance computations.

Vectors become integers, so sums, means and distances are exact and do not depend on how rows are
split. The search for a vector's nearest centroid remembers, from round to round, its nearest and
second-nearest centroid with an upper bound on the distance to the first and a lower bound on the
distance to all others:

1. While the upper bound is below the lower one, or below half the way from the nearest centroid to
   the next, the vector stays where it is.
2. Otherwise the two remembered centroids are measured, and the search starts from the closer one. Its
   neighbours are visited from near to far. One further away than the distance to the start plus the
   distance to the second-nearest found so far cannot matter, nor can any after it. That radius
   shrinks as better centroids are found.
3. Centroids within the radius are compared by their whole squared distance in integers.

Only the centroids pass through the driver. The vectors stay where they were read: each round writes
them back with their bounds, and the means come from one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.session import freeze

#: Vectors are multiplied by this and rounded down.
SCALE = 256

#: Components from this size on would not leave room for a squared distance in 64 bits.
LIMIT = float(1 << 18)

#: Rows searched at once, and how far bounds may be off through rounding.
ROWS, SLACK = 16_384, 1 + 1e-9

_STATE = "id long, v array<int>, cluster int, second int, upper double, lower double"


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    away = vectors - centroid
    return np.einsum("ij,ij->i", away, away)


def search(vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
    """Bring the nearest and second-nearest centroid of each vector and their bounds up to date, in place.

    Of centroids at the same distance, the one with the smaller number is nearer.
    """
    apart = np.sqrt(np.stack([squared(centroids, c) for c in centroids]).astype(float))
    near_first = np.argsort(apart, axis=1, kind="stable")
    next_one = np.sort(apart, axis=1)[:, 1] if len(centroids) > 1 else np.full(1, np.inf)
    settled = np.maximum(lower, next_one[cluster] / 2)
    rows = np.flatnonzero(upper * SLACK >= settled)
    upper[rows] = np.sqrt(squared(vectors[rows], centroids[cluster[rows]]))
    rows = rows[upper[rows] * SLACK >= settled[rows]]

    own, a, b = vectors[rows], cluster[rows], second[rows]
    best, other = squared(own, centroids[a]), squared(own, centroids[b])
    swap = (other < best) | ((other == best) & (b < a))
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    best, other = np.where(swap, other, best), np.where(swap, best, other)
    start, first, last = a.copy(), b.copy(), np.sqrt(best)
    for c in np.unique(start):
        left = np.flatnonzero(start == c)
        for j in near_first[c]:
            left = left[apart[c, j] <= (last[left] + np.sqrt(other[left])) * SLACK]
            if not left.size:
                break
            if j == c:
                continue
            at = left[first[left] != j]  # the other remembered centroid is measured already
            far = squared(own[at], centroids[j])
            wins = (far < best[at]) | ((far == best[at]) & (j < a[at]))
            then = ~wins & (far < other[at])
            b[at], other[at] = np.where(wins, a[at], np.where(then, j, b[at])), np.where(wins, best[at], np.where(then, far, other[at]))
            a[at], best[at] = np.where(wins, j, a[at]), np.where(wins, far, best[at])
    cluster[rows], second[rows], upper[rows] = a, b, np.sqrt(best)
    lower[rows] = np.sqrt(other) if len(centroids) > 1 else np.inf


def assign(centroids: np.ndarray, moved: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: the rows with their nearest centroids, after centroid i moved by moved[i]."""
    most = moved.argmax()
    others = np.full(len(moved), moved[most])  # the furthest that any centroid but i has moved
    others[most] = np.delete(moved, most).max(initial=0)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                vectors = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
                cluster, second, upper, lower = (batch[c].to_numpy().copy() for c in ("cluster", "second", "upper", "lower"))
                upper, lower = (upper + moved[cluster]) * SLACK, np.maximum(lower - others[cluster], 0) / SLACK
                search(vectors, centroids, cluster, second, upper, lower)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], *map(pa.array, (cluster, second, upper, lower))], batch.schema.names)

    return step


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Clusters of all vectors: (id_col, cluster, distance, cluster_inertia, inertia, centroid).

    Components are multiplied by 256 and rounded down. The first centroids are the vectors whose texts
    "seed:id" have the smallest SHA-256 digests. Each round assigns all vectors to their nearest
    centroid and moves each centroid to the mean of its vectors, rounded down; one without vectors stays.
    A last pass assigns them again. distance is the squared distance to the centroid, cluster_inertia
    its sum over the cluster, inertia that over all vectors, centroid the integers of the final one.

    Vectors of another size, and null ones or ones with a component that is null, not finite or of
    262,144 or more, take no part. With fewer vectors than clusters, each starts one. Rows that
    share an id are clustered one by one. Other columns are ignored. An empty table gives an empty result.
    """
    spark, v = vectors.sparkSession, F.col(vector_col)
    usable = (F.size(v) == size) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LIMIT))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("v"))
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "v"]
    first = [x.v for x in rows.orderBy(*order).limit(clusters).collect()]
    if not first:
        return spark.createDataFrame([], f"{id_col} long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")

    centroids, moved = np.array(first, np.int64), np.zeros(len(first))
    state = rows.select("id", "v", F.lit(0).alias("cluster"), F.lit(min(1, len(first) - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    for _ in range(rounds):
        state = freeze(state.mapInArrow(assign(centroids, moved), _STATE))
        sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(size)))
        means = centroids.copy()
        for x in sums.collect():
            means[x.cluster] = [total // x.n for total in x[2:]]
        moved, centroids = np.linalg.norm(means - centroids, axis=1), means
    state = state.mapInArrow(assign(centroids, moved), _STATE)

    table = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    away = F.zip_with("v", "centroid", lambda x, c: (x - c) * (x - c))
    found = freeze(state.select("id", "v", "cluster").join(F.broadcast(table), "cluster").select(F.col("id").alias(id_col), "cluster", F.aggregate(away, F.lit(0).cast("long"), lambda a, x: a + x).alias("distance")))
    inertia = {x.cluster: x.total for x in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    table = spark.createDataFrame([(i, total, sum(inertia.values()), centroids[i].tolist()) for i, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(table), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
