"""Approximate nearest neighbours over balanced posting lists.

Centroids are fitted on a bounded sample, with a penalty on crowded ones. Every vector is stored in the
list of its nearest centroid, and one near a boundary also in the lists beyond it. Centroids are found by
a search on a graph that links each with its nearest ones. A query reads the lists whose centroid is not
much farther than the nearest. Long lists are cut into parts, so no task holds more than PART_ROWS
stored vectors, even if very many are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.session import freeze

#: Vectors that centroids are fitted on at most, vectors for each list, and lists at most.
SAMPLE, LIST_ROWS, LISTS = 20_000, 100, 1024

#: A vector goes to at most COPIES lists whose centroid is within STORE_RATIO of the nearest distance.
COPIES, STORE_RATIO = 4, 1.15

#: A query reads the lists within READ_RATIO, and READ_LEAST of them at least.
READ_RATIO, READ_LEAST = 1.25, 64

PART_ROWS, LINKS = 4096, 24


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def fit(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids by k-means; a centroid with more than its share of vectors counts as farther away."""
    rng = np.random.default_rng(0)
    centroids = sample[rng.choice(len(sample), count, replace=False)].copy()
    load = np.zeros(count)
    for _ in range(rounds):
        nearest = np.concatenate([np.argmin(d + d.mean() * 0.05 * np.log1p(load), 1) for a in range(0, len(sample), 2048) for d in [squared(sample[a : a + 2048], centroids)]])
        sizes = np.bincount(nearest, minlength=count)
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, total / np.maximum(sizes, 1)[:, None], sample[rng.integers(len(sample), size=count)])
        load = sizes * count / len(sample)
    return centroids


def link(centroids: np.ndarray) -> np.ndarray:
    """For each centroid, its nearest others and a few distant ones that keep the graph connected."""
    count = len(centroids)
    near = np.argsort(squared(centroids, centroids), 1)[:, 1 : LINKS + 1]
    ring = (np.arange(count)[:, None] + np.array([1, count // 2 + 1])) % count
    return np.concatenate([near, ring], 1)


def search(points: np.ndarray, centroids: np.ndarray, graph: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """About the nearest width centroids of each point, nearest first: numbers and distances.

    All points walk at once. Each step opens the nearest centroid that a point hasn't opened, looks at
    its neighbours, and keeps the best width of those seen; a point is done when all of these are open.
    """
    width, rows = min(width, len(centroids)), np.arange(len(points))
    seen, opened = np.zeros((len(points), len(centroids)), bool), np.zeros((len(points), len(centroids)), bool)
    distance = np.full((len(points), len(centroids)), np.inf)
    entry = np.unique(np.linspace(0, len(centroids) - 1, 16).astype(int))
    distance[:, entry], seen[:, entry] = squared(points, centroids[entry]), True
    while True:
        bound = np.partition(distance, width - 1, 1)[:, width - 1]
        waiting = np.where(opened, np.inf, distance)
        best = waiting.argmin(1)
        active = np.flatnonzero((waiting[rows, best] <= bound) & np.isfinite(waiting[rows, best]))
        if not active.size:
            break
        opened[active, best[active]] = True
        around = graph[best[active]]
        new = ((points[active, None] - centroids[around]) ** 2).sum(2)
        distance[active[:, None], around] = new
        seen[active[:, None], around] = True
    order = np.argsort(distance, 1)[:, :width]
    return order, np.sqrt(np.take_along_axis(distance, order, 1))


def to_lists(centroids: np.ndarray, graph: np.ndarray, width: int, ratio: float, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: (id, vector) to (list, id, vector), once for each list near enough."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, 1024):
                batch = whole.slice(a, 1024)
                points = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
                lists, distance = search(points, centroids, graph, width)
                near = (distance <= ratio * distance[:, :1]) & np.isfinite(distance)
                near[:, :least] = np.isfinite(distance[:, :least])
                row, place = np.nonzero(near)
                yield pa.RecordBatch.from_arrays([pa.array(lists[row, place].astype(np.int32)), *(batch[c].take(pa.array(row)) for c in ("id", "vector"))], ["list", "id", "vector"])

    return deal


def closest(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The k nearest stored vectors of each query within one part of a list."""

    def compare(queries: pa.Table, stored: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and stored.num_rows:
            (ids, x), (query_ids, q) = ((t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1).astype(np.float64)) for t in (stored, queries))
            for a in range(0, len(q), 256):
                rough = squared(q[a : a + 256], x)
                rough[query_ids[a : a + 256, None] == ids] = np.inf
                bound = np.partition(rough, min(k, len(x)) - 1, 1)[:, min(k, len(x)) - 1]
                for i, row in enumerate(rough):
                    near = np.flatnonzero((row <= bound[i] + 1e-6 * (1 + bound[i])) & np.isfinite(row))
                    exact = np.sqrt(((x[near] - q[a + i]) ** 2).sum(1))
                    best = np.lexsort((ids[near], exact))[:k]
                    found.append((np.full(len(best), query_ids[a + i]), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "id", "score"])

    return compare


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that may take part: no null, zero or non-finite ones."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """The k nearest vectors found for each query, its own id left out: (query_id, rank, id_col, score).

    score is the Euclidean distance in double precision; ties go to the smaller id. queries has the same
    columns as vectors. Rows whose id or vector is null, whose vector is zero or holds a null, NaN or
    infinite number, or is not as long as most, take no part. Rows that repeat an id count once for it.
    With no usable vectors the result is empty.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows, asked = (x.where(F.size("vector") == (length["n"] if length else 0)) for x in (rows, asked))
    count = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
    points = np.array(sample, np.float64) if sample else np.ones((1, 1))
    centroids = fit(points, min(LISTS, len(points), -(-count // LIST_ROWS) or 1))
    graph = link(centroids)
    deal = lambda frame, *how: frame.select("id", "vector").mapInArrow(to_lists(centroids, graph, *how), "list int, id long, vector array<double>")

    stored = freeze(deal(rows, COPIES, STORE_RATIO, 1))
    parts = stored.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    stored = stored.join(F.broadcast(parts), "list").select("list", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id", "vector")  # LISTS rows at most
    spans = parts.select(F.col("list").alias("list"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    asked = deal(asked, len(centroids) // 3 + READ_LEAST, READ_RATIO, READ_LEAST).join(spans, "list")
    found = asked.groupBy("list", "part").cogroup(stored.groupBy("list", "part")).applyInArrow(closest(k), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    once = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
