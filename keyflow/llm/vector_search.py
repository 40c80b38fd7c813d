"""Exact top-k search by inner product, with M-trees.

Each task takes the vectors it reads in blocks, bulk-loads an M-tree over every
block and asks it all queries. A page of the tree holds routing vectors with
covering radii and their distances to the page's own vector. The search opens
pages best first; the stored distances and the triangle inequality rule out
most entries before their distance is computed, and pages whose bound is worse
than the k-th score found so far are never opened. The best scores of a task
carry over from block to block, and one row per query, task and rank is
shuffled in the end.

A tree needs a metric: one more coordinate gives all vectors of a block the
same length, after which a larger inner product is a smaller distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors of one tree, entries of one page, and queries that travel with a task.
BLOCK_ROWS = 1 << 14
PAGE_ENTRIES = 256
QUERY_ROWS = 1 << 13
_NO_ID = np.iinfo(np.int64).max


@dataclass
class _Page:
    """Entries below one routing vector: other pages, or the vectors themselves."""

    points: np.ndarray
    to_parent: np.ndarray
    radius: np.ndarray
    pages: list[_Page] = field(default_factory=list)
    rows: np.ndarray | None = None


def _distance(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - point).sum(axis=1))


def _build(points: np.ndarray, rows: np.ndarray, pivot: np.ndarray) -> _Page:
    mine = points[rows]
    if len(rows) <= PAGE_ENTRIES:
        return _Page(mine, _distance(mine, pivot), np.zeros(len(rows)), rows=rows)
    fan = min(PAGE_ENTRIES, math.ceil(len(rows) / PAGE_ENTRIES) * 2)
    routes = mine[:: math.ceil(len(rows) / fan)]
    square = np.square(routes).sum(axis=1) - 2 * (mine @ routes.T)
    nearest = square.argmin(axis=1)
    if (nearest == nearest[0]).all():
        nearest = np.arange(len(rows)) * len(routes) // len(rows)
    used = np.unique(nearest)
    routes, members = routes[used], [rows[nearest == u] for u in used]
    radius = np.array([_distance(points[m], r).max() for m, r in zip(members, routes)])
    pages = [_build(points, m, r) for m, r in zip(members, routes)]
    return _Page(routes, _distance(routes, pivot), radius, pages)


class MetricTree:
    """An M-tree over integer vectors; equal vectors share an entry with their smallest ids."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, k: int):
        order = np.lexsort((ids, *vectors.T))
        vectors, ids = vectors[order], ids[order]
        heads = np.nonzero(np.concatenate(([True], (vectors[1:] != vectors[:-1]).any(axis=1))))[0]
        self.vectors = vectors[heads]
        # A query's own row may be among the copies, so one more than k is kept.
        places = heads[:, None] + np.arange(k + 1)
        ends = np.append(heads[1:], len(ids))[:, None]
        self.ids = np.where(places < ends, ids[np.minimum(places, len(ids) - 1)], _NO_ID)
        squares = np.square(self.vectors.astype(np.float64)).sum(axis=1)
        self.longest = squares.max()
        lift = np.sqrt(np.maximum(self.longest - squares, 0))
        points = np.column_stack([self.vectors.astype(np.float64), lift])
        self.centre = points.mean(axis=0)
        self.root = _build(points, np.arange(len(points)), self.centre)

    def search(self, query: np.ndarray, own: int, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``best`` (negative score, id) merged with the tree's, the first ``k`` in order."""
        point = np.append(query.astype(np.float64), 0.0)
        base = float(point @ point) + self.longest

        def reach() -> float:
            """The distance of the k-th score; a little more, for rounding."""
            return math.sqrt(max(base + 2 * best[-1][0], 0)) * (1 + 1e-9) + 1e-3 if len(best) == k else math.inf

        limit, ticket = reach(), 0
        start = float(_distance(self.centre[None], point)[0])
        heap = [(0.0, ticket, start, self.root)]
        while heap:
            bound, _, away, page = heapq.heappop(heap)
            if bound > limit:
                break
            near = np.nonzero(np.abs(away - page.to_parent) - page.radius <= limit)[0]
            if not len(near):
                continue
            if page.rows is not None:
                rows = page.rows[near]
                scores = self.vectors[rows] @ query
                if len(best) == k:
                    good = scores >= -best[-1][0]
                    rows, scores = rows[good], scores[good]
                if len(rows):
                    found = [(-s, i) for s, ids in zip(scores.tolist(), self.ids[rows].tolist()) for i in ids]
                    best = heapq.nsmallest(k, best + [x for x in found if x[1] not in (own, _NO_ID)])
                    limit = reach()
                continue
            distances = _distance(page.points[near], point)
            bounds = np.maximum(distances - page.radius[near], 0)
            for i, distance, low in zip(near.tolist(), distances.tolist(), bounds.tolist()):
                if low <= limit:
                    ticket += 1
                    heapq.heappush(heap, (low, ticket, distance, page.pages[i]))
        return best


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width``, cut or filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[column < width], column[column < width]] = values[column < width]
    return out


def _answers(queries: np.ndarray, own: np.ndarray, k: int, block_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in own]

        def ask(ids: list[np.ndarray], vectors: list[np.ndarray]) -> None:
            if ids:
                tree = MetricTree(np.concatenate(vectors), np.concatenate(ids), k)
                for i, (query, mine) in enumerate(zip(queries, own.tolist())):
                    best[i] = tree.search(query, mine, k, best[i])

        ids, vectors, size = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                part = batch.slice(at, block_rows)
                ids.append(part.column(0).to_numpy())
                vectors.append(_matrix(part.column(1), queries.shape[1]))
                size += len(part)
                if size >= block_rows:
                    ask(ids, vectors)
                    ids, vectors, size = [], [], 0
        ask(ids, vectors)
        rows = [(q, i, -s) for q, found in zip(own.tolist(), best) for s, i in found]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"]
        )

    return run


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS
) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    Both tables need ``vec_id`` and ``vector``, an array of integers small
    enough for a long to hold the products' sum; other columns are ignored.
    Equal scores rank by the smaller ``vec_id``, and a query never finds its
    own ``vec_id``. Rows with a null in either column take no part. Vectors of
    another length count as filled with zeros. Repeated rows are found as often
    as they occur; a repeated query is answered once. The queries travel to the
    tasks in blocks of about ``query_rows``, each block meeting all vectors.
    """
    def clean(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        return df.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")

    vectors, queries = clean(vectors), clean(queries).dropDuplicates(["vec_id"])
    blocks = max(1, math.ceil(queries.count() / query_rows))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        width = max((len(r.vector) for r in rows), default=0)
        asked = np.zeros((len(rows), max(width, 1)), np.int64)
        for i, r in enumerate(rows):
            asked[i, : len(r.vector)] = r.vector
        own = np.array([r.vec_id for r in rows], np.int64)
        part = vectors.mapInArrow(
            _answers(asked, own, k, block_rows), "query_id long, vec_id long, score long"
        )
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def quantised(embedding: str, scale: int = 256) -> F.Column:
    """A float vector as integers, ``floor(scale * x)``; null if a component isn't finite."""
    value = F.col(embedding)
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(value, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))
