"""Exact top-k search with an impact-ordered index, one score at a time.

For each component the index lists the vectors by the size of that component, in segments of
equal quantised size, the impact. All segments are processed by descending impact, and each adds
its share to the scores of its vectors. What segments ahead can still add shrinks with the
impact. A query stops once this proves that only few vectors can be among its best; these
possible members are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.vector_blocks import exact_scores, integer_matrix, search_in_blocks, usable_vectors

LEVELS = 32
QUERY_BLOCK = 1024
FEW = 16  # a query stops when at most one in so many vectors is a possible member


class ImpactIndex:
    """Segments of the components of vectors ``x`` by descending impact.

    A component of impact ``i`` has a size between ``(i - 1) * step`` and ``i * step``."""

    def __init__(self, x: np.ndarray):
        self.step = max(np.abs(x).max(), 1.0) / LEVELS
        impact = np.ceil(np.abs(x) / self.step).astype(np.int64)
        key = ((LEVELS - impact) * x.shape[1] + np.arange(x.shape[1])).ravel()
        order = np.argsort(key, kind="stable")
        self.rows = order // x.shape[1]
        self.signs = np.sign(x).ravel()[order].astype(np.float32)
        self.edges = np.searchsorted(key[order], np.arange(LEVELS * x.shape[1] + 1))
        self.width = x.shape[1]

    def segments(self, impact: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Component, vectors and signed middle size of each segment of an impact."""
        for component in range(self.width):
            place = (LEVELS - impact) * self.width + component
            mine = slice(self.edges[place], self.edges[place + 1])
            if mine.start < mine.stop:
                yield component, self.rows[mine], self.signs[mine] * np.float32((impact - 0.5) * self.step)


def best_rows(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its place, and the ids and scores of its ``k`` best rows of another id."""
    index = ImpactIndex(x)
    n = len(x)
    waiting = np.arange(len(queries))
    weights = queries.T.astype(np.float32)
    scores = np.zeros((n, len(queries)), np.float32)
    scores[ids[:, None] == query_ids[None, :]] = -np.inf
    reach = np.abs(queries).sum(axis=1)
    rounding = reach * np.abs(x).max() * x.shape[1] * 2.0**-22
    for impact in range(LEVELS, 0, -1):
        for component, rows, sizes in index.segments(impact):
            scores[rows] += sizes[:, None] * weights[component]
        # A processed component is off by half a step at most, one ahead by its whole size.
        unsure = reach * index.step * max(0.5, impact - 1) + rounding
        if impact > 4:
            continue
        by_query = np.ascontiguousarray(scores.T)
        least = np.partition(by_query, n - k, axis=1)[:, n - k] - 2 * unsure if n > k else np.full(len(waiting), -np.inf)
        possible = by_query >= least[:, None]
        stops = (possible.sum(axis=1) * FEW <= n) | (impact == 1)
        for i in np.flatnonzero(stops):
            rows = np.flatnonzero(possible[i] & (by_query[i] > -np.inf))
            found = exact_scores(queries[waiting[i]][None], x[rows])[0]
            best = np.lexsort((ids[rows], -found))[:k]
            yield waiting[i], ids[rows][best], found[best]
        waiting, weights, reach, rounding = waiting[~stops], weights[:, ~stops], reach[~stops], rounding[~stops]
        scores = scores[:, ~stops]
        if not len(waiting):
            return


def top_k(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each query row, without error.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` marks the queries. Each component
    ``x`` counts as floor(scale * x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``. A query with fewer candidates than ``k`` gets all
    of them. Rows that :func:`~dimforge.llm.vector_blocks.usable_vectors` leaves out take no part.
    Rows with equal ids count each as a candidate, but are one query, asked by the least vector.
    """
    rows = usable_vectors(vectors, scale, is_query.alias("asks"))
    queries = rows.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("v").alias("v"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, query_ids = (t.column(c).to_numpy() for t, c in ((left, "vec_id"), (right, "query_id")))
        found = list(best_rows(ids, integer_matrix(left, scale), query_ids, integer_matrix(right, scale), k))
        return pa.table({
            "query_id": np.repeat(query_ids[[i for i, _, _ in found]], [len(best) for _, best, _ in found]),
            "vec_id": np.concatenate([best for _, best, _ in found]),
            "score": np.concatenate([scores for _, _, scores in found]),
        })

    hits = search_in_blocks(rows.select("vec_id", "v"), queries, search, "query_id long, vec_id long, score long", QUERY_BLOCK)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
