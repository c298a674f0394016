"""Hard negatives: rows of another label that are almost as near to an anchor as a positive.

Candidates get one more component, which brings all of them to the same length. A large inner
product then means a small distance, and distances are what a cover tree bounds: each node holds
all its rows within a covering radius around one of them, and the radii shrink from level to level. Anchors
go down the tree together, always into the node with the best bound. They leave out nodes that lie
outside their window of scores or cannot beat what they have, and score the rows of leaves exactly.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.vector_blocks import exact_scores, integer_matrix, search_in_blocks, usable_vectors
from dimforge.sources.tables import new_work_dir, write_and_reload

LEAF = 64
FAN = 16
LOWEST = -(2**62)


@dataclass
class Node:
    """Rows within ``radius`` of row ``centre``: in ``children``, or in ``rows`` if it is a leaf."""

    centre: int
    radius: float
    rows: np.ndarray | None
    children: list[Node]


def cover_tree(x: np.ndarray) -> Node:
    """Cover tree of vectors of equal length.

    The children of a node are centred on its rows, farthest first, until they cover it at half its
    radius or are ``FAN``. Rows go to the nearest centre."""
    square = float(x[0] @ x[0])

    def apart(rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (square - x[rows] @ x[centre]), 0))

    root = Node(0, 0.0, np.arange(len(x)), [])
    waiting = [root]
    while waiting:
        node = waiting.pop()
        nearest = apart(node.rows, node.centre)
        node.radius = float(nearest.max())
        if len(node.rows) <= LEAF or node.radius <= 1e-6 * np.sqrt(square):
            continue
        centres, owner = [node.centre], np.zeros(len(node.rows), int)
        while len(centres) < FAN and nearest.max() > node.radius / 2:
            centres.append(int(node.rows[nearest.argmax()]))
            distance = apart(node.rows, centres[-1])
            closer = distance < nearest
            nearest[closer], owner[closer] = distance[closer], len(centres) - 1
        node.children = [Node(c, 0.0, node.rows[owner == i], []) for i, c in enumerate(centres) if (owner == i).any()]
        node.rows = None
        waiting += node.children
    return root


@dataclass
class Windows:
    """What each query looks for: the best ``k`` rows with a score from ``low`` to ``high`` whose
    label is that of the query (``same``) or another one."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    k: int


def best_in_windows(ids: np.ndarray, labels: np.ndarray, x: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best rows of each query, ``LOWEST`` where there are fewer than ``k``."""
    squares = (x * x).sum(axis=1)
    longest = squares.max()
    lifted = np.column_stack([x, np.sqrt(longest - squares)])
    total = longest + (w.vectors * w.vectors).sum(axis=1)
    slack = 1e-6 * total + 1
    best = np.full((len(w.ids), w.k), LOWEST)
    best_ids = np.full((len(w.ids), w.k), np.iinfo(np.int64).max)

    def bounds(node: Node, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The queries among ``asks`` that may find something in the node, and the most they may score."""
        distance = np.sqrt(np.maximum(total[asks] - 2 * (w.vectors[asks] @ x[node.centre]), 0))
        most = (total[asks] - np.maximum(distance - node.radius, 0) ** 2) / 2 + slack[asks]
        least = (total[asks] - (distance + node.radius) ** 2) / 2 - slack[asks]
        may = (most >= np.maximum(w.low[asks], best[asks, -1])) & (least <= w.high[asks])
        return asks[may], most[may]

    root = cover_tree(lifted)
    asks, most = bounds(root, np.arange(len(w.ids)))
    queue = [(-most.max(initial=0), 0, root, asks, most)]
    pushed = 0
    while queue:
        _, _, node, asks, most = heapq.heappop(queue)
        asks = asks[most >= best[asks, -1]]
        if not len(asks):
            continue
        for child in node.children:
            going, most = bounds(child, asks)
            if len(going):
                pushed += 1
                heapq.heappush(queue, (-most.max(), pushed, child, going, most))
        if node.rows is not None:
            rows = node.rows
            scores = exact_scores(w.vectors[asks], x[rows])
            fits = (scores >= np.maximum(w.low[asks], best[asks, -1])[:, None]) & (scores <= w.high[asks][:, None])
            fits &= ((labels[rows] == w.labels[asks][:, None]) == w.same) & (ids[rows] != w.ids[asks][:, None])
            finds = fits.any(axis=1)
            asks = asks[finds]
            scores = np.concatenate([best[asks], np.where(fits[finds], scores[finds], LOWEST)], axis=1)
            names = np.concatenate([best_ids[asks], np.broadcast_to(ids[rows], (len(asks), len(rows)))], axis=1)
            order = np.lexsort((names, -scores))[:, : w.k]
            best[asks], best_ids[asks] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
    return best, best_ids


def nearest_in_windows(rows: DataFrame, queries: DataFrame, same: bool, k: int, scale: int) -> DataFrame:
    """The best ``k`` rows (``id``, ``score``, ``rank``) for each window of ``queries``, named by ``anchor_id`` and ``goal``."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        asked = {c: right.column(c).to_numpy() for c in ("anchor_id", "goal", "label", "low", "high")}
        w = Windows(asked["anchor_id"], asked["label"], integer_matrix(right, scale), asked["low"], asked["high"], same, k)
        scores, ids = best_in_windows(left.column("vec_id").to_numpy(), left.column("label").to_numpy(), integer_matrix(left, scale), w)
        query, place = np.nonzero(scores > LOWEST)
        return pa.table({"anchor_id": w.ids[query], "goal": asked["goal"][query], "id": ids[query, place], "score": scores[query, place]})

    found = search_in_blocks(rows, queries, search, "anchor_id long, goal long, id long, score long")
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label: the ``negatives``
    best rows of another label that score ``low_percent`` to ``high_percent`` of the positive.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label`` (a whole number); ``is_anchor`` marks
    the anchors. Scores are inner products with each component ``x`` as floor(scale * x); ties go to
    the smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Where there are fewer positives or negatives, all are
    returned. Rows without a label take no part, nor do those that
    :func:`~dimforge.llm.vector_blocks.usable_vectors` leaves out. Rows with equal ids count each as
    a candidate, but are one anchor, with the least label and vector.
    """
    labelled = vectors.where(F.col("label").isNotNull())
    rows = usable_vectors(labelled, scale, F.col("label").cast("long"), is_anchor.alias("asks"))
    anchors = rows.where("asks").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "v")).alias("a"))
    anchors = anchors.select("anchor_id", "a.label", "a.v")
    rows = rows.select("vec_id", "v", "label")

    anywhere = {"goal": F.lit(0).cast("long"), "low": F.lit(LOWEST + 1), "high": F.lit(-LOWEST)}
    near = nearest_in_windows(rows, anchors.withColumns(anywhere), True, positives, scale)
    near = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("goal"))
    near = write_and_reload(spark, near, f"{new_work_dir(spark, 'negatives')}/positives")

    exact = F.col("goal").cast("decimal(20,0)")
    windows = near.select("anchor_id", "goal").distinct().withColumns({
        "low": F.ceil(exact * low_percent / 100).cast("long"), "high": F.floor(exact * high_percent / 100).cast("long")})
    found = nearest_in_windows(rows, anchors.join(windows.where("low <= high"), "anchor_id"), False, negatives, scale)
    return near.join(found, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("goal").alias("positive_score"),
        F.col("score").alias("negative_score"))
