"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again, by projecting them on a
random direction. Every vector of the table then has one leaf in each tree. A query walks all
trees through one shared priority queue that always opens the branch whose borders it crosses
by the least, until the leaves it has reached hold a given share of the sample. Candidates are
all vectors in these leaves; they are ranked by their exact inner product.

Equal vectors are searched once and carry only as many ids as a result can hold. Queries meet
vectors in blocks: a matrix product scores a block, and only candidates in its result count.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.vector_blocks import search_in_blocks
from dimforge.sources.tables import new_work_dir, write_and_reload

SAMPLE = 20_000
TREES = 16
LEAF = 64
SHARE = 0.75
STEP = 256  # queries that a task scores at a time


@dataclass(frozen=True)
class Tree:
    """Inner node ``i`` sends ``v`` to ``children[i, 1]`` if ``v @ planes[i] > cuts[i]``, else to
    ``children[i, 0]``. A child below 0 is the leaf ``-1 - child``; ``sizes`` are those in the sample."""

    planes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    sizes: np.ndarray


def grow_tree(x: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    planes, cuts, children, sizes = [], [], [], []
    waiting = [(np.arange(len(x)), None, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        me = -1 - len(sizes)
        if len(rows) > leaf:
            a, b = x[rng.choice(rows, 2, replace=False)]
            plane = a - b
            norm = np.linalg.norm(plane)
            if norm > 0:
                plane = plane / norm
                p = x[rows] @ plane
                right = p > np.median(p)
                if right.any() and not right.all():
                    me = len(planes)
                    planes.append(plane)
                    cuts.append(np.median(p))
                    children.append([0, 0])
                    waiting += [(rows[~right], me, 0), (rows[right], me, 1)]
        if me < 0:
            sizes.append(len(rows))
        if parent is not None:
            children[parent][side] = me
    return Tree(np.array(planes).reshape(-1, x.shape[1]), np.array(cuts), np.array(children, int).reshape(-1, 2), np.array(sizes))


def leaves(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Leaf of each vector."""
    at = np.full(len(x), 0 if len(tree.planes) else -1)
    while (inner := np.flatnonzero(at >= 0)).size:
        node = at[inner]
        right = np.einsum("ij,ij->i", x[inner], tree.planes[node]) > tree.cuts[node]
        at[inner] = tree.children[node, right.astype(int)]
    return -1 - at


def opened(forest: list[Tree], queries: np.ndarray, wanted: float) -> np.ndarray:
    """For each query, a bit for every leaf of the forest, tree after tree: set if the query reaches it.

    One queue holds the branches of all trees. Leaves are reached until all together hold a share
    ``wanted``; the share of vectors outside all of them is taken as the product over the trees.
    """
    children = [t.children.tolist() for t in forest]
    shares = [(t.sizes / t.sizes.sum()).tolist() for t in forest]
    first = first_leaves(forest)
    margins = [queries @ t.planes.T - t.cuts for t in forest]
    found = np.zeros((len(queries), first[-1]), bool)
    for i in range(len(queries)):
        margin = [m[i].tolist() for m in margins]
        queue = [(0.0, k, 0 if nodes else -1) for k, nodes in enumerate(children)]
        outside, missed, hits = [1.0] * len(forest), 1.0, []
        while queue and 1 - missed < wanted:
            crossed, k, node = heapq.heappop(queue)
            if node < 0:
                hits.append(first[k] - 1 - node)
                left = max(outside[k] - shares[k][-1 - node], 0.0)
                missed, outside[k] = missed * left / outside[k] if outside[k] else 0.0, left
                continue
            across = margin[k][node]
            near = across > 0
            heapq.heappush(queue, (crossed, k, children[k][node][near]))
            heapq.heappush(queue, (max(crossed, abs(across)), k, children[k][node][not near]))
        found[i, hits] = True
    return found


def first_leaves(forest: list[Tree]) -> list[int]:
    """Number of each tree's first leaf among all leaves of the forest, and the number of leaves."""
    return np.cumsum([0, *(len(t.sizes) for t in forest)]).tolist()


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20, share: float = SHARE,
                       trees: int = TREES, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest other rows of each query row, among those that the forest reaches.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` marks the queries. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller ``vec_id``. Vectors that are null, empty, zero or hold a
    null or non-finite component take no part, nor do rows without an id or with another number
    of components than most. ``share`` is the expected share of all vectors that become
    candidates. The forest is grown on at most ``sample`` distinct vectors.
    """
    base = new_work_dir(spark, "neighbours")
    v = F.transform("embedding", lambda c: c.cast("double"))
    fit = (F.size("embedding") > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & fit & F.exists(v, lambda c: c != 0)).select(
        "vec_id", v.alias("v"), is_query.alias("asks"))
    widths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("v") == widths["n"]).withColumn("same", F.xxhash64("v", F.lit(1)))
    rows = write_and_reload(spark, rows, f"{base}/rows")

    # One row per distinct vector, with the ids that can appear in a result.
    by_id = Window.partitionBy("same", "v").orderBy("vec_id")
    few = rows.select("same", "v", "vec_id").withColumn("at", F.row_number().over(by_id)).where(F.col("at") <= k + 1)
    distinct = few.groupBy("same", "v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = write_and_reload(spark, distinct, f"{base}/distinct")
    chosen = matrix(distinct.orderBy(F.xxhash64("same"), "v").limit(sample).select("v").toArrow().column(0).combine_chunks())
    # Largest inner product is nearest distance once all vectors have the same length; an extra component adds what is missing.
    longest = float(distinct.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c))).first()[0])
    lift = lambda x: np.column_stack([x, np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))])
    rng = np.random.default_rng(23)
    forest = [grow_tree(lift(chosen), LEAF, rng) for _ in range(trees)]

    first = first_leaves(forest)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = lift(matrix(batch.column("v")))
            homes = np.column_stack([leaves(t, x) + at for t, at in zip(forest, first)]).astype(np.int32)
            yield batch.append_column("homes", pa.FixedSizeListArray.from_arrays(homes.ravel(), trees).cast(pa.list_(pa.int32())))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.packbits(opened(forest, np.column_stack([matrix(batch.column("v")), np.zeros(len(batch))]), share), axis=1)
            yield batch.append_column("reached", pa.array([b.tobytes() for b in bits], pa.binary()))

    # Each vector finds its leaves once and each query walks the trees once, whatever the number of blocks.
    data = write_and_reload(
        spark, distinct.select("ids", "v").mapInArrow(enter, "ids array<long>, v array<double>, homes array<int>"), f"{base}/data")
    asked = write_and_reload(
        spark, rows.where("asks").select("same", "v").distinct().withColumn("query", F.monotonically_increasing_id()), f"{base}/asked")
    queries = write_and_reload(
        spark, asked.select("query", "v").mapInArrow(walk, "query long, v array<double>, reached binary"), f"{base}/queries")

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        x, q = (matrix(t.column("v").combine_chunks()) for t in (left, right))
        homes, ids, keys = matrix(left.column("homes").combine_chunks()), left.column("ids").to_pylist(), right.column("query").to_pylist()
        bits = np.stack([np.frombuffer(b, np.uint8) for b in right.column("reached").to_pylist()])
        rounding = x.shape[1] * 2.0**-50 * np.sqrt((x * x).sum(axis=1).max())
        out: list[tuple[int, int, float]] = []
        for start in range(0, len(q), STEP):
            some = q[start: start + STEP]
            is_open = np.ascontiguousarray(np.unpackbits(bits[start: start + STEP], axis=1).T)
            hit = is_open[homes[:, 0]]
            for home in homes.T[1:]:
                hit |= is_open[home]
            rough = np.where(hit.T, some @ x.T, -np.inf)
            kth = max(len(x) - k - 1, 0)
            least = np.partition(rough, kth, axis=1)[:, kth] - rounding * np.sqrt((some * some).sum(axis=1))
            for y, key, line, low in zip(some, keys[start:], rough, least):
                found = np.flatnonzero((line >= low) & (line > -np.inf))
                scores = np.einsum("ij,j->i", x[found], y)
                best = sorted((-s, i) for f, s in zip(found.tolist(), scores.tolist()) for i in ids[f])[: k + 1]
                out += [(key, i, -s) for s, i in best]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query", "id", "score"])

    found = search_in_blocks(data, queries, rank, "query long, id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    top = found.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1)
    lists = top.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("at", "id", "score"))).alias("near"))
    own = rows.where("asks").select(F.col("vec_id").alias("query_id"), "same", "v").join(asked.join(lists, "query"), ["same", "v"])
    others = F.slice(F.filter("near", lambda c: c["id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias("vec_id"), "hit.score")
