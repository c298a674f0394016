"""Exact searches over vectors with integer components: preparation, scores, and blocks.

Every query is compared with every vector, so both are cut into blocks of bounded size and each
pair of blocks meets in one group. What a group does with its block is up to the search.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK = 8192
LONGEST = 2.0**31  # products of shorter vectors fit in 64 bits


def usable_vectors(vectors: DataFrame, scale: int, *keep: Column) -> DataFrame:
    """``vec_id``, ``v`` and the columns ``keep`` of the vectors that can be scored.

    Left out are rows without an id, vectors that are null or empty or hold a null or non-finite
    component, those with another number of components than most, and those longer than 2^31 once
    they are multiplied by ``scale``, whose scores may pass 64 bits.
    """
    v = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, c: s + c * c)) * scale
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    width = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    fits = F.size("embedding") == (width["n"] if width else 0)
    return rows.where(fits & (length + F.sqrt(F.size("embedding")) < LONGEST)).select("vec_id", F.col("embedding").alias("v"), *keep)


def integer_matrix(table: pa.Table, scale: int) -> np.ndarray:
    """The vectors ``v`` of a table, each component ``x`` as floor(scale * x)."""
    flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * flat.astype(np.float64)).reshape(table.num_rows, -1)


def exact_scores(queries: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of integers, without rounding."""
    longest = [np.sqrt((m * m).sum(axis=1).max(initial=0.0)) for m in (queries, x)]
    if longest[0] * longest[1] < 2**52:  # every partial sum is an integer that a double holds
        return (queries @ x.T).astype(np.int64)
    return queries.astype(np.int64) @ x.astype(np.int64).T


def dealt(blocks: int, seed: int) -> Column:
    return F.floor(F.rand(seed) * blocks).cast("int")


def every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def search_in_blocks(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                     query_block: int = BLOCK) -> DataFrame:
    """``search(rows, queries)`` on every pair of a block of ``rows`` and a block of ``queries``.

    Rows are dealt at random with a fixed seed, so no key can fill a block.
    """
    row_blocks, query_blocks = max(1, -(-rows.count() // BLOCK)), max(1, -(-queries.count() // query_block))
    pair = ["_row_block", "_query_block"]
    left = rows.withColumn(pair[0], dealt(row_blocks, 1)).withColumn(pair[1], every(query_blocks))
    right = queries.withColumn(pair[1], dealt(query_blocks, 2)).withColumn(pair[0], every(row_blocks))
    nothing = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right) if left.num_rows and right.num_rows else nothing

    return left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(run, schema)
