"""Top-k search and hard negatives against scoring every pair in plain Python."""

from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm import vector_blocks
from dimforge.llm.hard_negatives import hard_negatives
from dimforge.llm.impact_search import top_k

COLUMNS = "vec_id long, embedding array<float>, label int, score string, rank string"


@pytest.fixture(scope="module", params=["spread", "clustered"])
def made_up_vectors(request):
    """Invented vectors, among them copies, negative ids, and rows that cannot be scored."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(700, 12)).astype(np.float32)
    if request.param == "clustered":
        x = (x[:12][rng.integers(0, 12, 700)] + 0.05 * x).astype(np.float32)
    x[100:200] = x[7]  # ties
    rows = [(i - 20, [float(c) for c in v], int(rng.integers(0, 4))) for i, v in enumerate(x)]
    rows += [(800, None, 1), (810, [], 1), (820, [1.0, None] * 6, 2), (830, [float("nan")] * 12, 2), (840, [float("inf")] * 12, 0),
             (850, [1.0] * 5, 0), (860, [0.0] * 12, 1), (870, [0.5] * 12, None), (900, [9.0] * 12, 1), (910, [9.0] * 12, 2)]
    return [(*r, "clash", "clash") for r in rows]


def scored(rows, scale):
    return {i: ([floor(scale * c) for c in v], label) for i, v, label, *_ in rows
            if v and len(v) == 12 and all(c is not None and isfinite(c) for c in v)}


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("block", [8192, 90])
def test_top_k_equals_scoring_all_pairs(spark, made_up_vectors, monkeypatch, block):
    monkeypatch.setattr(vector_blocks, "BLOCK", block)
    found = top_k(spark, spark.createDataFrame(made_up_vectors, COLUMNS), F.col("vec_id") % 10 == 0, 10, 1024)
    vectors = scored(made_up_vectors, 1024)
    expected = set()
    for q, (v, _) in vectors.items():
        if q % 10 == 0:
            best = sorted((-product(v, w), i) for i, (w, _) in vectors.items() if i != q)[:10]
            expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("block", [8192, 90])
def test_hard_negatives_equal_scoring_all_pairs(spark, made_up_vectors, monkeypatch, block):
    monkeypatch.setattr(vector_blocks, "BLOCK", block)
    found = hard_negatives(spark, spark.createDataFrame(made_up_vectors, COLUMNS), F.col("vec_id") % 20 == 0)
    vectors = {i: v for i, v in scored(made_up_vectors, 256).items() if v[1] is not None}
    expected = set()
    for q, (v, label) in vectors.items():
        if q % 20 == 0:
            order = sorted((-product(v, w), i, other) for i, (w, other) in vectors.items() if i != q)
            for s, positive, _ in [r for r in order if r[2] == label][:5]:
                fits = [(-n, i) for n, i, other in order if other != label and -80 * s <= -100 * n <= -100 * s][:5]
                expected |= {(q, positive, rank + 1, i, -s, n) for rank, (n, i) in enumerate(fits)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [1.0, 0.0], 1), (10, [0.5, 0.5], 1), (20, [0.5, 0.25], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert top_k(spark, df, F.col("vec_id") == 0).count() == 2
    assert [tuple(r) for r in hard_negatives(spark, df, F.col("vec_id") == 0).collect()] == [(0, 10, 1, 20, 32768, 32768)]


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [1.0, 1.0], 1), (2, [1.0, 1.0], 2)], "vec_id long, embedding array<float>, label int")
    for search in (top_k, hard_negatives):
        assert search(spark, df.limit(0), F.col("vec_id") == 0).count() == 0
    twice = df.unionByName(df)
    assert [r.vec_id for r in top_k(spark, twice, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 1, 2, 2]
    assert {tuple(r) for r in hard_negatives(spark, twice, F.col("vec_id") == 0).collect()} == {(0, 1, 1, 2, 196608, 196608), (0, 1, 2, 2, 196608, 196608)}


def test_scores_beyond_doubles():
    a, b = np.array([[2.0**30 + 1, 3.0]]), np.array([[2.0**29 + 1, 5.0]])
    assert vector_blocks.exact_scores(a, b)[0, 0] == (2**30 + 1) * (2**29 + 1) + 15
