"""Collocations against counting every phrase in plain Python."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm import phrases


def brute_force(rows, threshold, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= threshold}
    inside = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= f[(p[0], *p[i:j])]}
    out = {}
    for p, a in candidates.items():
        if p in inside:
            continue
        lang, words = p[0], p[1:]
        cuts = [(1000 * a * n[lang] // (f[(lang, *words[:k])] * f[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[(lang, *words[:k])], f[(lang, *words[k:])]))
    return {(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
            for lang, found in out.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])}


@pytest.fixture(scope="module")
def made_up_texts():
    """Invented sentences: fixed expressions between random words, and odd rows."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["été", "ÉTÉ", "Über", "слово", "a b"]
    fixed = ["New  York\tCity", "in spite of all", "в конце концов", "by and large"]
    rows = []
    for i in range(400):
        words = [str(w) for w in rng.choice(vocabulary, rng.integers(0, 40))]
        for _ in range(rng.integers(0, 4)):
            words.insert(int(rng.integers(0, len(words) + 1)), fixed[int(rng.integers(0, 4))])
        rows.append((str(rng.choice([" ", " ", ", ", "\n", ". "])).join(words), ["en", "fr", None, "und"][i % 4]))
    rows += [(None, "en"), ("", "en"), (" .,\n", None), ("Same words here. " * 3000, "en"), ("x", "one")]
    return rows + rows[:50]


@pytest.mark.parametrize("threshold, top", [(3, 2000), (20, 10), (100, 2000)])
def test_equals_plain_counting(spark, made_up_texts, threshold, top):
    docs = spark.createDataFrame(made_up_texts, "text string, lang string").repartition(7)
    docs = docs.withColumn("phrase", F.lit(1)).withColumn("hash", F.lit("clash"))
    found = phrases.collocations(spark, docs, threshold, top)
    assert {tuple(r) for r in found.collect()} == brute_force(made_up_texts, threshold, top)


def test_equals_plain_counting_when_counters_are_lost(spark, made_up_texts, monkeypatch):
    monkeypatch.setattr(phrases, "PENDING", 50)
    docs = spark.createDataFrame(made_up_texts, "text string, lang string")
    found = phrases.collocations(spark, docs, 40)
    assert {tuple(r) for r in found.collect()} == brute_force(made_up_texts, 40, 2000)


def test_empty_table(spark):
    assert phrases.collocations(spark, spark.createDataFrame([], "text string, lang string")).count() == 0


def test_summary_never_loses_a_frequent_key():
    rng = np.random.default_rng(1)
    stream = np.concatenate([np.repeat(np.arange(5, dtype=np.uint64), 200), rng.integers(5, 10**6, 9000).astype(np.uint64)])
    rng.shuffle(stream)
    capacity = 2 * len(stream) // 200 + 1
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for part in np.array_split(stream, 40):
        k, c = phrases.thinned(*np.unique(part, return_counts=True), capacity)
        keys, counts = phrases.thinned(*phrases.summed(np.concatenate([keys, k]), np.concatenate([counts, c])), capacity)
    assert len(keys) <= capacity
    assert all(counts[keys == k][0] > 100 for k in range(5))


def test_scores_beyond_64_bits(spark):
    a, n, left, right = 4 * 10**15, 9 * 10**17, 4 * 10**15 + 1, 5 * 10**15
    got = spark.range(1).select(phrases.cohesion(F.lit(a), F.lit(n), F.lit(left), F.lit(right))).first()[0]
    assert got == 1000 * a * n // (left * right)
