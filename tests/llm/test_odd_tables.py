"""Every operator on empty tables, tables without usable labels, repeated and very long rows, and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimforge.llm import (
    compression,
    language,
    line_quality,
    mixing,
    near_duplicates,
    neighbours,
    queries,
    sharding,
    surrogates,
    tokens,
    toxicity,
)

# Names that operators might use for columns of their own.
CLASHING = ["_source", "_part", "_place", "_key", "_names", "_new", "_id", "_text", "_stays", "_copy", "_row", "row_index", "a.b"]


def labels_of(docs, name):
    return docs.select("doc_id", F.lit(None).cast("int").alias(name))


def find_language(spark, docs):
    return language.identify_language(docs, language.fit_language_model(docs, docs.select("doc_id", "lang")))


def judge_lines(spark, docs):
    return line_quality.score_quality(docs, line_quality.fit_line_quality(docs, labels_of(docs, "quality")))


def judge_words(spark, docs):
    spoken = language.fit_language_model(docs, docs.select("doc_id", "lang"))
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels_of(docs, "toxic"), spoken))


def shard(spark, docs):
    return sharding.balanced_shards(spark, docs.withColumn("bytes", F.lit(16)), ["doc_id"], "bytes", 3).drop("bytes")


def encode(spark, docs):
    return tokens.encode_texts(docs, queries.byte_vocabulary())


OPERATORS = {
    "tokens": encode,
    "language": find_language,
    "mixing": mixing.mix_sources,
    "sharding": shard,
    "compression": lambda spark, docs: compression.compression_quality(docs),
    "line_quality": judge_lines,
    "surrogates": lambda spark, docs: surrogates.replace_personal_data(spark, docs, "test key"),
    "toxicity": judge_words,
}


@pytest.fixture(scope="module")
def odd_docs(make_docs):
    # Texts and the address in them are made up for this test.
    long = "one long line without an end " * 20_000
    rows = [(None, None, None, None), (1, None, None, "b"), (2, "", None, None), (3, "jo@mail.example.org wrote", None, "a"),
            (3, "jo@mail.example.org wrote", None, "a"), (4, long, None, "a"), (5, "x" * 300_000, None, "a"), (6, "?! 12", None, "b")]
    docs = make_docs([(*r, *[str(i)] * len(CLASHING)) for i, r in enumerate(rows)], "".join(f", `{c}` string" for c in CLASHING))
    return docs.cache()


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_columns_stay(spark, odd_docs, name):
    found = OPERATORS[name](spark, odd_docs)
    assert found.columns[: len(odd_docs.columns)] == odd_docs.columns
    untouched = [F.col(f"`{c}`") for c in odd_docs.columns if c != "text"]
    want = odd_docs.select(*untouched).collect()
    assert sorted(map(str, found.select(*untouched).collect())) == sorted(map(str, want))
    assert OPERATORS[name](spark, odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_of_documents(spark, odd_docs, name, stage):
    found = stage(spark, odd_docs, "")
    assert found.columns == odd_docs.columns
    rows = {str(r) for r in odd_docs.drop("text").collect()}
    assert {str(r) for r in found.drop("text").collect()} <= rows
    assert stage(spark, odd_docs.limit(0), "").collect() == []


def test_repeated_rows_and_texts_without_words_in_groups(spark, odd_docs):
    found = near_duplicates.near_duplicate_groups(spark, odd_docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles > 0) for r in found) == [
        (0, False), (1, False), (2, False), (3, True), (3, True), (4, True), (5, True), (6, True)]
    assert all(r.component_id == r.doc_id for r in found)
    assert sorted(r.doc_id or 0 for r in near_duplicates.one_of_each_group(spark, odd_docs).collect()) == list(range(7))
    assert near_duplicates.near_duplicate_groups(spark, odd_docs.limit(0)).collect() == []


def test_no_vectors_have_no_neighbours(spark):
    nothing = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(spark, nothing, F.lit(True)).collect() == []
    asked = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(spark, asked, F.lit(False)).collect() == []
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(spark, asked, F.col("vec_id") == 1).collect()] == [(1, 2)]


def test_one_class_scores_its_share(spark, make_docs):
    docs = make_docs([(i, "some words", None, None) for i in range(8)])
    spoken = language.fit_language_model(docs, docs.select("doc_id", "lang"))
    for label, score in ((1, 0.9), (0, 0.1)):
        quality = line_quality.fit_line_quality(docs, docs.select("doc_id", F.lit(label).alias("quality")))
        toxic = toxicity.fit_toxicity_model(docs, docs.select("doc_id", F.lit(label).alias("toxic")), spoken)
        for scored in (line_quality.score_quality(docs, quality), toxicity.score_toxicity(docs, toxic)):
            assert all(abs(r.score - score) < 1e-6 for r in scored.collect())
