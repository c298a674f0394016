"""The corpus operators applied to whole tables.

Each function takes the session and the folder that holds the tables as
``<name>.parquet`` and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import (
    compression,
    impact_search,
    language,
    line_quality,
    mixing,
    near_duplicates,
    neighbours,
    phrases,
    sharding,
    surrogates,
    tokens,
    toxicity,
)
from dimforge.llm.sampling import fold


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def byte_vocabulary(folder: str | None = None) -> str:
    """Content of the byte-level vocabulary in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text decoded from them."""
    vocabulary = byte_vocabulary()
    encoded = tokens.encode_texts(table(spark, sf_dir, "documents"), vocabulary, keep=["doc_id"])
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return tokens.decode_tokens(encoded, vocabulary).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.fit_language_model(docs, docs.where(~held_out).select("doc_id", "lang"))
    return language.identify_language(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "ambiguous"
    )


def document_compression_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics, compression ratios and the rules' verdict for each document."""
    return compression.compression_quality(table(spark, sf_dir, "documents"), keep=["doc_id"])


def document_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document from its lines, learned from three quarters of the labelled ones."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = line_quality.fit_line_quality(docs, labels.where(~held_out))
    return line_quality.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    spoken = language.fit_language_model(docs, docs.where(~held_out).select("doc_id", "lang"))
    model = toxicity.fit_toxicity_model(docs, labels.where(~held_out), spoken)
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(spark, table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of near-equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.balanced_shards(spark, rows, ["doc_id"], "size", 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of shingles and its group of near duplicates."""
    return near_duplicates.near_duplicate_groups(spark, table(spark, sf_dir, "documents"))


def document_surrogates(spark: SparkSession, sf_dir: str, key: str = "corpus") -> DataFrame:
    """Each document's text with surrogates for personal data; pass a secret ``key`` of your own."""
    return surrogates.replace_personal_data(spark, table(spark, sf_dir, "documents").select("doc_id", "text"), key)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    return neighbours.nearest_neighbours(spark, table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def embedding_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every 100th vector, exactly."""
    return impact_search.top_k(spark, table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most."""
    return phrases.collocations(spark, table(spark, sf_dir, "documents"))
