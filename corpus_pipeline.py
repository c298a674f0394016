"""From raw documents to training tokens.

Five stages, each on everything that the one before kept: documents that break the quality
rules go, one document of each group of near duplicates stays, personal data is replaced by
surrogates, sources are mixed to their weights, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.compression import compression_quality
from dimforge.llm.mixing import mix_sources, take_copies
from dimforge.llm.near_duplicates import one_of_each_group
from dimforge.llm.queries import byte_vocabulary
from dimforge.llm.surrogates import replace_personal_data
from dimforge.llm.tokens import encode_texts
from dimforge.sources.tables import new_work_dir, write_and_reload


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that an operator needs, and whole rows beside them, safe from its own columns."""
    return docs.select(*needed, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or compress unlike prose."""
    return compression_quality(packed(docs, "text"), keep=["_row"]).where("kept").select("_row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(spark, docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return replace_personal_data(spark, docs, key="corpus", count_col=None)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents until sources have their weights."""
    return take_copies(mix_sources(spark, packed(docs, "doc_id", "text", "source"))).select("_row.*")


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    encoded = encode_texts(docs, byte_vocabulary(), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_and_reload(spark, stage(spark, docs, sf_dir), f"{base}/{name}")
    return docs
