"""Bounded samples of labelled rows for fitting models.

Models are fitted on at most ``per_class`` rows of each label. The rows are the ones
with the smallest hashes of their ids, so a sample does not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: ``crc32`` of its id as text, modulo ``folds`` (null id: of '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` ids of each non-null value of ``label``.

    ``labels`` holds ``doc_id`` and ``label``. An id with two different labels takes the
    smaller one. Ids are chosen before any text is read. The broadcast holds ``per_class``
    ids for each label value.
    """
    narrow = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias(label))
        .withColumn("_order", F.xxhash64("doc_id"))
    )
    # A label may hold most rows: all but about twice the sample go before rows of a label meet.
    sizes = narrow.groupBy(label).agg(F.count("*").alias("_size"))
    place = (F.col("_order") / F.lit(2.0**64) + 0.5) * F.col("_size")
    near = narrow.join(F.broadcast(sizes), label).where(place <= 2 * per_class + 100)
    by_hash = Window.partitionBy(label).orderBy("_order", "doc_id")
    chosen = near.withColumn("_rank", F.row_number().over(by_hash)).where(F.col("_rank") <= per_class)
    return texts.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", label)), "doc_id")


def log_odds(positive: int, total: int) -> float:
    """Log odds of a label by its share of a sample, for models without examples of both classes."""
    return math.log((positive + 1) / (total - positive + 1))
