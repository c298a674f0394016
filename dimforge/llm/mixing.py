"""Mixing sources to target weights by repeating or thinning their documents.

The words of each source are counted, a target is set for each, and the target divided by
the count is the source's rate. Every document is taken ``floor(rate)`` times, and once more
with a probability equal to the fraction, drawn from a hash of the document, so that a rerun
takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.columns import set_aside
from dimforge.llm.sharding import with_running_totals
from dimforge.sources.tables import new_work_dir, write_and_reload

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(spark: SparkSession, sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1),
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Size and target of each source, from ``sizes`` (source, size).

    Sources in the order of their names, null last, take the weights in turn. ``share`` times
    the whole size is dealt out by weight. A target stops at ``most`` times its source's size,
    and what is left over is dealt out again among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    ranked = with_running_totals(spark, totals, ["unnamed", "source"], "source_size")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("row_index") % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", weight.cast("double").alias("weight"))
    ranked = write_and_reload(spark, ranked, new_work_dir(spark, "sources"))

    cap = most * F.col("source_size")
    total = share * float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    full, level = -1, 0.0
    while True:
        above = F.lit(level) * F.col("weight") >= cap
        row = ranked.agg(
            F.count_if(above).alias("full"),
            F.sum(F.when(above, cap).otherwise(0)).alias("used"),
            F.sum(F.when(above, 0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (total - row["used"]) / row["open"]
    return ranked.select("source", "source_size", F.least(cap, F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to each document.

    ``copies`` says how often the mix takes the document: up to the rate rounded up. A null text
    has no words. Documents of a source without any word are not taken. Equal rows are taken
    alike. Columns of these names are replaced. ``targets`` are passed to ``source_targets``.
    """
    added = ["size", "source_size", "target", "copies"]
    docs, back = set_aside(docs, ["doc_id", "text", "source"], added)
    sized = docs.select("*", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    goals = source_targets(spark, sized.select("source", "size"), **targets).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    copies = F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")
    joined = sized.join(goals, F.col("source").eqNullSafe(F.col("_source")))
    return back(joined.withColumn("copies", copies.cast("int")))


def take_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, without the columns that ``mix_sources`` added."""
    mixed, back = set_aside(mixed.drop("size", "source_size", "target"), ["copies"])
    repeated = mixed.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return back(repeated).drop("copies")
