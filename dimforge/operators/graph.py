"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.tables import new_work_dir, write_and_reload


def connected_components(spark: SparkSession, edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node that has an edge to another one, with the smallest node of its component.

    Returns ``node`` and ``component``. Edges have no direction; loops and edges with a null end
    are ignored. Every round points nodes at the smallest node they know of, alternately from
    their larger and their smaller neighbours, which shortens a chain by half or more. Rounds go
    on until nothing moves, so components of any diameter are complete. Each round is written
    to a table of its own, so a lost executor costs one round at most.
    """
    base = new_work_dir(spark, "components")

    def settle(df: DataFrame, name: str) -> DataFrame:
        return write_and_reload(spark, df.where("hi > lo").distinct(), f"{base}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())

    links = settle(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()), "start")
    before, turn = None, 0
    while (now := state(links)) != before:
        before, turn = now, turn + 1
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        larger = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = settle(larger, f"larger-{turn}")
        least = links.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = links.join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = settle(smaller.unionByName(least.select("hi", F.col("m").alias("lo"))), f"smaller-{turn}")
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
