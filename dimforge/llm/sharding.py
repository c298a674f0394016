"""Contiguous shards of near-equal byte size from global prefix sums.

Rows are put in a global order by range partitioning. Each partition's totals give the
bytes and rows that lie before it, and a running sum inside the partition adds the rest.
No task sees more than its partition, and only one row per partition is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.columns import set_aside
from dimforge.sources.tables import new_work_dir, write_and_reload


def with_running_totals(spark: SparkSession, df: DataFrame, order: list[str], amount: str) -> DataFrame:
    """Add ``row_index`` (from 0) and ``amount_before``, the sum of ``amount`` over all earlier rows.

    Nulls come first. Equal rows are told apart by their place in the input, so a value that
    fills a large part of the table is spread over several partitions.
    """
    ranged = (
        df.withColumn("_place", F.monotonically_increasing_id())
        .repartitionByRange(*order, "_place")
        .withColumn("_part", F.spark_partition_id())
    )
    ranged = write_and_reload(spark, ranged, new_work_dir(spark, "ranges"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum(amount).alias("_sum")).select(
        "_part",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"),
    )
    inside = Window.partitionBy("_part").orderBy(*order, "_place")
    running = ranged.select(
        "*",
        (F.row_number().over(inside) - 1).alias("_row"),
        (F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(amount)).alias("_before"),
    )
    return running.join(F.broadcast(parts), "_part").select(
        *df.columns,
        (F.col("_rows") + F.col("_row")).cast("long").alias("row_index"),
        (F.col("_sum") + F.col("_before")).cast("long").alias("amount_before"),
    )


def balanced_shards(spark: SparkSession, df: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0.

    ``df`` should be narrow; ``size`` must be positive. The order is cut at equal shares of the
    total size, and a row belongs to the shard in which its middle lies. Shards therefore differ
    by at most one row's size; a row larger than a share can leave a neighbouring shard empty.
    Columns of these names are replaced.
    """
    df, back = set_aside(df, [*order, size], ["shard", "slot"])
    placed = with_running_totals(spark, df, order, size)
    total = df.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    middle = 2 * F.col("amount_before") + F.col(size)
    sharded = placed.withColumn("shard", F.floor(middle / F.lit(max(2 * total, 1)) * shards).cast("int"))
    starts = sharded.groupBy("shard").agg(F.min("row_index").alias("_start"))
    return back(sharded.join(F.broadcast(starts), "shard").withColumn("slot", F.col("row_index") - F.col("_start")))
