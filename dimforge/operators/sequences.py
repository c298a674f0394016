"""Consecutive records of a key without putting a key's whole history in one task.

A window partitioned by the business key sends every record of a key to one task, so
one key holding a large share of the rows becomes one long task. Here the rows are
range-partitioned on (key, order) and written with the number of their range. A window
per range and key then does the work, except for what a key's records in earlier ranges
add. Only the last key of a range can go on in the next one, so one record per range is
gathered for that, and what is broadcast depends on the number of ranges alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.sources.tables import new_work_dir, write_and_reload

PREV = "prev_"
HAS_PREV = "has_prev"


def in_ranges(
    df: DataFrame, key: str, order: list[str], partitions: int | None = None, keep_null_keys: bool = False
) -> DataFrame:
    """The rows with a non-NULL key, written in order with the number of their range (``_range``).
    With ``keep_null_keys`` the others are there, too."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df if keep_null_keys else df.where(F.col(key).isNotNull())
    ranged = rows.repartitionByRange(n, key, *order)
    return write_and_reload(spark, ranged.withColumn("_range", F.spark_partition_id()), new_work_dir(spark, "ranges"))


def with_previous(df: DataFrame, key: str, order: list[str], cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols`` (the values of the previous record of the
    same key by ``order``, NULL on a key's first record) and ``has_prev``.
    Rows with a NULL key are left out."""
    return previous_in_ranges(in_ranges(df, key, order, partitions), key, order, cols).drop("_range")


def previous_in_ranges(rows: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """:func:`with_previous` on rows from :func:`in_ranges`."""
    values = F.struct(*cols)
    last = F.max(F.struct(F.col(key).alias("key"), F.struct(*order).alias("place"), values.alias("values")))
    before = rows.groupBy("_range").agg(last.alias("_last")).select(
        "_range", F.lag("_last").over(Window.orderBy("_range")).alias("_before")
    )
    inside = F.lag(values).over(Window.partitionBy("_range", key).orderBy(*order))
    carried = F.when(F.col("_before.key") == F.col(key), F.col("_before.values"))
    found = rows.withColumn("_inside", inside).join(F.broadcast(before), "_range").withColumn(
        "_previous", F.coalesce("_inside", carried)
    )
    return found.select(
        *rows.columns,
        *[F.col("_previous").getField(c).alias(PREV + c) for c in cols],
        F.col("_previous").isNotNull().alias(HAS_PREV),
    )


def running_in_ranges(rows: DataFrame, key: str, order: list[str], **totals: str) -> DataFrame:
    """Replace each column that ``totals`` names by its running ``sum``, ``max`` or ``min`` over the records of
    each key up to this one, on rows from :func:`in_ranges`. Columns of one call share its passes over the rows."""
    total = {"sum": F.sum, "max": F.max, "min": F.min}
    joined = {"sum": lambda a, b: a + F.coalesce(b, F.lit(0)), "max": F.greatest, "min": F.least}
    ends = rows.groupBy("_range").agg(F.max(key).alias("_last"))
    tails = rows.join(F.broadcast(ends), "_range").where(F.col(key).eqNullSafe(F.col("_last")))
    tails = tails.groupBy("_range", "_last").agg(*[total[how](c).alias(c) for c, how in totals.items()])
    earlier = Window.partitionBy("_last").orderBy("_range")
    so_far = tails.select("_range", "_last", *[total[how](c).over(earlier).alias(c) for c, how in totals.items()])
    before = so_far.select("_range", F.lag(F.struct("_last", *totals)).over(Window.orderBy("_range")).alias("_before"))
    inside = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumns({f"_inside_{c}": total[how](c).over(inside) for c, how in totals.items()})

    def value(c: str) -> Column:
        carried = F.when(F.col("_before._last") == F.col(key), F.col("_before").getField(c))
        return joined[totals[c]](F.col(f"_inside_{c}"), carried).alias(c)

    return found.join(F.broadcast(before), "_range").select(*[value(c) if c in totals else c for c in rows.columns])
