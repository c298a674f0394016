"""Landing-record operators: copies, latest record per key, incremental batches.

Landing tables are append-only and may hold the same record several times (same
record id, identical rows). Reductions here use aggregates (``max_by``) rather than a
sort per key, so Spark combines map-side and one hot key never has to be sorted in a
single task.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.runtime import instant_literal, watermark_threshold
from dimforge.specs import EMITTED_AT, RECORD_ID, VISIBLE_AT

# Order that picks the latest record of a key: emission time, then visibility time,
# then record id; NULL emission times sort lowest.
LATEST_ORDER = (EMITTED_AT, VISIBLE_AT, RECORD_ID)


# Column that names the folder of a record in a table kept by day.
DAY = "_day"


def by_day(df: DataFrame, day: Column) -> DataFrame:
    """The rows with their ``_day``, laid out for writing one folder a day: a day gets few files, and
    one with many rows still gets several tasks. Ranges would do that, too, but work out all rows
    once more to find their bounds."""
    return df.withColumn(DAY, day).hint("rebalance", DAY)


def run_day(moment: str) -> Column:
    """Day of the midnight run that first sees a record visible at ``moment``."""
    return F.date_add(F.to_date(F.col(moment) - F.expr("INTERVAL 1 MICROSECOND")), 1)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per landed record: copies share a record id and are identical."""
    return df.dropDuplicates([RECORD_ID])


def latest_per_key(
    df: DataFrame, key: str, order=LATEST_ORDER, keep_null_keys: bool = False, within: tuple[str, ...] = ()
) -> DataFrame:
    """The latest record of each non-NULL key by ``order`` (NULLs lowest), for each value of the
    columns ``within``.

    With ``keep_null_keys`` every record with a NULL key is kept as its own row
    (copies counted once): such records are grouped by their record id instead, so
    one aggregate (one shuffle) serves both.
    """
    cols = df.columns
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    source = df if keep_null_keys else df.where(F.col(key).isNotNull())
    groups = [F.col(c) for c in (*within, key)]
    if keep_null_keys:
        groups.append(F.when(F.col(key).isNull(), F.col(RECORD_ID)).alias("_null_key_record"))
    return source.groupBy(*groups).agg(F.max_by(payload, ordering).alias("_latest")).select("_latest.*")


def incremental_batch(landing: DataFrame, run_instant, watermark: datetime | None) -> DataFrame:
    """Rows a run at ``T`` must process: visible by ``T``, with an emission time, and
    (when a watermark applies) emitted after it.

    The comparison is written on the bare emission column so the filter reaches the
    Parquet scan as a pushed predicate.
    """
    batch = landing.where((F.col(VISIBLE_AT) <= run_instant) & F.col(EMITTED_AT).isNotNull())
    if watermark is not None:
        batch = batch.where(F.col(EMITTED_AT) > instant_literal(watermark_threshold(watermark)))
    return batch


def records_by_run(landing: DataFrame, first: date, last: date, watermark: datetime) -> DataFrame:
    """The batches of the midnight runs from ``first`` to ``last``, each record with its run's ``_day``.

    The first run takes what was emitted after ``watermark``, every other one what was emitted after
    the run before it. A record that is visible before its emission time is in several batches."""
    start = F.lit(datetime.combine(first, time(), timezone.utc).isoformat()).cast("timestamp")
    head = incremental_batch(landing, start, watermark).withColumn(DAY, F.lit(first))
    rest = (
        landing.where(F.col(VISIBLE_AT).isNotNull() & F.col(EMITTED_AT).isNotNull())
        .withColumn("_from", F.greatest(run_day(VISIBLE_AT), F.lit(first + timedelta(days=1))))
        .withColumn("_to", F.least(run_day(EMITTED_AT), F.lit(last)))
        .where("_from <= _to")
        .withColumn(DAY, F.explode(F.sequence("_from", "_to")))
    )
    return head.unionByName(rest.drop("_from", "_to"))
