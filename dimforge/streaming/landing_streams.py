"""Structured Streaming jobs over the landing tables.

* a deduplicated copy of each landing table (stateful ``dropDuplicates`` on the
  record id, file sink: exactly-once, append-only, restartable);
* hourly record volumes by emission time and a running employer headcount: each a
  deduplicating stateful aggregation written as complete snapshots per micro-batch;
* a validating quarantine that routes each new record to a clean or a quarantine
  output with its reasons.

Distinct counts are not mergeable across micro-batches, so each is expressed as a
streaming ``dropDuplicates`` on (group, value) followed by a streaming count; the
state store holds the seen pairs, and a restart from the checkpoint neither loses
nor double-counts records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.landing_reports import landing_reasons
from dimforge.sources.tables import (
    ensure_utc,
    list_children,
    new_work_dir,
    read_marker,
    read_units,
    write_once,
)
from dimforge.specs import CLIENTS, EMITTED_AT, EMPLOYEES, RECORD_ID, VISIBLE_AT
from dimforge.streaming.dimension_stream import landing_stream

# Records visible more than this long after emission are left out of hourly volumes.
LATE_LIMIT = "INTERVAL 7 DAYS"


def _run_available(stream_writer) -> None:
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()


def dedup_stream(spark: SparkSession, data_dir: str, table: str, out_dir: str) -> DataFrame:
    """Stream ``table`` into ``out_dir/data`` holding every record id once, all columns."""
    src = landing_stream(spark, data_dir, table)
    writer = (
        src.dropDuplicates([RECORD_ID]).writeStream.format("parquet")
        .option("path", f"{out_dir}/data").option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
    )
    _run_available(writer)
    return spark.read.schema(src.schema).parquet(f"{out_dir}/data")


def landing_stream_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean copies of both landing tables; returns the client copy."""
    out_dir = out_dir or new_work_dir(spark, "landing_dedup")
    clients = dedup_stream(spark, data_dir, CLIENTS.landing_table, f"{out_dir}/client")
    dedup_stream(spark, data_dir, EMPLOYEES.landing_table, f"{out_dir}/employee")
    return clients


def _snapshot_sink(spark: SparkSession, base: str):
    """foreachBatch handler writing each complete-mode snapshot once per batch id."""
    def handle(df: DataFrame, batch_id: int) -> None:
        write_once(spark, df, base, f"batch={batch_id:012d}")
    return handle


def latest_snapshot(spark: SparkSession, base: str, schema) -> DataFrame:
    """The snapshot of the highest committed batch id (empty when none)."""
    for name in reversed(list_children(spark, base)):
        m = read_marker(spark, f"{base}/{name}")
        if m is not None:
            return spark.read.schema(schema).parquet(m["path"])
    return spark.createDataFrame([], schema)


def _counted(stream: DataFrame, group: list[str], distinct_on: list[str], out: str, base: str, spark: SparkSession, extra=()):
    """Streaming count of distinct ``distinct_on`` per ``group`` as complete snapshots."""
    agg = stream.dropDuplicates(group + distinct_on).groupBy(*group).agg(F.count("*").alias(out), *extra)
    _run_available(
        agg.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(spark, f"{base}/snapshots"))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    return latest_snapshot(spark, f"{base}/snapshots", agg.schema)


def landing_hourly_volume_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly records and distinct keys per landing table by emission hour (UTC)."""
    ensure_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "hourly_volume")
    parts = []
    for spec in (CLIENTS, EMPLOYEES):
        src = landing_stream(spark, data_dir, spec.landing_table)
        rows = src.where(
            F.col(EMITTED_AT).isNotNull() & (F.col(VISIBLE_AT) <= F.col(EMITTED_AT) + F.expr(LATE_LIMIT))
        ).select(
            F.window(EMITTED_AT, "1 hour").start.alias("window_start"), RECORD_ID, F.col(spec.landing_key).alias("_key")
        )
        base = f"{out_dir}/{spec.name}"
        records = _counted(rows, ["window_start"], [RECORD_ID], "records", f"{base}/records", spark)
        keys = _counted(rows.where(F.col("_key").isNotNull()), ["window_start"], ["_key"], "distinct_keys", f"{base}/keys", spark)
        parts.append(
            records.join(keys, "window_start", "left").select(
                F.lit(spec.name).alias("entity"), "window_start", "records",
                F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
            )
        )
    return parts[0].unionByName(parts[1])


def client_headcount_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of distinct employees and records sent per employer (as sent)."""
    out_dir = out_dir or new_work_dir(spark, "headcount_stream")
    src = landing_stream(spark, data_dir, EMPLOYEES.landing_table).select("clientid", "clientemployeeid", RECORD_ID, VISIBLE_AT)
    records = _counted(src, ["clientid"], [RECORD_ID], "records", f"{out_dir}/records", spark,
                       extra=(F.max(VISIBLE_AT).alias("last_seen"),))
    employees = _counted(src.where(F.col("clientemployeeid").isNotNull()), ["clientid"], ["clientemployeeid"],
                         "employees", f"{out_dir}/employees", spark)
    return records.join(employees, records["clientid"].eqNullSafe(employees["clientid"]), "left").select(
        records["clientid"], F.coalesce(employees["employees"], F.lit(0)).cast("bigint").alias("employees"),
        "records", "last_seen",
    )


def landing_stream_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate client records as they stream in: each record id once, good records to
    a clean output, bad ones with their reasons to quarantine; returns the quarantine."""
    out_dir = out_dir or new_work_dir(spark, "landing_quarantine")
    src = landing_stream(spark, data_dir, CLIENTS.landing_table)
    checked = src.dropDuplicates([RECORD_ID]).withColumn("_reasons", landing_reasons(CLIENTS))

    def route(df: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:012d}"
        write_once(spark, df.where(F.size("_reasons") == 0).drop("_reasons"), f"{out_dir}/clean", name)
        write_once(
            spark, df.where(F.size("_reasons") > 0).select(RECORD_ID, "clientid", F.col("_reasons").alias("reasons")),
            f"{out_dir}/quarantine", name,
        )

    _run_available(checked.writeStream.foreachBatch(route).option("checkpointLocation", f"{out_dir}/checkpoint"))
    return read_units(spark, f"{out_dir}/quarantine", "_airbyte_ab_id string, clientid string, reasons array<string>")
