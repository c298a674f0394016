"""A stream that holds employee records back until their employer has landed.

A load stores an employee without an employer when the employer's first record is still on its way,
and only a later resend mends it. Here such records wait. Each micro-batch leaves two tables: when
each employer was first seen, and every record that waited or arrived, released or still waiting. The
next one starts from exactly these, so a batch that is run again after a failure gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.joins import DEFAULT_LIMITS, JoinLimits, skew_safe_left_join
from dimforge.sources.tables import ensure_utc, list_children, new_work_dir, read_marker, read_units, write_once
from dimforge.specs import CLIENTS, EMPLOYEES, RECORD_ID, VISIBLE_AT
from dimforge.streaming.dimension_stream import landing_stream

ARRIVALS = f"{RECORD_ID} string, clientemployeeid string, sent_clientid string, arrived timestamp"
RECORDS = f"{ARRIVALS}, outcome string, released_at timestamp, waiting boolean"
EMPLOYERS = "sent_clientid string, first_seen timestamp, last_seen timestamp"
END = "batch=end"


class EmployerWait:
    """State of one stream under ``home``; ``longest`` is the most days that a record waits."""

    def __init__(self, spark: SparkSession, home: str, longest: int = 30, limits: JoinLimits = DEFAULT_LIMITS):
        self.spark, self.home, self.limits = spark, home, limits
        self.deadline = F.col("arrived") + F.make_dt_interval(days=F.lit(longest))

    def _state(self, table: str, batch_id: int, schema: str) -> DataFrame:
        done = read_marker(self.spark, f"{self.home}/{table}/batch={batch_id:012d}")
        return self.spark.createDataFrame([], schema) if done is None else self.spark.read.schema(schema).parquet(done["path"])

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of both landing tables and release what has stopped waiting."""
        batch.persist()
        name, is_client = f"batch={batch_id:012d}", F.col(RECORD_ID).isNull()
        seen = batch.where(is_client).select("sent_clientid", F.col("arrived").alias("first_seen"), F.col("arrived").alias("last_seen"))
        employers = self._state("employers", batch_id - 1, EMPLOYERS).unionByName(seen).groupBy("sent_clientid").agg(
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
        )
        write_once(self.spark, employers, f"{self.home}/employers", name)
        employers = self._state("employers", batch_id, EMPLOYERS)
        # Employers arrive in time order: what has not come by the latest one seen never came before it.
        now = employers.agg(F.max("last_seen").alias("now"))

        waiting = self._state("records", batch_id - 1, RECORDS).where("waiting").select(*batch.columns)
        known = employers.where(F.col("sent_clientid").isNotNull()).select("sent_clientid", "first_seen")
        found = skew_safe_left_join(waiting.unionByName(batch.where(~is_client)), known, "sent_clientid", self.limits)
        in_time = F.col("first_seen") <= self.deadline
        outcome = F.when(in_time, "resolved").when(F.col("first_seen").isNotNull() | (F.col("now") > self.deadline), "orphan")
        released = found.crossJoin(F.broadcast(now)).withColumn("outcome", outcome).select(
            *batch.columns, "outcome",
            F.when(F.col("outcome") == "resolved", F.greatest("arrived", "first_seen")).when(F.col("outcome") == "orphan", self.deadline).alias("released_at"),
            F.col("outcome").isNull().alias("waiting"),
        )
        write_once(self.spark, released, f"{self.home}/records", name, folders_by=("waiting",))
        batch.unpersist()

    def run(self, data_dir: str, max_files_per_trigger: int | None = None) -> None:
        """Take in all files that have arrived since the last call."""
        if read_marker(self.spark, f"{self.home}/records/{END}") is not None:
            return
        records, clients = (landing_stream(self.spark, data_dir, s.landing_table, max_files_per_trigger) for s in (EMPLOYEES, CLIENTS))
        arrivals = records.select(
            RECORD_ID, "clientemployeeid", F.col("clientid").alias("sent_clientid"), F.col(VISIBLE_AT).alias("arrived")
        ).dropDuplicates([RECORD_ID])
        none = F.lit(None).cast("string")
        events = arrivals.unionByName(clients.select(
            none.alias(RECORD_ID), none.alias("clientemployeeid"), F.col("clientid").alias("sent_clientid"), F.col(VISIBLE_AT).alias("arrived")
        ))
        writer = events.writeStream.foreachBatch(self.handle).option("checkpointLocation", f"{self.home}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def end(self) -> None:
        """Declare the input complete: whatever waits is released as an orphan, and later calls take in nothing."""
        batches = [n for n in list_children(self.spark, f"{self.home}/records") if n != END]
        last = self._state("records", int(batches[-1].split("=")[1]), RECORDS) if batches else self.spark.createDataFrame([], RECORDS)
        rest = last.where("waiting").withColumns({"outcome": F.lit("orphan"), "released_at": self.deadline, "waiting": F.lit(False)})
        write_once(self.spark, rest, f"{self.home}/records", END, folders_by=("waiting",))

    def released(self) -> DataFrame:
        """Every record released so far, with its employer if that landed in time."""
        return read_units(self.spark, f"{self.home}/records", RECORDS).where("NOT waiting").select(
            RECORD_ID, "clientemployeeid", "sent_clientid", F.when(F.col("outcome") == "resolved", F.col("sent_clientid")).alias("clientid"),
            "outcome", "released_at",
        )


def employees_stream_await_employer(spark: SparkSession, data_dir: str, home: str | None = None, longest: int = 30) -> DataFrame:
    """Each employee record once, released when its employer has landed or after ``longest`` days without."""
    ensure_utc(spark)
    stream = EmployerWait(spark, home or new_work_dir(spark, "employer_wait"), longest)
    stream.run(data_dir)
    stream.end()
    return stream.released()
