"""Maintain a dimension from a landing table read as a stream.

Each micro-batch is written once to a durable inbox (keyed by batch id, so a replayed
batch is not stored twice), then every scheduled day whose window ``(T - 1 day, T]``
is complete (the stream has seen a record visible after ``T``) is loaded in order
as one load at run time ``T``, with the previously written dimension as state. Each
day's dimension is published by a commit marker, so a restart skips finished days
and redoes a partly written one. Unlike the watermark-driven nightly schedule, a
record that becomes visible late still lands in the day it became visible.

Spark's stream checkpoint records which input files were consumed; the inbox and
day markers make the output idempotent on top of ``foreachBatch``'s at-least-once
delivery.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.runtime import RunTime, daily_schedule
from dimforge.operators.records import DAY, by_day, run_day
from dimforge.plans.load import LoadOptions
from dimforge.plans.schedule import SCHEDULE_FIRST, SCHEDULE_LAST, run_schedule
from dimforge.plans.stage import AddedColumn
from dimforge.sources.tables import (
    ensure_utc,
    is_folder,
    new_work_dir,
    read_dimension,
    read_table,
    read_units,
    table_path,
    write_once,
)
from dimforge.specs import CLIENTS, EMITTED_AT, EMPLOYEES, VISIBLE_AT, DimensionSpec


def landing_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table of ``data_dir`` read as a file stream: new files are new input.

    ``<table>.parquet`` may be a folder that the ingestion tool keeps appending files
    to, or a single file (then its folder is watched for that file name)."""
    path = table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


class DailyBatches:
    """The records in the inbox of a stream: each belongs to the run of the day it became visible."""

    def __init__(self, inbox: DataFrame):
        self.inbox = inbox

    def ahead(self, runs: list[RunTime], _watermark) -> DataFrame:
        first, last = (F.lit(rt.instant.date()) for rt in (runs[0], runs[-1]))
        return self.inbox.where(F.col(DAY).between(first, last) & F.col(EMITTED_AT).isNotNull())

    def alone(self, _rt: RunTime, _watermark) -> None:
        return None


class DimensionStream:
    """State and handlers of one streaming dimension under ``state_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        spec: DimensionSpec,
        start_dim: DataFrame,
        state_dir: str,
        landing_schema,
        clients_landing: DataFrame | None = None,
        first=SCHEDULE_FIRST,
        last=SCHEDULE_LAST,
        options: LoadOptions = LoadOptions(write_changesets=False),
        before_commit=None,
        through=None,
        added: tuple[AddedColumn, ...] = (),
    ):
        self.spark = spark
        self.spec = spec
        self.start_dim = start_dim
        self.state_dir = state_dir
        self.schema = landing_schema
        self.clients_landing = clients_landing
        self.days = daily_schedule(first, last)
        self.options = options
        self.before_commit = before_commit
        self.through = through
        self.added = added
        self.stats: list[dict] = []
        self.dimension: DataFrame = start_dim

    @property
    def inbox_dir(self) -> str:
        return f"{self.state_dir}/{self.spec.name}/inbox"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.state_dir}/{self.spec.name}/checkpoint"

    def inbox(self) -> DataFrame:
        """Everything received, in a folder for each run that loads it."""
        schema = T.StructType([*self.schema.fields, T.StructField(DAY, T.DateType())])
        return read_units(self.spark, self.inbox_dir, schema)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # No run loads what was visible before the first one's day; one folder holds all of it.
        before = F.lit(self.days[0].instant.date() - timedelta(days=1))
        records = by_day(batch, F.greatest(run_day(VISIBLE_AT), before))
        write_once(self.spark, records, self.inbox_dir, f"batch={batch_id:012d}", (DAY,))
        self.advance(complete_only=True)

    def advance(self, complete_only: bool = True) -> DataFrame:
        """Load every uncommitted day that is complete (or, with ``complete_only``
        False, every remaining day), up to ``through`` when set."""
        ensure_utc(self.spark)
        inbox = self.inbox()
        days = self.days
        if self.through is not None:
            limit = RunTime.of(self.through).instant
            days = [d for d in days if d.instant <= limit]
        if complete_only:
            seen_us = inbox.agg(F.unix_micros(F.max(VISIBLE_AT))).collect()[0][0]
            if seen_us is None:
                return self.dimension
            days = [d for d in days if d.instant.timestamp() * 1_000_000 < seen_us]

        self.dimension, self.stats = run_schedule(
            self.spark, self.spec, DailyBatches(inbox), self.start_dim, days, self.state_dir, self.clients_landing,
            options=self.options, before_commit=self.before_commit, added=self.added,
        )
        return self.dimension

    def start(self, stream: DataFrame):
        return (
            stream.writeStream.foreachBatch(self.on_batch)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )

    def run(self, stream: DataFrame, input_complete: bool = False) -> DataFrame:
        """Consume everything available and load the days that the input has passed.

        Later days wait for their records, unless the caller knows that no more will come."""
        q = self.start(stream)
        q.awaitTermination()
        return self.advance(complete_only=not input_complete)


class StreamInterrupted(RuntimeError):
    """A stream stopped on purpose while a day was being written."""


def dimension_stream(
    spark: SparkSession,
    data_dir: str,
    spec: DimensionSpec,
    state_dir: str | None = None,
    through=None,
    before_commit=None,
    first=SCHEDULE_FIRST,
    last=SCHEDULE_LAST,
    input_complete: bool = False,
    added: tuple[AddedColumn, ...] = (),
) -> DimensionStream:
    """Run (or resume, given the same ``state_dir``) the dimension stream of ``spec``
    for the daily batches ending ``first`` to ``last``. Days after the latest record are
    loaded only if ``input_complete`` says that no records for them can still arrive. The
    contract gains each of the columns ``added`` with the batch that ends at its time."""
    ensure_utc(spark)
    state_dir = state_dir or new_work_dir(spark, f"{spec.name}_stream")
    clients_landing = read_table(spark, data_dir, CLIENTS.landing_table) if spec.lookup_parent else None
    source = landing_stream(spark, data_dir, spec.landing_table)
    ds = DimensionStream(
        spark, spec, read_dimension(spark, data_dir, spec), state_dir, source.schema, clients_landing,
        first=first, last=last, before_commit=before_commit, through=through,
        added=added,
    )
    ds.run(source, input_complete)
    return ds


def clients_dimension_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_stream(spark, data_dir, CLIENTS, input_complete=True).dimension


def employees_dimension_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_stream(spark, data_dir, EMPLOYEES, input_complete=True).dimension


EMPLOYEE_SALARY = AddedColumn("employee_salary", "salary_aibyte_transform", since="2024-03-01T00:00:00Z")


def employees_stream_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee stream through a change of its contract: from March 2024 on, versions also
    carry the salary as sent. Versions not written since then have none."""
    return dimension_stream(spark, data_dir, EMPLOYEES, input_complete=True, added=(EMPLOYEE_SALARY,)).dimension


def clients_stream_restart(
    spark: SparkSession, data_dir: str, stop_after="2024-02-15T00:00:00Z", first=SCHEDULE_FIRST, last=SCHEDULE_LAST
) -> DataFrame:
    """Interrupt the client stream while the day ending ``stop_after`` is being written (its
    output written, its commit not), restart it from its checkpoint and state up to that day,
    and restart it once more to the end. The final dimension equals an uninterrupted run: the
    partly written day is redone, and no day is skipped or applied twice."""
    state_dir = new_work_dir(spark, "client_stream_restart")
    interrupt_at = RunTime.of(stop_after).instant

    def interrupt(rt: RunTime):
        if rt.instant == interrupt_at:
            raise StreamInterrupted(rt.iso)

    days = {"first": first, "last": last, "input_complete": True}
    try:
        dimension_stream(spark, data_dir, CLIENTS, state_dir, before_commit=interrupt, **days)
    except (StreamInterrupted, StreamingQueryException) as stopped:
        if StreamInterrupted.__name__ not in f"{type(stopped).__name__} {stopped}":
            raise
    dimension_stream(spark, data_dir, CLIENTS, state_dir, through=stop_after, **days)
    return dimension_stream(spark, data_dir, CLIENTS, state_dir, **days).dimension
