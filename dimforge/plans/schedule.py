"""Nightly schedules: a sequence of loads, each reading the previous result.

The runs that are still to do are replayed in one pass, which writes what each of them changes to a folder
of its own under ``<state_dir>/<dimension>/run=<T>/replay=<id>`` (see :mod:`dimforge.plans.replay`). Then each
run gets a commit marker ``run=<T>/_commit-<id>`` holding its statistics and what makes up the dimension by
then. A restarted schedule resumes after the last committed run, so finished runs are not repeated and
what was written for others is redone in a fresh folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.runtime import RunTime, daily_schedule, watermark_threshold
from dimforge.operators.contracts import key_violations
from dimforge.operators.records import DAY, by_day, incremental_batch, records_by_run
from dimforge.plans.load import LoadOptions, StaleBatchError, high_watermark, parse_watermark, run_load
from dimforge.plans.replay import read_written, replay_runs
from dimforge.plans.stage import AddedColumn, StagedRuns, employer_index
from dimforge.sources.tables import (
    ensure_utc,
    new_work_dir,
    read_dimension,
    read_landing,
    read_marker,
    read_table,
    write_marker,
    write_table,
)
from dimforge.specs import CLIENTS, EMITTED_AT, EMPLOYEES, DimensionSpec

SCHEDULE_FIRST = "2024-01-02T00:00:00Z"
SCHEDULE_LAST = "2024-04-01T00:00:00Z"


def _run_dir(state_dir: str, spec: DimensionSpec, rt: RunTime) -> str:
    return f"{state_dir}/{spec.name}/run={rt.tag}"


def committed(spark: SparkSession, state_dir: str, spec: DimensionSpec, rt: RunTime) -> dict | None:
    return read_marker(spark, _run_dir(state_dir, spec, rt))


class NightlyBatches:
    """The landing records of midnight runs: each takes what was emitted after the dimension's watermark.

    Nearly every run moves the watermark to its own time. ``ahead`` gives the batches of all runs on
    that assumption, ``alone`` that of a run whose predecessor changed nothing."""

    def __init__(self, spark: SparkSession, landing: DataFrame):
        self.spark = spark
        self.landing = landing
        self.select: Callable[[RunTime, datetime], DataFrame] | None = None
        self.start: tuple[RunTime, datetime] | None = None

    def ahead(self, runs: list[RunTime], watermark: datetime) -> DataFrame:
        self.start = runs[0], watermark
        return records_by_run(self.landing, runs[0].instant.date(), runs[-1].instant.date(), watermark)

    def alone(self, rt: RunTime, watermark: datetime) -> DataFrame | None:
        """The batch of the run at ``rt``, or None if it is the one that ``ahead`` gave."""
        if (rt, watermark) == self.start or watermark_threshold(watermark) == rt.instant - timedelta(days=1):
            return None
        self.select = self.select or emitted_since(self.spark, self.landing)
        return self.select(rt, watermark)


def run_schedule(
    spark: SparkSession,
    spec: DimensionSpec,
    batches: NightlyBatches,
    start_dim: DataFrame,
    run_times: Iterable[RunTime],
    state_dir: str,
    clients_landing: DataFrame | None = None,
    options: LoadOptions = LoadOptions(write_changesets=False),
    before_commit: Callable[[RunTime], None] | None = None,
    added: tuple[AddedColumn, ...] = (),
) -> tuple[DataFrame, list[dict]]:
    """Apply one load per midnight in order; returns the last dimension and per-run stats.

    The stages of all runs still to do are built in one pass (see :class:`StagedRuns`) and merged into
    the dimension in another one (see :func:`replay_runs`), which starts anew where the contract gains a column.

    Committed runs are skipped (their stats come from the marker); ``before_commit``
    is called after a run's output is written and before it is committed. A run writes the
    columns in ``added`` that are in force by then, and each commit records the columns its
    dimension has, so a schedule can stop on either side of such a change. The ids of the starting
    dimension and of all staged rows are checked before the first run. Where one is missing or there
    twice, and for a run with a batch of its own, a load over the whole dimension checks the rows it writes.
    """
    ensure_utc(spark)
    run_times = list(run_times)
    parents = stages = None
    replayed = {}
    dim = start_dim
    watermark = None
    trusted = False
    stats = []

    def dimension_of(marker: dict) -> DataFrame:
        schema = T.StructType.fromJson(marker["schema"])
        if "written" in marker:
            return read_written(spark, schema, marker["written"])
        return spark.read.schema(schema).parquet(marker["path"])

    for i, rt in enumerate(run_times):
        marker = committed(spark, state_dir, spec, rt)
        if marker is not None:
            watermark = parse_watermark(marker["watermark_after"])
            trusted = True
            stats.append(marker)
            continue
        if stages is None:
            dim = dimension_of(stats[-1]) if stats else start_dim
            watermark = watermark or high_watermark(dim)
            parents = employer_index(clients_landing) if spec.lookup_parent else None
            stages = StagedRuns(spark, batches.ahead(run_times[i:], watermark), spec, parents, added, options.limits)
            new_ids = stages.have_new_ids(dim)
        run_dir = _run_dir(state_dir, spec, rt)
        records = batches.alone(rt, watermark)
        trusted = trusted or not any(key_violations(dim).first())
        outcome = None
        if records is None and trusted and new_ids and not options.write_changesets and options.merge_on == "hash_column":
            if rt not in replayed:
                dim = dimension_of(stats[-1]) if stats else start_dim
                columns = AddedColumn.in_force(added, rt).keys()
                alike = [later for later in run_times[i:] if AddedColumn.in_force(added, later).keys() == columns]
                replayed = replay_runs(spark, spec, dim, stages, alike, f"{run_dir}/replay={uuid.uuid4().hex[:12]}")
            info = replayed[rt]
            if info["staged"] and rt.load_local <= watermark:
                raise StaleBatchError(f"load stamp {rt.load_local} is not later than the watermark {watermark}")
            changed = info["inserted"] + info["refreshed"] + info["expired"]
            info["watermark_after"] = str(rt.load_local if changed else watermark)
        else:
            attempt = f"{run_dir}/attempt={uuid.uuid4().hex[:12]}"
            dim = dimension_of(stats[-1]) if stats else start_dim
            opts = LoadOptions(options.merge_on, options.write_changesets, trusted, options.limits)
            outcome = run_load(
                spark, spec, None, dim, rt, attempt, parents, opts, watermark=watermark, records=records,
                extra=AddedColumn.in_force(added, rt), staged=stages.stage(rt) if records is None else None,
                dim_rows=stats[-1]["total_rows"] if stats else None, new_ids=new_ids and records is None,
            )
            info = {**outcome.stats, "path": outcome.path, "schema": outcome.dimension.schema.jsonValue()}
            dim, replayed = outcome.dimension, {}
        info["dimension"] = spec.name
        if before_commit is not None:
            before_commit(rt)
        write_marker(spark, run_dir, info)
        if outcome is not None:
            outcome.release()
        watermark = parse_watermark(info["watermark_after"]) or watermark
        trusted = True
        stats.append(info)
    if parents is not None and parents is not clients_landing:
        parents.release()
    return dimension_of(stats[-1]) if stats else start_dim, stats


def daily_loads(
    spark: SparkSession,
    data_dir: str,
    spec: DimensionSpec,
    state_dir: str | None = None,
    first=SCHEDULE_FIRST,
    last=SCHEDULE_LAST,
) -> tuple[DataFrame, list[dict]]:
    """Replay the nightly incremental load at each midnight from ``first`` to ``last``."""
    ensure_utc(spark)
    state_dir = state_dir or new_work_dir(spark, f"{spec.name}_daily")
    clients_landing = read_table(spark, data_dir, CLIENTS.landing_table) if spec.lookup_parent else None
    return run_schedule(
        spark, spec, NightlyBatches(spark, read_landing(spark, data_dir, spec)), read_dimension(spark, data_dir, spec),
        daily_schedule(first, last), state_dir, clients_landing,
    )


def emitted_since(spark: SparkSession, landing: DataFrame) -> Callable[[RunTime, datetime], DataFrame]:
    """Selects each run's batch by its watermark from a copy of the landing table with a folder for
    each day of emission, so that a run opens the days after its watermark only."""
    path = new_work_dir(spark, "landing_by_day")
    write_table(by_day(landing.where(F.col(EMITTED_AT).isNotNull()), F.to_date(EMITTED_AT)), path, (DAY,))
    kept = spark.read.schema(T.StructType([*landing.schema.fields, T.StructField(DAY, T.DateType())])).parquet(path)

    def select(rt: RunTime, watermark: datetime) -> DataFrame:
        since = kept.where(F.col(DAY) >= F.lit(watermark_threshold(watermark).date())).drop(DAY)
        return incremental_batch(since, rt.instant_col(), watermark)

    return select


def clients_daily_loads(spark, data_dir, state_dir=None):
    return daily_loads(spark, data_dir, CLIENTS, state_dir)[0]


def employees_daily_loads(spark, data_dir, state_dir=None):
    return daily_loads(spark, data_dir, EMPLOYEES, state_dir)[0]


def summary_frame(spark: SparkSession, stats: list[dict]) -> DataFrame:
    rows = [
        (s["dimension"], s["run_time"], s["staged"], s["inserted"], s["refreshed"], s["expired"], s["current_rows"])
        for s in stats
    ]
    df = spark.createDataFrame(rows, "dimension string, run_time string, staged bigint, inserted bigint, refreshed bigint, expired bigint, current_rows bigint")
    return df.withColumn("run_time", F.col("run_time").cast("timestamp"))


def both_dimensions(fn):
    """Run ``fn(spec)`` for the client and the employee dimension concurrently: the
    two are independent (employees look up raw clients), so their Spark jobs can share
    the cluster. Returns the two results in that order."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = [pool.submit(fn, spec) for spec in (CLIENTS, EMPLOYEES)]
        return [f.result() for f in futures]


def load_change_summary(spark, data_dir, state_dir=None):
    """Per-run counts of the replayed client and employee schedules."""
    state_dir = state_dir or new_work_dir(spark, "daily_summary")
    (_, c), (_, e) = both_dimensions(lambda spec: daily_loads(spark, data_dir, spec, state_dir))
    return summary_frame(spark, c + e)


def dimensions_nightly_run(spark, data_dir, run_ts="2024-02-01T00:00:00Z", out_dir=None):
    """The nightly entry point: both loads at one fixed run time, with what each changed.

    The employee load looks up raw clients, not the client dimension, so the two are
    independent; each result is validated before it is written, and a failed check
    leaves that dimension in place.
    """
    from dimforge.plans.jobs import dimension_load_job

    ensure_utc(spark)
    rt = RunTime.of(run_ts)
    out_dir = out_dir or new_work_dir(spark, "nightly")
    rows = []
    results = both_dimensions(lambda spec: dimension_load_job(spark, data_dir, spec, rt, f"{out_dir}/{spec.name}").stats)
    for spec, s in zip((CLIENTS, EMPLOYEES), results):
        rows.append((spec.name, s["staged"], s["inserted"], s["refreshed"], s["expired"], s["total_rows"], s["current_rows"]))
    return spark.createDataFrame(
        rows,
        "dimension string, staged bigint, inserted bigint, refreshed bigint, expired bigint, total_rows bigint, current_rows bigint",
    )
