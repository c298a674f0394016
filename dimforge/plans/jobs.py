"""Named dimension jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir, ...)``, reads the tables it needs from
``data_dir`` (``<name>.parquet``), replaces its output tables under ``out_dir`` (a fresh
folder under ``spark.checkpoint.dir`` by default) and returns the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.runtime import RunTime
from dimforge.operators.contracts import enforce_schema
from dimforge.operators.scd import (
    delete_insert,
    expirations,
    merge_upsert,
    new_versions,
    refreshes,
    touched_versions,
)
from dimforge.plans.load import LoadOptions, high_watermark, run_load
from dimforge.plans.stage import stage_for_run
from dimforge.sources.tables import (
    LastingTable,
    ensure_utc,
    new_work_dir,
    read_dimension,
    read_landing,
    read_table,
)
from dimforge.specs import CLIENTS, EMPLOYEES, DimensionSpec

DEFAULT_RUN = "2024-02-01T00:00:00Z"
NEXT_RUN = "2024-02-02T00:00:00Z"
FIRST_LOAD_RUN = "2024-04-01T00:00:00Z"


def _clients_landing(spark, data_dir, spec: DimensionSpec):
    return read_table(spark, data_dir, CLIENTS.landing_table) if spec.lookup_parent else None


def build_stage_frame(spark: SparkSession, data_dir: str, spec: DimensionSpec, run_ts=DEFAULT_RUN, extra=None) -> DataFrame:
    """Lazy stage at ``T`` against the stored dimension's watermark."""
    ensure_utc(spark)
    rt = RunTime.of(run_ts)
    dim = read_dimension(spark, data_dir, spec)
    wm = high_watermark(dim)
    df = stage_for_run(read_landing(spark, data_dir, spec), spec, rt, wm, _clients_landing(spark, data_dir, spec), extra)
    return df


def stage_job(spark: SparkSession, data_dir: str, spec: DimensionSpec, run_ts=DEFAULT_RUN, out_dir: str | None = None) -> DataFrame:
    """Build and contract-check one run's stage, and replace the stage table with it."""
    out_dir = out_dir or new_work_dir(spark, f"{spec.name}_stage")
    df = enforce_schema(build_stage_frame(spark, data_dir, spec, run_ts), spec.contract)
    return LastingTable(spark, f"{out_dir}/stage").replace(df)


def changeset_job(
    spark: SparkSession, data_dir: str, spec: DimensionSpec, which: str, run_ts=DEFAULT_RUN, out_dir: str | None = None
) -> DataFrame:
    """One change set ('new_versions', 'refreshes' or 'expirations') of a run at ``T``."""
    out_dir = out_dir or new_work_dir(spark, f"{spec.name}_{which}")
    rt = RunTime.of(run_ts)
    stage = stage_job(spark, data_dir, spec, run_ts, out_dir)
    dim = read_dimension(spark, data_dir, spec)
    versions = touched_versions(stage, dim, spec, stage.count())
    if which == "new_versions":
        df = new_versions(stage, versions, spec)
    elif which == "refreshes":
        df = refreshes(stage, versions, spec, rt)
    elif which == "expirations":
        df = expirations(stage, versions, spec, rt)
    else:
        raise ValueError(which)
    return LastingTable(spark, f"{out_dir}/{which}").replace(df)


def dimension_load_job(
    spark: SparkSession,
    data_dir: str,
    spec: DimensionSpec,
    run_ts=DEFAULT_RUN,
    out_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
    extra=None,
):
    """One whole incremental load; returns the :class:`LoadOutcome`."""
    ensure_utc(spark)
    out_dir = out_dir or new_work_dir(spark, f"{spec.name}_load")
    dim = read_dimension(spark, data_dir, spec)
    return run_load(
        spark, spec, read_landing(spark, data_dir, spec), dim, run_ts, out_dir,
        _clients_landing(spark, data_dir, spec), options, extra=extra,
    )


def first_load_job(spark: SparkSession, data_dir: str, spec: DimensionSpec, run_ts=FIRST_LOAD_RUN, out_dir: str | None = None):
    """Initial load when no dimension exists: every visible record becomes a version."""
    ensure_utc(spark)
    out_dir = out_dir or new_work_dir(spark, f"{spec.name}_first_load")
    return run_load(
        spark, spec, read_landing(spark, data_dir, spec), None, run_ts, out_dir, _clients_landing(spark, data_dir, spec)
    )


def stage_upsert_job(
    spark: SparkSession, data_dir: str, spec: DimensionSpec, first_run=DEFAULT_RUN, second_run=NEXT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the second run's stage into the first run's stage table on the stage key."""
    out_dir = out_dir or new_work_dir(spark, f"{spec.name}_stage_upsert")
    previous = stage_job(spark, data_dir, spec, first_run, f"{out_dir}/previous")
    batch = stage_job(spark, data_dir, spec, second_run, f"{out_dir}/batch")
    merged = delete_insert(previous, batch, list(spec.stage_upsert_keys))
    return LastingTable(spark, f"{out_dir}/stage").replace(merged)


# ---- clients -------------------------------------------------------------------------

def clients_stage(spark, data_dir, run_ts=DEFAULT_RUN):
    return stage_job(spark, data_dir, CLIENTS, run_ts)


def clients_new_versions(spark, data_dir, run_ts=DEFAULT_RUN):
    return changeset_job(spark, data_dir, CLIENTS, "new_versions", run_ts)


def clients_refreshes(spark, data_dir, run_ts=DEFAULT_RUN):
    return changeset_job(spark, data_dir, CLIENTS, "refreshes", run_ts)


def clients_expirations(spark, data_dir, run_ts=DEFAULT_RUN):
    return changeset_job(spark, data_dir, CLIENTS, "expirations", run_ts)


def clients_dimension_load(spark, data_dir, run_ts=DEFAULT_RUN):
    return dimension_load_job(spark, data_dir, CLIENTS, run_ts).dimension


def clients_first_load(spark, data_dir, run_ts=FIRST_LOAD_RUN):
    return first_load_job(spark, data_dir, CLIENTS, run_ts).dimension


def clients_load_by_version_id(spark, data_dir, run_ts=DEFAULT_RUN):
    return dimension_load_job(spark, data_dir, CLIENTS, run_ts, options=LoadOptions(merge_on="id")).dimension


def clients_stage_upsert(spark, data_dir):
    return stage_upsert_job(spark, data_dir, CLIENTS)


# ---- employees -----------------------------------------------------------------------

def employees_stage(spark, data_dir, run_ts=DEFAULT_RUN):
    return stage_job(spark, data_dir, EMPLOYEES, run_ts)


def employees_new_versions(spark, data_dir, run_ts=DEFAULT_RUN):
    return changeset_job(spark, data_dir, EMPLOYEES, "new_versions", run_ts)


def employees_refreshes(spark, data_dir, run_ts=DEFAULT_RUN):
    return changeset_job(spark, data_dir, EMPLOYEES, "refreshes", run_ts)


def employees_expirations(spark, data_dir, run_ts=DEFAULT_RUN):
    return changeset_job(spark, data_dir, EMPLOYEES, "expirations", run_ts)


def employees_dimension_load(spark, data_dir, run_ts=DEFAULT_RUN):
    return dimension_load_job(spark, data_dir, EMPLOYEES, run_ts).dimension


def employees_first_load(spark, data_dir, run_ts=FIRST_LOAD_RUN):
    return first_load_job(spark, data_dir, EMPLOYEES, run_ts).dimension


def employees_load_by_version_id(spark, data_dir, run_ts=DEFAULT_RUN):
    return dimension_load_job(spark, data_dir, EMPLOYEES, run_ts, options=LoadOptions(merge_on="id")).dimension


def employees_stage_upsert(spark, data_dir):
    return stage_upsert_job(spark, data_dir, EMPLOYEES)


# ---- merges and evolution ------------------------------------------------------------

def dimension_merge_upsert(spark, data_dir, run_ts=DEFAULT_RUN):
    """Merge one run's refreshes and expirations into the client dimension on the
    fingerprint; fails when two batch rows share a fingerprint."""
    out_dir = new_work_dir(spark, "client_merge_upsert")
    refresh = changeset_job(spark, data_dir, CLIENTS, "refreshes", run_ts, f"{out_dir}/r")
    expire = changeset_job(spark, data_dir, CLIENTS, "expirations", run_ts, f"{out_dir}/e")
    batch = refresh.unionByName(expire)
    merged = merge_upsert(read_dimension(spark, data_dir, CLIENTS), batch, ["hash_column"])
    return LastingTable(spark, f"{out_dir}/dimension").replace(merged)


def dimension_add_column(spark, data_dir, run_ts=DEFAULT_RUN):
    """Client load where the contract gains ``client_plan`` (the staged plan id): old
    rows and expiries get NULL, new versions and refreshes carry the value."""
    extra = {"client_plan": F.col("planid").cast("string")}
    return dimension_load_job(spark, data_dir, CLIENTS, run_ts, extra=extra).dimension
