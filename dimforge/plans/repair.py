"""Repair of both dimensions from the landed source.

Loads look forward only: a record that arrived too late, a key whose versions were all closed or one
with several current versions stays wrong for good. A repair compares every key with its last landed
record and mends exactly the keys that differ.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.runtime import RunTime
from dimforge.operators.contracts import enforce_contract
from dimforge.operators.joins import DEFAULT_LIMITS, JoinLimits, skew_safe_left_join
from dimforge.plans.load import evolved_contract
from dimforge.plans.reconciliation import LAST_RUN
from dimforge.plans.schedule import both_dimensions
from dimforge.plans.stage import stage_for_run
from dimforge.sources.tables import (
    LastingTable, ensure_utc, new_work_dir, read_dimension, read_landing, read_table, write_and_reload, write_table,
)
from dimforge.specs import CLIENTS, DimensionSpec


def keys_to_repair(stage: DataFrame, dim: DataFrame, spec: DimensionSpec, limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """The rows of ``stage`` (one a key) that the dimension does not show as its only current version.

    ``_kept`` is the id of the current version that has the staged fingerprint already, of several
    the least, or NULL. A version stored without an employer that has landed since counts, too."""
    k, current = spec.dim_key, F.col("currentflag")
    staged = stage.where(F.col(k).isNotNull())
    hashes = staged.select(k, F.col("hash_column").alias("_landed"))
    versions = dim.where(F.col(k).isNotNull()).select(F.col(k), "id", "hash_column", "currentflag", F.col("clientid").isNull().alias("_orphan"))
    stored = skew_safe_left_join(versions, hashes, k, limits, how="inner").groupBy(k).agg(
        F.count_if(current).alias("_current"),
        F.min(F.when(current & (F.col("hash_column") == F.col("_landed")), F.col("id"))).alias("_kept"),
        F.max(current & F.col("_orphan")).alias("_orphan"),
    )
    right = (F.col("_current") == 1) & F.col("_kept").isNotNull() & ~(F.col("_orphan") & F.col("clientid").isNotNull())
    return staged.join(stored, k, "left").where(~F.coalesce(right, F.lit(False))).select(*stage.columns, "_kept")


def apply_repair(dim: DataFrame, repairs: DataFrame, spec: DimensionSpec, rt: RunTime, limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """The dimension with ``repairs`` (from :func:`keys_to_repair`) applied; other rows stay as they are.

    A kept version takes the staged values. Without one the staged row is a new version in place of
    the closed ones with its fingerprint. All other current versions of the key are closed."""
    k = spec.dim_key
    staged = [c for c in repairs.columns if c != "_kept"]
    found = skew_safe_left_join(
        dim, repairs.select(F.col(k), F.lit(True).alias("_repaired"), "_kept", *[F.col(c).alias(f"_s_{c}") for c in staged]),
        k, replace(limits, broadcast_rows=limits.broadcast_wide_rows),
    )
    refreshed = F.col("_repaired") & F.col("id").eqNullSafe(F.col("_kept"))
    replaced = F.col("_repaired") & F.col("_kept").isNull() & (F.col("hash_column") == F.col("_s_hash_column"))
    closed = F.col("_repaired") & F.col("currentflag")
    on_refresh = {"id": F.col("id"), "operation": F.lit("update")}
    on_close = {
        "operation": F.lit("exp"), "currentflag": F.lit(False), "expdate": rt.expiry_stamp(), "loaddate": rt.load_stamp(),
    }

    def value(c: str):
        new = on_refresh.get(c, F.col(f"_s_{c}") if c in staged else F.col(c))
        return F.when(refreshed, new).when(closed, on_close.get(c, F.col(c))).otherwise(F.col(c)).alias(c)

    mended = found.where(~F.coalesce(replaced, F.lit(False))).select(*[value(c) for c in dim.columns])
    inserted = repairs.where(F.col("_kept").isNull()).drop("_kept")
    return mended.unionByName(inserted, allowMissingColumns=True)


def repair_dimension(spark: SparkSession, data_dir: str, spec: DimensionSpec, run_ts, home: str) -> DataFrame:
    """Repair the dimension that lasts in ``home``, or at first the stored one of ``data_dir``.

    Call it with the time of the last nightly run, so that the next one goes on from there. The
    result replaces the dimension only if it keeps the contract; if nothing is wrong, nothing is
    written."""
    ensure_utc(spark)
    rt = RunTime.of(run_ts)
    table = LastingTable(spark, f"{home}/dimension")
    last = table.read()
    dim = read_dimension(spark, data_dir, spec) if last is None else last
    clients = read_table(spark, data_dir, CLIENTS.landing_table) if spec.lookup_parent else None
    stage = write_and_reload(spark, stage_for_run(read_landing(spark, data_dir, spec), spec, rt, None, clients), new_work_dir(spark, "landed"))
    repairs = write_and_reload(spark, keys_to_repair(stage, dim, spec), new_work_dir(spark, "repairs"))
    if last is not None and repairs.isEmpty():
        return last
    contract, path = evolved_contract(spec, dim), table.new_version()
    write_table(apply_repair(dim, repairs, spec, rt), path)
    enforce_contract(spark.read.parquet(path), contract)
    table.publish(path, contract, run_time=rt.iso)
    return table.read()


def dimensions_repair(spark: SparkSession, data_dir: str, run_ts=LAST_RUN, home: str | None = None) -> DataFrame:
    """Both dimensions after a repair: each landed key has one current version, in its last landed state."""
    home = home or new_work_dir(spark, "repair")

    def repaired(spec: DimensionSpec) -> DataFrame:
        return repair_dimension(spark, data_dir, spec, run_ts, f"{home}/{spec.name}").select(
            F.lit(spec.name).alias("dimension"), "id", F.col(spec.dim_key).alias("business_key"), "clientid", "operation",
            "currentflag", "expdate", "hash_column", "loaddate",
        )

    clients, employees = both_dimensions(repaired)
    return clients.unionByName(employees)
