"""Reports that explain one load: which staged keys are unseen, how staged rows pair
with stored versions, which Type 1 columns a refresh changes, and how the dimension
differs before and after the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.runtime import RunTime
from dimforge.operators.scd import refreshes, touched_versions
from dimforge.plans.jobs import DEFAULT_RUN, build_stage_frame, dimension_load_job
from dimforge.sources.tables import read_dimension
from dimforge.specs import CLIENTS

TYPE1_COLUMNS = (
    "address_city", "address_governorate", "client_createdat_local", "client_modifiedat_local", "industrytype",
    "client_status", "clientname_en", "clienttype", "numofemployees", "salaryadvanceaccesslevel",
)


def unseen_client_keys(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN) -> DataFrame:
    """Staged clients whose key has no stored version at all (NULL keys never match)."""
    stage = build_stage_frame(spark, data_dir, CLIENTS, run_ts).select("clientid", "hash_column")
    seen = read_dimension(spark, data_dir, CLIENTS).select("clientid").where(F.col("clientid").isNotNull()).distinct()
    return stage.join(seen, "clientid", "left_anti")


def client_version_pairs(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN) -> DataFrame:
    """Every (staged row, stored version) pair of one key with the rule it triggers."""
    stage = build_stage_frame(spark, data_dir, CLIENTS, run_ts).cache()
    versions = touched_versions(stage, read_dimension(spark, data_dir, CLIENTS), CLIENTS, stage.count())
    s = stage.select("clientid", F.col("hash_column").alias("s_hash"), F.col("loaddate").alias("s_load"))
    pairs = s.join(versions, "clientid")
    same = F.col("hash_column") == F.col("s_hash")
    newer = F.col("s_load") > F.col("loaddate")
    cur = F.col("currentflag")
    outcome = (
        F.when(same & (F.col("operation") != "exp") & newer, "refresh")
        .when(~same & cur & newer, "expire")
        .when(~same & cur & ~newer, "new_version")
        .otherwise("none")
    )
    return pairs.select(
        "clientid", F.col("id").alias("dimension_id"), same.alias("same_hash"), cur.alias("d_current"),
        newer.alias("newer"), outcome.alias("outcome"),
    )


def type1_change_columns(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN) -> DataFrame:
    """For one load's refreshes, how many actually changed each untracked column."""
    rt = RunTime.of(run_ts)
    stage = build_stage_frame(spark, data_dir, CLIENTS, run_ts).cache()
    n_stage = stage.count()
    dim = read_dimension(spark, data_dir, CLIENTS)
    versions = touched_versions(stage, dim, CLIENTS, n_stage)
    r = refreshes(stage, versions, CLIENTS, rt)
    # Refreshes are at most one per staged key, so they join the stored rows they
    # refresh through the (already cut down) touched versions, not the whole dimension.
    old = versions.select("id", *[F.col(c).alias(f"_old_{c}") for c in TYPE1_COLUMNS])
    j = r.join(old, "id")
    stats = j.agg(
        F.count("*").alias("refreshes"),
        *[F.count_if(~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).alias(c) for c in TYPE1_COLUMNS],
    )
    stack = ", ".join(f"'{c}', {c}" for c in TYPE1_COLUMNS)
    return stats.select(F.expr(f"stack({len(TYPE1_COLUMNS)}, {stack}) as (column_name, changed)"), "refreshes").select(
        "column_name", F.col("changed").cast("bigint"), F.col("refreshes").cast("bigint")
    )


def dimension_snapshot_diff(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN) -> DataFrame:
    """Every version id before or after one client load, classified as added, removed
    (a new version overwrote its fingerprint), changed or unchanged."""
    before = read_dimension(spark, data_dir, CLIENTS)
    after = dimension_load_job(spark, data_dir, CLIENTS, run_ts).dimension
    cols = [c for c in CLIENTS.columns if c != "id"]
    b = before.select("id", F.lit(True).alias("_b"), *[F.col(c).alias(f"b_{c}") for c in cols])
    a = after.select("id", F.lit(True).alias("_a"), *[F.col(c).alias(f"a_{c}") for c in cols])
    j = b.join(a, "id", "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    change = (
        F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "removed")
        .when(differs, "changed").otherwise("unchanged")
    )
    return j.select(
        "id", F.coalesce("a_clientid", "b_clientid").alias("clientid"), change.alias("change"),
        F.col("b_operation").alias("before_operation"), F.col("a_operation").alias("after_operation"),
    )
