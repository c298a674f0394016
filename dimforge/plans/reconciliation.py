"""Audit of the dimensions against the landed source, key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import fingerprint
from dimforge.functions.runtime import RunTime
from dimforge.operators.records import latest_per_key
from dimforge.sources.tables import ensure_utc, read_dimension, read_landing
from dimforge.specs import CLIENTS, EMITTED_AT, EMPLOYEES, RECORD_ID, VISIBLE_AT, DimensionSpec

LAST_RUN = "2024-01-01T00:00:00Z"


def reconcile(landing: DataFrame, dim: DataFrame, spec: DimensionSpec, run_ts) -> DataFrame:
    """Every key of the landing table or the dimension with the first verdict that holds.

    ``unlanded``: nothing landed by the run; ``missing``: nothing stored; ``closed``: no version is
    current; ``split``: several are; ``stale``: the current one has another fingerprint than the
    last landed record; ``match``. Both sides are reduced to one row a key before they meet."""
    key = F.col("business_key")
    visible = landing.where((F.col(VISIBLE_AT) <= RunTime.of(run_ts).instant_col()) & F.col(EMITTED_AT).isNotNull())
    sent = visible.select(
        F.col(spec.landing_key).alias("business_key"), fingerprint(spec.tracked, spec.json_tracked).alias("landed_hash"),
        EMITTED_AT, VISIBLE_AT, RECORD_ID,
    )
    landed = latest_per_key(sent, "business_key").select(key, "landed_hash", F.col(EMITTED_AT).alias("last_emitted"))
    stored = dim.select(F.col(spec.dim_key).alias("business_key"), "hash_column", "currentflag").where(key.isNotNull())
    stored = stored.groupBy(key).agg(
        F.count_if("currentflag").alias("_current"), F.max(F.when(F.col("currentflag"), F.col("hash_column"))).alias("_hash")
    )
    verdict = (
        F.when(F.col("last_emitted").isNull(), "unlanded")
        .when(F.col("_current").isNull(), "missing")
        .when(F.col("_current") == 0, "closed")
        .when(F.col("_current") > 1, "split")
        .when(F.col("_hash") != F.col("landed_hash"), "stale")
        .otherwise("match")
    )
    return landed.join(stored, "business_key", "full_outer").select(
        F.lit(spec.name).alias("dimension"), "business_key", verdict.alias("verdict"), "landed_hash",
        F.when(F.col("_current") == 1, F.col("_hash")).alias("stored_hash"), "last_emitted",
    )


def dimension_source_reconciliation(spark: SparkSession, data_dir: str, run_ts=LAST_RUN) -> DataFrame:
    """Which clients and employees the dimensions lack, hold in an old state, closed or split."""
    ensure_utc(spark)
    clients, employees = (
        reconcile(read_landing(spark, data_dir, spec), read_dimension(spark, data_dir, spec), spec, run_ts)
        for spec in (CLIENTS, EMPLOYEES)
    )
    return clients.unionByName(employees)
