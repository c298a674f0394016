"""Many midnight runs over one dimension, replayed in a single pass.

The stages of all runs are known before the first one, and a run changes a version only through its key or
its fingerprint. So the versions and staged rows that can meet form small groups, in which the runs follow
one another without regard to the rest of the dimension. Each version is written once, to the folder of
the run that made it, with the day of the run that replaced it. The dimension after a run is all that
was written by then and not yet replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.runtime import RunTime
from dimforge.operators.contracts import ContractViolation, enforce_schema
from dimforge.operators.graph import connected_components
from dimforge.operators.records import DAY
from dimforge.operators.scd import MOMENT, NEVER, RUN, UNTIL, replayed_versions
from dimforge.plans.load import evolved_contract
from dimforge.plans.stage import AddedColumn, StagedRuns
from dimforge.sources.tables import new_work_dir, write_and_reload, write_table
from dimforge.specs import DimensionSpec

START = "0"  # The run of versions from the starting dimension: before all days.
HELPERS = [T.StructField(UNTIL, T.StringType()), T.StructField(RUN, T.StringType())]
GROUP = "_group"


def _read_replay(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    read = spark.read.schema(T.StructType([*schema.fields, *HELPERS]))
    return read.parquet(f"{path}/met").unionByName(read.parquet(f"{path}/rest"))


def read_written(spark: SparkSession, contract: T.StructType, written: dict) -> DataFrame:
    """The dimension after the run of ``written["day"]`` in the replay at ``written["replay"]``."""
    day = F.lit(written["day"])
    return _read_replay(spark, contract, written["replay"]).where((F.col(RUN) <= day) & (F.col(UNTIL) > day)).select(*contract.names)


def with_groups(spark: SparkSession, staged: DataFrame, met: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Both tables with the ``_group`` of each row: its key, or its fingerprint if it has none. Groups
    that share a fingerprint are one."""
    staged = staged.withColumn(GROUP, F.coalesce(key, "hash_column"))
    met = met.withColumn(GROUP, F.col(key))
    members = staged.select("hash_column", GROUP).unionByName(met.select("hash_column", GROUP))
    shared = members.groupBy("hash_column").agg(F.min(GROUP).alias("a"), F.max(GROUP).alias("z")).where("a != z")
    shared = write_and_reload(spark, shared.select("hash_column", "a"), new_work_dir(spark, "shared_fingerprints"))
    if shared.isEmpty():
        return staged, met
    links = members.join(shared, "hash_column").select("a", F.col(GROUP).alias("b")).where("a != b").distinct()
    found = connected_components(spark, links)

    def joined(df: DataFrame) -> DataFrame:
        whole = df.join(found, F.col(GROUP) == F.col("node"), "left").withColumn(GROUP, F.coalesce("component", GROUP))
        return whole.drop("node", "component")

    return joined(staged), joined(met)


def replay_runs(spark: SparkSession, spec: DimensionSpec, dim: DataFrame, stages: StagedRuns, runs: list[RunTime],
                path: str) -> dict[RunTime, dict]:
    """Apply the midnight ``runs`` to ``dim`` and write all versions under ``path``.

    Returns the statistics of each run, with all that :func:`read_written` needs. The runs must have
    the same added columns in force. Ids need no check against each other: the caller has made sure that
    those of ``dim`` and of all staged rows are there once, and every version keeps one of them."""
    key, days = spec.dim_key, {rt: rt.instant.date().isoformat() for rt in runs}
    later = {c.name for c in stages.added} - set(AddedColumn.in_force(stages.added, runs[0]))
    staged = stages.frame.where(F.col(DAY).between(F.lit(runs[0].instant.date()), F.lit(runs[-1].instant.date())))
    staged = staged.drop(*later).withColumn(DAY, F.col(DAY).cast("string"))
    contract = evolved_contract(spec, dim, staged.drop(MOMENT, DAY))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in contract.fields if f.name not in dim.columns]
    dim = enforce_schema(dim.select("*", *missing), contract)

    # Of records without key that are alike, a run keeps the latest; there may be many.
    alike = staged.where(F.col(key).isNull()).groupBy(DAY, "hash_column")
    latest = alike.agg(F.max_by(F.struct(*staged.columns), F.struct(MOMENT, "id")).alias("_latest")).select("_latest.*")
    staged = staged.where(F.col(key).isNotNull()).unionByName(latest)
    keys = staged.select(key).where(F.col(key).isNotNull()).distinct()

    grouped, met = with_groups(spark, staged, dim.join(keys, key, "left_semi"), key)
    met = met.select("*", F.lit(NEVER).alias(UNTIL), F.lit(START).alias(RUN))
    versions = replayed_versions(grouped, met, GROUP, key, contract.names)
    # Few files for each run, and several tasks for one with many versions.
    write_table(versions.hint("rebalance", RUN), f"{path}/met", (RUN,))

    # A version whose key is never staged goes when a run writes another one with its fingerprint.
    schema = T.StructType([*contract.fields, *HELPERS])
    written = spark.read.schema(schema).parquet(f"{path}/met").where(F.col(RUN) != START)
    replaced = written.groupBy(F.col("hash_column").alias("_hash")).agg(F.min(RUN).alias("_replaced"))
    rest = dim.join(keys, key, "left_anti").join(replaced, F.col("hash_column") == F.col("_hash"), "left")
    rest = rest.select(*contract.names, F.coalesce("_replaced", F.lit(NEVER)).alias(UNTIL), F.lit(START).alias(RUN))
    write_table(rest, f"{path}/rest", (RUN,))

    counts = _counts_by_day(_read_replay(spark, contract, path))
    if sum(n["null_ids"] for n in counts.values()):
        raise ContractViolation(f"rows without an id; {path} is not committed")
    nothing = dict.fromkeys(("inserted", "refreshed", "expired", "total", "current"), 0)
    total, current = (counts.get(START, nothing)[name] for name in ("total", "current"))
    stats = {}
    for rt, day in days.items():
        n = counts.get(day, nothing)
        total, current = total + n["total"], current + n["current"]
        stats[rt] = {
            "run_time": rt.iso, "staged": stages.rows.get(rt.instant.date(), 0),
            "inserted": n["inserted"], "refreshed": n["refreshed"], "expired": n["expired"],
            "total_rows": total, "current_rows": current, "path": f"{path}/met/{RUN}={day}",
            "written": {"day": day, "replay": path}, "schema": contract.jsonValue(),
        }
    return stats


def _counts_by_day(versions: DataFrame) -> dict[str, dict]:
    """What the run of each day wrote, and by how much it changed the number of versions."""
    moves = versions.selectExpr("id", "operation", "currentflag", f"stack(2, {RUN}, 1, {UNTIL}, -1) AS (day, step)")
    wrote = {"inserted": "insert", "refreshed": "update", "expired": "exp"}
    rows = moves.groupBy("day").agg(
        F.sum("step").alias("total"), F.expr("sum(if(currentflag, step, 0)) AS current"),
        F.expr("count_if(id IS NULL) AS null_ids"),
        *[F.expr(f"count_if(step = 1 AND operation = '{operation}') AS {name}") for name, operation in wrote.items()],
    )
    return {row["day"]: row.asDict() for row in rows.collect()}
