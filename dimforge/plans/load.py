"""One dimension load at a fixed run time ``T``.

Plan of an incremental load::

    watermark (one-row aggregate)
    landing --filter(visible <= T, emitted > W - 3h)--> latest per key --> stage  [written]
    dimension --semi join(batch keys)--> touched versions
    stage x touched --> new versions, refreshes, expirations                       [written]
    union --one row per fingerprint--> changes
    dimension --anti join(change fingerprints)--> kept;  kept UNION changes       [checked, written]

The stage (and, for a single load, the change sets) is materialised once, so all
three change sets see the same stage and a retry does not recompute them from the
landing table. Staged rows keep the moment of their record, which says which of equal new
versions is the latest. Stage, change sets and dimension are lasting tables under one folder, which
each run replaces. The new dimension is published last; a failed check leaves the previous
one in place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.runtime import RunTime, parse_instant
from dimforge.operators.contracts import enforce_keys, enforce_schema
from dimforge.operators.joins import DEFAULT_LIMITS, JoinLimits
from dimforge.operators.scd import (
    MOMENT,
    append_new_columns,
    change_sets,
    merged_changes,
    resolve_same_hash,
)
from dimforge.plans.stage import stage_for_run
from dimforge.sources.tables import LastingTable, ensure_utc, write_table
from dimforge.specs import WATERMARK_FLOOR, DimensionSpec


class StaleBatchError(ValueError):
    """A non-empty batch whose load stamp is not later than the watermark."""


@dataclass
class LoadOutcome:
    dimension: DataFrame
    path: str
    stage: DataFrame
    new: DataFrame | None
    refresh: DataFrame | None
    expire: DataFrame | None
    changes: DataFrame
    stats: dict = field(default_factory=dict)
    cached: list = field(default_factory=list)

    def release(self) -> None:
        """Drop the cached intermediates of this load."""
        for df in [self.changes, *self.cached]:
            if df.is_cached:
                df.unpersist()


def high_watermark(dim: DataFrame | None, recorded: datetime | None = None) -> datetime:
    """Greatest ``loaddate`` over all versions, or the floor for an empty dimension. What the run that
    wrote the dimension ``recorded`` of it spares the scan."""
    if dim is not None and recorded is not None:
        return recorded
    floor = datetime.fromisoformat(WATERMARK_FLOOR)
    if dim is None:
        return floor
    value = dim.agg(F.max("loaddate")).collect()[0][0]
    return value if value is not None else floor


def evolved_contract(spec: DimensionSpec, *frames: DataFrame | None) -> T.StructType:
    """The spec's contract plus any extra columns of the frames, in that order."""
    fields = {f.name: f for f in spec.contract.fields}
    for df in frames:
        for f in df.schema.fields if df is not None else ():
            fields.setdefault(f.name, f)
    return T.StructType(list(fields.values()))


@dataclass(frozen=True)
class LoadOptions:
    """``merge_on``: 'hash_column' (default) or 'id' (keep full history).
    ``write_changesets``: write stage and change sets as tables (else cache them).
    ``trust_dimension``: the prior dimension was validated when written, so only new
    rows need the key checks."""

    merge_on: str = "hash_column"
    write_changesets: bool = True
    trust_dimension: bool = False
    limits: JoinLimits = DEFAULT_LIMITS


def change_stats(changes: DataFrame) -> dict:
    """One aggregate over the (cached) change rows: counts per operation, current
    rows, NULL ids and ids repeated within the batch."""
    per_id = changes.groupBy("id").agg(
        F.count("*").alias("c"),
        F.count_if(F.col("operation") == "insert").alias("i"),
        F.count_if(F.col("operation") == "update").alias("u"),
        F.count_if(F.col("operation") == "exp").alias("e"),
        F.count_if(F.col("currentflag")).alias("cur"),
    )
    row = per_id.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("i"), F.lit(0)).alias("inserted"),
        F.coalesce(F.sum("u"), F.lit(0)).alias("refreshed"),
        F.coalesce(F.sum("e"), F.lit(0)).alias("expired"),
        F.coalesce(F.sum("cur"), F.lit(0)).alias("current"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("c"))), F.lit(0)).alias("null_ids"),
        F.count_if(F.col("id").isNotNull() & (F.col("c") > 1)).alias("repeated_ids"),
    ).collect()[0]
    return {k: int(v) for k, v in row.asDict().items()}


def run_load(
    spark: SparkSession,
    spec: DimensionSpec,
    landing: DataFrame,
    dim: DataFrame | None,
    run_ts,
    out_dir: str,
    clients_landing: DataFrame | None = None,
    options: LoadOptions = LoadOptions(),
    watermark: datetime | None = None,
    extra: dict[str, Column] | None = None,
    records: DataFrame | None = None,
    staged: tuple[DataFrame, int] | None = None,
    dim_rows: int | None = None,
    new_ids: bool = False,
) -> LoadOutcome:
    """Run one load and replace the stage, the change sets and the dimension under ``out_dir``.

    ``dim=None`` is a first load: every staged row is a new version. ``records``
    replaces the watermark-based batch selection (a stream's micro-batch rows), ``staged`` the
    whole stage: one of :class:`StagedRuns`, with its number of rows. ``dim_rows`` is the size
    of ``dim`` if known: one task writes a small dimension, to one file. ``new_ids`` says that no
    stored version can have the id of a staged row, which then needs no check.

    Checks: the stage and the result must match the contract; ids must be non-NULL
    and unique. With ``trust_dimension`` only the new rows' ids are checked (NULL,
    repeated within the batch, or equal to a kept row's id), the last one observed
    while the result is written; the write goes to a fresh folder that the caller
    publishes only after the checks pass.
    """
    from dimforge.operators.contracts import ContractViolation
    from dimforge.plans.stage import build_stage, employer_index, record_moments
    from pyspark.sql import Observation

    ensure_utc(spark)
    rt = RunTime.of(run_ts)
    lim = options.limits
    first = dim is None
    wm = None if first else high_watermark(dim, watermark)
    with_moments = not first and options.merge_on != "id"
    if with_moments:
        extra = {**(extra or {}), MOMENT: record_moments()}
    if staged is not None:
        stage_df = staged[0] if with_moments else staged[0].drop(MOMENT)
    elif records is not None:
        parents = employer_index(clients_landing) if spec.lookup_parent else None
        stage_df = build_stage(records, spec, rt, parents, extra, lim)
    else:
        stage_df = stage_for_run(landing, spec, rt, wm, clients_landing, extra, lim)
    stage_df = enforce_schema(stage_df, evolved_contract(spec, stage_df))
    contract = evolved_contract(spec, dim, stage_df.drop(MOMENT))

    def materialise(df: DataFrame, name: str) -> DataFrame:
        return LastingTable(spark, f"{out_dir}/{name}").replace(df, (MOMENT,), run_time=rt.iso)

    write = options.write_changesets
    stage = materialise(stage_df, "stage") if write else stage_df if staged else stage_df.cache()
    n_stage = staged[1] if staged else stage.count()
    if not first and n_stage > 0 and rt.load_local <= wm:
        raise StaleBatchError(f"load stamp {rt.load_local} is not later than the watermark {wm}")

    kept = None
    cached = [] if write or staged else [stage]
    one_task = n_stage <= lim.one_task_rows
    if first:
        new, changes = stage, stage
        refresh = expire = stage.limit(0)
        if write:
            new = materialise(new, "new_versions")
            refresh = materialise(refresh, "refreshes")
            expire = materialise(expire, "expirations")
    else:
        missing = [f for f in stage.schema.fields if f.name not in dim.columns and f.name != MOMENT]
        dim = dim.select(*dim.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
        one_pass = staged is not None and not write and options.merge_on != "id"
        if one_pass:
            new = refresh = expire = None
        else:
            sets = change_sets(stage, dim, spec, n_stage, lim)
            new, refresh, expire = sets.new, sets.refresh.drop(MOMENT), sets.expire.drop(MOMENT)
            cached.append(sets.pairs)
        if options.merge_on == "id":
            new = with_separate_ids(new)
        if write:
            new = materialise(new, "new_versions")
            refresh = materialise(refresh, "refreshes")
            expire = materialise(expire, "expirations")
        if options.merge_on == "id":
            replace = refresh.unionByName(expire)
            changes = replace.unionByName(new, allowMissingColumns=True).cache()
            match_key, match = "id", replace.select("id")
        elif one_pass:
            changes = merged_changes(stage, dim, spec, n_stage, lim).cache()
            match_key, match = "hash_column", changes.select("hash_column")
        else:
            changes = resolve_same_hash(refresh, expire, new, one_task).cache()
            match_key, match = "hash_column", changes.select("hash_column")
    cstats = change_stats(changes.coalesce(1) if one_task else changes)
    if cstats["null_ids"] or cstats["repeated_ids"]:
        raise ContractViolation(f"new rows: {cstats['null_ids']} NULL ids, {cstats['repeated_ids']} repeated ids")
    if not first:
        small = cstats["rows"] <= lim.broadcast_rows
        kept = dim.join(F.broadcast(match) if small else match, match_key, "left_anti").select(*dim.columns)

    trusted = options.trust_dimension and not first
    if trusted and not new_ids:
        ids = changes.select(F.col("id").alias("_clash_id")).where(F.col("_clash_id").isNotNull())
        ids = F.broadcast(ids) if cstats["rows"] <= lim.broadcast_rows else ids
        flagged = kept.join(ids, kept["id"] == ids["_clash_id"], "left").withColumn(
            "_clash", F.col("_clash_id").isNotNull()
        ).drop("_clash_id")
        result = append_new_columns(flagged, changes.withColumn("_clash", F.lit(False)))
    else:
        result = changes if first else append_new_columns(kept, changes)
        result = result.withColumn("_clash", F.lit(False))
    ordered = enforce_schema(result.drop("_clash"), contract)
    if not trusted and not first:
        enforce_keys(ordered)
    obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
    observed = result.observe(
        obs,
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("currentflag")).alias("current"),
        F.count_if(F.col("_clash")).alias("clash"),
    ).select(*[F.col(f.name) for f in contract.fields])
    table = LastingTable(spark, f"{out_dir}/dimension")
    path = table.new_version()
    whole_rows = None if dim_rows is None else dim_rows + cstats["rows"]
    write_table(observed.coalesce(1) if whole_rows is not None and whole_rows <= lim.one_task_rows else observed, path)
    metrics = obs.get
    if metrics.get("clash"):
        raise ContractViolation(f"{metrics['clash']} new rows reuse the id of a kept row; {path} is not published")
    dimension = spark.read.schema(contract).parquet(path)
    stats = {
        "run_time": rt.iso,
        "staged": n_stage,
        "inserted": cstats["inserted"],
        "refreshed": cstats["refreshed"],
        "expired": cstats["expired"],
        "total_rows": int(metrics["total"]),
        "current_rows": int(metrics["current"]),
        "watermark_after": str(rt.load_local if cstats["rows"] > 0 else (wm or "")),
    }
    table.publish(path, contract, **stats)
    new = new if new is None else new.drop(MOMENT)
    return LoadOutcome(dimension, path, stage.drop(MOMENT), new, refresh, expire, changes, stats, cached)


def with_separate_ids(new: DataFrame) -> DataFrame:
    """Give every copy of a new version an id of its own.

    A staged record that replaces several current versions is there once for each. The first
    copy keeps its id; the id of a later one is derived from it, so that reruns agree.
    """
    copy = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    apart = new.withColumn("_copy", copy)
    later = F.md5(F.concat_ws("|", "id", F.col("_copy").cast("string")))
    return apart.withColumn("id", F.when(F.col("_copy") > 1, later).otherwise(F.col("id"))).drop("_copy")


def parse_watermark(text: str | None) -> datetime | None:
    if not text:
        return None
    return parse_instant(text).replace(tzinfo=None)
