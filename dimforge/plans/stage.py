"""Stage: one run's landing records, cleaned, fingerprinted and stamped in dimension shape.

Batch selection and deduplication happen before the projection, and the projection
is a single ``select`` of built-in expressions, so the whole stage is one scan with
pushed filters, one aggregate (latest record per key) and, for employees, one join
against the employer index (when each employer key first became visible).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import fingerprint, json_member, local_time, version_id
from dimforge.functions.runtime import RunColumn, RunTime
from dimforge.operators.joins import DEFAULT_LIMITS, JoinLimits, skew_safe_left_join
from dimforge.operators.records import DAY, LATEST_ORDER, by_day, incremental_batch, latest_per_key
from dimforge.operators.scd import MOMENT
from dimforge.sources.tables import new_work_dir, write_table
from dimforge.specs import RECORD_ID, VISIBLE_AT, DimensionSpec

PARENT_KEY = "_parent_clientid"


@dataclass(frozen=True)
class AddedColumn:
    """A column that the contract of a dimension gains: from the run at ``since`` on, staged rows
    carry the landing column ``source`` as sent."""

    name: str
    source: str
    since: str

    @staticmethod
    def in_force(added: tuple[AddedColumn, ...], rt: RunTime) -> dict[str, Column]:
        """The added columns of a run at ``rt``."""
        return {c.name: F.col(c.source) for c in added if RunTime.of(c.since).instant <= rt.instant}


def stage_columns(spec: DimensionSpec, rt: RunTime | RunColumn, extra: dict[str, Column] | None = None) -> list[Column]:
    """Projection of deduplicated landing rows onto the dimension contract."""
    exprs: dict[str, Column] = {
        "id": version_id(F.col(RECORD_ID), rt.iso),
        "operation": F.lit("insert"),
        "currentflag": F.lit(True),
        "expdate": F.lit(None).cast("timestamp"),
        "hash_column": fingerprint(spec.tracked, spec.json_tracked),
        "loaddate": rt.load_stamp(),
        "utc": F.lit(3).cast("int"),
    }
    for out, src in spec.renames:
        exprs[out] = F.col(src)
    for out, src, member in spec.json_members:
        exprs[out] = json_member(F.col(src), member)
    for out, src, hours in spec.times:
        exprs[out] = local_time(F.col(src), hours)
    if spec.lookup_parent:
        exprs["clientid"] = F.col(PARENT_KEY)
    cols = [exprs[f.name].cast(f.dataType).alias(f.name) for f in spec.contract.fields]
    for name, c in (extra or {}).items():
        cols.append(c.alias(name))
    return cols


def batch_records(landing: DataFrame, spec: DimensionSpec, rt: RunTime, watermark: datetime | None) -> DataFrame:
    """Records of one run before deduplication (visible, emitted, past the watermark)."""
    return incremental_batch(landing, rt.instant_col(), watermark)


def record_moments() -> Column:
    """The ``_moment`` of each landing record: greater for later ones."""
    return F.struct(*LATEST_ORDER).alias(MOMENT)


def dedup_batch(batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Latest record per non-NULL key; every NULL-key record stays (copies once)."""
    return latest_per_key(batch, spec.landing_key, keep_null_keys=True)


@dataclass
class EmployerIndex:
    """When each employer key first became visible, one row per key.

    An employee's employer resolves at run ``T`` exactly when that time is at or
    before ``T``, so a schedule builds the index once and every run joins it, instead
    of rescanning the client landing table per run. ``rows`` is its checked size."""

    frame: DataFrame
    rows: int

    @classmethod
    def build(cls, clients_landing: DataFrame) -> "EmployerIndex":
        frame = (
            clients_landing.where(F.col("clientid").isNotNull())
            .groupBy("clientid")
            .agg(F.min(VISIBLE_AT).alias("_employer_visible"))
            .cache()
        )
        return cls(frame, frame.count())

    def release(self) -> None:
        self.frame.unpersist()


def resolve_employer(rows: DataFrame, index: EmployerIndex, rt: RunTime | RunColumn, limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """Add the employer key when it had landed by ``T``, else NULL; never multiplies rows."""
    joined = skew_safe_left_join(rows, index.frame, "clientid", limits, right_rows=index.rows)
    resolved = F.when(F.col("_employer_visible") <= rt.instant_col(), F.col("clientid"))
    return joined.withColumn(PARENT_KEY, resolved).drop("_employer_visible")


def build_stage(
    records: DataFrame,
    spec: DimensionSpec,
    rt: RunTime,
    parents: "EmployerIndex | None" = None,
    extra: dict[str, Column] | None = None,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Stage from already selected batch records (deduplicated here)."""
    rows = dedup_batch(records, spec)
    if spec.lookup_parent:
        if parents is None:
            raise ValueError(f"{spec.name} stage needs the employer index")
        rows = resolve_employer(rows, parents, rt, limits)
    return rows.select(*stage_columns(spec, rt, extra))


class StagedRuns:
    """The stages of many midnight runs, built in one pass and kept in a folder for each run.

    ``records`` hold the ``_day`` of their run. Nothing in a stage depends on the dimension, so a
    schedule only has to merge them one after the other."""

    def __init__(
        self, spark: SparkSession, records: DataFrame, spec: DimensionSpec, parents: EmployerIndex | None = None,
        added: tuple[AddedColumn, ...] = (), limits: JoinLimits = DEFAULT_LIMITS,
    ):
        rt = RunColumn(F.col(DAY).cast("timestamp"))
        rows = latest_per_key(records, spec.landing_key, keep_null_keys=True, within=(DAY,))
        if spec.lookup_parent:
            rows = resolve_employer(rows, parents, rt, limits)
        columns = stage_columns(spec, rt, {c.name: F.col(c.source) for c in added})
        stages = by_day(rows.select(*columns, record_moments(), DAY), F.col(DAY))
        path = new_work_dir(spark, f"{spec.name}_stages")
        write_table(stages, path, (DAY,))
        self.added = added
        self.frame = spark.read.schema(stages.schema).parquet(path)
        self.rows = dict(self.frame.groupBy(DAY).count().collect())

    def have_new_ids(self, dim: DataFrame) -> bool:
        """Whether each staged row has an id of its own that no version in ``dim`` has. A dimension
        that starts from ``dim`` and gains staged rows only then never has an id twice."""
        ids = self.frame.select("id")
        again = ids.groupBy("id").count().where("count > 1 OR id IS NULL").select("id")
        return not again.unionByName(dim.select("id").join(ids, "id", "left_semi")).head(1)

    def stage(self, rt: RunTime) -> tuple[DataFrame, int]:
        """The stage of the run at ``rt``, with the ``_moment`` of each row, and its number of rows."""
        day, in_force = rt.instant.date(), AddedColumn.in_force(self.added, rt)
        later = [c.name for c in self.added if c.name not in in_force]
        return self.frame.where(F.col(DAY) == F.lit(day)).drop(DAY, *later), self.rows.get(day, 0)


def stage_for_run(
    landing: DataFrame,
    spec: DimensionSpec,
    rt: RunTime,
    watermark: datetime | None,
    clients_landing: "DataFrame | EmployerIndex | None" = None,
    extra: dict[str, Column] | None = None,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """The stage of an incremental (``watermark`` set) or first (``None``) run at ``T``."""
    parents = employer_index(clients_landing) if spec.lookup_parent else None
    return build_stage(batch_records(landing, spec, rt, watermark), spec, rt, parents, extra, limits)


def employer_index(clients) -> "EmployerIndex | None":
    """An :class:`EmployerIndex` from raw client rows, or the index itself if given."""
    if clients is None or isinstance(clients, EmployerIndex):
        return clients
    return EmployerIndex.build(clients)
