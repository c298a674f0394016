"""Slowly-changing-dimension change sets and merges.

``s`` is a staged row and ``d`` a stored version with the same business key.

* new version: ``s`` whose key has no version at all, or one copy of ``s`` per current
  ``d`` with a different fingerprint (no load-time guard);
* refresh (Type 1): same fingerprint, ``d`` not expired and ``s`` newer; ``d`` keeps
  its id and takes the staged attributes;
* expiry (Type 2): different fingerprint, ``d`` current and ``s`` newer; ``d`` is closed.

The stored dimension is first cut down to the versions of keys present in the batch
(a semi join against the batch keys, broadcast when their checked count allows), so
the three change sets join two small inputs and the full dimension is scanned once
without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.runtime import RunTime
from dimforge.operators.joins import DEFAULT_LIMITS, JoinLimits
from dimforge.operators.records import DAY
from dimforge.specs import DimensionSpec

# Precedence when several change rows carry one fingerprint.
_RANK = {"update": 0, "exp": 1, "insert": 2}

# Column of staged rows that orders them by their records: greater for later ones.
MOMENT = "_moment"

# Columns of replayed versions: the day of the run that wrote one, and of the run that replaced it.
RUN, UNTIL = "_run", "_until"
NEVER = "never"  # After all days.


class MergeConflictError(ValueError):
    """Two batch rows match one target row."""


def current_rows(dim: DataFrame) -> DataFrame:
    """Open versions only (``currentflag`` true; false or NULL are left out)."""
    return dim.where(F.col("currentflag"))


def touched_versions(
    stage: DataFrame, dim: DataFrame, spec: DimensionSpec, stage_rows: int, limits: JoinLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Stored versions whose key occurs in the staged batch."""
    k = spec.dim_key
    keys = stage.select(k).where(F.col(k).isNotNull())
    keys = F.broadcast(keys) if stage_rows <= limits.broadcast_rows else keys.distinct()
    return dim.join(keys, k, "left_semi")


def _d(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"_d_{c}") for c in cols])


@dataclass
class ChangeSets:
    new: DataFrame
    refresh: DataFrame
    expire: DataFrame
    pairs: DataFrame


def version_pairs(
    stage: DataFrame, dim: DataFrame, spec: DimensionSpec, stage_rows: int, limits: JoinLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Every (staged row, stored version) pair of one non-NULL key: the stored row's
    columns plus the staged row's columns prefixed ``_s_``.

    The stored dimension is streamed once through a join against the broadcast staged
    rows (one per key), so it is never shuffled while the batch fits the limit; above
    it, the dimension is first cut to the batch keys by a semi join."""
    k = spec.dim_key
    s = stage.where(F.col(k).isNotNull()).toDF(*[f"_s_{c}" for c in stage.columns])
    if stage_rows <= limits.broadcast_wide_rows:
        return dim.join(F.broadcast(s), F.col(k) == F.col(f"_s_{k}"), "inner")
    versions = touched_versions(stage, dim, spec, stage_rows, limits)
    return versions.join(s, F.col(k) == F.col(f"_s_{k}"), "inner")


def change_sets(
    stage: DataFrame, dim: DataFrame, spec: DimensionSpec, stage_rows: int, limits: JoinLimits = DEFAULT_LIMITS
) -> ChangeSets:
    """New versions, refreshes and expirations of one batch, all from one pairing pass.

    A column that only the dimension has keeps its value on refreshes and expirations."""
    k = spec.dim_key
    pairs = version_pairs(stage, dim, spec, stage_rows, limits).cache()
    same, differs = "hash_column = _s_hash_column", "hash_column != _s_hash_column"
    newer = "_s_loaddate > loaddate"
    have = set(dim.columns)
    types = {f.name: f.dataType.simpleString() for f in stage.schema.fields}
    kept = [f"`{c}`" for c in dim.columns if c not in types]

    # Keys with a stored version: a subset of the staged keys, so bounded by the stage.
    seen = pairs.select(F.col(f"_s_{k}").alias(k))
    seen = seen if stage_rows <= limits.one_task_rows else seen.distinct()
    seen = F.broadcast(seen) if stage_rows <= limits.broadcast_rows else seen
    unseen = stage.join(seen, k, "left_anti").select(*stage.columns)
    staged = {c: f"`_s_{c}`" for c in types}
    changed = pairs.where(f"currentflag AND {differs}").selectExpr(*_named(staged))
    new = unseen.unionByName(changed)

    # Stamps come from the staged row, so the plans of all runs are alike and compile once.
    refresh_over = {
        "id": "id", "operation": "'update'", "currentflag": "true", "expdate": "CAST(NULL AS timestamp)",
    }
    refresh = pairs.where(f"operation != 'exp' AND {same} AND {newer}").selectExpr(*_named({**staged, **refresh_over}), *kept)

    stored = {c: f"`{c}`" if c in have else f"CAST(NULL AS {t})" for c, t in types.items()}
    expire_over = {
        "operation": "'exp'", "currentflag": "false", "expdate": "CAST(_s_loaddate AS timestamp)", "loaddate": "_s_loaddate",
    }
    expire = pairs.where(f"currentflag AND {differs} AND {newer}").selectExpr(*_named({**stored, **expire_over}), *kept)
    return ChangeSets(new, refresh, expire, pairs)


def merged_changes(
    stage: DataFrame, dim: DataFrame, spec: DimensionSpec, stage_rows: int, limits: JoinLimits = DEFAULT_LIMITS
) -> DataFrame:
    """The change rows of one batch, one per fingerprint, in a single pass over the dimension.

    The same rows as :func:`change_sets` and :func:`resolve_same_hash` give, for runs that need no
    change set by itself. ``stage`` carries the ``_moment`` of its rows. The stored versions of the
    staged keys are few; a small batch meets them in one task."""
    k = spec.dim_key
    staged, stored = {c for c in stage.columns if c != MOMENT}, touched_versions(stage, dim, spec, stage_rows, limits)
    s = stage.toDF(*[f"_s_{c}" for c in stage.columns])
    if stage_rows <= limits.one_task_rows:
        pairs = s.coalesce(1).join(stored.repartition(1), F.col(f"_s_{k}") == F.col(k), "left")
    else:
        keyed, unkeyed = s.where(F.col(f"_s_{k}").isNotNull()), s.where(F.col(f"_s_{k}").isNull())
        pairs = keyed.join(stored, F.col(f"_s_{k}") == F.col(k), "left").unionByName(unkeyed, allowMissingColumns=True)

    rows = ", ".join(_change_rows(dim, staged, f"`{k}` IS NULL"))
    changes = pairs.selectExpr(f"_s_{MOMENT} AS {MOMENT}", f"explode(array_compact(array({rows}))) AS _row")
    return _first_per_hash(changes)


def _change_rows(dim: DataFrame, staged: set[str], unseen: str, s: str = "`_s_{}`", d: str = "`{}`") -> list[str]:
    """The refresh, expiry and new version that a pair of a stored version and a staged row gives,
    each a struct or NULL. ``s`` and ``d`` say how the columns of the two are written; ``unseen`` is true
    for a staged row without stored version."""
    stored = {c: d.format(c) for c in dim.columns}
    newest = {c: s.format(c) if c in staged else stored[c] for c in dim.columns}
    refresh = {**newest, "id": stored["id"], "operation": "'update'", "currentflag": "true", "expdate": "CAST(NULL AS timestamp)"}
    expire = {
        **stored, "operation": "'exp'", "currentflag": "false",
        "expdate": f"CAST({newest['loaddate']} AS timestamp)", "loaddate": newest["loaddate"],
    }
    types = dict(dim.dtypes)
    new = {c: v if c in staged else f"CAST(NULL AS {types[c]})" for c, v in newest.items()}
    same, differs = (f"{stored['hash_column']} {sign} {newest['hash_column']}" for sign in ("=", "!="))
    newer, current = f"{newest['loaddate']} > {stored['loaddate']}", stored["currentflag"]
    return [
        f"CASE WHEN {when} THEN {_struct(row)} END"
        for when, row in (
            (f"{stored['operation']} != 'exp' AND {same} AND {newer}", refresh),
            (f"{current} AND {differs} AND {newer}", expire),
            (f"{unseen} OR {current} AND {differs}", new),
        )
    ]


def _struct(columns: dict[str, str]) -> str:
    return f"named_struct({', '.join(f"'{name}', {text}" for name, text in columns.items())})"


def replayed_versions(stages: DataFrame, stored: DataFrame, group: str, key: str, columns: list[str]) -> DataFrame:
    """All versions that a series of runs leaves or makes, each with the ``_run`` that wrote it and the
    run it lasted ``_until``.

    ``stages`` holds the staged rows of all runs with their ``_day`` and ``_moment``, ``stored`` the versions
    before the first run. Only rows of one ``group`` can meet. Each run gives the change rows of
    :func:`merged_changes`. A group is held as a whole: a key has one staged row a run at most."""
    staged = {c for c in stages.columns if c in columns}
    rows = stages.select(group, F.struct(*staged, MOMENT, DAY).alias("_stage")).unionByName(
        stored.select(group, F.struct(RUN, UNTIL, F.struct(*columns).alias("_row")).alias("_version")), allowMissingColumns=True
    )
    groups = rows.groupBy(group).agg(F.collect_list("_stage").alias("_stages"), F.collect_list("_version").alias("_versions"))

    met = f"filter(versions, v -> v.{UNTIL} = '{NEVER}' AND v._row.`{key}` = s.`{key}`)"
    change_rows = _change_rows(stored.select(*columns), staged, "d IS NULL", "s.`{}`", "d._row.`{}`")
    ranked = ", ".join(
        f"named_struct('_rank', {rank}, '{MOMENT}', s.{MOMENT}, '_row', {row})" for rank, row in zip(_RANK.values(), change_rows)
    )
    pairs = f"transform({_with(met, 'm', 'if(size(m) = 0, array(NULL), m)')}, d -> array({ranked}))"
    changes = f"filter(flatten(flatten(transform(filter(_stages, s -> s.{DAY} = day), s -> {pairs}))), c -> c._row IS NOT NULL)"
    before = (
        f"if(o._rank = {_RANK['insert']} AND c._rank = o._rank, struct(o.{MOMENT}, o._row.id) > struct(c.{MOMENT}, c._row.id), "
        "struct(o._rank, o._row.id) < struct(c._rank, c._row.id))"
    )
    first = f"filter(changes, c -> NOT exists(changes, o -> o._row.hash_column = c._row.hash_column AND {before}))"
    # A staged row that replaces several current versions is there once for each.
    merged = _with(changes, "changes", f"array_distinct(transform({first}, c -> c._row))")
    replaced = f"v.{UNTIL} = '{NEVER}' AND exists(merged, c -> c.hash_column = v._row.hash_column)"
    after = (
        f"concat(transform(versions, v -> named_struct('{RUN}', v.{RUN}, '{UNTIL}', if({replaced}, day, v.{UNTIL}), '_row', v._row)), "
        f"transform(merged, c -> named_struct('{RUN}', day, '{UNTIL}', '{NEVER}', '_row', c)))"
    )
    days = f"array_sort(array_distinct(transform(_stages, s -> s.{DAY})))"
    replay = f"aggregate({days}, _versions, (versions, day) -> {_with(merged, 'merged', after)})"
    return groups.selectExpr(f"inline({replay})").select("_row.*", UNTIL, RUN)


def _with(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` for the ``value``, which is then worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _named(columns: dict[str, str]) -> list[str]:
    return [f"{text} AS `{name}`" for name, text in columns.items()]


def new_versions(stage: DataFrame, versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Staged rows for unseen keys, plus one copy per current version with another
    fingerprint (``versions``: stored versions of the batch keys)."""
    k = spec.dim_key
    seen = versions.select(k).where(F.col(k).isNotNull()).distinct()
    unseen = stage.join(seen, k, "left_anti").select(*stage.columns)
    cur = _d(current_rows(versions), [k, "hash_column"])
    changed = stage.join(cur, stage[k] == cur[f"_d_{k}"], "inner").where(
        F.col("hash_column") != F.col("_d_hash_column")
    )
    return unseen.unionByName(changed.select(*stage.columns))


def refreshes(stage: DataFrame, versions: DataFrame, spec: DimensionSpec, rt: RunTime) -> DataFrame:
    """In-place refreshes of open versions whose fingerprint equals the staged one."""
    k = spec.dim_key
    d = _d(versions.where(F.col("operation") != "exp"), [k, "id", "hash_column", "loaddate"])
    pairs = stage.join(d, stage[k] == d[f"_d_{k}"], "inner").where(
        (F.col("hash_column") == F.col("_d_hash_column")) & (F.col("loaddate") > F.col("_d_loaddate"))
    )
    overrides = {
        "id": F.col("_d_id"),
        "operation": F.lit("update"),
        "currentflag": F.lit(True),
        "expdate": F.lit(None).cast("timestamp"),
        "loaddate": rt.load_stamp(),
    }
    return pairs.select(*[overrides.get(c, F.col(c)).alias(c) for c in stage.columns])


def expirations(stage: DataFrame, versions: DataFrame, spec: DimensionSpec, rt: RunTime) -> DataFrame:
    """Current versions closed because the staged record has another fingerprint."""
    k = spec.dim_key
    s = stage.select(F.col(k).alias("_s_key"), F.col("hash_column").alias("_s_hash"), F.col("loaddate").alias("_s_load"))
    pairs = current_rows(versions).join(s, F.col(k) == F.col("_s_key"), "inner").where(
        (F.col("hash_column") != F.col("_s_hash")) & (F.col("_s_load") > F.col("loaddate"))
    )
    overrides = {
        "operation": F.lit("exp"),
        "currentflag": F.lit(False),
        "expdate": rt.expiry_stamp(),
        "loaddate": rt.load_stamp(),
    }
    have = set(versions.columns)

    def pick(c):
        if c in overrides:
            return overrides[c]
        return F.col(c) if c in have else F.lit(None).cast(stage.schema[c].dataType)

    return pairs.select(*[pick(c).alias(c) for c in stage.columns])


def resolve_same_hash(
    refresh: DataFrame, expire: DataFrame, new: DataFrame, one_task: bool = False
) -> DataFrame:
    """Union of the change sets with one row per fingerprint: the refresh, else the
    expiry (of several the least id), else the new row of the latest record, which is that with the
    greatest ``_moment``. An aggregate, so it combines map-side; ``one_task`` spares few rows the shuffle."""
    cols = [c for c in refresh.columns if c != MOMENT]
    u = refresh.unionByName(expire).unionByName(new, allowMissingColumns=True)
    u = u.coalesce(1) if one_task else u
    return _first_per_hash(u.select(MOMENT, F.struct(*cols).alias("_row")))


def _first_per_hash(changes: DataFrame) -> DataFrame:
    """The change row (``_row``) of each fingerprint that :func:`resolve_same_hash` describes."""
    rank = "CASE _row.operation " + " ".join(f"WHEN '{op}' THEN {r}" for op, r in _RANK.items()) + f" ELSE {len(_RANK)} END"
    stored = f"{rank} < {_RANK['insert']}"
    first_stored = f"min_by(_row, CASE WHEN {stored} THEN struct({rank}, _row.id) END)"
    last_new = f"max_by(_row, CASE WHEN NOT {stored} THEN struct({MOMENT}, _row.id) END)"
    return changes.groupBy("_row.hash_column").agg(F.expr(f"coalesce({first_stored}, {last_new}) AS _row")).select("_row.*")


def assert_unique_keys(batch: DataFrame, keys: list[str]) -> None:
    """Fail when two batch rows share a non-NULL merge key."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    dup = batch.where(cond).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise MergeConflictError(f"two batch rows share merge key {dup[0].asDict()}")


def merge_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    batch_rows: int | None = None,
    limits: JoinLimits = DEFAULT_LIMITS,
    check: bool = True,
) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``: target rows matching a batch key are
    replaced by the batch row in every column; unmatched rows of either side are kept.
    Nothing is deleted; NULL keys never match; new batch columns become NULL on old
    rows. The target is streamed through an anti join against the (checked-size,
    broadcast) batch keys, so it is not shuffled."""
    if check:
        assert_unique_keys(batch, keys)
    n = batch.count() if batch_rows is None else batch_rows
    bkeys = batch.select(*keys)
    if n <= limits.broadcast_rows:
        bkeys = F.broadcast(bkeys)
    kept = target.join(bkeys, keys, "left_anti").select(*target.columns)
    return append_new_columns(kept, batch)


def merge_by_id(
    target: DataFrame, refresh_and_expire: DataFrame, new: DataFrame, batch_rows: int | None = None,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Merge on the version id: refreshed and expired versions replace the row with
    their id, new versions (fresh ids) are always added, so history is never collapsed."""
    merged = merge_upsert(target, refresh_and_expire, ["id"], batch_rows, limits)
    return merged.unionByName(new, allowMissingColumns=True)


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str], limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """Replace target rows whose key occurs in the batch by the whole batch; repeated
    batch keys all stay and NULL key parts never match."""
    bkeys = batch.select(*keys).distinct()
    kept = target.join(broadcast_checked(bkeys, limits), keys, "left_anti").select(*target.columns)
    return append_new_columns(kept, batch)


def broadcast_checked(df: DataFrame, limits: JoinLimits) -> DataFrame:
    return F.broadcast(df) if df.count() <= limits.broadcast_rows else df


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union by name: batch columns the target lacks are NULL on target rows, and
    target columns the batch lacks are NULL on batch rows; no column is dropped."""
    order = list(target.columns) + [c for c in batch.columns if c not in set(target.columns)]
    return target.unionByName(batch, allowMissingColumns=True).select(*order)
