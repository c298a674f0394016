"""Reports over the raw landing tables: fingerprints, flattened JSON, normalised
times, employer lookups, record histories, validation and duplicate batches.

Copies of a landed record share its record id and are identical, so reports count
each record once (:func:`distinct_records`). Per-key reductions use aggregates
(``max_by``, ``min``, ``count``), which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import (
    decimal_value,
    digits_only_mobile,
    fingerprint,
    fingerprint_text,
    is_iso_datetime,
    json_member,
    local_time,
    normalized_json,
    rendered,
)
from dimforge.functions.runtime import RunTime
from dimforge.operators.joins import member_flag, skew_safe_left_join
from dimforge.operators.records import distinct_records, incremental_batch, latest_per_key
from dimforge.operators.sequences import HAS_PREV, with_previous
from dimforge.plans.load import high_watermark
from dimforge.sources.tables import (
    ensure_utc,
    new_work_dir,
    read_dimension,
    read_landing,
    write_and_reload,
)
from dimforge.specs import CLIENTS, EMITTED_AT, EMPLOYEES, RECORD_ID, VISIBLE_AT, DimensionSpec

LOOKUP_RUN = "2024-04-01T00:00:00Z"
INCREMENTAL_RUN = "2024-02-01T00:00:00Z"

# Midnight-UTC runs of the nightly schedule checked for late landing rows.
SCHEDULE_START = "2024-01-01T00:00:00Z"
SCHEDULE_END = "2024-04-01T00:00:00Z"


def _records(spark, data_dir, spec: DimensionSpec) -> DataFrame:
    return distinct_records(read_landing(spark, data_dir, spec))


def _both(spark, data_dir):
    return ((CLIENTS, _records(spark, data_dir, CLIENTS)), (EMPLOYEES, _records(spark, data_dir, EMPLOYEES)))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- per-record transforms ------------------------------------------------------------

def client_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir, CLIENTS).select(
        RECORD_ID, "clientid", fingerprint(CLIENTS.tracked, CLIENTS.json_tracked).alias("hash_column")
    )


def employee_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir, EMPLOYEES).select(
        RECORD_ID, "clientemployeeid", fingerprint(EMPLOYEES.tracked).alias("hash_column")
    )


def client_json_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir, CLIENTS).select(
        RECORD_ID,
        "clientid",
        json_member(F.col("clientname"), "en").alias("clientname_en"),
        json_member(F.col("clientname"), "ar").alias("clientname_ar"),
        json_member(F.col("address"), "governorate").alias("address_governorate"),
        json_member(F.col("address"), "city").alias("address_city"),
        json_member(F.col("address"), "street").alias("address_street"),
    )


def landing_time_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    cli = _records(spark, data_dir, CLIENTS).select(
        F.lit("client").alias("entity"), RECORD_ID,
        local_time(F.col("createdat"), 3).alias("created_local"),
        local_time(F.col("lastmodifiedat"), 2).alias("modified_local"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_local"),
    )
    emp = _records(spark, data_dir, EMPLOYEES).select(
        F.lit("employee").alias("entity"), RECORD_ID,
        local_time(F.col("createdat"), 3).alias("created_local"),
        local_time(F.col("lastmodifiedat"), 3).alias("modified_local"),
        local_time(F.col("deletedtime"), 3).alias("deleted_local"),
    )
    return cli.unionByName(emp)


def employee_client_lookup(spark: SparkSession, data_dir: str, run_ts=LOOKUP_RUN) -> DataFrame:
    """Each visible employee record with its employer resolved among visible client
    records; repeated client records never repeat an employee row."""
    rt = RunTime.of(run_ts)
    emp = distinct_records(read_landing(spark, data_dir, EMPLOYEES).where(F.col(VISIBLE_AT) <= rt.instant_col()))
    clients = read_landing(spark, data_dir, CLIENTS).where(F.col(VISIBLE_AT) <= rt.instant_col()).select("clientid")
    j = member_flag(emp.select(RECORD_ID, "clientemployeeid", "clientid"), "clientid", clients, "resolved_clientid")
    return j.select(RECORD_ID, "clientemployeeid", F.col("clientid").alias("sent_clientid"), "resolved_clientid")


# ---- keys and arrivals ------------------------------------------------------------------

def landing_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for spec, recs in _both(spark, data_dir):
        k = spec.landing_key
        order = F.struct(F.col(EMITTED_AT), F.col(VISIBLE_AT), F.col(RECORD_ID))
        parts.append(
            recs.where(F.col(k).isNotNull())
            .groupBy(k)
            .agg(
                F.max_by(F.struct(RECORD_ID, EMITTED_AT), order).alias("_l"),
                F.count("*").alias("records"),
            )
            .select(
                F.lit(spec.name).alias("entity"), F.col(k).alias("business_key"),
                F.col(f"_l.{RECORD_ID}").alias(RECORD_ID), F.col(f"_l.{EMITTED_AT}").alias(EMITTED_AT),
                "records",
            )
        )
    return _union(parts)


def landing_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for spec in (CLIENTS, EMPLOYEES):
        raw = read_landing(spark, data_dir, spec)
        row = F.struct(*[F.col(c) for c in raw.columns])
        parts.append(
            raw.groupBy(RECORD_ID)
            .agg(F.count("*").alias("copies"), F.count_distinct(row).alias("_forms"))
            .where(F.col("copies") > 1)
            .select(F.lit(spec.name).alias("entity"), RECORD_ID, "copies", (F.col("_forms") == 1).alias("identical"))
        )
    return _union(parts)


def late_landing_rows(spark: SparkSession, data_dir: str, first=SCHEDULE_START, last=SCHEDULE_END) -> DataFrame:
    """Records emitted at or before some scheduled run but visible only after it; the
    watermark of every later run is past them, so a nightly schedule never loads them."""
    ensure_utc(spark)
    start, end = RunTime.of(first).instant_col(), RunTime.of(last).instant_col()
    parts = []
    for spec, recs in _both(spark, data_dir):
        e = F.col(EMITTED_AT)
        day = F.date_trunc("day", e)
        ceil = F.when(day == e, day).otherwise(day + F.expr("INTERVAL 1 DAY"))
        run = F.greatest(ceil, start)
        parts.append(
            recs.where(e.isNotNull())
            .withColumn("missed_run", run)
            .where((F.col("missed_run") <= end) & (F.col("missed_run") < F.col(VISIBLE_AT)))
            .select(
                F.lit(spec.name).alias("entity"), RECORD_ID, F.col(spec.landing_key).alias("business_key"),
                EMITTED_AT, VISIBLE_AT, "missed_run",
            )
        )
    return _union(parts)


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    parts = []
    for spec, recs in _both(spark, data_dir):
        delay_us = F.unix_micros(F.col(VISIBLE_AT)) - F.unix_micros(F.col(EMITTED_AT))
        parts.append(
            recs.groupBy(F.to_date(F.col(VISIBLE_AT)).alias("day"))
            .agg(
                F.count("*").alias("records"),
                F.count_if(F.col(EMITTED_AT).isNull()).alias("null_emitted"),
                F.max(EMITTED_AT).alias("last_emitted"),
                F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
                F.count_if(delay_us > F.lit(3_600_000_000)).alias("delayed_over_hour"),
            )
            .select(F.lit(spec.name).alias("entity"), "day", "records", "null_emitted", "last_emitted",
                    "max_delay_seconds", "delayed_over_hour")
        )
    return _union(parts)


def first_seen_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _records(spark, data_dir, CLIENTS).where(F.col("clientid").isNotNull())
    firsts = recs.groupBy("clientid").agg(
        F.min(EMITTED_AT).alias("first_emitted"), F.min(VISIBLE_AT).alias("first_visible"), F.count("*").alias("records")
    )
    known = read_dimension(spark, data_dir, CLIENTS).select("clientid").where(F.col("clientid").isNotNull()).distinct() \
        .withColumn("in_dimension", F.lit(True))
    return firsts.join(known, "clientid", "left").select(
        "clientid", "first_emitted", "first_visible", "records", F.coalesce("in_dimension", F.lit(False)).alias("in_dimension")
    )


def _client_first_visible(spark, data_dir) -> DataFrame:
    return read_landing(spark, data_dir, CLIENTS).where(F.col("clientid").isNotNull()).groupBy("clientid").agg(
        F.min(VISIBLE_AT).alias("first_client_seen")
    )


def orphan_employees(spark: SparkSession, data_dir: str, run_ts=LOOKUP_RUN) -> DataFrame:
    """Employees whose latest visible record names an employer with no visible client
    record (or none), with the time that employer first became visible, if ever."""
    rt = RunTime.of(run_ts)
    emp = read_landing(spark, data_dir, EMPLOYEES).where(F.col(VISIBLE_AT) <= rt.instant_col())
    latest = latest_per_key(emp.select("clientemployeeid", "clientid", EMITTED_AT, VISIBLE_AT, RECORD_ID), "clientemployeeid")
    j = skew_safe_left_join(latest, _client_first_visible(spark, data_dir), "clientid")
    seen = F.col("first_client_seen")
    return j.where(F.col("clientid").isNull() | seen.isNull() | (seen > rt.instant_col())).select(
        "clientemployeeid", "clientid", "first_client_seen"
    )


def resolvable_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employee versions stored without an employer whose latest record names
    an employer that has landed since; re-sending the employee would fill it."""
    dim = read_dimension(spark, data_dir, EMPLOYEES)
    orphans = dim.where(F.col("currentflag") & F.col("clientid").isNull()).select("id", "employeeid")
    emp = read_landing(spark, data_dir, EMPLOYEES).select("clientemployeeid", "clientid", EMITTED_AT, VISIBLE_AT, RECORD_ID)
    wanted = emp.join(orphans.select(F.col("employeeid").alias("clientemployeeid")).distinct(), "clientemployeeid", "left_semi")
    latest = latest_per_key(wanted, "clientemployeeid").select(
        F.col("clientemployeeid").alias("employeeid"), F.col("clientid").alias("sent_clientid")
    )
    firsts = _client_first_visible(spark, data_dir).select(
        F.col("clientid").alias("sent_clientid"), F.col("first_client_seen").alias("client_first_visible")
    )
    resolved = skew_safe_left_join(orphans.join(latest, "employeeid"), firsts, "sent_clientid", how="inner")
    return resolved.select("id", "employeeid", "sent_clientid", "client_first_visible")


# ---- record histories -------------------------------------------------------------------

ORDER = [EMITTED_AT, VISIBLE_AT, RECORD_ID]


def _history(spark, data_dir, spec: DimensionSpec) -> DataFrame:
    return _records(spark, data_dir, spec).where(F.col(spec.landing_key).isNotNull() & F.col(EMITTED_AT).isNotNull())


def employee_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _history(spark, data_dir, EMPLOYEES).select("clientemployeeid", "clientid", *ORDER)
    p = with_previous(recs, "clientemployeeid", ORDER, ["clientid"])
    return p.where(F.col(HAS_PREV) & ~F.col("prev_clientid").eqNullSafe(F.col("clientid"))).select(
        "clientemployeeid", F.col("prev_clientid").alias("from_clientid"), F.col("clientid").alias("to_clientid"),
        F.col(EMITTED_AT).alias("moved_at"),
    )


def salary_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _history(spark, data_dir, EMPLOYEES).select(
        "clientemployeeid", decimal_value(F.col("salary_aibyte_transform")).alias("new_salary"), *ORDER
    )
    p = with_previous(recs, "clientemployeeid", ORDER, ["new_salary"]).withColumnRenamed("prev_new_salary", "old_salary")
    return p.where(
        F.col("old_salary").isNotNull() & F.col("new_salary").isNotNull() & (F.col("old_salary") != F.col("new_salary"))
    ).select(
        "clientemployeeid", "old_salary", "new_salary",
        F.when(F.col("old_salary") != 0, F.col("new_salary") / F.col("old_salary")).alias("ratio"),
        F.col(EMITTED_AT).alias("changed_at"),
    )


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose tracked fields return to an earlier, non-adjacent state. The
    fingerprint merge keys versions by fingerprint, so such a return overwrites the
    old version instead of adding one."""
    recs = _history(spark, data_dir, CLIENTS).select(
        "clientid", fingerprint(CLIENTS.tracked, CLIENTS.json_tracked).alias("hash_column"), *ORDER
    )
    p = with_previous(recs, "clientid", ORDER, ["hash_column"])
    starts = p.where(~F.col(HAS_PREV) | (F.col("prev_hash_column") != F.col("hash_column")))
    return (
        starts.groupBy("clientid", "hash_column")
        .agg(F.count("*").alias("occurrences"), F.min(EMITTED_AT).alias("first_emitted"))
        .where(F.col("occurrences") >= 2)
    )


def tracked_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked client field: consecutive record pairs where it changed, all pairs,
    and pairs where it was the only change."""
    recs = _history(spark, data_dir, CLIENTS)
    vals = [
        F.coalesce(rendered(normalized_json(F.col(f)) if f in CLIENTS.json_tracked else F.col(f)), F.lit(""))
        for f in CLIENTS.tracked
    ]
    names = [f"_v{i}" for i in range(len(vals))]
    cur = recs.select("clientid", *ORDER, *[v.alias(n) for v, n in zip(vals, names)])
    p = with_previous(cur, "clientid", ORDER, names).where(F.col(HAS_PREV))
    changed = p.select(*[(F.col(f"prev_{n}") != F.col(n)).alias(f"_c{i}") for i, n in enumerate(names)])
    n_changed = sum(F.col(f"_c{i}").cast("int") for i in range(len(names)))
    flags = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_c{i}").alias("changed")) for i, f in enumerate(CLIENTS.tracked)])
    exploded = changed.select(n_changed.alias("_n"), F.explode(flags).alias("_f"))
    agg = exploded.groupBy(F.col("_f.field").alias("field")).agg(
        F.count_if(F.col("_f.changed")).alias("changes"),
        F.count("*").alias("pairs"),
        F.count_if(F.col("_f.changed") & (F.col("_n") == 1)).alias("sole_changes"),
    )
    fields = spark.createDataFrame([(f,) for f in CLIENTS.tracked], "field string")
    return fields.join(agg, "field", "left").select(
        "field", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("changes", "pairs", "sole_changes")]
    )


def mobile_number_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _records(spark, data_dir, EMPLOYEES).where(
        F.col("clientemployeeid").isNotNull() & F.col("mobilenumber").isNotNull()
    )
    per_number = recs.groupBy("clientemployeeid", "mobilenumber").agg(F.min(EMITTED_AT).alias("_first"))
    ordered = F.array_sort(
        F.collect_list(F.struct(F.col("_first").isNull().alias("a"), F.col("_first").alias("b"), F.col("mobilenumber").alias("c")))
    )
    return (
        per_number.groupBy("clientemployeeid")
        .agg(
            F.count("*").alias("numbers"),
            F.count_distinct(digits_only_mobile(F.col("mobilenumber"))).alias("digit_numbers"),
            ordered.alias("_o"),
        )
        .where(F.col("numbers") >= 2)
        .select("clientemployeeid", "numbers", "digit_numbers", F.col("_o.c").alias("numbers_in_order"))
    )


def json_format_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _records(spark, data_dir, CLIENTS).where(F.col("clientid").isNotNull() & F.col("clientname").isNotNull())
    return (
        recs.groupBy("clientid", normalized_json(F.col("clientname")).alias("normalized_name"))
        .agg(F.count_distinct("clientname").alias("raw_forms"), F.count("*").alias("records"))
        .where(F.col("raw_forms") > 1)
    )


def hash_separator_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint texts produced by more than one distinct tuple of rendered tracked
    values (NULL kept apart from ''): the '::' join without escaping lets NULL and ''
    coincide and lets a '::' inside a value shift fields."""
    recs = _records(spark, data_dir, CLIENTS)
    vals = [rendered(normalized_json(F.col(f)) if f in CLIENTS.json_tracked else F.col(f)) for f in CLIENTS.tracked]
    text = fingerprint_text(vals)
    tuple_id = F.struct(*[v.alias(f"v{i}") for i, v in enumerate(vals)])
    return (
        recs.groupBy(text.alias("_text"))
        .agg(F.count_distinct(tuple_id).alias("tuples"), F.count("*").alias("records"))
        .where(F.col("tuples") > 1)
        .select(F.md5("_text").alias("hash_column"), "tuples", "records")
    )


# ---- run batches --------------------------------------------------------------------------

def _batch(spark, data_dir, spec, rt) -> DataFrame:
    wm = high_watermark(read_dimension(spark, data_dir, spec))
    return incremental_batch(read_landing(spark, data_dir, spec), rt.instant_col(), wm)


def landing_incremental_scan(spark: SparkSession, data_dir: str, run_ts=INCREMENTAL_RUN) -> DataFrame:
    ensure_utc(spark)
    rt = RunTime.of(run_ts)
    return _union([
        _batch(spark, data_dir, spec, rt).select(
            F.lit(spec.name).alias("entity"), RECORD_ID, F.col(spec.landing_key).alias("business_key"), EMITTED_AT
        )
        for spec in (CLIENTS, EMPLOYEES)
    ])


def batch_duplicate_keys(spark: SparkSession, data_dir: str, run_ts=INCREMENTAL_RUN) -> DataFrame:
    """Keys sent more than once in one run's batch, with how many fingerprints they carry."""
    ensure_utc(spark)
    rt = RunTime.of(run_ts)
    parts = []
    for spec in (CLIENTS, EMPLOYEES):
        k = spec.landing_key
        recs = distinct_records(_batch(spark, data_dir, spec, rt)).where(F.col(k).isNotNull())
        parts.append(
            recs.groupBy(k)
            .agg(F.count("*").alias("records"), F.count_distinct(fingerprint(spec.tracked, spec.json_tracked)).alias("fingerprints"))
            .where(F.col("records") > 1)
            .select(F.lit(spec.name).alias("entity"), F.col(k).alias("business_key"), "records", "fingerprints")
        )
    return _union(parts)


# ---- validation ---------------------------------------------------------------------------

def _json_object_ok(c) -> F.Column:
    """Whether the whole text is one JSON object; repeated members and outer white space are fine.

    Keys exist only if the text starts with an object. Twice in a list, it makes two elements only
    if nothing else follows the object."""
    twice = F.json_array_length(F.concat(F.lit("["), c, F.lit(","), c, F.lit("]")))
    return F.json_object_keys(c).isNotNull() & (twice == 2)


def _time_ok(c) -> F.Column:
    return is_iso_datetime(c) & c.try_cast("timestamp").isNotNull()


def landing_reasons(spec: DimensionSpec) -> F.Column:
    """Sorted distinct reasons a landing record cannot be loaded (empty when usable)."""
    key = F.col(spec.landing_key)
    checks = [
        ("null_key", key.isNull() | (F.trim(key) == "")),
        ("null_emitted", F.col(EMITTED_AT).isNull()),
    ]
    if spec is CLIENTS:
        checks.append(("bad_json", _bad_any(["clientname", "address"], _json_object_ok)))
        checks.append(("bad_time", _bad_any(["createdat", "lastmodifiedat"], _time_ok)))
    else:
        checks.append(("bad_time", _bad_any(["createdat", "lastmodifiedat", "deletedtime"], _time_ok)))
        sal = F.col("salary_aibyte_transform")
        checks.append(("bad_salary", sal.isNotNull() & decimal_value(sal).isNull()))
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def _bad_any(cols, ok) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c).isNotNull() & ~F.coalesce(ok(F.col(c)), F.lit(False)))
    return cond


def validate_landing(spark: SparkSession, data_dir: str, spec: DimensionSpec, out_dir: str | None = None) -> DataFrame:
    """Split landing records into a clean table (usable, once each) and a quarantine
    table (with reasons); returns the quarantine."""
    out_dir = out_dir or new_work_dir(spark, f"{spec.name}_validation")
    recs = _records(spark, data_dir, spec).withColumn("_reasons", landing_reasons(spec))
    recs = write_and_reload(spark, recs, f"{out_dir}/checked")
    write_and_reload(spark, recs.where(F.size("_reasons") == 0).drop("_reasons"), f"{out_dir}/clean")
    quarantine = recs.where(F.size("_reasons") > 0).select(RECORD_ID, spec.landing_key, F.col("_reasons").alias("reasons"))
    return write_and_reload(spark, quarantine, f"{out_dir}/quarantine")


def client_landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_landing(spark, data_dir, CLIENTS)


def employee_landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_landing(spark, data_dir, EMPLOYEES)
