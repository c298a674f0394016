"""Reports over the stored dimensions: current views, version counts, headcounts,
integrity rules and history.

All are aggregates or equi-joins of aggregates, so one hot key (an employer holding
a large share of employees) is combined map-side before any shuffle; joins against a
hot employer key go through :func:`skew_safe_left_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.joins import skew_safe_left_join
from dimforge.operators.scd import current_rows
from dimforge.operators.sequences import HAS_PREV, with_previous
from dimforge.sources.tables import ensure_utc, read_dimension
from dimforge.specs import CLIENTS, EMPLOYEES, WATERMARK_FLOOR


def _dims(spark, data_dir):
    return (
        (CLIENTS, read_dimension(spark, data_dir, CLIENTS)),
        (EMPLOYEES, read_dimension(spark, data_dir, EMPLOYEES)),
    )


def current_versions(spark: SparkSession, data_dir: str, dimension: str = "client") -> DataFrame:
    """Open versions of a dimension, all columns unchanged."""
    spec = CLIENTS if dimension == "client" else EMPLOYEES
    return current_rows(read_dimension(spark, data_dir, spec))


def current_employee_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions of the employee dimension, all 19 columns unchanged."""
    return current_versions(spark, data_dir, "employee")


def dimension_high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load stamp of each dimension over all versions; the floor when empty."""
    parts = [
        dim.agg(
            F.lit(spec.name).alias("dimension"),
            F.coalesce(F.max("loaddate"), F.lit(WATERMARK_FLOOR).cast("timestamp_ntz")).alias("watermark"),
        )
        for spec, dim in _dims(spark, data_dir)
    ]
    return parts[0].unionByName(parts[1])


def client_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = read_dimension(spark, data_dir, CLIENTS)
    return dim.where(F.col("clientid").isNotNull()).groupBy("clientid").agg(
        F.count("*").alias("versions"),
        F.count_if(~F.col("currentflag")).alias("expired"),
        F.count_if(F.col("currentflag")).alias("current"),
        F.countDistinct("hash_column").alias("distinct_hashes"),
        F.min("client_createdat_local").alias("first_created"),
        F.max("loaddate").alias("last_loaded"),
    )


def employee_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = read_dimension(spark, data_dir, EMPLOYEES)
    return dim.where(F.col("employeeid").isNotNull()).groupBy("employeeid").agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("currentflag")).alias("current"),
        F.countDistinct("employee_mobile").alias("mobiles"),
        F.countDistinct("clientid").alias("employers"),
        F.max("loaddate").alias("last_loaded"),
    )


def employee_headcount_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(read_dimension(spark, data_dir, EMPLOYEES))
    return cur.groupBy("clientid").agg(
        F.countDistinct("employeeid").alias("employees"),
        F.count("*").alias("rows"),
        F.count_if(F.col("employee_status") == "ACTIVE").alias("active"),
        F.count_if(F.col("employee_deletedat_local").isNotNull()).alias("deleted"),
    )


def headcount_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared employee count of each current client row against the employees
    currently stored for it (counted per employer first, so no row fan-out)."""
    clients = current_rows(read_dimension(spark, data_dir, CLIENTS)).where(F.col("clientid").isNotNull())
    counted = (
        current_rows(read_dimension(spark, data_dir, EMPLOYEES))
        .where(F.col("clientid").isNotNull())
        .groupBy("clientid")
        .agg(F.countDistinct("employeeid").alias("counted"))
    )
    j = clients.select("clientid", F.col("id").alias("client_row_id"), F.col("numofemployees").alias("declared")).join(
        counted, "clientid", "left"
    )
    return j.select(
        "clientid",
        "client_row_id",
        "declared",
        F.coalesce(F.col("counted"), F.lit(0)).cast("bigint").alias("counted"),
        (F.col("declared") - F.coalesce(F.col("counted"), F.lit(0))).cast("double").alias("gap"),
    )


def clients_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(read_dimension(spark, data_dir, CLIENTS))
    return cur.groupBy("address_governorate", "address_city", "industrytype").agg(
        F.countDistinct("clientid").alias("clients"),
        F.count("*").alias("rows"),
        F.sum("numofemployees").alias("declared_employees"),
    )


def employee_eligibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(read_dimension(spark, data_dir, EMPLOYEES))
    return cur.groupBy("clientid", "employee_salarytype").agg(
        F.count("*").alias("employees"),
        F.count_if(F.col("iseligibleforadvancerequest")).alias("advance_eligible"),
        F.count_if(F.col("iseligibleforclaimrequest")).alias("claim_eligible"),
        F.count_if(F.col("advancerequestrequiresapproval")).alias("needs_approval"),
        F.count_if(F.col("advancerequestrequiresapproval").isNull()).alias("unknown_approval"),
        F.count_if(F.col("tookfirstsalary")).alias("paid_once"),
    )


def deleted_employees_still_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletions are not detected by the loads: a deleted time is an ordinary Type 1
    attribute, so such employees stay current."""
    cur = current_rows(read_dimension(spark, data_dir, EMPLOYEES))
    return cur.where(F.col("employee_deletedat_local").isNotNull()).select(
        "id", "employeeid", "clientid", "employee_deletedat_local", "loaddate"
    )


def duplicate_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for spec, dim in _dims(spark, data_dir):
        k = spec.dim_key
        cur = current_rows(dim).where(F.col(k).isNotNull())
        many = cur.groupBy(k).agg(F.count("*").alias("current_versions")).where(F.col("current_versions") >= 2)
        parts.append(
            skew_safe_left_join(cur, many, k, how="inner").select(
                F.lit(spec.name).alias("dimension"), F.col(k).alias("business_key"), "id", "hash_column", "loaddate",
                "current_versions",
            )
        )
    return parts[0].unionByName(parts[1])


def keys_without_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose versions are all expired: later loads refresh or expire only current
    versions and insert only unseen keys, so such a key is silently skipped."""
    parts = []
    for spec, dim in _dims(spark, data_dir):
        k = spec.dim_key
        parts.append(
            dim.where(F.col(k).isNotNull())
            .groupBy(k)
            .agg(
                F.count("*").alias("versions"),
                F.count_if(F.col("currentflag")).alias("_cur"),
                F.max("expdate").alias("last_expdate"),
            )
            .where(F.col("_cur") == 0)
            .select(F.lit(spec.name).alias("dimension"), F.col(k).alias("business_key"), "versions", "last_expdate")
        )
    return parts[0].unionByName(parts[1])


INTEGRITY_RULES = ("many_current", "no_current", "flag_expdate", "operation_flag", "null_key", "repeated_hash")


def dimension_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each rule break per dimension; every rule appears, zero included."""
    parts = []
    for spec, dim in _dims(spark, data_dir):
        k = spec.dim_key
        per_key = dim.where(F.col(k).isNotNull()).groupBy(k).agg(
            F.count_if(F.col("currentflag")).alias("cur"), F.count("*").alias("n"),
            F.count_if(F.col("currentflag") == F.lit(False)).alias("closed"),
        ).agg(
            F.count_if(F.col("cur") > 1).alias("many_current"),
            F.count_if(F.col("closed") == F.col("n")).alias("no_current"),
        )
        rows = dim.agg(
            F.count_if(
                (F.col("currentflag") & F.col("expdate").isNotNull()) | (~F.col("currentflag") & F.col("expdate").isNull())
            ).alias("flag_expdate"),
            F.count_if((F.col("operation") == "exp") != (F.col("currentflag") == F.lit(False))).alias("operation_flag"),
            F.count_if(F.col(k).isNull()).alias("null_key"),
        )
        hashes = dim.groupBy("hash_column").count().agg(F.count_if(F.col("count") > 1).alias("repeated_hash"))
        wide = per_key.crossJoin(rows).crossJoin(hashes)
        stack = ", ".join(f"'{r}', cast({r} as bigint)" for r in INTEGRITY_RULES)
        parts.append(
            wide.select(F.lit(spec.name).alias("dimension"), F.expr(f"stack({len(INTEGRITY_RULES)}, {stack}) as (rule, count)"))
        )
    return parts[0].unionByName(parts[1])


ATTRIBUTES_SHOWN = ("client_status", "clientname_en", "clienttype", "numofemployees", "salaryadvanceaccesslevel")


def hidden_type2_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version pairs of one client with different fingerprints but equal stored
    attributes: only an unstored tracked field changed. Joined on the key plus the
    shown attributes (NULL-safe), so only pairs that match are ever produced."""
    dim = read_dimension(spark, data_dir, CLIENTS).where(F.col("clientid").isNotNull())
    cols = ["clientid", "id", "hash_column", *ATTRIBUTES_SHOWN]
    a = dim.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = dim.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    cond = (F.col("a_clientid") == F.col("b_clientid")) & (F.col("a_id") < F.col("b_id")) & (
        F.col("a_hash_column") != F.col("b_hash_column")
    )
    for c in ATTRIBUTES_SHOWN:
        cond = cond & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    return a.join(b, cond).select(F.col("a_clientid").alias("clientid"), F.col("a_id").alias("id_a"), F.col("b_id").alias("id_b"))


def client_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive versions of each client, ordered by load
    stamp, then closed before open, then expiry, then id (NULLs first)."""
    dim = read_dimension(spark, data_dir, CLIENTS).select(
        "clientid", "client_status", "loaddate", "currentflag", "expdate", "id"
    )
    p = with_previous(dim, "clientid", ["loaddate", "currentflag", "expdate", "id"], ["client_status"])
    return (
        p.where(F.col(HAS_PREV) & ~F.col("prev_client_status").eqNullSafe(F.col("client_status")))
        .groupBy(F.col("prev_client_status").alias("from_status"), F.col("client_status").alias("to_status"))
        .agg(F.count("*").alias("transitions"))
    )


def employee_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees with their employer's current attributes. The join key is the
    employer, which can be heavily skewed, so it runs through the size-checked,
    salted left join."""
    emp = current_rows(read_dimension(spark, data_dir, EMPLOYEES)).select(
        F.col("id").alias("employee_row_id"), "employeeid", "employee_status", "employee_salarytype",
        "iseligibleforadvancerequest", "clientid",
    )
    cli = current_rows(read_dimension(spark, data_dir, CLIENTS)).where(F.col("clientid").isNotNull()).select(
        "clientid", F.col("id").alias("client_row_id"), "client_status", "clientname_en", "clienttype",
        "industrytype", "address_governorate",
    )
    return skew_safe_left_join(emp, cli, "clientid")


def versions_as_of(dim: DataFrame, key: str, created_local: str, as_of: str) -> DataFrame:
    """The versions in effect at an instant, with ``valid_from`` and ``valid_to``.

    Closing and refreshing overwrite ``loaddate``, so periods come from the closings alone: a
    version ends 3 hours before its ``expdate`` (which is written 3 hours ahead) and begins when
    the one before it ended, or else when its subject was created. A NULL bound is open. Two
    versions that are open at once are both returned. A row without a key has no other versions.
    """
    from dimforge.functions.runtime import RunTime

    at = RunTime.of(as_of).instant_col()
    three_hours = F.expr("INTERVAL 3 HOURS")
    own = F.coalesce(F.col(key), F.concat(F.lit("row "), "id"))
    end = F.coalesce(F.unix_micros("valid_to"), F.lit(2**62))
    earlier = Window.partitionBy(own).orderBy(end).rangeBetween(Window.unboundedPreceding, -1)
    created = F.col(created_local).cast("timestamp") - three_hours
    dated = dim.withColumn("valid_to", F.col("expdate") - three_hours).withColumn(
        "valid_from", F.coalesce(F.max("valid_to").over(earlier), created)
    )
    return dated.where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    )


def dimension_as_of(spark: SparkSession, data_dir: str, as_of: str = "2023-07-01T00:00:00Z") -> DataFrame:
    """Each client's stored attributes as they stood at a past instant.

    Untracked attributes were overwritten in place, so they show their last written value."""
    ensure_utc(spark)
    found = versions_as_of(read_dimension(spark, data_dir, CLIENTS), "clientid", "client_createdat_local", as_of)
    return found.select(
        "id", "clientid", "valid_from", "valid_to", "hash_column", "clientname_en", "clienttype", "client_status",
        "industrytype", "address_governorate", "address_city", "numofemployees", "salaryadvanceaccesslevel",
        "client_createdat_local", "client_modifiedat_local",
    )


def employee_dimension_as_of(spark: SparkSession, data_dir: str, as_of: str = "2023-07-01T00:00:00Z") -> DataFrame:
    """Each employee's stored version, employer included, as it stood at a past instant."""
    ensure_utc(spark)
    found = versions_as_of(read_dimension(spark, data_dir, EMPLOYEES), "employeeid", "employee_createdat_local", as_of)
    return found.select(
        "id", "employeeid", "valid_from", "valid_to", "hash_column", "clientid", "employee_mobile", "employee_status",
        "employee_salarytype", "employee_createdat_local", "employee_modifiedat_local", "employee_deletedat_local",
    )


def _contract_check(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    from dimforge.operators.contracts import contract_report
    from dimforge.sources.tables import read_table

    return contract_report(spark, read_table(spark, data_dir, spec.table), spec)


def client_dimension_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client dimension against its 18-column contract: types, extras, id NULLs and repeats."""
    return _contract_check(spark, data_dir, CLIENTS)


def employee_dimension_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee dimension against its 19-column contract."""
    return _contract_check(spark, data_dir, EMPLOYEES)
