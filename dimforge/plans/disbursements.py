"""A fact table of disbursements, each tied to the dimension versions in effect when it was paid.

The landing tables hold no payments, so each employee record with a readable salary stands for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.runtime import parse_instant
from dimforge.operators.records import distinct_records
from dimforge.operators.sequences import in_ranges, previous_in_ranges, running_in_ranges
from dimforge.sources.tables import committed_units, ensure_utc, new_work_dir, read_dimension, read_landing, read_units, write_once
from dimforge.specs import CLIENTS, EMITTED_AT, EMPLOYEES, LOCAL_OFFSET_HOURS, RECORD_ID

# Amounts that a payment can have: up to 16 digits and up to two decimals.
AMOUNT_PATTERN = r"\A[0-9]{1,16}(\.[0-9]{1,2})?\z"
FACTS = (
    "disbursement_id string, paid_at timestamp, amount decimal(18,2), employeeid string, clientid string, "
    "employee_version_id string, client_version_id string"
)
# Bounds of open periods.
BEGINNING, FAR = parse_instant("0001-01-01"), parse_instant("9999-12-31")


def effective_spans(dim: DataFrame, key: str, created_local: str) -> DataFrame:
    """``key``, ``at`` and ``version``: from ``at`` until the key's next row, ``version`` is in effect.

    A version ends when it was closed and begins at the closing before that, or, before any closing,
    when its subject was created. Of several at once the least id counts; NULL means none."""
    offset = F.make_dt_interval(hours=F.lit(LOCAL_OFFSET_HOURS))
    versions = dim.where(F.col(key).isNotNull()).groupBy(
        key,
        F.coalesce(F.col("expdate") - offset, F.lit(FAR)).alias("end"),
        F.coalesce(F.col(created_local).cast("timestamp") - offset, F.lit(BEGINNING)).alias("created"),
    ).agg(F.min("id").alias("version"))
    order = ["end", "created"]
    rows = previous_in_ranges(in_ranges(versions, key, order), key, order, ["end"])
    # The closing before a version is the last change of ``end`` up to it.
    rows = rows.withColumn("after", F.when(F.col("prev_end") < F.col("end"), F.col("prev_end")))
    rows = running_in_ranges(rows.withColumn("least", F.col("version")), key, order, after="max", least="min")
    changes = rows.select(
        key,
        F.when(F.col("after").isNotNull() | (F.col("created") < F.col("end")), F.coalesce("after", "created")).alias("begin"),
        F.when(F.col("after").isNull(), F.col("least")).otherwise(F.col("version")).alias("version"),
        F.when(F.col("end") < F.lit(FAR), F.col("end")).alias("end"),
    ).select(key, F.expr("stack(2, begin, version, end, NULL) AS (at, version)"))
    return changes.where(F.col("at").isNotNull()).groupBy(key, "at").agg(F.min("version").alias("version"))


def with_version_at(facts: DataFrame, spans: DataFrame, key: str, at: str, fact_id: str, out: str) -> DataFrame:
    """Add to each fact, as ``out``, the version of its ``key`` in effect at its time ``at``.

    Facts and spans are merged in time order and each fact takes the last span before it, so neither
    a key with most of the facts nor one with most of the versions meets in one task or multiplies rows."""
    fact = F.struct(*facts.columns)
    events = facts.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.col(fact_id).alias("_id"), fact.alias("_fact")).unionByName(
        # NULL ids sort first, so a version that begins at the time of a fact is in effect.
        spans.select(F.col(key).alias("_key"), F.col("at").alias("_at"), F.lit(None).cast("string").alias("_id"),
                     F.struct("at", "version").alias("_span")),
        allowMissingColumns=True,
    )
    order = ["_at", "_id"]
    # No span has a NULL key, so facts without key find none.
    found = running_in_ranges(in_ranges(events, "_key", order, keep_null_keys=True), "_key", order, _span="max")
    return found.where(F.col("_id").isNotNull()).select("_fact.*", F.col("_span.version").alias(out))


def load_disbursements(payments: DataFrame, clients: DataFrame, employees: DataFrame, home: str) -> DataFrame:
    """Append the ``payments`` that the fact table in ``home`` lacks, and return the whole table.

    ``payments`` have ``disbursement_id``, ``paid_at``, ``amount``, ``employeeid`` and ``clientid``;
    repeats count once. ``clients`` and ``employees`` are the stored dimensions. A run that was cut off leaves nothing
    behind; facts written earlier keep the versions they were given."""
    spark = payments.sparkSession
    stored = read_units(spark, home, FACTS)
    new = payments.dropDuplicates(["disbursement_id"]).join(stored.select("disbursement_id"), "disbursement_id", "left_anti")
    for dim, key, created, out in (
        (employees, "employeeid", "employee_createdat_local", "employee_version_id"),
        (clients, "clientid", "client_createdat_local", "client_version_id"),
    ):
        new = with_version_at(new, effective_spans(dim, key, created), key, "paid_at", "disbursement_id", out)
    write_once(spark, new, home, f"load={len(committed_units(spark, home)):010d}")
    return read_units(spark, home, FACTS)


def disbursement_fact_load(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Every disbursement with the employee version and the employer version in effect when it was paid."""
    ensure_utc(spark)
    salary = F.col("salary_aibyte_transform")
    payments = distinct_records(read_landing(spark, data_dir, EMPLOYEES)).where(
        F.col(EMITTED_AT).isNotNull() & salary.rlike(AMOUNT_PATTERN)
    ).select(
        F.col(RECORD_ID).alias("disbursement_id"), F.col(EMITTED_AT).alias("paid_at"), salary.cast("decimal(18,2)").alias("amount"),
        F.col("clientemployeeid").alias("employeeid"), "clientid",
    )
    return load_disbursements(
        payments, read_dimension(spark, data_dir, CLIENTS), read_dimension(spark, data_dir, EMPLOYEES),
        home or new_work_dir(spark, "disbursements"),
    )
