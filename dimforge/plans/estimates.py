"""Capacity reports: distinct keys per employer and per day, and salary quantiles.

Distinct counts are exact but shaped for scale: the distinct (group, key) pairs are
reduced first (spread over tasks by the pair, so a hot employer is not one task) and
then counted per group with a map-side combine. A HyperLogLog sketch would save that
shuffle, but with one hash collision it can miss a 5% bound on small groups, so it
is only used when ``sketch_rsd`` is given. Quantiles use Spark's quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import decimal_value
from dimforge.operators.records import latest_per_key
from dimforge.sources.tables import ensure_utc, read_landing
from dimforge.specs import CLIENTS, EMITTED_AT, EMPLOYEES, RECORD_ID

# Accuracy of the quantile sketches: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_per_group(df: DataFrame, group: list[Column], key: str, out: str, sketch_rsd: float | None = None) -> DataFrame:
    """Distinct non-NULL ``key`` values per group (NULL groups kept), with the exact
    number of distinct records alongside."""
    named = df.select(*[g for g in group], F.col(key).alias("_k"), F.col(RECORD_ID).alias("_r"))
    names = [c for c in named.columns if c not in ("_k", "_r")]
    records = named.select(*names, "_r").distinct().groupBy(*names).agg(F.count("*").alias("records"))
    if sketch_rsd is not None:
        keys = named.groupBy(*names).agg(F.approx_count_distinct("_k", sketch_rsd).alias(out))
    else:
        pairs = named.where(F.col("_k").isNotNull()).select(*names, "_k").distinct()
        keys = pairs.groupBy(*names).agg(F.count("*").alias(out))
    cond = [records[n].eqNullSafe(keys[n]) for n in names]
    return records.join(keys, cond, "left").select(
        *[records[n] for n in names], F.coalesce(keys[out], F.lit(0)).cast("bigint").alias(out), records["records"]
    )


def approx_distinct_employees_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = read_landing(spark, data_dir, EMPLOYEES)
    return distinct_per_group(recs, [F.col("clientid")], "clientemployeeid", "approx_employees")


def approx_daily_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    parts = []
    for spec in (CLIENTS, EMPLOYEES):
        recs = read_landing(spark, data_dir, spec).where(F.col(EMITTED_AT).isNotNull())
        parts.append(
            distinct_per_group(recs, [F.to_date(EMITTED_AT).alias("day")], spec.landing_key, "approx_keys")
            .select(F.lit(spec.name).alias("entity"), "day", "approx_keys", "records")
        )
    return parts[0].unionByName(parts[1])


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary quartiles and 90th percentile per salary type over each employee's
    latest record (unreadable or missing salaries left out)."""
    recs = read_landing(spark, data_dir, EMPLOYEES).select(
        "clientemployeeid", "salarytype", "salary_aibyte_transform", EMITTED_AT, "_airbyte_normalized_at", RECORD_ID
    )
    latest = latest_per_key(recs, "clientemployeeid").select(
        "salarytype", decimal_value(F.col("salary_aibyte_transform")).alias("salary")
    ).where(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return latest.groupBy("salarytype").agg(F.count("salary").alias("employees"), q.alias("_q")).select(
        "salarytype", "employees", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))]
    )
