"""Erasure of the personal data of employees whom the source has deleted.

Loads never act on a deletion, so landing table and dimension keep the names, numbers and addresses of
people who left. An erasure removes them from every record, however old. Rows stay, and a token takes
the place of each erased id, so headcounts and histories still add up.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.joins import DEFAULT_LIMITS, JoinLimits, skew_safe_left_join
from dimforge.operators.records import LATEST_ORDER, distinct_records, latest_per_key
from dimforge.sources.tables import LastingTable, ensure_utc, new_work_dir, read_dimension, read_landing, write_and_reload
from dimforge.specs import EMPLOYEES, RECORD_ID

LANDING_PERSONAL = ("mobilenumber", "fullname", "nationalid", "address")
DIMENSION_PERSONAL = ("employee_mobile",)


class ErasureError(ValueError):
    """The id of an erased employee is left in a table."""


def deleted_employees(landing: DataFrame) -> DataFrame:
    """``employee`` ids whose latest record has a deletion time; one that was sent again without is not deleted."""
    latest = latest_per_key(landing.select("clientemployeeid", "deletedtime", *LATEST_ORDER), "clientemployeeid")
    return latest.where(F.col("deletedtime").isNotNull()).select(F.col("clientemployeeid").alias("employee"))


def keyed_token(secret: str, value: Column) -> Column:
    """A 64-digit token that only the holder of ``secret`` can link to ``value``."""
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), value), 256)), 256)


def erase(
    rows: DataFrame, key: str, personal: tuple[str, ...], erased: DataFrame, secret: str, fingerprint: str | None = None,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """``rows`` with the ``personal`` columns of erased employees NULL and their ``key`` a token.

    A ``fingerprint`` derives from personal data and could be guessed back, so it is replaced as well;
    different ones stay different. The added column ``erased`` tells the rows apart."""
    flags = erased.select(F.col("employee").alias(key), F.lit(True).alias("erased"))
    found = skew_safe_left_join(rows, flags, key, limits).withColumn("erased", F.coalesce("erased", F.lit(False)))
    new = {c: F.lit(None).cast(rows.schema[c].dataType) for c in personal}
    new[key] = keyed_token(secret, F.col(key))
    if fingerprint:
        new[fingerprint] = F.md5(keyed_token(secret, F.col(fingerprint)))
    return found.select(*[F.when(F.col("erased"), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in found.columns])


def erase_deleted_employees(landing: DataFrame, dim: DataFrame, home: str) -> tuple[DataFrame, DataFrame]:
    """Write both tables anew under ``home`` without the personal data of deleted employees.

    Both are published only if no erased id is left in either. The secret behind the tokens is drawn
    for this run and kept nowhere, so nobody can undo the erasure. Spark shows it in query plans:
    where event logs are kept, let ``spark.sql.redaction.string.regex`` cover 64-digit hex texts."""
    spark, secret = landing.sparkSession, secrets.token_hex(32)
    erased = write_and_reload(spark, deleted_employees(landing), new_work_dir(spark, "deleted"))
    written = []
    for name, rows, key, personal, fingerprint in (
        ("landing", distinct_records(landing), EMPLOYEES.landing_key, LANDING_PERSONAL, None),
        ("dimension", dim, EMPLOYEES.dim_key, DIMENSION_PERSONAL, "hash_column"),
    ):
        table = LastingTable(spark, f"{home}/{name}")
        path = table.new_version()
        new = write_and_reload(spark, erase(rows, key, personal, erased, secret, fingerprint), path)
        if not new.join(erased, F.col(key) == F.col("employee"), "left_semi").isEmpty():
            raise ErasureError(f"{path} still has the id of an erased employee and is not published")
        written.append((table, path, new))
    for table, path, new in written:
        table.publish(path, new.schema)
    return written[0][2], written[1][2]


def deleted_employee_erasure(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Every landed record and stored version of an employee, without the personal data of deleted ones."""
    ensure_utc(spark)
    landing, dim = erase_deleted_employees(
        read_landing(spark, data_dir, EMPLOYEES), read_dimension(spark, data_dir, EMPLOYEES), home or new_work_dir(spark, "erasure")
    )
    none = F.lit(None).cast("string")
    return landing.select(
        F.lit("landing").alias("source"), F.col(RECORD_ID).alias("row_id"), F.col("clientemployeeid").alias("employee_key"), "clientid",
        F.col("mobilenumber").alias("mobile"), "fullname", "nationalid", "address", "erased",
    ).unionByName(dim.select(
        F.lit("dimension").alias("source"), F.col("id").alias("row_id"), F.col("employeeid").alias("employee_key"), "clientid",
        F.col("employee_mobile").alias("mobile"), none.alias("fullname"), none.alias("nationalid"), none.alias("address"), "erased",
    ))
