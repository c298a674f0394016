"""Data contracts: column names and types, ``id`` never NULL and never repeated.

Parquet tables accept NULLs in non-nullable columns and have no primary keys, so the
contract is checked by these jobs before any write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.specs import DimensionSpec

REPORT_SCHEMA = "check string, column_name string, violations bigint"


class ContractViolation(ValueError):
    """A table does not satisfy its dimension contract."""


def schema_violations(schema: T.StructType, contract: T.StructType) -> list[tuple[str, str, int]]:
    """('type', column, 0/1) per contract column and ('extra', column, 1) per extra one;
    names compare in lower case and order does not matter."""
    have = {f.name.lower(): f.dataType for f in schema.fields}
    want = {f.name.lower() for f in contract.fields}
    rows = [("type", f.name, 0 if have.get(f.name.lower()) == f.dataType else 1) for f in contract.fields]
    rows += [("extra", f.name, 1) for f in schema.fields if f.name.lower() not in want]
    return rows


def key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """One row with NULL-key rows and distinct keys occurring more than once."""
    counts = df.groupBy(key).count()
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("not_null"),
        F.count_if(F.col(key).isNotNull() & (F.col("count") > 1)).cast("bigint").alias("unique"),
    )


def contract_report(spark: SparkSession, df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """All checks as rows (check, column_name, violations); 0 everywhere means pass."""
    schema_rows = spark.createDataFrame(schema_violations(df.schema, spec.contract), REPORT_SCHEMA)
    id_col = next((c for c in df.columns if c.lower() == "id"), None)
    if id_col is None:
        keys = spark.createDataFrame([("not_null", "id", 0), ("unique", "id", 0)], REPORT_SCHEMA)
    else:
        kv = key_violations(df, id_col)
        keys = kv.select(F.lit("not_null").alias("check"), F.lit("id").alias("column_name"), F.col("not_null").alias("violations")) \
            .unionByName(kv.select(F.lit("unique").alias("check"), F.lit("id").alias("column_name"), F.col("unique").alias("violations")))
    return schema_rows.unionByName(keys)


def enforce_schema(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Fail on a missing, extra or mistyped column; return columns in contract order.
    Nothing is cast, filled or dropped silently."""
    bad = [(c, n) for c, n, v in schema_violations(df.schema, contract) if v]
    if bad:
        raise ContractViolation(f"schema does not match the contract: {bad}")
    if df.columns == contract.names:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).alias(f.name) for f in contract.fields])


def enforce_keys(df: DataFrame, key: str = "id") -> None:
    row = key_violations(df, key).collect()[0]
    if row["not_null"] or row["unique"]:
        raise ContractViolation(f"{key}: {row['not_null']} NULL rows, {row['unique']} repeated values")


def enforce_contract(df: DataFrame, contract: T.StructType, key: str = "id") -> DataFrame:
    """Schema check, then ``id`` not NULL and unique over the whole table."""
    out = enforce_schema(df, contract)
    enforce_keys(out, key)
    return out
