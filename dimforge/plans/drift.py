"""Monthly profile of the landing columns, so that a change at the source shows before it spoils a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.records import distinct_records
from dimforge.sources.tables import ensure_utc, read_landing
from dimforge.specs import CLIENTS, EMITTED_AT, EMPLOYEES, RECORD_ID

BOOKKEEPING_PREFIX = "_airbyte_"


def monthly_profile(records: DataFrame, names: list[str], month: Column) -> DataFrame:
    """For each of the columns ``names`` and each month: records, NULLs, different values, and those never seen before.

    Records are counted by value before anything is compared, so a frequent value costs one row a
    month, and the months of a value are all that ever meets in one place."""
    types = dict(records.dtypes)
    # Adding zero makes both zeros of a double one value.
    text = {n: (F.col(n) + F.lit(0.0) if types[n] in ("double", "float") else F.col(n)).cast("string") for n in names}
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), text[n].alias("value")) for n in names]))
    counted = records.select(month.alias("month"), cells.alias("cell")).groupBy("cell.column_name", "cell.value", "month").agg(
        F.count("*").alias("n")
    )
    present = F.col("value").isNotNull()
    first = F.min("month").over(Window.partitionBy("column_name", "value"))
    new = present & (F.col("month") == F.col("first"))
    return counted.withColumn("first", first).groupBy("column_name", "month").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count_if(present).alias("distinct_values"),
        F.count_if(new).alias("new_values"),
        F.coalesce(F.sum(F.when(new, F.col("n"))), F.lit(0)).cast("bigint").alias("new_value_records"),
    )


def landing_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each column the source sends changes from month to month: volumes, gaps and values new to it."""
    ensure_utc(spark)

    def profile(spec) -> DataFrame:
        landing = read_landing(spark, data_dir, spec).where(F.col(EMITTED_AT).isNotNull())
        sent = [c for c in landing.columns if not c.startswith(BOOKKEEPING_PREFIX)]
        records = distinct_records(landing.select(*sent, EMITTED_AT, RECORD_ID))
        found = monthly_profile(records, sent, F.trunc(EMITTED_AT, "month"))
        return found.select(F.lit(spec.name).alias("entity"), *found.columns)

    return profile(CLIENTS).unionByName(profile(EMPLOYEES))
