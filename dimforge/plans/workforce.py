"""Monthly workforce movement of employers, from the moves of their employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.sequences import PREV, with_previous
from dimforge.sources.tables import ensure_utc, read_landing
from dimforge.specs import EMITTED_AT, EMPLOYEES, RECORD_ID, VISIBLE_AT

FIGURES = ("joiners", "leavers", "transferred_in", "transferred_out")


def monthly_moves(records: DataFrame) -> DataFrame:
    """Where each employee belonged at the start of a month (``old``) and at its end (``new``), for
    months in which that changed. An employee's last record of a month decides where the month ends;
    employees without an employer, or deleted, belong to nobody."""
    usable = records.where(F.col("clientemployeeid").isNotNull() & F.col(EMITTED_AT).isNotNull())
    belongs = F.when(F.col("deletedtime").isNull(), F.col("clientid"))
    ends = usable.groupBy("clientemployeeid", F.trunc(EMITTED_AT, "month").alias("month")).agg(
        F.max_by(F.struct(belongs.alias("new")), F.struct(EMITTED_AT, VISIBLE_AT, RECORD_ID)).alias("_end")
    ).select("clientemployeeid", "month", "_end.new")
    moves = with_previous(ends, "clientemployeeid", ["month"], ["new"]).withColumnRenamed(PREV + "new", "old")
    return moves.where(~F.col("old").eqNullSafe(F.col("new"))).select("month", "old", "new")


def employer_workforce_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount of each employer at the start and end of each month, and who came and went.

    Moves become signed changes of the two employers. Summed up, they give every headcount, so no
    employee is counted month by month."""
    ensure_utc(spark)
    records = read_landing(spark, data_dir, EMPLOYEES)
    last = records.where("clientemployeeid IS NOT NULL").agg(F.trunc(F.max(EMITTED_AT), "month")).first()[0]
    moves = monthly_moves(records)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    between = (F.col("old").isNotNull() & F.col("new").isNotNull()).cast("long")
    sides = F.array(
        F.struct(F.col("new").alias("clientid"), one.alias("joiners"), none.alias("leavers"), between.alias("transferred_in"), none.alias("transferred_out")),
        F.struct(F.col("old").alias("clientid"), none.alias("joiners"), one.alias("leavers"), none.alias("transferred_in"), between.alias("transferred_out")),
    )
    changes = moves.select("month", F.inline(sides)).where("clientid IS NOT NULL")
    changes = changes.groupBy("clientid", "month").agg(*[F.sum(c).alias(c) for c in FIGURES])

    # One row for each employer and month with a change, so a window holds months, not employees.
    months = Window.partitionBy("clientid").orderBy("month")
    closing = F.sum(F.col("joiners") - F.col("leavers")).over(months)
    until = F.coalesce(F.add_months(F.lead("month").over(months), -1), F.lit(last))
    held = changes.withColumns({"closing": closing, "_until": until})
    spread = held.withColumn("_month", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))))
    moved = F.col("_month") == F.col("month")
    figures = {c: F.when(moved, F.col(c)).otherwise(0) for c in FIGURES}
    return spread.where(moved | (F.col("closing") != 0)).select(
        "clientid", F.col("_month").alias("month"),
        (F.col("closing") - figures["joiners"] + figures["leavers"]).alias("opening"),
        *[figures[c].alias(c) for c in FIGURES], "closing",
    )
