"""Tables kept by day get a folder for each day, without working out their rows twice."""

from pyspark.sql import functions as F

from dimforge.operators.records import DAY, by_day
from dimforge.sources.tables import new_work_dir, write_table


def test_rows_are_worked_out_once_and_all_kept(spark):
    """Most rows fall on one day, some have none, and some are there twice."""
    read = spark.sparkContext.accumulator(0)

    def counted(n):
        read.add(1)
        return n, None if n % 10 == 0 else f"2024-01-0{1 + n % 7 * (n % 3 == 0)}"

    rows = spark.createDataFrame(spark.sparkContext.parallelize([*range(300), *range(50)], 4).map(counted), "n int, day string")
    path = new_work_dir(spark, "by_day")
    write_table(by_day(rows, F.col("day").cast("date")), path, (DAY,))
    assert read.value == 350
    kept = spark.read.parquet(path).select("n", "day", F.col(DAY).cast("string"))
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, rows.withColumn(DAY, F.col("day")).collect()))
