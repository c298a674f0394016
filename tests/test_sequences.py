"""The previous-record operator equals a window lag, also when one key spans several
range partitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from dimforge.operators.sequences import in_ranges, running_in_ranges, with_previous


def test_previous_record_equals_window_lag(spark):
    # One key holds two thirds of the rows, so it spreads over several partitions.
    rows = [("hot" if i % 3 else f"k{i % 11}", i, float(i % 5) if i % 7 else None, f"s{i % 4}") for i in range(3000)]
    rows += [(None, 5000 + i, 1.0, "n") for i in range(5)]
    df = spark.createDataFrame(rows, "key string, t int, v double, s string")
    got = with_previous(df, "key", ["t"], ["v", "s"], partitions=6).select("key", "t", "prev_v", "prev_s", "has_prev")
    w = Window.partitionBy("key").orderBy("t")
    want = df.where("key IS NOT NULL").select(
        "key", "t", F.lag("v").over(w), F.lag("s").over(w), (F.row_number().over(w) > 1)
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_previous_record_with_timestamps_and_ties(spark):
    rows = [("a", "2024-01-01 00:00:00", "r2", "x"), ("a", "2024-01-01 00:00:00", "r1", "y"),
            ("a", "2024-01-02 00:00:00", "r0", "z"), ("b", "2024-01-01 00:00:00", "r9", "w")]
    df = spark.createDataFrame(rows, "key string, ts string, rid string, v string").withColumn("ts", F.col("ts").cast("timestamp"))
    got = {(r["key"], r["rid"]): r["prev_v"] for r in with_previous(df, "key", ["ts", "rid"], ["v"], partitions=3).collect()}
    assert got == {("a", "r1"): None, ("a", "r2"): "y", ("a", "r0"): "x", ("b", "r9"): None}


def test_running_totals_of_one_call_equal_windows(spark):
    """One key fills several ranges; rows without key fill some, too, and are kept on demand."""
    rows = [("hot" if i % 3 else f"k{i % 11}", i, i * 7 % 13 if i % 5 else None, f"s{i * 31 % 97:02d}") for i in range(900)]
    df = spark.createDataFrame(rows + [(None, i, None, None) for i in range(600)], "key string, t int, v int, s string")
    w = Window.partitionBy("key").orderBy("t")
    want = df.select("key", "t", F.max("v").over(w), F.min("s").over(w))
    for keep, expected in ((True, want), (False, want.where("key IS NOT NULL"))):
        ranges = in_ranges(df, "key", ["t"], 6, keep_null_keys=keep)
        got = running_in_ranges(ranges, "key", ["t"], v="max", s="min").drop("_range")
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.toDF(*df.columns).collect()))
