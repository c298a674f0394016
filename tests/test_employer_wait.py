"""Waiting records survive restarts and are released once, however the input is cut into batches."""

from pyspark.sql import functions as F

from dimforge.operators.joins import JoinLimits
from dimforge.sources.tables import new_work_dir, read_table
from dimforge.streaming.employer_wait import EmployerWait, employees_stream_await_employer

DAYS = ("2000-01-01", "2023-03-01", "2023-09-15", "2024-01-20", "2100-01-01")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_files_in_time_order_with_restarts_equal_one_batch(spark, data_root, tmp_tables):
    data_dir, home = f"{data_root}/odd", new_work_dir(spark, "wait")
    want = rows(employees_stream_await_employer(spark, data_dir, longest=10))
    released = 0
    for since, until in zip(DAYS, DAYS[1:]):
        for name in ("client_landing", "employee_landing"):
            new = read_table(spark, data_dir, name).where(F.col("_airbyte_normalized_at").between(since, until))
            new.where(F.col("_airbyte_normalized_at") < until).coalesce(1).write.mode("append").parquet(f"{tmp_tables}/{name}.parquet")
        # A new object for each stretch of input stands for a restarted job.
        stream = EmployerWait(spark, home, longest=10, limits=JoinLimits(broadcast_rows=0, hot_rows=50, salts=4))
        stream.run(tmp_tables)
        assert stream.released().count() > released
        released = stream.released().count()
    assert released < len(want)
    stream.end()
    assert rows(stream.released()) == want


def test_a_batch_run_again_writes_nothing_twice(spark):
    stream = EmployerWait(spark, new_work_dir(spark, "wait"))
    batch = spark.sql("""
        SELECT * FROM VALUES ('r1', 'e1', 'c1', timestamp'2024-01-01'), ('r2', 'e2', 'c2', timestamp'2024-01-01'), ('r3', 'e3', NULL, timestamp'2024-01-01'),
            (NULL, NULL, 'c1', timestamp'2024-01-05') AS t(_airbyte_ab_id, clientemployeeid, sent_clientid, arrived)""")
    for _ in range(2):
        stream.handle(batch, 0)
    assert [(r["_airbyte_ab_id"], r["clientid"], r["released_at"].day) for r in stream.released().collect()] == [("r1", "c1", 5)]
    late = spark.sql("SELECT string(NULL) AS _airbyte_ab_id, string(NULL) AS clientemployeeid, 'c2' AS sent_clientid, timestamp'2024-02-01' AS arrived")
    stream.handle(late, 1)
    assert {r["_airbyte_ab_id"]: r["outcome"] for r in stream.released().collect()} == {"r1": "resolved", "r2": "orphan", "r3": "orphan"}
