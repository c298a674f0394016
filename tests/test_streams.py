"""Streams: a restarted dimension stream equals an uninterrupted one; stream copies
and counts equal their batch equivalents."""

from pyspark.sql import functions as F

from dimforge.operators.records import DAY, distinct_records
from dimforge.plans.stage import AddedColumn
from dimforge.sources.tables import new_work_dir, read_dimension, read_landing
from dimforge.specs import CLIENTS, EMPLOYEES
from dimforge.streaming.dimension_stream import clients_stream_restart, dimension_stream
from dimforge.streaming.landing_streams import client_headcount_stream, landing_stream_dedup

FIRST, LAST = "2024-01-02T00:00:00Z", "2024-01-08T00:00:00Z"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restarted_stream_equals_uninterrupted(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    straight = dimension_stream(spark, data_dir, CLIENTS, first=FIRST, last=LAST).dimension
    restarted = clients_stream_restart(spark, data_dir, stop_after="2024-01-04T00:00:00Z", first=FIRST, last=LAST)
    assert _rows(restarted) == _rows(straight)


def test_stream_loads_rows_by_visibility_day(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    ds = dimension_stream(spark, data_dir, CLIENTS, new_work_dir(spark, "s"), first=FIRST, last=LAST)
    assert [s["run_time"][:10] for s in ds.stats] == [f"2024-01-0{d}" for d in range(2, 9)]
    landing = distinct_records(read_landing(spark, data_dir, CLIENTS))
    day1 = landing.where(
        (F.col("_airbyte_normalized_at") > F.lit("2024-01-01T00:00:00Z").cast("timestamp"))
        & (F.col("_airbyte_normalized_at") <= F.lit("2024-01-02T00:00:00Z").cast("timestamp"))
        & F.col("_airbyte_emitted_at").isNotNull()
    )
    keyed = day1.where("clientid IS NOT NULL").select("clientid").distinct().count() + day1.where("clientid IS NULL").count()
    assert ds.stats[0]["staged"] == keyed


def test_dedup_stream_equals_distinct_records(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = landing_stream_dedup(spark, data_dir)
    want = read_landing(spark, data_dir, CLIENTS).distinct()
    assert out.count() == want.count() == out.select("_airbyte_ab_id").distinct().count()


def test_headcount_stream_equals_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    emp = read_landing(spark, data_dir, EMPLOYEES)
    want = emp.groupBy("clientid").agg(
        F.countDistinct("clientemployeeid").alias("employees"), F.countDistinct("_airbyte_ab_id").alias("records"),
        F.max("_airbyte_normalized_at").alias("last_seen"),
    )
    assert _rows(client_headcount_stream(spark, data_dir)) == _rows(want)


def test_hourly_volume_restart_with_new_files_equals_batch(spark, data_root, tmp_tables):
    from dimforge.streaming.landing_streams import landing_hourly_volume_stream

    data_dir = f"{data_root}/sf0.001"
    out_dir = new_work_dir(spark, "hourly")
    for name, table in (("client", CLIENTS), ("employee", EMPLOYEES)):
        rows = read_landing(spark, data_dir, table)
        cut = "2023-06-01T00:00:00Z"
        rows.where(F.col("_airbyte_normalized_at") <= F.lit(cut).cast("timestamp")).coalesce(1).write.parquet(
            f"{tmp_tables}/{table.landing_table}.parquet")
    first = landing_hourly_volume_stream(spark, tmp_tables, out_dir)
    for table in (CLIENTS, EMPLOYEES):
        rows = read_landing(spark, data_dir, table)
        rows.where(F.col("_airbyte_normalized_at") > F.lit("2023-06-01T00:00:00Z").cast("timestamp")).coalesce(1) \
            .write.mode("append").parquet(f"{tmp_tables}/{table.landing_table}.parquet")
    final = landing_hourly_volume_stream(spark, tmp_tables, out_dir)
    whole = landing_hourly_volume_stream(spark, data_dir)
    assert first.count() < final.count()
    assert _rows(final) == _rows(whole)


def test_stream_keeps_running_when_the_contract_gains_a_column(spark, data_root):
    """Stopping before or right after the change gives the result of an uninterrupted run."""
    data_dir = f"{data_root}/sf0.001"
    dates = {"first": "2024-01-03T00:00:00Z", "last": "2024-01-05T00:00:00Z"}
    days = {**dates, "added": (AddedColumn("employee_salary", "salary_aibyte_transform", "2024-01-04T00:00:00Z"),)}
    plain = dimension_stream(spark, data_dir, EMPLOYEES, **dates).dimension
    straight = dimension_stream(spark, data_dir, EMPLOYEES, **days).dimension
    assert straight.columns == [*plain.columns, "employee_salary"]
    assert _rows(straight.drop("employee_salary")) == _rows(plain)
    for stop in ("2024-01-03T00:00:00Z", "2024-01-04T00:00:00Z"):
        state = new_work_dir(spark, "column")
        dimension_stream(spark, data_dir, EMPLOYEES, state, through=stop, **days)
        assert _rows(dimension_stream(spark, data_dir, EMPLOYEES, state, **days).dimension) == _rows(straight)

    # Rows written since the change carry what the employee's last record said; others carry nothing.
    written = straight.where("loaddate >= '2024-01-04 03:00:00' AND operation != 'exp'")
    sent = read_landing(spark, data_dir, EMPLOYEES).select(F.col("clientemployeeid").alias("employeeid"), "salary_aibyte_transform")
    known = written.join(sent, "employeeid", "left_semi")
    matched = written.join(sent, (written.employeeid == sent.employeeid) & written.employee_salary.eqNullSafe(sent.salary_aibyte_transform), "left_semi")
    assert written.where("employee_salary IS NOT NULL").count() > 0
    assert matched.count() == known.where("employeeid IS NOT NULL").count()
    assert straight.where("loaddate < '2024-01-04 03:00:00' AND employee_salary IS NOT NULL").count() == 0


def _passes(stream):
    return len({day["written"]["replay"] for day in stream.stats})


def test_employee_days_share_one_pass(spark, data_root):
    """Days that are there together cost what one of them does."""
    assert _passes(dimension_stream(spark, f"{data_root}/sf0.001", EMPLOYEES, first=FIRST, last=LAST)) == 1


def test_days_share_one_pass_on_either_side_of_a_new_column(spark, data_root):
    added = (AddedColumn("employee_salary", "salary_aibyte_transform", "2024-01-05T00:00:00Z"),)
    assert _passes(dimension_stream(spark, f"{data_root}/sf0.001", EMPLOYEES, first=FIRST, last=LAST, added=added)) == 2


def test_a_day_reads_its_own_files(spark, data_root):
    ds = dimension_stream(spark, f"{data_root}/sf0.001", CLIENTS, first=FIRST, last=FIRST)
    day = ds.inbox().where(F.col(DAY) == F.lit("2024-01-03").cast("date"))
    assert 0 < len(day.inputFiles()) and "PartitionFilters: [isnotnull(_day" in day._jdf.queryExecution().toString()


def test_records_before_the_first_day_share_a_folder(spark, data_root):
    """No run loads them, however many days they stretch over."""
    ds = dimension_stream(spark, f"{data_root}/sf0.001", CLIENTS, first=FIRST, last=FIRST)
    early = ds.inbox().where("_airbyte_normalized_at <= '2024-01-01'")
    assert early.select(F.to_date("_airbyte_normalized_at")).distinct().count() > 1
    assert [str(row[0]) for row in early.where(F.col(DAY) < "2024-01-02").select(DAY).distinct().collect()] == ["2024-01-01"]
    assert early.where(F.col(DAY) >= "2024-01-02").isEmpty()


def test_new_files_continue_the_dimension(spark, data_root, tmp_tables):
    """Each call finds more files in the landing folder; the days join up as if all had been there."""
    data_dir = f"{data_root}/sf0.001"
    days = {"first": FIRST, "last": "2024-01-05T00:00:00Z"}
    read_dimension(spark, data_dir, CLIENTS).write.parquet(f"{tmp_tables}/client_dimension.parquet")
    rows, state = read_landing(spark, data_dir, CLIENTS), new_work_dir(spark, "files")
    for part in ("_airbyte_normalized_at < '2024-01-03 12:00:00'", "_airbyte_normalized_at >= '2024-01-03 12:00:00'"):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_tables}/client_landing.parquet")
        found = dimension_stream(spark, tmp_tables, CLIENTS, state, **days).dimension
    assert _rows(found) == _rows(dimension_stream(spark, data_dir, CLIENTS, **days).dimension)
