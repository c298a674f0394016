"""The nightly schedule writes every run, resumes after a failure without repeating
finished runs, and gives the same dimension as an uninterrupted replay."""

import pytest

from dimforge.functions.runtime import daily_schedule
from dimforge.plans.load import run_load
from dimforge.plans.schedule import daily_loads, load_change_summary
from dimforge.sources.tables import new_work_dir, read_dimension, read_landing
from dimforge.specs import CLIENTS, EMPLOYEES

FIRST, LAST = "2024-01-02T00:00:00Z", "2024-01-06T00:00:00Z"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("spec", [CLIENTS, EMPLOYEES], ids=lambda s: s.name)
def test_resume_equals_uninterrupted(spark, data_root, spec):
    data_dir = f"{data_root}/sf0.001"
    straight, stats = daily_loads(spark, data_dir, spec, first=FIRST, last=LAST)
    state = new_work_dir(spark, "resume")
    daily_loads(spark, data_dir, spec, state, first=FIRST, last="2024-01-03T00:00:00Z")
    resumed, resumed_stats = daily_loads(spark, data_dir, spec, state, first=FIRST, last=LAST)
    assert _rows(resumed) == _rows(straight)
    assert [s["run_time"] for s in resumed_stats] == [s["run_time"] for s in stats]
    # the first two runs were read from their commit markers, not repeated
    assert [s["path"] for s in resumed_stats[:2]] == [
        s["path"] for s in daily_loads(spark, data_dir, spec, state, first=FIRST, last="2024-01-03T00:00:00Z")[1]
    ]


def test_each_run_keeps_one_current_version_per_new_key(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    final, stats = daily_loads(spark, data_dir, CLIENTS, first=FIRST, last=LAST)
    assert len(stats) == 5
    assert final.count() == stats[-1]["total_rows"]
    assert final.where("currentflag").count() == stats[-1]["current_rows"]
    assert final.select("id").distinct().count() == final.count()


def test_runs_after_a_quiet_day_equal_single_loads(spark, data_root, tmp_tables):
    """Nothing lands on one day, some records land late and some before their emission time."""
    data_dir = f"{data_root}/sf0.001"
    seen = "_airbyte_normalized_at"
    quiet = f"{seen} > '2024-01-02' AND {seen} <= '2024-01-03'"
    rows = read_landing(spark, data_dir, CLIENTS).selectExpr("*", f"{quiet} AS q").selectExpr(
        *[c for c in read_landing(spark, data_dir, CLIENTS).columns if c != seen],
        f"CASE WHEN q THEN {seen} + INTERVAL 1 DAY WHEN hash(_airbyte_ab_id) % 5 = 0 THEN {seen} - INTERVAL 2 DAYS ELSE {seen} END AS {seen}",
    ).where(f"NOT ({quiet})")
    rows.coalesce(1).write.parquet(f"{tmp_tables}/client_landing.parquet")
    dim = read_dimension(spark, data_dir, CLIENTS)
    dim.write.parquet(f"{tmp_tables}/client_dimension.parquet")
    got, _ = daily_loads(spark, tmp_tables, CLIENTS, first=FIRST, last=LAST)
    for rt in daily_schedule(FIRST, LAST):
        dim = run_load(spark, CLIENTS, read_landing(spark, tmp_tables, CLIENTS), dim, rt, new_work_dir(spark, "single")).dimension
    assert _rows(got) == _rows(dim)


def test_runs_share_one_staging_pass(spark, data_root, monkeypatch):
    """No run stages records by itself while each one before it changed something."""
    def staged_again(*_args, **_kwargs):
        raise AssertionError("a run built a stage of its own")

    monkeypatch.setattr("dimforge.plans.stage.build_stage", staged_again)
    _, stats = daily_loads(spark, f"{data_root}/sf0.01", EMPLOYEES, first=FIRST, last="2024-01-03T00:00:00Z")
    assert all(s["inserted"] for s in stats)


def test_a_run_takes_few_jobs(spark, data_root):
    """A small batch costs what its jobs cost to start, so a run must not need many."""
    def jobs(last):
        spark.sparkContext.setJobGroup(last, last)
        daily_loads(spark, f"{data_root}/sf0.01", EMPLOYEES, first=FIRST, last=last)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(last))

    assert jobs("2024-01-04T00:00:00Z") - jobs("2024-01-02T00:00:00Z") <= 2 * 9


def _norm(v):
    import datetime

    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v
