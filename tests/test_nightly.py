"""Nightly runs on lasting dimensions: first load, later loads, a new column, failures and repeats."""

import pytest

from builders import CLIENT_LANDING_DDL, EMPLOYEE_LANDING_DDL, client, employee, frame
from dimforge.operators.contracts import ContractViolation
from dimforge.plans import jobs, load, nightly, stage
from dimforge.sources.tables import LastingTable, list_children, new_work_dir
from dimforge.specs import CLIENTS, EMPLOYEES

RUNS = nightly.FROM_SCRATCH_RUNS


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, data_root):
    home = new_work_dir(spark, "built")
    return f"{data_root}/{request.param}", home, rows(nightly.dimensions_from_scratch(spark, f"{data_root}/{request.param}", home))


def test_repeating_finished_runs_changes_nothing(spark, built):
    data_dir, home, found = built
    versions = list_children(spark, f"{home}/client/dimension")
    assert rows(nightly.dimensions_from_scratch(spark, data_dir, home)) == found
    assert rows(nightly.dimensions_from_scratch(spark, data_dir, home, RUNS[2:3])) == found
    assert list_children(spark, f"{home}/client/dimension") == versions


def test_new_column_is_kept_by_expiries_and_absent_on_old_rows(spark, tmp_tables):
    sent = [
        client("a", "2023-12-01T00:00:00Z", planid="P1"),
        client("b", "2023-12-01T00:00:00Z", planid="P1"),
        client("b", "2024-02-10T00:00:00Z", planid="P1", industrytype="Other"),
        client("b", "2024-03-10T00:00:00Z", planid="P2"),
        client("c", "2024-03-10T00:00:00Z", planid=None),
    ]
    frame(spark, sent, CLIENT_LANDING_DDL).write.parquet(f"{tmp_tables}/client_landing.parquet")
    home = new_work_dir(spark, "column")
    for run_ts in RUNS:
        dim = nightly.run_nightly(spark, tmp_tables, CLIENTS, run_ts, home, (nightly.CLIENT_PLAN,))
    # a: loaded before the column. b: refreshed with it, then closed with what was stored, then P2. c: sent without a plan.
    assert rows(dim.select("clientid", "operation", "client_plan")) == [
        ("a", "insert", None), ("b", "exp", "P1"), ("b", "insert", "P2"), ("c", "insert", None)]
    # a run that no longer names the column keeps it
    frame(spark, [client("b", "2024-04-10T00:00:00Z", planid="P2")], CLIENT_LANDING_DDL).write.mode("append").parquet(f"{tmp_tables}/client_landing.parquet")
    dim = nightly.run_nightly(spark, tmp_tables, CLIENTS, "2024-05-01T00:00:00Z", home)
    assert rows(dim.where("clientid = 'b'").select("operation", "client_plan")) == [("exp", "P1"), ("update", "P2")]


def test_failed_check_leaves_the_last_dimension(spark, tmp_tables, monkeypatch):
    sent = [client("a", "2023-12-01T00:00:00Z"), client("b", "2024-01-10T00:00:00Z"), client("c", "2024-01-11T00:00:00Z")]
    frame(spark, sent, CLIENT_LANDING_DDL).write.parquet(f"{tmp_tables}/client_landing.parquet")
    home = new_work_dir(spark, "failing")
    before = rows(nightly.run_nightly(spark, tmp_tables, CLIENTS, RUNS[0], home))
    honest = load.change_stats
    monkeypatch.setattr(load, "change_stats", lambda changes: {**honest(changes), "null_ids": 1})
    with pytest.raises(ContractViolation):
        nightly.run_nightly(spark, tmp_tables, CLIENTS, RUNS[1], home)
    assert rows(LastingTable(spark, f"{home}/dimension").read()) == before
    monkeypatch.undo()
    assert nightly.run_nightly(spark, tmp_tables, CLIENTS, RUNS[1], home).count() == 3


def test_nights_read_each_batch_and_the_employers_once(spark, tmp_tables, monkeypatch):
    """All records are made up. Two without a key are alike, so the later one counts; one employee lands twice."""
    clients = [client("C1", "2023-12-01T00:00:00Z"), client("C2", "2024-01-20T00:00:00Z")]
    sent = [
        employee("E1", "C1", "2023-12-01T00:00:00Z"), employee(None, "C1", "2024-01-12T00:00:00Z", tookfirstsalary=True),
        employee(None, "C1", "2024-01-10T00:00:00Z"), employee("E2", "C2", "2024-01-10T00:00:00Z"), employee("E1", None, "2024-02-10T00:00:00Z"),
    ]
    frame(spark, clients, CLIENT_LANDING_DDL).write.parquet(f"{tmp_tables}/client_landing.parquet")
    frame(spark, [*sent, sent[3]], EMPLOYEE_LANDING_DDL).write.parquet(f"{tmp_tables}/employee_landing.parquet")
    calls = []

    def counted(owner, name):
        honest = getattr(owner, name)
        monkeypatch.setattr(owner, name, lambda *args: calls.append(name) or honest(*args))

    counted(stage, "batch_records")
    counted(stage.EmployerIndex, "build")
    home = new_work_dir(spark, "once")
    dim = nightly.run_nights(spark, tmp_tables, EMPLOYEES, RUNS[:3], home)
    assert sorted(calls) == ["batch_records"] * 3 + ["build"]
    assert rows(dim.select("employeeid", "clientid", "operation", "tookfirstsalary")) == [
        ("E1", "C1", "exp", False), ("E1", None, "insert", False), ("E2", "C2", "insert", False), (None, "C1", "insert", True)]
    for name in ("stage", "new_versions", "refreshes", "expirations"):
        assert LastingTable(spark, f"{home}/{name}").read().columns == EMPLOYEES.columns


def test_lasting_table_ignores_a_cut_off_pointer(spark):
    table = LastingTable(spark, new_work_dir(spark, "lasting"))
    assert table.published() is None and table.read() is None
    table.replace(spark.range(3), run_time="first")
    table.replace(spark.range(0), run_time="second")
    assert table.read().count() == 0 and table.published()["run_time"] == "second"
    with open(f"{table.path}/_versions/0000000003", "w") as pointer:
        pointer.write('{"path": "nowh')
    assert table.published()["run_time"] == "second"
    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_stage_and_change_set_jobs_replace_their_tables(spark, data_root):
    out = new_work_dir(spark, "twice")
    for run_ts in ("2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z"):
        latest = jobs.changeset_job(spark, f"{data_root}/sf0.001", CLIENTS, "new_versions", run_ts, out)
    assert rows(LastingTable(spark, f"{out}/new_versions").read()) == rows(latest)
    stamps = LastingTable(spark, f"{out}/stage").read().select("loaddate").distinct().collect()
    assert [str(r.loaddate) for r in stamps] == ["2024-03-01 03:00:00"]
