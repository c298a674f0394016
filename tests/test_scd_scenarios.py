"""Hand-sized load scenarios: each builds a few landing rows and checks the dimension."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from builders import CLIENT_LANDING_DDL, EMPLOYEE_LANDING_DDL, client, employee, frame
from dimforge.operators.contracts import ContractViolation, enforce_keys, enforce_schema
from dimforge.functions.runtime import RunTime
from dimforge.operators.joins import JoinLimits
from dimforge.operators.records import DAY
from dimforge.operators.scd import (
    MergeConflictError,
    append_new_columns,
    change_sets,
    merge_upsert,
    merged_changes,
    resolve_same_hash,
)
from dimforge.plans.load import LoadOptions, StaleBatchError, run_load
from dimforge.plans.stage import StagedRuns
from dimforge.sources.tables import new_work_dir
from dimforge.specs import CLIENTS, EMPLOYEES

T1, T2, T3 = "2024-02-01T00:00:00Z", "2024-02-02T00:00:00Z", "2024-02-03T00:00:00Z"


def _load(spark, rows, dim, run, options=LoadOptions(), spec=CLIENTS, clients=None):
    ddl = CLIENT_LANDING_DDL if spec is CLIENTS else EMPLOYEE_LANDING_DDL
    landing = frame(spark, rows, ddl)
    parents = frame(spark, clients or [], CLIENT_LANDING_DDL) if spec is EMPLOYEES else None
    return run_load(spark, spec, landing, dim, run, new_work_dir(spark, "test"), parents, options)


def _rows(df, key="clientid"):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: (str(r[key]), r["operation"], r["id"]))


def test_first_load_inserts_every_key(spark):
    out = _load(spark, [client("A", "2024-01-31T12:00:00Z"), client("B", "2024-01-31T13:00:00Z")], None, T1)
    rows = _rows(out.dimension)
    assert [(r["clientid"], r["operation"], r["currentflag"], r["expdate"]) for r in rows] == [
        ("A", "insert", True, None), ("B", "insert", True, None)]
    assert rows[0]["loaddate"] == datetime(2024, 2, 1, 3, 0)
    assert rows[0]["client_modifiedat_local"] == datetime(2024, 1, 16, 0, 30)
    assert rows[0]["client_createdat_local"] == datetime(2024, 1, 1, 11, 0)
    assert out.stats["inserted"] == 2 and out.refresh.count() == 0 and out.expire.count() == 0


@pytest.fixture()
def base(spark):
    rows = [client(k, "2024-01-31T12:00:00Z") for k in ("A", "B", "C", "D", "E")]
    return rows, _load(spark, rows, None, T1).dimension


def test_type1_type2_hidden_and_unchanged(spark, base):
    _, dim = base
    before = {r["clientid"]: r for r in _rows(dim)}
    batch = [
        client("A", "2024-02-01T12:00:00Z"),  # re-emitted unchanged
        client("B", "2024-02-01T12:00:00Z", address='{"city":"MOVED","governorate":"Elkora"}'),  # Type 1
        client("C", "2024-02-01T12:00:00Z", status="SUSPENDED"),  # Type 2
        client("D", "2024-02-01T12:00:00Z", planid="P1-2"),  # tracked but not stored
    ]
    out = _load(spark, batch, dim, T2)
    rows = _rows(out.dimension)
    by = {}
    for r in rows:
        by.setdefault(r["clientid"], []).append(r)
    a, b = by["A"][0], by["B"][0]
    assert a["operation"] == "update" and a["id"] == before["A"]["id"] and a["loaddate"] == datetime(2024, 2, 2, 3, 0)
    assert b["operation"] == "update" and b["address_city"] == "MOVED" and b["id"] == before["B"]["id"]
    c_ops = sorted((r["operation"], r["currentflag"], r["client_status"]) for r in by["C"])
    assert c_ops == [("exp", False, "ACTIVE"), ("insert", True, "SUSPENDED")]
    expired = [r for r in by["C"] if r["operation"] == "exp"][0]
    assert expired["id"] == before["C"]["id"]
    assert expired["expdate"].astimezone(timezone.utc) == datetime(2024, 2, 2, 3, 0, tzinfo=timezone.utc)
    d = by["D"]
    assert len(d) == 2 and len({r["hash_column"] for r in d}) == 2
    assert len({(r["client_status"], r["clientname_en"], r["numofemployees"]) for r in d}) == 1
    assert by["E"][0]["operation"] == "insert"
    assert (out.stats["inserted"], out.stats["refreshed"], out.stats["expired"]) == (2, 2, 2)


def test_empty_batch_changes_nothing(spark, base):
    _, dim = base
    out = _load(spark, [client("A", "2024-01-31T20:00:00Z")], dim, T2)  # before the watermark
    assert out.stats["staged"] == 0
    assert sorted(map(tuple, out.dimension.collect())) == sorted(map(tuple, dim.collect()))


def test_reverted_change_collapses_unless_merged_by_id(spark, base):
    _, dim = base
    b = _load(spark, [client("A", "2024-02-01T12:00:00Z", status="SUSPENDED")], dim, T2).dimension
    back = [client("A", "2024-02-02T12:00:00Z")]
    by_hash = _load(spark, back, b, T3).dimension.where("clientid = 'A'")
    by_id = _load(spark, back, b, T3, LoadOptions(merge_on="id")).dimension.where("clientid = 'A'")
    assert by_hash.count() == 2
    assert by_id.count() == 3
    assert by_id.where("currentflag").count() == 1


def test_watermark_boundary_is_strict(spark, base):
    _, dim = base
    at_run = client("F", "2024-02-01T00:00:00Z", "2024-02-01T06:00:00Z")
    just_after = client("G", "2024-02-01T00:00:00.000001Z", "2024-02-01T06:00:00Z")
    out = _load(spark, [at_run, just_after], dim, T2)
    assert [r["clientid"] for r in out.stage.collect()] == ["G"]


def test_stale_batch_is_rejected(spark, base):
    # With watermark selection a stale batch is empty by construction (visibility never
    # precedes emission); rows handed over directly, as a stream does, are checked.
    _, dim = base
    rows = frame(spark, [client("A", "2024-01-31T20:00:00Z", status="X")], CLIENT_LANDING_DDL)
    with pytest.raises(StaleBatchError):
        run_load(spark, CLIENTS, rows, dim, "2024-02-01T00:00:00Z", new_work_dir(spark, "test"), records=rows)


def test_null_keys_are_always_new(spark, base):
    _, dim = base
    d2 = _load(spark, [client(None, "2024-02-01T12:00:00Z", planid="N1")], dim, T2).dimension
    d3 = _load(spark, [client(None, "2024-02-02T12:00:00Z", planid="N2")], d2, T3).dimension
    assert d3.where("clientid IS NULL AND currentflag").count() == 2


def test_key_with_only_expired_versions_is_skipped(spark, base):
    _, dim = base
    closed = dim.withColumn("currentflag", F.lit(False)).withColumn("operation", F.lit("exp")) \
        .withColumn("expdate", F.lit("2024-02-01T05:00:00Z").cast("timestamp"))
    out = _load(spark, [client("A", "2024-02-01T12:00:00Z", status="SUSPENDED")], closed, T2)
    assert out.stats["inserted"] + out.stats["refreshed"] + out.stats["expired"] == 0
    assert out.dimension.count() == closed.count()


def test_duplicate_records_of_a_key_keep_the_latest(spark, base):
    _, dim = base
    older = client("E", "2024-02-01T10:00:00Z", status="OLD")
    newer = client("E", "2024-02-01T11:00:00Z", status="NEW")
    copy = dict(newer)  # a record landed twice
    out = _load(spark, [older, newer, copy], dim, T2)
    assert [r["client_status"] for r in out.stage.collect()] == ["NEW"]


def test_orphan_employee_is_filled_when_resent(spark):
    e1 = employee("E1", "C9", "2024-01-31T12:00:00Z")
    first = _load(spark, [e1], None, T1, spec=EMPLOYEES, clients=[])
    assert first.dimension.first()["clientid"] is None
    late_client = client("C9", "2024-02-01T08:00:00Z")
    again = employee("E1", "C9", "2024-02-01T12:00:00Z")
    second = _load(spark, [e1, again], first.dimension, T2, spec=EMPLOYEES, clients=[late_client, dict(late_client)])
    rows = second.dimension.collect()
    assert len(rows) == 1 and rows[0]["clientid"] == "C9" and rows[0]["operation"] == "update"


def test_new_mobile_number_is_a_new_version(spark):
    d1 = _load(spark, [employee("E1", "C1", "2024-01-31T12:00:00Z")], None, T1, spec=EMPLOYEES).dimension
    d2 = _load(spark, [employee("E1", "C1", "2024-02-01T12:00:00Z", mobilenumber="0111")], d1, T2, spec=EMPLOYEES).dimension
    assert sorted(r["operation"] for r in d2.collect()) == ["exp", "insert"]


def test_same_input_gives_same_ids(spark):
    rows = [client(k, "2024-01-31T12:00:00Z") for k in ("A", "B", "C")]
    a = {r["clientid"]: r["id"] for r in _load(spark, rows, None, T1).dimension.collect()}
    b = {r["clientid"]: r["id"] for r in _load(spark, list(reversed(rows)), None, T1).dimension.collect()}
    assert a == b


def test_merge_conflict_fails(spark, base):
    _, dim = base
    batch = dim.limit(1).unionByName(dim.limit(1))
    with pytest.raises(MergeConflictError):
        merge_upsert(dim, batch, ["hash_column"])


def test_merge_overwrites_every_column_and_keeps_others(spark, base):
    _, dim = base
    one = dim.where("clientid = 'A'").withColumn("id", F.lit("new-id")).withColumn("industrytype", F.lit(None).cast("string"))
    merged = merge_upsert(dim, one, ["hash_column"])
    rows = {r["clientid"]: r for r in merged.collect()}
    assert merged.count() == dim.count() and rows["A"]["id"] == "new-id" and rows["A"]["industrytype"] is None


def test_contract_violations(spark, base):
    _, dim = base
    with pytest.raises(ContractViolation):
        enforce_schema(dim.drop("utc"), CLIENTS.contract)
    with pytest.raises(ContractViolation):
        enforce_schema(dim.withColumn("extra", F.lit(1)), CLIENTS.contract)
    with pytest.raises(ContractViolation):
        enforce_schema(dim.withColumn("utc", F.col("utc").cast("bigint")), CLIENTS.contract)
    with pytest.raises(ContractViolation):
        enforce_keys(dim.unionByName(dim.limit(1)))
    with pytest.raises(ContractViolation):
        enforce_keys(dim.withColumn("id", F.lit(None).cast("string")))
    assert enforce_schema(dim.select(*reversed(dim.columns)), CLIENTS.contract).columns == CLIENTS.columns


def test_new_column_is_null_on_old_rows(spark, base):
    _, dim = base
    batch = dim.limit(1).withColumn("id", F.lit("x")).withColumn("client_plan", F.lit("P1"))
    out = append_new_columns(dim, batch)
    assert out.columns[-1] == "client_plan"
    assert out.where("client_plan IS NULL").count() == dim.count()


def test_latest_of_equal_new_records_without_key_stays(spark, base):
    _, dim = base
    hours = [13, 19, 15, 17]
    rows = [client(None, f"2024-02-01T{h}:00:00Z", planid="N1", industrytype=f"at {h}") for h in hours]
    found = _load(spark, rows + rows[:2], dim, T2).dimension.where("clientid IS NULL").collect()
    assert [r.industrytype for r in found] == ["at 19"]


@pytest.mark.parametrize("limits", [JoinLimits(), JoinLimits(0, 0, 0)], ids=["small", "large"])
def test_changes_of_one_pass_equal_the_merged_change_sets(spark, base, limits):
    _, dim = base
    seen = "2024-02-01T12:00:00Z"
    batch = [
        client("A", seen), client("B", seen, industrytype="Farms"), client("C", seen, status="SUSPENDED"), client("F", seen),
        client(None, seen), client(None, seen), client(None, seen, status="SUSPENDED"),
        client("G", seen, planid="H::P2"), client("G::H", seen, planid="P2"),  # one fingerprint
    ]
    twice = dim.where("clientid = 'C'").selectExpr("'x' AS id", *dim.columns[1:]).withColumn("hash_column", F.lit("h"))
    expired = dim.where("clientid = 'A'").selectExpr("'y' AS id", "'exp' AS operation", "false AS currentflag", *dim.columns[3:])
    dim = dim.unionByName(twice).unionByName(expired).withColumn("region", F.col("clientid"))
    records = frame(spark, batch, CLIENT_LANDING_DDL).withColumn(DAY, F.lit("2024-02-02").cast("date"))
    stage, n = StagedRuns(spark, records, CLIENTS, limits=limits).stage(RunTime.of(T2))
    sets = change_sets(stage, dim, CLIENTS, n, limits)
    want = resolve_same_hash(sets.refresh, sets.expire, sets.new).select(*dim.columns)
    got = merged_changes(stage, dim, CLIENTS, n, limits)
    assert got.schema.names == dim.columns and n == len(batch)
    assert _rows(got) == _rows(want) and {r["operation"] for r in _rows(got)} == {"insert", "update", "exp"}
