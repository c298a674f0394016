"""Deleted employees lose their personal data everywhere; everybody else keeps it."""

import pytest
from pyspark.sql import functions as F

from builders import EMPLOYEE_LANDING_DDL, employee, frame
from dimforge.operators.joins import JoinLimits
from dimforge.plans import erasure
from dimforge.sources.tables import LastingTable, new_work_dir, read_dimension, read_landing
from dimforge.specs import EMPLOYEES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_of_others_stay_and_headcounts_hold(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    landing, dim = read_landing(spark, data_dir, EMPLOYEES), read_dimension(spark, data_dir, EMPLOYEES)
    sent = {r["_airbyte_ab_id"]: r for r in landing.collect()}
    stored = {r["id"]: r for r in dim.collect()}
    last = {}
    for r in sent.values():
        place = tuple((r[c] is not None, r[c]) for c in ("_airbyte_emitted_at", "_airbyte_normalized_at", "_airbyte_ab_id"))
        if r["clientemployeeid"] is not None and (r["clientemployeeid"] not in last or place > last[r["clientemployeeid"]][0]):
            last[r["clientemployeeid"]] = place, r["deletedtime"]
    gone = {k for k, (_, deleted) in last.items() if deleted is not None}
    found = erasure.deleted_employee_erasure(spark, data_dir).collect()
    assert gone and len(found) == len(sent) + len(stored)

    tokens = {}
    for row in found:
        if row["source"] == "landing":
            r = sent[row["row_id"]]
            key, personal = r["clientemployeeid"], (r["mobilenumber"], r["fullname"], r["nationalid"], r["address"])
        else:
            r = stored[row["row_id"]]
            key, personal = r["employeeid"], (r["employee_mobile"], None, None, None)
        assert row["erased"] == (key in gone) and row["clientid"] == r["clientid"]
        assert tuple(row[4:8]) == ((None,) * 4 if key in gone else personal)
        if key in gone:
            assert tokens.setdefault(key, row["employee_key"]) == row["employee_key"]
        else:
            assert row["employee_key"] == key
    assert len(set(tokens.values())) == len(tokens) and not set(tokens.values()) & set(last)


def test_fingerprints_change_and_other_columns_stay(spark, data_root):
    dim = read_dimension(spark, f"{data_root}/odd", EMPLOYEES)
    some = dim.where("employeeid IS NOT NULL").select(F.col("employeeid").alias("employee")).distinct().limit(20).cache()
    salted = JoinLimits(broadcast_rows=0, hot_rows=3, salts=4)
    found = erasure.erase(dim, "employeeid", erasure.DIMENSION_PERSONAL, some, "made-up key", "hash_column", salted)
    both = found.alias("n").join(dim.alias("o"), "id")
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in dim.columns if c not in ("id", "employeeid", "employee_mobile", "hash_column")]
    assert found.columns == [*dim.columns, "erased"] and found.count() == both.count() == dim.count()
    assert both.where(~F.least(*same)).count() == 0
    assert both.where("n.erased = (n.hash_column = o.hash_column)").count() == 0


def test_a_failed_check_publishes_nothing(spark, monkeypatch):
    landing = frame(spark, [employee("e1", "c", "2024-01-01T00:00:00Z", deletedtime="2024-01-01T00:00:00Z")], EMPLOYEE_LANDING_DDL)
    dim = spark.createDataFrame([], EMPLOYEES.contract)
    monkeypatch.setattr(erasure, "keyed_token", lambda secret, value: value)
    home = new_work_dir(spark, "erasure")
    with pytest.raises(erasure.ErasureError):
        erasure.erase_deleted_employees(landing, dim, home)
    assert LastingTable(spark, f"{home}/landing").read() is None
