"""Repairs against a replay key by key in plain Python, and what must hold afterwards."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dimforge.functions.runtime import RunTime
from dimforge.operators.contracts import ContractViolation
from dimforge.operators.joins import JoinLimits
from dimforge.plans import repair
from dimforge.plans.reconciliation import LAST_RUN, reconcile
from dimforge.plans.stage import stage_for_run
from dimforge.sources.tables import LastingTable, list_children, new_work_dir, read_dimension, read_landing
from dimforge.specs import CLIENTS, EMPLOYEES

CLOSED = {"operation": "exp", "currentflag": False, "expdate": datetime(2024, 1, 1, 3), "loaddate": datetime(2024, 1, 1, 3)}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def one_by_one(dim, stage, key):
    stored = defaultdict(list)
    for row in dim:
        stored[row[key]].append(row)
    out = stored.pop(None, [])
    for s in stage:
        mine = stored.pop(s[key], [])
        current = [r for r in mine if r["currentflag"]]
        same = sorted(r["id"] for r in current if r["hash_column"] == s["hash_column"])
        orphan = any(r["clientid"] is None for r in current) and s["clientid"] is not None
        if len(current) == 1 and same and not orphan:
            out += mine
        elif same:
            out += [{**s, "id": r["id"], "operation": "update"} if r["id"] == same[0] else {**r, **CLOSED} if r["currentflag"] else r for r in mine]
        else:
            out += [s] + [{**r, **CLOSED} if r["currentflag"] else r for r in mine if r["hash_column"] != s["hash_column"]]
    return out + [r for left in stored.values() for r in left]


@pytest.mark.parametrize("spec", [CLIENTS, EMPLOYEES], ids=["client", "employee"])
@pytest.mark.parametrize("folder,limits", [("sf0.01", JoinLimits()), ("odd", JoinLimits(0, 0, 3, 4))], ids=["broadcast", "salted"])
def test_equals_repair_one_by_one(spark, data_root, folder, limits, spec):
    data_dir, rt = f"{data_root}/{folder}", RunTime.of(LAST_RUN)
    dim = read_dimension(spark, data_dir, spec)
    stage = stage_for_run(read_landing(spark, data_dir, spec), spec, rt, None, read_landing(spark, data_dir, CLIENTS))
    found = repair.apply_repair(dim, repair.keys_to_repair(stage, dim, spec, limits), spec, rt, limits)
    keyed = [r.asDict() for r in stage.where(F.col(spec.dim_key).isNotNull()).collect()]
    want = one_by_one([r.asDict() for r in dim.collect()], keyed, spec.dim_key)
    assert rows(found) == sorted((tuple(r[c] for c in dim.columns) for r in want), key=repr)


def test_every_landed_key_matches_and_a_second_repair_changes_nothing(spark, data_root):
    data_dir, home = f"{data_root}/sf0.01", new_work_dir(spark, "repair-test")
    first = rows(repair.dimensions_repair(spark, data_dir, home=home))
    for spec in (CLIENTS, EMPLOYEES):
        table = LastingTable(spark, f"{home}/{spec.name}/dimension")
        verdicts = reconcile(read_landing(spark, data_dir, spec), table.read(), spec, LAST_RUN).select("verdict").distinct()
        assert {r[0] for r in verdicts.collect()} <= {"match", "unlanded"}
    versions = list_children(spark, f"{home}/client/dimension")
    assert rows(repair.dimensions_repair(spark, data_dir, home=home)) == first
    assert list_children(spark, f"{home}/client/dimension") == versions


def test_failed_check_leaves_the_dimension(spark, data_root):
    data_dir, home = f"{data_root}/odd", new_work_dir(spark, "repair-test")
    table = LastingTable(spark, f"{home}/dimension")
    stored = read_dimension(spark, data_dir, CLIENTS)
    doubled = rows(table.replace(stored.unionByName(stored.where("clientid IS NULL OR currentflag").limit(3))))
    with pytest.raises(ContractViolation):
        repair.repair_dimension(spark, data_dir, CLIENTS, LAST_RUN, home)
    assert rows(table.read()) == doubled
