"""Physical plans: pushed watermark filters, no Python UDFs, no Cartesian products,
and the dimension streamed through broadcast joins during a load."""

from dimforge.functions.runtime import RunTime
from dimforge.operators.scd import new_versions, touched_versions
from dimforge.plans.jobs import build_stage_frame
from dimforge.plans.stage import stage_for_run
from dimforge.sources.tables import read_dimension, read_landing
from dimforge.specs import CLIENTS, EMPLOYEES


def _plan(df):
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_watermark_and_visibility_reach_the_scan(spark, sf001):
    rt = RunTime.of("2024-02-01T00:00:00Z")
    from datetime import datetime

    stage = stage_for_run(read_landing(spark, sf001, CLIENTS), CLIENTS, rt, datetime(2024, 1, 1, 3))
    plan = _plan(stage)
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert pushed
    for line in pushed:
        assert "LessThanOrEqual(_airbyte_normalized_at,2024-02-01 00:00:00.0)" in line
        assert "GreaterThan(_airbyte_emitted_at,2024-01-01 00:00:00.0)" in line


def test_loads_use_no_python_udf_or_cartesian_product(spark, sf001):
    for spec in (CLIENTS, EMPLOYEES):
        stage = build_stage_frame(spark, sf001, spec)
        versions = touched_versions(stage, read_dimension(spark, sf001, spec), spec, 1000)
        plan = _plan(new_versions(stage, versions, spec))
        assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
        assert "BroadcastHashJoin" in plan
