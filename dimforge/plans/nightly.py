"""The nightly job on dimensions that last from run to run.

Each dimension has a folder with lasting tables: its stage, its change sets and the dimension
itself. A run reads what the run before it published and replaces all of them. The first run finds
no dimension and makes every landed record a version; nobody has to say which kind of load it is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.runtime import RunTime
from dimforge.plans.load import LoadOptions, parse_watermark, run_load
from dimforge.plans.schedule import both_dimensions
from dimforge.plans.stage import AddedColumn, employer_index
from dimforge.sources.tables import LastingTable, ensure_utc, new_work_dir, read_landing, read_table
from dimforge.specs import CLIENTS, EMPLOYEES, DimensionSpec

FROM_SCRATCH_RUNS = ("2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z", "2024-04-01T00:00:00Z")
CLIENT_PLAN = AddedColumn("client_plan", "planid", since="2024-03-01T00:00:00Z")


def run_nightly(spark: SparkSession, data_dir: str, spec: DimensionSpec, run_ts, home: str,
                added: tuple[AddedColumn, ...] = ()) -> DataFrame:
    """Bring the dimension in ``home`` to the run time ``run_ts`` and return it.

    A run that is already published, or that an even later one followed, changes nothing. If a
    check fails, the run raises and the dimension stays as the last run published it."""
    return run_nights(spark, data_dir, spec, [run_ts], home, added)


def run_nights(spark: SparkSession, data_dir: str, spec: DimensionSpec, run_times: Iterable[str], home: str,
               added: tuple[AddedColumn, ...] = ()) -> DataFrame:
    """:func:`run_nightly` for each of ``run_times`` in turn. The runs share one employer index."""
    ensure_utc(spark)
    table = LastingTable(spark, f"{home}/dimension")
    employers = None
    for rt in map(RunTime.of, run_times):
        last = table.published()
        if last is not None and RunTime.of(last["run_time"]).instant >= rt.instant:
            continue
        if spec.lookup_parent and employers is None:
            employers = employer_index(read_table(spark, data_dir, CLIENTS.landing_table))
        outcome = run_load(
            spark, spec, read_landing(spark, data_dir, spec), table.read(), rt, home, employers,
            LoadOptions(trust_dimension=True), extra=AddedColumn.in_force(added, rt),
            watermark=parse_watermark(last.get("watermark_after")) if last else None,
        )
        outcome.release()
    if employers is not None:
        employers.release()
    return table.read()


def dimensions_from_scratch(spark: SparkSession, data_dir: str, home: str | None = None,
                            run_times: Iterable[str] = FROM_SCRATCH_RUNS) -> DataFrame:
    """Both dimensions after a series of nightly runs that starts with none.

    From the run of March 2024 on, the client dimension also has the plan each client was sent
    with. ``home`` is the folder of the lasting tables (default: a fresh one); calling again with
    the same folder continues after its last published run."""
    home = home or new_work_dir(spark, "dimensions")
    run_times = list(run_times)

    def build(spec: DimensionSpec) -> DataFrame:
        added = (CLIENT_PLAN,) if spec is CLIENTS else ()
        dimension = run_nights(spark, data_dir, spec, run_times, f"{home}/{spec.name}", added)
        plan = F.col(CLIENT_PLAN.name) if CLIENT_PLAN.name in dimension.columns else F.lit(None).cast("string")
        return dimension.select(
            F.lit(spec.name).alias("dimension"), "id", F.col(spec.dim_key).alias("business_key"), "operation", "currentflag",
            "expdate", "hash_column", "loaddate", plan.alias(CLIENT_PLAN.name),
        )

    clients, employees = both_dimensions(build)
    return clients.unionByName(employees)
