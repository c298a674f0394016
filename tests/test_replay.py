"""Runs of a schedule write only the versions they meet, and still give what single loads give."""

from builders import CLIENT_LANDING_DDL, client, frame

from dimforge.functions.runtime import daily_schedule
from dimforge.plans.load import run_load
from dimforge.plans.schedule import daily_loads
from dimforge.sources.tables import new_work_dir, read_landing
from dimforge.specs import CLIENTS

FIRST, LAST = "2024-01-02T00:00:00Z", "2024-01-05T00:00:00Z"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_runs_write_the_versions_they_meet(spark, tmp_tables):
    """All records are made up. Those of G and G::H have one fingerprint, so a run that stages one key
    replaces the version of the other."""
    before, days = "2023-12-30T12:00:00Z", [f"2024-01-0{d}T12:00:00Z" for d in range(1, 5)]
    old = [client(k, before) for k in ("A", "B", "C", "D")] + [client("G", before, planid="H::P2"), client(None, before)]
    new = [
        client("A", days[0], status="SUSPENDED"), client("G::H", days[0], planid="P2"), client(None, days[0]),
        client("A", days[1]), client("G", days[1], planid="H::P2", industrytype="Farms"), client("E", days[1]),
        client("B", days[2], industrytype="Farms"), client("G", days[2], planid="P3"), client(None, days[2], planid="P3"),
        client("A", days[3], status="CLOSED"), client("G::H", days[3], planid="P2"), client("E", days[3], planid="P4"),
    ]
    frame(spark, old + new, CLIENT_LANDING_DDL).write.parquet(f"{tmp_tables}/client_landing.parquet")
    landing = read_landing(spark, tmp_tables, CLIENTS)
    dim = run_load(spark, CLIENTS, landing, None, "2024-01-01T00:00:00Z", new_work_dir(spark, "first")).dimension
    dim.write.parquet(f"{tmp_tables}/client_dimension.parquet")

    got, stats = daily_loads(spark, tmp_tables, CLIENTS, first=FIRST, last=LAST)
    for rt, found in zip(daily_schedule(FIRST, LAST), stats, strict=True):
        single = run_load(spark, CLIENTS, landing, dim, rt, new_work_dir(spark, "single"))
        dim = single.dimension
        assert {k: found[k] for k in single.stats} == single.stats
        assert spark.read.parquet(found["path"]).where("clientid IN ('C', 'D')").isEmpty()
    assert _rows(got) == _rows(dim)


def test_many_runs_take_the_jobs_of_a_few(spark, data_root):
    """The runs are replayed in one pass, so a longer schedule starts no more jobs."""
    def jobs(last):
        spark.sparkContext.setJobGroup(last, last)
        daily_loads(spark, f"{data_root}/sf0.01", CLIENTS, first=FIRST, last=last)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(last))

    assert jobs("2024-01-13T00:00:00Z") - jobs("2024-01-03T00:00:00Z") < 10
