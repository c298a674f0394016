"""Point-in-time view of the client dimension on made-up versions."""

from datetime import datetime

from dimforge.plans.dimension_reports import dimension_as_of
from dimforge.specs import CLIENTS


def test_as_of_picks_the_version_in_effect(spark, tmp_tables):
    rows = [
        # id, operation, currentflag, expdate, clientid, loaddate, status
        ("a1", "exp", False, datetime(2023, 6, 1, 3), "A", datetime(2023, 6, 1, 3), "OLD"),
        ("a2", "insert", True, None, "A", datetime(2023, 6, 1, 3), "NEW"),
        ("b1", "update", True, None, "B", datetime(2023, 12, 1, 3), "LATE"),
        ("c1", "exp", False, datetime(2023, 3, 1, 3), "C", datetime(2023, 3, 1, 3), "GONE"),
    ]
    full = []
    for r in rows:
        d = {f.name: None for f in CLIENTS.contract.fields}
        d.update(dict(zip(["id", "operation", "currentflag", "expdate", "clientid", "loaddate", "client_status"], r)))
        d["hash_column"], d["utc"] = f"h-{r[0]}", 3
        full.append(tuple(d[f.name] for f in CLIENTS.contract.fields))
    spark.createDataFrame(full, CLIENTS.contract).write.parquet(f"{tmp_tables}/client_dimension.parquet")
    before = {r["clientid"]: r["client_status"] for r in dimension_as_of(spark, tmp_tables, "2023-05-01T00:00:00Z").collect()}
    after = {r["clientid"]: r["client_status"] for r in dimension_as_of(spark, tmp_tables, "2023-07-01T00:00:00Z").collect()}
    assert before == {"A": "OLD", "B": "LATE"}
    assert after == {"A": "NEW", "B": "LATE"}
