"""Each query with reference SQL returns the same rows as DuckDB running that SQL
over the same tables."""

import datetime
import decimal

import duckdb
import pytest

from dimforge.plans import (
    change_reports,
    dimension_reports,
    disbursements,
    drift,
    estimates,
    histories,
    jobs,
    landing_reports,
    reconciliation,
    schedule,
    workforce,
)
from dimforge.streaming import employer_wait, landing_streams
from dimforge.plans.reference_sql import REFERENCE_SQL

QUERIES = {}
for module in (jobs, change_reports, dimension_reports, landing_reports, estimates, landing_streams, schedule, histories, reconciliation, workforce, disbursements, drift, employer_wait):
    for name in REFERENCE_SQL:
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)

TABLES = ("client_landing", "employee_landing", "client_dimension", "employee_dimension")


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_every_reference_sql_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(REFERENCE_SQL[name])
    expected = _rows(rel.fetchall())
    df = QUERIES[name](spark, data_dir)
    assert df.columns == rel.columns
    assert _rows(df.collect()) == expected
