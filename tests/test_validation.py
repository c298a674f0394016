"""Landing validation reasons on hand-made records (made up for the test, including
deliberately broken JSON and times)."""

from builders import CLIENT_LANDING_DDL, EMPLOYEE_LANDING_DDL, client, employee, frame
from dimforge.plans.landing_reports import landing_reasons
from dimforge.specs import CLIENTS, EMPLOYEES


def test_client_reasons(spark):
    rows = [
        client("A", "2024-01-01T00:00:00Z"),
        client("  ", "2024-01-01T00:00:00Z", clientname="not json", createdat="yesterday"),
        client(None, "2024-01-01T00:00:00Z", address='["a"]', lastmodifiedat="2024-13-45T00:00:00Z"),
        client("B", "2024-01-01T00:00:00Z", _airbyte_emitted_at=None, createdat="2024-01-01 10:00:00.5+02:00"),
    ]
    got = [r[0] for r in frame(spark, rows, CLIENT_LANDING_DDL).select(landing_reasons(CLIENTS)).collect()]
    assert got == [[], ["bad_json", "bad_time", "null_key"], ["bad_json", "bad_time", "null_key"], ["null_emitted"]]


def test_employee_reasons(spark):
    rows = [
        employee("E1", "C1", "2024-01-01T00:00:00Z", salary_aibyte_transform="5000.50"),
        employee("E2", "C1", "2024-01-01T00:00:00Z", salary_aibyte_transform="5,000", deletedtime="soon"),
        employee(None, "C1", "2024-01-01T00:00:00Z"),
    ]
    got = [r[0] for r in frame(spark, rows, EMPLOYEE_LANDING_DDL).select(landing_reasons(EMPLOYEES)).collect()]
    assert got == [[], ["bad_salary", "bad_time"], ["null_key"]]


def test_only_a_whole_json_object_is_accepted(spark):
    good = ['{"a":1}', ' {"a":1, "a":2} ', "{}", '{"a":"] ["}']
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}] [', "[]", "1", ""]
    rows = [client("A", "2024-01-01T00:00:00Z", clientname=name) for name in good + bad]
    got = [r[0] for r in frame(spark, rows, CLIENT_LANDING_DDL).select(landing_reasons(CLIENTS)).collect()]
    assert got == [[]] * len(good) + [["bad_json"]] * len(bad)
