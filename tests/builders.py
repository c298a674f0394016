"""Small landing rows built by the tests. All names, ids and values are made up."""

from __future__ import annotations

from datetime import datetime, timezone

CLIENT_LANDING_DDL = (
    "clientid string, clientcode string, planid string, status string, clientname string, clienttype string, "
    "suspended boolean, hasgroupwallet boolean, numofemployees double, bankpaymentwalletid string, "
    "walletpaymentwalletid string, salaryadvanceaccesslevel string, industrytype string, address string, "
    "createdat string, lastmodifiedat string, _airbyte_ab_id string, _airbyte_emitted_at timestamp, "
    "_airbyte_normalized_at timestamp"
)

EMPLOYEE_LANDING_DDL = (
    "clientemployeeid string, clientid string, mobilenumber string, status string, address string, "
    "fullname string, nationalid string, salarytype string, salary_aibyte_transform string, "
    "iseligibleforclaimrequest boolean, iseligibleforadvancerequest boolean, "
    "advancerequestrequiresapproval boolean, tookfirstsalary boolean, createdat string, lastmodifiedat string, "
    "deletedtime string, _airbyte_ab_id string, _airbyte_emitted_at timestamp, _airbyte_normalized_at timestamp"
)

_counter = [0]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def _next_id() -> str:
    _counter[0] += 1
    return f"rec{_counter[0]:06d}"


def client(key, emitted, visible=None, **over) -> dict:
    row = {
        "clientid": key, "clientcode": f"K-{key}", "planid": "P1", "status": "ACTIVE",
        "clientname": '{"ar":"x","en":"Acme"}', "clienttype": "SME", "suspended": False,
        "hasgroupwallet": True, "numofemployees": 25.0, "bankpaymentwalletid": None,
        "walletpaymentwalletid": "W1", "salaryadvanceaccesslevel": "FULL", "industrytype": "Retail",
        "address": '{"city":"Nahr","governorate":"Elkora"}', "createdat": "2024-01-01T10:00:00+02:00",
        "lastmodifiedat": "2024-01-15T22:30:00Z", "_airbyte_ab_id": _next_id(),
        "_airbyte_emitted_at": ts(emitted), "_airbyte_normalized_at": ts(visible or emitted),
    }
    row.update(over)
    return row


def employee(key, employer, emitted, visible=None, **over) -> dict:
    row = {
        "clientemployeeid": key, "clientid": employer, "mobilenumber": "0100", "status": "ACTIVE",
        "address": "1 Test St", "fullname": "Test Person", "nationalid": "N1", "salarytype": "MONTHLY",
        "salary_aibyte_transform": "5000", "iseligibleforclaimrequest": True, "iseligibleforadvancerequest": False,
        "advancerequestrequiresapproval": None, "tookfirstsalary": False, "createdat": "2024-01-01T10:00:00Z",
        "lastmodifiedat": "2024-01-15T22:30:00Z", "deletedtime": None, "_airbyte_ab_id": _next_id(),
        "_airbyte_emitted_at": ts(emitted), "_airbyte_normalized_at": ts(visible or emitted),
    }
    row.update(over)
    return row


def frame(spark, rows, ddl):
    cols = [part.split()[0] for part in ddl.split(",")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ddl)
