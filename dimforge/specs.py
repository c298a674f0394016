"""Dimension specifications: one frozen description per slowly changing dimension.

The client and employee dimensions follow the same maintenance pattern. Everything
that differs between them (business key, fingerprinted fields, projection, contract)
lives in a :class:`DimensionSpec`, so the operators in :mod:`dimforge.operators`
are written once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Ingestion bookkeeping columns appended by the landing tool.
RECORD_ID = "_airbyte_ab_id"
EMITTED_AT = "_airbyte_emitted_at"
VISIBLE_AT = "_airbyte_normalized_at"

# Fixed hour offset of the local wall clock stored in the dimensions (no daylight saving).
LOCAL_OFFSET_HOURS = 3

# Floor used as the watermark of an empty dimension.
WATERMARK_FLOOR = "1900-01-01 00:00:00"

CLIENT_CONTRACT_DDL = (
    "id string, operation string, currentflag boolean, expdate timestamp, clientid string, "
    "hash_column string, loaddate timestamp_ntz, address_city string, address_governorate string, "
    "client_createdat_local timestamp_ntz, client_modifiedat_local timestamp_ntz, utc int, "
    "client_status string, clientname_en string, clienttype string, industrytype string, "
    "numofemployees double, salaryadvanceaccesslevel string"
)

EMPLOYEE_CONTRACT_DDL = (
    "id string, advancerequestrequiresapproval boolean, clientid string, currentflag boolean, "
    "employee_createdat_local timestamp_ntz, employee_deletedat_local timestamp_ntz, employeeid string, "
    "employee_modifiedat_local timestamp_ntz, utc int, employee_mobile string, "
    "employee_salarytype string, employee_status string, expdate timestamp, hash_column string, "
    "iseligibleforadvancerequest boolean, iseligibleforclaimrequest boolean, loaddate timestamp_ntz, "
    "operation string, tookfirstsalary boolean"
)


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a ``name type, ...`` list into a StructType without a Spark session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name](), True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType,
    "boolean": T.BooleanType,
    "int": T.IntegerType,
    "bigint": T.LongType,
    "double": T.DoubleType,
    "timestamp": T.TimestampType,
    "timestamp_ntz": T.TimestampNTZType,
    "date": T.DateType,
}


@dataclass(frozen=True)
class DimensionSpec:
    """How one landing table becomes one versioned dimension.

    ``tracked`` lists the raw fields of the fingerprint in order; a change in any of
    them opens a new version (Type 2). Stored fields outside it are overwritten in
    place (Type 1). ``times`` maps a stored local-time column to its raw text column
    and hour offset. ``renames`` maps stored columns to raw columns copied as sent.
    """

    name: str
    table: str
    landing_table: str
    landing_key: str
    dim_key: str
    stage_upsert_keys: tuple[str, ...]
    tracked: tuple[str, ...]
    json_tracked: tuple[str, ...]
    renames: tuple[tuple[str, str], ...]
    json_members: tuple[tuple[str, str, str], ...]
    times: tuple[tuple[str, str, int], ...]
    contract_ddl: str
    lookup_parent: bool = False
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def contract(self) -> T.StructType:
        return ddl_schema(self.contract_ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.contract.fields]


CLIENTS = DimensionSpec(
    name="client",
    table="client_dimension",
    landing_table="client_landing",
    landing_key="clientid",
    dim_key="clientid",
    stage_upsert_keys=("clientid",),
    # Fingerprinted raw fields of a client, in fingerprint order.
    tracked=(
        "clientid", "planid", "status", "clientname", "clienttype", "clientcode", "suspended",
        "hasgroupwallet", "numofemployees", "bankpaymentwalletid", "walletpaymentwalletid",
        "salaryadvanceaccesslevel",
    ),
    json_tracked=("clientname",),
    renames=(
        ("clientid", "clientid"),
        ("client_status", "status"),
        ("clienttype", "clienttype"),
        ("industrytype", "industrytype"),
        ("numofemployees", "numofemployees"),
        ("salaryadvanceaccesslevel", "salaryadvanceaccesslevel"),
    ),
    # (stored column, raw JSON column, member)
    json_members=(
        ("clientname_en", "clientname", "en"),
        ("address_city", "address", "city"),
        ("address_governorate", "address", "governorate"),
    ),
    # (stored column, raw time text, hours added to the UTC wall clock); the modified
    # time of a client is shifted by 2 hours, every other time by 3.
    times=(
        ("client_createdat_local", "createdat", 3),
        ("client_modifiedat_local", "lastmodifiedat", 2),
    ),
    contract_ddl=CLIENT_CONTRACT_DDL,
)

EMPLOYEES = DimensionSpec(
    name="employee",
    table="employee_dimension",
    landing_table="employee_landing",
    landing_key="clientemployeeid",
    dim_key="employeeid",
    stage_upsert_keys=("employeeid", "employee_mobile"),
    # Fingerprinted raw fields of an employee, in fingerprint order (the salary column
    # keeps the landing tool's spelling).
    tracked=(
        "clientemployeeid", "mobilenumber", "status", "address", "clientid", "fullname",
        "nationalid", "salarytype", "salary_aibyte_transform", "iseligibleforclaimrequest",
        "iseligibleforadvancerequest", "advancerequestrequiresapproval",
    ),
    json_tracked=(),
    renames=(
        ("employeeid", "clientemployeeid"),
        ("employee_mobile", "mobilenumber"),
        ("employee_status", "status"),
        ("employee_salarytype", "salarytype"),
        ("tookfirstsalary", "tookfirstsalary"),
        ("iseligibleforclaimrequest", "iseligibleforclaimrequest"),
        ("iseligibleforadvancerequest", "iseligibleforadvancerequest"),
        ("advancerequestrequiresapproval", "advancerequestrequiresapproval"),
    ),
    json_members=(),
    times=(
        ("employee_createdat_local", "createdat", 3),
        ("employee_modifiedat_local", "lastmodifiedat", 3),
        ("employee_deletedat_local", "deletedtime", 3),
    ),
    contract_ddl=EMPLOYEE_CONTRACT_DDL,
    lookup_parent=True,
)

SPECS = {"client": CLIENTS, "employee": EMPLOYEES}
