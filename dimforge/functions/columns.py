"""Column expressions: fingerprints, JSON members, time normalisation, version ids.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_SEPARATOR = "::"

# ISO-8601 date-time accepted in landing time texts: date, 'T' or space, time,
# optional fraction, optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# Decimal salary text: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def normalized_json(c: Column) -> Column:
    """Compact JSON with sorted keys and unescaped Unicode; raw text if it is not JSON."""
    return F.coalesce(F.to_json(F.try_parse_json(c)), c)


def rendered(c: Column) -> Column:
    """Text rendering of one fingerprint field: booleans 'true'/'false', doubles as plain
    decimals with a fraction digit ('25.0', '12345678.0'); NULL stays NULL."""
    text = c.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when((F.typeof(c) == "double") & text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def fingerprint_text(df_cols: list[Column]) -> Column:
    """Join rendered fields with '::', NULL rendering as ''. Not escaped, so NULL and ''
    coincide and '::' inside a value can collide; the fingerprint keeps that rule."""
    return F.concat_ws(FINGERPRINT_SEPARATOR, *[F.coalesce(rendered(c), F.lit("")) for c in df_cols])


def tracked_columns(tracked, json_tracked) -> list[Column]:
    return [normalized_json(F.col(name)) if name in json_tracked else F.col(name) for name in tracked]


def fingerprint(tracked, json_tracked=()) -> Column:
    """Lower-case hex MD5 of the fingerprint text of the tracked fields."""
    return F.md5(fingerprint_text(tracked_columns(tracked, json_tracked)))


def json_member(c: Column, member: str) -> Column:
    """Member of a JSON object as text; missing member, JSON null or NULL give NULL."""
    return F.get_json_object(c, f"$.{member}")


def local_time(text: Column, hours: int) -> Column:
    """Read an ISO-8601 text as an instant (no offset means UTC, in a UTC session) and
    return its UTC wall clock plus a fixed number of hours, without daylight saving."""
    return text.cast("timestamp").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hours))


def is_iso_datetime(text: Column) -> Column:
    return text.rlike(ISO_DATETIME_PATTERN)


def decimal_value(text: Column) -> Column:
    """Salary text read as a decimal number; NULL or unreadable text gives NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))


def version_id(record_id: Column, run_iso: str | Column) -> Column:
    """Deterministic id of a version written from one landed record by one run: reruns
    give the same id, and (record, run) pairs never repeat."""
    return F.md5(F.concat_ws("|", record_id, F.lit(run_iso)))


def digits_only_mobile(text: Column) -> Column:
    """Mobile number reduced to its digits, with the leading '2' of a 12-digit result
    (the country prefix) removed."""
    d = F.regexp_replace(text, r"[^0-9]", "")
    return F.when((F.length(d) == 12) & d.startswith("2"), F.substring(d, 2, 11)).otherwise(d)
