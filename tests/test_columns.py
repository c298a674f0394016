from datetime import datetime

from pyspark.sql import functions as F

from dimforge.functions.columns import (
    digits_only_mobile,
    fingerprint,
    fingerprint_text,
    local_time,
    normalized_json,
    rendered,
    version_id,
)
from dimforge.specs import CLIENTS, EMPLOYEES


def test_fingerprint_vectors(spark):
    texts = [
        'C1::P1::ACTIVE::{"ar":"x","en":"Acme"}::SME::K1::false::true::25.0::::W1::FULL',
        "C1::::::::::::::::::::::",
        "E1::0100::ACTIVE::1 Test St::C1::Test Person::N1::MONTHLY::5000::true::false::",
    ]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(F.md5("t")).collect()]
    assert got == [
        "1ebe67f9038cd3a75b7a64c5b927a824",
        "c94344106a0aa263a72aa6b5929a6477",
        "62eb5367b2f2f51e86fd547bb575a41d",
    ]


def test_client_fingerprint_renders_types_and_json(spark):
    row = [("C1", "P1", "ACTIVE", '{"en": "Acme", "ar":"x"}', "SME", "K1", False, True, 25.0, None, "W1", "FULL")]
    df = spark.createDataFrame(row, ", ".join(f"{c} {t}" for c, t in zip(CLIENTS.tracked, [
        "string", "string", "string", "string", "string", "string", "boolean", "boolean", "double",
        "string", "string", "string"])))
    got = df.select(fingerprint(CLIENTS.tracked, CLIENTS.json_tracked)).first()[0]
    assert got == "1ebe67f9038cd3a75b7a64c5b927a824"


def test_employee_fingerprint_vector(spark):
    row = [("E1", "0100", "ACTIVE", "1 Test St", "C1", "Test Person", "N1", "MONTHLY", "5000", True, False, None)]
    types = ["string"] * 9 + ["boolean"] * 3
    df = spark.createDataFrame(row, ", ".join(f"{c} {t}" for c, t in zip(EMPLOYEES.tracked, types)))
    assert df.select(fingerprint(EMPLOYEES.tracked)).first()[0] == "62eb5367b2f2f51e86fd547bb575a41d"


def test_json_normalisation_ignores_key_order_and_spacing_keeps_unicode(spark):
    df = spark.createDataFrame([('{"en": "A",  "ar": "دي"}',), ('{"ar":"دي","en":"A"}',), (None,)], "j string")
    got = [r[0] for r in df.select(normalized_json(F.col("j"))).collect()]
    assert got == ['{"ar":"دي","en":"A"}', '{"ar":"دي","en":"A"}', None]


def test_null_and_empty_text_and_separator_collide(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a::b", "c"), ("a", "b::c")], "x string, y string")
    texts = [r[0] for r in df.select(fingerprint_text([F.col("x"), F.col("y")])).collect()]
    assert texts[0] == texts[1] == "a::"
    assert texts[2] == texts[3] == "a::b::c"


def test_local_times_apply_offsets(spark):
    df = spark.createDataFrame(
        [("2024-01-15T22:30:00Z",), ("2024-01-01T10:00:00+02:00",), ("2024-01-01 09:00:00+00:00",),
         ("2022-08-15T01:32:08.966918Z",), (None,)], "s string")
    got = [r[0] for r in df.select(local_time(F.col("s"), 2)).collect()]
    assert got == [
        datetime(2024, 1, 16, 0, 30), datetime(2024, 1, 1, 10, 0), datetime(2024, 1, 1, 11, 0),
        datetime(2022, 8, 15, 3, 32, 8, 966918), None,
    ]


def test_mobile_digits(spark):
    df = spark.createDataFrame([("+20100 123 4567",), ("0100 1234567",), ("201001234567",)], "m string")
    got = [r[0] for r in df.select(digits_only_mobile(F.col("m"))).collect()]
    assert got == ["01001234567", "01001234567", "01001234567"]


def test_version_ids_are_deterministic(spark):
    df = spark.createDataFrame([("r1",), ("r2",)], "r string")
    run = "2024-02-01T00:00:00.000000Z"
    a = dict(df.select("r", version_id(F.col("r"), run)).collect())
    b = dict(df.repartition(3).select("r", version_id(F.col("r"), run)).collect())
    assert a == b and len(set(a.values())) == 2


def test_numbers_are_rendered_as_plain_decimals(spark):
    values = [25.0, 12345678.0, 1e7, 1.2345678901e10, 0.5, 0.0001, -3e8, 0.0, None]
    df = spark.createDataFrame([(v, "1.0E7") for v in values], "x double, t string")
    got = df.select(rendered(F.col("x")), rendered(F.col("t"))).collect()
    assert [r[0] for r in got] == ["25.0", "12345678.0", "10000000.0", "12345678901.0", "0.5", "0.0001", "-300000000.0", "0.0", None]
    assert {r[1] for r in got} == {"1.0E7"}
