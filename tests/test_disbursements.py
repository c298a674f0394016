"""Disbursements meet the versions in effect when they were paid, and are stored once."""

import random
from datetime import datetime, timedelta

from dimforge.plans.disbursements import disbursement_fact_load, effective_spans, load_disbursements, with_version_at
from dimforge.sources.tables import new_work_dir, read_dimension
from dimforge.specs import CLIENTS, EMPLOYEES

START = datetime(2024, 1, 1)
THREE_HOURS = timedelta(hours=3)


def test_versions_equal_a_search_one_by_one(spark):
    """Invented versions and payments; one key has most of both, and many fall on the same hours."""
    rng = random.Random(5)
    hour = lambda: START + timedelta(hours=rng.randrange(200))
    keys = ["hot"] * 6 + ["a", "b", None]
    versions = [(f"v{i:03d}", rng.choice(keys), rng.choice([None, hour(), hour()]), rng.choice([None, hour(), hour()])) for i in range(150)]
    facts = [(f"f{i:04d}", rng.choice([*keys, "unknown"]), hour()) for i in range(1500)]
    dim = spark.createDataFrame(versions, "id string, key string, expdate timestamp, created timestamp_ntz")
    spans = effective_spans(dim, "key", "created")
    found = with_version_at(spark.createDataFrame(facts, "fact string, key string, at timestamp"), spans, "key", "at", "fact", "version")

    def in_effect(key, at):
        mine = [(i, None if e is None else e - THREE_HOURS, c) for i, k, e, c in versions if k == key and k is not None]
        held = []
        for i, end, created in mine:
            before = [e for _, e, _ in mine if e is not None and (end is None or e < end)]
            begin = max(before) if before else None if created is None else created - THREE_HOURS
            if (begin is None or begin <= at) and (end is None or at < end):
                held.append(i)
        return min(held, default=None)

    assert {r["fact"]: r["version"] for r in found.collect()} == {f: in_effect(k, at) for f, k, at in facts}
    assert found.count() == len(facts)


def test_facts_are_read_once(spark, tmp_tables):
    """What is found no longer depends on the table of the facts, of which some have no key; all are made up."""
    facts = [("f1", "a", START), ("f2", None, START), ("f3", None, START + THREE_HOURS), ("f4", "b", START)]
    spark.createDataFrame(facts, "fact string, key string, at timestamp").write.parquet(f"{tmp_tables}/facts.parquet")
    spans = spark.createDataFrame([("a", START, "v1")], "key string, at timestamp, version string")
    found = with_version_at(spark.read.parquet(f"{tmp_tables}/facts.parquet"), spans, "key", "at", "fact", "version")
    assert {r["fact"]: r["version"] for r in found.collect()} == {"f1": "v1", "f2": None, "f3": None, "f4": None}
    assert found.count() == len(facts) and not any("facts.parquet" in path for path in found.inputFiles())


def test_repeated_loads_add_only_new_disbursements(spark, data_root):
    data_dir, home = f"{data_root}/odd", new_work_dir(spark, "facts")
    whole = disbursement_fact_load(spark, data_dir)
    payments = whole.select("disbursement_id", "paid_at", "amount", "employeeid", "clientid")
    dims = read_dimension(spark, data_dir, CLIENTS), read_dimension(spark, data_dir, EMPLOYEES)
    part = load_disbursements(payments.where("crc32(disbursement_id) % 2 = 0"), *dims, home)
    assert 0 < part.count() < whole.count()
    for _ in range(2):
        again = load_disbursements(payments.unionByName(payments), *dims, home)
        assert sorted(map(repr, again.collect())) == sorted(map(repr, whole.collect()))
