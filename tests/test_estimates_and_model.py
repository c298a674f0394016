"""Approximate reports stay within their stated error; the suspension model ranks
held-out clients well."""

import math

from pyspark.sql import functions as F

from dimforge.functions.columns import decimal_value
from dimforge.operators.records import distinct_records, latest_per_key
from dimforge.plans.estimates import (
    approx_daily_active_keys,
    approx_distinct_employees_per_client,
    approx_salary_quantiles,
)
from dimforge.plans.suspension_model import client_suspension_model
from dimforge.sources.tables import read_landing
from dimforge.specs import EMPLOYEES


def test_distinct_employee_estimates_within_five_percent(spark, sf001):
    exact = {
        r["clientid"]: r["n"]
        for r in read_landing(spark, sf001, EMPLOYEES).groupBy("clientid").agg(F.countDistinct("clientemployeeid").alias("n")).collect()
    }
    got = {r["clientid"]: r["approx_employees"] for r in approx_distinct_employees_per_client(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n + 1e-9


def test_daily_key_estimates_within_five_percent(spark, sf001):
    rows = approx_daily_active_keys(spark, sf001).collect()
    assert rows
    emp = read_landing(spark, sf001, EMPLOYEES).where(F.col("_airbyte_emitted_at").isNotNull())
    exact = {r["day"]: r["n"] for r in emp.groupBy(F.to_date("_airbyte_emitted_at").alias("day"))
             .agg(F.countDistinct("clientemployeeid").alias("n")).collect()}
    for r in rows:
        if r["entity"] == "employee":
            assert abs(r["approx_keys"] - exact[r["day"]]) <= 0.05 * exact[r["day"]] + 1e-9


def test_salary_quantiles_within_rank_tolerance(spark, sf001):
    latest = latest_per_key(distinct_records(read_landing(spark, sf001, EMPLOYEES)), "clientemployeeid")
    sal = latest.select("salarytype", decimal_value(F.col("salary_aibyte_transform")).alias("s")).where("s IS NOT NULL")
    groups = {}
    for r in sal.collect():
        groups.setdefault(r["salarytype"], []).append(r["s"])
    for r in approx_salary_quantiles(spark, sf001).collect():
        values = sorted(groups[r["salarytype"]])
        n = len(values)
        assert r["employees"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_suspension_model_auc(spark, sf001):
    scored = client_suspension_model(spark, sf001).collect()
    assert scored and all(0.0 <= r["score"] <= 1.0 for r in scored)
    assert all(r["clientid"][-1] in "012" for r in scored)
    assert _auc([(r["score"], r["label"]) for r in scored]) >= 0.80
