"""Identity components equal a brute-force union-find over the same links."""

import re

from dimforge.operators.joins import JoinLimits
from dimforge.plans.identity import employee_identity_components, identity_links
from dimforge.sources.tables import read_landing
from dimforge.specs import EMPLOYEES


def _digits(m):
    d = re.sub(r"[^0-9]", "", m)
    return d[1:] if len(d) == 12 and d.startswith("2") else d


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for emp, nat, mob in rows:
        if emp is None:
            continue
        parent.setdefault(emp, emp)
        for token in ([f"n:{nat.replace(' ', '')}"] if nat is not None else []) + ([f"m:{_digits(mob)}"] if mob is not None else []):
            if token in owner:
                a, b = find(emp), find(owner[token])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[token] = emp
    comps = {}
    for e in parent:
        comps.setdefault(find(e), []).append(e)
    return {e: (min(m), len(m)) for m in comps.values() for e in m}


def test_components_match_union_find(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = read_landing(spark, data_dir, EMPLOYEES).select("clientemployeeid", "nationalid", "mobilenumber").collect()
    want = _brute_force([tuple(r) for r in rows])
    got = {r["clientemployeeid"]: (r["component"], r["size"]) for r in employee_identity_components(spark, data_dir).collect()}
    assert got == want


def test_transitive_links(spark, tmp_tables):
    # Made-up employees: e1-e2 share a national id (spacing differs), e2-e3 a mobile
    # number (prefix and spaces differ), e4 stands alone, e5 has no identifiers.
    from builders import EMPLOYEE_LANDING_DDL, employee, frame

    rows = [
        employee("e1", "C1", "2024-01-01T00:00:00Z", nationalid="123 456", mobilenumber="0100"),
        employee("e2", "C1", "2024-01-01T00:00:00Z", nationalid="123456", mobilenumber="+20 111 2223334"),
        employee("e3", "C2", "2024-01-01T00:00:00Z", nationalid="999", mobilenumber="01112223334"),
        employee("e4", "C2", "2024-01-01T00:00:00Z", nationalid="777", mobilenumber="0155"),
        employee("e5", "C2", "2024-01-01T00:00:00Z", nationalid=None, mobilenumber=None),
        # ids that sort after their identifiers, one of them spelled like an identifier
        employee("x1", "C2", "2024-01-01T00:00:00Z", nationalid="N1", mobilenumber=None),
        employee("x2", "C2", "2024-01-01T00:00:00Z", nationalid="N1", mobilenumber=None),
        employee("n:777", "C2", "2024-01-01T00:00:00Z", nationalid=None, mobilenumber=None),
    ]
    frame(spark, rows, EMPLOYEE_LANDING_DDL).write.parquet(f"{tmp_tables}/employee_landing.parquet")
    got = {r["clientemployeeid"]: (r["component"], r["size"]) for r in employee_identity_components(spark, tmp_tables).collect()}
    assert got == {"e1": ("e1", 3), "e2": ("e1", 3), "e3": ("e1", 3), "e4": ("e4", 1), "e5": ("e5", 1),
                   "x1": ("x1", 2), "x2": ("x1", 2), "n:777": ("n:777", 1)}
    assert got == _brute_force([(r["clientemployeeid"], r["nationalid"], r["mobilenumber"]) for r in rows])


def test_only_shared_identifiers_make_links(spark, tmp_tables):
    # Made-up employees: five share one mobile number, e8 and e9 share nothing.
    from builders import EMPLOYEE_LANDING_DDL, employee, frame

    day = "2024-01-01T00:00:00Z"
    rows = [employee(f"e{i}", "C1", day, nationalid=f"N{i}", mobilenumber="0100") for i in range(1, 6)]
    rows += [employee(f"e{i}", "C1", day, nationalid=f"N{i}", mobilenumber=f"015{i}") for i in (8, 9)]
    landing = frame(spark, rows + rows[:1], EMPLOYEE_LANDING_DDL)
    for limits in (JoinLimits(), JoinLimits(broadcast_rows=0, hot_rows=3, salts=4)):
        links = [tuple(r) for r in identity_links(spark, landing, limits).collect()]
        assert sorted(links) == [(f"e{i}", "e1") for i in range(2, 6)]
    landing.write.parquet(f"{tmp_tables}/employee_landing.parquet")
    for limits in (JoinLimits(), JoinLimits(broadcast_rows=0, hot_rows=3, salts=4)):
        got = {tuple(r) for r in employee_identity_components(spark, tmp_tables, limits).collect()}
        assert got == {(f"e{i}", "e1", 5) for i in range(1, 6)} | {("e8", "e8", 1), ("e9", "e9", 1)}
