"""Record-history reports against brute-force Python over the collected landing rows."""

import hashlib
import json
import re

from dimforge.plans.landing_reports import mobile_number_changes, reverted_changes, tracked_field_changes
from dimforge.sources.tables import read_landing
from dimforge.specs import CLIENTS, EMPLOYEES


def _render(field, value):
    if value is None:
        return ""
    if field == "clientname":
        try:
            return json.dumps(json.loads(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        except ValueError:
            return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _client_histories(spark, data_dir):
    recs = {}
    for r in read_landing(spark, data_dir, CLIENTS).collect():
        recs[r["_airbyte_ab_id"]] = r
    hist = {}
    for r in recs.values():
        if r["clientid"] is not None and r["_airbyte_emitted_at"] is not None:
            hist.setdefault(r["clientid"], []).append(r)
    for rows in hist.values():
        rows.sort(key=lambda r: (r["_airbyte_emitted_at"], r["_airbyte_normalized_at"], r["_airbyte_ab_id"]))
    return hist


def test_reverted_changes_brute_force(spark, sf001):
    want = {}
    for key, rows in _client_histories(spark, sf001).items():
        states = []
        for r in rows:
            h = hashlib.md5("::".join(_render(f, r[f]) for f in CLIENTS.tracked).encode()).hexdigest()
            if not states or states[-1][0] != h:
                states.append((h, r["_airbyte_emitted_at"]))
        for h in {s[0] for s in states}:
            occ = [s for s in states if s[0] == h]
            if len(occ) >= 2:
                want[(key, h)] = (len(occ), occ[0][1])
    got = {(r["clientid"], r["hash_column"]): (r["occurrences"], r["first_emitted"]) for r in reverted_changes(spark, sf001).collect()}
    assert got == want and got


def test_tracked_field_changes_brute_force(spark, sf001):
    counts = {f: [0, 0, 0] for f in CLIENTS.tracked}
    for rows in _client_histories(spark, sf001).values():
        for a, b in zip(rows, rows[1:]):
            changed = [f for f in CLIENTS.tracked if _render(f, a[f]) != _render(f, b[f])]
            for f in CLIENTS.tracked:
                counts[f][1] += 1
                if f in changed:
                    counts[f][0] += 1
                    counts[f][2] += len(changed) == 1
    got = {r["field"]: [r["changes"], r["pairs"], r["sole_changes"]] for r in tracked_field_changes(spark, sf001).collect()}
    assert got == counts


def test_mobile_number_changes_brute_force(spark, sf001):
    recs = {r["_airbyte_ab_id"]: r for r in read_landing(spark, sf001, EMPLOYEES).collect()}
    seen = {}
    for r in recs.values():
        if r["clientemployeeid"] is not None and r["mobilenumber"] is not None:
            seen.setdefault((r["clientemployeeid"], r["mobilenumber"]), []).append(r["_airbyte_emitted_at"])
    first = {k: min((e for e in v if e is not None), default=None) for k, v in seen.items()}
    per = {}
    for (emp, num), e in first.items():
        per.setdefault(emp, []).append((e is None, e, num))

    def digits(m):
        d = re.sub(r"[^0-9]", "", m)
        return d[1:] if len(d) == 12 and d.startswith("2") else d

    want = {
        emp: (len(v), len({digits(n) for _, _, n in v}), [n for _, _, n in sorted(v, key=lambda t: (t[0], t[1] or 0, t[2]))])
        for emp, v in per.items() if len(v) >= 2
    }
    got = {r["clientemployeeid"]: (r["numbers"], r["digit_numbers"], list(r["numbers_in_order"]))
           for r in mobile_number_changes(spark, sf001).collect()}
    assert got == want and got
