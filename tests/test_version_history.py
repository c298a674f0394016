"""Histories and their temporal join against a replay record by record in plain Python."""

import random
from datetime import datetime, timedelta, timezone
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dimforge.operators.history import cut_by_parent, version_history
from dimforge.operators.joins import JoinLimits

BOOKKEEPING = "_airbyte_emitted_at timestamp, _airbyte_normalized_at timestamp, _airbyte_ab_id string"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def made_up_records(seed, keys, parents=None):
    """Invented states of a few keys; one key sends most of the records, some at the same instant."""
    rng = random.Random(seed)
    rows = []
    for i in range(900):
        key = keys[0] if rng.random() < 0.6 else rng.choice([*keys, None])
        at = None if rng.random() < 0.02 else START + timedelta(hours=rng.randrange(500))
        seen = START + timedelta(hours=500 + rng.randrange(3))
        rows.append((key, f"h{rng.randrange(2)}", rng.choice(parents) if parents else f"p{i}", at, seen, f"r{rng.randrange(10**6)}"))
    return rows + rows[:100]


def replay(rows):
    """Versions as (key, version_no, valid_from, valid_to, records, state, attribute)."""
    out = []
    usable = sorted((r for r in rows if r[0] is not None and r[3] is not None), key=lambda r: (r[0], r[3], r[4], r[5]))
    for key, mine in groupby(usable, key=lambda r: r[0]):
        states = [list(same)[-1] for _, same in groupby(mine, key=lambda r: r[3])]
        runs = [list(run) for _, run in groupby(states, key=lambda r: r[1])]
        ends = [run[0][3] for run in runs[1:]] + [None]
        out += [(key, i + 1, run[0][3], end, len(run), run[-1][1], run[-1][2]) for i, (run, end) in enumerate(zip(runs, ends))]
    return out


def utc(row):
    return tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)


def history(spark, rows, key, attribute):
    df = spark.createDataFrame(rows, f"{key} string, hash_column string, {attribute} string, {BOOKKEEPING}")
    return version_history(df, key)


@pytest.mark.parametrize("seed", range(3))
def test_history_equals_replay(spark, seed):
    rows = made_up_records(seed, ["hot", "a", "b", "z"])
    found = history(spark, rows, "key", "attribute")
    assert found.where("currentflag != (valid_to IS NULL)").count() == 0
    got = found.select("key", "version_no", "valid_from", "valid_to", "records", "hash_column", "attribute").collect()
    assert sorted((utc(r) for r in got), key=repr) == sorted(replay(rows), key=repr)


@pytest.mark.parametrize("limits", [JoinLimits(), JoinLimits(broadcast_rows=0, hot_rows=50, salts=4)], ids=["small", "large"])
def test_pieces_equal_cutting_one_by_one(spark, limits):
    parents = made_up_records(7, ["boss", "p1", "p2"])
    children = made_up_records(8, ["hot", *(f"c{i}" for i in range(40))], parents=["boss"] * 8 + ["p1", "p2", "unknown", None])
    found = cut_by_parent(history(spark, children, "child", "parent_id"), history(spark, parents, "parent_id", "x"), "child", "parent_id", limits)
    got = found.select("child", "valid_from", "valid_to", "version_no", "parent_id", F.col("parent.version_no"), F.col("parent.x")).collect()

    versions = replay(parents)
    want = []
    for child, number, begin, end, _, _, parent in replay(children):
        own = [v for v in versions if v[0] == parent]
        cuts = sorted({begin, *(v[2] for v in own if v[2] > begin and (end is None or v[2] < end))})
        for at, until in zip(cuts, [*cuts[1:], end]):
            holds = [(v[1], v[6]) for v in own if v[2] <= at and (v[3] is None or at < v[3])] or [(None, None)]
            want.append((child, at, until, number, parent, *holds[0]))
    assert sorted((utc(r) for r in got), key=repr) == sorted(want, key=repr)


def test_no_records(spark):
    assert history(spark, [], "key", "attribute").count() == 0
