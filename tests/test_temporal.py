"""Operators along time against plain loops over random rows."""

import random

from aerostat.operators.temporal import asof_join, count_before, most_open_at_once


def test_asof_join_finds_the_latest_earlier_row(spark):
    rng = random.Random(1)
    keys = ["a"] * 6 + ["b", "c", None]
    left = [(k, rng.choice(keys), rng.choice([None, *range(40)])) for k in range(150)]
    right = [(rng.choice(keys), rng.choice([None, *range(40)]), k, rng.choice([None, k * 10])) for k in range(120)]
    right += right[:20]
    joined = asof_join(
        # Both sides have columns of the same names, and one is named like the result.
        spark.createDataFrame(left, "id int, key string, time int").repartition(5),
        spark.createDataFrame(right, "key string, time int, id int, value int").repartition(3),
        ["key"], "time", "time", ["id"], ["id", "value"],
    )
    assert joined.columns == ["id", "key", "time", "asof"]
    got = {r["id"]: r["asof"] for r in joined.collect()}
    assert len(got) == len(left) == joined.count()
    for i, key, time in left:
        earlier = [r for r in right if None not in (key, time, r[1]) and r[0] == key and r[1] <= time]
        best = max(earlier, key=lambda r: (r[1], r[2]), default=None)
        assert got[i] == (best and best[1:]), (i, key, time)


def test_most_open_at_once(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aaaab"), s, s + rng.randrange(-1, 12)) for s in rng.choices(range(60), k=200)]
    rows += [("tie", 0, 5), ("tie", 5, 9), ("tie", 20, 21), ("never", 3, 3), ("null", None, 4), (None, 1, 2)]
    got = {r[0]: (r[1], r[2]) for r in most_open_at_once(spark.createDataFrame(rows, "key string, s long, e long"), ["key"], "s", "e").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        mine = [(s, e) for k, s, e in rows if k == key and s is not None and e > s]
        for t in range(80):
            if (n := sum(s <= t < e for s, e in mine)) > want.get(key, (0,))[0]:
                want[key] = (n, t)
    assert got == want and got["tie"] == (1, 0)


def test_events_before_each_event(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice("aaaaaab"), rng.randrange(-300, 2000)) for k in range(400)] + [(900 + k, "c", 100 * k) for k in range(4)]
    out = count_before(spark.createDataFrame(rows, "id int, place string, at long"), ["place"], "at", 100, "before")
    assert out.columns == ["id", "place", "at", "before"]
    want = {i: sum(p == q and i != j and t - 100 <= u <= t for j, q, u in rows) for i, p, t in rows}
    assert {r["id"]: r["before"] for r in out.collect()} == want
    assert [want[900 + k] for k in range(4)] == [0, 1, 1, 1]


def test_a_busy_place_is_cut_into_buckets(spark):
    """No window of the plan takes a place as a whole."""
    df = spark.range(10).selectExpr("id % 2 AS place", "id AS at")
    plan = count_before(df, ["place"], "at", 100, "before")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(place" in plan and all("_bucket" in line for line in plan.splitlines() if "hashpartitioning(place" in line)
