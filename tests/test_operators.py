"""Distributed operators checked against plain single-window or brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalise
from roadstar.operators.asof import attach_nearest
from roadstar.operators.crosstab import case_suffixed_names, crosstab, snake_name
from roadstar.operators.neighbours import collapse_copies, expand_copies, neighbours_in_group
from roadstar.operators.numbering import number_in_order


def test_number_in_order_is_dense_and_sorted(spark):
    values = [None, "b", "a", "B", "é", "aa", "A"]
    df = spark.createDataFrame([(v,) for v in values], "code string").repartition(5)
    got = [tuple(r) for r in number_in_order(df, ["code"], "n", start=1).orderBy("n").collect()]
    expected = sorted(values, key=lambda v: (v is not None, (v or "").encode()))
    assert [g[0] for g in got] == expected
    assert [g[1] for g in got] == list(range(1, len(values) + 1))


def _random_observations(seed: int):
    rnd = random.Random(seed)
    rows = []
    for _ in range(400):
        auth = rnd.choice([1, 2, 3])
        if rnd.random() < 0.05:
            rows.append((auth, None, None, rnd.choice(["Other", None])))
            continue
        day = dt.date(2006, 1, 1) + dt.timedelta(days=rnd.randrange(60))
        hh = rnd.randrange(24)
        ts = None if rnd.random() < 0.05 else dt.datetime(day.year, day.month, day.day, hh, rnd.randrange(60))
        key = day.strftime("%Y%m%d") + f"{hh:02d}"
        rows.append((auth, key, ts, rnd.choice(["Fine", "Other", None])))
    # Repeated rows, as repeated report lines give.
    rows += rows[:40]
    return rows


def test_neighbours_match_single_window(spark):
    rows = _random_observations(7)
    df = spark.createDataFrame(rows, "auth int, hour_key string, obs_time timestamp_ntz, condition string").repartition(4)
    order = ["hour_key", "obs_time", "condition"]
    compact = collapse_copies(df, ["auth", *order])
    day = F.coalesce(F.substring("hour_key", 1, 8), F.lit(""))
    got = expand_copies(neighbours_in_group(compact, ["auth"], order, "obs_time", day), "obs_time")
    w = Window.partitionBy("auth").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    plain = df.select("*", F.lag("obs_time").over(w).alias("prev"), F.lead("obs_time").over(w).alias("next"))
    cols = ["auth", *order, "prev", "next"]
    assert normalise(got.select(cols).collect()) == normalise(plain.select(cols).collect())


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2006, 1, 1)
    obs = [(rnd.choice([1, 2]), base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 40)), f"w{i}") for i in range(60)]
    # Two ids at one time (the smaller wins) and a tie in distance (the earlier wins).
    obs += [(1, base + dt.timedelta(hours=5), "b"), (1, base + dt.timedelta(hours=5), "a"), (1, base + dt.timedelta(hours=6), "c")]
    keys = [(rnd.choice([1, 2, 3]), base + dt.timedelta(hours=rnd.randrange(24 * 45)), i) for i in range(300)]
    keys += [(1, base + dt.timedelta(hours=5, minutes=30), 1000), (1, None, 1001), (2, base - dt.timedelta(days=9), 1002)]
    left = spark.createDataFrame(keys, "g int, t timestamp_ntz, n int")
    right = spark.createDataFrame(obs, "g int, rt timestamp_ntz, id string")
    got = {r["n"]: r["near"] for r in attach_nearest(left, right, ["g"], "t", "rt", "id", "near").collect()}

    def brute(g, t):
        cands = [(o, i) for gg, o, i in obs if gg == g]
        if t is None or not cands:
            return None
        return min(cands, key=lambda c: (abs((c[0] - t).total_seconds()), c[0], c[1]))[1]

    assert len(got) == len(keys)
    for g, t, n in keys:
        assert got[n] == brute(g, t), (g, t, n)
    assert got[1000] == "a"


def test_crosstab_names_and_zero_fill(spark):
    assert case_suffixed_names(["C", "E", "e", "n", "N"]) == ["C", "E", "e_2", "n", "N_2"]
    assert snake_name("Fine with high winds") == "fine_with_high_winds"
    df = spark.createDataFrame(
        [("a", "E", 1), ("a", "e", 2), ("a", "E", None), ("b", "x", 5), ("c", "E", None)], "k string, d string, v long"
    )
    got = {r["k"]: tuple(r)[1:] for r in crosstab(df, ["k"], "d", ["E", "e"], "v", ["E", "e_2"]).collect()}
    assert got == {"a": (1, 2), "b": (0, 0), "c": (0, 0)}
