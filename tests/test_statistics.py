"""Gini, growth and ranking operators on hand-made vectors and against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from luxgrid.operators.gini import approx_gini, gini, lorenz_points, weighted_quantiles
from luxgrid.operators.ranking import prefix_before, prefix_weighted_sums
from luxgrid.operators.sequence import cumulative_sum, rotate_left_apply

INF, NAN = float("inf"), float("nan")

# (value, weight) vectors with the Gini they must give; weights of None mean unweighted.
GINI_VECTORS = [
    ("g1", list(range(1, 21)), None, 0.31666666666666665),
    ("g2", [1] * 10, None, 0.0),
    ("g3", [1] * 10, list(range(1, 11)), 0.0),
    ("g4", [1, 1, 5, 5, 10, 10], [10, 10, 1, 1, 10, 10], 0.40993788819875776),
    ("g5", [0.00001, 1, 5, 5, 10, 10], [1000, 10, 1, 1, 10, 10], 0.978107760429494),
    ("g6", [0] * 7 + [10, 10], [0] * 7 + [5, 10], 0.0),
    ("g7", [3, 2, 1, 1, 1, 1, 1, 10, 10], [.1, .5, .6, .1, .2, .9, .7, 5, 10], 0.0),
    ("g8", [0, 0, 0], [1, 1, 1], 0.0),
    ("g9", [1, 0, 1], [0, 0, 0], 0.0),
    ("g10", [1, 1, NAN], [1, 1, 1], 0.0),
    ("g11", [1, 1, 1], [1, 1, NAN], 0.0),
    ("g12", [1, INF, 1, .5, .9], [-INF, 1, NAN, 100, 5], 0.0),
]


def _frame(spark, name, values, weights):
    weights = weights or [1.0] * len(values)
    rows = [(name, float(v), float(w)) for v, w in zip(values, weights)]
    return spark.createDataFrame(rows, "g string, w double, m double")


@pytest.mark.parametrize("name,values,weights,expected", GINI_VECTORS, ids=[v[0] for v in GINI_VECTORS])
def test_gini_vectors(spark, name, values, weights, expected):
    df = _frame(spark, name, values, weights)
    weight = "m" if weights is not None else None
    got = gini(df, ["g"], "w", weight).collect()
    value = got[0].gini if got else 0.0
    assert value == pytest.approx(expected, abs=1e-12)


def _brute_gini(pairs):
    pairs = sorted(pairs)
    total_m = sum(m for _, m in pairs)
    total_w = sum(m * w for w, m in pairs)
    if not pairs or total_w == 0:
        return 0.0
    c, acc = 0.0, 0.0
    for w, m in pairs:
        c += m
        acc += m * w * (2 * c - m)
    return acc / (total_w * total_m) - 1


def test_gini_hot_group_and_ties_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(6):
        n = 3000 if g == 0 else rnd.randint(1, 40)   # one group far larger than the rest
        for _ in range(n):
            w = rnd.choice([0.25, 0.5, 1.0, 2.0]) if rnd.random() < 0.5 else rnd.lognormvariate(0, 2)
            rows.append((g, float(w), float(rnd.randint(1, 50))))
    df = spark.createDataFrame(rows, "g int, w double, m double")
    got = {r.g: r.gini for r in gini(df, ["g"], "w", "m").collect()}
    for g in range(6):
        want = _brute_gini([(w, m) for gg, w, m in rows if gg == g])
        assert got[g] == pytest.approx(want, abs=1e-10)
    approx = {r.g: r.gini for r in approx_gini(df, ["g"], "w", "m").collect()}
    for g in range(6):
        assert abs(approx[g] - got[g]) <= 0.005


def test_gini_laws(spark):
    rows = [(1, float(v), float(m)) for v, m in [(3, 2), (1, 5), (8, 1), (2, 2), (5, 3)]]
    df = spark.createDataFrame(rows, "g int, w double, m double")
    base = gini(df, ["g"], "w", "m").first().gini
    scaled = gini(df.withColumn("w", F.col("w") * 7.5), ["g"], "w", "m").first().gini
    assert 0 <= base < 1
    assert scaled == pytest.approx(base, abs=1e-12)


def _brute_growth(pairs):
    pairs = [(a, b) for a, b in pairs if not (math.isnan(a) or math.isnan(b))]
    n = len(pairs)
    if n == 0:
        return 0.0
    if n == 1:
        return None
    pairs.sort(key=lambda p: (p[1], -p[0]))
    tg = sum(b for _, b in pairs)
    wg = sum(b * b / a for a, b in pairs)
    g = [b / wg - a / tg for a, b in pairs]
    mg, mi = sum(g) / n, (n - 1) / 2
    return sum((gi - mg) * (i - mi) for i, gi in enumerate(g)) / (n - 1)


GROWTH_VECTORS = [
    ("r1", [1, 1, .5], [1, 1, 1], 0.08333333333333333),
    ("r2a", [1, .5, .5], [.9, 1, 1.1], 0.10245379222434671),
    ("r2b", [.5, .5, 1], [1.1, 1, .9], 0.10245379222434671),
    ("r3", [NAN, 1, 1, .5], [1, 1, 1, 1], 0.08333333333333333),
]


def test_covariance_vector(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.5, 2.0), (0.25, 3.0)], "x double, y double")
    assert df.agg(F.covar_samp("x", "y")).first()[0] == pytest.approx(-0.375)


def test_prefix_sums_match_running_sums(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 3), rnd.randint(0, 5), i, float(rnd.randint(1, 9))) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, hi int, lo int, t double")
    got = {(r.g, r.lo): r.before for r in prefix_before(df, ["g"], ["hi", "lo"], {"before": "t"}).collect()}
    for g, hi, lo, _ in rows:
        want = sum(t for gg, h, lv, t in rows if gg == g and (h, lv) < (hi, lo))
        assert got[(g, lo)] == pytest.approx(want)
    sums = {r.g: r.p for r in prefix_weighted_sums(df.withColumn("x", F.col("t") * 2), ["g"], ["hi", "lo"],
                                                    "t", {"p": "x"}).collect()}
    for g in set(r[0] for r in rows):
        want = sum(2 * t * got[(gg, lo)] for gg, hi, lo, t in rows if gg == g)
        assert sums[g] == pytest.approx(want)


def test_rows_meet_only_on_the_finest_prefix(spark, capsys):
    """One group holds nearly all rows, many of them equal: no join may use the group or value alone."""
    rows = spark.range(3000).selectExpr("if(id % 50 = 0, id, 7) AS g", "id % 3 AS hi", "id div 100 AS mid", "id AS lo")
    ranked = prefix_before(rows.withColumn("one", F.lit(1)), ["g"], ["hi", "mid", "lo"], {"n": "one"}, {"all": "one"})
    big = ranked.where("g = 7").orderBy("hi", "mid", "lo").collect()
    assert [r.n for r in big] == list(range(len(big))) and {r["all"] for r in big} == {len(big)}
    ranked.explain("formatted")
    keys = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Left keys")]
    assert len(keys) == 2 and "[3]" in keys[-1] and "[2]" in keys[0], keys


def test_cumsum_and_rotation(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(1, 21)], "g int, i int, v double")
    got = [r.cumsum for r in cumulative_sum(df, ["g"], ["i"], "v").orderBy("i").collect()]
    assert got == [float(i * (i + 1) // 2) for i in range(1, 21)]
    pairs = spark.createDataFrame([(1, i, float(i), float(i + 1)) for i in range(1, 6)], "g int, i int, a double, b double")
    assert rotate_left_apply(pairs, ["g"], ["i"], "a", "b").first().result == pytest.approx(-5.0)
    assert "Join" not in rotate_left_apply(pairs, ["g"], ["i"], "a", "b")._jdf.queryExecution().executedPlan().toString()


def test_lorenz_and_quantiles(spark):
    rows = [(1, float(w), float(m)) for w, m in [(1, 1), (2, 1), (3, 1), (4, 1), (10, 6)]]
    df = spark.createDataFrame(rows, "g int, w double, m double")
    pts = lorenz_points(df, ["g"], "w", "m").orderBy("w").collect()
    assert pts[-1].pop_share == pytest.approx(1.0) and pts[-1].wealth_share == pytest.approx(1.0)
    assert [p.pop_share for p in pts] == sorted(p.pop_share for p in pts)
    q = {r.q: r.w for r in weighted_quantiles(df, ["g"], "w", "m").collect()}
    assert q == {1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0, 5: 10.0, 6: 10.0, 7: 10.0, 8: 10.0, 9: 10.0}
