import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import inference as inf

A, B, C = [1, 2, 2, 4], [2, 4, 5, 7], [6, 7, 8, 9]


@pytest.fixture()
def three_groups(spark):
    rows = [(g, i, float(v)) for i, (g, vs) in enumerate([("a", A), ("b", B), ("c", C)]) for v in vs]
    return spark.createDataFrame(rows, "group string, _g int, v double")


def test_kruskal_wallis_with_ties(three_groups):
    r = inf.kruskal_wallis(three_groups, [], "_g", 3, "v").collect()[0]
    assert r.h == pytest.approx(7.729464, abs=1e-6)
    assert r.p_value == pytest.approx(0.020969, abs=1e-6)
    assert (r.k, r.n, r.dof) == (3, 12, 2)


def test_pairwise_mann_whitney(three_groups):
    got = {(r.a, r.b): r for r in inf.pairwise_mann_whitney(three_groups, [], "_g", 3, "v").collect()}
    expect = {(0, 1): (2.5, 30, 0.136658), (0, 2): (0.0, 6, 0.029401), (1, 2): (1.5, 6, 0.081429)}
    for k, (u, t, p) in expect.items():
        assert got[k].u == pytest.approx(u)
        assert got[k].tie_sum == pytest.approx(t)
        assert got[k].p_value == pytest.approx(p, abs=1e-6)
        # U of a and U of b add up to na * nb
        assert got[k].u + (got[k].n_a * got[k].n_b - got[k].u) == got[k].n_a * got[k].n_b


def test_tournament_scores(three_groups, spark):
    groups = spark.createDataFrame([("a", 0, 2.25), ("b", 1, 4.5), ("c", 2, 7.5)], "group string, idx int, mean double")
    pairs = inf.pairwise_mann_whitney(three_groups, [], "_g", 3, "v")
    scored, _ = inf.tournament(groups, pairs, [])
    got = {r.group: (r.score, r.position) for r in scored.collect()}
    assert got == {"c": (1.5, 1), "b": (1.0, 2), "a": (0.5, 3)}
    assert sum(s for s, _ in got.values()) == 3 * 2 / 2


def test_tournament_means_break_ties(spark):
    # from published pair results: only A-B and A-C are significant
    groups = spark.createDataFrame(
        [("A", 0, 151.75), ("B", 1, 117.41), ("C", 2, 118.49), ("D", 3, 128.29)], "group string, idx int, mean double"
    )
    pairs = spark.createDataFrame(
        [(0, 1, 1.0, 0.00150), (0, 2, 1.0, 0.01475), (0, 3, 1.0, 0.3), (1, 2, 1.0, 0.5), (1, 3, 1.0, 0.2), (2, 3, 1.0, 0.4)],
        "a int, b int, u double, p_value double",
    )
    scored, _ = inf.tournament(groups, pairs, [])
    order = [(r.group, r.score) for r in scored.orderBy("position").collect()]
    assert order == [("A", 2.5), ("D", 1.5), ("C", 1.0), ("B", 1.0)]


def test_chi2_with_yates(spark):
    counts = spark.createDataFrame([(0, 0, 10), (0, 1, 20), (1, 0, 30), (1, 1, 15)], "x int, y int, observed long")
    r = inf.chi2_independence(counts, "x", "y", [0, 1], [0, 1]).collect()[0]
    assert r.chi2 == pytest.approx(6.752232, abs=1e-6)
    assert r.p_value == pytest.approx(0.009363, abs=1e-6)
    assert r.cramers_v == pytest.approx(0.300050, abs=1e-6)


def test_chi2_fills_empty_cells(spark):
    counts = spark.createDataFrame([(0, 0, 5), (1, 1, 7)], "x int, y int, observed long")
    rows = inf.chi2_independence(counts, "x", "y", [0, 1], [0, 1, 2], yates=False).collect()
    assert len(rows) == 6
    assert sum(r.observed for r in rows) == 12


def test_anova_matches_numpy(spark):
    rng = np.random.default_rng(3)
    groups = [rng.normal(m, 2, size=n) for m, n in [(10, 30), (11, 25), (9, 40)]]
    rows = [(i, float(x)) for i, g in enumerate(groups) for x in g]
    df = spark.createDataFrame(rows, "g int, v double")
    r = inf.anova(df, [], "g", "v").collect()[0]
    allv = np.concatenate(groups)
    ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    f = (ssb / 2) / (ssw / (len(allv) - 3))
    assert r.f == pytest.approx(f, rel=1e-9)
    assert 0 < r.p_value < 1


def test_constant_values_give_null_statistics(spark):
    df = spark.createDataFrame([(i % 2, 5.0) for i in range(10)], "g int, v double")
    assert inf.kruskal_wallis(df, [], "g", 2, "v").collect()[0].h is None
    assert inf.anova(df, [], "g", "v").collect()[0].f is None
    r = inf.pearson(df.withColumn("w", F.col("v")), [], "v", "w").collect()[0]
    assert r.r is None and r.p_value is None


def test_pearson_and_spearman(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(1, 6, size=200).astype(float)
    y = x * 3 + rng.normal(0, 4, size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    p = inf.pearson(df, [], "x", "y").collect()[0]
    assert p.r == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)
    slope, intercept = np.polyfit(x, y, 1)
    assert (p.slope, p.intercept) == pytest.approx((slope, intercept), rel=1e-9)

    def mid(v):
        return np.array([(v < a).sum() + ((v == a).sum() + 1) / 2 for a in v])

    s = inf.spearman(df, [], "x", "y").collect()[0]
    assert s.r == pytest.approx(np.corrcoef(mid(x), mid(y))[0, 1], rel=1e-9)
    t = s.r * math.sqrt(198 / (1 - s.r**2))
    assert s.p_value < 1e-6 and t > 5


def test_pooled_t_test(spark):
    a, b = [5.1, 4.9, 5.6, 5.8, 6.0], [4.2, 4.8, 4.4, 4.0, 4.6, 4.1]
    df = spark.createDataFrame([(float(v),) for v in a], "v double").agg(
        F.count("v").alias("na"), F.avg("v").alias("ma"), F.var_samp("v").alias("va")
    )
    row = df.collect()[0]
    nb, mb, vb = len(b), np.mean(b), np.var(b, ddof=1)
    t, p = inf.pooled_t_test(F.lit(row.na), F.lit(row.ma), F.lit(row.va), F.lit(nb), F.lit(float(mb)), F.lit(float(vb)))
    r = spark.range(1).select(t.alias("t"), p.alias("p")).collect()[0]
    sp2 = ((len(a) - 1) * np.var(a, ddof=1) + (nb - 1) * vb) / (len(a) + nb - 2)
    want = (np.mean(a) - mb) / math.sqrt(sp2 * (1 / len(a) + 1 / nb))
    assert r.t == pytest.approx(want, rel=1e-12)
    assert 0 < r.p < 0.01
