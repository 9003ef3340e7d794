import math

import numpy as np
import pytest

from orderlens.operators import summaries as sm


def _df(spark, values, seg="s"):
    return spark.createDataFrame([(seg, f"o{i}", float(v)) for i, v in enumerate(values)], "seg string, id string, v double")


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    x = [0.0, 0.0, 1.0, 3.0, 30.0]
    rows = sm.histogram(_df(spark, x), ["seg"], "v", bins=30).orderBy("bin").collect()
    assert len(rows) == 30 and sum(r.n for r in rows) == 5
    counts, _ = np.histogram(x, bins=30)
    assert [r.n for r in rows] == list(counts)
    const = sm.histogram(_df(spark, [2.0, 2.0]), ["seg"], "v").orderBy("bin").collect()
    assert len(const) == 30 and (const[0].n, const[0].density) == (2, None) and sum(r.n for r in const) == 2


def test_box_stats(spark):
    x = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 100.0]
    r = sm.box_stats(_df(spark, x), ["seg"], "v").collect()[0]
    q1, q3 = np.quantile(x, [0.25, 0.75])
    assert (r.q1, r.q3) == pytest.approx((q1, q3))
    assert r.whisker_high == 6.0 and r.whisker_low == 1.0 and r.n_outliers == 1


def test_ecdf_heights(spark):
    x = [5.0, 1.0, 5.0, 2.0]
    rows = sm.ecdf(_df(spark, x), ["seg"], "v", "id").collect()
    assert sorted((r.v, r.position) for r in rows) == [(1.0, 1), (2.0, 2), (5.0, 3), (5.0, 4)]
    assert sorted(r.height for r in rows) == [0.25, 0.5, 0.75, 1.0]


def test_qq_points_positions(spark):
    n = 5
    rows = sm.qq_points(_df(spark, [3.0, 1.0, 2.0, 5.0, 4.0]), ["seg"], "v", "id").orderBy("i").collect()
    last = 0.5 ** (1 / n)
    assert rows[-1].theoretical == pytest.approx(-rows[0].theoretical)
    from statistics import NormalDist

    assert rows[-1].theoretical == pytest.approx(NormalDist().inv_cdf(last))
    assert rows[1].theoretical == pytest.approx(NormalDist().inv_cdf((2 - 0.3175) / (n + 0.365)))
    assert [r.value for r in rows] == [1.0, 2.0, 3.0, 4.0, 5.0]


@pytest.mark.parametrize("decimals", [None, 0])
def test_kde_matches_direct_sum(spark, decimals):
    rng = np.random.default_rng(3)
    x = rng.gamma(2.0, 10.0, 300)
    if decimals is not None:
        # whole numbers: many tied values, each weighted by its count
        x = np.round(x, decimals)
    rows = sm.kde(_df(spark, x).repartition(5), "seg", "v", points=50).orderBy("point").collect()
    s = x.std(ddof=1)
    h = s * len(x) ** (-0.2)
    r = x.max() - x.min()
    grid = np.linspace(x.min() - r / 2, x.max() + r / 2, 50)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert [row.x for row in rows] == pytest.approx(list(grid))
    assert [row.density for row in rows] == pytest.approx(list(want), rel=1e-9)
