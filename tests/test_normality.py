import math
from statistics import NormalDist

import numpy as np
import pytest

from orderlens.operators import normality as nrm

N01 = NormalDist()


def _df(spark, values, seg="s"):
    return spark.createDataFrame([(seg, f"id{i:05d}", float(v)) for i, v in enumerate(values)], "seg string, id string, v double")


def _poly(c, x):
    return sum(ci * x**i for i, ci in enumerate(c))


def shapiro_reference(x):
    """Royston's W and p written directly from the published algorithm."""
    x = np.sort(np.asarray(x, float))
    n = len(x)
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        m = np.array([N01.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
        ss = (m**2).sum()
        u = 1 / math.sqrt(n)
        an = m[-1] / math.sqrt(ss) + _poly([0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056], u)
        a = m.copy()
        if n > 5:
            an1 = m[-2] / math.sqrt(ss) + _poly([0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633], u)
            phi = (ss - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
            a = m / math.sqrt(phi)
            a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
        else:
            phi = (ss - 2 * m[-1] ** 2) / (1 - 2 * an**2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    w = (a @ x) ** 2 / ((x - x.mean()) ** 2).sum()
    if n == 3:
        return w, max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    y = math.log(1 - w)
    if n <= 11:
        g = -2.273 + 0.459 * n
        y = -math.log(g - y)
        mu, sd = _poly([0.544, -0.39978, 0.025054, -0.0006714], n), math.exp(_poly([1.3822, -0.77857, 0.062767, -0.0020322], n))
    else:
        ln = math.log(n)
        mu, sd = _poly([-1.5861, -0.31082, -0.083751, 0.0038915], ln), math.exp(_poly([-0.4803, -0.082676, 0.0030302], ln))
    return w, 1 - N01.cdf((y - mu) / sd)


@pytest.mark.parametrize("n", [3, 5, 9, 40, 700])
def test_shapiro_wilk_matches_reference(spark, n):
    rng = np.random.default_rng(n)
    x = np.round(rng.gamma(2.0, 30.0, size=n), 2)
    r = nrm.shapiro_wilk(_df(spark, x), ["seg"], "v", "id").collect()[0]
    w, p = shapiro_reference(x)
    assert r.n == n
    assert r.w == pytest.approx(w, rel=1e-9)
    assert r.p_value == pytest.approx(p, rel=1e-6, abs=1e-12)


def test_shapiro_sample_keeps_smallest_md5(spark):
    import hashlib

    x = np.arange(60, dtype=float)
    r = nrm.sw_sample(_df(spark, x), ["seg"], "v", "id", max_n=10).collect()
    ids = sorted(f"id{i:05d}" for i in range(60))
    keep = sorted(ids, key=lambda s: hashlib.md5(s.encode()).hexdigest())[:10]
    assert sorted(row._h for row in r) == sorted(hashlib.md5(s.encode()).hexdigest() for s in keep)


def test_moments_example(spark):
    r = nrm.moments(_df(spark, [1, 2, 4, 10]), ["seg"], "v").collect()[0]
    assert r.g1 == pytest.approx(0.848321, abs=1e-6)
    assert r.g2 == pytest.approx(-0.929231, abs=1e-6)


def test_jarque_bera_and_dagostino(spark):
    rng = np.random.default_rng(11)
    x = rng.lognormal(3, 0.6, size=400)
    df = _df(spark, x)
    n = len(x)
    d = x - x.mean()
    m2, m3, m4 = (d**2).mean(), (d**3).mean(), (d**4).mean()
    g1, g2 = m3 / m2**1.5, m4 / m2**2 - 3
    jb = n / 6 * (g1**2 + g2**2 / 4)
    r = nrm.jarque_bera(df, ["seg"], "v").collect()[0]
    assert r.jb == pytest.approx(jb, rel=1e-9)
    assert r.p_value == pytest.approx(math.exp(-jb / 2), rel=1e-9, abs=1e-300)
    # D'Agostino-Pearson from the published transforms
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (beta2 - 1)) - 1
    z1 = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(0.5 * math.log(w2))
    e = 3 * (n - 1) / (n + 1)
    var = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xk = (g2 + 3 - e) / math.sqrt(var)
    sb = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sb * (2 / sb + math.sqrt(1 + 4 / sb**2))
    den = 1 + xk * math.sqrt(2 / (a - 4))
    z2 = (1 - 2 / (9 * a) - math.copysign(abs((1 - 2 / a) / den) ** (1 / 3), den)) / math.sqrt(2 / (9 * a))
    r = nrm.dagostino(df, ["seg"], "v").collect()[0]
    assert (r.z_skew, r.z_kurt) == pytest.approx((z1, z2), rel=1e-9)
    assert r.k2 == pytest.approx(z1**2 + z2**2, rel=1e-9)


def test_anderson_darling_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(50, 10, size=300), 0)  # many ties
    z = np.sort((x - x.mean()) / x.std(ddof=1))
    n = len(z)
    i = np.arange(1, n + 1)
    cdf = np.array([N01.cdf(v) for v in z])
    a2 = -n - ((2 * i - 1) * np.log(cdf) + (2 * n + 1 - 2 * i) * np.log(1 - cdf)).sum() / n
    r = nrm.anderson_darling(_df(spark, x), ["seg"], "v").collect()[0]
    assert r.a2 == pytest.approx(a2, rel=1e-9)
    assert r.crit_5 == pytest.approx(round(0.787 / (1 + 4 / n - 25 / n**2), 3))
    assert r.reject_5 == (a2 >= r.crit_5)


def test_anderson_darling_extreme_outlier_stays_finite(spark):
    x = np.concatenate([np.linspace(1, 2, 2000), [1e7]])
    r = nrm.anderson_darling(_df(spark, x), ["seg"], "v").collect()[0]
    assert math.isfinite(r.a2) and 0.0 <= r.p_value <= 1.0


def test_ks_normal_against_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.exponential(20, size=250), 1)
    z = np.sort((x - x.mean()) / x.std())
    n = len(z)
    cdf = np.array([N01.cdf(v) for v in z])
    i = np.arange(1, n + 1)
    d = max((i / n - cdf).max(), (cdf - (i - 1) / n).max())
    lam = (math.sqrt(n) + 0.12 + 0.11 / math.sqrt(n)) * d
    p = 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * lam * lam) for j in range(1, 101))
    r = nrm.ks_normal(_df(spark, x), ["seg"], "v").collect()[0]
    assert r.d == pytest.approx(d, rel=1e-9)
    assert r.p_value == pytest.approx(min(1.0, max(0.0, p)), rel=1e-6, abs=1e-15)


def test_normality_gate_branches(spark):
    n = 200
    normal_quantiles = [N01.inv_cdf((i + 0.5) / n) * 10 + 100 for i in range(n)]
    skewed = [math.exp(v / 10) for v in normal_quantiles]
    df = _df(spark, normal_quantiles, "normal").unionByName(_df(spark, skewed, "skewed")).unionByName(_df(spark, [1, 2], "tiny"))
    got = {r.seg: r for r in nrm.normality_gate(df, ["seg"], "v", "id").collect()}
    assert got["normal"].is_normal and got["normal"].test == "shapiro"
    assert not got["skewed"].is_normal
    assert got["tiny"].test == "too_small" and got["tiny"].p_value is None and not got["tiny"].is_normal


@pytest.mark.parametrize("oversample", [2.0, 0.01])
def test_md5_sample_is_the_smallest_hashes_per_segment(spark, oversample):
    import hashlib

    # a large segment, a small one, a null segment and null values ride together
    rows = [("big", f"b{i}", float(i % 97)) for i in range(20000)]
    rows += [("small", f"s{i}", float(i)) for i in range(300)]
    rows += [(None, f"n{i}", 1.0) for i in range(900)]
    rows += [("big", "bnull", None), ("big", "b0", 0.0)]
    df = spark.createDataFrame(rows, "seg string, id string, v double")
    got = nrm.sw_sample(df, ["seg"], "v", "id", max_n=500, oversample=oversample).collect()
    by_seg = {}
    for r in got:
        by_seg.setdefault(r.seg, []).append(r._h)
    for seg in ("big", "small", None):
        hashes = sorted(hashlib.md5(i.encode()).hexdigest() for s, i, v in rows if s == seg and v is not None)
        assert sorted(by_seg[seg]) == hashes[:500], seg
