import math

import numpy as np
import pytest

from orderlens.operators import fitting as fit


def _df(spark, values, seg="s"):
    return spark.createDataFrame([(seg, float(v)) for v in values], "seg string, x double")


def test_digamma_helpers():
    # digamma(1) = -Euler-Mascheroni, trigamma(1) = pi^2 / 6
    assert fit.digamma(np.array([1.0]))[0] == pytest.approx(-0.5772156649015329, abs=1e-12)
    assert fit.trigamma(np.array([1.0]))[0] == pytest.approx(math.pi**2 / 6, abs=1e-10)


def test_planted_parameters_recovered(spark):
    rng = np.random.default_rng(42)
    n = 20000
    data = {
        "gamma": rng.gamma(2.5, 40.0, n),
        "weibull": 80.0 * rng.weibull(1.7, n),
        "lognormal": rng.lognormal(4.0, 0.7, n),
    }
    df = None
    for name, x in data.items():
        part = _df(spark, x, name)
        df = part if df is None else df.unionByName(part)
    fits = {(r.seg, r.family): r for r in fit.fit_all(df, ["seg"], "x").collect()}
    g = fits[("gamma", "gamma")]
    assert g.status == "ok" and g.shape1 == pytest.approx(2.5, rel=0.05) and g.scale == pytest.approx(40, rel=0.05)
    w = fits[("weibull", "weibull")]
    assert w.shape1 == pytest.approx(1.7, rel=0.03) and w.scale == pytest.approx(80, rel=0.03)
    ln = fits[("lognormal", "lognormal")]
    assert ln.shape1 == pytest.approx(0.7, rel=0.03) and math.log(ln.scale) == pytest.approx(4.0, abs=0.03)
    c = fits[("gamma", "chi2")]
    assert c.shape1 == pytest.approx(2 * g.shape1) and c.scale == pytest.approx(g.scale / 2)


def test_weibull_solves_likelihood_equation(spark):
    rng = np.random.default_rng(8)
    x = 3.0 * rng.weibull(0.8, 500)
    r = {f.family: f for f in fit.fit_all(_df(spark, x), ["seg"], "x").collect()}["weibull"]
    y = x / x.max()
    c = r.shape1
    lhs = (y**c * np.log(y)).sum() / (y**c).sum() - 1 / c
    assert lhs == pytest.approx(np.log(y).mean(), abs=1e-8)
    assert r.scale == pytest.approx(x.max() * np.mean(y**c) ** (1 / c), rel=1e-9)


def test_nearly_constant_values(spark):
    x = np.r_[np.full(300, 100.0), 100.04, 100.05, 99.95]
    r = {f.family: f for f in fit.fit_all(_df(spark, x), ["seg"], "x").collect()}
    w, g = r["weibull"], r["gamma"]
    assert w.status == g.status == "ok"
    y = x / x.max()
    assert w.shape1 > 1000
    assert (y**w.shape1 * np.log(y)).sum() / (y**w.shape1).sum() - 1 / w.shape1 == pytest.approx(np.log(y).mean(), rel=1e-4)
    assert g.shape1 == pytest.approx(0.5 / (np.log(x.mean()) - np.log(x).mean()), rel=1e-3)


def test_unsettled_solutions_are_not_numbers():
    assert np.isnan(fit.solve_beta(np.array([-1e-18]), np.array([-1e-18]), np.array([1.0]), np.array([1.0]))[0]).all()
    assert fit.solve_gamma_shape(np.array([1e-9]))[0] == pytest.approx(5e8, rel=1e-6)


def test_equal_values(spark):
    df = _df(spark, [25.0] * 150)
    fits = fit.fit_all(df, ["seg"], "x")
    r = {f.family: f for f in fits.collect()}
    assert (r["lognormal"].status, r["lognormal"].shape1) == ("ok", 0.0) and r["lognormal"].scale == pytest.approx(25)
    assert (r["normal"].loc, r["normal"].scale) == (25.0, 0.0)
    assert r["weibull"].status == r["gamma"].status == "degenerate"
    assert "lognormal" not in {f.family for f in fit.goodness(df, ["seg"], "x", fits).collect()}


def test_zero_value_skips_positive_families(spark):
    x = list(np.linspace(1, 50, 200)) + [0.0]
    fits = {r.family: r.status for r in fit.fit_all(_df(spark, x), ["seg"], "x").collect()}
    for fam in ("lognormal", "exponential", "gamma", "weibull", "pareto"):
        assert fits[fam] == "skipped"
    assert fits["chi2"] == "degenerate"
    assert fits["normal"] == fits["uniform"] == fits["beta"] == "ok"


def test_goodness_normal_loglik(spark):
    rng = np.random.default_rng(9)
    x = np.round(rng.normal(10, 2, 400), 1)
    df = _df(spark, x)
    fits = fit.fit_all(df, ["seg"], "x")
    gof = {r.family: r for r in fit.goodness(df, ["seg"], "x", fits).collect()}
    mu, sd = x.mean(), x.std()
    ll = (-0.5 * np.log(2 * np.pi * sd**2) - (x - mu) ** 2 / (2 * sd**2)).sum()
    assert gof["normal"].loglik == pytest.approx(ll, rel=1e-9)
    assert gof["normal"].aic == pytest.approx(4 - 2 * ll, rel=1e-9)
    assert gof["gamma"].loglik == gof["chi2"].loglik
    ranked = {r.family: r.rank for r in fit.rank_by_aic(fit.goodness(df, ["seg"], "x", fits), ["seg"]).collect()}
    assert ranked["gamma"] < ranked["chi2"]
