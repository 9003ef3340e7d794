import math

import numpy as np
import pytest

from orderlens.operators import fitting
from orderlens.operators.location_fits import free_location_fits
from orderlens.plans import fits as plans


@pytest.fixture(scope="module")
def samples(spark):
    """Made-up samples with a known location: lognormal from 50, gamma from -20, Weibull from 7."""
    rng = np.random.default_rng(3)
    values = {
        "lognormal": 50 + np.exp(rng.normal(2, 0.5, 4000)), "gamma": -20 + rng.gamma(3, 4, 4000), "weibull": 7 + 10 * rng.weibull(2, 4000),
        "equal": np.full(5, 2.0), "two": np.array([1.0, 2.0]),
    }
    return spark.createDataFrame([(k, float(x)) for k, xs in values.items() for x in xs] + [("gamma", None)], "kind string, x double")


def test_planted_locations_are_found(samples):
    found = {(r.kind, r.family): r for r in free_location_fits(samples, ["kind"], "x").collect()}
    assert not [k for k in found if k[0] == "equal"] and ("gamma", "lognormal") not in found
    for kind, shape, loc, scale in (("lognormal", 0.5, 50, math.exp(2)), ("gamma", 3, -20, 4), ("weibull", 2, 7, 10)):
        r = found[kind, kind]
        assert (r.loc, r.shape1, r.scale) == (pytest.approx(loc, abs=0.7), pytest.approx(shape, rel=0.12), pytest.approx(scale, rel=0.12))


def test_least_squares_prefer_the_planted_family(samples):
    rows = plans.sse_fits(samples, ["kind"], "x").collect()
    sse = {(r.kind, r.family): r.sse for r in rows}
    for kind in ("lognormal", "gamma", "weibull"):
        assert sse[kind, kind] < 1 and sse[kind, kind] < sse[kind, "normal"] / 2
    x = np.sort([r.x for r in samples.where("kind = 'gamma' and x is not null").collect()])
    cdf = np.array([0.5 * math.erfc(-z / math.sqrt(2)) for z in (x - x.mean()) / x.std()])
    assert sse["gamma", "normal"] == pytest.approx(((np.arange(1, len(x) + 1) / len(x) - cdf) ** 2).sum(), rel=1e-9)


def test_curves_are_densities(samples):
    rows = plans.fitted_curves(samples, ["kind"], "x", plans.sse_fits(samples, ["kind"], "x")).where("kind = 'gamma'").orderBy("point").collect()
    x = np.array([r.x for r in samples.where("kind = 'gamma' and x is not null").collect()])
    assert [r.point for r in rows] == [*range(1, 101)]
    assert (rows[0].x, rows[-1].x) == (pytest.approx(x.min()), pytest.approx(x.max()))
    width, s = rows[1].x - rows[0].x, x.std(ddof=1)
    h = s * len(x) ** -0.2
    for r in rows[::9]:
        assert r.kde_density == pytest.approx(np.exp(-(((r.x - x) / h) ** 2) / 2).sum() / (len(x) * h * math.sqrt(2 * math.pi)))
        assert r.normal_density == pytest.approx(math.exp(-(((r.x - x.mean()) / s) ** 2) / 2) / (s * math.sqrt(2 * math.pi)))
    assert sum(r.best_density for r in rows) * width == pytest.approx(1, abs=0.05)


def test_log_gamma():
    x = np.array([1e-3, 0.5, 1, 3.3, 12, 400])
    assert fitting.log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], rel=1e-12, abs=1e-12)
