"""Maximum-likelihood distribution fits per segment as Spark aggregation jobs.

Spark reduces each segment to sufficient statistics (counts, sums of x, ln x,
ln u, ln(1-u)); the closed-form families follow directly.  Gamma and beta
need a root of digamma equations, solved per segment on the one-row
aggregate by a small NumPy helper.  Weibull's likelihood equation depends on
the data for every trial shape: a few passes over the data solve it for all
segments at once, within bounds that always hold the root.  A solution that
has not settled is never reported as 'ok'.

Goodness of fit (log-likelihood, AIC, BIC, Kolmogorov-Smirnov) is one more
pass over counts per distinct value with the fitted parameters attached.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from orderlens.functions import special as sp
from orderlens.operators.normality import ks_reduce
from orderlens.operators.ranks import _list, join_by, tie_table

# The per-segment solver runs in Python workers; ship this module's code with it so
# that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAMILIES = ["normal", "lognormal", "exponential", "gamma", "weibull", "beta", "pareto", "chi2", "uniform"]
PARAMS_K = {"normal": 2, "lognormal": 3, "exponential": 2, "gamma": 3, "weibull": 3, "beta": 4, "pareto": 3, "chi2": 3, "uniform": 2}
BETA_EPS = 1e-6
LOG_2PI = math.log(2 * math.pi)
#: Relative size of the last step below which an iterative solution counts as found.
SETTLED = 1e-6


def _grp(df, by):
    return df.groupBy(*by) if by else df.groupBy()


# --------------------------------------------------------------------------- small numeric helpers


def digamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float).copy()
    r = np.zeros_like(x)
    while np.any(m := x < 10):
        r[m] -= 1.0 / x[m]
        x[m] += 1.0
    f = 1.0 / (x * x)
    return r + np.log(x) - 0.5 / x - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))


def trigamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float).copy()
    r = np.zeros_like(x)
    while np.any(m := x < 10):
        r[m] += 1.0 / (x[m] * x[m])
        x[m] += 1.0
    f = 1.0 / (x * x)
    return r + 1.0 / x + f / 2 + f / x * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f / 30)))


def log_less_digamma(x: np.ndarray) -> np.ndarray:
    """ln x - digamma(x); for large x by the series alone, as the difference would cancel out."""
    x = np.asarray(x, dtype=float)
    f = 1.0 / (x * x)
    series = 0.5 / x + f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))
    return np.where(x < 10, np.log(x) - digamma(x), series)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function by Stirling's series, after shifting small arguments up."""
    x = np.asarray(x, dtype=float).copy()
    r = np.zeros_like(x)
    while np.any(m := x < 10):
        r[m] -= np.log(x[m])
        x[m] += 1.0
    f = 1.0 / (x * x)
    return r + (x - 0.5) * np.log(x) - x + LOG_2PI / 2 + (1 / 12 - f * (1 / 360 - f * (1 / 1260 - f / 1680))) / x


def solve_gamma_shape(s: np.ndarray) -> np.ndarray:
    """Root a of ln a - digamma(a) = s (s > 0), by Newton from Minka's starting point; NaN if it does not settle."""
    s = np.asarray(s, dtype=float)
    a = (3 - s + np.sqrt((s - 3) ** 2 + 24 * s)) / (12 * s)
    for _ in range(50):
        step = (log_less_digamma(a) - s) / (1.0 / a - trigamma(a))
        a = np.where(a - step > 0, a - step, a / 2)
        if np.all(np.abs(step) <= 1e-14 * np.abs(a)):
            break
    return np.where(np.abs(step) <= SETTLED * a, a, np.nan)


def solve_beta(la: np.ndarray, lb: np.ndarray, a0: np.ndarray, b0: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of digamma(a) - digamma(a+b) = la and digamma(b) - digamma(a+b) = lb by Newton; NaN if they do not settle."""
    a, b = np.asarray(a0, float).copy(), np.asarray(b0, float).copy()
    for _ in range(200):
        ab = a + b
        g1 = digamma(a) - digamma(ab) - la
        g2 = digamma(b) - digamma(ab) - lb
        t, ta, tb = trigamma(ab), trigamma(a), trigamma(b)
        j11, j12, j21, j22 = ta - t, -t, -t, tb - t
        det = j11 * j22 - j12 * j21
        da = (g1 * j22 - g2 * j12) / det
        db = (j11 * g2 - j21 * g1) / det
        na, nb = a - da, b - db
        a = np.where(na > 0, na, a / 2)
        b = np.where(nb > 0, nb, b / 2)
        if np.all((np.abs(da) <= 1e-13 * a) & (np.abs(db) <= 1e-13 * b)):
            break
    settled = (np.abs(da) <= SETTLED * a) & (np.abs(db) <= SETTLED * b) & np.isfinite(a + b)
    return np.where(settled, a, np.nan), np.where(settled, b, np.nan)


# --------------------------------------------------------------------------- sufficient statistics


def sufficient_stats(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """One row per segment: n, min, max, mean, population std, counts of values <= 0 and < 0,
    mean and population std of ln x over positive values."""
    by = _list(by)
    x = F.col(value).cast("double")
    lx = F.when(x > 0, F.log(x))
    return _grp(df.where(F.col(value).isNotNull()), by).agg(
        F.count(x).alias("n"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("std_pop"),
        F.count_if(x <= 0).alias("n_nonpos"),
        F.count_if(x < 0).alias("n_neg"),
        F.avg(lx).alias("mean_log"),
        F.stddev_pop(lx).alias("std_log"),
    )


def beta_stats(df: DataFrame, by: Sequence[str], value: str, stats: DataFrame) -> DataFrame:
    """Mean ln u and ln(1-u) of the rescaled values, plus their moments for the starting point."""
    by = _list(by)
    j = join_by(df.where(F.col(value).isNotNull()), stats.select(*by, "min", "max"), by)
    x = F.col(value).cast("double")
    inside = (F.col("min") > 0) & (F.col("max") < 1)
    width = F.col("max") - F.col("min")
    u = F.when(inside, x).otherwise(F.least(F.greatest(F.try_divide(x - F.col("min"), width), F.lit(BETA_EPS)), F.lit(1 - BETA_EPS)))
    return _grp(j.withColumn("_u", u), by).agg(
        F.avg(F.log("_u")).alias("mean_lu"),
        F.avg(F.log(1.0 - F.col("_u"))).alias("mean_l1u"),
        F.avg("_u").alias("mean_u"),
        F.var_pop("_u").alias("var_u"),
        F.first(inside).alias("inside"),
    )


_SOLVE_SCHEMA = StructType(
    [
        StructField("_key", StringType()),
        StructField("gamma_a", DoubleType()),
        StructField("beta_a", DoubleType()),
        StructField("beta_b", DoubleType()),
    ]
)


def _solve_rows(batches):
    for pdf in batches:
        out = pd.DataFrame({"_key": pdf["_key"]})
        s = (np.log(pdf["mean"].astype(float)) - pdf["mean_log"].astype(float)).to_numpy()
        ok = np.isfinite(s) & (s > 0)
        ga = np.full(len(pdf), np.nan)
        if ok.any():
            ga[ok] = solve_gamma_shape(s[ok])
        out["gamma_a"] = ga
        la = pdf["mean_lu"].astype(float).to_numpy()
        lb = pdf["mean_l1u"].astype(float).to_numpy()
        m = pdf["mean_u"].astype(float).to_numpy()
        v = pdf["var_u"].astype(float).to_numpy()
        okb = np.isfinite(la) & np.isfinite(lb) & (v > 0)
        ba, bb = np.full(len(pdf), np.nan), np.full(len(pdf), np.nan)
        if okb.any():
            common = m[okb] * (1 - m[okb]) / v[okb] - 1
            common = np.where(common > 0, common, 1.0)
            a0, b0 = m[okb] * common, (1 - m[okb]) * common
            ba[okb], bb[okb] = solve_beta(la[okb], lb[okb], a0, b0)
        out["beta_a"], out["beta_b"] = ba, bb
        yield out


def _key(by: list[str]) -> Column:
    if not by:
        return F.lit("")
    return F.to_json(F.struct(*[F.col(c) for c in by]))


def value_weights(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(by..., _x, _c): the non-null values with their counts, for fits that pass over them repeatedly.

    With a checkpoint folder in the session the counts are written there, so that every pass
    scans that table, which grows with distinct values rather than rows.
    """
    by = _list(by)
    x = F.col(value).cast("double").alias("_x")
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, x).agg(F.count(F.lit(1)).cast("double").alias("_c"))
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return counts
    kept = counts.persist()  # so that the checkpoint writes the counts without computing them twice
    written = kept.checkpoint()
    kept.unpersist()
    return written


def weibull_shapes(
    df: DataFrame, by: Sequence[str], value: str, stats: DataFrame, grid: int = 16, weights: DataFrame | None = None
) -> DataFrame:
    """Weibull shape c per segment solving S(c) - 1/c = m, where y = x / max, m = mean(ln y)
    and S(c) = sum(y^c ln y) / sum(y^c).

    S increases from m towards 0, so c lies between -1/m and 1 / (S(-1/m) - m).  Two passes
    keep the part of a grid where the equation changes sign, and three Newton steps in ln c
    finish.  A shape that still moves at the last step is null.
    """
    by = _list(by)
    m = F.col("mean_log") - F.log("max")
    data = weights if weights is not None else value_weights(df, by, value)

    def sums(state: DataFrame, log_shapes: list[Column]) -> DataFrame:
        """Add S (_s0, _s1, ...) and the variance of ln y under the same weights (_v0, ...) per shape."""
        ly = F.log(F.col("_x") / F.col("max"))
        aggs, out = [], []
        for i, t in enumerate(log_shapes):
            w = F.col("_c") * F.exp(F.exp(t) * ly)
            aggs += [F.sum(w).alias(f"_w{i}"), F.sum(w * ly).alias(f"_a{i}")]
            out.append((F.col(f"_a{i}") / F.col(f"_w{i}")).alias(f"_s{i}"))
        if len(log_shapes) == 1:
            aggs.append(F.sum(w * ly * ly).alias("_q0"))
            out.append((F.col("_q0") / F.col("_w0") - F.pow(F.col("_a0") / F.col("_w0"), 2)).alias("_v0"))
        kept = [c for c in state.columns if c not in by]
        return _grp(join_by(data, state, by), by).agg(*[F.first(c).alias(c) for c in kept], *aggs).select(*by, *kept, *out)

    spread = (F.col("n_nonpos") == 0) & (F.col("n") > 1) & (F.col("max") > F.col("min"))
    state = stats.where(spread).select(*by, "max", m.alias("_m"), (-F.log(-m)).alias("_lo"))
    state = sums(state, [F.col("_lo")]).select(*by, "max", "_m", "_lo", (-F.log(F.col("_s0") - F.col("_m"))).alias("_hi"))
    for _ in range(2):
        step = (F.col("_hi") - F.col("_lo")) / grid
        inner = [F.col("_lo") + step * i for i in range(1, grid)]
        part = F.lit(grid - 1)
        for i in reversed(range(1, grid)):
            part = F.when(F.col(f"_s{i - 1}") - F.exp(-inner[i - 1]) >= F.col("_m"), i - 1).otherwise(part)
        state = sums(state, inner).select(
            *by, "max", "_m", (F.col("_lo") + part * step).alias("_lo"), (F.col("_lo") + (part + 1) * step).alias("_hi")
        )
    state = state.select(*by, "max", "_m", ((F.col("_lo") + F.col("_hi")) / 2).alias("_t"))
    for _ in range(3):
        t = F.col("_t")
        move = (F.col("_s0") - F.exp(-t) - F.col("_m")) / (F.exp(t) * F.col("_v0") + F.exp(-t))
        state = sums(state.select(*by, "max", "_m", "_t"), [t]).select(*by, "max", "_m", (t - move).alias("_t"), move.alias("_move"))
    return state.select(*by, F.when(F.abs("_move") <= SETTLED, F.exp("_t")).alias("weibull_c"))


def weibull_scale(
    df: DataFrame, by: Sequence[str], value: str, shapes: DataFrame, stats: DataFrame, weights: DataFrame | None = None
) -> DataFrame:
    by = _list(by)
    data = weights if weights is not None else value_weights(df, by, value)
    j = join_by(join_by(data, shapes, by), stats.select(*by, "max"), by)
    y = F.col("_x") / F.col("max")
    red = _grp(j, by).agg(
        (F.sum(F.col("_c") * F.pow(y, F.col("weibull_c"))) / F.sum("_c")).alias("_mean_pow"),
        F.first("max").alias("_xmax"),
        F.first("weibull_c").alias("weibull_c"),
    )
    return red.select(*by, "weibull_c", (F.col("_xmax") * F.pow(F.col("_mean_pow"), 1.0 / F.col("weibull_c"))).alias("weibull_scale"))


def fit_all(df: DataFrame, by: Sequence[str], value: str, min_n: int = 101) -> DataFrame:
    """All nine fits for every segment with at least ``min_n`` values.

    Returns (by..., family, n, shape1, shape2, loc, scale, k, status).  Equal positive
    values give a lognormal of shape 0; families without a solution are 'degenerate'."""
    by = _list(by)
    kept = df.where(F.col(value).isNotNull())
    st = sufficient_stats(kept, by, value).where(F.col("n") >= min_n)
    kept = kept.join(st.select(*by), by, "left_semi") if by else kept
    bst = beta_stats(kept, by, value, st)
    full = join_by(st, bst, by, "left")
    solved = full.select("*", _key(by).alias("_key")).select(
        "_key", "mean", "mean_log", "mean_lu", "mean_l1u", "mean_u", "var_u"
    ).mapInPandas(_solve_rows, _SOLVE_SCHEMA)
    full = full.select("*", _key(by).alias("_key")).join(solved, "_key", "left").drop("_key")
    vw = value_weights(kept.join(st.where((F.col("n_nonpos") == 0) & (F.col("max") > F.col("min"))).select(*by), by, "left_semi") if by else kept, by, value)
    wc = weibull_scale(kept, by, value, weibull_shapes(kept, by, value, st, weights=vw), st, weights=vw)
    full = join_by(full, wc, by, "left")

    positive = F.col("n_nonpos") == 0
    nonneg = F.col("n_neg") == 0
    spread = F.col("max") > F.col("min")
    nul = F.lit(None).cast("double")

    def row(family, shape1, shape2, loc, scale, status):
        return F.struct(
            F.lit(family).alias("family"),
            shape1.cast("double").alias("shape1"),
            shape2.cast("double").alias("shape2"),
            loc.cast("double").alias("loc"),
            scale.cast("double").alias("scale"),
            F.lit(PARAMS_K[family]).alias("k"),
            status.alias("status"),
        )

    def gated(cond_skip, cond_degenerate, ok_cols):
        status = F.when(cond_skip, "skipped").when(cond_degenerate, "degenerate").otherwise("ok")
        return status, [F.when(status == "ok", c) for c in ok_cols]

    rows = []
    s_norm = F.when(F.col("std_pop") > 0, "ok").otherwise("degenerate")
    rows.append(row("normal", nul, nul, F.col("mean"), F.col("std_pop"), s_norm))
    s, (a, b) = gated(~positive, F.lit(False), [F.when(spread, F.col("std_log")).otherwise(0.0), F.exp(F.col("mean_log"))])
    rows.append(row("lognormal", a, nul, F.when(s == "ok", 0.0), b, s))
    s, (a,) = gated(~positive, F.lit(False), [F.col("mean")])
    rows.append(row("exponential", nul, nul, F.when(s == "ok", 0.0), a, s))
    s, (a, b) = gated(~positive, ~spread | F.col("gamma_a").isNull(), [F.col("gamma_a"), F.col("mean") / F.col("gamma_a")])
    rows.append(row("gamma", a, nul, F.when(s == "ok", 0.0), b, s))
    s, (a, b) = gated(~positive, ~spread | F.col("weibull_c").isNull(), [F.col("weibull_c"), F.col("weibull_scale")])
    rows.append(row("weibull", a, nul, F.when(s == "ok", 0.0), b, s))
    inside = F.coalesce(F.col("inside"), F.lit(False))
    s, (a, b, lo, sc) = gated(
        F.lit(False),
        ~spread | F.col("beta_a").isNull(),
        [F.col("beta_a"), F.col("beta_b"), F.when(inside, 0.0).otherwise(F.col("min")), F.when(inside, 1.0).otherwise(F.col("max") - F.col("min"))],
    )
    rows.append(row("beta", a, b, lo, sc, s))
    s, (a, b) = gated(~positive, ~spread, [F.try_divide(F.lit(1.0), F.col("mean_log") - F.log(F.col("min"))), F.col("min")])
    rows.append(row("pareto", a, nul, F.when(s == "ok", 0.0), b, s))
    s, (a, b) = gated(~nonneg, ~positive | ~spread | F.col("gamma_a").isNull(), [2.0 * F.col("gamma_a"), F.col("mean") / F.col("gamma_a") / 2.0])
    rows.append(row("chi2", a, nul, F.when(s == "ok", 0.0), b, s))
    s_u = F.when(spread, "ok").otherwise("degenerate")
    rows.append(row("uniform", nul, nul, F.col("min"), F.col("max") - F.col("min"), s_u))
    return full.select(*by, F.col("n").cast("long").alias("n"), F.inline(F.array(*rows))).select(
        *by, "family", "n", "shape1", "shape2", "loc", "scale", F.col("k").cast("int").alias("k"), "status"
    )


# --------------------------------------------------------------------------- goodness of fit


def _family_exprs(x: Column):
    """(log-density, CDF) column expressions per family, reading the fitted parameter columns."""
    s1, s2, loc, sc = F.col("shape1"), F.col("shape2"), F.col("loc"), F.col("scale")
    fam = F.col("family")
    d = F.try_divide
    u = F.least(F.greatest(d(x - loc, sc), F.lit(BETA_EPS)), F.lit(1 - BETA_EPS))
    z = d(x - loc, sc)
    lx = F.log(x)
    logpdf = (
        F.when(fam == "normal", -0.5 * LOG_2PI - F.log(sc) - 0.5 * z * z)
        .when(fam == "lognormal", -lx - F.log(s1) - 0.5 * LOG_2PI - d(F.pow(lx - F.log(sc), 2), 2 * s1 * s1))
        .when(fam == "exponential", -F.log(sc) - d(x, sc))
        .when(fam.isin("gamma", "chi2"), (F.col("_ga") - 1) * lx - d(x, F.col("_gs")) - F.col("_lg") - F.col("_ga") * F.log(F.col("_gs")))
        .when(fam == "weibull", F.log(d(s1, sc)) + (s1 - 1) * F.log(d(x, sc)) - F.pow(d(x, sc), s1))
        .when(fam == "beta", (s1 - 1) * F.log(u) + (s2 - 1) * F.log(1 - u) - F.col("_lb") - F.log(sc))
        .when(fam == "pareto", F.log(s1) + s1 * F.log(sc) - (s1 + 1) * lx)
        .when(fam == "uniform", -F.log(sc))
    )
    cdf = (
        F.when(fam == "normal", sp.norm_cdf(z))
        .when(fam == "lognormal", sp.norm_cdf(d(lx - F.log(sc), s1)))
        .when(fam == "exponential", 1 - F.exp(-d(x, sc)))
        .when(fam.isin("gamma", "chi2"), sp.gamma_p(F.col("_ga"), d(x, F.col("_gs"))))
        .when(fam == "weibull", 1 - F.exp(-F.pow(d(x, sc), s1)))
        .when(fam == "beta", sp.beta_i(u, s1, s2))
        .when(fam == "pareto", F.when(x < sc, 0.0).otherwise(1 - F.pow(d(sc, x), s1)))
        .when(fam == "uniform", F.least(F.greatest(z, F.lit(0.0)), F.lit(1.0)))
    )
    return logpdf, cdf


def _with_constants(fits: DataFrame) -> DataFrame:
    """Per-fit constants: gamma-form shape and scale (chi2 re-expressed) and log normalisers."""
    fam = F.col("family")
    ga = F.when(fam == "chi2", F.col("shape1") / 2).otherwise(F.col("shape1"))
    gs = F.when(fam == "chi2", F.col("scale") * 2).otherwise(F.col("scale"))
    lb = sp.log_gamma(F.col("shape1")) + sp.log_gamma(F.col("shape2")) - sp.log_gamma(F.col("shape1") + F.col("shape2"))
    return fits.select(
        "*",
        F.when(fam.isin("gamma", "chi2"), ga).alias("_ga"),
        F.when(fam.isin("gamma", "chi2"), gs).alias("_gs"),
        F.when(fam.isin("gamma", "chi2"), sp.log_gamma(ga)).alias("_lg"),
        F.when(fam == "beta", lb).alias("_lb"),
    )


def goodness(df: DataFrame, by: Sequence[str], value: str, fits: DataFrame) -> DataFrame:
    """Log-likelihood, AIC, BIC, KS distance and asymptotic p of every 'ok' fit.

    Works on counts per distinct value, so each fitted density and CDF is
    evaluated once per distinct value and weighted by its count.  ``fits`` are those of
    fit_all(): its chi2 is the gamma fit in other parameters and takes over its figures.  A
    lognormal of shape 0 has no density and no row."""
    by = _list(by)
    fitted = (F.col("status") == "ok") & (F.col("family") != "chi2") & ~((F.col("family") == "lognormal") & (F.col("shape1") == 0))
    ok = _with_constants(fits.where(fitted)).drop("n")
    ties = tie_table(df.where(F.col(value).isNotNull()), by, value)
    j = join_by(ties, ok, by)
    x = F.col(value).cast("double")
    logpdf, cdf = _family_exprs(x)
    j = j.withColumn("_lp", logpdf).withColumn("_F", cdf)
    tot = _grp(ties, by).agg(F.sum("cnt").alias("n"))
    j = join_by(j, tot, by)
    ll = _grp(j, by + ["family", "k"]).agg(F.sum(F.col("cnt") * F.col("_lp")).alias("loglik"))
    ks = ks_reduce(j, by + ["family", "k"])
    families = F.when(F.col("family") == "gamma", F.array(F.lit("gamma"), F.lit("chi2"))).otherwise(F.array("family"))
    out = ll.join(ks, by + ["family", "k"]).withColumn("family", F.explode(families))
    n = F.col("n").cast("double")
    return out.select(
        *by,
        "family",
        F.col("n").cast("long").alias("n"),
        F.col("k").cast("int").alias("k"),
        "loglik",
        (2 * F.col("k") - 2 * F.col("loglik")).alias("aic"),
        (F.col("k") * F.log(n) - 2 * F.col("loglik")).alias("bic"),
        "d",
        "p_value",
        (F.col("p_value") > 0.05).alias("good"),
    )


def family_order() -> Column:
    expr = None
    for i, f in enumerate(FAMILIES):
        expr = F.when(F.col("family") == f, i) if expr is None else expr.when(F.col("family") == f, i)
    return expr


def rank_by_aic(gof: DataFrame, by: Sequence[str]) -> DataFrame:
    """Position of each family by AIC within the segment; ties keep the family order."""
    from pyspark.sql import Window

    by = _list(by)
    w = Window.partitionBy(*by).orderBy(F.asc("aic"), family_order()) if by else Window.orderBy(F.asc("aic"), family_order())
    r = gof.withColumn("rank", F.row_number().over(w).cast("int"))
    return r.select(*by, "family", "aic", "rank", (F.col("rank") == 1).alias("best"), (F.col("rank") <= 3).alias("top3"))
