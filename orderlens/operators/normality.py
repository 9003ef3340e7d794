"""Normality tests per segment.

Jarque-Bera and D'Agostino's K2 need only moments.  Anderson-Darling and the
Kolmogorov-Smirnov distance need sorted positions, which they take in closed
form from counts per distinct value (tied rows share a CDF value, so their
position sums are arithmetic series).  Shapiro-Wilk works on a deterministic
sample of at most 5,000 rows per segment (the smallest MD5 of the row id), so
its per-row window never exceeds that size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import special as sp
from orderlens.operators.ranks import _list, join_by, tie_table

SW_MAX = 5000

# Stephens' Anderson-Darling critical values for the normal case at the
# 15, 10, 5, 2.5 and 1% levels, before the small-sample factor.
AD_LEVELS = [("15", 0.576), ("10", 0.656), ("5", 0.787), ("2_5", 0.918), ("1", 1.092)]

# Royston's Shapiro-Wilk polynomial coefficients (constant term first):
# weights of the largest and second largest order statistics in 1/sqrt(n),
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# the n = 4..11 transform constant, mean and log std in n,
SW_G = [-2.273, 0.459]
SW_C3 = [0.5440, -0.39978, 0.025054, -0.0006714]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
# and the n >= 12 mean and log std in ln n.
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]


def _poly(coef: Sequence[float], x: Column) -> Column:
    out = F.lit(coef[-1])
    for c in reversed(coef[:-1]):
        out = out * x + c
    return out


def _grp(df, by):
    return df.groupBy(*by) if by else df.groupBy()


def moments(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """n, mean, population m2, skewness g1 and excess kurtosis g2 per segment (null g1, g2 when m2 = 0)."""
    by = _list(by)
    v = F.col(value).cast("double")
    red = _grp(df.where(F.col(value).isNotNull()), by).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.var_pop(v).alias("m2"),
        F.skewness(v).alias("_g1"),
        F.kurtosis(v).alias("_g2"),
        F.stddev_samp(v).alias("std"),
        F.stddev_pop(v).alias("std_pop"),
    )
    ok = F.col("m2") > 0
    return red.select(*by, "n", "mean", "m2", "std", "std_pop", F.when(ok, F.col("_g1")).alias("g1"), F.when(ok, F.col("_g2")).alias("g2"))


def jarque_bera(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    by = _list(by)
    m = moments(df, by, value)
    jb = F.col("n") / 6.0 * (F.col("g1") * F.col("g1") + F.col("g2") * F.col("g2") / 4.0)
    p = F.exp(-jb / 2.0)
    return m.select(*by, "n", jb.alias("jb"), p.alias("p_value"), verdict(p).alias("verdict"))


def verdict(p: Column) -> Column:
    return F.when(p.isNull(), None).when(p > 0.05, "normal").otherwise("not_normal")


def dagostino_columns(n: Column, g1: Column, g2: Column) -> tuple[Column, Column, Column, Column]:
    """(Z skewness, Z kurtosis, K2, p) of D'Agostino-Pearson from biased g1 and excess g2."""
    n = n.cast("double")
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1.0
    delta = 1.0 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1.0))
    ya = F.when(y == 0, 1.0).otherwise(y) / alpha
    z1 = delta * F.log(ya + F.sqrt(ya * ya + 1.0))
    z1 = F.when(y == 0, 0.0).otherwise(z1)

    b2 = g2 + 3.0
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1.0 + 4.0 / (sb1 * sb1)))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * F.sqrt(2.0 / (a - 4.0))
    ratio = (1.0 - 2.0 / a) / F.abs(denom)
    term2 = F.signum(denom) * F.pow(ratio, 1.0 / 3.0)
    z2 = F.when(denom != 0, (term1 - term2) / F.sqrt(2.0 / (9.0 * a)))
    k2 = z1 * z1 + z2 * z2
    return z1, z2, k2, F.exp(-k2 / 2.0)


def dagostino(df: DataFrame, by: Sequence[str], value: str, min_n: int = 8) -> DataFrame:
    """D'Agostino-Pearson K2 per segment with n >= ``min_n`` and non-zero variance."""
    by = _list(by)
    m = moments(df, by, value).where((F.col("n") >= min_n) & (F.col("m2") > 0))
    z1, z2, k2, p = dagostino_columns(F.col("n"), F.col("g1"), F.col("g2"))
    return m.select(*by, "n", k2.alias("k2"), z1.alias("z_skew"), z2.alias("z_kurt"), p.alias("p_value"), verdict(p).alias("verdict"))


def _with_stats(df: DataFrame, by: list[str], value: str, std: str) -> DataFrame:
    """Counts per distinct value joined with the segment's n, mean and std."""
    ties = tie_table(df, by, value)
    m = moments(df, by, value).select(*by, "n", "mean", F.col(std).alias("_sd"), "m2")
    return join_by(ties, m, by)


def anderson_darling(df: DataFrame, by: Sequence[str], value: str, min_n: int = 8) -> DataFrame:
    """A2 against a normal with the segment's mean and sample std, its p approximation,
    the five critical values and reject decisions.

    Tied values share z, so a block of t values after B smaller ones
    contributes t(2B + t) ln Phi(z) + t(2n - 2B - t) ln(1 - Phi(z)).
    """
    by = _list(by)
    t = _with_stats(df, by, value, "std").where((F.col("n") >= min_n) & (F.col("m2") > 0))
    z = (F.col(value).cast("double") - F.col("mean")) / F.col("_sd")
    cnt, below, n = F.col("cnt").cast("double"), F.col("cnt_below").cast("double"), F.col("n").cast("double")
    t = t.withColumn("_lcdf", sp.norm_logcdf(z)).withColumn("_lsf", sp.norm_logsf(z))
    term = cnt * (2 * below + cnt) * F.col("_lcdf") + cnt * (2 * n - 2 * below - cnt) * F.col("_lsf")
    red = _grp(t.withColumn("_term", term), by).agg(F.first("n").alias("n"), F.sum("_term").alias("_s"))
    a2 = -F.col("n") - F.col("_s") / F.col("n")
    out = red.select(*by, "n", a2.alias("a2"))
    nn = F.col("n").cast("double")
    factor = 1.0 + 4.0 / nn - 25.0 / (nn * nn)
    crit = {name: F.round(F.lit(v) / factor, 3) for name, v in AD_LEVELS}
    cols = [*by, "n", "a2", anderson_p(F.col("a2")).alias("p_value"), crit["5"].alias("crit_5")]
    for name, _ in AD_LEVELS:
        cols.append((F.col("a2") >= crit[name]).alias(f"reject_{name}"))
    cols.append(F.when(F.col("a2") < crit["5"], "normal").otherwise("not_normal").alias("verdict"))
    return out.select(*cols)


# D'Agostino and Stephens' four-piece approximation of the Anderson-Darling p-value.
AD_TURN = 5.709 / (2 * 0.0186)


def anderson_p(a2: Column) -> Column:
    p = (
        F.when(a2.isNull(), None)
        .when(a2 < 0.2, 1.0 - F.exp(-13.436 + 101.14 * a2 - 223.73 * a2 * a2))
        .when(a2 < 0.34, 1.0 - F.exp(-8.318 + 42.796 * a2 - 59.938 * a2 * a2))
        .when(a2 < 0.6, F.exp(0.9177 - 4.279 * a2 - 1.38 * a2 * a2))
        .when(a2 < AD_TURN, F.exp(1.2937 - 5.709 * a2 + 0.0186 * a2 * a2))
        .otherwise(0.0)
    )
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), p))


def ks_normal(df: DataFrame, by: Sequence[str], value: str, min_n: int = 2) -> DataFrame:
    """KS distance of the z-scores (population std) from N(0, 1), with asymptotic p."""
    by = _list(by)
    t = _with_stats(df, by, value, "std_pop").where((F.col("n") >= min_n) & (F.col("m2") > 0))
    z = (F.col(value).cast("double") - F.col("mean")) / F.col("_sd")
    red = ks_reduce(t.withColumn("_F", sp.norm_cdf(z)), by)
    return red.select(*by, "n", "d", "p_value", verdict(F.col("p_value")).alias("verdict"))


def ks_reduce(t: DataFrame, by: list[str]) -> DataFrame:
    """D and p from a tie table carrying the fitted CDF in ``_F`` (and n, cnt, cnt_below)."""
    n = F.col("n").cast("double")
    hi = (F.col("cnt_below") + F.col("cnt")) / n - F.col("_F")
    lo = F.col("_F") - F.col("cnt_below") / n
    red = _grp(t, by).agg(F.first("n").alias("n"), F.max(F.greatest(hi, lo)).alias("d"))
    sq = F.sqrt(F.col("n").cast("double"))
    lam = (sq + 0.12 + 0.11 / sq) * F.col("d")
    return red.select(*by, "n", "d", sp.kolmogorov_p(lam).alias("p_value"))


def _null_safe_join(df: DataFrame, other: DataFrame, by: list[str], how: str) -> DataFrame:
    """Join on ``by`` where null keys match null keys (a null segment is a segment too)."""
    if not by:
        return join_by(df, other, by, how)
    o = other.select(*[F.col(c).alias(f"_k_{c}") for c in by], *[c for c in other.columns if c not in by])
    cond = [df[c].eqNullSafe(o[f"_k_{c}"]) for c in by]
    return df.join(o, cond, how).drop(*[f"_k_{c}" for c in by])


def sw_sample(df: DataFrame, by: Sequence[str], value: str, id_col: str, max_n: int = SW_MAX, oversample: float = 2.0) -> DataFrame:
    """At most ``max_n`` rows per segment: those with the smallest lower-case hex MD5 of the id.

    MD5 order equals the order of its leading 48 bits wherever those differ, so
    the rows whose prefix falls under a cut-off are exactly the first rows of
    the segment in MD5 order.  The cut-off is set from the segment size to pass
    about ``oversample * max_n`` rows; a segment where it passes fewer than it
    needs keeps all its rows instead.  The window that numbers rows in MD5 order
    then sees about ``oversample * max_n`` rows per segment, whatever the size
    of the segment, instead of ``max_n`` rows from every map task.
    """
    by = _list(by)
    full = float(2**48)
    kept = df.where(F.col(value).isNotNull()).select(
        *by, value, F.md5(F.col(id_col).cast("string")).alias("_h")
    ).withColumn("_p", F.conv(F.substring("_h", 1, 12), 16, 10).cast("long"))
    sizes = _grp(kept, by).agg(F.count(F.lit(1)).alias("_N"))
    cut = F.when(F.col("_N") <= max_n, F.lit(full)).otherwise(F.least(F.lit(full), F.ceil(F.lit(oversample * max_n * full) / F.col("_N"))))
    cuts = sizes.select(*by, "_N", cut.cast("long").alias("_cut"))
    passed = _grp(_null_safe_join(kept, cuts, by, "inner").where(F.col("_p") < F.col("_cut")), by).agg(F.count(F.lit(1)).alias("_got"))
    limits = _null_safe_join(cuts, passed, by, "left").select(
        *by,
        F.when(F.coalesce(F.col("_got"), F.lit(0)) >= F.least(F.col("_N"), F.lit(max_n)), F.col("_cut"))
        .otherwise(F.lit(full).cast("long"))
        .alias("_cut"),
    )
    cand = _null_safe_join(kept, limits, by, "inner").where(F.col("_p") < F.col("_cut")).drop("_p", "_cut")
    w = Window.partitionBy(*by).orderBy("_h") if by else Window.orderBy("_h")
    return cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max_n).drop("_rn")


def shapiro_wilk(df: DataFrame, by: Sequence[str], value: str, id_col: str, max_n: int = SW_MAX) -> DataFrame:
    """Royston's Shapiro-Wilk W and p per segment on the MD5 sample; null for n < 3 or zero variance."""
    by = _list(by)
    s = sw_sample(df, by, value, id_col, max_n)
    wpos = Window.partitionBy(*by).orderBy(value, "_h") if by else Window.orderBy(value, "_h")
    wall = Window.partitionBy(*by) if by else Window.partitionBy()
    s = s.withColumn("_i", F.row_number().over(wpos)).withColumn("_n", F.count(F.lit(1)).over(wall))
    s = s.withColumn("_sd", F.stddev_pop(F.col(value).cast("double")).over(wall))
    sizes = _grp(s, by).agg(F.first("_n").cast("long").alias("n"))
    s = s.where((F.col("_n") >= 3) & (F.col("_sd") > 0))
    i, n = F.col("_i").cast("double"), F.col("_n").cast("double")
    s = s.withColumn("_m", sp.norm_ppf((i - 0.375) / (n + 0.25)))
    consts = _grp(s, by).agg(
        F.first("_n").alias("_n"),
        F.sum(F.col("_m") * F.col("_m")).alias("_summ2"),
        F.max(F.when(F.col("_i") == F.col("_n"), F.col("_m"))).alias("_mn"),
        F.max(F.when(F.col("_i") == F.col("_n") - 1, F.col("_m"))).alias("_mn1"),
        F.avg(F.col(value).cast("double")).alias("_mean"),
        F.var_pop(F.col(value).cast("double")).alias("_var"),
    )
    nn = F.col("_n").cast("double")
    rsn = 1.0 / F.sqrt(nn)
    ss = F.sqrt(F.col("_summ2"))
    an = F.col("_mn") / ss + _poly(SW_C1, rsn)
    an1 = F.col("_mn1") / ss + _poly(SW_C2, rsn)
    fac_big = F.sqrt((F.col("_summ2") - 2 * F.col("_mn") ** 2 - 2 * F.col("_mn1") ** 2) / (1 - 2 * an**2 - 2 * an1**2))
    fac_small = F.sqrt((F.col("_summ2") - 2 * F.col("_mn") ** 2) / (1 - 2 * an**2))
    consts = consts.select(
        *by,
        "_mean",
        "_var",
        an.alias("_an"),
        an1.alias("_an1"),
        F.when(nn > 5, fac_big).otherwise(fac_small).alias("_fac"),
    )
    j = join_by(s, consts, by)
    half = math.sqrt(0.5)
    a = (
        F.when(n == 3, F.when(i == 1, -half).when(i == 3, half).otherwise(0.0))
        .when(i == n, F.col("_an"))
        .when(i == 1, -F.col("_an"))
        .when((n > 5) & (i == n - 1), F.col("_an1"))
        .when((n > 5) & (i == 2), -F.col("_an1"))
        .otherwise(F.col("_m") / F.col("_fac"))
    )
    x = F.col(value).cast("double")
    red = _grp(j, by).agg(
        F.first("_n").alias("n"),
        F.sum(a * x).alias("_ax"),
        F.sum((x - F.col("_mean")) * (x - F.col("_mean"))).alias("_ssx"),
        F.first("_var").alias("_var"),
    )
    w = F.least(F.lit(1.0), F.col("_ax") * F.col("_ax") / F.col("_ssx"))
    out = join_by(sizes, red.select(*by, w.alias("w")), by, "left")
    return out.select(*by, "n", "w", shapiro_p(F.col("w"), F.col("n")).alias("p_value"), verdict(shapiro_p(F.col("w"), F.col("n"))).alias("verdict"))


def shapiro_p(w: Column, n: Column) -> Column:
    """Royston's p-value of W: exact for n = 3, polynomial normalisations for 4..11 and >= 12."""
    nn = n.cast("double")
    p3 = F.greatest(F.lit(0.0), 6.0 / math.pi * (F.asin(F.sqrt(w)) - math.pi / 3.0))
    y = F.log(1.0 - w)
    gamma = _poly(SW_G, nn)
    y_small = -F.log(gamma - y)
    p_small = F.when(y >= gamma, 1e-99).otherwise(sp.norm_sf((y_small - _poly(SW_C3, nn)) / F.exp(_poly(SW_C4, nn))))
    ln = F.log(nn)
    p_big = sp.norm_sf((y - _poly(SW_C5, ln)) / F.exp(_poly(SW_C6, ln)))
    return (
        F.when(w.isNull(), None)
        .when(nn == 3, p3)
        .when(w >= 1.0, 1.0)
        .when(nn <= 11, p_small)
        .otherwise(p_big)
    )


def normality_gate(df: DataFrame, by: Sequence[str], value: str, id_col: str, alpha: float = 0.05) -> DataFrame:
    """Per segment: Shapiro-Wilk p, else D'Agostino p; n < 3 is 'too_small'; normal when p > alpha."""
    by = _list(by)
    kept = df.where(F.col(value).isNotNull())
    ns = _grp(kept, by).agg(F.count(F.lit(1)).alias("n"))
    sw = shapiro_wilk(kept, by, value, id_col).select(*by, F.col("p_value").alias("_sw"))
    k2 = dagostino(kept, by, value).select(*by, F.col("p_value").alias("_k2"))
    keys = by or ["_one"]
    if not by:
        ns, sw, k2 = (d.withColumn("_one", F.lit(1)) for d in (ns, sw, k2))
    j = ns.join(sw, keys, "left").join(k2, keys, "left")
    test = (
        F.when(F.col("n") < 3, "too_small")
        .when(F.col("_sw").isNotNull(), "shapiro")
        .when(F.col("_k2").isNotNull(), "dagostino")
        .otherwise("none")
    )
    p = F.when(F.col("n") < 3, None).otherwise(F.coalesce(F.col("_sw"), F.col("_k2")))
    return j.select(
        *by,
        F.col("n").cast("long").alias("n"),
        test.alias("test"),
        p.alias("p_value"),
        F.coalesce(p > alpha, F.lit(False)).alias("is_normal"),
    )
