"""Hypothesis tests, correlation and tournaments as grouped DataFrame jobs.

Data are reduced by Spark (counts per distinct value, moments per group), and
statistics and p-values are column expressions on the reduced rows.  Rank
tests of all group pairs come from one table of per-value group counts and
running counts (``ranks.group_value_table``), so the number of Spark jobs
does not grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import special as sp
from orderlens.operators.ranks import _list, group_value_table, join_by, midranks, quantiles

ALPHA = 0.05


def _grp(df: DataFrame, by: list[str]):
    return df.groupBy(*by) if by else df.groupBy()


def group_summary(df: DataFrame, by: Sequence[str], value: str, median: bool = True) -> DataFrame:
    """n, mean, sample std and exact median of ``value`` per segment."""
    by = _list(by)
    v = F.col(value).cast("double")
    base = _grp(df.where(F.col(value).isNotNull()), by).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std")
    )
    if not median:
        return base
    med = quantiles(df, by, value, {"median": 0.5}).drop("n")
    return join_by(base, med, by, "left")


def direction(a_mean: Column, b_mean: Column) -> Column:
    return F.when(a_mean > b_mean, "higher").when(a_mean < b_mean, "lower").otherwise("equal")


# --------------------------------------------------------------------------- rank tests


def mann_whitney_z(u: Column, na: Column, nb: Column, tie_sum: Column) -> tuple[Column, Column]:
    """(z, two-sided p) of a U statistic with tie and continuity correction."""
    na, nb = na.cast("double"), nb.cast("double")
    n = na + nb
    var = na * nb / 12.0 * ((n + 1.0) - F.try_divide(tie_sum, n * (n - 1.0)))
    sd = F.sqrt(var)
    z = F.when((na > 0) & (nb > 0) & (sd > 0), (F.abs(u - na * nb / 2.0) - 0.5) / sd)
    return z, sp.two_sided_normal(z)


def pairwise_mann_whitney(
    df: DataFrame,
    strata: Sequence[str],
    group_idx: str,
    k: int,
    value: str,
    pairs: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Mann-Whitney U for group pairs (a, b) within each stratum, U belonging to a.

    ``group_idx`` is a 0-based ordinal below ``k``.  Pairs default to every
    (a, b) with a < b.  Returns strata, a, b, n_a, n_b, u, tie_sum, z, p_value.
    """
    strata = _list(strata)
    pairs = list(pairs) if pairs is not None else [(a, b) for a in range(k) for b in range(a + 1, k)]
    tbl = group_value_table(df, strata, group_idx, k, value)
    aggs = []
    for i in range(k):
        aggs.append(F.sum(F.col(f"c{i}")).alias(f"n{i}"))
    for a, b in pairs:
        ca, cb = F.col(f"c{a}").cast("double"), F.col(f"c{b}").cast("double")
        aggs.append(F.sum(ca * (F.col(f"c{b}_below").cast("double") + cb / 2.0)).alias(f"u_{a}_{b}"))
        t = ca + cb
        aggs.append(F.sum(t * t * t - t).alias(f"ts_{a}_{b}"))
    red = _grp(tbl, strata).agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("a"),
                    F.lit(b).alias("b"),
                    F.col(f"n{a}").cast("long").alias("n_a"),
                    F.col(f"n{b}").cast("long").alias("n_b"),
                    F.col(f"u_{a}_{b}").alias("u"),
                    F.col(f"ts_{a}_{b}").alias("tie_sum"),
                )
                for a, b in pairs
            ]
        )
    )
    out = red.select(*strata, rows)
    z, p = mann_whitney_z(F.col("u"), F.col("n_a"), F.col("n_b"), F.col("tie_sum"))
    return out.select(*strata, "a", "b", "n_a", "n_b", "u", "tie_sum", z.alias("z"), p.alias("p_value"))


def kruskal_wallis(df: DataFrame, strata: Sequence[str], group_idx: str, k: int, value: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H over groups 0..k-1 per stratum.

    Returns strata, k (groups present), n, h, dof, p_value.  H and p are null
    when every value is equal.
    """
    strata = _list(strata)
    tbl = group_value_table(df, strata, group_idx, k, value)
    t = F.col("t").cast("double")
    mid = F.col("t_below").cast("double") + (t + 1.0) / 2.0
    aggs = [F.sum(t).alias("N"), F.sum(t * t * t - t).alias("T")]
    for i in range(k):
        aggs.append(F.sum(F.col(f"c{i}")).alias(f"n{i}"))
        aggs.append(F.sum(F.col(f"c{i}").cast("double") * mid).alias(f"r{i}"))
    red = _grp(tbl, strata).agg(*aggs)
    N = F.col("N")
    terms = [
        F.when(F.col(f"n{i}") > 0, F.col(f"n{i}") * F.pow(F.col(f"r{i}") / F.col(f"n{i}") - (N + 1.0) / 2.0, 2)).otherwise(0.0)
        for i in range(k)
    ]
    present = sum((F.when(F.col(f"n{i}") > 0, 1).otherwise(0) for i in range(k)), F.lit(0))
    ssum = terms[0]
    for x in terms[1:]:
        ssum = ssum + x
    corr = 1.0 - F.try_divide(F.col("T"), N * N * N - N)
    h = F.when((corr > 0) & (N > 1), 12.0 / (N * (N + 1.0)) * ssum / corr)
    dof = present - 1
    return red.select(
        *strata,
        present.cast("int").alias("k"),
        N.cast("long").alias("n"),
        h.alias("h"),
        dof.cast("int").alias("dof"),
        F.when(dof > 0, sp.chi2_sf(h, dof)).alias("p_value"),
    )


# --------------------------------------------------------------------------- moment tests


def anova(df: DataFrame, strata: Sequence[str], group: str, value: str) -> DataFrame:
    """One-way ANOVA per stratum: k, n, f, dof_between, dof_within, p_value."""
    strata = _list(strata)
    v = F.col(value).cast("double")
    g = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).groupBy(*(strata + [group])).agg(
        F.count(v).alias("ng"), F.avg(v).alias("mg"), F.coalesce(F.var_pop(v), F.lit(0.0)).alias("vg")
    )
    tot = _grp(g, strata).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("ng").alias("n"),
        (F.sum(F.col("ng") * F.col("mg")) / F.sum("ng")).alias("grand"),
    )
    j = join_by(g, tot, strata)
    red = _grp(j, strata).agg(
        F.first("k").alias("k"),
        F.first("n").alias("n"),
        F.sum(F.col("ng") * F.pow(F.col("mg") - F.col("grand"), 2)).alias("ssb"),
        F.sum(F.col("ng") * F.col("vg")).alias("ssw"),
    )
    k, n = F.col("k"), F.col("n")
    f = F.when((F.col("ssw") > 0) & (k > 1) & (n > k), (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    return red.select(
        *strata,
        k.cast("int").alias("k"),
        n.cast("long").alias("n"),
        f.alias("f"),
        (k - 1).cast("int").alias("dof_between"),
        (n - k).cast("long").alias("dof_within"),
        sp.f_sf(f, k - 1, n - k).alias("p_value"),
    )


def pooled_t_test(na: Column, ma: Column, va: Column, nb: Column, mb: Column, vb: Column) -> tuple[Column, Column]:
    """Two-sided pooled-variance t statistic and p from group sizes, means and sample variances."""
    na, nb = na.cast("double"), nb.cast("double")
    dof = na + nb - 2.0
    sp2 = F.try_divide((na - 1.0) * va + (nb - 1.0) * vb, dof)
    t = F.try_divide(ma - mb, F.sqrt(sp2 * (1.0 / na + 1.0 / nb)))
    return t, sp.t_two_sided(t, dof)


def chi2_independence(
    counts: DataFrame, a: str, b: str, levels_a: Sequence, levels_b: Sequence, yates: bool | None = None
) -> DataFrame:
    """Independence test on a contingency table with every (a, b) cell present.

    ``counts`` has one row per observed (a, b) with column ``observed``.
    Missing cells are filled with 0 from the level lists.  Yates' correction
    applies when dof = 1 unless ``yates`` says otherwise.  chi2, dof, p_value
    and Cramér's V repeat on every cell row.
    """
    spark = counts.sparkSession
    grid = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(x) for x in levels_a])).alias(a))
        .select(a, F.explode(F.array(*[F.lit(x) for x in levels_b])).alias(b))
    )
    cells = grid.join(counts, [a, b], "left").select(a, b, F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"))
    r, c = len(levels_a), len(levels_b)
    dof = (r - 1) * (c - 1)
    use_yates = (dof == 1) if yates is None else yates
    wa, wb, wall = Window.partitionBy(a), Window.partitionBy(b), Window.partitionBy()
    o = F.col("observed").cast("double")
    e = F.sum(o).over(wa) * F.sum(o).over(wb) / F.sum(o).over(wall)
    cells = cells.withColumn("expected", e).withColumn("_N", F.sum(o).over(wall))
    diff = F.abs(o - F.col("expected"))
    if use_yates:
        diff = F.greatest(diff - 0.5, F.lit(0.0))
    term = F.try_divide(diff * diff, F.col("expected"))
    cells = cells.withColumn("chi2", F.sum(term).over(wall))
    v = F.sqrt(F.try_divide(F.col("chi2"), F.col("_N") * (min(r, c) - 1)))
    return cells.select(
        a,
        b,
        "observed",
        "expected",
        "chi2",
        F.lit(dof).alias("dof"),
        sp.chi2_sf(F.col("chi2"), F.lit(dof)).alias("p_value"),
        v.alias("cramers_v"),
    )


def chi2_uniformity(counts: DataFrame, n_col: str = "n") -> DataFrame:
    """Equal-frequency test over the rows of ``counts``; chi2, dof and p repeat on each row.
    Null when fewer than two buckets."""
    wall = Window.partitionBy()
    n = F.col(n_col).cast("double")
    k = F.count(F.lit(1)).over(wall)
    e = F.sum(n).over(wall) / k
    out = counts.withColumn("_k", k).withColumn("_e", e)
    out = out.withColumn("_chi2", F.sum(F.pow(n - F.col("_e"), 2) / F.col("_e")).over(wall))
    ok = F.col("_k") >= 2
    return out.select(
        *counts.columns,
        F.when(ok, F.col("_chi2")).alias("chi2"),
        F.when(ok, F.col("_k") - 1).cast("int").alias("dof"),
        F.when(ok, sp.chi2_sf(F.col("_chi2"), F.col("_k") - 1)).alias("p_value"),
    )


# --------------------------------------------------------------------------- correlation


def correlation_strength(r: Column) -> Column:
    a = F.abs(r)
    return (
        F.when(r.isNull(), None)
        .when(a < 0.1, "negligible")
        .when(a < 0.3, "weak")
        .when(a < 0.5, "moderate")
        .when(a < 0.7, "strong")
        .otherwise("very_strong")
    )


def _pearson_cols(x: str, y: str) -> list[Column]:
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return [
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp(xd, yd), F.stddev_samp(xd) * F.stddev_samp(yd)).alias("r"),
        F.regr_slope(yd, xd).alias("slope"),
        F.regr_intercept(yd, xd).alias("intercept"),
    ]


def correlation_p(r: Column, n: Column) -> Column:
    n = n.cast("double")
    t = r * F.sqrt(F.try_divide(n - 2.0, 1.0 - r * r))
    return F.when(r.isNull() | (n < 3), None).when(F.abs(r) >= 1.0, 0.0).otherwise(sp.t_two_sided(t, n - 2.0))


def pearson(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """n, r, p_value, slope, intercept (least squares of y on x) per segment."""
    by = _list(by)
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    red = _grp(kept, by).agg(*_pearson_cols(x, y))
    return red.select(*by, "n", "r", correlation_p(F.col("r"), F.col("n")).alias("p_value"), "slope", "intercept")


def spearman(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Pearson correlation of midranks (ties averaged); slope and intercept stay on raw values."""
    by = _list(by)
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = midranks(midranks(kept, by, x, "_rx"), by, y, "_ry")
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    red = _grp(ranked, by).agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp("_rx", "_ry"), F.stddev_samp("_rx") * F.stddev_samp("_ry")).alias("r"),
        F.regr_slope(yd, xd).alias("slope"),
        F.regr_intercept(yd, xd).alias("intercept"),
    )
    return red.select(*by, "n", "r", correlation_p(F.col("r"), F.col("n")).alias("p_value"), "slope", "intercept")


# --------------------------------------------------------------------------- tournaments


def tournament(
    groups: DataFrame,
    pairs: DataFrame,
    strata: Sequence[str],
    alpha: float = ALPHA,
) -> tuple[DataFrame, DataFrame]:
    """Score groups from pairwise results: a significant pair gives its winner 1 point,
    any other tested pair gives 0.5 to each side.  The winner of a pair is the group with
    the higher mean (equal means: the second group).

    ``groups``: strata, idx, group, n, mean, ... ; ``pairs``: strata, a, b, u, p_value.
    Returns (group rows with score and position, pair rows with labels and winner).
    Position orders by score, then mean, both descending.
    """
    strata = _list(strata)
    ga = groups.select(*strata, F.col("idx").alias("a"), F.col("group").alias("group_a"), F.col("mean").alias("mean_a"))
    gb = groups.select(*strata, F.col("idx").alias("b"), F.col("group").alias("group_b"), F.col("mean").alias("mean_b"))
    pr = pairs.join(ga, strata + ["a"]).join(gb, strata + ["b"])
    tested = F.col("p_value").isNotNull()
    sig = tested & (F.col("p_value") < alpha)
    winner = F.when(F.col("mean_a") > F.col("mean_b"), F.col("group_a")).otherwise(F.col("group_b"))
    pr = pr.select(
        *strata,
        "a",
        "b",
        "group_a",
        "group_b",
        "u",
        "p_value",
        F.when(tested, sig).alias("significant"),
        F.when(tested, winner).alias("winner"),
    )
    pts_a = F.when(F.col("significant"), F.when(F.col("winner") == F.col("group_a"), 1.0).otherwise(0.0)).when(
        F.col("significant").isNotNull(), 0.5
    )
    pts_b = F.when(F.col("significant"), F.when(F.col("winner") == F.col("group_b"), 1.0).otherwise(0.0)).when(
        F.col("significant").isNotNull(), 0.5
    )
    pts = pr.select(
        *strata,
        F.explode(F.array(F.struct(F.col("a").alias("idx"), pts_a.alias("pts")), F.struct(F.col("b").alias("idx"), pts_b.alias("pts")))).alias("s"),
    ).select(*strata, "s.idx", "s.pts")
    score = pts.groupBy(*(strata + ["idx"])).agg(F.coalesce(F.sum("pts"), F.lit(0.0)).alias("score"))
    scored = groups.join(score, strata + ["idx"], "left").withColumn("score", F.coalesce(F.col("score"), F.lit(0.0)))
    w = Window.partitionBy(*strata).orderBy(F.desc("score"), F.desc_nulls_last("mean"), F.asc("idx")) if strata else Window.orderBy(
        F.desc("score"), F.desc_nulls_last("mean"), F.asc("idx")
    )
    scored = scored.withColumn("position", F.row_number().over(w).cast("int"))
    return scored, pr


def tiers(position: Column, top: int, middle: int) -> Column:
    """'top' up to ``top``, 'middle' up to ``middle``, else 'bottom'."""
    return F.when(position <= top, "top").when(position <= middle, "middle").otherwise("bottom")
