"""Distribution fitting jobs: per-state fits, goodness of fit, the twenty-sample sweep,
the normality battery, density curves and category profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import special as sp
from orderlens.operators import fitting as fit
from orderlens.operators import normality as nrm
from orderlens.operators import summaries as sm
from orderlens.operators.location_fits import free_location_fits
from orderlens.operators.ranks import _list, join_by, tie_table
from orderlens.plans.common import top_groups
from orderlens.plans.context import Workspace, workspace
from orderlens.plans.profiles import _long_measures

VALUE = "order_ticket"
STATE = "customer_state"
MIN_FIT_N = 101  # fits need more than 100 values


def _state_fits(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    ws = workspace(spark, source_dir)
    facts = ws.facts().where(F.col(STATE).isNotNull())
    fits = ws._derived("state_fits", lambda: fit.fit_all(facts, [STATE], VALUE, MIN_FIT_N))
    return facts, fits


def _family(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _state_fits(spark, source_dir)[1].where(F.col("family") == name)

    job.__name__ = f"fit_{name}"
    job.__doc__ = f"Maximum-likelihood {name} fit of order ticket per state with more than 100 orders."
    return job


fit_normal = _family("normal")
fit_lognormal = _family("lognormal")
fit_exponential = _family("exponential")
fit_gamma = _family("gamma")
fit_weibull = _family("weibull")
fit_beta = _family("beta")
fit_pareto = _family("pareto")
fit_chi2 = _family("chi2")
fit_uniform = _family("uniform")


def _state_goodness(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = workspace(spark, source_dir)
    facts, fits = _state_fits(spark, source_dir)
    return ws._derived("state_fit_goodness", lambda: fit.goodness(facts, [STATE], VALUE, fits))


def fit_information_criteria(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood, AIC and BIC of each fitted family per state."""
    return _state_goodness(spark, source_dir).select(STATE, "family", "n", "k", "loglik", "aic", "bic")


def fit_ks_goodness(spark: SparkSession, source_dir: str) -> DataFrame:
    """KS distance of each state's tickets from each fitted distribution, with asymptotic p."""
    return _state_goodness(spark, source_dir).select(STATE, "family", "n", "d", "p_value", "good")


def rank_fits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted families ranked by AIC within each state."""
    return fit.rank_by_aic(_state_goodness(spark, source_dir), [STATE])


# --------------------------------------------------------------------------- twenty samples


def sweep_samples(facts: DataFrame, k_states: int = 5, k_cats: int = 4) -> DataFrame:
    """Long table (segment_kind, segment, measure, x, order_id): every order in 'overall',
    in its state when among the k largest, in its category when among the k largest;
    measures ticket and freight ratio."""
    states = top_groups(facts, STATE, k_states).select(F.col("group").alias("_st"))
    cats = top_groups(facts, "product_category", k_cats).select(F.col("group").alias("_ct"))
    tagged = facts.join(F.broadcast(states), F.col(STATE) == F.col("_st"), "left").join(
        F.broadcast(cats), F.col("product_category") == F.col("_ct"), "left"
    )
    segs = F.array(
        F.struct(F.lit("overall").alias("segment_kind"), F.lit("all").alias("segment")),
        F.struct(F.lit("state").alias("segment_kind"), F.col("_st").alias("segment")),
        F.struct(F.lit("category").alias("segment_kind"), F.col("_ct").alias("segment")),
    )
    meas = F.array(
        F.struct(F.lit(VALUE).alias("measure"), F.col(VALUE).cast("double").alias("x")),
        F.struct(F.lit("freight_ratio").alias("measure"), F.col("freight_ratio").cast("double").alias("x")),
    )
    return (
        tagged.select("order_id", F.explode(segs).alias("s"), meas.alias("m"))
        .where(F.col("s.segment").isNotNull())
        .select("order_id", "s.segment_kind", "s.segment", F.explode("m").alias("mm"))
        .select("order_id", "segment_kind", "segment", "mm.measure", "mm.x")
        .where(F.col("x").isNotNull())
    )


SWEEP_BY = ["segment_kind", "segment", "measure"]


def distribution_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine families fitted to ticket and freight ratio over twenty samples, ranked by AIC."""
    ws = workspace(spark, source_dir)
    samples = ws._derived("sweep_samples", lambda: sweep_samples(ws.facts()))
    fits = ws._derived("sweep_fits", lambda: fit.fit_all(samples, SWEEP_BY, "x", MIN_FIT_N))
    gof = ws._derived("sweep_goodness", lambda: fit.goodness(samples, SWEEP_BY, "x", fits))
    ranked = fit.rank_by_aic(gof, SWEEP_BY).select(*SWEEP_BY, "family", "rank", "best", "top3")
    out = fits.join(gof.select(*SWEEP_BY, "family", "loglik", "aic", "bic", "d", F.col("p_value").alias("ks_p_value")), SWEEP_BY + ["family"], "left")
    return out.join(ranked, SWEEP_BY + ["family"], "left")


def normality_battery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shapiro-Wilk, Anderson-Darling, KS, Jarque-Bera and D'Agostino side by side for the twenty samples."""
    ws = workspace(spark, source_dir)
    s = ws._derived("sweep_samples", lambda: sweep_samples(ws.facts()))
    cols = [*SWEEP_BY, "test", "n", "statistic", "p_value", "verdict"]
    sw = nrm.shapiro_wilk(s, SWEEP_BY, "x", "order_id").select(*SWEEP_BY, F.lit("shapiro_wilk").alias("test"), "n", F.col("w").alias("statistic"), "p_value", "verdict")
    ad = nrm.anderson_darling(s, SWEEP_BY, "x").select(*SWEEP_BY, F.lit("anderson_darling").alias("test"), "n", F.col("a2").alias("statistic"), "p_value", "verdict")
    ks = nrm.ks_normal(s, SWEEP_BY, "x").select(*SWEEP_BY, F.lit("kolmogorov_smirnov").alias("test"), "n", F.col("d").alias("statistic"), "p_value", "verdict")
    jb = nrm.jarque_bera(s, SWEEP_BY, "x").select(*SWEEP_BY, F.lit("jarque_bera").alias("test"), "n", F.col("jb").alias("statistic"), "p_value", "verdict")
    k2 = nrm.dagostino(s, SWEEP_BY, "x").select(*SWEEP_BY, F.lit("dagostino").alias("test"), "n", F.col("k2").alias("statistic"), "p_value", "verdict")
    out = sw.select(*cols)
    for x in (ad, ks, jb, k2):
        out = out.unionByName(x.select(*cols))
    return out


def density_curves(spark: SparkSession, source_dir: str, points: int = 1000, top: int = 3) -> DataFrame:
    """Densities of the top three fitted families per sample on ``points`` points from min to max."""
    sweep = distribution_sweep(spark, source_dir).where((F.col("rank") <= top) & (F.col("status") == "ok"))
    ws = workspace(spark, source_dir)
    s = ws._derived("sweep_samples", lambda: sweep_samples(ws.facts()))
    rng = s.groupBy(*SWEEP_BY).agg(F.min("x").alias("_min"), F.max("x").alias("_max"))
    j = fit._with_constants(sweep.join(rng, SWEEP_BY))
    grid = j.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = F.col("_min") + (F.col("point") - 1) * (F.col("_max") - F.col("_min")) / (points - 1)
    grid = grid.withColumn("x", x)
    logpdf, _ = fit._family_exprs(F.col("x"))
    return grid.select(*SWEEP_BY, "family", "rank", F.col("point").cast("int"), "x", F.exp(logpdf).alias("density"))


# --------------------------------------------------------------------------- least-squares CDF fit

SSE_FAMILIES = ["normal", "lognormal", "exponential", "gamma", "weibull"]


def _located(value: str) -> tuple[Column, Column]:
    """(log-density, CDF) at ``value`` of fits with a location of their own."""
    x = F.col(value).cast("double")
    return fit._family_exprs(F.when(F.col("family") == "normal", x).otherwise(x - F.col("loc")))


def sse_fits(df: DataFrame, by, value: str) -> DataFrame:
    """Sum over sorted values of (i/n - F(x_i))^2 for SSE_FAMILIES, each fitted by maximum likelihood
    with a free location; the best family has the least sum (first in that order on ties).

    Tied values share F, so each block of t values after B smaller ones adds the sum over
    i = B+1..B+t of (i/n - F)^2 in closed form.  Segments of equal values have no fit."""
    by = _list(by)
    stats = fit.sufficient_stats(df, by, value).where(F.col("max") > F.col("min"))
    closed = F.inline(
        F.array(
            F.struct(F.lit("normal").alias("family"), F.col("mean").alias("loc"), F.col("std_pop").alias("scale")),
            F.struct(F.lit("exponential").alias("family"), F.col("min").alias("loc"), (F.col("mean") - F.col("min")).alias("scale")),
        )
    )
    fits = stats.select(*by, closed).unionByName(free_location_fits(df, by, value), allowMissingColumns=True)
    fits = fit._with_constants(fits.withColumn("shape2", F.lit(None).cast("double")))
    ties = tie_table(df, by, value)
    tot = (ties.groupBy(*by) if by else ties.groupBy()).agg(F.sum("cnt").alias("_n"))
    j = join_by(join_by(ties, tot, by), fits, by).withColumn("_F", _located(value)[1])
    n, b, t = F.col("_n").cast("double"), F.col("cnt_below").cast("double"), F.col("cnt").cast("double")

    def s2(m):
        return m * (m + 1) * (2 * m + 1) / 6.0

    sum_i = t * (2 * b + t + 1) / 2.0
    sum_i2 = s2(b + t) - s2(b)
    block = sum_i2 / (n * n) - 2 * F.col("_F") * sum_i / n + t * F.col("_F") * F.col("_F")
    red = j.groupBy(*by, "family").agg(F.sum(block).alias("sse"), *(F.first(c).alias(c) for c in ("shape1", "loc", "scale")))
    order = F.array_position(F.array(*map(F.lit, SSE_FAMILIES)), F.col("family"))
    w = Window.partitionBy(*by).orderBy("sse", order) if by else Window.orderBy("sse", order)
    return red.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("best", F.col("rank") == 1)


def best_fit_sse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category of the all-status facts: the family with the least squared CDF gap for order ticket."""
    fa = workspace(spark, source_dir).facts_all()
    return sse_fits(fa, ["product_category"], VALUE).orderBy("product_category", "rank")


CATEGORY_BY = ["product_category", "measure"]


def _top_category_measures(ws: Workspace, k: int, min_n: int = 0) -> DataFrame:
    """(product_category, measure, x) of the ``k`` largest categories of the all-status facts."""
    fa = ws.facts_all()
    cats = top_groups(fa, "product_category", k).where(F.col("n_rows") >= min_n).select(F.col("group").alias("product_category"))
    return _long_measures(fa.join(F.broadcast(cats), "product_category", "left_semi"), ["product_category"])


def fitted_curves(df: DataFrame, by: list[str], value: str, fits: DataFrame, points: int = 100) -> DataFrame:
    """Kernel, normal and best-fit densities of each segment on ``points`` points from its least to its
    greatest value.  ``fits`` are those of sse_fits()."""
    grid = sm.kde(df, by, value, points, margin=0).withColumnRenamed("density", "kde_density")
    moments = df.groupBy(*by).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_std"))
    best = fit._with_constants(fits.where("best").withColumn("shape2", F.lit(None).cast("double")))
    normal = sp.norm_pdf((F.col("x") - F.col("_mean")) / F.col("_std")) / F.col("_std")
    return grid.join(moments, by).join(best, by).select(
        *by, "point", "x", "kde_density", normal.alias("normal_density"),
        F.col("family").alias("best_family"), F.exp(_located("x")[0]).alias("best_density"), "sse",
    )


def category_density_curves(spark: SparkSession, source_dir: str, k: int = 8, min_n: int = 50) -> DataFrame:
    """Density, normal and best-fit curves of ticket, freight ratio and item count for the largest
    categories with at least ``min_n`` orders, to lay over their histograms."""
    long = _top_category_measures(workspace(spark, source_dir), k, min_n)
    return fitted_curves(long, CATEGORY_BY, "x", sse_fits(long, CATEGORY_BY, "x"))


def category_profiles(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """For the top categories of the all-status facts: descriptive statistics, Anderson-Darling
    decisions and the best least-squares fit of ticket, freight ratio and item count.
    Histograms and density curves are written as result tables beside it."""
    ws = workspace(spark, source_dir)
    long, by = _top_category_measures(ws, k), CATEGORY_BY
    desc = sm.describe(long, by, "x")
    ad = nrm.anderson_darling(long, by, "x").select(*by, "a2", "reject_15", "reject_10", "reject_5", "reject_2_5", "reject_1")
    fits = ws.save_result("category_profiles_fits", sse_fits(long, by, "x"))
    best = fits.where(F.col("best")).select(*by, F.col("family").alias("best_fit"), F.col("sse").alias("best_fit_sse"))
    ws.save_result("category_profiles_histogram", sm.histogram(long, by, "x", 50))
    ws.save_result("category_profiles_curves", fitted_curves(long, by, "x", fits))
    return desc.join(ad, by, "left").join(best, by, "left")
