"""Does order value differ between groups?  Group comparisons on the order facts.

Each job reads one source folder (through the shared workspace), keeps the
groups it compares, and returns one row per group with n, mean, std and
median plus the test result.  Group comparisons follow one rule: a normality
gate on the pooled values chooses one-way ANOVA (normal) or Kruskal-Wallis;
two-sample questions use Mann-Whitney, or a pooled t test when each sample
passes the gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import calendar as cal
from orderlens.operators import facts as facts_ops
from orderlens.operators import inference as inf
from orderlens.operators import normality as nrm
from orderlens.operators.ranks import quantiles
from orderlens.operators.summaries import box_stats
from orderlens.plans.common import fixed_groups, one_row_join, tag_groups, top_groups
from orderlens.plans.context import workspace

VALUE = "order_ticket"
ID = "order_id"


# --------------------------------------------------------------------------- k groups


def compare_k_groups(kept: DataFrame, groups: DataFrame, k: int, value: str = VALUE, id_col: str = ID, gate: bool = True) -> DataFrame:
    """Summaries per group and one k-sample test.

    ``kept`` carries the group ordinal ``_g``; ``groups`` is (group, idx).
    With ``gate`` the pooled values go through the normality gate, which picks
    ANOVA or Kruskal-Wallis; without it Kruskal-Wallis is always used.
    """
    summ = inf.group_summary(kept, ["_g"], value)
    kw = inf.kruskal_wallis(kept, [], "_g", k, value).select(F.col("h"), F.col("p_value").alias("_p_kw"))
    if gate:
        g = nrm.normality_gate(kept, [], value, id_col).select("is_normal")
        an = inf.anova(kept, [], "_g", value).select("f", F.col("p_value").alias("_p_an"))
        one = one_row_join(one_row_join(kw, an), g)
        normal = F.col("is_normal")
    else:
        one = kw
        normal = F.lit(False)
    res = groups.join(summ, groups.idx == summ._g, "left")
    res = one_row_join(res, one)
    test = F.when(normal, "anova").otherwise("kruskal")
    stat = F.when(normal, F.col("f")).otherwise(F.col("h")) if gate else F.col("h")
    p = F.when(normal, F.col("_p_an")).otherwise(F.col("_p_kw")) if gate else F.col("_p_kw")
    return res.select(
        F.col("group").cast("string").alias("group"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean",
        "std",
        "median",
        test.alias("test"),
        stat.alias("statistic"),
        p.alias("p_value"),
        (p < inf.ALPHA).alias("significant"),
    )


def ticket_by_state(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """Does order ticket differ across the k customer states with most orders?"""
    ws = workspace(spark, source_dir)
    facts = ws.facts()
    groups = top_groups(facts, "customer_state", k)
    kept = tag_groups(facts, groups, "customer_state")
    result = compare_k_groups(kept, groups, k)
    box = box_stats(kept.withColumn("group", F.col("customer_state")), ["group"], VALUE)
    ws.save_result("ticket_by_state_box", box)
    return ws.save_result("ticket_by_state", result)


def ticket_by_payment(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Does order ticket differ across the k most used payment types?"""
    facts = workspace(spark, source_dir).facts().where(F.col("payment_type").isNotNull())
    groups = top_groups(facts, "payment_type", k)
    return compare_k_groups(tag_groups(facts, groups, "payment_type"), groups, k)


def ticket_by_time_slot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Does order ticket differ across the four time slots of the day?"""
    facts = workspace(spark, source_dir).facts().where(F.col("order_date").isNotNull())
    facts = facts.withColumn("time_slot", cal.time_slot("order_date"))
    groups = fixed_groups(spark, cal.TIME_SLOTS)
    return compare_k_groups(tag_groups(facts, groups, "time_slot"), groups, len(cal.TIME_SLOTS))


def ticket_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Does order ticket differ across regions ('Outros' included)?  Kruskal-Wallis, no gate."""
    facts = workspace(spark, source_dir).facts().withColumn("region", cal.region("customer_state"))
    labels = list(cal.REGIONS) + [cal.OTHER_REGION]
    present = facts.select("region").distinct()
    groups = fixed_groups(spark, labels).join(present, F.col("group") == F.col("region"), "left_semi")
    return compare_k_groups(tag_groups(facts, groups, "region"), groups, len(labels), gate=False)


def kruskal_wallis_states(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """Kruskal-Wallis H of order ticket across the k largest states."""
    facts = workspace(spark, source_dir).facts()
    groups = top_groups(facts, "customer_state", k)
    return inf.kruskal_wallis(tag_groups(facts, groups, "customer_state"), [], "_g", k, VALUE)


def anova_states(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """One-way ANOVA of order ticket across the k largest states."""
    facts = workspace(spark, source_dir).facts()
    groups = top_groups(facts, "customer_state", k)
    return inf.anova(tag_groups(facts, groups, "customer_state"), [], "_g", VALUE)


# --------------------------------------------------------------------------- two samples


def compare_two(kept: DataFrame, labels: tuple[str, str], value: str, id_col: str = ID, allow_t: bool = False) -> DataFrame:
    """Two-sample comparison; ``_g`` is 0 for the first sample and 1 for the second.

    Mann-Whitney U of the first sample, or with ``allow_t`` a pooled t test when
    each sample passes the normality gate.  ``direction`` compares the first
    sample's mean with the second's.
    """
    spark = kept.sparkSession
    groups = fixed_groups(spark, list(labels))
    summ = inf.group_summary(kept, ["_g"], value)
    var = kept.groupBy("_g").agg(F.var_samp(F.col(value).cast("double")).alias("_var"))
    mw = inf.pairwise_mann_whitney(kept, [], "_g", 2, value).select("u", F.col("p_value").alias("_p_mw"))
    stats = summ.join(var, "_g")
    a = stats.where(F.col("_g") == 0).select(F.col("n").alias("_na"), F.col("mean").alias("_ma"), F.col("_var").alias("_va"))
    b = stats.where(F.col("_g") == 1).select(F.col("n").alias("_nb"), F.col("mean").alias("_mb"), F.col("_var").alias("_vb"))
    one = one_row_join(one_row_join(mw, a), b)
    if allow_t:
        gate = nrm.normality_gate(kept, ["_g"], value, id_col).agg(
            (F.count_if(F.col("is_normal")) == 2).alias("_both_normal")
        )
        one = one_row_join(one, gate)
        use_t = F.coalesce(F.col("_both_normal"), F.lit(False))
    else:
        use_t = F.lit(False)
    t, p_t = inf.pooled_t_test(F.col("_na"), F.col("_ma"), F.col("_va"), F.col("_nb"), F.col("_mb"), F.col("_vb"))
    res = one_row_join(groups.join(summ, groups.idx == summ._g, "left"), one)
    p = F.when(use_t, p_t).otherwise(F.col("_p_mw"))
    return res.orderBy("idx").select(
        "group",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean",
        "std",
        "median",
        F.when(use_t, "t_test").otherwise("mann_whitney").alias("test"),
        F.when(use_t, t).otherwise(F.col("u")).alias("statistic"),
        p.alias("p_value"),
        (p < inf.ALPHA).alias("significant"),
        inf.direction(F.col("_ma"), F.col("_mb")).alias("direction"),
    )


def payday_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket on calendar days 5-9 ('payday', first sample) against other days."""
    facts = workspace(spark, source_dir).facts().where(F.col("order_date").isNotNull())
    kept = facts.withColumn("_g", 1 - cal.post_salary("order_date"))
    return compare_two(kept, ("payday", "other"), VALUE, allow_t=True)


def weekend_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket on Saturday and Sunday ('weekend', first sample) against weekdays, by Mann-Whitney."""
    facts = workspace(spark, source_dir).facts().where(F.col("order_date").isNotNull())
    kept = facts.withColumn("_g", 1 - cal.is_weekend("order_date"))
    return compare_two(kept, ("weekend", "weekday"), VALUE)


def bundle_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket per item of multi-item orders ('multiple', first sample) against single-item orders."""
    facts = workspace(spark, source_dir).facts()
    kept = facts.withColumn("_value", F.col(VALUE) / F.col("n_items")).withColumn(
        "_g", F.when(F.col("n_items") > 1, 0).otherwise(1)
    )
    return compare_two(kept, ("multiple", "single"), "_value")


# --------------------------------------------------------------------------- correlation


def _correlate(df: DataFrame, x: str, y: str, id_col: str) -> DataFrame:
    """Pearson when both columns pass the normality gate, else Spearman; line of y on x."""
    gx = nrm.normality_gate(df, [], x, id_col).select(F.col("is_normal").alias("_nx"))
    gy = nrm.normality_gate(df, [], y, id_col).select(F.col("is_normal").alias("_ny"))
    pe = inf.pearson(df, [], x, y)
    spm = inf.spearman(df, [], x, y).select(F.col("r").alias("_rs"), F.col("p_value").alias("_ps"))
    one = one_row_join(one_row_join(one_row_join(pe, spm), gx), gy)
    both = F.coalesce(F.col("_nx") & F.col("_ny"), F.lit(False))
    r = F.when(both, F.col("r")).otherwise(F.col("_rs"))
    p = F.when(both, F.col("p_value")).otherwise(F.col("_ps"))
    return one.select(
        F.col("n").cast("long").alias("n"),
        F.when(both, "pearson").otherwise("spearman").alias("method"),
        r.alias("r"),
        p.alias("p_value"),
        inf.correlation_strength(r).alias("strength"),
        F.when(r.isNull(), None).when(r > 0, "positive").otherwise("negative").alias("sign"),
        "slope",
        "intercept",
    )


def trimmed_facts(spark: SparkSession, source_dir: str, max_items: int = 10, max_ticket: float = 1000) -> DataFrame:
    facts = workspace(spark, source_dir).facts()
    return facts.where((F.col("n_items") <= max_items) & (F.col(VALUE) <= max_ticket))


def items_ticket_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item count against ticket after trimming outliers."""
    kept = trimmed_facts(spark, source_dir).withColumn("_x", F.col("n_items").cast("double"))
    return _correlate(kept, "_x", VALUE, ID)


def items_ticket_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per (item count, ticket) point after trimming, with the least-squares trend value."""
    kept = trimmed_facts(spark, source_dir)
    line = inf.pearson(kept.withColumn("_x", F.col("n_items").cast("double")), [], "_x", VALUE).select("slope", "intercept")
    pts = kept.groupBy("n_items", VALUE).agg(F.count(F.lit(1)).alias("n"))
    return one_row_join(pts, line).select(
        "n_items", VALUE, "n", (F.col("intercept") + F.col("slope") * F.col("n_items")).alias("trend")
    )


def state_means(spark: SparkSession, source_dir: str, min_n: int = 100) -> DataFrame:
    """Mean ticket and freight ratio per state with at least ``min_n`` orders, rounded half-even to 4 places."""
    facts = workspace(spark, source_dir).facts().where(F.col("customer_state").isNotNull())
    g = facts.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.bround(F.avg(VALUE), 4).alias("mean_ticket"),
        F.bround(F.avg("freight_ratio"), 4).alias("mean_freight_ratio"),
    ).where(F.col("n") >= min_n)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("mean_ticket"), F.asc("customer_state"))
    return g.withColumn("position", F.row_number().over(w).cast("int"))


def state_freight_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Across states: mean freight ratio (x) against mean ticket (y)."""
    pts = state_means(spark, source_dir)
    return _correlate(pts, "mean_freight_ratio", "mean_ticket", "customer_state").drop("sign")


def basket_size_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spearman correlation of item count with ticket per item."""
    facts = workspace(spark, source_dir).facts()
    kept = facts.select(F.col("n_items").cast("double").alias("x"), (F.col(VALUE) / F.col("n_items")).alias("y"))
    return inf.spearman(kept, [], "x", "y").select("n", "r", "p_value")


# --------------------------------------------------------------------------- association


def freight_bundle_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """High freight (above the 0.75 quantile) against multi-item orders, with Yates' correction."""
    facts = workspace(spark, source_dir).facts()
    q = quantiles(facts, [], "freight_value", {"q": 0.75}).select("q")
    flagged = one_row_join(facts, q).select(
        (F.col("freight_value") > F.col("q")).cast("int").alias("high_freight"),
        (F.col("n_items") > 1).cast("int").alias("multiple"),
    ).where(F.col("high_freight").isNotNull())
    counts = flagged.groupBy("high_freight", "multiple").agg(F.count(F.lit(1)).alias("observed"))
    res = inf.chi2_independence(counts, "high_freight", "multiple", [0, 1], [0, 1], yates=True)
    return res.select("high_freight", "multiple", "observed", "expected", "chi2", "p_value", "cramers_v")


def payment_mix_by_payday(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Payment-type mix on days 5-9 against other days: a 2 x k independence test."""
    facts = workspace(spark, source_dir).facts().where(F.col("order_date").isNotNull() & F.col("payment_type").isNotNull())
    groups = top_groups(facts, "payment_type", k)
    kept = tag_groups(facts, groups, "payment_type").withColumn("payday", cal.post_salary("order_date"))
    counts = kept.groupBy("payday", "_g").agg(F.count(F.lit(1)).alias("observed"))
    res = inf.chi2_independence(counts, "payday", "_g", [0, 1], list(range(k)), yates=False)
    labelled = res.join(F.broadcast(groups.select(F.col("idx").alias("_g"), F.col("group").alias("payment_type"))), "_g")
    return labelled.select("payday", "payment_type", "observed", "expected", "chi2", "p_value", "cramers_v")


def basket_size_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, share, mean ticket and mean ticket per item by basket size 1..5 and 6+."""
    facts = workspace(spark, source_dir).facts()
    size = F.when(F.col("n_items") >= 6, "6+").otherwise(F.col("n_items").cast("string"))
    g = facts.groupBy(size.alias("size")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(VALUE).alias("mean_ticket"),
        F.avg(F.col(VALUE) / F.col("n_items")).alias("mean_ticket_per_item"),
    )
    total = facts.agg(F.count(F.lit(1)).alias("_total"))
    return one_row_join(g, total).select(
        "size", "n_orders", (F.col("n_orders") / F.col("_total")).alias("share"), "mean_ticket", "mean_ticket_per_item"
    )


# Reference SQL (DuckDB, raw extracts as views) of the deterministic questions above.
BASKET_SIZE_PROFILE_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT CASE WHEN n_items >= 6 THEN '6+' ELSE n_items::VARCHAR END AS size, count(*)::BIGINT AS n_orders,
       count(*) / (SELECT count(*) FROM facts) AS share, avg(order_ticket) AS mean_ticket,
       avg(order_ticket / n_items) AS mean_ticket_per_item
FROM facts GROUP BY 1
"""

STATE_MEANS_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT customer_state, n, mean_ticket, mean_freight_ratio,
       row_number() OVER (ORDER BY mean_ticket DESC, customer_state)::INTEGER AS position
FROM (SELECT customer_state, count(*)::BIGINT AS n, round_even(avg(order_ticket), 4) AS mean_ticket,
             round_even(avg(freight_ratio), 4) AS mean_freight_ratio
      FROM facts WHERE customer_state IS NOT NULL GROUP BY customer_state HAVING count(*) >= 100)
"""

ITEMS_TICKET_SCATTER_SQL = facts_ops.ORDER_FACTS_SQL + """
, trimmed AS (SELECT n_items, order_ticket FROM facts WHERE n_items <= 10 AND order_ticket <= 1000),
line AS (SELECT regr_slope(order_ticket, n_items::DOUBLE) AS slope, regr_intercept(order_ticket, n_items::DOUBLE) AS intercept
         FROM trimmed)
SELECT n_items, order_ticket, count(*)::BIGINT AS n, any_value(intercept) + any_value(slope) * n_items AS trend
FROM trimmed CROSS JOIN line GROUP BY n_items, order_ticket
"""
