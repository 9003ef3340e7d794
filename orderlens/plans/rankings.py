"""Pairwise tournaments and seasonal comparisons of order value.

Every unordered pair of groups gets a Mann-Whitney test; a significant pair
gives its winner (the higher mean) one point, any other tested pair half a
point to each side.  All pairs of all strata come out of one aggregate over a
per-value table of group counts, so adding groups adds columns, not jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import calendar as cal
from orderlens.operators import inference as inf
from orderlens.plans.common import fixed_groups, tag_groups, top_groups
from orderlens.plans.context import workspace

VALUE = "order_ticket"


def _stats(kept: DataFrame, strata: list[str], value: str) -> DataFrame:
    v = F.col(value).cast("double")
    return kept.groupBy(*strata, "_g").agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"))


def rank_groups(kept: DataFrame, groups: DataFrame, k: int, value: str, strata: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Tournament of the groups in ``groups`` ((strata, group, idx)); ``kept`` carries ``_g``.

    Returns (one row per group with n, mean, std, score, position;
    one row per pair with u, p_value, significant, winner)."""
    strata = strata or []
    st = _stats(kept, strata, value)
    g = groups.join(st.withColumnRenamed("_g", "idx"), strata + ["idx"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )
    pairs = inf.pairwise_mann_whitney(kept, strata, "_g", k, value)
    scored, pr = inf.tournament(g, pairs, strata)
    pair_table = pr.select(*strata, "group_a", "group_b", "u", "p_value", "significant", "winner")
    return scored, pair_table


def _finish(ws, name: str, scored: DataFrame, pairs: DataFrame, top: int, middle: int) -> DataFrame:
    ws.save_result(f"{name}_pairs", pairs)
    return scored.orderBy("position").select(
        F.col("group").cast("string").alias("group"),
        "n",
        "mean",
        "std",
        "score",
        "position",
        inf.tiers(F.col("position"), top, middle).alias("tier"),
    )


def rank_states(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """Tournament of the k largest states by order ticket; tiers top 1-2, middle 3-6."""
    ws = workspace(spark, source_dir)
    facts = ws.facts()
    groups = top_groups(facts, "customer_state", k)
    scored, pairs = rank_groups(tag_groups(facts, groups, "customer_state"), groups, k, VALUE)
    return _finish(ws, "rank_states", scored, pairs, 2, 6)


def rank_payments(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Tournament of the k most used payment types; tiers top 1, middle 2-3."""
    ws = workspace(spark, source_dir)
    facts = ws.facts().where(F.col("payment_type").isNotNull())
    groups = top_groups(facts, "payment_type", k)
    scored, pairs = rank_groups(tag_groups(facts, groups, "payment_type"), groups, k, VALUE)
    return _finish(ws, "rank_payments", scored, pairs, 1, 3)


def rank_time_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament of the four time slots of the day."""
    ws = workspace(spark, source_dir)
    facts = ws.facts().where(F.col("order_date").isNotNull()).withColumn("time_slot", cal.time_slot("order_date"))
    groups = fixed_groups(spark, cal.TIME_SLOTS)
    scored, pairs = rank_groups(tag_groups(facts, groups, "time_slot"), groups, len(cal.TIME_SLOTS), VALUE)
    return _finish(ws, "rank_time_slots", scored, pairs, 1, 3)


def rank_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament of the five named regions ('Outros' left out), listed by order count."""
    ws = workspace(spark, source_dir)
    facts = ws.facts().withColumn("region", cal.region("customer_state")).where(F.col("region") != cal.OTHER_REGION)
    k = len(cal.REGIONS)
    groups = top_groups(facts, "region", k)
    scored, pairs = rank_groups(tag_groups(facts, groups, "region"), groups, k, VALUE)
    return _finish(ws, "rank_regions", scored, pairs, 1, 3)


def season_freight_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament of the four holiday periods by freight ratio over all orders, no minimum size."""
    ws = workspace(spark, source_dir)
    facts = ws.facts().withColumn("season", cal.season("order_date"))
    groups = fixed_groups(spark, cal.HOLIDAYS)
    scored, pairs = rank_groups(tag_groups(facts, groups, "season"), groups, len(cal.HOLIDAYS), "freight_ratio")
    ws.save_result("season_freight_rank_pairs", pairs)
    return scored.orderBy("position").select(
        F.col("group").alias("period"), "n", "mean", "std", "score", "position"
    )


def season_rank_by_category(spark: SparkSession, source_dir: str, k: int = 6, min_n: int = 20) -> DataFrame:
    """Within each of the k top categories, a tournament of the holiday periods with at least
    ``min_n`` orders; a category with fewer than two such periods gives no rows."""
    facts = workspace(spark, source_dir).facts().withColumn("season", cal.season("order_date"))
    cats = top_groups(facts, "product_category", k).select(F.col("group").alias("stratum"))
    holidays = fixed_groups(spark, cal.HOLIDAYS)
    tagged = tag_groups(facts, holidays, "season").join(
        F.broadcast(cats), F.col("product_category") == F.col("stratum"), "inner"
    )
    sizes = tagged.groupBy("stratum", "_g").agg(F.count(F.lit(1)).alias("_size"))
    qual = sizes.where(F.col("_size") >= min_n)
    enough = qual.groupBy("stratum").agg(F.count(F.lit(1)).alias("_periods")).where(F.col("_periods") >= 2)
    qual = qual.join(enough, "stratum", "left_semi")
    kept = tagged.join(qual.select("stratum", "_g"), ["stratum", "_g"], "left_semi")
    groups = qual.select("stratum", F.col("_g").alias("idx")).join(
        holidays.select("idx", "group"), "idx"
    )
    scored, _ = rank_groups(kept, groups, len(cal.HOLIDAYS), VALUE, strata=["stratum"])
    return scored.select("stratum", F.col("group").alias("period"), "n", "mean", "score", "position")


def versus_baseline(kept: DataFrame, strata: list[str], value: str, min_n: int = 30, present: DataFrame | None = None) -> DataFrame:
    """Each holiday period against 'normal' days within each stratum.

    ``kept`` carries ``_g``: holiday ordinals 0..3 and 4 for normal days.  A
    period is tested when it has at least ``min_n`` rows and the baseline at least one.
    ``present`` lists the strata to report; by default, those that ``kept`` has.
    """
    nh = len(cal.HOLIDAYS)
    base_idx = nh
    v = F.col(value).cast("double")
    st = kept.groupBy(*strata, "_g").agg(F.count(v).alias("n"), F.avg(v).alias("mean"))
    pairs = inf.pairwise_mann_whitney(kept, strata, "_g", nh + 1, value, pairs=[(i, base_idx) for i in range(nh)])
    present = (kept if present is None else present).select(*strata).distinct()
    holidays = fixed_groups(kept.sparkSession, cal.HOLIDAYS)
    grid = present.select(*strata, F.explode(F.array(*[F.lit(i) for i in range(nh)])).alias("_g"))
    hol = grid.join(st, strata + ["_g"], "left")
    base = st.where(F.col("_g") == base_idx).select(*strata, F.col("n").alias("baseline_n"), F.col("mean").alias("baseline_mean"))
    j = hol.join(base, strata, "left").join(
        pairs.select(*strata, F.col("a").alias("_g"), "u", "p_value"), strata + ["_g"], "left"
    ).join(F.broadcast(holidays.select(F.col("idx").alias("_g"), F.col("group").alias("period"))), "_g")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    bn = F.coalesce(F.col("baseline_n"), F.lit(0)).cast("long")
    tested = (n >= min_n) & (bn >= 1)
    return j.select(
        *strata,
        "period",
        n.alias("n"),
        "mean",
        bn.alias("baseline_n"),
        "baseline_mean",
        F.when(tested, F.col("u")).alias("u"),
        F.when(tested, F.col("p_value")).alias("p_value"),
        F.when(tested, "tested").otherwise("too_small").alias("status"),
        F.when(tested, F.when(F.col("p_value") < inf.ALPHA, "***").otherwise("ns")).alias("verdict"),
    )


def _seasonal(facts: DataFrame, spark) -> DataFrame:
    seasons = fixed_groups(spark, cal.ALL_SEASONS)
    return tag_groups(facts.withColumn("season", cal.season("order_date")), seasons, "season")


def season_ticket_by_category(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """In each of the k top categories, each holiday's ticket against normal days."""
    facts = workspace(spark, source_dir).facts()
    cats = top_groups(facts, "product_category", k).select(F.col("group").alias("stratum"))
    kept = _seasonal(facts, spark).join(F.broadcast(cats), F.col("product_category") == F.col("stratum"), "inner")
    return versus_baseline(kept, ["stratum"], VALUE)


def season_freight_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """In each region ('Outros' included), each holiday's freight ratio against normal days."""
    facts = workspace(spark, source_dir).facts().withColumn("stratum", cal.region("customer_state"))
    return versus_baseline(_seasonal(facts, spark), ["stratum"], "freight_ratio", present=facts)
