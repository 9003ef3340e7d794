"""Summary across the analysis result tables: how many tests ran, how many were
significant, and the wins and draws of each group in the tournaments."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import questions as q
from orderlens.plans import rankings as r
from orderlens.plans.context import workspace

ALPHA = 0.05
#: Analyses that run at once.
PARALLEL = 6


def _tests(name: str, df: DataFrame, p_col: str = "p_value") -> DataFrame:
    """One row per distinct test result of an analysis (group rows repeat the same test)."""
    return df.select(F.lit(name).alias("analysis"), F.col(p_col).alias("p_value")).distinct()


def significance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tests run and share significant per analysis, plus wins and draws per tournament group.

    Rows with ``kind`` 'tests' count tests per analysis; rows with ``kind``
    'group' count, for each ranked group, the pairs it won outright and the
    pairs that ended without a significant difference."""
    ws = workspace(spark, source_dir)
    ws.facts()  # built once before the analyses share it
    analyses = [
        q.ticket_by_state, q.ticket_by_payment, q.ticket_by_time_slot, q.ticket_by_region, q.payday_effect, q.weekend_effect,
        q.bundle_effect, q.items_ticket_correlation, q.state_freight_correlation, q.freight_bundle_association,
        q.payment_mix_by_payday, q.basket_size_trend,
    ]
    seasonal = [r.season_ticket_by_category, r.season_freight_by_region]
    rankings = [r.rank_states, r.rank_payments, r.rank_time_slots, r.rank_regions, r.season_freight_rank]

    def part(job) -> DataFrame | None:
        """The p-values of one analysis.  They are written (when the workspace has a folder) before the
        union, so the final plan reads small result tables instead of nesting every analysis."""
        name, result = job.__name__, job(spark, source_dir)
        if job in analyses:
            found = _tests(name, result)
        elif job in seasonal:
            found = result.where(F.col("status") == "tested").select(F.lit(name).alias("analysis"), "p_value")
        else:
            pairs = ws.frames_saved(f"{name}_pairs")
            if pairs is None:
                return None
            found = pairs.where(F.col("p_value").isNotNull()).select(F.lit(name).alias("analysis"), "p_value")
        return ws.save_result(f"significance_part_{name}", found)

    # Most of an analysis is many short jobs, which leave slots idle when run one after the other.
    with ThreadPoolExecutor(max_workers=PARALLEL) as pool:
        parts = [p for p in pool.map(part, [*analyses, *seasonal, *rankings]) if p is not None]
    saved = [(job.__name__, ws.frames_saved(f"{job.__name__}_pairs")) for job in rankings]
    pair_tables = [pairs.select(F.lit(name).alias("analysis"), "*") for name, pairs in saved if pairs is not None]
    tests = parts[0]
    for p in parts[1:]:
        tests = tests.unionByName(p)
    per_analysis = tests.where(F.col("p_value").isNotNull()).groupBy("analysis").agg(
        F.count(F.lit(1)).alias("tests"), F.count_if(F.col("p_value") < ALPHA).alias("significant")
    ).select(
        F.lit("tests").alias("kind"),
        "analysis",
        F.lit(None).cast("string").alias("group"),
        F.col("tests").cast("long"),
        F.col("significant").cast("long"),
        (F.col("significant") / F.col("tests")).alias("share_significant"),
        F.lit(None).cast("long").alias("wins"),
        F.lit(None).cast("long").alias("draws"),
    )
    if not pair_tables:
        return per_analysis
    allp = pair_tables[0]
    for p in pair_tables[1:]:
        allp = allp.unionByName(p)
    sides = allp.where(F.col("significant").isNotNull()).select(
        "analysis",
        F.explode(F.array(F.col("group_a"), F.col("group_b"))).alias("group"),
        "significant",
        "winner",
    )
    per_group = sides.groupBy("analysis", "group").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(F.col("significant")).alias("significant"),
        F.count_if(F.col("significant") & (F.col("winner") == F.col("group"))).alias("wins"),
        F.count_if(~F.col("significant")).alias("draws"),
    ).select(
        F.lit("group").alias("kind"),
        "analysis",
        "group",
        F.col("tests").cast("long"),
        F.col("significant").cast("long"),
        (F.col("significant") / F.col("tests")).alias("share_significant"),
        F.col("wins").cast("long"),
        F.col("draws").cast("long"),
    )
    return per_analysis.unionByName(per_group)
