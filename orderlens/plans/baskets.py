"""Categories: which are bought together, and which surge before holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar as cal
from orderlens.operators.facts import ORDER_FACTS_SQL
from orderlens.operators.ranks import join_by
from orderlens.plans.context import workspace

LEAST_ORDERS = 30


def category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support, confidence and lift of every pair of categories found in one order.

    Pairs are made within an order's set of categories, which is never larger than its items.
    """
    items = workspace(spark, source_dir).surviving_items()
    baskets = items.groupBy("order_id").agg(F.array_sort(F.collect_set("category_english")).alias("basket"))
    single = baskets.select(F.explode("basket").alias("category")).groupBy("category").agg(F.count("*").alias("n"))
    larger = lambda a: F.transform(F.filter("basket", lambda b: b > a), lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))
    pairs = baskets.select(F.inline(F.flatten(F.transform("basket", larger)))).groupBy("category_a", "category_b").agg(F.count("*").alias("n_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("category").alias(f"category_{side}"), F.col("n").alias(f"n_{side}")), f"category_{side}")
    n, confidence = F.col("n_orders"), F.col("n_orders") / F.col("n_a")
    return join_by(pairs, baskets.agg(F.count("*").alias("all")), []).select(
        "category_a", "category_b", "n_orders", (n / F.col("all")).alias("support"), confidence.alias("confidence_ab"),
        (n / F.col("n_b")).alias("confidence_ba"), (confidence / (F.col("n_b") / F.col("all"))).alias("lift"),
    )


def holiday_category_surge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of orders in each holiday season, compared with its share on normal days.

    Orders are counted by category and season first; all that follows works on these counts.
    """
    orders = workspace(spark, source_dir).facts().where(F.col("order_date").isNotNull())
    in_season = [F.count_if(F.col("season") == s).alias(s) for s in cal.ALL_SEASONS]
    counts = orders.withColumn("season", cal.season("order_date")).groupBy("product_category").agg(*in_season)
    totals = counts.agg(*(F.sum(s).alias(f"all_{s}") for s in cal.ALL_SEASONS))
    holidays = F.array(*(F.struct(F.lit(s).alias("season"), F.col(s).alias("n_orders"), F.col(f"all_{s}").alias("all")) for s in cal.HOLIDAYS))
    normal = F.try_divide(F.col(cal.NORMAL_SEASON), F.col(f"all_{cal.NORMAL_SEASON}")).alias("normal_share")
    rows = join_by(counts, totals, []).select("product_category", normal, F.inline(holidays))
    rows = rows.withColumn("share", F.try_divide("n_orders", "all")).withColumn("surge", F.try_divide("share", "normal_share"))
    ranked = (F.col("n_orders") >= LEAST_ORDERS) & F.col("surge").isNotNull()
    order = Window.partitionBy("season", ranked).orderBy(F.desc("surge"), "product_category")
    return rows.select(
        "product_category", "season", "n_orders", "share", "normal_share", "surge", F.when(ranked, F.row_number().over(order)).alias("surge_rank")
    )


# Reference SQL (DuckDB, raw extracts as views) of the reports above.
CATEGORY_AFFINITY_SQL = ORDER_FACTS_SQL + """
, baskets AS (SELECT DISTINCT order_id, category FROM kept),
single AS (SELECT category, count(*) AS n FROM baskets GROUP BY category),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*)::BIGINT AS n_orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, n_orders, n_orders / total.n AS support, n_orders / a.n AS confidence_ab, n_orders / b.n AS confidence_ba,
       (n_orders / a.n) / (b.n / total.n) AS lift
FROM pairs JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b, total
"""

_SEASON_SQL = (
    "CASE " + " ".join(f"WHEN md BETWEEN {lo[0] * 100 + lo[1]} AND {hi[0] * 100 + hi[1]} THEN '{name}'" for name, lo, hi in cal.SEASONS)
    + f" ELSE '{cal.NORMAL_SEASON}' END"
)

HOLIDAY_CATEGORY_SURGE_SQL = ORDER_FACTS_SQL + f"""
, placed AS (
  SELECT product_category, {_SEASON_SQL} AS season
  FROM (SELECT product_category, month(order_date) * 100 + day(order_date) AS md FROM facts WHERE order_date IS NOT NULL)),
cells AS (
  SELECT c.product_category, s.season, count(p.season)::BIGINT AS n_orders
  FROM (SELECT DISTINCT product_category FROM placed) c CROSS JOIN (SELECT unnest({[*cal.ALL_SEASONS]}) AS season) s
  LEFT JOIN placed p ON p.product_category = c.product_category AND p.season = s.season GROUP BY 1, 2),
shares AS (SELECT *, n_orders / nullif(sum(n_orders) OVER (PARTITION BY season), 0) AS share FROM cells),
surges AS (
  SELECT h.product_category, h.season, h.n_orders, h.share, n.share AS normal_share, h.share / nullif(n.share, 0) AS surge
  FROM shares h JOIN shares n ON n.product_category = h.product_category AND n.season = '{cal.NORMAL_SEASON}'
  WHERE h.season <> '{cal.NORMAL_SEASON}')
SELECT *, CASE WHEN n_orders >= 30 AND surge IS NOT NULL THEN
         row_number() OVER (PARTITION BY season, n_orders >= 30 AND surge IS NOT NULL ORDER BY surge DESC, product_category) END::INTEGER AS surge_rank
FROM surges
"""
