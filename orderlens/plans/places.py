"""Order value by where buyers live: capital or interior, and rich or poor states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar as cal
from orderlens.operators import inference as inf
from orderlens.operators.facts import ORDER_FACTS_SQL, lookup_side
from orderlens.operators.ranks import join_by
from orderlens.plans.context import workspace
from orderlens.plans.geography import MAX_LOOKUP_ROWS, income_quintiles, order_places, state_key, tag_geography


def capital_interior_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, ticket and freight ratio of capitals and the interior by three-hour slot of the day.

    Slots are ranked by mean ticket within each class.  A Mann-Whitney test of all orders, the same
    on every row, tells whether freight ratios differ.  Cities of states without a capital in the
    lookup count as interior.
    """
    ws = workspace(spark, source_dir)
    facts = ws.facts().where(F.col("order_date").isNotNull())
    tags = tag_geography(facts, order_places(ws.table("orders"), ws.table("customers")), ws.raw("capital_cities"))
    orders = facts.join(tags.select("order_id", F.coalesce("urban_class", F.lit("interior")).alias("urban_class")), "order_id")
    cells = orders.groupBy("urban_class", cal.slot3("order_date").alias("slot3")).agg(
        F.count("*").alias("n_orders"), F.avg("order_ticket").alias("mean_ticket"), F.avg("freight_ratio").alias("mean_freight_ratio")
    )
    sides = orders.withColumn("_g", F.when(F.col("urban_class") == "capital", 0).otherwise(1))
    test = inf.pairwise_mann_whitney(sides, [], "_g", 2, "freight_ratio")
    test = test.select(F.when(F.col("p_value").isNotNull(), F.col("u")).alias("freight_u"), F.col("p_value").alias("freight_p"))
    rank = F.row_number().over(Window.partitionBy("urban_class").orderBy(F.desc("mean_ticket"), "slot3"))
    return join_by(cells.withColumn("ticket_rank", rank), test, [])


def income_category_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket of each category by income level of the buyer's state, and its elasticity.

    The elasticity is the slope of log ticket on log income over the category's orders.
    ``relative_ticket`` compares a cell with all orders of its income level.  Orders from states
    without a known income are left out.
    """
    ws = workspace(spark, source_dir)
    incomes = lookup_side(income_quintiles(ws.raw("state_income")), MAX_LOOKUP_ROWS)
    orders = ws.facts().withColumn("state_key", state_key("customer_state")).join(incomes, "state_key")
    cells = orders.groupBy("product_category", F.col("income_quintile").alias("income_level")).agg(
        F.count("*").alias("n_orders"), F.sum("order_ticket").alias("total")
    )
    slopes = orders.groupBy("product_category").agg(F.regr_slope(F.ln("order_ticket"), F.ln("income")).alias("elasticity"))
    level = Window.partitionBy("income_level")
    mean = F.col("total") / F.col("n_orders")
    cells = cells.withColumn("level_mean", F.sum("total").over(level) / F.sum("n_orders").over(level))
    return join_by(cells, slopes, ["product_category"]).select(
        "product_category", "income_level", "n_orders", mean.alias("mean_ticket"), (mean / F.col("level_mean")).alias("relative_ticket"), "elasticity"
    )


# Reference SQL (DuckDB, raw extracts as views).
INCOME_CATEGORY_ELASTICITY_SQL = ORDER_FACTS_SQL + """
, levels AS (SELECT upper(trim(state)) AS state, income, ntile(5) OVER (ORDER BY income, upper(trim(state)))::INTEGER AS income_level FROM state_income),
placed AS (SELECT f.product_category, f.order_ticket, l.income, l.income_level FROM facts f JOIN levels l ON upper(trim(f.customer_state)) = l.state),
level_means AS (SELECT income_level, avg(order_ticket) AS mean FROM placed GROUP BY 1),
slopes AS (
  SELECT product_category, CASE WHEN count(DISTINCT income) > 1 THEN regr_slope(ln(order_ticket), ln(income)) END AS elasticity FROM placed GROUP BY 1)
SELECT product_category, income_level, count(*)::BIGINT AS n_orders, avg(order_ticket) AS mean_ticket,
       avg(order_ticket) / any_value(m.mean) AS relative_ticket, any_value(s.elasticity) AS elasticity
FROM placed JOIN level_means m USING (income_level) JOIN slopes s USING (product_category) GROUP BY 1, 2
"""
