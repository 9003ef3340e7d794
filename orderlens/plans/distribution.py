"""Per-state distribution jobs: normality tests, ranks, positions and chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import facts as facts_ops
from orderlens.operators import normality as nrm
from orderlens.operators import summaries as sm
from orderlens.operators.ranks import midranks
from orderlens.plans.context import workspace

VALUE = "order_ticket"
STATE = "customer_state"


def _facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return workspace(spark, source_dir).facts().where(F.col(STATE).isNotNull() & F.col(VALUE).isNotNull())


def shapiro_wilk_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shapiro-Wilk W and p of order ticket per state, on at most 5,000 orders per state."""
    return nrm.shapiro_wilk(_facts(spark, source_dir), [STATE], VALUE, "order_id")


def anderson_darling_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anderson-Darling A2, p approximation and reject decisions at five levels per state."""
    return nrm.anderson_darling(_facts(spark, source_dir), [STATE], VALUE)


def ks_normal_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """KS distance of standardised ticket from N(0, 1) per state, with asymptotic p."""
    return nrm.ks_normal(_facts(spark, source_dir), [STATE], VALUE)


def jarque_bera_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jarque-Bera test of ticket per state."""
    return nrm.jarque_bera(_facts(spark, source_dir), [STATE], VALUE)


def dagostino_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """D'Agostino-Pearson K2 of ticket per state (n >= 8, non-zero variance)."""
    return nrm.dagostino(_facts(spark, source_dir), [STATE], VALUE)


def normality_gate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether ticket is normal per state: Shapiro-Wilk, falling back to D'Agostino."""
    return nrm.normality_gate(_facts(spark, source_dir), [STATE], VALUE, "order_id")


def ticket_midranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average rank of each order's ticket among all delivered orders."""
    facts = workspace(spark, source_dir).facts().where(F.col(VALUE).isNotNull()).select("order_id", VALUE)
    return midranks(facts, [], VALUE).select("order_id", VALUE, "midrank")


def ticket_ecdf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empirical distribution height of each order's ticket within its state."""
    return sm.ecdf(_facts(spark, source_dir), [STATE], VALUE, "order_id").select(
        STATE, "order_id", VALUE, "position", "height"
    )


def ticket_histogram(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ticket per state, empty bins kept."""
    return sm.histogram(_facts(spark, source_dir), [STATE], VALUE, bins)


def ticket_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of ticket per state."""
    return sm.box_stats(_facts(spark, source_dir), [STATE], VALUE)


def ticket_qq_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normal probability plot points of ticket per state with the fitted line."""
    return sm.qq_points(_facts(spark, source_dir), [STATE], VALUE, "order_id")


def ticket_kde(spark: SparkSession, source_dir: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of ticket per category (all-status facts) on a 1,000-point grid."""
    fa = workspace(spark, source_dir).facts_all()
    return sm.kde(fa, "product_category", VALUE, points)


TICKET_MIDRANKS_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT order_id, order_ticket,
       (rank() OVER (ORDER BY order_ticket) - 1 + (count(*) OVER (PARTITION BY order_ticket) + 1) / 2.0)::DOUBLE AS midrank
FROM facts WHERE order_ticket IS NOT NULL
"""

TICKET_HISTOGRAM_SQL = facts_ops.ORDER_FACTS_SQL + """
, st AS (
  SELECT customer_state, min(order_ticket) AS mn, max(order_ticket) AS mx, count(*) AS total,
         (max(order_ticket) - min(order_ticket)) / 30 AS w
  FROM facts WHERE customer_state IS NOT NULL AND order_ticket IS NOT NULL GROUP BY customer_state),
grid AS (SELECT st.*, r.b FROM st CROSS JOIN range(1, 31) AS r(b))
SELECT g.customer_state, g.b::INTEGER AS bin, g.mn + (g.b - 1) * g.w AS lo,
       CASE WHEN g.b = 30 OR g.w = 0 THEN g.mx ELSE g.mn + g.b * g.w END AS hi,
       count(f.order_ticket)::BIGINT AS n,
       CASE WHEN g.w > 0 THEN count(f.order_ticket) / (g.total * g.w) END AS density
FROM grid g
LEFT JOIN facts f ON f.customer_state = g.customer_state AND (
  (g.w = 0 AND g.b = 1)
  OR (g.w > 0 AND f.order_ticket >= g.mn + (g.b - 1) * g.w AND (g.b = 30 OR f.order_ticket < g.mn + g.b * g.w)))
GROUP BY g.customer_state, g.b, g.mn, g.mx, g.w, g.total
"""

TICKET_BOX_STATS_SQL = facts_ops.ORDER_FACTS_SQL + """
, q AS (
  SELECT customer_state, count(*)::BIGINT AS n, quantile_cont(order_ticket, 0.25) AS q1,
         quantile_cont(order_ticket, 0.5) AS median, quantile_cont(order_ticket, 0.75) AS q3
  FROM facts WHERE customer_state IS NOT NULL AND order_ticket IS NOT NULL GROUP BY customer_state)
SELECT q.customer_state, q.n, q.q1, q.median, q.q3,
       min(f.order_ticket) FILTER (WHERE f.order_ticket >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(f.order_ticket) FILTER (WHERE f.order_ticket <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE f.order_ticket < q.q1 - 1.5 * (q.q3 - q.q1)
                        OR f.order_ticket > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS n_outliers
FROM q JOIN facts f USING (customer_state)
GROUP BY q.customer_state, q.n, q.q1, q.median, q.q3
"""

JARQUE_BERA_BY_STATE_SQL = facts_ops.ORDER_FACTS_SQL + """
, xs AS (
  SELECT customer_state, order_ticket::DOUBLE AS x, avg(order_ticket::DOUBLE) OVER (PARTITION BY customer_state) AS mu
  FROM facts WHERE customer_state IS NOT NULL AND order_ticket IS NOT NULL),
m AS (
  SELECT customer_state, count(*) AS n, avg((x - mu) ^ 2) AS m2, avg((x - mu) ^ 3) AS m3, avg((x - mu) ^ 4) AS m4
  FROM xs GROUP BY customer_state),
jb AS (
  SELECT customer_state, n,
         CASE WHEN m2 > 0 THEN n / 6.0 * ((m3 / m2 ^ 1.5) ^ 2 + (m4 / m2 ^ 2 - 3) ^ 2 / 4) END AS jb
  FROM m)
SELECT customer_state, n::BIGINT AS n, jb, exp(-jb / 2) AS p_value,
       CASE WHEN jb IS NULL THEN NULL WHEN exp(-jb / 2) > 0.05 THEN 'normal' ELSE 'not_normal' END AS verdict
FROM jb
"""
