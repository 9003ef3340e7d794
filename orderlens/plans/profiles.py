"""Descriptive jobs: fact tables, segment profiles, frequencies and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar as cal
from orderlens.operators import facts as facts_ops
from orderlens.operators import inference as inf
from orderlens.operators import normality as nrm
from orderlens.operators.ranks import join_by, quantiles
from orderlens.operators.summaries import describe
from orderlens.plans.common import one_row_join, tag_groups, top_groups
from orderlens.plans.context import workspace
from orderlens.plans.loading import LOADED_TABLES_SQL

VALUE = "order_ticket"
MEASURES = ["order_ticket", "freight_ratio", "n_items"]


# --------------------------------------------------------------------------- fact tables


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivered order: ticket, freight, items, main category, state, time, payments."""
    return workspace(spark, source_dir).facts()


def order_facts_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category-profile facts over items of any order status, filtered after the roll-up."""
    return workspace(spark, source_dir).facts_all()


def payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: modal payment type, mean instalments, total paid and number of payments."""
    return facts_ops.payment_rollup(workspace(spark, source_dir).table("payments"))


def order_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar, region, season, basket and high-value flags of each order."""
    return workspace(spark, source_dir).features()


def top_item_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category of each order's most expensive surviving item."""
    return facts_ops.top_item_category(workspace(spark, source_dir).surviving_items())


def quality_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows and orders left after each join and filter leading to the order facts."""
    ws = workspace(spark, source_dir)
    return facts_ops.quality_funnel(ws.staged_items(), ws.table("orders"), ws.facts())


# --------------------------------------------------------------------------- state profiles


def ticket_summary_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample std and median of order ticket per customer state (as stored)."""
    facts = workspace(spark, source_dir).facts().where(F.col("customer_state").isNotNull())
    return inf.group_summary(facts, ["customer_state"], VALUE)


def moments_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population moments, range and quartiles of order ticket per state."""
    facts = workspace(spark, source_dir).facts().where(F.col("customer_state").isNotNull())
    v = F.col(VALUE).cast("double")
    m = nrm.moments(facts, ["customer_state"], VALUE)
    ext = facts.groupBy("customer_state").agg(F.min(v).alias("min"), F.max(v).alias("max"))
    q = quantiles(facts, ["customer_state"], VALUE, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    j = m.join(ext, "customer_state").join(q, "customer_state")
    return j.select(
        "customer_state",
        F.col("n").cast("long"),
        "mean",
        "median",
        "min",
        "max",
        (F.col("max") - F.col("min")).alias("range"),
        "q1",
        "q3",
        "std_pop",
        F.col("g1").alias("skewness"),
        F.col("g2").alias("kurtosis"),
    )


def state_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and share of delivered orders per customer state."""
    facts = workspace(spark, source_dir).facts()
    g = facts.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_orders"))
    tot = facts.agg(F.count(F.lit(1)).alias("_t"))
    return one_row_join(g, tot).select("customer_state", "n_orders", (F.col("n_orders") / F.col("_t")).alias("share"))


def fact_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct counts of states, categories, payment types and persons behind the facts."""
    ws = workspace(spark, source_dir)
    facts = ws.facts()
    a = facts.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("customer_state").alias("n_states"),
        F.count_distinct("product_category").alias("n_categories"),
        F.count_distinct("payment_type").alias("n_payment_types"),
    )
    persons = (
        facts.select("order_id")
        .join(ws.table("orders").select("order_id", "customer_id"), "order_id")
        .join(ws.table("customers").select("customer_id", "customer_unique_id"), "customer_id")
        .agg(F.count_distinct("customer_unique_id").alias("n_persons"))
    )
    return join_by(a, persons, [])


def category_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct loaded product category names in byte order, with their English names."""
    ws = workspace(spark, source_dir)
    names = ws.table("products").where(F.col("product_category_name").isNotNull()).select("product_category_name").distinct()
    tr = ws.table("category_translation").select("product_category_name", F.col("product_category_name_english").alias("english"))
    j = names.join(facts_ops.lookup_side(tr), "product_category_name", "left")
    return j.select(
        F.row_number().over(Window.orderBy("product_category_name")).cast("int").alias("position"),
        "product_category_name",
        "english",
    )


def segment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which segmentation the data supports: states and categories with 100+ orders, cells with 30+."""
    facts = workspace(spark, source_dir).facts()
    cube = facts.groupBy("customer_state", "product_category").agg(F.count(F.lit(1)).alias("n"))
    st = cube.where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(F.sum("n").alias("n"))
    ct = cube.where(F.col("product_category").isNotNull()).groupBy("product_category").agg(F.sum("n").alias("n"))
    a = st.agg(F.count_if(F.col("n") >= 100).alias("states_100"))
    b = ct.agg(F.count_if(F.col("n") >= 100).alias("categories_100"))
    c = cube.where(F.col("customer_state").isNotNull() & F.col("product_category").isNotNull()).agg(
        F.count_if(F.col("n") >= 30).alias("cells_30")
    )
    one = join_by(join_by(a, b, []), c, [])
    strategy = (
        F.when(F.col("cells_30") >= 20, "full_crossover").when(F.col("states_100") >= 5, "state_focused").otherwise("category_focused")
    )
    return one.select(
        F.col("states_100").cast("long"), F.col("categories_100").cast("long"), F.col("cells_30").cast("long"), strategy.alias("strategy")
    )


# --------------------------------------------------------------------------- item counts


def capped_frequencies(df: DataFrame, value: str, cap: int = 15) -> DataFrame:
    """Counts per value; above ``cap`` distinct values the cap-1 smallest keep a bucket
    and the rest pool into 'Others'."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct value: the table is as small as the value's domain.
    w = Window.orderBy(value)
    ranked = counts.withColumn("_r", F.row_number().over(w)).withColumn("_d", F.count(F.lit(1)).over(Window.partitionBy()))
    bucket = F.when((F.col("_d") <= cap) | (F.col("_r") <= cap - 1), F.col(value).cast("string")).otherwise("Others")
    return ranked.groupBy(bucket.alias("bucket")).agg(F.sum("n").cast("long").alias("n"))


def item_count_frequencies(spark: SparkSession, source_dir: str, cap: int = 15) -> DataFrame:
    """Orders per item count in at most ``cap`` buckets, with a chi-square test of equal frequencies."""
    facts = workspace(spark, source_dir).facts()
    buckets = capped_frequencies(facts, "n_items", cap)
    tot = buckets.agg(F.sum("n").alias("_t"))
    shares = one_row_join(buckets, tot).select("bucket", "n", (F.col("n") / F.col("_t")).alias("share"))
    return inf.chi2_uniformity(shares, "n")


def item_count_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, distinct values, mode, median, mean and sample std of items per order."""
    facts = workspace(spark, source_dir).facts()
    v = F.col("n_items")
    a = facts.agg(
        F.count(v).alias("n"),
        F.count_distinct(v).alias("n_distinct"),
        F.mode(v, True).cast("long").alias("mode"),
        F.avg(v.cast("double")).alias("mean"),
        F.stddev_samp(v.cast("double")).alias("std"),
    )
    med = quantiles(facts, [], "n_items", {"median": 0.5}).select("median")
    return join_by(a, med, []).select("n", "n_distinct", "mode", "median", "mean", "std")


# --------------------------------------------------------------------------- categories


def top_categories(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent product categories among delivered orders."""
    facts = workspace(spark, source_dir).facts()
    g = top_groups(facts, "product_category", k)
    return g.select((F.col("idx") + 1).cast("int").alias("position"), F.col("group").alias("product_category"), F.col("n_rows").cast("long").alias("n_orders"))


def top_categories_per_state(spark: SparkSession, source_dir: str, k_states: int = 8, k: int = 6, min_n: int = 10) -> DataFrame:
    """Top categories inside each of the largest states, with count, mean and std of ticket."""
    facts = workspace(spark, source_dir).facts()
    states = top_groups(facts, "customer_state", k_states)
    kept = tag_groups(facts, states, "customer_state").where(F.col("product_category").isNotNull())
    v = F.col(VALUE).cast("double")
    g = kept.groupBy("customer_state", "product_category").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std")
    )
    w = Window.partitionBy("customer_state").orderBy(F.desc("n"), F.asc("product_category"))
    r = g.withColumn("rank", F.row_number().over(w).cast("int"))
    return r.where((F.col("rank") <= k) & (F.col("n") >= min_n)).select(
        "customer_state", "product_category", "rank", F.col("n").cast("long"), "mean", "std"
    )


def category_coverage(spark: SparkSession, source_dir: str, share: float = 0.9) -> DataFrame:
    """Fewest top categories that together cover ``share`` of delivered orders."""
    facts = workspace(spark, source_dir).facts()
    counts = facts.where(F.col("product_category").isNotNull()).groupBy("product_category").agg(F.count(F.lit(1)).alias("n_orders"))
    tot = facts.agg(F.count(F.lit(1)).alias("_t"))
    # One row per category: the window runs over the category domain, not over orders.
    w = Window.orderBy(F.desc("n_orders"), F.asc("product_category"))
    run = one_row_join(counts, tot).select(
        "product_category",
        "n_orders",
        F.row_number().over(w).cast("int").alias("position"),
        (F.sum("n_orders").over(w.rowsBetween(Window.unboundedPreceding, 0)) / F.col("_t")).alias("cum_share"),
    )
    first_hit = run.where(F.col("cum_share") >= share).agg(F.min("position").alias("_stop"))
    j = join_by(run, first_hit, [])
    return j.where(F.col("_stop").isNull() | (F.col("position") <= F.col("_stop"))).select(
        "position", "product_category", F.col("n_orders").cast("long"), "cum_share"
    )


def factor_cell_coverage(spark: SparkSession, source_dir: str, min_rows: int = 5) -> DataFrame:
    """Possible and observed state x category x time-slot cells, and those with at least ``min_rows`` orders."""
    facts = workspace(spark, source_dir).facts().where(F.col("order_date").isNotNull())
    f = facts.withColumn("time_slot", cal.time_slot("order_date"))
    a = f.agg(
        (F.count_distinct("customer_state") * F.count_distinct("product_category") * F.count_distinct("time_slot")).alias("possible_cells"),
        F.count(F.lit(1)).alias("_rows"),
    )
    cells = f.groupBy("customer_state", "product_category", "time_slot").agg(F.count(F.lit(1)).alias("n"))
    b = cells.agg(F.count(F.lit(1)).alias("observed_cells"), F.count_if(F.col("n") >= min_rows).alias("cells_5"))
    j = join_by(a, b, [])
    return j.select(
        F.col("possible_cells").cast("long"),
        F.col("observed_cells").cast("long"),
        F.col("cells_5").cast("long"),
        F.try_divide(F.col("_rows").cast("double"), F.col("observed_cells").cast("double")).alias("mean_rows"),
    )


def ticket_by_freight_band(spark: SparkSession, source_dir: str, bands: int = 10) -> DataFrame:
    """Mean ticket per freight-ratio band and its change from the nearest lower band present."""
    facts = workspace(spark, source_dir).facts().where(F.col("freight_ratio").isNotNull())
    band = F.least(F.floor(F.col("freight_ratio") * bands) + 1, F.lit(bands)).cast("int")
    g = facts.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"), F.avg(VALUE).alias("mean_ticket"))
    # At most ``bands`` rows.
    w = Window.orderBy("band")
    return g.select(
        "band",
        ((F.col("band") - 1) / bands).alias("lo"),
        F.col("n").cast("long"),
        "mean_ticket",
        (F.col("mean_ticket") - F.lag("mean_ticket").over(w)).alias("change"),
    )


def season_category_matrix(spark: SparkSession, source_dir: str, k: int = 6) -> DataFrame:
    """Mean ticket per top-k category and season, empty cells as zero.

    Also writes the region x season matrix of mean freight ratio and the box
    statistics of ticket per holiday as result tables."""
    from orderlens.operators.summaries import box_stats

    ws = workspace(spark, source_dir)
    facts = ws.facts().withColumn("season", cal.season("order_date"))
    cats = top_groups(facts, "product_category", k).select(F.col("group").alias("product_category"))
    seasons = F.array(*[F.lit(s) for s in cal.ALL_SEASONS])
    grid = cats.select("product_category", F.explode(seasons).alias("season"))
    cells = facts.groupBy("product_category", "season").agg(F.count(F.lit(1)).alias("n"), F.avg(VALUE).alias("_m"))
    out = grid.join(cells, ["product_category", "season"], "left").select(
        "product_category", "season", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.coalesce(F.col("_m"), F.lit(0.0)).alias("mean_ticket")
    )
    reg = facts.withColumn("region", cal.region("customer_state"))
    reg_grid = reg.select("region").distinct().select("region", F.explode(seasons).alias("season"))
    reg_cells = reg.groupBy("region", "season").agg(F.avg("freight_ratio").alias("_m"))
    ws.save_result(
        "season_region_freight_matrix",
        reg_grid.join(reg_cells, ["region", "season"], "left").select("region", "season", F.coalesce(F.col("_m"), F.lit(0.0)).alias("mean_freight_ratio")),
    )
    ws.save_result("season_ticket_box", box_stats(facts.where(F.col("season").isin(cal.HOLIDAYS)), ["season"], VALUE))
    return out


def _long_measures(df: DataFrame, keys: list[str], measures=MEASURES) -> DataFrame:
    """Unpivot the measure columns to (keys..., measure, x)."""
    return df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures])).alias("_m"),
    ).select(*keys, "_m.measure", "_m.x")


def describe_by_category(spark: SparkSession, source_dir: str, min_n: int = 50) -> DataFrame:
    """Descriptive statistics of ticket, freight ratio and item count per category (all-status facts)."""
    fa = workspace(spark, source_dir).facts_all()
    sizes = fa.groupBy("product_category").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_n)
    kept = fa.join(sizes.select("product_category"), "product_category", "left_semi")
    return describe(_long_measures(kept, ["product_category"]), ["product_category", "measure"], "x").select(
        "product_category", "measure", F.col("n").cast("long"), "mean", "std", "min", "q1", "median", "q3", "max", "iqr"
    )


def state_category_profiles(spark: SparkSession, source_dir: str, k_states: int = 8, k_cats: int = 6) -> DataFrame:
    """Descriptive profiles of ticket, freight ratio and item count: overall, per top state,
    per top category and per (state, category) cell.  State and category levels use all
    orders of the segment; cells need 10 orders and states 50."""
    facts = workspace(spark, source_dir).facts()
    states = top_groups(facts, "customer_state", k_states).select(F.col("group").alias("customer_state"))
    cats = top_groups(facts, "product_category", k_cats).select(F.col("group").alias("product_category"))
    long = _long_measures(facts, ["customer_state", "product_category"])
    overall = describe(long, ["measure"], "x").select(F.lit("overall").alias("level"), F.lit(None).cast("string").alias("customer_state"), F.lit(None).cast("string").alias("product_category"), "*")
    st = describe(long.join(F.broadcast(states), "customer_state", "left_semi"), ["customer_state", "measure"], "x").where(F.col("n") >= 50)
    ct = describe(long.join(F.broadcast(cats), "product_category", "left_semi"), ["product_category", "measure"], "x")
    cell = describe(
        long.join(F.broadcast(states), "customer_state", "left_semi").join(F.broadcast(cats), "product_category", "left_semi"),
        ["customer_state", "product_category", "measure"],
        "x",
    ).where(F.col("n") >= 10)
    cols = ["level", "customer_state", "product_category", "measure", "n", "mean", "std", "min", "q1", "median", "q3", "max", "iqr"]
    return (
        overall.select(*cols)
        .unionByName(st.select(F.lit("state").alias("level"), "*", F.lit(None).cast("string").alias("product_category")).select(*cols))
        .unionByName(ct.select(F.lit("category").alias("level"), F.lit(None).cast("string").alias("customer_state"), "*").select(*cols))
        .unionByName(cell.select(F.lit("cell").alias("level"), "*").select(*cols))
    )


# Reference SQL (DuckDB, raw extracts as views) for the deterministic profiles above;
# each restates its query over the facts of ORDER_FACTS_SQL.
ORDER_FACTS_TABLE_SQL = facts_ops.ORDER_FACTS_SQL + "SELECT * FROM facts"

STATE_SHARES_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT customer_state, count(*)::BIGINT AS n_orders, count(*) / (SELECT count(*) FROM facts) AS share
FROM facts GROUP BY customer_state
"""

TICKET_SUMMARY_BY_STATE_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT customer_state, count(*)::BIGINT AS n, avg(order_ticket) AS mean, stddev_samp(order_ticket) AS std,
       quantile_cont(order_ticket::DOUBLE, 0.5) AS median
FROM facts WHERE customer_state IS NOT NULL GROUP BY customer_state
"""

TOP_CATEGORIES_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT position::INTEGER AS position, product_category, n_orders FROM (
  SELECT product_category, count(*)::BIGINT AS n_orders,
         row_number() OVER (ORDER BY count(*) DESC, product_category) AS position
  FROM facts WHERE product_category IS NOT NULL GROUP BY product_category)
WHERE position <= 10
"""

CATEGORY_COVERAGE_SQL = facts_ops.ORDER_FACTS_SQL + """
, ranked AS (
  SELECT product_category, n_orders,
         row_number() OVER (ORDER BY n_orders DESC, product_category) AS position,
         sum(n_orders) OVER (ORDER BY n_orders DESC, product_category ROWS UNBOUNDED PRECEDING)
           / (SELECT count(*) FROM facts) AS cum_share
  FROM (SELECT product_category, count(*)::BIGINT AS n_orders FROM facts
        WHERE product_category IS NOT NULL GROUP BY product_category))
SELECT position::INTEGER AS position, product_category, n_orders, cum_share FROM ranked
WHERE position <= coalesce((SELECT min(position) FROM ranked WHERE cum_share >= 0.9), 1e9)
"""

SEGMENT_COVERAGE_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT states_100, categories_100, cells_30,
       CASE WHEN cells_30 >= 20 THEN 'full_crossover' WHEN states_100 >= 5 THEN 'state_focused'
            ELSE 'category_focused' END AS strategy
FROM (SELECT
  (SELECT count(*) FROM (SELECT customer_state FROM facts WHERE customer_state IS NOT NULL
                         GROUP BY 1 HAVING count(*) >= 100))::BIGINT AS states_100,
  (SELECT count(*) FROM (SELECT product_category FROM facts WHERE product_category IS NOT NULL
                         GROUP BY 1 HAVING count(*) >= 100))::BIGINT AS categories_100,
  (SELECT count(*) FROM (SELECT customer_state, product_category FROM facts
                         WHERE customer_state IS NOT NULL AND product_category IS NOT NULL
                         GROUP BY 1, 2 HAVING count(*) >= 30))::BIGINT AS cells_30)
"""

TICKET_BY_FREIGHT_BAND_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT band, (band - 1) / 10.0 AS lo, n, mean_ticket,
       mean_ticket - lag(mean_ticket) OVER (ORDER BY band) AS change
FROM (SELECT least(floor(freight_ratio * 10) + 1, 10)::INTEGER AS band, count(*)::BIGINT AS n,
             avg(order_ticket) AS mean_ticket
      FROM facts WHERE freight_ratio IS NOT NULL GROUP BY 1)
"""

ITEM_COUNT_PROFILE_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT count(*)::BIGINT AS n, count(DISTINCT n_items)::BIGINT AS n_distinct,
       (SELECT n_items FROM facts GROUP BY n_items ORDER BY count(*) DESC, n_items LIMIT 1)::BIGINT AS mode,
       quantile_cont(n_items::DOUBLE, 0.5) AS median, avg(n_items::DOUBLE) AS mean, stddev_samp(n_items::DOUBLE) AS std
FROM facts
"""

PAYMENT_ROLLUP_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT p.order_id, m.payment_type, avg(p.payment_installments::DOUBLE) AS payment_installments,
       sum(p.payment_value::DECIMAL(18,2))::DOUBLE AS payment_value, count(*)::BIGINT AS n_payments
FROM payments_l p LEFT JOIN pay_mode m USING (order_id)
GROUP BY p.order_id, m.payment_type
"""

FACT_CARDINALITY_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT count(*)::BIGINT AS n_orders, count(DISTINCT customer_state)::BIGINT AS n_states,
       count(DISTINCT product_category)::BIGINT AS n_categories, count(DISTINCT payment_type)::BIGINT AS n_payment_types,
       (SELECT count(DISTINCT c.customer_unique_id) FROM facts f JOIN orders_l o USING (order_id)
        JOIN customers_l c ON c.customer_id = o.customer_id)::BIGINT AS n_persons
FROM facts
"""

MOMENTS_BY_STATE_SQL = facts_ops.ORDER_FACTS_SQL + """
, xs AS (
  SELECT customer_state, order_ticket::DOUBLE AS x, avg(order_ticket::DOUBLE) OVER (PARTITION BY customer_state) AS mu
  FROM facts WHERE customer_state IS NOT NULL AND order_ticket IS NOT NULL)
SELECT customer_state, count(*)::BIGINT AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, min(x) AS min, max(x) AS max,
       max(x) - min(x) AS range, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, stddev_pop(x) AS std_pop,
       CASE WHEN avg((x - mu) ^ 2) > 0 THEN avg((x - mu) ^ 3) / avg((x - mu) ^ 2) ^ 1.5 END AS skewness,
       CASE WHEN avg((x - mu) ^ 2) > 0 THEN avg((x - mu) ^ 4) / avg((x - mu) ^ 2) ^ 2 - 3 END AS kurtosis
FROM xs GROUP BY customer_state
"""

TOP_CATEGORIES_PER_STATE_SQL = facts_ops.ORDER_FACTS_SQL + """
, top_states AS (
  SELECT customer_state FROM (
    SELECT customer_state, row_number() OVER (ORDER BY count(*) DESC, customer_state) AS rn
    FROM facts WHERE customer_state IS NOT NULL GROUP BY customer_state)
  WHERE rn <= 8),
cells AS (
  SELECT f.customer_state, f.product_category, count(*)::BIGINT AS n, avg(f.order_ticket) AS mean,
         stddev_samp(f.order_ticket) AS std,
         row_number() OVER (PARTITION BY f.customer_state ORDER BY count(*) DESC, f.product_category) AS rank
  FROM facts f JOIN top_states USING (customer_state)
  WHERE f.product_category IS NOT NULL GROUP BY f.customer_state, f.product_category)
SELECT customer_state, product_category, rank::INTEGER AS rank, n, mean, std
FROM cells WHERE rank <= 6 AND n >= 10
"""

SEASON_CATEGORY_MATRIX_SQL = facts_ops.ORDER_FACTS_SQL + """
, top6 AS (
  SELECT product_category FROM (
    SELECT product_category, row_number() OVER (ORDER BY count(*) DESC, product_category) AS rn
    FROM facts WHERE product_category IS NOT NULL GROUP BY product_category)
  WHERE rn <= 6),
seasons(season) AS (VALUES ('dia_das_maes'), ('dia_dos_pais'), ('dia_das_criancas'), ('natal'), ('normal')),
tagged AS (
  SELECT product_category, order_ticket,
         CASE WHEN order_date IS NULL THEN NULL
              WHEN month(order_date) * 100 + day(order_date) BETWEEN 1215 AND 1225 THEN 'natal'
              WHEN month(order_date) * 100 + day(order_date) BETWEEN 1002 AND 1012 THEN 'dia_das_criancas'
              WHEN month(order_date) * 100 + day(order_date) BETWEEN 802 AND 812 THEN 'dia_dos_pais'
              WHEN month(order_date) * 100 + day(order_date) BETWEEN 428 AND 508 THEN 'dia_das_maes'
              ELSE 'normal' END AS season
  FROM facts)
SELECT t.product_category, s.season, count(x.order_ticket)::BIGINT AS n, coalesce(avg(x.order_ticket), 0.0) AS mean_ticket
FROM top6 t CROSS JOIN seasons s
LEFT JOIN tagged x ON x.product_category = t.product_category AND x.season = s.season
GROUP BY t.product_category, s.season
"""

FACTOR_CELL_COVERAGE_SQL = facts_ops.ORDER_FACTS_SQL + """
, slotted AS (
  SELECT customer_state, product_category,
         CASE WHEN hour(order_date) <= 5 THEN 'Madrugada' WHEN hour(order_date) <= 11 THEN 'Manhã'
              WHEN hour(order_date) <= 17 THEN 'Tarde' ELSE 'Noite' END AS slot
  FROM facts WHERE order_date IS NOT NULL),
cells AS (SELECT customer_state, product_category, slot, count(*) AS n FROM slotted GROUP BY ALL)
SELECT ((SELECT count(DISTINCT customer_state) FROM slotted) * (SELECT count(DISTINCT product_category) FROM slotted)
        * (SELECT count(DISTINCT slot) FROM slotted))::BIGINT AS possible_cells,
       count(*)::BIGINT AS observed_cells, count(*) FILTER (WHERE n >= 5)::BIGINT AS cells_5,
       sum(n) / count(*) AS mean_rows
FROM cells
"""

CATEGORY_LIST_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT position::INTEGER AS position, c.product_category_name, t.product_category_name_english AS english
FROM (SELECT product_category_name, row_number() OVER (ORDER BY product_category_name) AS position
      FROM (SELECT DISTINCT product_category_name FROM products_l WHERE product_category_name IS NOT NULL)) c
LEFT JOIN translation_l t USING (product_category_name)
"""

ORDER_FACTS_ALL_CTES = LOADED_TABLES_SQL + """
, cat AS (
  SELECT i.order_id, i.price, i.freight_value, t.product_category_name_english AS category
  FROM order_items_t i
  LEFT JOIN products_t p ON p.product_id = i.product_id
  LEFT JOIN category_translation_t t ON t.product_category_name = p.product_category_name),
modes AS (
  SELECT order_id, category FROM (
    SELECT order_id, category, row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, category) AS rn
    FROM cat WHERE category IS NOT NULL GROUP BY order_id, category)
  WHERE rn = 1),
agg AS (
  SELECT order_id, coalesce(sum(price::DECIMAL(18,2)), 0)::DOUBLE AS order_ticket,
         coalesce(sum(freight_value::DECIMAL(18,2)), 0)::DOUBLE AS freight_value, count(*)::BIGINT AS n_items
  FROM cat GROUP BY order_id),
facts_all AS (
  SELECT a.order_id, a.order_ticket, a.freight_value, a.n_items, m.category AS product_category,
         least(1.0, greatest(0.0, a.freight_value / a.order_ticket)) AS freight_ratio
  FROM agg a JOIN modes m USING (order_id)
  WHERE a.order_ticket > 0 AND a.freight_value >= 0 AND a.n_items > 0)
"""

ORDER_FACTS_ALL_SQL = ORDER_FACTS_ALL_CTES + "SELECT * FROM facts_all"

DESCRIBE_BY_CATEGORY_SQL = ORDER_FACTS_ALL_CTES + """
, kept AS (
  SELECT * FROM facts_all
  WHERE product_category IN (SELECT product_category FROM facts_all GROUP BY product_category HAVING count(*) >= 50)),
long AS (
  SELECT product_category, 'order_ticket' AS measure, order_ticket::DOUBLE AS x FROM kept
  UNION ALL SELECT product_category, 'freight_ratio', freight_ratio::DOUBLE FROM kept
  UNION ALL SELECT product_category, 'n_items', n_items::DOUBLE FROM kept)
SELECT product_category, measure, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
       quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
FROM long WHERE x IS NOT NULL GROUP BY product_category, measure
"""

QUALITY_FUNNEL_SQL = facts_ops.ORDER_FACTS_SQL + """
, staged AS (
  SELECT o.order_id IS NOT NULL AS has_order, o.order_status, i.price, i.freight_value, c.customer_state,
         t.product_category_name_english AS category
  FROM items_l i
  LEFT JOIN orders_l o ON o.order_id = i.order_id
  LEFT JOIN customers_l c ON c.customer_id = o.customer_id
  LEFT JOIN products_l p ON p.product_id = i.product_id
  LEFT JOIN translation_l t ON t.product_category_name = p.product_category_name),
flags AS (
  SELECT has_order AS s2,
         has_order AND coalesce(order_status = 'delivered', false) AS s3,
         has_order AND coalesce(order_status = 'delivered', false) AND price IS NOT NULL AND freight_value IS NOT NULL AS s4,
         has_order AND coalesce(order_status = 'delivered', false) AND price IS NOT NULL AND freight_value IS NOT NULL
           AND price > 0 AND price <= 10000 AND freight_value >= 0 AS s5,
         has_order AND coalesce(order_status = 'delivered', false) AND price IS NOT NULL AND freight_value IS NOT NULL
           AND price > 0 AND price <= 10000 AND freight_value >= 0 AND category IS NOT NULL
           AND customer_state IS NOT NULL AS s6
  FROM staged),
stages(stage_no, stage, grain, rows) AS (
  SELECT 1, 'items_loaded', 'item', (SELECT count(*) FROM items_l)
  UNION ALL SELECT 2, 'items_with_order', 'item', (SELECT count(*) FILTER (WHERE s2) FROM flags)
  UNION ALL SELECT 3, 'items_delivered', 'item', (SELECT count(*) FILTER (WHERE s3) FROM flags)
  UNION ALL SELECT 4, 'items_priced', 'item', (SELECT count(*) FILTER (WHERE s4) FROM flags)
  UNION ALL SELECT 5, 'items_in_range', 'item', (SELECT count(*) FILTER (WHERE s5) FROM flags)
  UNION ALL SELECT 6, 'items_categorised', 'item', (SELECT count(*) FILTER (WHERE s6) FROM flags)
  UNION ALL SELECT 7, 'orders_loaded', 'order', (SELECT count(*) FROM orders_l)
  UNION ALL SELECT 8, 'orders_delivered', 'order', (SELECT count(*) FROM orders_l WHERE order_status = 'delivered')
  UNION ALL SELECT 9, 'orders_final', 'order', (SELECT count(*) FROM facts))
SELECT stage_no::INTEGER AS stage_no, stage, grain, rows::BIGINT AS rows,
       rows / first_value(rows) OVER (PARTITION BY grain ORDER BY stage_no) AS retention
FROM stages
"""

ORDER_FEATURES_SQL = facts_ops.ORDER_FACTS_SQL + """
, thresholds AS (
  SELECT quantile_cont(order_ticket, 0.75) AS q_ticket, quantile_cont(freight_value, 0.75) AS q_freight FROM facts)
SELECT order_id, day(order_date)::INTEGER AS day, month(order_date)::INTEGER AS month, year(order_date)::INTEGER AS year,
       hour(order_date)::INTEGER AS hour, (isodow(order_date) - 1)::INTEGER AS weekday,
       CASE WHEN order_date IS NULL THEN NULL WHEN isodow(order_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN order_date IS NULL THEN NULL WHEN day(order_date) BETWEEN 5 AND 9 THEN 1 ELSE 0 END AS post_salary,
       CASE WHEN order_date IS NULL THEN NULL WHEN hour(order_date) <= 5 THEN 'Madrugada'
            WHEN hour(order_date) <= 11 THEN 'Manhã' WHEN hour(order_date) <= 17 THEN 'Tarde' ELSE 'Noite' END AS time_slot,
       (hour(order_date) // 3)::INTEGER AS slot3,
       CASE WHEN customer_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
            WHEN customer_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
            WHEN customer_state IN ('DF', 'GO', 'MT', 'MS') THEN 'Centro-Oeste'
            WHEN customer_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
            WHEN customer_state IN ('PR', 'RS', 'SC') THEN 'Sul' ELSE 'Outros' END AS region,
       CASE WHEN order_date IS NULL THEN NULL
            WHEN month(order_date) * 100 + day(order_date) BETWEEN 1215 AND 1225 THEN 'natal'
            WHEN month(order_date) * 100 + day(order_date) BETWEEN 1002 AND 1012 THEN 'dia_das_criancas'
            WHEN month(order_date) * 100 + day(order_date) BETWEEN 802 AND 812 THEN 'dia_dos_pais'
            WHEN month(order_date) * 100 + day(order_date) BETWEEN 428 AND 508 THEN 'dia_das_maes'
            ELSE 'normal' END AS season,
       order_ticket / n_items AS ticket_per_item,
       (n_items > 1)::INTEGER AS multiple_items,
       (order_ticket > q_ticket)::INTEGER AS high_ticket,
       (freight_value > q_freight)::INTEGER AS high_freight
FROM facts CROSS JOIN thresholds
"""

TOP_ITEM_CATEGORY_SQL = facts_ops.ORDER_FACTS_SQL + """
SELECT order_id, category AS top_category, price AS top_price FROM (
  SELECT order_id, category, price, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, category) AS rn
  FROM kept)
WHERE rn = 1
"""

STATE_CATEGORY_PROFILES_SQL = facts_ops.ORDER_FACTS_SQL + """
, top_states AS (
  SELECT customer_state FROM (
    SELECT customer_state, row_number() OVER (ORDER BY count(*) DESC, customer_state) AS rn
    FROM facts WHERE customer_state IS NOT NULL GROUP BY customer_state)
  WHERE rn <= 8),
top_cats AS (
  SELECT product_category FROM (
    SELECT product_category, row_number() OVER (ORDER BY count(*) DESC, product_category) AS rn
    FROM facts WHERE product_category IS NOT NULL GROUP BY product_category)
  WHERE rn <= 6),
long AS (
  SELECT customer_state, product_category, 'order_ticket' AS measure, order_ticket::DOUBLE AS x FROM facts
  UNION ALL SELECT customer_state, product_category, 'freight_ratio', freight_ratio::DOUBLE FROM facts
  UNION ALL SELECT customer_state, product_category, 'n_items', n_items::DOUBLE FROM facts),
tagged AS (
  SELECT l.*, customer_state IN (SELECT customer_state FROM top_states) AS in_state,
         product_category IN (SELECT product_category FROM top_cats) AS in_cat
  FROM long l WHERE x IS NOT NULL),
stats AS (
  SELECT 'overall' AS level, NULL::VARCHAR AS customer_state, NULL::VARCHAR AS product_category, measure,
         count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q1,
         quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
  FROM tagged GROUP BY measure
  UNION ALL
  SELECT 'state', customer_state, NULL, measure, count(*), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25),
         quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)
  FROM tagged WHERE in_state GROUP BY customer_state, measure HAVING count(*) >= 50
  UNION ALL
  SELECT 'category', NULL, product_category, measure, count(*), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25),
         quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)
  FROM tagged WHERE in_cat GROUP BY product_category, measure
  UNION ALL
  SELECT 'cell', customer_state, product_category, measure, count(*), avg(x), stddev_samp(x), min(x),
         quantile_cont(x, 0.25), quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)
  FROM tagged WHERE in_state AND in_cat GROUP BY customer_state, product_category, measure HAVING count(*) >= 10)
SELECT level, customer_state, product_category, measure, n::BIGINT AS n, mean, std, min, q1, median, q3, max, q3 - q1 AS iqr
FROM stats
"""
