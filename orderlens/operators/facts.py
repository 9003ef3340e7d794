"""Order facts: item rows rolled up to one row per order.

Join order follows the data sizes: items meet products on product_id (the
fixed-size translation lookup is broadcast), then orders with their customers
on order_id, and the roll-up groups by order_id, so the join and the
aggregation share one hash partitioning.  Payments are aggregated per order
first and joined afterwards, so they never multiply item rows.

Money is summed as decimal, which makes totals independent of partitioning
and keeps equal tickets equal for the rank statistics downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar as cal
from orderlens.operators.ranks import join_by, quantiles

MONEY = "decimal(18,2)"
DELIVERED = "delivered"
MAX_PRICE = 10000


def money_sum(c: str) -> Column:
    return F.sum(F.col(c).cast(MONEY)).cast("double")


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: modal payment type (ties to the smallest), mean instalments, total paid, count."""
    return payments.groupBy("order_id").agg(
        F.mode("payment_type", True).alias("payment_type"),
        F.avg(F.col("payment_installments").cast("double")).alias("payment_installments"),
        money_sum("payment_value").alias("payment_value"),
        F.count(F.lit(1)).alias("n_payments"),
    )


MAX_LOOKUP_ROWS = 100_000


def lookup_side(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unmarked, so that
    a lookup that turns out large is joined by the planner's shuffle join instead."""
    return F.broadcast(df) if df.count() <= max_rows else df


def categorised_items(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Items with their Portuguese and English category; unmatched lookups give null."""
    prod = products.select("product_id", "product_category_name")
    # The translation is a lookup of category names (about 60 rows), broadcast after a size check.
    tr = translation.select("product_category_name", F.col("product_category_name_english").alias("category_english"))
    return items.join(prod, "product_id", "left").join(lookup_side(tr), "product_category_name", "left")


#: Passed on with each item where the tables have them; no filter needs them.
DELIVERY_COLUMNS = ("order_delivered_customer_date", "order_estimated_delivery_date")


def item_stages(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    translation: DataFrame,
) -> DataFrame:
    """Item rows with the order, customer and category attached, before any filter."""
    ords = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        *(c for c in DELIVERY_COLUMNS if c in orders.columns),
        F.lit(True).alias("_has_order"),
    )
    cust = customers.select("customer_id", "customer_state", *(c for c in ("customer_zip_code_prefix",) if c in customers.columns))
    oc = ords.join(cust, "customer_id", "left")
    return categorised_items(items, products, translation).join(oc, "order_id", "left")


def item_filters(status: str = DELIVERED, max_price: float = MAX_PRICE) -> list[tuple[str, Column]]:
    """The cumulative item rules that lead to the order facts, in order."""
    return [
        ("items_with_order", F.col("_has_order").isNotNull()),
        ("items_delivered", F.col("order_status") == status),
        ("items_priced", F.col("price").isNotNull() & F.col("freight_value").isNotNull()),
        (
            "items_in_range",
            (F.col("price") > 0) & (F.col("price") <= max_price) & (F.col("freight_value") >= 0),
        ),
        ("items_categorised", F.col("category_english").isNotNull() & F.col("customer_state").isNotNull()),
    ]


def surviving_items(items, orders, customers, products, translation, status=DELIVERED, max_price=MAX_PRICE) -> DataFrame:
    staged = item_stages(items, orders, customers, products, translation)
    cond = None
    for _, c in item_filters(status, max_price):
        cond = c if cond is None else cond & c
    return staged.where(cond)


def order_facts(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    payments: DataFrame,
    status: str = DELIVERED,
    max_price: float = MAX_PRICE,
) -> DataFrame:
    """One row per delivered order with at least one valid, categorised item."""
    kept = surviving_items(items, orders, customers, products, translation, status, max_price)
    facts = kept.groupBy("order_id").agg(
        F.first("customer_state").alias("customer_state"),
        money_sum("price").alias("order_ticket"),
        F.coalesce(money_sum("freight_value"), F.lit(0.0)).alias("freight_value"),
        F.count(F.lit(1)).alias("n_items"),
        F.mode("category_english", True).alias("product_category"),
        F.min("order_purchase_timestamp").alias("order_date"),
    )
    pay = payment_rollup(payments).drop("n_payments")
    return facts.join(pay, "order_id", "left").select(
        "order_id",
        "customer_state",
        "order_ticket",
        "freight_value",
        "n_items",
        "product_category",
        "order_date",
        cal.freight_ratio("freight_value", "order_ticket").alias("freight_ratio"),
        "payment_type",
        "payment_installments",
        "payment_value",
    )


def order_facts_all(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Category-profile facts: any order status, no price cap, filtered after the roll-up.

    Items without a category still count in the sums of a kept order; an order
    whose prices or freights are all null sums to 0.
    """
    rolled = categorised_items(items, products, translation).groupBy("order_id").agg(
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("order_ticket"),
        F.coalesce(money_sum("freight_value"), F.lit(0.0)).alias("freight_value"),
        F.count(F.lit(1)).alias("n_items"),
        F.mode("category_english", True).alias("product_category"),
    )
    kept = rolled.where(
        (F.col("order_ticket") > 0)
        & (F.col("freight_value") >= 0)
        & (F.col("n_items") > 0)
        & F.col("product_category").isNotNull()
    )
    return kept.select(
        "order_id",
        "order_ticket",
        "freight_value",
        "n_items",
        "product_category",
        cal.freight_ratio("freight_value", "order_ticket").alias("freight_ratio"),
    )


def order_features(facts: DataFrame, q: float = 0.75) -> DataFrame:
    """Calendar, region, season, basket and high-value flags per order.

    The high-value thresholds are global exact quantiles, computed as one
    aggregate row and attached with a broadcast (it is a single row).
    """
    d = F.col("order_date")
    thr = join_by(
        quantiles(facts, [], "order_ticket", {"q_ticket": q}).select("q_ticket"),
        quantiles(facts, [], "freight_value", {"q_freight": q}).select("q_freight"),
        [],
    )
    return join_by(facts, thr, []).select(
        "order_id",
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.hour(d).alias("hour"),
        cal.weekday(d).alias("weekday"),
        cal.is_weekend(d).alias("is_weekend"),
        cal.post_salary(d).alias("post_salary"),
        cal.time_slot(d).alias("time_slot"),
        cal.slot3(d).alias("slot3"),
        cal.region("customer_state").alias("region"),
        cal.season(d).alias("season"),
        F.try_divide(F.col("order_ticket"), F.col("n_items").cast("double")).alias("ticket_per_item"),
        (F.col("n_items") > 1).cast("int").alias("multiple_items"),
        F.when(F.col("order_ticket").isNull(), None)
        .otherwise((F.col("order_ticket") > F.col("q_ticket")).cast("int"))
        .alias("high_ticket"),
        F.when(F.col("freight_value").isNull(), None)
        .otherwise((F.col("freight_value") > F.col("q_freight")).cast("int"))
        .alias("high_freight"),
    )


def top_item_category(kept_items: DataFrame) -> DataFrame:
    """Category of each order's most expensive surviving item; price ties go to the smallest name."""
    best = F.min_by(
        F.struct(F.col("category_english").alias("top_category"), F.col("price").alias("top_price")),
        F.struct((-F.col("price")).alias("neg_price"), F.col("category_english").alias("name")),
    )
    return kept_items.groupBy("order_id").agg(best.alias("b")).select("order_id", "b.top_category", "b.top_price")


def quality_funnel(staged_items: DataFrame, orders: DataFrame, facts: DataFrame, status: str = DELIVERED, max_price: float = MAX_PRICE) -> DataFrame:
    """Rows left after each cumulative item rule, and orders at each order-level stage.

    Each grain is reported on its own: item stages count item rows, order
    stages count orders, and retention is relative to the first stage of the
    same grain.  All item stages come from one aggregate over the joined items.
    """
    filters = item_filters(status, max_price)
    cond = F.lit(True)
    item_aggs = [F.count(F.lit(1)).alias("s1")]
    for i, (_, c) in enumerate(filters, start=2):
        cond = cond & F.coalesce(c, F.lit(False))
        item_aggs.append(F.count_if(cond).alias(f"s{i}"))
    items_row = staged_items.agg(*item_aggs)
    orders_row = orders.agg(
        F.count(F.lit(1)).alias("s7"), F.count_if(F.col("order_status") == status).alias("s8")
    )
    facts_row = facts.agg(F.count(F.lit(1)).alias("s9"))
    one = join_by(join_by(items_row, orders_row, []), facts_row, [])
    names = ["items_loaded"] + [n for n, _ in filters] + ["orders_loaded", "orders_delivered", "orders_final"]
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("stage_no"),
                    F.lit(n).alias("stage"),
                    F.lit("item" if i < 6 else "order").alias("grain"),
                    F.col(f"s{i + 1}").cast("long").alias("rows"),
                    F.try_divide(F.col(f"s{i + 1}").cast("double"), F.col("s1" if i < 6 else "s7").cast("double")).alias(
                        "retention"
                    ),
                )
                for i, n in enumerate(names)
            ]
        )
    )
    return one.select(stack).select(F.col("stage_no").cast("int"), "stage", "grain", "rows", "retention")


# Reference statement of the loaded tables and the order facts in plain SQL
# (DuckDB dialect, raw extracts registered as views under their names).  It
# restates the load rules and the roll-up independently of the DataFrame code
# above, so tests can compare the two.  Statements of other queries append a
# final SELECT over its views.
ORDER_FACTS_SQL = r"""
WITH
orders_l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp,
           row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, customer_id NULLS FIRST,
                              order_status NULLS FIRST, order_purchase_timestamp NULLS FIRST) AS rn
    FROM purchases
    WHERE order_id IS NOT NULL AND length(order_id) <= 50
      AND coalesce(length(customer_id), 0) <= 50 AND coalesce(length(order_status), 0) <= 50)
  WHERE rn = 1),
items_l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingested_at, product_id NULLS FIRST,
                              seller_id NULLS FIRST, shipping_limit_date NULLS FIRST, price NULLS FIRST,
                              freight_value NULLS FIRST) AS rn
    FROM purchase_items
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND length(order_id) <= 50
      AND coalesce(length(product_id), 0) <= 50 AND coalesce(length(seller_id), 0) <= 50)
  WHERE rn = 1),
customers_l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, customer_unique_id, customer_state,
           row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at, customer_unique_id NULLS FIRST,
                              customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST,
                              customer_state NULLS FIRST) AS rn
    FROM buyers
    WHERE customer_id IS NOT NULL AND length(customer_id) <= 50
      AND coalesce(length(customer_unique_id), 0) <= 50 AND coalesce(length(customer_zip_code_prefix), 0) <= 10
      AND coalesce(length(customer_city), 0) <= 100 AND coalesce(length(customer_state), 0) <= 100)
  WHERE rn = 1),
measures AS (
  SELECT *, list_value(product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
                       product_length_cm, product_height_cm, product_width_cm) AS ms
  FROM products),
products_l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT product_id, product_category_name,
           row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, product_category_name NULLS FIRST) AS rn
    FROM measures
    WHERE product_id IS NOT NULL AND length(product_id) <= 50
      AND coalesce(length(product_category_name), 0) <= 100
      AND len(list_filter(ms, lambda m: m IS NOT NULL AND trim(m) <> '' AND NOT (
            regexp_matches(trim(m), '^[+-]?[0-9]+(\.0*)?$')
            AND TRY_CAST(regexp_extract(trim(m), '^([+-]?[0-9]+)', 1) AS HUGEINT) BETWEEN -2147483648 AND 2147483647))) = 0)
  WHERE rn = 1),
translation_l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT product_category_name, product_category_name_english,
           row_number() OVER (PARTITION BY product_category_name ORDER BY file_row_number) AS rn
    FROM (SELECT *, row_number() OVER () AS file_row_number FROM category_names)
    WHERE product_category_name IS NOT NULL AND length(product_category_name) <= 100)
  WHERE rn = 1),
payments_l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
           row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY ingested_at,
                              payment_type NULLS FIRST, payment_installments NULLS FIRST, payment_value NULLS FIRST) AS rn
    FROM payments
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND length(order_id) <= 50
      AND coalesce(length(payment_type), 0) <= 50)
  WHERE rn = 1),
kept AS (
  SELECT i.order_id, c.customer_state, i.price, i.freight_value, t.product_category_name_english AS category,
         o.order_purchase_timestamp
  FROM items_l i
  JOIN orders_l o ON o.order_id = i.order_id
  LEFT JOIN customers_l c ON c.customer_id = o.customer_id
  LEFT JOIN products_l p ON p.product_id = i.product_id
  LEFT JOIN translation_l t ON t.product_category_name = p.product_category_name
  WHERE o.order_status = 'delivered' AND i.price IS NOT NULL AND i.freight_value IS NOT NULL
    AND i.price > 0 AND i.price <= 10000 AND i.freight_value >= 0
    AND t.product_category_name_english IS NOT NULL AND c.customer_state IS NOT NULL),
cat_mode AS (
  SELECT order_id, category FROM (
    SELECT order_id, category, row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, category) AS rn
    FROM kept GROUP BY order_id, category)
  WHERE rn = 1),
pay_mode AS (
  SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, payment_type) AS rn
    FROM payments_l WHERE payment_type IS NOT NULL GROUP BY order_id, payment_type)
  WHERE rn = 1),
pay AS (
  SELECT order_id, avg(payment_installments::DOUBLE) AS payment_installments,
         sum(payment_value::DECIMAL(18,2))::DOUBLE AS payment_value
  FROM payments_l GROUP BY order_id),
order_facts AS (
  SELECT k.order_id, any_value(k.customer_state) AS customer_state,
         sum(k.price::DECIMAL(18,2))::DOUBLE AS order_ticket,
         sum(k.freight_value::DECIMAL(18,2))::DOUBLE AS freight_value,
         count(*)::BIGINT AS n_items,
         min(k.order_purchase_timestamp) AS order_date
  FROM kept k GROUP BY k.order_id),
facts AS (
  SELECT f.order_id, f.customer_state, f.order_ticket, f.freight_value, f.n_items, m.category AS product_category,
         f.order_date, least(1.0, greatest(0.0, f.freight_value / f.order_ticket)) AS freight_ratio,
         pm.payment_type, p.payment_installments, p.payment_value
  FROM order_facts f
  JOIN cat_mode m USING (order_id)
  LEFT JOIN pay_mode pm USING (order_id)
  LEFT JOIN pay p USING (order_id))
"""
