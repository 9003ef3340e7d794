"""Loading jobs: one per raw extract, the all-tables entry point, and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.sources.raw import RAW_TABLES, preview, read_raw
from orderlens.sources.rules import ALL_RULES, RULES_BY_TARGET
from orderlens.plans.context import workspace


def _ingest(target: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        ws = workspace(spark, source_dir)
        ws.reload([target])
        return ws.table(target)

    rule = RULES_BY_TARGET[target]
    job.__name__ = f"ingest_{rule.source}"
    job.__doc__ = (
        f"Load raw {rule.source} rows into the {target} table keyed by {', '.join(rule.key)}: "
        "validate and quarantine, keep the first row per key, replace the table."
    )
    return job


ingest_purchases = _ingest("orders")
ingest_purchase_items = _ingest("order_items")
ingest_payments = _ingest("payments")
ingest_reviews = _ingest("reviews")
ingest_buyers = _ingest("customers")
ingest_shops = _ingest("sellers")
ingest_products = _ingest("products")
ingest_zip_geo = _ingest("geolocation")
ingest_category_names = _ingest("category_translation")


def load_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all nine raw tables by their load rules; one audit row per table.

    They replace the earlier version in the shared folder of the session, and the jobs
    that follow start from them."""
    return workspace(spark, source_dir).reload([r.target for r in ALL_RULES])


def load_csv_extracts(spark: SparkSession, csv_dir: str) -> DataFrame:
    """As load_all_tables(), from CSV extracts named ``<table>.csv`` in ``csv_dir``."""
    return workspace(spark, csv_dir, "csv").reload([r.target for r in ALL_RULES])


# --------------------------------------------------------------------------- audits

# The eight declared relationships: (child table, column, parent table, column).
RELATIONSHIPS = [
    ("sellers", "seller_zip_code_prefix", "geolocation", "zip_code_prefix"),
    ("customers", "customer_zip_code_prefix", "geolocation", "zip_code_prefix"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("reviews", "order_id", "orders", "order_id"),
    ("payments", "order_id", "orders", "order_id"),
]


def orphan_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """Child rows with a non-null key, and rows and distinct keys that match no parent key."""
    keys = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_col).alias("_k")).distinct()
    orphans = keys.join(parents, "_k", "left_anti")
    a = keys.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("child_rows"))
    b = orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"), F.count(F.lit(1)).cast("long").alias("orphan_keys")
    )
    one = F.lit(1).alias("_one")
    return (
        a.select("*", one)
        .join(b.select("*", one), "_one")
        .select(F.lit(name).alias("relationship"), "child_rows", "orphan_rows", "orphan_keys")
    )


def fk_orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows and keys of the eight declared foreign keys of the loaded tables."""
    ws = workspace(spark, source_dir)
    parts = [
        orphan_counts(ws.table(c), cc, ws.table(p), pc, f"{c}.{cc}->{p}.{pc}") for c, cc, p, pc in RELATIONSHIPS
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and blank strings of every column of one table, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c.isNotNull() & (F.trim(c) == "")).alias(f"b__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b__{f.name}"))
    red = df.agg(*aggs)
    cols = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"n__{f.name}").cast("long").alias("nulls"),
                    F.col(f"b__{f.name}").cast("long").alias("blanks"),
                )
                for f in df.schema.fields
            ]
        )
    )
    return red.select(F.lit(table_name).alias("table_name"), F.col("_rows").cast("long").alias("rows"), cols).select(
        "table_name", "column_name", "rows", "nulls", "blanks", F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double")).alias("null_share")
    )


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and blanks of every column of the nine raw tables, before loading."""
    parts = [null_profile_of(read_raw(spark, source_dir, t), t) for t in RAW_TABLES]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def preview_orders(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` loaded orders by order id."""
    return preview(workspace(spark, source_dir).table("orders"), "order_id", n)


# --------------------------------------------------------------------------- reference SQL

# A product measure as loaded: blank gives NULL, an integer text ('40', '40.0') its value.
_MEASURES = [
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
]


def _measure_value(raw: str) -> str:
    return f"CASE WHEN trim({raw}) = '' THEN NULL ELSE TRY_CAST(regexp_extract(trim({raw}), '^([+-]?[0-9]+)', 1) AS INTEGER) END"


def _measure_bad(raw: str) -> str:
    return (
        f"({raw} IS NOT NULL AND trim({raw}) <> '' AND NOT coalesce(regexp_matches(trim({raw}), '^[+-]?[0-9]+(\\.0*)?$') "
        f"AND TRY_CAST(regexp_extract(trim({raw}), '^([+-]?[0-9]+)', 1) AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false))"
    )


# The nine tables as the load rules leave them: rejected rows dropped, then the first
# arrival per key (ties broken by the other columns, nulls first), NaN read as NULL.
LOADED_TABLES_SQL = f"""
WITH
orders_v AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date,
         row_number() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS LAST, customer_id NULLS FIRST,
           order_status NULLS FIRST, order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
           order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST,
           order_estimated_delivery_date NULLS FIRST) AS rn
  FROM purchases
  WHERE order_id IS NOT NULL AND length(order_id) <= 50 AND coalesce(length(customer_id), 0) <= 50
    AND coalesce(length(order_status), 0) <= 50),
order_items_v AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END AS freight_value,
         row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingested_at NULLS LAST, product_id NULLS FIRST,
           seller_id NULLS FIRST, shipping_limit_date NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST) AS rn
  FROM purchase_items
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND length(order_id) <= 50
    AND coalesce(length(product_id), 0) <= 50 AND coalesce(length(seller_id), 0) <= 50),
payments_v AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments,
         CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END AS payment_value,
         row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY ingested_at NULLS LAST,
           payment_type NULLS FIRST, payment_installments NULLS FIRST, payment_value NULLS FIRST) AS rn
  FROM payments
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND length(order_id) <= 50
    AND coalesce(length(payment_type), 0) <= 50),
reviews_v AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
         review_answer_timestamp,
         row_number() OVER (PARTITION BY review_id ORDER BY ingested_at NULLS LAST, order_id NULLS FIRST,
           review_score NULLS FIRST, review_comment_title NULLS FIRST, review_comment_message NULLS FIRST,
           review_creation_date NULLS FIRST, review_answer_timestamp NULLS FIRST) AS rn
  FROM reviews
  WHERE review_id IS NOT NULL AND length(review_id) <= 50 AND coalesce(length(order_id), 0) <= 50),
customers_v AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at NULLS LAST, customer_unique_id NULLS FIRST,
           customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST) AS rn
  FROM buyers
  WHERE customer_id IS NOT NULL AND length(customer_id) <= 50 AND coalesce(length(customer_unique_id), 0) <= 50
    AND coalesce(length(customer_zip_code_prefix), 0) <= 10 AND coalesce(length(customer_city), 0) <= 100
    AND coalesce(length(customer_state), 0) <= 100),
sellers_v AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
         row_number() OVER (PARTITION BY seller_id ORDER BY ingested_at NULLS LAST, seller_zip_code_prefix NULLS FIRST,
           seller_city NULLS FIRST, seller_state NULLS FIRST) AS rn
  FROM shops
  WHERE seller_id IS NOT NULL AND length(seller_id) <= 50 AND coalesce(length(seller_zip_code_prefix), 0) <= 10
    AND coalesce(length(seller_city), 0) <= 100 AND coalesce(length(seller_state), 0) <= 100),
products_p AS (
  SELECT product_id, product_category_name, ingested_at,
         {", ".join(f"{_measure_value(raw)} AS {name}" for raw, name in _MEASURES)}
  FROM products
  WHERE product_id IS NOT NULL AND length(product_id) <= 50 AND coalesce(length(product_category_name), 0) <= 100
    AND NOT ({" OR ".join(_measure_bad(raw) for raw, _ in _MEASURES)})),
products_v AS (
  SELECT * EXCLUDE (ingested_at),
         row_number() OVER (PARTITION BY product_id ORDER BY ingested_at NULLS LAST, product_category_name NULLS FIRST,
           {", ".join(f"{name} NULLS FIRST" for _, name in _MEASURES)}) AS rn
  FROM products_p),
geolocation_v AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
         CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END AS lat,
         CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END AS lng,
         geolocation_city AS city, geolocation_state AS state,
         row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY pos) AS rn
  FROM (SELECT *, row_number() OVER () AS pos FROM zip_geo)
  WHERE geolocation_zip_code_prefix IS NOT NULL AND length(geolocation_zip_code_prefix) <= 10
    AND coalesce(length(geolocation_city), 0) <= 100 AND coalesce(length(geolocation_state), 0) <= 100),
category_translation_v AS (
  SELECT product_category_name, product_category_name_english,
         row_number() OVER (PARTITION BY product_category_name ORDER BY pos) AS rn
  FROM (SELECT *, row_number() OVER () AS pos FROM category_names)
  WHERE product_category_name IS NOT NULL AND length(product_category_name) <= 100),
orders_t AS (SELECT * EXCLUDE (rn) FROM orders_v WHERE rn = 1),
order_items_t AS (SELECT * EXCLUDE (rn) FROM order_items_v WHERE rn = 1),
payments_t AS (SELECT * EXCLUDE (rn) FROM payments_v WHERE rn = 1),
reviews_t AS (SELECT * EXCLUDE (rn) FROM reviews_v WHERE rn = 1),
customers_t AS (SELECT * EXCLUDE (rn) FROM customers_v WHERE rn = 1),
sellers_t AS (SELECT * EXCLUDE (rn) FROM sellers_v WHERE rn = 1),
products_t AS (SELECT * EXCLUDE (rn) FROM products_v WHERE rn = 1),
geolocation_t AS (SELECT * EXCLUDE (rn) FROM geolocation_v WHERE rn = 1),
category_translation_t AS (SELECT * EXCLUDE (rn) FROM category_translation_v WHERE rn = 1)
"""

INGEST_PURCHASES_SQL = LOADED_TABLES_SQL + "SELECT * FROM orders_t"
INGEST_PURCHASE_ITEMS_SQL = LOADED_TABLES_SQL + "SELECT * FROM order_items_t"
INGEST_PAYMENTS_SQL = LOADED_TABLES_SQL + "SELECT * FROM payments_t"
INGEST_REVIEWS_SQL = LOADED_TABLES_SQL + "SELECT * FROM reviews_t"
INGEST_BUYERS_SQL = LOADED_TABLES_SQL + "SELECT * FROM customers_t"
INGEST_SHOPS_SQL = LOADED_TABLES_SQL + "SELECT * FROM sellers_t"
INGEST_PRODUCTS_SQL = LOADED_TABLES_SQL + "SELECT * FROM products_t"
INGEST_ZIP_GEO_SQL = LOADED_TABLES_SQL + "SELECT * FROM geolocation_t"
INGEST_CATEGORY_NAMES_SQL = LOADED_TABLES_SQL + "SELECT * FROM category_translation_t"

LOAD_ALL_TABLES_SQL = LOADED_TABLES_SQL + """
, counts(table_name, rows_read, rows_valid, rows_loaded) AS (
  SELECT 'orders', (SELECT count(*) FROM purchases), (SELECT count(*) FROM orders_v), (SELECT count(*) FROM orders_t)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM purchase_items), (SELECT count(*) FROM order_items_v),
    (SELECT count(*) FROM order_items_t)
  UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM payments_v),
    (SELECT count(*) FROM payments_t)
  UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), (SELECT count(*) FROM reviews_v),
    (SELECT count(*) FROM reviews_t)
  UNION ALL SELECT 'customers', (SELECT count(*) FROM buyers), (SELECT count(*) FROM customers_v),
    (SELECT count(*) FROM customers_t)
  UNION ALL SELECT 'sellers', (SELECT count(*) FROM shops), (SELECT count(*) FROM sellers_v),
    (SELECT count(*) FROM sellers_t)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM products_v),
    (SELECT count(*) FROM products_t)
  UNION ALL SELECT 'geolocation', (SELECT count(*) FROM zip_geo), (SELECT count(*) FROM geolocation_v),
    (SELECT count(*) FROM geolocation_t)
  UNION ALL SELECT 'category_translation', (SELECT count(*) FROM category_names),
    (SELECT count(*) FROM category_translation_v), (SELECT count(*) FROM category_translation_t))
SELECT table_name, rows_read::BIGINT AS rows_read, (rows_read - rows_valid)::BIGINT AS rows_rejected,
       (rows_valid - rows_loaded)::BIGINT AS rows_duplicate, rows_loaded::BIGINT AS rows_loaded
FROM counts
"""

FK_ORPHAN_AUDIT_SQL = LOADED_TABLES_SQL + """
, rel(relationship, k, parent_k) AS (
  SELECT 'sellers.seller_zip_code_prefix->geolocation.zip_code_prefix', s.seller_zip_code_prefix, g.zip_code_prefix
  FROM sellers_t s LEFT JOIN geolocation_t g ON g.zip_code_prefix = s.seller_zip_code_prefix
  UNION ALL
  SELECT 'customers.customer_zip_code_prefix->geolocation.zip_code_prefix', c.customer_zip_code_prefix, g.zip_code_prefix
  FROM customers_t c LEFT JOIN geolocation_t g ON g.zip_code_prefix = c.customer_zip_code_prefix
  UNION ALL
  SELECT 'orders.customer_id->customers.customer_id', o.customer_id, c.customer_id
  FROM orders_t o LEFT JOIN customers_t c ON c.customer_id = o.customer_id
  UNION ALL
  SELECT 'order_items.order_id->orders.order_id', i.order_id, o.order_id
  FROM order_items_t i LEFT JOIN orders_t o ON o.order_id = i.order_id
  UNION ALL
  SELECT 'order_items.product_id->products.product_id', i.product_id, p.product_id
  FROM order_items_t i LEFT JOIN products_t p ON p.product_id = i.product_id
  UNION ALL
  SELECT 'order_items.seller_id->sellers.seller_id', i.seller_id, s.seller_id
  FROM order_items_t i LEFT JOIN sellers_t s ON s.seller_id = i.seller_id
  UNION ALL
  SELECT 'reviews.order_id->orders.order_id', r.order_id, o.order_id
  FROM reviews_t r LEFT JOIN orders_t o ON o.order_id = r.order_id
  UNION ALL
  SELECT 'payments.order_id->orders.order_id', p.order_id, o.order_id
  FROM payments_t p LEFT JOIN orders_t o ON o.order_id = p.order_id)
SELECT relationship, count(k)::BIGINT AS child_rows,
       count(k) FILTER (WHERE parent_k IS NULL)::BIGINT AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE parent_k IS NULL)::BIGINT AS orphan_keys
FROM rel GROUP BY relationship
"""

PREVIEW_ORDERS_SQL = LOADED_TABLES_SQL + """
SELECT row_number() OVER (ORDER BY order_id)::INTEGER AS position, *
FROM (SELECT * FROM orders_t ORDER BY order_id LIMIT 5)
"""

# Columns of the nine raw extracts as delivered, with whether each holds text.
RAW_COLUMNS = {
    "purchases": [
        ("order_id", True), ("customer_id", True), ("order_status", True), ("order_purchase_timestamp", False),
        ("order_approved_at", False), ("order_delivered_carrier_date", False), ("order_delivered_customer_date", False),
        ("order_estimated_delivery_date", False), ("ingested_at", False),
    ],
    "purchase_items": [
        ("order_id", True), ("order_item_id", False), ("product_id", True), ("seller_id", True),
        ("shipping_limit_date", False), ("price", False), ("freight_value", False), ("ingested_at", False),
    ],
    "payments": [
        ("order_id", True), ("payment_sequential", False), ("payment_type", True), ("payment_installments", False),
        ("payment_value", False), ("ingested_at", False),
    ],
    "reviews": [
        ("review_id", True), ("order_id", True), ("review_score", False), ("review_comment_title", True),
        ("review_comment_message", True), ("review_creation_date", False), ("review_answer_timestamp", False),
        ("ingested_at", False),
    ],
    "buyers": [
        ("customer_id", True), ("customer_unique_id", True), ("customer_zip_code_prefix", True), ("customer_city", True),
        ("customer_state", True), ("ingested_at", False),
    ],
    "shops": [("seller_id", True), ("seller_zip_code_prefix", True), ("seller_city", True), ("seller_state", True), ("ingested_at", False)],
    "products": [
        ("product_id", True), ("product_category_name", True), ("product_name_lenght", True), ("product_description_lenght", True),
        ("product_photos_qty", True), ("product_weight_g", True), ("product_length_cm", True), ("product_height_cm", True),
        ("product_width_cm", True), ("ingested_at", False),
    ],
    "zip_geo": [
        ("geolocation_zip_code_prefix", True), ("geolocation_lat", False), ("geolocation_lng", False),
        ("geolocation_city", True), ("geolocation_state", True),
    ],
    "category_names": [("product_category_name", True), ("product_category_name_english", True)],
}


def _null_profile_branch(table: str, col: str, text: bool) -> str:
    blanks = f"count(*) FILTER (WHERE {col} IS NOT NULL AND trim({col}) = '')" if text else "0"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*)::BIGINT AS rows, "
        f"count(*) FILTER (WHERE {col} IS NULL)::BIGINT AS nulls, ({blanks})::BIGINT AS blanks, "
        f"count(*) FILTER (WHERE {col} IS NULL) / count(*) AS null_share FROM {table}"
    )


# Reference SQL: rows, nulls and blanks of every raw column, one branch per column.
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _null_profile_branch(t, c, text) for t, cols in RAW_COLUMNS.items() for c, text in cols
)
