"""Geographic enrichment of orders: capital or interior, and the state's income quintile.

Both come from lookups that the order extracts do not carry: a table of state
capitals (state, city) and optionally a table of income per state.  Cities
and states are compared in a normal form (trimmed, lower-case city without
accents and repeated blanks; upper-case state), since the extracts spell the
same place several ways.

The lookups hold about one row per state, so they are broadcast after a row
count check; the order side is joined to its customer on the keys it is
already shuffled by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.facts import lookup_side
from orderlens.plans.context import workspace

# Accented letters of Portuguese place names and their plain forms.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
PLAIN = "aaaaaeeeeiiiiooooouuuuc"

# Lookups are broadcast only up to this many rows (states are a few dozen); larger
# ones are joined by the planner's shuffle join.
MAX_LOOKUP_ROWS = 10_000


def city_key(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.translate(F.lower(F.trim(c)), ACCENTED, PLAIN), r"\s+", " ")


def state_key(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def order_places(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, state_key, city_key, customer_state, customer_city) of each order's customer."""
    cust = customers.select(
        "customer_id",
        "customer_state",
        "customer_city",
        state_key("customer_state").alias("state_key"),
        city_key("customer_city").alias("city_key"),
    )
    return orders.select("order_id", "customer_id").join(cust, "customer_id", "left").drop("customer_id")


def income_quintiles(state_income: DataFrame) -> DataFrame:
    """(state_key, income, income_quintile): states split into five groups by income, 1 = lowest.

    The window runs over the lookup itself, one row per state."""
    per_state = state_income.select(state_key("state").alias("state_key"), F.col("income").cast("double").alias("income")).groupBy(
        "state_key"
    ).agg(F.avg("income").alias("income"))
    return per_state.select("state_key", "income", F.ntile(5).over(Window.orderBy("income", "state_key")).alias("income_quintile"))


def tag_geography(facts: DataFrame, places: DataFrame, capitals: DataFrame, state_income: DataFrame | None = None) -> DataFrame:
    """Per order: state, city, 'capital' (any city that the lookup lists for the state) or
    'interior' (null when the state has no capital in the lookup) and the income quintile of the state (null without an income table)."""
    caps = capitals.select(state_key("state").alias("state_key"), city_key("city").alias("city_key")).groupBy("state_key").agg(
        F.collect_set("city_key").alias("capital_keys")
    )
    j = facts.select("order_id").join(places, "order_id", "left").join(lookup_side(caps, MAX_LOOKUP_ROWS), "state_key", "left")
    urban = F.when(F.col("capital_keys").isNull(), None).when(F.array_contains("capital_keys", F.col("city_key")), "capital").otherwise("interior")
    if state_income is not None:
        j = j.join(lookup_side(income_quintiles(state_income), MAX_LOOKUP_ROWS), "state_key", "left")
    else:
        j = j.withColumn("income_quintile", F.lit(None).cast("int"))
    return j.select(
        "order_id",
        "customer_state",
        "customer_city",
        urban.alias("urban_class"),
        F.col("income_quintile").cast("int").alias("income_quintile"),
    )


def enrich_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capital/interior flag and state income quintile for every delivered order, from the
    lookups ``capital_cities`` (state, city) and ``state_income`` (state, income)."""
    ws = workspace(spark, source_dir)
    places = order_places(ws.table("orders"), ws.table("customers"))
    return tag_geography(ws.facts(), places, ws.raw("capital_cities"), ws.raw("state_income"))
