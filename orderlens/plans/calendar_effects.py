"""Calendar effects: working-day position in the month and distance to retail events.

Both features are column expressions on each order's purchase date (holiday
and event dates come from date rules evaluated per row), so tagging orders is
a narrow projection of the order facts: no calendar table, no join and no
shuffle.  Only the volume-by-offset report aggregates, to a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import calendar as cal
from orderlens.plans.common import one_row_join
from orderlens.plans.context import workspace

PAYDAY_BUSINESS_DAYS = (5, 9)
EVENT_WINDOW = 30


def tag_business_days(facts: DataFrame, first: int = PAYDAY_BUSINESS_DAYS[0], last: int = PAYDAY_BUSINESS_DAYS[1]) -> DataFrame:
    """Per order: purchase date, whether it is a working day, its working-day number in the
    month, the month's working days and a flag for working days ``first`` to ``last``."""
    dated = facts.select("order_id", F.to_date("order_date").alias("purchase_date"), "order_ticket")
    tagged = dated.select(
        "*",
        cal.is_business_day("purchase_date").alias("is_business_day"),
        cal.business_day_of_month("purchase_date").alias("business_day"),
        cal.business_days_in_month("purchase_date").alias("business_days_in_month"),
    )
    return tagged.withColumn("business_payday", F.col("is_business_day") & F.col("business_day").between(first, last))


def business_day_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Working-day number within the month of every delivered order (national holidays and
    weekends are not working days) and whether it falls on working days 5 to 9."""
    return tag_business_days(workspace(spark, source_dir).facts())


def tag_events(facts: DataFrame, window: int = EVENT_WINDOW) -> DataFrame:
    """Per order: the nearest commercial event within ``window`` days and the signed offset
    (order date minus event date); orders far from every event get nulls."""
    ev = facts.select("order_id", "order_ticket", F.to_date("order_date").alias("purchase_date")).withColumn(
        "_ev", cal.nearest_event("purchase_date", window)
    )
    return ev.select("order_id", "order_ticket", "purchase_date", "_ev.event", "_ev.event_date", "_ev.days_to_event")


#: The retail events of the study; the calendar knows further ones.
STUDY_EVENTS = ("dia_das_maes", "dia_dos_pais", "dia_das_criancas", "black_friday", "natal")


def order_event_offsets(spark: SparkSession, source_dir: str, window: int = EVENT_WINDOW) -> DataFrame:
    """The nearest of STUDY_EVENTS within ``window`` days of each order, and its signed distance in days."""
    nearest = cal.nearest_event("order_date", window, STUDY_EVENTS).alias("near")
    rows = workspace(spark, source_dir).facts().select("order_id", nearest)
    return rows.select("order_id", "near.event", "near.event_date", F.col("near.days_to_event").cast("int").alias("day_offset"))


def days_to_event(spark: SparkSession, source_dir: str, window: int = EVENT_WINDOW) -> DataFrame:
    """Order volume and ticket by signed day offset to the nearest retail event.

    One row per (event, days_to_event) with orders: count, share of all dated
    orders, mean and total ticket.  The aggregation is partial per task, so
    the shuffle carries at most (events x offsets) rows per task.
    """
    tagged = tag_events(workspace(spark, source_dir).facts(), window)
    dated = tagged.where(F.col("purchase_date").isNotNull())
    total = dated.agg(F.count(F.lit(1)).alias("_total"))
    by_offset = dated.where(F.col("event").isNotNull()).groupBy("event", "days_to_event").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("order_ticket").alias("mean_ticket"),
        F.sum(F.col("order_ticket").cast("decimal(18,2)")).cast("double").alias("total_ticket"),
    )
    return one_row_join(by_offset, total).select(
        "event",
        F.col("days_to_event").cast("int").alias("days_to_event"),
        "n_orders",
        (F.col("n_orders") / F.col("_total")).alias("share_of_orders"),
        "mean_ticket",
        "total_ticket",
    )
