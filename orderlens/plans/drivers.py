"""Which factors move order value when the others are held constant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import calendar as cal
from orderlens.operators.regression import least_squares
from orderlens.plans.common import top_groups
from orderlens.plans.context import workspace

TOP_CATEGORIES = 10
#: The value of each factor that the others are compared with.
BASELINES = {"region": "Sudeste", "time_slot": "Tarde", "season": cal.NORMAL_SEASON, "payment_type": "credit_card"}


def driver_model(orders: DataFrame) -> DataFrame:
    """Least squares of ln(order_ticket) on basket, freight, calendar, region, payment and category.

    ``orders`` has the columns of the order facts.  Each value of a factor but its baseline
    is a term of its own; categories beyond the TOP_CATEGORIES most frequent are the baseline.
    """
    orders = orders.where(F.col("order_date").isNotNull() & F.col("payment_type").isNotNull()).select(
        "order_ticket", "n_items", "freight_ratio", "payment_type", F.col("product_category").alias("category"),
        cal.post_salary("order_date").alias("post_salary"), cal.is_weekend("order_date").alias("is_weekend"),
        cal.region("customer_state").alias("region"), cal.time_slot("order_date").alias("time_slot"), cal.season("order_date").alias("season"),
    )
    # the values of factors are a few dozen names, whatever the number of orders
    present = orders.agg(*(F.array_sort(F.collect_set(c)).alias(c) for c in BASELINES)).first()
    values = {factor: [v for v in present[factor] if v != baseline] for factor, baseline in BASELINES.items()}
    values["category"] = sorted(r.group for r in top_groups(orders, "category", TOP_CATEGORIES).collect())
    terms = {c: F.col(c) for c in ("n_items", "freight_ratio", "post_salary", "is_weekend")}
    terms |= {f"{factor}={v}": F.coalesce(F.col(factor) == v, F.lit(False)) for factor, vs in values.items() for v in vs}
    return least_squares(orders, terms, F.log("order_ticket"))


def ticket_driver_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """One linear model of log ticket over all delivered orders with a date and a payment type."""
    return driver_model(workspace(spark, source_dir).facts())
