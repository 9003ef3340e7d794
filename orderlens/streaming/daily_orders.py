"""Daily order counts and delivered share maintained from the order stream.

Each order counts once, in the calendar day of its purchase, with the status
of its first-arrived row; rows arriving weeks late still land in their
purchase day.  Every micro-batch appends, under its own batch partition, the
orders seen for the first time and their per-day counts; the daily table is
the sum of those partial counts.  Replaying a batch after a restart rewrites
the same partitions, so no order is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.context import source_folder
from orderlens.streaming.first_arrival import BATCH_COL, first_rows, new_keys_only, read_existing, run_to_end, stream_folder, stream_source, write_batch

ARRIVAL = "ingested_at"


def daily_counts(partials: DataFrame) -> DataFrame:
    """The daily table: partial counts of all batches summed per purchase day."""
    g = partials.groupBy("purchase_date").agg(
        F.sum("n_orders").cast("long").alias("n_orders"), F.sum("n_delivered").cast("long").alias("n_delivered")
    )
    return g.select("purchase_date", "n_orders", "n_delivered", (F.col("n_delivered") / F.col("n_orders")).alias("delivered_share"))


def daily_loader(seen_path: str, partial_path: str):
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("order_id").isNotNull()).select(
            "order_id", "order_status", "order_purchase_timestamp", ARRIVAL
        )
        first = first_rows(rows, ["order_id"], [ARRIVAL], ["order_status", "order_purchase_timestamp"])
        new = new_keys_only(spark, first.select("order_id", "order_status", "order_purchase_timestamp"), seen_path, ["order_id"], batch_id)
        new = new.select(
            "order_id",
            F.to_date("order_purchase_timestamp").alias("purchase_date"),
            (F.col("order_status") == "delivered").cast("int").alias("delivered"),
        )
        write_batch(new, seen_path, batch_id)
        written = spark.read.parquet(seen_path).where(F.col(BATCH_COL) == batch_id)
        partial = written.where(F.col("purchase_date").isNotNull()).groupBy("purchase_date").agg(
            F.count(F.lit(1)).alias("n_orders"), F.sum("delivered").alias("n_delivered")
        )
        write_batch(partial, partial_path, batch_id)

    return load_batch


def run_daily_orders(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the order stream from ``source_dir`` until drained; return the daily table."""
    base = out_dir.rstrip("/")
    seen, partial, checkpoint = f"{base}/orders_seen", f"{base}/daily_partial", f"{base}/_checkpoint"
    run_to_end(stream_source(spark, source_dir, "purchases", files_per_batch), daily_loader(seen, partial), checkpoint)
    partials = read_existing(spark, partial)
    if partials is None:
        return spark.createDataFrame([], "purchase_date date, n_orders bigint, n_delivered bigint, delivered_share double")
    return daily_counts(partials)


def stream_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order counts from the purchases stream, in the source's own folder; a later run resumes,
    or starts anew if a file that was read has been rewritten.
    """
    base = source_folder(spark, source_dir)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder for the stream's tables and checkpoint")
    return run_daily_orders(spark, source_dir, stream_folder(spark, source_dir, "purchases", f"{base}/streams/daily_orders"))


# Reference SQL over the purchases extract read whole: the first-arrived row of each order
# (earliest ingested_at, then status and purchase time, nulls first) counted in its purchase day.
DAILY_ORDERS_SQL = """
WITH firsts AS (
  SELECT order_status, order_purchase_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS LAST, order_status NULLS FIRST,
                                 order_purchase_timestamp NULLS FIRST) AS rn
    FROM purchases WHERE order_id IS NOT NULL)
  WHERE rn = 1)
SELECT order_purchase_timestamp::DATE AS purchase_date, count(*)::BIGINT AS n_orders,
       count(*) FILTER (WHERE order_status = 'delivered')::BIGINT AS n_delivered,
       count(*) FILTER (WHERE order_status = 'delivered') / count(*) AS delivered_share
FROM firsts WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""
