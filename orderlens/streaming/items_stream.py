"""Continuous loading of order items: first arrival per (order, item number) wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.context import source_folder
from orderlens.plans.loading import LOADED_TABLES_SQL
from orderlens.sources.rules import ORDER_ITEMS
from orderlens.streaming.first_arrival import BATCH_COL, keyed_loader, read_existing, run_to_end, stream_folder, stream_source


def load_items_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the item stream from ``source_dir`` into ``out_dir`` until the input is drained.

    ``out_dir`` holds the table, its quarantine and the stream checkpoint; a
    second call with the same ``out_dir`` resumes where the first stopped.
    """
    base = out_dir.rstrip("/")
    table, quarantine, checkpoint = f"{base}/order_items", f"{base}/_quarantine/order_items", f"{base}/_checkpoint"
    run_to_end(stream_source(spark, source_dir, "purchase_items", files_per_batch), keyed_loader(ORDER_ITEMS, table, quarantine), checkpoint)
    loaded = read_existing(spark, table)
    if loaded is None:
        return spark.createDataFrame([], "order_id string, order_item_id int, product_id string, seller_id string, "
                                     "shipping_limit_date timestamp_ntz, price double, freight_value double")
    return loaded.drop(BATCH_COL)


def stream_ingest_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load purchase_items as a stream into the source's order-items table; a later run resumes,
    or starts anew if a file that was read has been rewritten.
    """
    base = source_folder(spark, source_dir)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder for the stream's table and checkpoint")
    return load_items_stream(spark, source_dir, stream_folder(spark, source_dir, "purchase_items", f"{base}/streams/order_items"))


# Reference SQL: drained in one pass, the stream holds exactly the batch-loaded items table.
ITEMS_STREAM_SQL = LOADED_TABLES_SQL + "SELECT * FROM order_items_t"
