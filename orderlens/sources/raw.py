"""Readers of raw extracts.

Raw extracts arrive as Parquet or CSV, one file or folder for each table.
Columns are read as given; typing and validation happen in ``ingest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.csv_files import FILE_COL, ROW_COL, read_csv

RAW_TABLES = (
    "purchases",
    "purchase_items",
    "payments",
    "reviews",
    "buyers",
    "shops",
    "products",
    "zip_geo",
    "category_names",
)


def read_raw(spark: SparkSession, source_dir: str, name: str, with_position: bool = False, kind: str = "parquet") -> DataFrame:
    """Read one raw extract of the given ``kind``, parquet or csv.  ``with_position`` adds the file
    and row index of each row, which is how "first in file order" is decided for extracts
    without arrival times."""
    path = f"{source_dir.rstrip('/')}/{name}.{kind}"
    if kind == "csv":
        return read_csv(spark, path, with_position)
    df = spark.read.parquet(path)
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias(FILE_COL), F.col("_metadata.row_index").alias(ROW_COL))
    return df


def preview(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """First ``n`` rows by ``order_by`` with their 1-based position."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    top = df.orderBy(*cols).limit(n)
    from pyspark.sql import Window

    return top.select(F.row_number().over(Window.orderBy(*cols)).cast("int").alias("position"), *df.columns)
