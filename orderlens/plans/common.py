"""Small plan helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_groups(df: DataFrame, col: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col`` (per ``by``), ties by value ascending.

    Returns (by..., group, idx, n_rows) with idx 0..k-1 in that order.  The
    result has at most k rows per segment, which bounds what later broadcasts carry.
    """
    by = list(by)
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(*by).orderBy(F.desc("n_rows"), F.asc(col)) if by else Window.orderBy(F.desc("n_rows"), F.asc(col))
    ranked = counts.withColumn("idx", F.row_number().over(w) - 1).where(F.col("idx") < k)
    return ranked.select(*by, F.col(col).alias("group"), F.col("idx").cast("int").alias("idx"), "n_rows")


def fixed_groups(spark, labels: Sequence[str]) -> DataFrame:
    """A group table for a fixed list of labels, in list order."""
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "group string, idx int")


def tag_groups(df: DataFrame, groups: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose ``col`` is one of ``groups`` and add its ordinal as ``_g``.

    ``groups`` holds at most k rows per segment, so it is broadcast."""
    g = groups.select(*by, F.col("group").alias(col), F.col("idx").alias("_g"))
    return df.join(F.broadcast(g), list(by) + [col], "inner")


def one_row_join(df: DataFrame, one: DataFrame) -> DataFrame:
    """Attach the columns of a single-row result to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")
