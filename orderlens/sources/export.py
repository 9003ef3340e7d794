"""Export of loaded tables to a relational database through Spark's JDBC writer.

Rows go in insert batches (100 rows by default), one connection per
partition, and the target table is replaced.  Spark's writer creates tables
from column types only; key constraints are declared on the database side
after the load, as the source system did after its bulk load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 100,
    connections: int | None = None,
) -> None:
    """Replace ``table`` in the database at ``url`` with ``df``; ``connections`` caps concurrent writers."""
    out = df.coalesce(connections) if connections else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size).mode("overwrite")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None, batch_size: int = 100) -> None:
    """Write each loaded table under its loaded name."""
    for name, df in tables.items():
        write_jdbc(df, url, name, properties, batch_size)
