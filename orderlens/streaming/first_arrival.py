"""First-arrival-wins loading of a stream into a keyed table.

Each micro-batch is validated with the table's load rules; rejected rows go
to a quarantine and valid rows keep the earliest arrival per key.  A row is
appended only when its key is not already in the table, so a later row with
the same key never replaces the first one, however late it comes.

Exactly-once output rests on two things: the stream checkpoint records which
source files each batch read, and every batch writes its rows into its own
partition (``batch_id=<n>``) with a dynamic partition overwrite.  When a run
stops after writing but before committing a batch, the restarted run replays
that batch with the same id and overwrites the same partition, and the key
check only looks at partitions of earlier batches, so nothing is lost or
written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlens.sources import ingest
from orderlens.sources.rules import LoadRule

BATCH_COL = "batch_id"


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of ``batch_id``, replacing only that partition."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def first_rows(batch: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Earliest row per key inside one micro-batch; later columns only break exact-time ties."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order], *[F.col(c).asc_nulls_first() for c in columns if c not in key])
    return batch.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def new_keys_only(spark: SparkSession, rows: DataFrame, table_path: str, key: list[str], batch_id: int) -> DataFrame:
    """Rows whose key is not in the table's partitions written by earlier batches."""
    existing = read_existing(spark, table_path)
    if existing is None:
        return rows
    earlier = existing.where(F.col(BATCH_COL) < batch_id).select(*key)
    return rows.join(earlier, key, "left_anti")


def keyed_loader(rule: LoadRule, table_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that loads micro-batches of ``rule.source`` into ``table_path``."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        flagged = ingest.flag_rows(batch, rule)
        rejects = flagged.where(F.col(ingest.REASON).isNotNull())
        write_batch(rejects.select(*[c for c in rejects.columns if not c.startswith("_")]), quarantine_path, batch_id)
        valid = flagged.where(F.col(ingest.REASON).isNull())
        first = first_rows(valid, list(rule.key), [ingest.ARRIVAL], rule.names).select(*rule.names)
        write_batch(new_keys_only(spark, first, table_path, list(rule.key), batch_id), table_path, batch_id)

    return load_batch


def stream_source(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of extract ``name`` arriving in ``folder``: files named
    ``name.parquet`` or files inside a ``name.parquet`` folder."""
    base = folder.rstrip("/")
    try:
        schema = spark.read.parquet(f"{base}/{name}.parquet").schema
        files = spark.read.parquet(f"{base}/{name}.parquet").inputFiles()
        nested = not any(f.rstrip("/").endswith(f"/{name}.parquet") for f in files)
    except AnalysisException:
        raise ValueError(f"no extract {name} in {folder}") from None
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if nested:
        return reader.parquet(f"{base}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def stream_folder(spark: SparkSession, folder: str, name: str, base: str) -> str:
    """The folder under ``base`` in which the stream of extract ``name`` goes on.

    A stream knows the files it has read by their paths only.  So ``base`` keeps their sizes and
    times, and when one of them has been rewritten, the stream starts anew in the next folder.
    Files that are new or gone since the last run change nothing.
    """
    files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{name}.parquet").select("path", "modificationTime", "length")
    known, start = read_existing(spark, f"{base}/files"), 0
    if known is not None:
        start = known.agg(F.max("start")).first()[0] or 0
        known = known.where(F.col("start") == start)
        same = F.struct("modificationTime", "length")
        rewritten = files.select("path", same.alias("now")).join(known.select("path", same.alias("then")), "path").where("now != then")
        if rewritten.isEmpty():
            files = files.join(known, "path", "left_anti")
        else:
            start += 1
    files.withColumn("start", F.lit(start)).write.mode("append").parquet(f"{base}/files")
    return f"{base}/{start}"


def run_to_end(stream: DataFrame, fn, checkpoint: str) -> None:
    """Process everything available now, then stop (a restart resumes from ``checkpoint``)."""
    q = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
