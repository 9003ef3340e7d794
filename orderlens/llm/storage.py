"""Tables and intermediate results in the folder that the whole cluster shares."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE = Path(__file__).resolve().parents[1]
#: Applications whose workers have the package.
_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Send this package to the Python workers, once for each application, so that they need not
    have it installed.  Only steps that are planned afterwards find it there."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED or not PACKAGE.is_dir():  # a package in an archive came with the job
        return
    path = f"{tempfile.mkdtemp(prefix='orderlens-')}/{PACKAGE.name}-code.zip"
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(PACKAGE.rglob("*.py")):
            archive.write(file, file.relative_to(PACKAGE.parent))
    context.addPyFile(path)
    _SHIPPED.add(context.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir; only a session without one gets its own."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    What reads the result starts from the files, so a lost executor costs a re-read and
    not the work before.
    """
    ship_code(df.sparkSession)
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A column name that no table of documents has.
ROW = "_row_key_of_stage"


def keyed(df: DataFrame) -> DataFrame:
    """``df`` with a unique key ROW for each row; written, so that the keys stay the same."""
    return written(df.withColumn(ROW, F.monotonically_increasing_id()), "keyed-rows")


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """As written(), in buckets by ``key``: a later join or grouping on it moves only the other side.

    Only a catalog table can say that its files are bucketed, so there is one until it has
    been read; its files stay.
    """
    spark, unique = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", f"{shared_dir(spark)}/{unique}").saveAsTable(unique)
    stored = spark.table(unique)
    spark.sql(f"DROP TABLE {unique}")
    return stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_code(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
