"""CSV files with line breaks inside quotes, read by many tasks.

Spark's own reader gives a whole file to one task once quoted values may hold line breaks,
as a task that starts within a file can't tell whether it is inside quotes.  The number of
quotes before it settles that: a first pass counts the quotes of each block of a file, and a
second pass puts the lines of each block together to records.  Only records that cross the
border of two blocks are moved.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_COL = "_src_file"
ROW_COL = "_src_row"
QUOTE = '"'
MARK = "\ufeff"  # byte-order mark

_RECORDS = "file string, at long, part string, record string"


def _batch(file: pa.Array, at: np.ndarray, part: str | None, record: pa.Array) -> pa.RecordBatch:
    """``part`` is that of the first record; the others are whole."""
    parts = pa.concat_arrays([pa.array([part], pa.string()), pa.nulls(len(at) - 1, pa.string())])
    return pa.RecordBatch.from_arrays([file, pa.array(at, pa.int64()), parts, record], ["file", "at", "part", "record"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut where another file or block starts."""
    for batch in batches:
        file, block = batch.column(0), batch.column(1).to_numpy()
        new = (block[1:] != block[:-1]) | pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(block)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _records(batches: Iterator[pa.RecordBatch], inside: dict[tuple[str, int], bool]) -> Iterator[pa.RecordBatch]:
    """(file, at, part, record) of the lines (file, block, line) of some blocks, in file order.

    ``at`` grows along a file.  ``part`` is null for a whole record, 'first' for one that goes
    on in the next block, and 'next' for what continues the block before.
    """
    now, quoted, lines, start, part, number = None, False, [], 0, None, 0

    def unfinished() -> pa.RecordBatch:
        return _batch(pa.array([now[0]]), np.array([start]), part or "first", pa.array(["\n".join(lines)]))

    for batch in _blocks(batches):
        file, block, line = batch.columns
        if now != (own := (file[0].as_py(), block[0].as_py())):
            if lines:
                yield unfinished()
            now, number, lines = own, 0, []
            quoted = inside[now]
            part = "next" if quoted else None
        within = (np.cumsum(pc.count_substring(line, QUOTE).to_numpy()) + quoted) % 2 == 1
        ends = np.flatnonzero(~within) + 1
        at = now[1] + number + np.r_[0, ends]
        if lines:
            at[0] = start
        if len(ends):
            record = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), line), "\n")
            if lines:
                record = pa.concat_arrays([pa.array(["\n".join([*lines, record[0].as_py()])]), record[1:]])
            yield _batch(file[: len(ends)], at[:-1], part, record)
            lines, part = [], None
        start, quoted, number = int(at[-1]), bool(within[-1]), number + len(line)
        lines += line[int(ends[-1]) if len(ends) else 0 :].to_pylist()
    if lines:
        yield unfinished()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, at, record) of every record of the CSV files at ``path``, the header included."""
    meta = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        meta["file_path"].alias("file"), meta["file_block_start"].alias("block"), F.col("value").alias("line")
    )
    quotes = F.length("line") - F.length(F.replace("line", F.lit(QUOTE), F.lit("")))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    # one flag for each block of spark.sql.files.maxPartitionBytes
    inside = {(r.file, r.block): r.odd for r in blocks.select("file", "block", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("odd")).toLocalIterator()}
    shared = spark.sparkContext.broadcast(inside)
    found = lines.mapInArrow(lambda batches: _records(batches, shared.value), _RECORDS)

    in_file = Window.partitionBy("file").orderBy("at")
    borders = lines.mapInArrow(lambda batches: (r.filter(r.column("part").is_valid()) for r in _records(batches, shared.value)), _RECORDS)
    pieces = borders.withColumn("number", F.sum((F.col("part") == "first").cast("int")).over(in_file))
    joined = pieces.groupBy("file", "number").agg(
        F.min("at").alias("at"), F.array_join(F.array_sort(F.collect_list(F.struct("at", "record"))).getField("record"), "\n").alias("record")
    )
    return found.where("part is null").select("file", "at", "record").unionByName(joined.select("file", "at", "record"))


def read_csv(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """The rows of a CSV file, or of a folder of them, with every column as text.

    Files are UTF-8, with or without a byte-order mark, and have the same header.  Records end
    with LF or CR LF.  Whatever stands within quotes belongs to the value; inner quotes are
    doubled.  An empty field, quoted or not, is null.  ``with_position`` adds the file and a
    number that grows along it.
    """
    names = [name.lstrip(MARK) for name in spark.read.option("header", True).csv(path).columns]
    text = F.when(F.endswith("record", F.lit("\r")), F.left("record", F.length("record") - 1)).otherwise(F.col("record"))
    schema = ", ".join(f"`{name}` string" for name in names)
    parsed = F.from_csv(text, F.lit(schema), {"escape": QUOTE, "multiLine": "true", "emptyValue": "", "nullValue": "", "maxCharsPerColumn": "-1"})
    rows = csv_records(spark, path).where((F.col("at") > 0) & (text != "")).select("file", "at", F.inline(F.array(parsed)))
    position = [F.col("file").alias(FILE_COL), F.col("at").alias(ROW_COL)] if with_position else []
    return rows.select(*(F.col(f"`{name}`") for name in names), *position)
