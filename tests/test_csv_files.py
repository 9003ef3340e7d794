import csv
import io
import os
import random
import tempfile

import pytest

from orderlens.sources.csv_files import FILE_COL, ROW_COL, read_csv

#: Made up for the test: what quotes may hold.
VALUES = [None, "plain", "a,b", 'say "hi"', "two\nlines", "cr\r\nlf", " outer blanks ", "back\\slash", "🎉 é", '"', "\n\n", ",", "NA", "00012"]


def write(path, rows, end="\r\n", mark="\ufeff"):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end, quoting=csv.QUOTE_NOTNULL)
    out.write(f"{mark}id,text,other{end}")
    writer.writerows(rows)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(out.getvalue())


@pytest.mark.parametrize("end, mark, block", [("\r\n", "\ufeff", 64), ("\n", "", 200), ("\r\n", "", 1 << 20)])
def test_quoted_values_survive_blocks(spark, end, mark, block):
    rnd = random.Random(block)
    rows = [(str(i), rnd.choice(VALUES), rnd.choice(VALUES)) for i in range(300)] + [("300", "x\n" * 500, '","')]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(f"{folder}/a.csv", rows, end, mark)
    write(f"{folder}/b.csv", rows[:7], end, mark)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        table = read_csv(spark, folder, with_position=True)
        assert table.columns == ["id", "text", "other", FILE_COL, ROW_COL]
        out = table.orderBy(FILE_COL, ROW_COL).collect()
        assert block > 1000 or table.rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert [tuple(r)[:3] for r in out] == [*rows, *rows[:7]]
    assert {os.path.basename(r[FILE_COL]) for r in out} == {"a.csv", "b.csv"}


def test_header_alone(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(f"{folder}/a.csv", [])
    assert read_csv(spark, f"{folder}/a.csv").collect() == []
