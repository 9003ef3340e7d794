import tempfile

from orderlens.llm import decontamination, simhash


def test_stages_decide_by_row(spark):
    # made-up rows: delivered twice, without an id, and two texts under one id
    item = "which of these seven rivers flows north into the cold sea"
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "f g h i j"), (None, "f g h i j"), (2, item), (2, "k l m n o"), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_per_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "a b c d e"), (None, "f g h i j"), (2, item), (2, "k l m n o")], key=str)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean = decontamination.drop_contaminated(spark, docs, folder).collect()
    assert sorted(map(tuple, clean), key=str) == sorted([r for r in rows if r[1] != item], key=str)
