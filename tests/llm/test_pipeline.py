import random
import tempfile

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark):
    # made-up texts: toxic ones share a few marked words
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdefghij", k=5)) for _ in range(2000)]
    text = lambda n=60: " ".join(r.choices(vocabulary, k=n))
    item = text(30)
    rows = [(k, f"{text()} vile{k % 3} vile{(k + 1) % 3} {text(5)}" if k % 4 == 0 else text(), 1) for k in range(400)]
    labels = [(k, int(k % 4 == 0)) for k in range(0, 400) if k % 8 < 6]
    odd = [(1000, None, 1), (1001, "", None), (1002, rows[1][1], 1), rows[2], (1003, f"{text(20)} {item} {text(9)}", 1), (None, text(), 1), (2**60 + 1, text(), 1)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, row_key int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = [x.doc_id for x in corpus_pipeline.run(spark, folder).collect()]
    clean = {k for k in range(400) if k % 4}
    assert len(kept) == len(set(kept)) and clean | {None, 2**60 + 1} <= set(kept)
    assert set(kept) - clean - {None, 2**60 + 1} in ({1000}, {1001})  # one of the two without words

    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in {"documents": docs.schema, "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
