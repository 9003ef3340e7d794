import random
import tempfile

import numpy as np

from orderlens.llm import toxicity


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    r = np.random.default_rng(5)
    x = (r.random((6000, 4)) < 0.4).astype(float)
    score = x @ [2.0, -1.0, 0.0, 1.0]
    grades = (score + r.logistic(size=6000) > np.array([[0.5], [2.0], [3.0]])).sum(axis=0)
    rows, terms = np.nonzero(x)
    weights, cuts = toxicity.fit(rows, terms, np.ones(len(rows)), grades, 4)
    assert np.allclose(weights, [2, -1, 0, 1], atol=0.2)
    assert np.allclose(cuts, [0.5, 2, 3], atol=0.25)


def made_up(n, seed):
    """Texts of invented words, of which some hold one of ten words that stand for insults."""
    r = random.Random(seed)
    plain = ["".join(r.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = []
    for i in range(n):
        toxic = int(i % 5 == 0)
        text = r.choices(plain, k=r.randrange(20, 80))
        for _ in range(toxic * r.randrange(1, 6)):
            text.insert(r.randrange(len(text)), f"zz{r.choice('klmnopqrst')}")
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_accuracy_and_severity(spark):
    rows = made_up(1200, 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, 1, x) for i, _, x in rows if i < 600], "doc_id long, quality long, toxic long")
    out = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    held = [(out[i].toxic, bool(x)) for i, _, x in rows[600:]]
    assert sum(a == b for a, b in held) / len(held) > 0.97
    assert all(0 <= r.severity <= 2 for r in out.values())
    mean = lambda few: np.mean([out[i].severity for i, t, x in rows if x and (t.count("zz") <= 1) == few])
    assert mean(False) > mean(True)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, toxic int")
    out = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(out) == 4 and not any(r.toxic or r.severity for r in out)
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels.limit(0))).count() == 0


def test_toxic_rows_without_an_id_go_and_clean_rows_under_a_toxic_id_stay(spark):
    rows = made_up(600, 3)
    clean, toxic = rows[1][1], rows[1][1] + " zzk zzl zzm zzn"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic long").write.parquet(f"{folder}/labels.parquet")
    odd = [(None, toxic), (None, clean), (9000, toxic), (9000, clean)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + odd, "doc_id long, text string")
    kept = toxicity.drop_toxic(spark, docs, folder).where("doc_id is null or doc_id = 9000").collect()
    assert {tuple(r) for r in kept} == {(None, clean), (9000, clean)}


def test_labelled_documents_without_words_are_trained_on(spark):
    # made-up texts; a few labelled ones are null, empty or hold no word
    rows = [(k, "vile words" if k % 2 else "kind words") for k in range(80)] + [(80, None), (81, ""), (82, "12 + 3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, toxic int")
    toxic = {r.doc_id for r in toxicity.score(docs, toxicity.train(docs, labels)).where("toxic").collect()}
    assert {k for k in range(80) if k % 2} == {k for k in toxic if k < 80}
