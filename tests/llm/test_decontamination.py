import random

import numpy as np
from pyspark.sql import Row

from orderlens.llm import decontamination


def slow_common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for k, y in enumerate(b):
            row[k + 1] = before[k] + 1 if x == y else max(before[k + 1], row[k])
    return row[-1]


def test_common_length():
    r = random.Random(1)
    for _ in range(200):
        a, b = ([r.randrange(6) for _ in range(r.randrange(1, 90))] for _ in range(2))
        assert decontamination.common_length(a, np.array(b)) == slow_common_length(a, b)


def test_finds_reworded_items_and_leaves_others(spark):
    r = random.Random(4)
    vocabulary = ["".join(r.choices("abcdefghij", k=5)) for _ in range(3000)]
    text = lambda n: r.choices(vocabulary, k=n)
    items = [text(r.choice([18, 40, 60, 150])) for _ in range(30)]
    docs = [text(r.randrange(5, 400)) for _ in range(300)]
    held = set()
    for k, item in enumerate(items[:20]):  # every sixth word is another one
        copy = [w if n % 6 else r.choice(vocabulary) for n, w in enumerate(item)]
        at = r.randrange(len(docs[k]))
        docs[k][at:at] = copy
        held.add((k, k))
    rows = [(i, " ".join(x).capitalize() + ".", 1) for i, x in enumerate(docs)]
    df = spark.createDataFrame([*rows, (900, None, 1), (901, "", 1), rows[0]], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (98, None), (99, "..")], "item_id long, text string")
    found = decontamination.contaminated(df, bench).collect()
    assert {(x.doc_id, x.item_id) for x in found} == held
    assert len(found) == len(held) + 1  # a repeated row is found twice
    assert decontamination.contaminated(df, bench.limit(0)).count() == 0
    assert decontamination.contaminated(df.limit(0), bench).count() == 0


def test_finds_items_of_frequent_words_and_items_in_many_documents(spark):
    # made-up texts of a few very frequent words among many rare ones
    r = random.Random(6)
    frequent = ["".join(r.choices("klmnop", k=3)) for _ in range(40)]
    rare = ["".join(r.choices("abcdefghij", k=5)) for _ in range(3000)]
    text = lambda n: [r.choice(frequent if r.random() < 0.5 else rare) for _ in range(n)]
    spread, plain = text(30), r.choices(frequent, k=30)
    items = [spread, plain, *(text(30) for _ in range(10))]
    docs, held = [text(r.randrange(40, 200)) for _ in range(900)], set()
    for k, doc in enumerate(docs):
        for item in [0] * (k % 3 == 0) + [1] * (k % 100 == 1):
            at = r.randrange(len(doc))
            doc[at:at] = items[item]
            held.add((k, item))
    df = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {(x.doc_id, x.item_id) for x in decontamination.contaminated(df, bench).collect()} == held


def test_latent_search_finds_what_a_comparison_of_every_place_finds(spark, monkeypatch):
    # made-up texts; items stand in them with up to two fifths of the words replaced, so some are too different
    r = random.Random(8)
    vocabulary = ["".join(r.choices("abcdefghij", k=4)) for _ in range(800)]
    items = [r.choices(vocabulary, k=r.choice([12, 30, 70])) for _ in range(25)]
    rows = [(None, " ".join(items[0])), (2**60 + 1, " ".join(items[1]))]
    for k in range(400):
        doc = r.choices(vocabulary, k=r.randrange(0, 300))
        at, changed = r.randrange(len(doc) + 1), r.random() * 0.4
        doc[at:at] = [r.choice(vocabulary) if r.random() < changed else w for w in items[k % 25]]
        rows.append((k, " ".join(doc)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string")
    pairs = lambda found: sorted(((x.doc_id, x.item_id) for x in found.collect()), key=str)
    every = pairs(decontamination.contaminated(df, bench, least_cosine=-2.0))
    found = pairs(decontamination.contaminated(df, bench))
    assert 200 < len(every) < 400 and found == every
    assert {(None, 0), (2**60 + 1, 1)} <= set(found)
    monkeypatch.setattr(decontamination, "MOST_ITEMS", 10)  # a large benchmark is searched for in turns
    assert pairs(decontamination.contaminated(df, bench)) == every


def test_latent_space_follows_from_all_documents(spark):
    # made-up texts of few words in more documents than would be needed for a rough shape
    r = np.random.default_rng(2)
    vocabulary = np.array([f"w{k}" for k in range(30)])
    texts = [vocabulary[np.minimum(r.geometric(0.1, 6), 30) - 1].tolist() for _ in range(25_000)]
    bench = decontamination.read_benchmark([Row(item_id=1, text=" ".join(vocabulary))])
    docs = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "id long, text string")
    got = decontamination.latent_space(decontamination._term_positions(docs, bench.terms), bench).astype(float)

    counts = np.zeros((len(texts) + 1, 30))
    for row, held in enumerate([*texts, vocabulary]):
        np.add.at(counts[row], [bench.terms[w.encode()] for w in held], 1)
    weights = np.log1p(len(texts) / (counts[:-1] > 0).sum(axis=0))
    squares, vectors = np.linalg.eigh((counts * weights).T @ (counts * weights))
    expected = (vectors / np.sqrt(squares) @ vectors.T) * np.outer(weights, weights)
    assert np.allclose(got @ got.T, expected, rtol=1e-4, atol=1e-5 * abs(expected).max())
