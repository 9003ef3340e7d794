import random

import numpy as np

from orderlens.llm import repeats


def brute(docs, window):
    seen, out = set(), {}
    for i, text in sorted(docs.items()):
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            if key in seen:
                gone |= set(range(k, k + window))
            seen.add(key)
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def made_up(seed):
    r = random.Random(seed)
    common = [r.choices("abcdefghijklmnopqrstuvwxyz", k=r.choice([19, 20, 26, 60])) for _ in range(6)]
    docs = {0: None, 1: "", 2: "x", 3: "a b " * 80, 4: "z " * 100, 5: "b a b " * 30}
    for i in range(6, 120):
        words = []
        for _ in range(r.randrange(1, 5)):
            words += r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randrange(30)) + r.choice(common) * r.choice([0, 1, 1, 2])
        docs[i] = " ".join(words) if r.random() < 0.8 else docs[r.randrange(i)]
    return docs


def test_backward_search_finds_all_equal_windows():
    text = np.r_[np.random.default_rng(2).integers(1, 3, 500), 0, np.ones(40, int), 0]
    starts = np.r_[np.arange(493), 501 + np.arange(33)]
    query, same = repeats.repeated_windows(text, starts, 8)
    groups = {}
    for k, s in enumerate(starts):
        groups.setdefault(tuple(text[s : s + 8]), []).append(k)
    found = {}
    for q, s in zip(query, same):
        found.setdefault(s, []).append(q)
    assert sorted(map(sorted, found.values())) == sorted(g for g in groups.values() if len(g) > 1)


def test_equals_a_search_of_all_windows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FILTER_BITS", 1 << 16)
    docs = made_up(8)
    df = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, n_words int").repartition(5)
    out = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(df, keep=True).collect()}
    assert out == brute(docs, 20)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.without_repeats(df).collect()) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert repeats.without_repeats(df.limit(0)).count() == 0


def test_similar_codes_and_two_texts_under_one_id(spark):
    words = [f"w{k}" for k in range(40)]
    text = lambda word: " ".join([*words[:20], word, *words[20:39]])
    df = spark.createDataFrame([(1, text("v22660")), (2, text("v123916").replace("w0 ", "")), (5, text("x")), (5, "a b")], "doc_id long, text string")
    out = sorted((r.doc_id, r.n_words, r.n_removed) for r in repeats.without_repeats(df).collect())
    assert out == [(1, 40, 0), (2, 39, 0), (5, 2, 0), (5, 40, 0)]
