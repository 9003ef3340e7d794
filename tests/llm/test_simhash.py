import random

import numpy as np

from orderlens.llm import simhash


def brute(prints, max_bits):
    """Smallest index reachable through links, by comparing all pairs."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def random_prints(n, seed):
    r = random.Random(seed)
    out = []
    while len(out) < n:
        base = r.getrandbits(64) if len(out) < 5 or r.random() < 0.4 else r.choice(out)
        for _ in range(r.choice([0, 1, 3, 4, 5])):
            base ^= 1 << r.randrange(64)
        out.append(base)
    return [x - 2**64 if x >= 2**63 else x for x in dict.fromkeys(out)]


def test_links_equal_all_pairs(spark):
    prints = random_prints(300, 3)
    df = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    for task_size in (50_000, 8):  # the small one cuts the upper trie nodes into pairs of lower ones
        found = {r.id: r.component_id for r in simhash.components(simhash.links(df, 4, task_size)).collect()}
        assert [found.get(i, i) for i in range(len(prints))] == brute(prints, 4)


def test_trie_splits_down_to_equal_words():
    words = np.sort(np.random.default_rng(1).integers(0, 2**12, 400, dtype=np.uint64))
    parent = np.arange(400)
    simhash.trie_links(words, np.array([[0, 400, 0, 400, 64, 0]]), parent, 1)
    assert parent.tolist() == brute([int(w) for w in words], 1)


def test_odd_rows(spark):
    rows = [(1, "A b c d e f g h"), (2, "a B c d  e\tf g h"), (3, None), (4, ""), (5, " \n"), (6, "one two"), (7, "ONE two"), (7, "ONE two"), (None, "one two")]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    out = simhash.near_duplicates(df).collect()
    assert len(out) == len(rows)
    groups = {r.doc_id: r.component_id for r in out}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 6, None: 6}
    assert {r.fingerprint for r in out if r.doc_id in (3, 4, 5)} == {"0" * 16}
    assert simhash.near_duplicates(df.limit(0)).count() == 0
    kept = simhash.keep_one_per_group(spark, df.where("doc_id is not null"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 6]
