import random
from collections import defaultdict

from orderlens.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    form, n_near = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        n_near[w] = len(others)
        form[w] = best if best and counts[best] >= 2 * n else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, counts[w], n_near[w], counts.get(form[w])


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    counts = {"".join(rnd.choices("abñ", k=rnd.randint(5, 8))): 3 * 2 ** rnd.randint(0, 9) for _ in range(400)}
    # made-up words: runs of one letter, and a long word with a near copy
    counts |= {"a" * k: 3 * k for k in range(5, 12)} | {"xy" * 900: 9, "xy" * 900 + "x": 3, "xy" * 450 + "yx" * 450: 4}
    table = spark.createDataFrame([*counts.items()], "word string, n long")
    out = sorted(map(tuple, spelling.group_variants(table).collect()))
    assert out == sorted(expected(counts))
    assert any(root != form and form for _, form, root, *_ in out)


def test_words_of_texts(spark):
    texts = [None, "", "12 ?!", "Straße ÉTÉ été's Été×÷ NAÏVE naïve_naïve", "Hello hello HELLO", "日本hello"]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, id int")
    found = defaultdict(list)
    for r in spelling.document_words(docs).collect():
        found[r.id].append(r.word)
    assert dict(found) == {3: ["straße", "ÉtÉ", "été", "s", "Été×÷", "naÏve", "naïve", "naïve"], 4: ["hello"] * 3, 5: ["hello"]}
    counts = spelling.count_words(spelling.document_words(docs))
    assert sorted(map(tuple, counts.collect())) == [("hello", 4)]
    assert spelling.group_variants(counts.limit(0)).count() == 0
    assert [tuple(r) for r in spelling.group_variants(counts).collect()] == [("hello", None, "hello", 4, 0, None)]
