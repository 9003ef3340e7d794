import numpy as np

from orderlens.llm import vectors


def brute(rows, threshold=0.93):
    usable = {i: np.array(v, float) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    near = {i: {j for j in usable if j != i and i in usable and label[i] == label[j]
                and usable[i] @ usable[j] / np.linalg.norm(usable[i]) / np.linalg.norm(usable[j]) >= threshold} for i, _, _ in rows}
    root = {i: i for i, _, _ in rows}
    while new := {i: m for i in root if (m := min([root[i], *(root[j] for j in near[i])])) != root[i]}:
        root |= new
    return {i: (len(near[i]), root[i], root[i] == i) for i in root}


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 32)
    r = np.random.default_rng(3)
    rows = []
    for k in range(160):
        centre = r.standard_normal(16)
        for _ in range(90 if k == 0 else r.choice([1, 1, 1, 2, 4])):
            rows.append([len(rows), (centre + 0.08 * r.standard_normal(16)).tolist(), int(k % 3)])
    rows += [[len(rows) + k, rows[k * 7][1], rows[k * 7][2]] for k in range(20)]  # copies
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [[2000 + k, v, 1] for k, v in enumerate(odd)] + [[2100, rows[0][1], None]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    out = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in vectors.near_duplicate_vectors(df).collect()}
    assert out == brute(rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicate_vectors(df).count() == 0


def test_links_between_groups_that_fill_their_lists(spark):
    a, b = np.eye(24)[0], 0.94 * np.eye(24)[0] + np.sqrt(1 - 0.94**2) * np.eye(24)[1]
    rows = [[k, ((a, b)[k % 2] + 1e-3 * np.eye(24)[k + 2]).tolist(), 1] for k in range(20)]
    rows += [[100 + k, [1.0] * (k + 1), 1] for k in range(3)] + [[200, [1.0, 1.0, 0.99], 1]]  # other lengths under the same label
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    out = {x.vec_id: (x.n_links, x.component_id) for x in vectors.near_duplicate_vectors(df).collect()}
    assert out == {**{k: (19, 0) for k in range(20)}, 100: (0, 100), 101: (0, 101), 102: (1, 102), 200: (1, 102)}
