import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import ranks


def _midranks_np(values):
    v = np.asarray(values, dtype=float)
    out = np.empty(len(v))
    for i, x in enumerate(v):
        out[i] = (v < x).sum() + ((v == x).sum() + 1) / 2
    return out


@pytest.mark.parametrize("n_ranges", [1, 4, 64])
def test_prefix_sums_match_brute_force(spark, n_ranges):
    rng = np.random.default_rng(7)
    vals = rng.integers(0, 40, size=300).astype(float)
    segs = rng.choice(["a", "b", "c"], size=300, p=[0.7, 0.2, 0.1])
    df = spark.createDataFrame([(str(s), float(v)) for s, v in zip(segs, vals)], "seg string, v double")
    t = ranks.tie_table(df, ["seg"], "v", ranges=n_ranges).collect()
    for r in t:
        sv = vals[segs == r.seg]
        assert r.cnt == (sv == r.v).sum()
        assert r.cnt_below == (sv < r.v).sum()


def test_midranks_sum_and_values(spark):
    vals = [5.0, 1.0, 5.0, 3.0, 5.0, None, 2.0, 2.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    got = {r.id: r.midrank for r in ranks.midranks(df.where(F.col("v").isNotNull()), [], "v").collect()}
    kept = [v for v in vals if v is not None]
    want = _midranks_np(kept)
    ids = [i for i, v in enumerate(vals) if v is not None]
    for i, w in zip(ids, want):
        assert got[i] == pytest.approx(w)
    n = len(kept)
    assert sum(got.values()) == pytest.approx(n * (n + 1) / 2)


def test_positions_consecutive_for_a_hot_value(spark):
    # one value holds most rows, as a hot key would
    rows = [(f"id{i}", 7.0) for i in range(500)] + [(f"x{i}", i * 10 + 0.5) for i in range(20)]
    df = spark.createDataFrame(rows, "id string, v double")
    pos = ranks.positions(df, [], "v", "id").collect()
    got = sorted(r.position for r in pos)
    assert got == list(range(1, 521))
    hot = sorted(r.position for r in pos if r.v == 7.0)
    below = sum(1 for _, v in rows if v < 7.0)
    assert hot == list(range(below + 1, below + 501))


def test_quantiles_linear_interpolation(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 2.0, 4.0, 10.0]], "v double")
    r = ranks.quantiles(df, [], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()[0]
    assert (r.q1, r.med, r.q3) == pytest.approx((1.75, 3.0, 5.5))
    rng = np.random.default_rng(1)
    vals = np.round(rng.lognormal(4, 1, size=801), 1)
    df = spark.createDataFrame([(float(x), "s") for x in vals], "v double, s string")
    r = ranks.quantiles(df, ["s"], "v", {"a": 0.1, "b": 0.5, "c": 0.9}).collect()[0]
    assert (r.a, r.b, r.c) == pytest.approx(tuple(np.quantile(vals, [0.1, 0.5, 0.9])))


def test_large_segments_are_not_sorted_by_one_task(spark):
    df = spark.range(1000).select(F.lit("a").alias("seg"), (F.col("id") % 97).cast("double").alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        joined = ranks.quantiles(df, ["seg"], "v", {"median": 0.5})
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        assert joined.first().median == 46.5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
