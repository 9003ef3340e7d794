from collections import Counter, defaultdict

import pytest

from orderlens.llm import sharding


def spread(rows, shards):
    """Check sizes and slots; return the shards of each link."""
    counts = Counter(r.shard for r in rows)
    assert set(counts) <= set(range(shards))
    sizes = [counts.get(s, 0) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    slots, links = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        links[r.link].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return links


@pytest.mark.parametrize("buckets", [1, 7])
def test_links_stay_together_and_counts_even(spark, buckets, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 1003 // buckets + 1)
    links = ["hot"] * 330 + [f"pair{i // 2}" for i in range(300)] + [f"six{i // 6}" for i in range(120)] + [f"one{i}" for i in range(250)] + [None] * 3
    df = spark.createDataFrame([(i, x) for i, x in enumerate(links)], "id long, link string")
    held = spread(sharding.shard_rows(df, 10).collect(), 10)
    assert len(held["hot"]) <= 5  # needs at least four shards of 100
    split = [k for k, v in held.items() if k and k != "hot" and len(v) > 1]
    assert len(split) <= 8


def test_all_linked_and_tiny_tables(spark):
    df = spark.createDataFrame([(i, f"p{i // 2}") for i in range(80)], "id long, link string")
    assert sum(len(x) for x in spread(sharding.shard_rows(df, 4).collect(), 4).values()) <= 46
    few = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None)], "id long, link string")
    assert len(few.collect()) == sum(1 for _ in sharding.shard_rows(few, 40).collect())
    assert sharding.shard_rows(few.limit(0), 40).count() == 0
