"""Connected components of link tables, and the forest of links found within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import written


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i] in ``parent``, where each entry points to the smallest
    member of its set."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent[:] = up


def _star(pairs: DataFrame) -> DataFrame:
    """Point (node, other) pairs of each node at the smallest id among node and others."""
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return pairs.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (a long, b long): (id, component_id).

    Alternates the large-star and small-star steps of Kiveris et al. until nothing changes;
    the number of rounds grows with the logarithm of the longest chain.  Each step counts
    before it joins, so a node with very many links is a skewed join, never one group in a
    task.  Links with a null end and links of an id with itself are ignored.
    """
    edges = written(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _star(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        )
        small = _star(large)
        edges = written(
            small.where("other != least")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(small.select("node", F.col("least").alias("other")))
            .distinct(),
            "links",
        )
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            break
    root = edges.select(F.col("node").alias("id"), F.col("other").alias("component_id"))
    return root.unionByName(edges.select(F.col("other").alias("id"), F.col("other").alias("component_id")).distinct())
