"""Near-duplicate embeddings of equal labels by NN-descent."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.storage import table, written

LEAST_COSINE = 0.93
NEIGHBOURS = 8
#: Vectors that are compared with each other at once.
BLOCK = 512
TREES, ROUNDS = 4, 2
#: Vectors whose links are searched for among all others, to measure what was found.
AUDITED = 256
LEAST_RECALL, MOST_TURNS = 0.995, 6
#: Stands for the cosine of vectors that are known to be in one group.
SAME_GROUP = -2


def unit(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, float) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares then neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nearest(ids: np.ndarray, x: np.ndarray, group: np.ndarray) -> pd.DataFrame:
    """Each vector's nearest among those of ``x`` in other groups, a block at a time."""
    out = []
    for at in range(0, len(x), BLOCK):
        cosine = x[at : at + BLOCK] @ x.T
        cosine[group[at : at + BLOCK, None] == group] = SAME_GROUP
        k = min(NEIGHBOURS, len(x) - 1)
        best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        out.append(pd.DataFrame({
            "a": np.repeat(ids[at : at + BLOCK], k), "b": ids[best].ravel(), "cosine": np.take_along_axis(cosine, best, 1).ravel()
        }))
    pairs = pd.concat(out)
    return pairs[pairs["cosine"] > SAME_GROUP]


PAIRS = "a long, b long, cosine double"


def _tree_pairs(classes: DataFrame, turn: int) -> DataFrame:
    """First neighbours: the nearest within the cells of random hyperplanes.

    As many planes cut a label as leave about BLOCK vectors in a cell; a cell that stays
    larger, as of near copies, is dealt out at random.
    """
    sizes = classes.groupBy("label").agg(F.count("*").alias("n"))
    rows = classes.join(sizes, "label").withColumn("planes", F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / BLOCK))).cast("int"))

    def cells(batches):
        for rows in batches:
            if len(rows):
                x, planes = unit(rows["vector"]), rows["planes"].to_numpy()
                sides = np.stack([
                    x @ np.random.default_rng([turn, tree, k]).standard_normal(x.shape[1]) > 0 for tree in range(TREES) for k in range(planes.max())
                ] or [np.zeros(len(x), bool)] * TREES).reshape(TREES, -1, len(x))
                for tree in range(TREES):
                    code = sum((sides[tree, k] & (planes > k)).astype(np.int64) << k for k in range(sides.shape[1]))
                    yield rows[["id", "label", "vector", "group"]].assign(tree=tree, cell=code)

    dealt = rows.mapInPandas(cells, f"id long, label {classes.schema['label'].dataType.simpleString()}, vector array<double>, group long, tree int, cell long")
    counts = dealt.groupBy("label", "tree", "cell").agg(F.ceil(F.count("*") / (4 * BLOCK)).alias("shares"))
    share = F.pmod(F.xxhash64("id", F.lit(turn)), F.col("shares")).alias("share")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return _nearest(rows["id"].to_numpy(), unit(rows["vector"]), rows["group"].to_numpy()) if len(rows) > 1 else pd.DataFrame({"a": [], "b": [], "cosine": []})

    return dealt.join(counts, ["label", "tree", "cell"]).groupBy("label", "tree", "cell", share).applyInPandas(search, PAIRS)


def _refined(classes: DataFrame, graph: DataFrame) -> DataFrame:
    """Compare the neighbours of each vector, in both directions, with each other."""
    both = graph.select("a", "b").unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.unionByName(classes.select(F.col("id").alias("a"), F.col("id").alias("b"))).distinct()
    # a vector that is near to very many is a centre in several shares
    counts = both.groupBy("a").agg(F.ceil(F.count("*") / (8 * NEIGHBOURS)).alias("shares"))
    members = both.join(counts, "a").withColumn("share", F.pmod(F.xxhash64("b"), F.col("shares")))
    members = members.join(classes.select(F.col("id").alias("b"), "vector", "group"), "b")
    tasks = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["a", "share"], kind="stable")
        key, ids, group, x = rows[["a", "share"]].to_numpy(), rows["b"].to_numpy(), rows["group"].to_numpy(), unit(rows["vector"])
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
        found = []
        for lo, hi in zip(starts, [*starts[1:], len(rows)]):
            if hi - lo > 1:
                cosine = x[lo:hi] @ x[lo:hi].T
                cosine[group[lo:hi, None] == group[lo:hi]] = SAME_GROUP
                best = cosine.argmax(axis=1)
                found.append((ids[lo:hi], ids[lo + best], cosine[np.arange(hi - lo), best]))
        a, b, cosine = map(np.concatenate, zip(*found)) if found else ([], [], [])
        pairs = pd.DataFrame({"a": a, "b": b, "cosine": cosine}).drop_duplicates(["a", "b"])
        return pairs[pairs["cosine"] > SAME_GROUP]

    shard = F.pmod(F.xxhash64("a", "share"), F.lit(4 * tasks)).alias("shard")
    return members.groupBy(shard).applyInPandas(join, PAIRS)


def _lists(pairs: DataFrame) -> DataFrame:
    """The NEIGHBOURS best of the pairs of each vector."""
    ordered = pairs.groupBy("a").agg(F.slice(F.sort_array(F.collect_set(F.struct("cosine", "b")), asc=False), 1, NEIGHBOURS).alias("best"))
    return ordered.select("a", F.inline("best")).select("a", "b", "cosine")


def _audit(classes: DataFrame, groups: DataFrame, threshold: float) -> float:
    """Share of the true links of AUDITED vectors that lie within the found groups."""
    chosen = classes.orderBy(F.xxhash64("id"), "id").limit(AUDITED).join(groups, "id", "left").select(
        "id", "label", "vector", F.coalesce("component_id", "id").alias("component_id")
    ).toPandas()
    if not len(chosen):
        return 1.0
    queries = unit(chosen["vector"])

    def compare(batches):
        for rows in batches:
            if len(rows):
                linked = (unit(rows["vector"]) @ queries.T >= threshold) & (rows["label"].to_numpy()[:, None] == chosen["label"].to_numpy())
                linked &= rows["id"].to_numpy()[:, None] != chosen["id"].to_numpy()
                same = rows["component_id"].to_numpy()[:, None] == chosen["component_id"].to_numpy()
                yield pd.DataFrame({"links": [int(linked.sum())], "found": [int((linked & same).sum())]})

    every = classes.join(groups, "id", "left").select("id", "label", "vector", F.coalesce("component_id", "id").alias("component_id"))
    links, found = every.mapInPandas(compare, "links long, found long").agg(F.sum("links"), F.sum("found")).first()
    return found / links if links else 1.0


def _counted(classes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links of each vector within its group: (id, n_links), copies of other vectors included.

    By then all links of a vector are in its group; a large group is compared block by block.
    """
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count("*") / (2 * BLOCK)).cast("int").alias("blocks"))
    members = groups.join(sizes, "component_id").join(classes, "id").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "vector", "copies", "component_id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    tasks = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(F.xxhash64("component_id", "low", "high"), F.lit(4 * tasks)).alias("shard")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), part in rows.groupby(["component_id", "low", "high"]):
            x, copies, own = unit(part["vector"]), part["copies"].to_numpy(), part["own"].to_numpy()
            for at in range(0, len(part), BLOCK):
                linked = x[at : at + BLOCK] @ x.T >= threshold
                rows = np.arange(len(linked))
                linked[rows, at + rows] = False
                if low != high:
                    linked &= own[at : at + BLOCK, None] != own
                out.append(pd.DataFrame({"id": part["id"].to_numpy()[at : at + BLOCK], "n": linked @ copies}))
        return pd.concat(out)

    return members.groupBy(shard).applyInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = LEAST_COSINE
) -> DataFrame:
    """One row per row of ``rows``: (id, n_links, component_id, kept).

    Vectors of equal labels link when their cosine is at least ``threshold``.  A graph of
    near neighbours starts from random cells and improves by comparing neighbours of
    neighbours.  A list that holds nothing but links is saturated, as there may be more of
    them: the next turn enlarges it beyond the vector's own group, which needs no place in
    it, until no turn finds links between groups.  An audit against all vectors adds further
    turns, and raises an error if links are still missing after MOST_TURNS.  Links are then
    counted exactly within each group.  component_id is
    the smallest id reachable by links, kept tells whether it is the row's own.  Null
    labels, and vectors that are null, empty, zero or hold null or non-finite numbers,
    link with nothing; neither do vectors of different lengths.  Equal vectors are compared once.
    """
    valid = F.expr("label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    vector = F.col(vector_col).cast("array<double>")
    label = F.concat(F.size(vector).cast("string"), F.lit(":"), F.col(label_col).cast("string"))
    all_rows = rows.select(F.col(id_col).cast("long").alias("id"), label.alias("label"), vector.alias("vector"))
    usable = all_rows.where(valid & F.col("id").isNotNull())
    distinct = written(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    shortest, longest = distinct.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    # vectors of different lengths have different labels; zeros only let them share an array
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector")))
    classes = distinct if shortest == longest else distinct.withColumn("vector", filled)
    links, groups, turn = None, None, 0
    while True:
        grouped = classes.withColumn("group", F.col("id")) if groups is None else classes.join(groups, "id", "left").withColumn(
            "group", F.coalesce("component_id", "id")).drop("component_id")
        graph = written(_lists(_tree_pairs(grouped, turn)), "neighbours")
        for _ in range(ROUNDS):
            graph = written(_lists(graph.unionByName(_refined(grouped, graph))), "neighbours")
        new = graph.where(F.col("cosine") >= threshold - 1e-9)
        links = new.select("a", "b") if links is None else links.unionByName(new.select("a", "b"))
        turn += 1
        if groups is None or not new.isEmpty():
            groups = written(components(links), "vector-groups")
            saturated = new.groupBy("a").count().where(F.col("count") >= NEIGHBOURS)
            if not saturated.isEmpty():
                continue
        if (recall := _audit(classes, groups, threshold)) >= LEAST_RECALL:
            break
        if turn >= MOST_TURNS:
            raise RuntimeError(f"only {recall:.1%} of the links of audited vectors were found in {turn} turns")
    counts = written(_counted(classes, groups, threshold), "vector-links")
    found = distinct.join(groups, "id", "left").join(counts, "id", "left").select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    own = usable.join(found, ["label", "vector"]).select("id", "n_links", "component_id")
    rest = all_rows.where(~F.coalesce(valid & F.col("id").isNotNull(), F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return own.unionByName(rest).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings of equal labels with a cosine of 0.93 or more."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
