"""Near-duplicate texts by SimHash: 64-bit fingerprints joined by a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import components, merge
from orderlens.llm.storage import ROW, keyed, table, written

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that one trie task is meant to hold.
TASK_FINGERPRINTS = 50_000
#: Node pairs are compared fingerprint by fingerprint once they span at most so many pairs.
LEAF_PAIRS = 256
FRONTIER = 500_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z lowered.  A text of fewer
    words than a shingle has its whole sequence as its one shingle; one without words, or
    null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    digest, join, seed = xxhash.xxh64_intdigest, b" ".join, SEED
    hashes = np.fromiter((digest(join(run), seed) for run in runs), "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint long) of every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"id": rows["id"], "fingerprint": [fingerprint(t, shingle) for t in rows["text"]]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, fingerprint long")


def _first_set(words: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """In each sorted range lo..hi of words that agree above ``bit``: the first place where it is set."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) >> 1
        is_set = ((words[np.minimum(mid, len(words) - 1)] >> bit) & np.uint64(1)).astype(bool)
        hi = np.where(open_ & is_set, mid, hi)
        lo = np.where(open_ & ~is_set, mid + 1, lo)
    return lo


def trie_links(words: np.ndarray, pairs: np.ndarray, parent: np.ndarray, max_bits: int) -> None:
    """Traverse pairs of trie nodes together and join in ``parent`` what is within ``max_bits``.

    ``words`` holds the fingerprints (uint64), and a trie node is a range of them, sorted,
    that agrees in its leading bits.  ``pairs`` has columns a_from, a_to, b_from, b_to, bits
    left to compare, bits that differ so far.  A pair of nodes splits into the pairs of
    their children; where the differing bits exceed the budget, it is dropped with all
    below it.
    """
    stack = [pairs]
    while stack:
        now = stack.pop()
        if len(now) > FRONTIER:
            stack += np.array_split(now, 2)
            continue
        a0, a1, b0, b1, left, differ = now.T
        now = now[(a1 > a0) & (b1 > b0) & (differ <= max_bits)]
        a0, a1, b0, b1, left, differ = now.T
        n_b = b1 - b0
        size = (a1 - a0) * n_b
        leaf = (size <= LEAF_PAIRS) | (left == 0)
        few = now[leaf & (left > 0)]
        for part in np.array_split(few, max(1, len(few) * LEAF_PAIRS // 8_000_000)):
            pa, pa1, pb, pb1 = part.T[:4]
            wide = pb1 - pb
            each = (pa1 - pa) * wide
            row = np.repeat(np.arange(len(part)), each)
            k = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
            i, j = pa[row] + k // wide[row], pb[row] + k % wide[row]
            near = np.bitwise_count(words[i] ^ words[j]) <= max_bits
            merge(parent, i[near], j[near])
        for x in now[leaf & (left == 0)]:  # all members are equal within each node
            merge(parent, np.r_[x[0] : x[1], x[2] : x[3]], np.full(x[1] - x[0] + x[3] - x[2], x[0]))
        a0, a1, b0, b1, left, differ = now[~leaf].T
        if not len(a0):
            continue
        bit = (left - 1).astype(np.uint64)
        am, bm = _first_set(words, a0, a1, bit), _first_set(words, b0, b1, bit)
        same = (a0 == b0) & (a1 == b1)
        children = [(a0, am, b0, bm, 0), (am, a1, bm, b1, 0), (a0, am, bm, b1, 1), (am, a1, b0, bm, 1)]
        for k, (p, q, r, s, d) in enumerate(children):
            child = np.stack([p, q, r, s, left - 1, differ + d], axis=1)
            stack.append(child[~same] if k == 3 else child)  # a node with itself has one mixed pair


def _rotated(offset: int) -> F.Column:
    word = F.col("fingerprint")
    return F.shiftleft(word, offset).bitwiseOR(F.shiftrightunsigned(word, BITS - offset)) if offset else word


def links(prints: DataFrame, max_bits: int = MAX_BITS, task_fingerprints: int = TASK_FINGERPRINTS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` is (id long, fingerprint long), each fingerprint once.  Two fingerprints that
    differ in at most k bits agree in one of k + 1 blocks of bits.  So each is put, turned
    so that the block leads, under each of its block values; the values are the upper
    nodes of k + 1 tries, and each task traverses the tries below some of them.  A node
    with more fingerprints than a task should hold is cut further down, and the pairs of
    its lower nodes that are still within the budget become tasks of their own.  A task
    returns a spanning forest of the links it found, at most one link for each fingerprint.
    """
    blocks = max_bits + 1
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    turned = prints.select("id", F.explode(F.array(*(
        F.struct(
            F.lit(k).alias("block"), F.lit(cuts[k + 1] - cuts[k]).alias("width"), _rotated(cuts[k]).alias("word"),
            F.shiftrightunsigned(_rotated(cuts[k]), BITS - cuts[k + 1] + cuts[k]).alias("value"),
        ) for k in range(blocks)
    ))).alias("t")).select("id", "t.*")
    counts = turned.groupBy("block", "value").agg(F.count("*").alias("n"))
    large = counts.where(F.col("n") > task_fingerprints).select(
        "block", "value", F.least(F.ceil(F.log2(F.col("n") / task_fingerprints)), F.lit(16)).cast("int").alias("deep")
    )
    below = F.expr("shiftrightunsigned(shiftleft(word, width), 64 - deep)")
    nodes = turned.join(large, ["block", "value"], "left").withColumn("own", F.when(F.col("deep") > 0, below).otherwise(F.lit(0).cast("long")))
    partners = F.expr(
        f"case when deep > 0 then filter(sequence(0L, shiftleft(1L, deep) - 1), x -> bit_count(x ^ own) <= {max_bits}) else array(0L) end"
    )
    nodes = nodes.withColumn("partner", F.explode(partners)).select(
        "id", "word", "block", "width", "value", F.coalesce("deep", F.lit(0)).alias("deep"),
        F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"),
    )

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "value", "low", "high"], kind="stable")
        words = rows["word"].to_numpy().view(np.uint64)
        unit = rows[["block", "value", "low", "high"]].to_numpy()
        starts = np.r_[True, (unit[1:] != unit[:-1]).any(axis=1)]
        order = np.lexsort((words, np.cumsum(starts)))
        words, ids = np.ascontiguousarray(words[order]), rows["id"].to_numpy()[order]
        lo = np.flatnonzero(starts)
        hi = np.r_[lo[1:], len(words)]
        _, _, low, high = unit[lo].T
        deep, width = rows["deep"].to_numpy()[lo].astype(np.int64), rows["width"].to_numpy()[lo].astype(np.int64)
        left = BITS - width - deep
        middle = np.where(low == high, lo, _first_high(words, lo, hi, left, deep, high))
        first = np.where(low == high, hi, middle)
        pairs = np.stack([lo, first, middle, hi, left, np.bitwise_count((low ^ high).astype(np.uint64)).astype(np.int64)], axis=1)
        parent = np.arange(len(words))
        trie_links(words, pairs.astype(np.int64), parent, max_bits)
        linked = np.flatnonzero(parent != np.arange(len(words)))
        return pd.DataFrame({"a": ids[linked], "b": ids[parent[linked]]})

    # as many tasks as the fingerprints need; an upper node stays whole within one
    tasks = max(1, -(-prints.count() * blocks // task_fingerprints))
    task = F.pmod(F.xxhash64("block", "value", "low", "high"), F.lit(tasks))
    return nodes.groupBy(task.alias("task")).applyInPandas(run, "a long, b long")


def _first_high(words, lo, hi, left, deep, high):
    """Where the fingerprints under node ``high`` begin in each range that holds two nodes."""
    lo, hi = lo.copy(), hi.copy()
    mask = (np.uint64(1) << deep.astype(np.uint64)) - np.uint64(1)
    while (open_ := lo < hi).any():
        mid = (lo + hi) >> 1
        at = (words[np.minimum(mid, len(words) - 1)] >> left.astype(np.uint64)) & mask
        right = at >= high.astype(np.uint64)
        hi = np.where(open_ & right, mid, hi)
        lo = np.where(open_ & ~right, mid + 1, lo)
    return lo


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs``: (id, fingerprint as 16 hex digits, component_id).

    Texts link when their fingerprints differ in at most ``max_bits`` bits; component_id is
    the smallest id reachable by links, the own included.  Equal fingerprints are one
    node, so copies cost nothing more.  Repeated rows are returned as often as they come;
    a row without an id gets the component of its fingerprint.  An empty table gives none.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprint-classes")
    found = components(links(classes.where("id is not null"), max_bits))
    joined = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(joined, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, up to 4 differing bits."""
    return near_duplicates(table(spark, folder, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each near-duplicate group in ``docs``, one row: that with the smallest doc_id."""
    rows = keyed(docs)
    groups = near_duplicates(rows, ROW).select(ROW, "component_id").join(rows.select(ROW, F.col("doc_id").alias("id")), ROW)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", ROW)).alias("first"))
    return rows.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)
