"""Shards of equal row counts that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import table, written

SHARDS = 40
ROUNDS = 12
ROW_BYTES = 16
#: Rows that one bucket of a running total is meant to hold.
BUCKET_ROWS = 200_000


def running_total(df: DataFrame, keys: list[str], order: list[str], value: Column, buckets: int, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same ``keys`` that come before.

    Rows are ordered by a bucket that follows from ``order``, then by ``order``.  So a key
    with very many rows is summed bucket by bucket, not in one task.
    """
    df = df.withColumn("_value", value).withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    df = df.repartition(*keys, "_bucket")  # else rows that lie together by key already stay in one task
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    if buckets == 1 and keys:
        return df.withColumn(name, F.col("_within")).drop("_value", "_bucket", "_within")
    sums = df.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    return df.join(sums, [*keys, "_bucket"]).withColumn(name, F.col("_before") + F.col("_within")).drop(
        "_value", "_bucket", "_within", "_before"
    )


def _requests(state: DataFrame, room: int, shards: int, turn: int) -> DataFrame:
    """Moves that groups ask for: (link, shard, n, wanted).

    A group wants to be where most of it is already.  One too large for a shard takes as
    many as it needs, the fullest first, and others leave those shards to it while there
    are other shards.  Ties fall differently in each turn, so that swaps that found no
    partner are not asked for again and again.
    """
    size = Window.partitionBy("link")
    fullest = size.orderBy(F.desc("n"), F.xxhash64("link", "shard"))
    large = state.withColumn("total", F.sum("n").over(size)).where(F.col("total") > room)
    taken = {r.shard for r in large.withColumn("rank", F.row_number().over(fullest)).where(F.col("rank") <= F.ceil(F.col("total") / room)).select("shard").distinct().collect()}
    others = [s for s in range(shards) if s not in taken] or list(range(shards))
    is_taken = F.col("shard").isin(sorted(taken)) if len(taken) < shards else F.lit(False)
    groups = state.groupBy("link").agg(
        F.sum("n").alias("total"),
        F.sort_array(F.collect_list(F.struct(is_taken.alias("taken"), (-F.col("n")).alias("less"), F.xxhash64("link", "shard", F.lit(turn)).alias("tie"), "shard", "n"))).alias("places"),
    ).withColumn("homes", F.ceil(F.col("total") / room).cast("int"))
    by_size = F.expr("case when homes > 1 then array_sort(places, (a, b) -> case when a.less < b.less or a.less = b.less and a.tie < b.tie then -1 else 1 end) else places end")
    other = F.element_at(F.array(*map(F.lit, others)), (F.pmod(F.xxhash64("link"), F.lit(len(others))) + 1).cast("int"))
    evicted = F.expr("homes = 1 and places[0].taken")
    return (
        groups.withColumn("places", by_size).select("link", "homes", "places", F.posexplode("places").alias("rank", "place"))
        .select("link", "place.shard", "place.n", F.when(evicted, other).otherwise(F.expr("places[rank % homes].shard")).alias("wanted"))
        .where("shard != wanted")
    )


def propagate(groups: DataFrame, capacity: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Where the members of each group go: (link, shard, n), never above ``capacity``.

    ``groups`` is (link, n, start): members of a group are alike, so the state holds how
    many of them are in which shard.  They start dealt round robin.  In each round members
    ask to move to their neighbours' shard; between two shards as many may swap as ask on
    both sides, and what is still free in a shard is divided among the rest of those who
    ask for it.  Ends when nobody asks to move.
    """
    shards = len(capacity)
    spread = F.expr(f"transform(sequence(0, {shards - 1}), s -> struct(s as shard, (start + n + {shards - 1} - s) div {shards} - (start + {shards - 1} - s) div {shards} as n))")
    state = written(groups.select("link", F.inline(spread)).where("n > 0"), "shard-state")
    limits = state.sparkSession.createDataFrame(list(enumerate(capacity)), "wanted int, capacity long")
    for turn in range(rounds):
        wishes = _requests(state, max(1, min(capacity)), shards, turn)
        pairs = wishes.groupBy("shard", "wanted").agg(F.sum("n").alias("asked"))
        back = pairs.select(F.col("shard").alias("wanted"), F.col("wanted").alias("shard"), F.col("asked").alias("back"))
        load = state.groupBy(F.col("shard").alias("wanted")).agg(F.sum("n").alias("load"))
        quotas = (
            pairs.join(back, ["shard", "wanted"], "left").join(limits, "wanted").join(load, "wanted", "left")
            .withColumn("swap", F.least("asked", F.coalesce("back", F.lit(0))))
            .withColumn("rest", F.col("asked") - F.col("swap"))
            .withColumn("free", F.col("capacity") - F.coalesce("load", F.lit(0)))
            .withColumn("before", F.sum("rest").over(Window.partitionBy("wanted").orderBy(F.desc("rest"), "shard")) - F.col("rest"))
            .select("shard", "wanted", (F.col("swap") + F.greatest(F.lit(0), F.least("rest", F.col("free") - F.col("before")))).alias("quota"))
        )
        queue = Window.partitionBy("shard", "wanted").orderBy(F.desc("n"), "link").rowsBetween(Window.unboundedPreceding, -1)
        ahead = F.coalesce(F.sum("n").over(queue), F.lit(0))
        moves = written(
            wishes.withColumn("ahead", ahead).join(quotas, ["shard", "wanted"])
            .withColumn("moved", F.least("n", F.col("quota") - F.col("ahead"))).where("moved > 0").select("link", "shard", "wanted", "moved"),
            "shard-moves",
        )
        if moves.isEmpty() and wishes.isEmpty():
            break
        changes = state.unionByName(moves.select("link", "shard", (-F.col("moved")).alias("n"))).unionByName(
            moves.select("link", F.col("wanted").alias("shard"), F.col("moved").alias("n"))
        )
        state = written(changes.groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "shard-state")
    return state


def shard_rows(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (gapless from 0 in each shard) to ``rows``.

    ``rows`` has id and link; rows with the same link are linked with each other.  Row counts
    of any two shards differ by one at most.  Linked rows share a shard unless there are
    more of them than a shard holds, or the counts leave no room.  A null link links with
    nothing; repeated rows count as often as they come.
    """
    count = rows.count()
    buckets = count // BUCKET_ROWS + 1
    capacity = [count // shards + (s < count % shards) for s in range(shards)]
    groups = rows.where("link is not null").groupBy("link").agg(F.count("*").alias("n")).where("n > 1")
    state = propagate(running_total(groups, [], ["link"], F.col("n"), buckets, "start"), capacity)
    ends = Window.partitionBy("link").orderBy("shard")
    placed = state.withColumn("end", F.sum("n").over(ends)).groupBy("link").agg(
        F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("places")
    )
    joined = rows.join(placed, "link", "left")
    linked = running_total(joined.where("places is not null"), ["link"], ["id"], F.lit(1), buckets, "place")
    linked = linked.withColumn("shard", F.expr("filter(places, x -> x.end > place)[0].shard"))
    load = {r.shard: r.n for r in state.groupBy("shard").agg(F.sum("n").alias("n")).collect()}  # one row a shard
    ends, end = [], 0
    for s in range(shards):
        ends.append(end := end + capacity[s] - load.get(s, 0))
    single = running_total(joined.where("places is null"), [], ["id", "link"], F.lit(1), buckets, "place")
    free = F.array(*(F.lit(x).cast("long") for x in ends))
    single = single.withColumn("shard", F.size(F.filter(free, lambda x: x <= F.col("place"))))
    both = written(linked.unionByName(single).drop("places", "place"), "sharded-rows")
    return running_total(both, ["shard"], ["id", "link"], F.lit(1), buckets, "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, copies of a text together."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("link"),
    )
    return shard_rows(written(rows, "document-sizes")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
