"""Token counts of texts of any length, by overlapping chunks that are spliced again."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.pieces import encode, split, tokenizer_file
from orderlens.llm.storage import table, written

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
TOKEN_LIMIT = 2048
#: Pieces whose token counts a Python worker remembers before it starts afresh.
REMEMBERED = 800_000

_counts: dict[bytes, int] = {}


def count_pieces(model: str, texts: list[list[bytes]]) -> list[list[int]]:
    """Tokens of each piece of each text.  A worker encodes a piece again only after it has
    seen REMEMBERED others."""
    if len(_counts) > REMEMBERED:
        _counts.clear()
    new = list({p for pieces in texts for p in pieces if p not in _counts})
    for at in range(0, len(new), 10_000):
        part = new[at : at + 10_000]
        _counts.update(zip(part, map(len, encode(model, [p.decode("utf-8", "replace") for p in part]))))
    return [[_counts[p] for p in pieces] for pieces in texts]


def _short(docs: DataFrame, model: Broadcast) -> DataFrame:
    """Token counts of texts that are one chunk."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at : at + 500]
                counts = count_pieces(model.value, [split(t) for t in part["text"]])
                yield pd.DataFrame({"id": part["id"], "n_bytes": part["n_bytes"], "n_tokens": [sum(c) for c in counts]})

    return docs.select("id", "n_bytes", "text").mapInPandas(run, "id long, n_bytes long, n_tokens long")


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(key, n, at, last, chunk) of texts (key, text): chunk n starts at character ``at``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for key, text in zip(rows["key"], rows["text"]):
                starts = range(0, max(1, len(text) - overlap), chunk - overlap)
                for at in range(0, len(starts), 64):
                    part = starts[at : at + 64]
                    yield pd.DataFrame({
                        "key": key, "n": range(at, at + len(part)), "at": part, "last": [s == starts[-1] for s in part],
                        "chunk": [text[s : s + chunk] for s in part],
                    })

    return texts.select("key", "text").mapInPandas(run, "key string, n long, at long, last boolean, chunk string")


def _encoded(chunks: DataFrame, model: Broadcast, overlap: int) -> DataFrame:
    """Of each chunk its tokens, and its stable boundaries within both overlaps.

    A boundary is the start of a piece with white space before it in the same chunk: no
    token reaches across it, whatever stands before or after.  ``head`` and ``tail`` map
    the boundary's place in the text to the number of the chunk's tokens before it.
    """
    piece = re.compile(r"[^ \t-\r]+")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = count_pieces(model.value, [split(t) for t in rows["chunk"]])
            out = []
            for at, text, tokens in zip(rows["at"], rows["chunk"], counts):
                head, tail, before = {}, {}, 0
                for match, n in zip(piece.finditer(text), tokens):
                    place = match.start()
                    if 0 < place < overlap:
                        head[at + place] = before
                    if 0 < place and place > len(text) - overlap:
                        tail[at + place] = before
                    before += n
                out.append((before, head, tail))
            done = rows[["key", "n", "last"]].copy()
            done["tokens"], done["head"], done["tail"] = zip(*out)
            yield done

    return chunks.mapInPandas(
        run, "key string, n long, last boolean, tokens long, head map<long,long>, tail map<long,long>"
    )


def _spliced(encoded: DataFrame) -> DataFrame:
    """(key, n_tokens), null where two neighbouring chunks share no stable boundary."""
    order = Window.partitionBy("key").orderBy("n")
    shared = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    rows = (
        encoded.withColumn("next", F.lead("head").over(order))
        .withColumn("cut", F.when(~F.col("last"), shared))
        .withColumn("from", F.coalesce(F.element_at("head", F.lag("cut").over(order)), F.lit(0)))
        .withColumn("to", F.when(F.col("last"), F.col("tokens")).otherwise(F.element_at("tail", F.col("cut"))))
    )
    return rows.groupBy("key").agg(F.when(F.count("to") == F.count("*"), F.sum(F.col("to") - F.col("from"))).alias("n_tokens"))


def count_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None,
    chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """One row per row of ``docs``: (id, n_bytes, n_tokens), without added special tokens.

    Texts longer than ``chunk`` characters are cut into chunks that overlap, so that the
    chunks of one huge text spread over many tasks.  Neighbours are spliced at a boundary
    that both have found in their overlap.  Where they share none, as in a long run
    without white space, the text is cut again with twice the overlap and chunk length.
    Equal long texts are counted once.  A null text counts as an empty one.
    """
    spark = docs.sparkSession
    model = tokenizer_file(spark, tokenizer_path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    long = F.length("text") > chunk
    keyed = rows.where(long).withColumn("key", F.sha2("text", 256))
    open_ = written(keyed.dropDuplicates(["key"]).select("key", "text"), "long-texts")
    counts = None
    while not open_.isEmpty():
        cut = _chunks(open_, chunk, overlap).repartition(F.xxhash64("key", "n"))
        found = written(_spliced(_encoded(cut, model, overlap)), "long-counts")
        done = found.where("n_tokens is not null")
        counts = done if counts is None else counts.unionByName(done)
        if found.where("n_tokens is null").isEmpty():
            break
        open_ = written(open_.join(found.where("n_tokens is null").select("key"), "key", "left_semi"), "long-texts")
        chunk, overlap = 2 * chunk, 2 * overlap
    short = _short(rows.where(~long), model)
    if counts is None:
        result = short
    else:
        result = short.unionByName(keyed.select("id", "n_bytes", "key").join(counts, "key").select("id", "n_bytes", "n_tokens"))
    return result.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and whether each exceeds a context of 2,048 tokens."""
    counts = count_tokens(table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
