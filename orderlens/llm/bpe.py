"""Encoding and decoding of texts through a table of distinct words."""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.pieces import encode, split, tokenizer, tokenizer_file
from orderlens.llm.storage import bucketed, table

#: Characters of the texts whose words are numbered together.
BLOCK_CHARS = 10_000_000
#: Words of all blocks that one task encodes.
TASK_WORDS = 1_000_000
PARTS = 64


def _pack(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(data)


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def pack_ints(values: np.ndarray) -> bytes:
    """Small numbers compress best with their high bytes side by side."""
    return _pack(np.ascontiguousarray(np.asarray(values, "<i4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpack_ints(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_unpack(data), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def number_words(docs: DataFrame) -> DataFrame:
    """Split texts into words and number the distinct words of each block of documents.

    Two kinds of rows: one for the block's texts (block, id and n_words of each text, words:
    their numbers in order), and one for each part of its word list (block, part, n_words
    of the part, words: on lines).  A word's part follows from its hash, and its number is
    its place in the part times PARTS plus the part; frequent words come first.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            size = rows["text"].str.len().fillna(0).cumsum() // BLOCK_CHARS
            for _, docs in rows.groupby(size):
                counts, each = Counter(), []
                for text in docs["text"]:
                    counts.update(words := split(text))
                    each.append(len(words))
                numbers, parts = {}, [[] for _ in range(PARTS)]
                for word, _ in counts.most_common():
                    part = parts[k := xxhash.xxh3_64_intdigest(word) % PARTS]
                    numbers[word] = len(part) * PARTS + k
                    part.append(word)
                flat = np.fromiter((numbers[word] for text in docs["text"] for word in split(text)), "<i4", sum(each))
                full = [k for k in range(PARTS) if parts[k]]
                yield pd.DataFrame({
                    "block": uuid.uuid4().hex, "part": pd.array([None, *full], "Int32"), "id": [docs["id"].tolist(), *[None] * len(full)],
                    "n_words": [each, *[[len(parts[k])] for k in full]],
                    "words": [pack_ints(flat), *[_pack(b"\n".join(parts[k])) for k in full]],
                })

    return docs.mapInPandas(run, "block string, part int, id array<string>, n_words array<long>, words binary")


@lru_cache(maxsize=2)
def pieces_by_id(model: str) -> tuple[np.ndarray, np.ndarray]:
    """The id-to-piece table and the ids in decimal; their size is that of the vocabulary."""
    made = tokenizer(model)
    ids = range(made.get_vocab_size())
    return np.array([made.id_to_token(i) or "" for i in ids], object), np.array([str(i) for i in ids], object)


DIGESTS = ", n_tokens long, ids_sha256 string, decoded_sha256 string"


def _digests(ids: Iterable[np.ndarray], model: str, keep: bool = False) -> dict[str, list]:
    """Columns DIGESTS of each text and, with ``keep``, the decoded text; one text at a time.

    This vocabulary has no decoder of its own, so decoding joins the pieces by one space.
    """
    piece, decimal = pieces_by_id(model)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = []
    for own in ids:
        decoded = " ".join(piece[own])
        rows.append((len(own), digest(" ".join(decimal[own])), digest(decoded), decoded if keep else None))
    columns = dict(zip(("n_tokens", "ids_sha256", "decoded_sha256", "decoded"), zip(*rows) if rows else [()] * 4))
    return columns if keep else {k: v for k, v in columns.items() if k != "decoded"}


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None, digests: bool = False
) -> DataFrame:
    """One row per row of ``docs``: (id, ids array<int>), without added special tokens.

    Each distinct word of the corpus is encoded once, where the word lists of all blocks
    meet; the ids then return to the blocks and take the places of their words.  A null
    or empty text has no ids.  With ``digests``, the columns that with_digests() adds come
    instead of the ids, which then never leave the task that puts them together.
    """
    model = tokenizer_file(docs.sparkSession, tokenizer_path)
    numbered = number_words(docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")))
    rows = bucketed(numbered, "numbered_words", "block")
    lists = rows.where("part is not null").select("block", "part", "n_words", "words")
    total = lists.agg(F.sum(F.col("n_words")[0])).first()[0] or 0
    finer = max(1, -(-total // (TASK_WORDS * PARTS)))  # each part is cut further as the corpus grows

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lists in batches:
            for block, part, words in zip(lists["block"], lists["part"], lists["words"]):
                words = _unpack(words).split(b"\n")
                share = np.fromiter((xxhash.xxh3_64_intdigest(w) // PARTS % finer for w in words), np.int64, len(words))
                for k in np.unique(share):
                    at = np.flatnonzero(share == k)
                    yield pd.DataFrame({
                        "task": [int(k) * PARTS + part], "block": [block], "steps": [pack_ints(np.diff(at * PARTS + part, prepend=0))],
                        "words": [_pack(b"\n".join([words[i] for i in at]))],
                    })

    def encode_words(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [_unpack(words).split(b"\n") for words in rows["words"]]
        known = dict.fromkeys(w for words in lists for w in words)
        distinct = list(known)
        for at in range(0, len(distinct), 10_000):
            part = distinct[at : at + 10_000]
            known.update(zip(part, encode(model.value, [w.decode("utf-8", "replace") for w in part])))
        found = [[known[w] for w in words] for words in lists]
        return pd.DataFrame({
            "block": rows["block"], "steps": rows["steps"], "lengths": [pack_ints([len(i) for i in x]) for x in found],
            "ids": [pack_ints([i for ids in x for i in ids]) for x in found],
        })

    pieces = lists.mapInPandas(cut, "task long, block string, steps binary, words binary")
    encoded = pieces.groupBy("task").applyInPandas(encode_words, "block string, steps binary, lengths binary, ids binary")

    def finished(id: np.ndarray, ids: Iterable[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"id": id} | (_digests(ids, model.value) if digests else {"ids": list(ids)}))

    def put_back(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        own, each = unpack_ints(texts["words"].iloc[0]), texts["n_words"].iloc[0]
        if not len(words):
            return finished(texts["id"].iloc[0], (np.zeros(0, np.int32) for _ in each))
        numbers = np.concatenate([np.cumsum(unpack_ints(x)) for x in words["steps"]])
        length = np.concatenate([unpack_ints(x) for x in words["lengths"]]).astype(np.int64)
        ids = np.concatenate([unpack_ints(x) for x in words["ids"]])
        place = np.zeros(numbers.max() + 1, np.int64)
        place[numbers] = np.arange(len(numbers))
        first = np.cumsum(length) - length

        def of_text(word: np.ndarray) -> np.ndarray:
            n = length[word]
            return ids[np.repeat(first[word] - np.cumsum(n) + n, n) + np.arange(n.sum())]

        return finished(texts["id"].iloc[0], map(of_text, np.split(place[own], np.cumsum(each)[:-1])))

    texts = rows.where("part is null").select("block", "id", "n_words", "words")
    done = texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInPandas(put_back, "id string" + (DIGESTS if digests else ", ids array<int>"))
    return done.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *done.columns[1:])


def with_digests(encoded: DataFrame, tokenizer_path: str | None = None, keep: bool = False) -> DataFrame:
    """Decode ``ids`` by joining each id to its piece, and add counts and digests.

    Adds n_tokens, ids_sha256 (decimal ids joined by one space) and decoded_sha256; with
    ``keep``, also the decoded text itself.
    """
    model = tokenizer_file(encoded.sparkSession, tokenizer_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at : at + 500]
                yield part.drop(columns="ids").assign(**_digests(part["ids"], model.value, keep))

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "ids"]
    return encoded.mapInPandas(run, ", ".join(kept) + DIGESTS + ", decoded string" * keep)


def encode_and_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of all documents and of what they decode to."""
    return encode_documents(table(spark, folder, "documents"), digests=True)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, n_tokens) of every document in ``docs``."""
    return encode_documents(docs).withColumn("n_tokens", F.size("ids").cast("long"))
