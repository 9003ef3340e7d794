"""Byte-level BPE: texts to token ids and back, with slice boundaries found by array scans.

A text is first cut into slices (words with their leading space, numbers, signs, white
space), and each slice is merged into tokens on its own.  The cuts come from a small state
machine over classes of characters.  Its steps are functions from state to state; they are
composed block by block for many texts at once, which needs no loop over characters.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import mapped
from orderlens.llm.storage import table

BYTE_BPE = "byte_bpe_50k.tiktoken"
#: Characters that are scanned together; longer texts are scanned in parts.
SCAN_CHARS = 1_000_000
#: Slices whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 200_000

# Classes of characters.  A space or other white space counts as SPACES before more white
# space or the end; the last one before something else either joins it (JOINING) or stands
# alone.  SHORT and LONG are apostrophes before s, t, m, d and before re, ve, ll.
LETTER, NUMBER, SIGN, SPACES, JOINING, ALONE, SHORT, LONG = range(8)
# States: what the slice so far is.  In NEW, whatever comes begins a slice; in ONE and TWO,
# so many letters of an ending such as 's or 'll are still to come.
NEW, WORD, DIGITS, SIGNS, SPACE, BLANKS, ONE, TWO = range(8)


def _steps() -> np.ndarray:
    """Next state by class and state, plus 8 where a slice begins.  Classes from 8 on are
    those of a text's first character, which always begins a slice."""
    begun = {LETTER: WORD, NUMBER: DIGITS, SIGN: SIGNS, SPACES: BLANKS, JOINING: SPACE, ALONE: NEW, SHORT: ONE, LONG: TWO}
    steps = np.array([[begun[c % 8] + 8] * 8 for c in range(16)], np.uint8)
    steps[LETTER, [WORD, SPACE, TWO, ONE]] = WORD, WORD, ONE, NEW
    steps[NUMBER, [DIGITS, SPACE]] = DIGITS
    for sign in (SIGN, SHORT, LONG):
        steps[sign, [SIGNS, SPACE]] = SIGNS
    steps[SPACES, BLANKS] = BLANKS
    return steps.ravel()


STEPS = _steps()


def character_classes() -> bytes:
    """LETTER, NUMBER, SIGN or SPACES of every code point, by the library's own Unicode tables."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACES, r"\s+")):
        single = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        members = bytes(single.encode_ordinary(every)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = kind
    return classes.tobytes()


def slice_starts(text: str, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where slices begin in ``text``, which holds several texts that begin at ``first``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    begins = np.zeros(n + 2, bool)
    begins[first[first < n]] = True
    begins[n] = True
    after = np.append(codes[1:], [0, 0])
    after[:n][begins[1 : n + 1]] = 0
    second = np.where(after[:n] > 0, after[1 : n + 1], 0)
    after = after[:n]
    kind = classes[codes]
    blank = kind == SPACES
    last = blank & ~(begins[1 : n + 1] | (np.append(kind[1:], SPACES) == SPACES))
    kind[last] = np.where(codes[last] == ord(" "), JOINING, ALONE)
    quote = np.flatnonzero(codes == ord("'"))
    one, two = after[quote], second[quote]
    kind[quote[np.isin(one, [*map(ord, "stmd")])]] = SHORT
    kind[quote[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))]] = LONG
    return np.flatnonzero(_scan(kind + 8 * begins[:n].astype(np.uint8)))


def _scan(symbols: np.ndarray) -> np.ndarray:
    """Whether a slice begins at each symbol.

    Each block's symbols are composed into one function from state to state, the functions
    of all blocks before it give a block its first state, and then the blocks run side by side.
    """
    length = int(np.clip(np.sqrt(len(symbols)) / 4, 8, 256))
    blocks = -(-len(symbols) // length)
    rows = np.full(blocks * length, SIGN, np.uint8)
    rows[: len(symbols)] = symbols
    rows = np.ascontiguousarray(rows.reshape(blocks, length).T).astype(np.int16) * 8
    composed = np.tile(np.arange(8, dtype=np.int16), (blocks, 1))
    for row in rows:
        composed = STEPS[row[:, None] + composed] & 7
    reach = 1
    while reach < blocks:  # composed[i] then covers all blocks up to i
        composed[reach:] = np.take_along_axis(composed[reach:], composed[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.append(np.uint8(NEW), composed[:-1, NEW]).astype(np.uint8)
    begun = np.empty((length, blocks), bool)
    for i, row in enumerate(rows):
        step = STEPS[row + state]
        begun[i] = step > 7
        state = step & 7
    return begun.T.ravel()[: len(symbols)]


def text_slices(texts: list[str], classes: np.ndarray) -> Iterator[tuple[int, list[str]]]:
    """(number of the text, some of its slices), in order.  Short texts are scanned together,
    a long one in parts, each up to the last boundary that its end can't change."""
    sizes = np.array([len(t) for t in texts], np.int64)
    at = 0
    while at < len(texts):
        if sizes[at] <= SCAN_CHARS:
            total = np.cumsum(sizes[at:])
            upto = at + max(1, int(np.searchsorted(total, SCAN_CHARS, "right")))
            joined, ends = "".join(texts[at:upto]), total[: upto - at]
            starts = slice_starts(joined, np.append(0, ends[:-1]), classes)
            cuts = [*starts.tolist(), len(joined)]
            slices = [joined[a:b] for a, b in zip(cuts, cuts[1:])]
            bounds = np.searchsorted(starts, np.append(0, ends)).tolist()
            yield from ((at + i, slices[a:b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:])))
            at = upto
            continue
        text, done, take = texts[at], 0, SCAN_CHARS
        while done < len(text):
            part = text[done : done + take]
            cuts = slice_starts(part, np.zeros(1, np.int64), classes).tolist()
            if done + take < len(text):
                cuts = [c for c in cuts if c < len(part) - 2]
                if len(cuts) < 2:
                    take *= 2
                    continue
            else:
                cuts.append(len(part))
            yield at, [part[a:b] for a, b in zip(cuts, cuts[1:])]
            done, take = done + cuts[-1], SCAN_CHARS
        at += 1


class Merged(dict):
    """Slice to its token ids (packed, 4 bytes each); merges a slice when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        whole = tiktoken.Encoding("slices", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._merge = whole.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = array("I", self._merge(piece)).tobytes()
        return ids


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """(rank file, classes of characters) for the tasks; by default BYTE_BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE), "rb") as f:
        return spark.sparkContext.broadcast((f.read(), character_classes()))


def _ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file.splitlines())}


@lru_cache(maxsize=2)
def _merger(file: bytes) -> Merged:
    return Merged(_ranks(file))


@lru_cache(maxsize=2)
def _pieces(file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens one after another; by id, where a token's bytes begin and how many they are."""
    ranks = _ranks(file)
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    for piece, rank in ranks.items():
        size[rank] = len(piece)
    return np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8), np.cumsum(size) - size, size


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """One row per row of ``docs``: (id, ids, starts), without special tokens.

    ``ids`` holds the token ids and ``starts`` the byte of the text at which each token
    begins, both as little-endian 32-bit integers.  A null or empty text has none.
    """
    model = vocabulary(docs.sparkSession, rank_file)

    def encoded(texts: pa.Array) -> list[pa.Array]:
        file, classes = model.value
        merged, size = _merger(file), _pieces(file)[2]
        if len(merged) > REMEMBERED:
            merged.clear()
        ids = [b""] * len(texts)
        for k, slices in text_slices([t or "" for t in texts.to_pylist()], np.frombuffer(classes, np.uint8)):
            ids[k] += b"".join(map(merged.__getitem__, slices))
        lengths = [size[np.frombuffer(i, "<u4")] for i in ids]
        return [pa.array(ids, pa.binary()), pa.array([(np.cumsum(n) - n).astype("<u4").tobytes() for n in lengths], pa.binary())]

    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return mapped(texts, "_text", encoded, {"ids": "binary", "starts": "binary"})


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``encoded`` (with ids and starts as encode_documents() returns them) with the bytes of
    each text as ``decoded``.  Byte p of a text is byte p - start of the token that covers it."""
    model = vocabulary(encoded.sparkSession, rank_file)

    def decoded(both: pa.Array) -> list[pa.Array]:
        pieces, first, size = _pieces(model.value[0])
        out = []
        for row in both.to_pylist():
            ids, starts = np.frombuffer(row["ids"], "<u4"), np.frombuffer(row["starts"], "<u4")
            source = np.repeat(first[ids] - starts, size[ids])
            source += np.arange(len(source))
            out.append(pieces[source].tobytes())
        return [both.field("ids"), both.field("starts"), pa.array(out, pa.binary())]

    columns = [F.col(c) for c in encoded.columns if c not in ("ids", "starts")]
    both = encoded.select(*columns, F.struct("ids", "starts").alias("_both"))
    return mapped(both, "_both", decoded, {"ids": "binary", "starts": "binary", "decoded": "binary"})


def encode_and_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the byte-level token ids of all documents and of what they decode to."""
    rows = decode_documents(encode_documents(table(spark, folder, "documents")))
    return rows.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
