"""Removal of word passages that occurred before, by FM-indexes over wavelet matrices."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.pieces import split
from orderlens.llm.storage import table, written

WINDOW = 20
#: Words whose hash picks the anchor of a window.
GRAM = 8
#: Bits of the tables that tell which passages to look at; a fuller table lets more pass.
FILTER_BITS = 1 << 28
PARTS = 32
#: Distance of the starts of two documents in such a table.
STRIDE = 1_000_003
#: Odd multiplier of the hashes.
BASE = 0x9E3779B97F4A7C15
#: Texts are hashed together up to so many characters, and so many words at a time.
BLOCK_CHARS = 500_000
HASHED_WORDS = 16_384
#: Words of different passages that one index is meant to hold.
INDEX_WORDS = 1_500_000


class FMIndex:
    """Backward search in a sequence of symbols 1 to n (0 parts passages).

    Suffixes are ordered by their first ``depth`` symbols, so patterns up to that length are
    found.  The transformed sequence is kept as a wavelet matrix: one row of bits for each
    bit of a symbol, with the number of ones before each 64 bits.
    """

    def __init__(self, text: np.ndarray, depth: int = 32):
        n = len(text)
        rank, known = text.astype(np.int64), 1
        while True:
            after = np.zeros(n, np.int64)
            after[: n - known] = rank[known:] + 1
            key = rank * (max(rank.max(), n) + 2) + after
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank[order] = np.cumsum(np.r_[0, key[1:] != key[:-1]])
            known *= 2
            if known >= depth:
                break
        symbols = text[order - 1].astype(np.int64)
        self.first = np.r_[0, np.cumsum(np.bincount(text))]
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (symbols >> bit) & 1
            packed = np.packbits(np.r_[ones, np.zeros(64 - n % 64)].astype(np.uint8), bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)].astype(np.int32)
            self.levels.append((bit, packed, before, n - int(ones.sum())))
            symbols = np.r_[symbols[ones == 0], symbols[ones == 1]]
        every = np.arange(len(self.first) - 1)
        self.begin = self._down(every, np.zeros(len(every), np.int64))

    def _down(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word, inside = place >> 6, (place & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << inside) - np.uint64(1)))
            place = np.where((symbol >> bit) & 1 == 1, zeros + ones, place - ones)
        return place

    def extend(self, symbol: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of ``symbol`` followed by what lo..hi stand for."""
        move = self.first[symbol] - self.begin[symbol]
        return self._down(symbol, lo) + move, self._down(symbol, hi) + move


def repeated_windows(text: np.ndarray, starts: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Which windows (numbers into ``starts``) occur more than once in ``text``, and a
    number that equal ones share.  A search ends once only its own place matches."""
    index = FMIndex(text)
    query = np.arange(len(starts))
    lo, hi = np.zeros(len(starts), np.int64), np.full(len(starts), len(text))
    for back in range(window - 1, -1, -1):
        lo, hi = index.extend(text[starts[query] + back], lo, hi)
        more = hi - lo > 1
        query, lo, hi = query[more], lo[more], hi[more]
    return query, lo


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse."""
    return tuple(np.cumprod(np.full(n, m, np.uint64)) for m in (BASE, pow(BASE, -1, 1 << 64)))


def _hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs start..stop of ``values``: equal for equal runs, wherever they stand."""
    power, back = _powers(1 << max(len(values).bit_length(), 16))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * power[: len(values)], out=total[1:])
    found = (total[stop] - total[start]) * back[start]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def word_codes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of the words of all ``texts``, one text after the other, and the number of words of each."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(encoded), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, stop, codes = edges[::2], edges[1::2], [np.empty(0, np.uint64)]
    for k in range(0, len(start), HASHED_WORDS):
        first, last = start[k : k + HASHED_WORDS], stop[k : k + HASHED_WORDS]
        codes.append(_hashes(data[first[0] : last[-1]], first - first[0], last - first[0]))
    ends = np.cumsum([len(e) + 1 for e in encoded])
    return np.concatenate(codes), np.diff(np.searchsorted(start, ends), prepend=0)


def anchors(codes: np.ndarray, sizes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: (anchor hash, first window, number of windows).

    ``codes`` holds texts of ``sizes`` words one after the other; no window spans two.  The
    anchor of a window is its word run of length GRAM with the least hash, the first such.
    Equal windows have equal anchors at the same place within them.
    """
    if len(codes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.arange(len(codes) - GRAM + 1)
    least = _hashes(codes, place, place + GRAM)
    span, reach = window - GRAM + 1, 1
    while reach < span:  # least of `reach` grams from each place on, then of twice as many
        step = min(reach, span - reach)
        other = slice(step, None)
        keep = least[: len(least) - step] <= least[other]
        place = np.where(keep, place[: len(place) - step], place[other])
        least = np.where(keep, least[: len(least) - step], least[other])
        reach += step
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.flatnonzero(text[: len(place)] == text[window - 1 :])
    place = place[whole]
    new = np.flatnonzero(np.diff(place, prepend=-1))
    return least[whole[new]].view(np.int64), whole[new], np.diff(new, append=len(whole))


def _blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``rows`` in order, in blocks of about BLOCK_CHARS characters of text or one longer text."""
    block = rows["text"].str.len().fillna(0).cumsum() // BLOCK_CHARS
    for _, part in rows.groupby(block.to_numpy(), sort=False):
        yield part


def _bits(places: DataFrame) -> Broadcast:
    """A table of FILTER_BITS bits for the tasks, set at each ``place`` (distinct numbers)."""
    size = FILTER_BITS // PARTS

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(size, bool)
        held[rows["place"] % size] = True
        return pd.DataFrame({"part": rows["place"].iloc[:1] // size, "held": [np.packbits(held, bitorder="little").tobytes()]})

    table = np.zeros((PARTS, size // 8), np.uint8)
    for r in places.groupBy(F.floor(F.col("place") / size)).applyInPandas(pack, "part int, held binary").collect():
        table[r.part] = np.frombuffer(r.held, np.uint8)
    return places.sparkSession.sparkContext.broadcast(table.ravel())


def _is_set(table: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def _repeated_anchors(docs: DataFrame, window: int) -> Broadcast:
    """The bits of all anchors that may occur twice."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.concatenate([np.empty(0, np.int64)] + [anchors(*word_codes(b["text"]), window)[0] for b in _blocks(rows)])
            place, n = np.unique(found & (FILTER_BITS - 1), return_counts=True)
            yield pd.DataFrame({"place": place, "n": n})

    return _bits(docs.select("text").mapInPandas(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).where("n > 1").select("place"))


def _passages(docs: DataFrame, window: int, repeated: Broadcast, chosen: Broadcast | None = None) -> DataFrame:
    """(anchor, same, id, start, length) of all runs of windows whose anchor may occur twice;
    ``same`` is a hash of their words.  With ``chosen`` only those that start at a place set
    there, with their word codes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block in _blocks(rows):
                codes, sizes = word_codes(block["text"])
                anchor, at, count = anchors(codes, sizes, window)
                ends = np.cumsum(sizes)
                text = np.searchsorted(ends, at, "right")
                own, start = block["id"].to_numpy()[text], at - (ends - sizes)[text]
                held = _is_set(repeated.value, anchor & (FILTER_BITS - 1))
                if chosen is not None:
                    held &= _is_set(chosen.value, (own % FILTER_BITS * STRIDE + start) % FILTER_BITS)
                at, length = at[held], count[held] + window - 1
                same = _hashes(codes, at, at + length).view(np.int64)
                found = pd.DataFrame({"anchor": anchor[held], "same": same, "id": own[held], "start": start[held], "length": length})
                yield found if chosen is None else found.assign(codes=[codes[s : s + n].tobytes() for s, n in zip(at, length)])

    return docs.mapInPandas(run, "anchor long, same long, id long, start long, length long" + ", codes binary" * (chosen is not None))


def repeated_intervals(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word intervals (id, start, stop) of docs (id, text) that windows seen earlier cover.

    Of equal passages all but the earliest are repeats as a whole.  The earliest ones of
    different passages with a common anchor meet in one index, which tells which of their
    windows occur in several places; all but the earliest place count.
    """
    docs = docs.where("id is not null")
    repeated = _repeated_anchors(docs, window)
    passages = written(_passages(docs, window, repeated), "passages")
    firsts = written(passages.groupBy("anchor", "same").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")), "firsts")
    copies = passages.join(firsts.where("n > 1").select("anchor", "same", "first"), ["anchor", "same"]).where(
        F.struct("id", "start") > F.col("first")
    ).select("id", "start", (F.col("start") + F.col("length")).alias("stop"))
    several = firsts.groupBy("anchor").count().where("count > 1").select("anchor")
    place = F.pmod(F.pmod("first.id", F.lit(FILTER_BITS)) * STRIDE + F.col("first.start"), F.lit(FILTER_BITS))
    chosen = _bits(firsts.join(several, "anchor").select(place.alias("place")).distinct())

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows.duplicated("anchor", keep=False)].sort_values(["id", "start"], kind="stable")
        found = [pd.DataFrame({"id": [], "start": [], "stop": []}, dtype="int64")]
        group = rows["codes"].str.len().groupby(rows["anchor"]).transform("sum").groupby(rows["anchor"]).first().cumsum() // (4 * INDEX_WORDS)
        for _, part in rows.groupby(rows["anchor"].map(group)) if len(rows) else []:
            words = [np.frombuffer(c, np.uint64) for c in part["codes"]]
            size = np.array([len(w) for w in words])
            at = np.cumsum(size + 1) - size - 1
            text = np.zeros(size.sum() + len(size), np.int64)
            inside = np.ones(len(text), bool)
            inside[at + size] = False
            text[inside] = np.unique(np.concatenate(words), return_inverse=True)[1] + 1
            count = size - window + 1
            passage = np.repeat(np.arange(len(size)), count)
            offset = np.arange(len(passage)) - np.repeat(np.cumsum(count) - count, count)
            query, same = repeated_windows(text, at[passage] + offset, window)
            own, place = part["id"].to_numpy()[passage[query]], part["start"].to_numpy()[passage[query]] + offset[query]
            order = np.lexsort((place, own, same))
            own, place, same = own[order], place[order], same[order]
            new = np.r_[True, same[1:] != same[:-1]][: len(same)]
            head = np.flatnonzero(new)[np.cumsum(new) - 1]
            later = (own != own[head]) | (place != place[head])
            found.append(pd.DataFrame({"id": own[later], "start": place[later], "stop": place[later] + window}))
        return pd.concat(found)

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(4 * tasks)).alias("shard")
    different = _passages(docs, window, repeated, chosen).select("anchor", "codes", "id", "start").groupBy(shard).applyInPandas(search, "id long, start long, stop long")
    return copies.unionByName(different)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, keep: bool = False) -> DataFrame:
    """One row per row of ``docs``: (id, n_words, n_removed, kept_sha256, with ``keep`` also kept).

    Removes each word that a window of ``window`` words covers whose words also start
    earlier: in a document with a smaller id, or earlier in the same one.  All windows are
    judged on the given texts.  What is kept is joined by single spaces.  Null and empty
    texts have no words; rows without an id lose none and are no one's earlier text, and
    neither are rows with different texts under one id.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = F.count_distinct(F.xxhash64(F.coalesce("text", F.lit(""))))
    unclear = rows.where("id is not null").groupBy("id").agg(texts.alias("texts")).where("texts > 1").select("id")
    covered = repeated_intervals(rows if unclear.isEmpty() else rows.join(unclear, "id", "left_anti"), window).groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("cut"))
    cut = covered.select("id", F.col("cut.start").alias("starts"), F.col("cut.stop").alias("stops"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, starts, stops in zip(rows["text"], rows["starts"], rows["stops"]):
                words = all_words = split(text)
                if starts is not None and len(starts):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, stops, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                kept = b" ".join(words)
                out.append((len(all_words), len(all_words) - len(words), hashlib.sha256(kept).hexdigest(), *[kept.decode()] * keep))
            done = pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256", *["kept"] * keep], index=rows.index)
            yield done.assign(id=rows["id"])

    schema = "n_words long, n_removed long, kept_sha256 string, " + "kept string, " * keep + "id long"
    done = rows.join(cut, "id", "left").mapInPandas(run, schema)
    return done.select(F.col("id").alias(id_col), *(c for c in done.columns if c != "id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages of 20 words that occurred before."""
    return without_repeats(table(spark, folder, "documents"))
