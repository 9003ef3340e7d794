"""Benchmark items that occur in documents, also reworded: found in a latent space, then checked word by word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderlens.llm.batches import mapped
from orderlens.llm.storage import ROW, keyed, table, written

#: ASCII characters other than letters and digits part words.
APART = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Texts are placed in the latent space in blocks of so many words.
BLOCK = 16
#: Items are looked for in pieces of at most so many words.
PIECE = 32
RANK = 96
#: Buckets for each dimension of the latent space, in which shared passages are counted.
SKETCH = 4
#: Least cosine of a piece and the blocks around it for the words to be compared.
LEAST_COSINE = 0.3
#: Share of an item's words, and of its answer's, that a document must hold in order.
LEAST_COMMON, LEAST_ANSWER = 0.7, 0.5
#: Every task holds the items it looks for; of a larger benchmark, so many are looked for at a time.
MOST_ITEMS = 20_000
PARTS = 16


@dataclass
class Benchmark:
    """Items as lists of term numbers, each with its answer; ``terms`` numbers their words."""

    ids: list
    items: list[list[int]]
    answers: list[list[int]]
    terms: dict[bytes, int]


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(APART).split()


def read_benchmark(rows: Iterable[Row]) -> Benchmark:
    """Items (item_id, text and maybe answer).  Without an answer of its own, an item's last
    sentence counts as its answer, or its last five words if that is shorter.  Items
    without words are left out."""
    found = Benchmark([], [], [], {})
    for row in rows:
        own = words(row.text)
        if own:
            given = words(row["answer"]) if "answer" in row else []
            last = words(re.split(r"[.!?]\s", row.text.strip())[-1])
            answer = given or (last if len(last) >= 5 else own[-5:])
            found.ids.append(row.item_id)
            found.items.append([found.terms.setdefault(w, len(found.terms)) for w in own])
            found.answers.append([found.terms.setdefault(w, len(found.terms)) for w in answer])
    return found


def common_length(a: list[int], b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for k, term in enumerate(a):
        places[term] = places.get(term, 0) | 1 << k
    full = state = (1 << len(a)) - 1
    for term in b.tolist():
        if match := state & places.get(term, 0):
            state = (state + match | state - match) & full
    return len(a) - state.bit_count()


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; faster than np.unique, which hashes them first."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


class _Holders:
    """Which items a document can hold, by the words alone: in any order, it must have
    LEAST_COMMON of an item's words for a common subsequence of that length."""

    def __init__(self, bench: Benchmark):
        n_items = len(bench.items)
        term = np.array([t for item in bench.items for t in item], np.int64)
        item = np.repeat(np.arange(n_items), [len(x) for x in bench.items])
        key, self.count = np.unique(term * n_items + item, return_counts=True)
        self.item = key % max(1, n_items)
        self.starts = np.searchsorted(key, np.arange(len(bench.terms) + 1) * n_items)
        self.least = LEAST_COMMON * np.array([len(x) for x in bench.items]) - 1e-6

    def possible(self, terms: Iterable[np.ndarray]) -> np.ndarray:
        """A row for each document, a column for each item."""
        out = np.zeros((len(terms), len(self.least)), bool)
        for row, held in zip(out, terms):
            own = _distinct(held)
            first, n = self.starts[own], self.starts[own + 1] - self.starts[own]
            at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            row[:] = np.bincount(self.item[at], self.count[at], len(self.least)) >= self.least
        return out


def _term_positions(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(id, term, step) of documents: the benchmark's words in them and the steps between."""
    kind = pa.list_(pa.int32())

    def made(texts: pa.Array) -> list[pa.Array]:
        number, out = terms.get, []
        for text in texts.to_pylist():
            found = words(text)
            term = np.fromiter(map(number, found, repeat(-1)), np.int32, len(found))
            held = np.flatnonzero(term >= 0)
            out.append((term[held], np.diff(held, prepend=0).astype(np.int32)))
        return [pa.array([t for t, _ in out], kind), pa.array([s for _, s in out], kind)]

    return mapped(docs, "text", made, {"term": "array<int>", "step": "array<int>"})


@dataclass
class _Words:
    """The benchmark's words in some documents: row number of the document, place in it, and term."""

    doc: np.ndarray
    place: np.ndarray
    term: np.ndarray
    #: Where each document's words start, and where the last one's end.
    starts: np.ndarray

    @staticmethod
    def of(rows: pa.RecordBatch) -> _Words:
        each = pc.list_value_length(rows.column("term")).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.r_[0, np.cumsum(each)]
        place = np.r_[0, np.cumsum(rows.column("step").flatten().to_numpy(), dtype=np.int64)]
        doc = np.repeat(np.arange(len(each)), each)
        return _Words(doc, place[1:] - place[starts[doc]], rows.column("term").flatten().to_numpy(), starts)

    def blocks(self, length: int, apart: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word, and the first block of each document and the end; ``apart``
        empty blocks follow each document."""
        held = np.diff(self.starts) > 0
        n = np.zeros(len(held), np.int64)
        n[held] = self.place[self.starts[1:][held] - 1] // length + 1 + apart
        first = np.r_[0, np.cumsum(n)]
        return first[self.doc] + self.place // length, first


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _add(total: np.ndarray, to: np.ndarray, rows: np.ndarray, of: np.ndarray) -> None:
    """Add the rows ``of`` of ``rows`` to the rows ``to`` of ``total``; ``to`` is sorted."""
    for at in range(0, len(to), 8192):  # keeps what is added small
        few = to[at : at + 8192]
        first = np.flatnonzero(np.r_[True, few[1:] != few[:-1]])
        total[few[first]] += np.add.reduceat(rows[of[at : at + 8192]], first)


def _buckets(n_terms: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and sign of each term.  Tasks draw them again: numpy adds arrays that were pickled much more slowly."""
    random = np.random.default_rng(0)
    return random.permutation(n_terms) % width, random.choice(np.array([-1, 1], np.int32), n_terms)


def _shared(term: np.ndarray, row: np.ndarray, bucket: np.ndarray, sign: np.ndarray, total: np.ndarray) -> None:
    """Add to total[a, bucket of b] the sign of b for all places of terms a and b in one row; rows are sorted."""
    width = total.shape[1]
    flat, start, column = total.reshape(-1), term.astype(np.int64) * width, bucket[term]
    np.add.at(flat, start + column, sign[term])
    for apart in range(1, len(term)):
        first = np.flatnonzero(row[apart:] == row[:-apart])
        if not len(first):
            break
        second = first + apart
        np.add.at(flat, start[first] + column[second], sign[term[second]])
        np.add.at(flat, start[second] + column[first], sign[term[first]])


def latent_space(positions: DataFrame, bench: Benchmark, rank: int = RANK) -> np.ndarray:
    """The weighted place of each term: the leading right singular vectors of the TF-IDF matrix of all
    passages and items by a randomised SVD, divided by the roots of the singular values, so that what all
    texts have in common doesn't outweigh the rest.

    One pass over the documents counts the passages that hold a term, and how often terms share
    one.  The second term is counted in SKETCH * rank buckets with a random sign, from which Nystrom's
    method restores the sums of all pairs; up to so many terms have a bucket each, which is exact.
    """
    n_terms, width = len(bench.terms), min(len(bench.terms), SKETCH * rank)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, sign = _buckets(n_terms, width)
        held, total = np.zeros(n_terms + 1, np.int64), np.zeros((n_terms, width), np.int32)
        for rows in _parts(batches):
            own = _Words.of(rows)
            row, first = own.blocks(PIECE)
            held[:n_terms] += np.bincount(_distinct(row * n_terms + own.term) % n_terms, minlength=n_terms)
            held[n_terms] += first[-1]
            _shared(own.term, row, bucket, sign, total)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(-1, PARTS), pa.int32()),
            "sums": [held.astype(float).tobytes(), *(x.astype(float).tobytes() for x in np.array_split(total, PARTS))],
        })

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "sums": [sum(map(np.frombuffer, rows["sums"])).tobytes()]})

    schema = "part int, sums binary"
    found = positions.mapInArrow(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    held, *parts = [np.frombuffer(r.sums) for r in sorted(found, key=lambda r: r.part)] or [np.zeros(n_terms + 1)]
    bucket, sign = _buckets(n_terms, width)
    sums = np.zeros((n_terms, width), np.int32)
    for item in bench.items:
        _shared(np.array(item), np.zeros(len(item), np.int64), bucket, sign, sums)
    sums = sums + (np.concatenate(parts).reshape(sums.shape) if parts else 0)
    weights = np.log1p(max(1, held[n_terms]) / np.maximum(held[:n_terms], 1))

    core = np.zeros((width, width))
    np.add.at(core, bucket, sums * sign[:, None])
    squares, turn = np.linalg.eigh((core + core.T) / 2)
    used = squares > 1e-9 * squares.max()
    half = sums * weights[:, None] @ (turn[:, used] / np.sqrt(squares[used]))
    basis, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((n_terms, min(rank, n_terms))))
    basis, _ = np.linalg.qr(half @ (half.T @ basis))
    placed = half.T @ basis
    squares, turn = np.linalg.eigh(placed.T @ placed)
    used = squares > 1e-5 * squares.max()
    return (basis @ turn[:, used] / squares[used] ** 0.25 * weights[:, None]).astype(np.float32)


class _Pieces:
    """Pieces of items in the latent space, by the number of blocks that surely hold one."""

    def __init__(self, bench: Benchmark, vectors: np.ndarray, least_cosine: float):
        self.least_cosine = least_cosine
        self.by_reach: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        found: dict[int, list] = {}
        for k, item in enumerate(bench.items):
            for at in range(0, len(item), PIECE):
                piece = item[max(0, min(at, len(item) - PIECE)) :][:PIECE]
                found.setdefault(-(-len(piece) // BLOCK) + 1, []).append((k, vectors[piece].sum(axis=0)))
        for reach, own in found.items():
            self.by_reach[reach] = np.array([k for k, _ in own]), _unit(np.array([v for _, v in own])).T

    def near(self, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First block, item and cosine wherever a piece is near the blocks that start there."""
        for at in range(0, len(blocks), 4096):
            for reach, (item, places) in self.by_reach.items():
                own = blocks[at : at + 4096 + reach - 1]
                n = len(own) - reach + 1
                if n > 0:
                    cosine = _unit(sum(own[k : k + n] for k in range(reach))) @ places
                    row, piece = np.nonzero(cosine >= self.least_cosine)
                    yield at + row, item[piece], cosine[row, piece]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _found_schema(id_type: DataType, item_type: DataType) -> str:
    return f"id {id_type.simpleString()}, item_id {item_type.simpleString()}, cosine double, common double, answer double"


def _search(docs: DataFrame, bench: Benchmark, kind: DataType, least_cosine: float) -> DataFrame:
    positions = written(_term_positions(docs, bench.terms), "benchmark-terms")
    vectors = latent_space(positions, bench)
    holders, n_items, most = _Holders(bench), len(bench.items), PIECE // BLOCK + 1

    def check(held: _Words, d: int, item: int, first: np.ndarray) -> tuple[float, float]:
        """Greatest shares of the item and its answer in order around the places ``first``."""
        own, answer, best = bench.items[item], bench.answers[item], (0.0, 0.0)
        terms, place = (x[held.starts[d] : held.starts[d + 1]] for x in (held.term, held.place))
        start, end = np.searchsorted(place, first - len(own)), np.searchsorted(place, first + most * BLOCK + len(own))
        shared = np.isin(terms, own)
        before = np.r_[0, np.cumsum(shared)]
        enough = before[end] - before[start] >= holders.least[item]
        for a, b in sorted(set(zip(start[enough].tolist(), end[enough].tolist()))):
            near = terms[a:b]
            common = common_length(own, near[shared[a:b]]) / len(own)
            if common >= LEAST_COMMON and (share := common_length(answer, near) / len(answer)) >= LEAST_ANSWER:
                best = max(best, (common, share))
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _Pieces(bench, vectors, least_cosine)
        for rows in _parts(batches):
            held = _Words.of(rows)
            block, first = held.blocks(BLOCK, most - 1)
            blocks = np.zeros((first[-1], vectors.shape[1]), np.float32)
            _add(blocks, block, vectors, held.term)
            near = [np.concatenate(x) for x in zip((np.empty(0, np.int64),) * 3, *pieces.near(blocks))]
            at, item, cosine = near if len(near) == 3 else (np.empty(0, np.int64),) * 3
            doc = np.searchsorted(first, at, "right") - 1
            some = np.unique(doc)
            possible = np.zeros((rows.num_rows, n_items), bool)
            possible[some] = holders.possible([held.term[held.starts[d] : held.starts[d + 1]] for d in some])
            kept = possible[doc, item]
            pair, place, cosine = (doc * n_items + item)[kept], ((at - first[doc]) * BLOCK)[kept], cosine[kept]
            order = np.argsort(pair, kind="stable")
            pair, place, cosine = pair[order], place[order], cosine[order]
            ends = np.flatnonzero(np.r_[pair[1:] != pair[:-1], True][: len(pair)]) + 1
            found = []
            for a, b in zip(np.r_[0, ends], ends):
                d, k = divmod(int(pair[a]), n_items)
                common, share = check(held, d, k, place[a:b])
                if common:
                    found.append((d, bench.ids[k], float(cosine[a:b].max()), common, share))
            d, *columns = zip(*found) if found else ((),) * 5
            ids = rows.column("id").take(pa.array(d, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(columns[0], item_type), *(pa.array(c, pa.float64()) for c in columns[1:])], ["id", "item_id", "cosine", "common", "answer"])

    item_type = to_arrow_type(kind)
    return positions.mapInArrow(search, _found_schema(docs.schema["id"].dataType, kind))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Documents that hold benchmark items: (id, item_id, cosine, common, answer).

    Candidates are the places where a piece of an item has a cosine of ``least_cosine`` or more
    with the words around in a latent space.  There, the longest common subsequence with the
    item must hold LEAST_COMMON of the item's words, and that with its answer LEAST_ANSWER of
    the answer's; ``common`` and ``answer`` are the greatest
    of these shares, and ``cosine`` is the highest cosine.  One row for each document and item.  Texts that are null or empty hold nothing, and
    so does any text if the benchmark is empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = benchmark.schema["item_id"].dataType
    found = docs.sparkSession.createDataFrame([], _found_schema(rows.schema["id"].dataType, kind))
    items = benchmark.toLocalIterator()
    while some := list(islice(items, MOST_ITEMS)):
        bench = read_benchmark(some)
        if bench.items:
            found = found.unionByName(written(_search(rows, bench, kind, least_cosine), "benchmark-items"))
    return found.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold benchmark items, with the items."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item, each row judged by its own text."""
    rows = keyed(docs)
    held = contaminated(rows, table(spark, folder, "benchmark"), ROW).select(ROW).distinct()
    return rows.join(held, ROW, "left_anti").select(docs.columns)
