"""Toxicity grades of texts by cumulative-link ordinal regression on word counts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import mapped
from orderlens.llm.storage import table, written

#: Labelled documents that the model is fitted on, at most; the choice follows from doc_id.
TRAINING_DOCUMENTS = 20_000
#: Words with a weight, at most.
TERMS = 8_000
#: Labelled documents that must hold a word before it can get a weight.
LEAST_DOCUMENTS = 3
#: Standard errors by which a word's share among toxic documents must stand out.
LEAST_Z = 4.0
GRADES = 3
#: A column name that no table of documents has.
TOXIC_ROW = "_toxic_row_of_stage"
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class OrdinalModel:
    """P(grade <= k) = sigmoid(thresholds[k] - sum of weight * (1 + ln count) over words).

    All thresholds share the weights.  Without thresholds every text has grade 0.
    """

    weights: dict[str, float]
    thresholds: list[float]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def fit(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, grades: np.ndarray, n_terms: int, ridge: float = 0.1, steps: int = 400):
    """Weights and thresholds with the largest penalised likelihood, by Adam steps.

    ``rows``, ``terms`` and ``values`` are the entries of a sparse matrix; thresholds stay
    in order because each is the one before plus a positive gap.
    """
    n, cuts = len(grades), int(grades.max(initial=0))
    if not cuts:
        return np.zeros(n_terms), np.empty(0)
    shares = np.clip([(grades <= k).mean() for k in range(cuts)], 1e-4, 1 - 1e-4)
    start = np.log(shares / (1 - shares))
    x = np.r_[np.zeros(n_terms), start[0], np.log(np.maximum(np.diff(start), 1e-3))]
    m, v = np.zeros_like(x), np.zeros_like(x)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    every = np.arange(n)
    for step in range(1, steps + 1):
        w, gaps = x[:n_terms], np.exp(x[n_terms + 1 :])
        cut = x[n_terms] + np.r_[0, np.cumsum(gaps)]
        score = np.bincount(rows, values * w[terms], n)
        below = np.c_[np.zeros(n), sigmoid(cut[None] - score[:, None]), np.ones(n)]
        p = np.maximum(below[every, grades + 1] - below[every, grades], 1e-12)
        slope = below * (1 - below)
        up, down = slope[every, grades + 1] / p, slope[every, grades] / p
        d_cut = np.zeros(cuts + 2)
        np.add.at(d_cut, grades + 1, -up / n)
        np.add.at(d_cut, grades, down / n)
        d_cut = d_cut[1:-1]
        g = np.r_[np.bincount(terms, values * ((up - down) / n)[rows], n_terms) + ridge * w / n, d_cut.sum(), gaps * (d_cut[::-1].cumsum()[::-1][1:])]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x = x - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return x[:n_terms], x[n_terms] + np.r_[0, np.cumsum(np.exp(x[n_terms + 1 :]))]


def _marked_words(sample: DataFrame) -> dict[str, float]:
    """Words whose share among toxic texts differs from that among the others, with the
    difference in standard errors."""

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for toxic, text in zip(rows["toxic"], rows["text"]):
                if own := set(words(text)):  # Spark takes no empty column of strings
                    yield pd.DataFrame({"word": list(own), "toxic": toxic})

    n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == n:
        return {}
    found = sample.select("toxic", "text").mapInPandas(distinct, "word string, toxic long").groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("t")
    ).where(F.col("n") >= LEAST_DOCUMENTS)
    expected = F.col("n") * toxic / n
    z = (F.col("t") - expected) / F.sqrt(expected * (1 - toxic / n))
    top = found.select("word", z.alias("z")).where(F.abs("z") >= LEAST_Z).orderBy(F.abs("z").desc(), "word").limit(TERMS)
    return {r.word: r.z for r in top.collect()}


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> OrdinalModel:
    """Fit severity grades 0 to 2 on at most ``limit`` labelled documents.

    ``labels`` (doc_id, toxic 0/1) only tells toxic documents from others: grade 0 is not
    toxic, and toxic documents get grade 1 or 2 by whether the number of marked words they
    use is up to their median or above.  Rows without a label or id are left out; of repeated ids
    the toxic label counts.  Without toxic or without other documents the model gives
    every text grade 0.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled-texts")
    marked = _marked_words(sample)
    if not marked:
        return OrdinalModel({}, [])
    number = {w: k for k, w in enumerate(marked)}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            held = [np.unique([number[w] for w in words(t) if w in number], return_counts=True) for t in rows["text"]]
            yield pd.DataFrame({
                "toxic": rows["toxic"], "terms": [t.astype(np.int64) for t, _ in held], "counts": [c.astype(np.int64) for _, c in held],
            })

    seen = sample.mapInPandas(counted, "toxic long, terms array<long>, counts array<long>").toPandas()
    for column in ("terms", "counts"):
        seen[column] = [np.array(x, np.int64) for x in seen[column]]
    heavy = np.array([z > 0 for z in marked.values()])
    held = np.array([heavy[t].sum() for t in seen["terms"]])
    toxic = seen["toxic"].to_numpy() > 0
    grades = np.where(toxic, 1 + (held > np.median(held[toxic])), 0)
    terms = np.concatenate(seen["terms"].to_numpy())
    values = 1 + np.log(np.concatenate(seen["counts"].to_numpy()).astype(float))
    rows = np.repeat(np.arange(len(seen)), seen["terms"].map(len))
    weights, thresholds = fit(rows, terms, values, grades, len(marked))
    return OrdinalModel(dict(zip(marked, weights.tolist())), thresholds.tolist())


def _graded(model: OrdinalModel, texts: pa.Array) -> list[pa.Array]:
    """Expected grade, likeliest grade and whether a grade above 0 is likelier than not, by text."""
    weights, cuts = model.weights, np.array(model.thresholds)
    total = []
    for text in texts.to_pylist():
        counts: dict[str, int] = {}
        for w in words(text):
            if w in weights:
                counts[w] = counts.get(w, 0) + 1
        total.append(sum(weights[w] * (1 + np.log(n)) for w, n in counts.items()))
    below = 1 / (1 + np.exp(-np.clip(cuts[None] - np.array(total, float)[:, None], -40, 40)))
    steps = np.diff(np.c_[np.zeros(len(total)), below, np.ones(len(total))], axis=1)
    toxic = below[:, 0] < 0.5 if len(cuts) else np.zeros(len(total), bool)
    return [pa.array((1 - below).sum(axis=1)), pa.array(steps.argmax(axis=1), pa.int32()), pa.array(toxic)]


def score(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, severity: the expected grade, grade: the likeliest,
    toxic: whether a grade above 0 is likelier than not).  Null and empty texts have no
    words and so the grade that the thresholds alone give."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return mapped(rows, "_text", lambda texts: _graded(model, texts), {"severity": "double", "grade": "int", "toxic": "boolean"})


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of all documents, by a model fitted on the labelled ones."""
    docs = table(spark, folder, "documents")
    return score(docs, train(docs, table(spark, folder, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are likelier not toxic, each row judged by its own text as it passes by."""
    model = train(docs, table(spark, folder, "labels"))
    judged = mapped(docs, "text", lambda texts: [texts, _graded(model, texts)[2]], {"text": "string", TOXIC_ROW: "boolean"})
    return judged.where(~F.col(TOXIC_ROW)).select(docs.columns)
