"""The preparation of a training corpus: each stage works on all documents that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import bpe, decontamination, pseudonyms, simhash, toxicity
from orderlens.llm.storage import table, written

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("near_duplicates", simhash.keep_one_per_group),
    ("decontamination", decontamination.drop_contaminated),
    ("pseudonyms", pseudonyms.without_personal_data),
    ("tokens", bpe.tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
