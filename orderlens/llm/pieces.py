"""Tokenizers that tasks share, and the pieces of a text that they encode alone.

The vocabularies used here split a text at white space first, so what stands between two
runs of ASCII white space (a piece) is encoded the same wherever it stands.
"""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"


def tokenizer_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's JSON for the tasks; by default WORD_BPE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=2)
def tokenizer(text: str) -> Tokenizer:
    """The tokenizer without truncation or padding, once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
    made = Tokenizer.from_str(text)
    made.no_truncation()
    made.no_padding()
    return made


def encode(text: str, pieces: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer(text).encode_batch_fast(pieces, add_special_tokens=False)]


def split(text: str | None) -> list[bytes]:
    """The pieces of ``text`` in order; bytes.split() cuts at ASCII white space alone."""
    return (text or "").encode("utf-8", "surrogatepass").split()
