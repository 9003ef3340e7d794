import hashlib
import os

import pytest
from tokenizers import Tokenizer

from orderlens.llm import bpe, token_counts
from orderlens.llm.pieces import WORD_BPE

#: Made up for the test: special strings, other white space, combining marks, long runs.
TEXTS = [
    None, "", " \n\t ", "Hello  wörld's <|endoftext|> x<|startoftext|>y", "été ́x A b c\x1cd\x85e", "123 4,5!! ΑΣ Σ ß İ",
    "ab" * 3000, "don't we'll " * 400, "x" * 90 + " " + "é" * 90, "日本語のテキスト 🎉🎉 " * 30, "don't we'll " * 400,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7, "b") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 7, "b"), (None, "", 7, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, block string").repartition(3)


@pytest.mark.parametrize("chunk, overlap", [(32_768, 512), (64, 16), (40, 5)])
def test_counts_equal_the_library(docs, library, chunk, overlap):
    out = token_counts.count_tokens(docs, chunk=chunk, overlap=overlap).collect()
    assert len(out) == len(TEXTS) + 2
    for r in out:
        text = TEXTS[r.doc_id or 0] or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:50]
        assert r.n_bytes == len(text.encode())


def test_ids_and_text_equal_the_library(docs, library):
    encoded = bpe.encode_documents(docs)
    out = bpe.with_digests(encoded, keep=True).collect()
    assert len(out) == len(TEXTS) + 2
    for r in out:
        ids = library.encode(TEXTS[r.doc_id or 0] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.decoded) == (len(ids), decoded)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    at_once = bpe.encode_documents(docs, digests=True).select(*columns).collect()
    assert sorted(map(str, at_once)) == sorted(str(r) for r in bpe.with_digests(encoded).select(*columns).collect())


def test_empty_tables(docs):
    assert token_counts.count_tokens(docs.limit(0)).count() == 0
    assert bpe.with_digests(bpe.encode_documents(docs.limit(0))).count() == 0
