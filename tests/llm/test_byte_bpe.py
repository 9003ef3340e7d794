import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made up for the test: endings, mixed white space, other scripts, long runs, a special string.
TEXTS = [
    None, "", " ", " \n\t ", "we'll  say 'so''s 're ''t it's\n\nfine ", "a\u0085b　 c\x1cd ", "１２ 3½4 x²", "<|endoftext|>",
    "日本語のテキスト 🎉🎉 " * 50, "ab" * 3000, "é́" * 40 + "'ve" * 9, "\x00 \x00'\x00",
]


def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.BYTE_BPE), "rb") as f:
        return f.read()


RANKS = rank_file()
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe._ranks(RANKS), special_tokens={})
CLASSES = np.frombuffer(byte_bpe.character_classes(), np.uint8)


def encoded(texts):
    merged, ids = byte_bpe._merger(RANKS), [[] for _ in texts]
    for k, slices in byte_bpe.text_slices(texts, CLASSES):
        ids[k] += [i for s in slices for i in np.frombuffer(merged[s], "<u4").tolist()]
    return ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab 's'tre'vell  \n\t1½!.é\u0085\x1c　日🎉"), max_size=40), max_size=6))
def test_slices_equal_the_pattern(texts):
    assert encoded(texts) == [LIBRARY.encode_ordinary(t) for t in texts]


def test_long_texts_are_scanned_in_parts(monkeypatch):
    monkeypatch.setattr(byte_bpe, "SCAN_CHARS", 7)
    texts = [t or "" for t in TEXTS]
    assert encoded(texts) == [LIBRARY.encode_ordinary(t) for t in texts]


def test_documents_round_trip(spark):
    rows = [(2**60 + i, t, i, b"x") for i, t in enumerate(TEXTS)] + [(None, "", 7, None), (2**60 + 4, TEXTS[4], 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, starts binary").repartition(3)
    out = byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).collect()
    assert sorted(str(r.doc_id) for r in out) == sorted(str(r[0]) for r in rows)  # large ids beside a null stay exact
    for r in out:
        text = TEXTS[(r.doc_id or 2**60) - 2**60] or ""
        ids = LIBRARY.encode_ordinary(text)
        starts = np.frombuffer(r.starts, "<u4").tolist()
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == text.encode()
        assert [LIBRARY.decode_single_token_bytes(i) for i in ids] == [r.decoded[a:b] for a, b in zip(starts, [*starts[1:], len(r.decoded)])]
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(docs.limit(0))).count() == 0


def test_digests_of_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = byte_bpe.encode_and_decode_documents(spark, folder).collect()
    assert len(out) == len(texts)
    for r in out:
        ids = LIBRARY.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
