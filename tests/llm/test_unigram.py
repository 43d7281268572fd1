"""SentencePiece: exact round trips, and the best cut against all cuts."""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import TEXTS, by_id, documents

from strata.llm.unigram import FALLBACK, decode, encode_texts, read_vocabulary, tokenize, vocabulary

LETTERS = [" ", "a", "b", "ab", "ba", "aab", " a", "abab", "é", "b ", "bé"]
SCORES = [-1.5, -2.0, -2.2, -2.9, -3.1, -3.3, -2.5, -4.0, -3.0, -3.6, -4.4]
SMALL = vocabulary(
    [*(bytes([b]) for b in range(256)), *(x.encode() for x in LETTERS)], np.array([0.0] * 256 + SCORES), np.arange(256)
)


@pytest.fixture(scope="module")
def words():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ranked=True)


def score(ids: list[int]) -> float:
    """The pieces' scores; bytes of a character without a piece count once."""
    text, total = b"".join(SMALL.pieces[k] for k in ids if k < 256).decode(), 0.0
    return total + sum(SCORES[k - 256] for k in ids if k >= 256) + len(text) * (min(SCORES) - FALLBACK)


def best(text: str) -> float:
    """The highest score of all cuts."""

    @lru_cache(None)
    def rest(at: int) -> float:
        if at == len(text):
            return 0.0
        found = [SCORES[k] + rest(at + len(p)) for k, p in enumerate(LETTERS) if text.startswith(p, at)]
        if text[at] not in LETTERS:
            found.append(min(SCORES) - FALLBACK + rest(at + 1))
        return max(found)

    return rest(0)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab é東▁"), max_size=14), min_size=1, max_size=4))
def test_cut_has_the_highest_score(texts):
    ids, lengths = encode_texts(pa.array(texts, pa.large_string()), SMALL)
    for text, own in zip(texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
        assert b"".join(SMALL.pieces[k] for k in own).decode() == (f" {text}" if text else "")
        assert score(own.tolist()) == pytest.approx(best(f" {text}") if text else 0.0)


def test_round_trip_of_odd_documents(spark, words):
    found = by_id(tokenize(documents(spark), words))
    for doc_id, text in TEXTS:
        assert found[doc_id]["decoded"] == (text or "")
        assert found[doc_id]["n_tokens"] == len(found[doc_id]["ids"])
        assert bool(found[doc_id]["ids"]) == bool(text)
    assert tokenize(documents(spark, []), words).count() == 0


def test_round_trip_of_all_documents(spark, data_dir, words):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    assert tokenize(docs, words).where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0


def test_odd_ids_decode(spark, words):
    ids = spark.createDataFrame([(1, [1, 2]), (2, None), (3, []), (4, [int(words.byte_ids[32]), int(words.byte_ids[0xC3])])], "k int, ids array<int>")
    texts = {r["k"]: r["t"] for r in ids.select("k", decode(F.col("ids"), words).alias("t")).collect()}
    assert texts == {1: "", 2: "", 3: "", 4: "\ufffd"}


def test_models_that_change_texts_are_refused(tmp_path):
    """The model is made up: two pieces and the default normaliser, which joins spaces."""

    def field(number: int, data: bytes) -> bytes:
        return bytes([number << 3 | 2, len(data)]) + data

    def piece(text: str, score: float, kind: int) -> bytes:
        return field(1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + b"\x18" + bytes([kind]))

    model = tmp_path / "made_up.model"
    model.write_bytes(piece("<unk>", 0.0, 2) + piece("a", -1.0, 1) + field(3, field(1, b"identity")))
    with pytest.raises(ValueError, match="normalises"):
        read_vocabulary(str(model))
