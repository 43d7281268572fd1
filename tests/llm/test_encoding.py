"""Ids of texts that are encoded in pieces equal those of whole texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import TEXTS
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from strata.llm.encoding import Encoder, encoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def ids(encode: Encoder, texts: list[str | None]) -> list[list[int]]:
    found, lengths = encode(pa.array([t or "" for t in texts], pa.large_string()))
    return [x.tolist() for x in np.split(found, np.cumsum(lengths)[:-1])]


def expected(encode: Encoder, texts: list[str | None]) -> list[list[int]]:
    return [x.ids for x in encode.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
def test_odd_texts(name):
    encode = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [t for _, t in TEXTS] + [" a", "a ", "a \n b", "\n\n b", "   b", "b  <|endoftext|> x", "it's 'tis   99x"]
    assert encode.joins_space or encode.drops_space
    assert ids(encode, texts) == expected(encode, texts)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab1.'| \n 　é東sS<>")), min_size=1, max_size=4), st.sampled_from(FILES))
def test_any_texts(texts, name):
    encode = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert ids(encode, texts) == expected(encode, texts)


@pytest.mark.parametrize("lower", [True, False])
def test_other_tokenizers_see_whole_texts(scratch, lower):
    # A small vocabulary made up for the test; it tells capitals from small letters.
    vocabulary = {t: k for k, t in enumerate(["[UNK]", *"TheCatcr .", "Th", "The", "Ca", "Cat", "th", "the", "ca", "cat"]) if t}
    merges = [("T", "h"), ("Th", "e"), ("C", "a"), ("Ca", "t"), ("t", "h"), ("th", "e"), ("c", "a"), ("ca", "t")]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    if lower:
        tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.save(f"{scratch}/small.json")
    encode = Encoder(f"{scratch}/small.json")
    texts = ["The Cat", "the cat.", "", "Catch"]
    assert ids(encode, texts) == expected(encode, texts)
    assert (ids(encode, texts)[0] == ids(encode, ["the cat"])[0]) == lower
