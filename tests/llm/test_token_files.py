"""Token files: ids as the tokenizer gives them for whole texts, and exact grammars."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import TEXTS, by_id, documents

from strata.llm.encoding import encoder
from strata.llm.repair import compress, expand, tokens_between
from strata.llm.token_files import read_token_index, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole(text: str | None) -> list[int]:
    """Ids of the text in one piece."""
    return encoder(TOKENIZER).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("texts", [TEXTS, [(5, None)], []])
def test_files_hold_whole_texts_in_id_order(spark, scratch, texts):
    write_token_files(documents(spark, texts), f"{scratch}/tokens", TOKENIZER)
    found, start = by_id(read_token_index(spark, f"{scratch}/tokens")), 0
    assert len(found) == len(texts)
    for doc_id, text in sorted(texts):
        ids = [*whole(text), 1]
        crc = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert found[doc_id] == {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": crc}
        start += len(ids)


def test_repeated_and_null_ids_are_all_stored(spark, scratch):
    write_token_files(documents(spark, [(1, "a"), (1, "a"), (None, "b")]), f"{scratch}/tokens", TOKENIZER)
    rows = read_token_index(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in rows] == [(None, 0), (1, 2), (1, 4)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB'sté9 \n\t-.|<>_\u0301\u00a0\x1c東ſ"), max_size=30), max_size=5))
def test_pieces_have_the_ids_of_whole_texts(texts):
    ids, lengths = encoder(TOKENIZER)(pa.array(texts, pa.large_string()))
    assert ids.tolist() == [x for t in texts for x in whole(t)]
    assert lengths.tolist() == [len(whole(t)) for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=400), st.integers(0, 400), st.integers(1, 50))
def test_grammar_gives_back_any_range(ids, start, size):
    ids = np.array(ids, np.int64)
    grammar = compress(ids, 4, least=2)
    assert (expand(grammar) == ids).all()
    pairs = list(zip(grammar.symbols[:-1].tolist(), grammar.symbols[1:].tolist(), strict=True))
    assert not pairs or max(map(pairs.count, pairs)) < 2
    start, stop = min(start, len(ids)), min(start + size, len(ids))
    if stop > start:
        assert (tokens_between(grammar, start, stop) == ids[start:stop]).all()


def test_grammar_is_shorter_than_repetitive_ids():
    ids = np.tile(np.arange(50), 200)
    grammar = compress(ids, 50)
    assert len(grammar.symbols) + 2 * len(grammar.left) < len(ids) / 10
    assert grammar.lengths.max() > 50
