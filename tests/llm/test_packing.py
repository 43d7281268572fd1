"""Packed windows hold every document's tokens once, beside texts that share its words."""

from __future__ import annotations

import os

import numpy as np
import pytest
from rows import TEXTS, documents
from tokenizers import Tokenizer

from strata.llm.packing import Corpus, Index, neighbour_order, pack_documents, sequence_starts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_is_in_one_place(spark):
    texts = TEXTS + [(None, "no id"), (3, "a repeated row"), (3, "a repeated row")] + [(100 + k, f"text number {k} " * k) for k in range(200)]
    pieces = [r.asDict() for r in pack_documents(documents(spark, texts).repartition(5), TOKENIZER, window=64).collect()]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t in texts)
    sequences, found = {}, []
    for p in pieces:
        p["ids"] = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(p["ids"]) == p["length"] > 0
        sequences.setdefault(p["sequence_id"], []).append(p)
    for members in sequences.values():
        members.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in members])
        assert [p["offset"] for p in members] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and int(ends[-1]).bit_count() == 1
    rows: dict = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        rows.setdefault(p["doc_id"], []).append(p)
    for doc_id, parts in rows.items():
        if doc_id == 3:  # three texts, two of them equal
            continue
        assert [p["start"] for p in parts] == [0, *np.cumsum([p["length"] for p in parts])[:-1]]
        whole = [i for p in parts for i in p["ids"]]
        assert parts[0]["doc_tokens"] == len(whole)
        found.append(whole)
    for doc_id, text in texts:
        if doc_id == 3:
            found.append([*tokenizer.encode(text, add_special_tokens=False).ids, 0])
    assert sorted(found) == expected
    assert sum(p["length"] for p in pieces) == sum(map(len, expected))


def scores(texts: list[list[int]], query: list[int], corpus: Corpus) -> list[float]:
    out = []
    for text in texts:
        damping = 1.2 * (0.25 + 0.75 * len(text) / corpus.mean_tokens)
        counts = {t: text.count(t) for t in set(query) if corpus.weights[t] > 0}
        out.append(sum(corpus.weights[t] * n * 2.2 / (n + damping) for t, n in counts.items() if n))
    return out


def test_search_gives_the_scores_of_each_document():
    random = np.random.default_rng(2)
    texts = [random.integers(0, 30, n).tolist() for n in random.integers(1, 60, 50)]
    corpus = Corpus(np.where(np.arange(30) % 7, np.arange(30) / 10, 0.0), 30.0)
    index = Index(np.concatenate(texts), np.array([len(t) for t in texts]), corpus)
    for k, text in enumerate(texts):
        assert index.search(k) == pytest.approx(scores(texts, text, corpus))


def test_windows_are_filled_with_neighbours():
    topics = [[10 * t + k for k in range(8)] for t in (0, 1, 2, 0, 1, 2, 0, 1, 2, 0, 1, 2)]
    order = neighbour_order(np.concatenate(topics), np.full(12, 8), Corpus(np.ones(30), 8.0), 32)
    assert sorted(order.tolist()) == list(range(12))
    assert [{k % 3 for k in order[a : a + 4].tolist()} for a in (0, 4, 8)] == [{0}, {1}, {2}]


def test_the_rest_is_cut_at_powers_of_two():
    assert sequence_starts(150, 64, last=True).tolist() == [0, 64, 128, 144, 148, 150]
    assert sequence_starts(150, 64, last=False).tolist() == [0, 64, 128]
    assert sequence_starts(0, 64, last=True).tolist() == [0]


def test_no_documents_and_wrong_windows(spark):
    assert pack_documents(documents(spark, []), TOKENIZER).count() == 0
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), TOKENIZER, window=1000)
