"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from rows import TEXTS, documents

from strata.llm.spelling import count_words, follow, group_spellings, near_words, word_runs

# Made up for the test, some of them misspelt on purpose.
BASE = "mountain fountain mountains harbour harbor brûlées brûlees aaaaaaaa aaaaaaa aaaaaaab bananana banananas".split()


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def variants() -> dict[str, int]:
    words = set(BASE)
    for w in BASE:
        for k in range(len(w)):
            words |= {w[:k] + w[k + 1 :], w[:k] + "q" + w[k:], w[:k] + "é" + w[k + 1 :]}
    words |= {"x" * 3000, "x" * 2999 + "y", "x" * 3001}
    return {w: 12 ** (k * 7 % 5 % 4) + k % 3 for k, w in enumerate(sorted(words)) if len(w) > 6}


@pytest.mark.parametrize("block", [2048, 5])
def test_near_words_are_those_of_all_pairs(spark, block):
    words = variants()
    pairs = {(a, b) for a, b in combinations(words, 2) if one_edit(a, b)}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint")
    found = Counter(map(tuple, near_words(table, block=block).collect()))
    assert found == Counter({(a, b, words[b]) for x, y in pairs for a, b in ((x, y), (y, x))})


def test_forms_and_roots(spark):
    words = variants()
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for w, around in near.items():
        best = min(around, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 10 * words[w] else None
    found = {r["word"]: r for r in group_spellings(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()}
    assert found.keys() == words.keys()
    for w, row in found.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert tuple(row) == (w, forms[w], root, words[w], len(near[w]), words.get(forms[w]))
    assert any(forms[f] for f in forms.values() if f)


def test_long_chains_end_at_their_root(spark):
    links = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(18)], "word string, form string")
    assert {(r["word"], r["root"]) for r in follow(links).collect()} == {(f"w{k}", "w18") for k in range(18)}


def test_words_of_whole_texts(spark):
    texts = TEXTS + TEXTS[:3]
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for _, t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    expected = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    found = count_words(word_runs(documents(spark, texts)), 4, 2)
    assert {r["word"]: r["n"] for r in found.collect()} == expected


def test_no_words(spark):
    empty = count_words(word_runs(documents(spark, [(1, None), (2, "")])))
    assert group_spellings(empty).count() == 0
    alone = spark.createDataFrame([("lonesome", 3)], "word string, n bigint")
    assert group_spellings(alone).select("form", F.col("root")).first() == (None, "lonesome")
