"""Rates that give domains their target weights."""

from __future__ import annotations

import numpy as np
from rows import TEXTS, by_id, documents

from strata.llm.mixing import mix_sources


def corpus(spark, n: int = 600):
    """Made-up texts: a third about ships, the rest about bread, a few words telling."""
    random, texts = np.random.default_rng(2), []
    for k in range(n):
        own = ["harbour", "mast"] if k % 3 == 0 else ["flour", "oven"]
        words = [f"w{x}" for x in random.integers(0, 300, 40)] + own
        texts.append((k, " ".join(random.permutation(words))))
    labels = spark.createDataFrame([(k, "ships" if k % 3 == 0 else "bread") for k in range(0, n, 2)], "doc_id bigint, domain string")
    return documents(spark, texts), labels


def test_domains_meet_their_targets(spark):
    docs, labels = corpus(spark)
    found = by_id(mix_sources(docs, labels, {"bread": 0.8, "ships": 0.2}, anchor="bread", most=1.0))
    taken = np.array([r["rate"] * r["n_tokens"] * np.array(r["shares"]) for r in found.values()]).sum(axis=0)
    assert abs(taken[1] / taken.sum() - 0.2) < 0.01
    assert all(r["copies"] == 1 for i, r in found.items() if i % 3)
    copies = np.mean([r["copies"] for i, r in found.items() if i % 3 == 0])
    assert abs(copies - 0.5) < 0.12


def test_small_domains_are_taken_more_often(spark):
    docs, labels = corpus(spark)
    found = by_id(mix_sources(docs, labels, {"bread": 0.4, "ships": 0.6}, anchor="bread"))
    copies = np.mean([r["copies"] for i, r in found.items() if i % 3 == 0])
    assert abs(copies - 3) < 0.2


def test_domains_with_small_rates_keep_their_share(spark):
    docs, labels = corpus(spark)
    found = by_id(mix_sources(docs, labels, {"bread": 0.98, "ships": 0.02}, anchor="bread", most=1.0))
    ships = [r for i, r in found.items() if i % 3 == 0]
    assert np.mean([r["rate"] for r in ships]) < 0.05
    assert 2 <= sum(r["copies"] for r in ships) <= 16  # 8 of 200 are due


def test_few_labels_thin_only_their_domain(spark):
    docs, labels = corpus(spark)
    few = labels.where("doc_id < 36")
    found = by_id(mix_sources(docs, few, {"bread": 0.8, "ships": 0.2}, anchor="bread", most=1.0))
    assert all(r["copies"] == 1 for i, r in found.items() if i % 3)
    copies = np.mean([r["copies"] for i, r in found.items() if i % 3 == 0])
    assert abs(copies - 0.5) < 0.15


def test_all_documents_stay_if_no_word_tells_domains_apart(spark):
    docs, _ = corpus(spark)
    labels = spark.createDataFrame([(k, "ships" if k % 5 == 0 else "bread") for k in range(90)], "doc_id bigint, domain string")
    found = by_id(mix_sources(docs, labels, {"bread": 0.97, "ships": 0.03}, anchor="bread", most=1.0))
    assert all(r["copies"] == 1 and r["rate"] > 0.95 for r in found.values())


def test_odd_tables(spark):
    docs, labels = corpus(spark, 30)
    targets = {"bread": 0.5, "ships": 0.5}
    assert mix_sources(documents(spark, []), labels, targets, anchor="bread").count() == 0
    assert len(by_id(mix_sources(documents(spark), labels, targets, anchor="bread"))) == len(TEXTS)
    assert len(by_id(mix_sources(docs, labels.limit(0), targets, anchor="bread"))) == 30
