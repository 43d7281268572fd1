"""Text statistics against plain Python, and held-out accuracy of the learned judges."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa
from rows import TEXTS, by_id, documents

from strata.llm import discriminant, rule_list
from strata.llm.statistics import measure


def counted(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often: dict[tuple, int] = {}
    for w in windows:
        often[w] = often.get(w, 0) + 1
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    return {
        "n_chars": len(text),
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_distinct_words": len(set(words)),
        "n_stutters": sum(a == b for a, b in zip(words, words[1:])),
        "n_lines": len(lines),
    }


def agree(texts: list[str | None]) -> None:
    found = measure(pa.array([t or "" for t in texts], pa.large_string()))
    for k, text in enumerate(texts):
        expected = counted(text)
        assert {name: found[name][k] for name in expected} == expected


def test_statistics_of_odd_texts():
    agree([text for _, text in TEXTS])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab \n\t#é東"), max_size=80), min_size=1, max_size=4))
def test_statistics_of_any_texts(texts):
    agree(texts)


def labelled(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels")]
    quality = {r["doc_id"]: r["quality"] for r in tables[1].collect()}
    return *tables, quality


def test_scores_of_held_out_documents(spark, data_dir):
    docs, labels, quality = labelled(spark, data_dir)
    found = by_id(discriminant.score_quality(docs, labels))
    assert len(found) == docs.count()
    held = [(r["predicted"], r["score"], quality[i]) for i, r in found.items() if r["held_out"] and i in quality]
    assert np.mean([p == q for p, _, q in held]) > 0.9
    good, bad = ([s for _, s, q in held if q == k] for k in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.95


def test_odd_documents_get_a_score(spark):
    labels = spark.createDataFrame([(7, 1), (3, 1), (12, 0), (31, 0), (31, 0), (None, 1), (20, None)], "doc_id bigint, quality int")
    for marks in (labels, labels.limit(0)):
        found = by_id(discriminant.score_quality(documents(spark), marks))
        assert len(found) == len(TEXTS) and all(0 <= r["score"] <= 1 for r in found.values())
    assert discriminant.score_quality(documents(spark, []), labels).count() == 0


def test_rules_find_the_planted_conjunction():
    random = np.random.default_rng(1)
    points = random.random((3000, 3))
    poor = (points[:, 0] > 0.7) & (points[:, 2] <= 0.4)
    rules = rule_list.learn(points, poor, ["a", "b", "c"])
    met = np.any([rule_list.holds(rule, points, ["a", "b", "c"]) for rule in rules], axis=0)
    assert (met == poor).mean() > 0.98
    assert {c.feature for rule in rules[:1] for c in rule} <= {"a", "c"}


def test_judgement_of_odd_documents(spark):
    rules = [(rule_list.Condition("words", False, 50_000.0),)]
    found = by_id(rule_list.judge(documents(spark), rules))
    for doc_id, text in TEXTS:
        row, expected = found[doc_id], counted(text)
        assert {k: row[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")} == {
            k: expected[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        }
        failed = expected["n_words"] < 20 or 100 * expected["n_repeat_words"] > 30 * expected["n_words"]
        assert (row["base_failed"], row["rule"]) == (failed, 1 if expected["n_words"] > 50_000 else None)
        assert row["kept"] == (not failed and row["rule"] is None)


def test_learned_rules_keep_good_documents(spark, data_dir):
    docs, labels, quality = labelled(spark, data_dir)
    learned = labels.where("crc32(string(doc_id)) % 5 != 0")
    found = by_id(rule_list.judge(docs, rule_list.learn_rules(docs, learned)).drop("row"))
    good = [r for i, r in found.items() if quality.get(i) == 1 and not r["base_failed"]]
    assert np.mean([r["kept"] for r in good]) > 0.98
    poor = [r for i, r in found.items() if quality.get(i) == 0]
    assert np.mean([r["kept"] for r in poor]) < 0.3
    assert rule_list.learn_rules(docs, labels.limit(0)) == []
