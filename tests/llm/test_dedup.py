"""Exact and near duplicates against comparisons of all pairs."""

from __future__ import annotations

import random
import re
import uuid
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
import xxhash
from rows import TEXTS, by_id, documents

from strata.llm.components import connected
from strata.llm.digests import DigestIndex
from strata.llm.simhash import band_masks, compare, near_duplicates, near_links


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.fixture()
def index(spark, scratch):
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex[:8]}", f"{scratch}/digests", buckets=4)


def test_smallest_id_keeps_each_text(spark, index):
    groups: dict[str, list[int]] = {}
    for doc_id, text in TEXTS:
        groups.setdefault(plain(text), []).append(doc_id)
    found = by_id(index.add(documents(spark)).drop("key", "tie"))
    for text, ids in groups.items():
        for doc_id in ids:
            assert found.pop(doc_id) == {
                "doc_id": doc_id,
                "keep_id": min(ids),
                "group_size": len(ids),
                "kept": doc_id == min(ids),
                "text_sha256": sha256(text.encode()).hexdigest(),
            }
    assert not found


def test_later_batches_lose_what_is_known(spark, index):
    first = documents(spark, [(5, "a b"), (6, "c")])
    assert by_id(index.add(first))[5]["kept"]
    again = by_id(index.add(first))
    assert again[5]["kept"] and again[6]["kept"]
    later = by_id(index.add(documents(spark, [(1, "a  b"), (2, "d")])))
    assert (later[1]["kept"], later[1]["keep_id"], later[2]["kept"]) == (False, 5, True)
    assert spark.table(index.name).count() == 3


def test_one_of_repeated_rows_stays(spark, index):
    rows = index.add(documents(spark, [(1, "a"), (1, "a"), (None, "a")])).collect()
    assert sorted((r["kept"], r["keep_id"], r["group_size"]) for r in rows) == [(False, 1, 3), (False, 1, 3), (True, 1, 3)]


def test_rows_of_one_frequent_text_are_split(spark, index):
    # Partitions of a few rows each, as large tables have of many.
    few = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in few}
    for name, value in few.items():
        spark.conf.set(name, value)
    try:
        texts = [(k, "a text that most rows have" if k % 5 else f"text {k}") for k in range(8000)]
        found = index.add(documents(spark, texts).repartition(8))
        assert sum(row["kept"] for row in found.collect()) == 1601
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_empty_batch(spark, index):
    assert index.add(documents(spark, [])).count() == 0
    assert near_duplicates(documents(spark, [])).count() == 0


def fingerprint(text: str | None) -> int:
    """The majority of each bit over the hashes of three-word shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [words[k : k + 3] for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_equal_those_of_all_pairs(spark):
    words = [f"word{k}" for k in range(400)]
    near = [(100 + k, " ".join([*words[:k], f"New{k}", *words[k + 1 :]])) for k in range(0, 400, 9)]
    texts = [t for t in TEXTS if t[0] != 31] + near + [(50, "ONE two"), (51, "two one")]
    prints = {i: fingerprint(t) for i, t in texts}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    root = components(links, list(prints))
    found = by_id(near_duplicates(documents(spark, texts)))
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert len(set(root.values())) < len(texts) - 30


@pytest.mark.parametrize("tile", [1 << 16, 8])
def test_links_join_all_close_fingerprints(spark, tile):
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 12)
    prints = {int(c) ^ sum(1 << int(b) for b in random.integers(0, 63, n)) for c in centres for n in range(7) for _ in range(8)}
    pairs = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 3]
    table = spark.createDataFrame([(p,) for p in prints], "print bigint")
    found = [(r["a"], r["b"]) for r in near_links(table, 3, tile).collect()]
    assert set(found) <= {p for a, b in pairs for p in ((a, b), (b, a))} or all(a != b for a, b in found)
    assert components(found, sorted(prints)) == components(pairs, sorted(prints))


def test_compare_keeps_tiles_apart():
    prints = np.array([0, 1, 3, 0, 1], np.uint64)
    assert compare(np.array([0, 0, 0, 1, 1]), prints, 1).tolist() == [0, 0, 0, 3, 3]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (7, 7)], "a int, b int")
    found = {r["node"]: r["root"] for r in connected(links).collect()}
    assert found == {**{k: 0 for k in range(1, 201)}, 501: 500}


@pytest.mark.parametrize("radius", [0, 1, 3, 7])
@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**12])
def test_close_fingerprints_agree_in_a_band(radius, count):
    draw = random.Random(count + radius)
    masks = band_masks(radius, count)
    for _ in range(300):
        changed = sum(1 << bit for bit in draw.sample(range(64), radius))
        assert any(changed & mask == 0 for mask in masks)


def test_larger_corpora_get_wider_bands():
    widths = [min((mask % 2**64).bit_count() for mask in band_masks(3, count)) for count in (10**6, 10**9, 10**11)]
    assert widths == [16, 25, 31]


def test_radius_zero_links_equal_fingerprints_only(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a  B c"), (3, "a b d"), (4, None), (5, "")], "doc_id int, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, radius=0).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4}
