"""Near-duplicates by SimHash, with exact comparison in tiles.

If 64 bits are cut into blocks, two fingerprints that differ in at most
``radius`` bits agree in all blocks but ``radius``.  Each choice of the others
is a band.  Fingerprints with an equal band share a tile, where numpy compares
them by exclusive-or and bit counts.  What differs in its population count by
more than the radius is never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected
from strata.llm.texts import BLANK, first_row, join_words, row_keys, slices, split_words, stored, utf8

SEED = 42
#: Fingerprints in a tile beyond which it is split by population count and hash.
TILE = 1 << 16
#: Fingerprints in a tile, on average, beyond which wider bands are taken, and the most bands to take.
CROWD, MOST_BANDS = 256, 50

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text of a slice, as unsigned 64-bit integers."""
    data, bounds = utf8(column)
    words = split_words(data, bounds, BLANK)
    joined, starts = join_words(LOWER[data], words)
    counts = np.diff(words.bounds)
    # A text with fewer words than a shingle has one shingle of all its words.
    sizes = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    out = np.zeros(len(column), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    heads = np.cumsum(sizes) - sizes
    first = np.repeat(words.bounds[:-1] - heads, sizes) + np.arange(int(sizes.sum()))
    last = np.minimum(first + shingle, np.repeat(words.bounds[1:], sizes))
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    cuts = zip(starts[first].tolist(), (starts[last] - 1).tolist(), strict=True)
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in cuts), np.uint64, len(first))
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, heads[filled], axis=0, dtype=np.int32)
    major = np.packbits(2 * ones > sizes[filled, None], axis=1, bitorder="little")
    out[filled] = np.ascontiguousarray(major).view("<u8").ravel()
    return out


def simhash(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text's word shingles as a bigint.

    Words are runs without ASCII white space, with A-Z in lower case; shingles
    are hashed by XXH64 and repeated ones count again.  Without words it is 0.
    """

    def prints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [fingerprints(part, shingle).view(np.int64) for part in slices(column)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *found]), pa.int64())

    prints.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(prints, "bigint")(text.cast("string"))


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest known member of each node's component) after linking ``a`` to ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        root[high[apart]] = low[apart]
        while (root != root[root]).any():
            root = root[root]


def compare(tile: np.ndarray, prints: np.ndarray, radius: int, held: int = 1 << 18) -> np.ndarray:
    """For each fingerprint the first one of its component within its tile.

    Rows are sorted by tile and population count.  Each pass compares every row
    with the one ``step`` places on, and drops rows whose partner has left the
    tile or the radius, since all later partners have as well.  Only links
    between components not joined so far are held.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    root, rows, step, links, size = np.arange(len(prints)), np.arange(len(prints)), 1, [], 0
    while len(rows := rows[: np.searchsorted(rows, len(prints) - step)]):
        rows = rows[(tile[rows] == tile[rows + step]) & (ones[rows + step] - ones[rows] <= radius)]
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= radius]
        near = near[root[near] != root[near + step]]
        if len(near):
            links.append((near, near + step))
            size += len(near)
        if size > held:
            root, links, size = merge(root, *map(np.concatenate, zip(*links, strict=True))), [], 0
        step += 1
    return merge(root, *map(np.concatenate, zip(*links, strict=True))) if links else root


def band_masks(radius: int, count: int) -> list[int]:
    """The bits of each band, as signed 64-bit integers, for ``count`` fingerprints.

    More blocks give more and wider bands, so that tiles stay small in a large
    corpus.  The links found are the same.
    """
    masks: list[int] = []
    for blocks in range(radius + 1, 65):
        if masks and comb(blocks, radius) > MOST_BANDS:
            break
        edges = [64 * k // blocks for k in range(blocks + 1)]
        parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
        masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
        if count >> min(mask.bit_count() for mask in masks) < CROWD:
            break
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_links(prints: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links that join all fingerprints within ``radius`` bits, directly or through others.

    ``prints`` has distinct bigints in ``print``.  Each tile gives at most one
    link for each of its fingerprints, so near copies by the thousand don't
    make millions of pairs.
    """
    bands = [F.col("print").bitwiseAND(F.lit(mask).cast("bigint")) for mask in band_masks(radius, prints.count())]
    placed = prints.select("print", F.bit_count("print").alias("ones"), F.posexplode(F.array(*bands)).alias("band", "bits"))
    full = placed.groupBy("band", "bits").count().where(F.col("count") > tile)
    parts = F.ceil(F.col("count") / (8 * tile)).cast("int")
    placed = placed.join(full.select("band", "bits", parts.alias("parts")), ["band", "bits"], "left")
    # A full tile is cut by population count and hash; only pairs of parts within the radius meet.
    cell = lambda ones, part: (ones * 1_000_000 + part).cast("bigint")
    own = cell(F.col("ones"), F.pmod(F.xxhash64("print"), "parts"))
    others = F.flatten(
        F.transform(
            F.sequence(F.col("ones") - radius, F.col("ones") + radius),
            lambda ones: F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: cell(ones, part)),
        )
    )
    split = placed.withColumn("own", own).withColumn(
        "other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(others))
    )
    alone = F.col("parts").isNull()
    keys = [
        "band",
        "bits",
        F.when(alone, 0).otherwise(F.least("own", "other")).alias("low"),
        F.when(alone, 0).otherwise(F.greatest("own", "other")).alias("high"),
    ]
    names = ["band", "bits", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 5), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            changes = (rows[1:, :4] != rows[:-1, :4]).any(axis=1)
            groups = np.concatenate(([0], np.cumsum(changes)))[: len(rows)]
            root = compare(groups, np.ascontiguousarray(rows[:, 4]).view(np.uint64), radius)
            moved = np.flatnonzero(root != np.arange(len(rows)))
            return pa.RecordBatch.from_arrays([pa.array(rows[moved, 4]), pa.array(rows[root[moved], 4])], names=["a", "b"])

        for batch in batches:
            new = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.concatenate((rest, new))
            # The last tile may go on in the next batch.
            ended = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1)) if len(rows) else []
            cut = int(ended[-1]) + 1 if len(ended) else 0
            rest = rows[cut:]
            if cut:
                yield links(rows[:cut])
        yield links(rest)

    return (
        split.select(*keys, "print", "ones")
        .repartition(*names)
        .sortWithinPartitions(*names, "ones")
        .select(*names, "print")
        .mapInArrow(link, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked at ``radius`` bits or fewer.

    Returns a row for each row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits), component_id (the smallest id that can be reached over links), the
    row's keys (key, tie), and keeper (the keys of the row to keep of the
    component).  Null or blank texts have fingerprint 0 and link like others.
    """
    rows = stored(
        docs.select(F.col("doc_id").cast("bigint"), *row_keys(), simhash(F.col("text"), shingle).alias("print")),
        "fingerprints",
    )
    prints = stored(rows.groupBy("print").agg(first_row().alias("first")), "distinct-fingerprints")
    roots = connected(near_links(prints.select("print"), radius))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), "first"
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("keeper"))
    members = rooted.select("print", "root").join(firsts, "root").select("print", "keeper")
    return rows.join(members, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        "key",
        "tie",
        F.struct("keeper.key", "keeper.tie").alias("keeper"),
    )
