"""K-means over whole-number vectors by dictionaries of subvectors.

A chunk of vectors is stored once as codes into dictionaries of its distinct
subvectors, block by block of dimensions.  Each round then computes the exact
distance from each distinct subvector to each centroid once, and a vector's
distances are the sums of those of its codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import stored

#: Vectors that share dictionaries.
CHUNK = 1 << 14
#: Components beyond this size can't be squared and summed in 64 bits.
LARGEST = 1 << 27

CHUNKS = "ids array<bigint>, width int, sizes binary, entries binary, codes binary"
SUMS = "cluster int, place int, total bigint"


class Coded(NamedTuple):
    """Vectors as codes: ``codes[b]`` point into block ``b``'s ``sizes[b]`` rows of ``entries``."""

    width: int
    sizes: np.ndarray
    entries: np.ndarray
    codes: np.ndarray


def encode(vectors: np.ndarray) -> Coded:
    """Dictionaries of a chunk's distinct subvectors, and each vector's codes.

    Blocks start with one dimension each.  Neighbours are joined, and their
    dictionaries with them, as long as these hold half as many entries as
    vectors at most, so that the sums get shorter by more than the
    dictionaries grow.
    """
    n, dimensions = vectors.shape
    found = [np.unique(column, return_index=True, return_inverse=True)[1:] for column in vectors.T]
    width = 1
    while len(found) > 1 and len(found) % 2 == 0:
        pairs = [a[1] * len(b[0]) + b[1] for a, b in zip(found[::2], found[1::2], strict=True)]
        joined = [np.unique(pair, return_index=True, return_inverse=True)[1:] for pair in pairs]
        if 2 * sum(len(first) for first, _ in joined) > n * len(joined):
            break
        found, width = joined, 2 * width
    entries = [vectors[first, b * width : (b + 1) * width] for b, (first, _) in enumerate(found)]
    codes = np.stack([code for _, code in found]).astype(np.int32)
    return Coded(width, np.array([len(e) for e in entries]), np.concatenate(entries), codes)


def distances(coded: Coded, centroids: np.ndarray) -> np.ndarray:
    """Squared distances from every vector to every centroid, exact in 64 bits."""
    blocks = np.repeat(np.arange(len(coded.sizes)), coded.sizes)
    parts = centroids.reshape(len(centroids), -1, coded.width)
    partial = np.stack([((coded.entries - part[blocks]) ** 2).sum(axis=1) for part in parts], axis=1)
    total = np.zeros((coded.codes.shape[1], len(centroids)), np.int64)
    for codes, start in zip(coded.codes, np.cumsum(coded.sizes) - coded.sizes, strict=True):
        total += partial[start + codes]
    return total


def totals(coded: Coded, cluster: np.ndarray, k: int) -> np.ndarray:
    """The sums of each cluster's vectors, by counting codes."""
    out = np.zeros((k, len(coded.sizes), coded.width), np.int64)
    for b, (codes, start, size) in enumerate(zip(coded.codes, np.cumsum(coded.sizes) - coded.sizes, coded.sizes, strict=True)):
        uses = np.bincount(cluster * size + codes, minlength=k * size).reshape(k, size)
        out[:, b] = uses @ coded.entries[start : start + size]
    return out.reshape(k, -1)


def _stored_chunk(batch: pa.RecordBatch) -> tuple[pa.Array, Coded]:
    row = {name: batch.column(name)[0] for name in batch.schema.names}
    sizes = np.frombuffer(row["sizes"].as_py(), np.int64)
    width = row["width"].as_py()
    entries = np.frombuffer(row["entries"].as_py(), np.int32).astype(np.int64).reshape(-1, width)
    return row["ids"].values, Coded(width, sizes, entries, np.frombuffer(row["codes"].as_py(), np.int32).reshape(len(sizes), -1))


def whole_vectors(vectors: DataFrame, embedding: str, dimensions: int, scale: int) -> DataFrame:
    """vec_id and ``vector``: floor(``scale`` * x) for each component x, of the usable vectors.

    Usable are those with ``dimensions`` components, none of them null, not a
    number, infinite or, once scaled, beyond :data:`LARGEST`.
    """
    scaled = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    sized = vectors.where((F.size(embedding) == dimensions) & F.coalesce(usable, F.lit(False)))
    return sized.select(F.col("vec_id").cast("bigint").alias("vec_id"), scaled.cast("array<bigint>").alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: Column) -> np.ndarray:
    """The ``k`` vectors with the smallest ``seed``; ties go by the vector itself, null comes last."""
    rows = vectors.select("vector", seed.alias("seed")).orderBy(F.col("seed").asc_nulls_last(), "vector").limit(k).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3, embedding: str = "embedding"
) -> DataFrame:
    """Cluster ``vectors`` (vec_id and an array of numbers) by k-means in whole numbers.

    Components count as floor(``scale`` * x).  The first centroids are the
    ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``.  Each round
    moves every centroid to its vectors' mean, rounded down, and leaves one
    without vectors where it is; of equally near centroids the first wins.
    Returns for each usable vector (see :func:`whole_vectors`): vec_id,
    cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all) and centroid_sha256 (of the centroid's
    components, joined by commas).  Repeated rows and ids each count.  With
    fewer vectors than ``k`` there are as many clusters as vectors, and no
    rows for an empty table.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                coded = encode(part.column("vector").flatten().to_numpy().reshape(len(part), dimensions))
                row = {
                    "ids": part.column("vec_id").to_pylist(),
                    "width": coded.width,
                    "sizes": coded.sizes.astype(np.int64).tobytes(),
                    "entries": coded.entries.astype(np.int32).tobytes(),
                    "codes": coded.codes.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], schema=layout)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    layout = to_arrow_schema(StructType.fromDDL(CHUNKS))
    whole = whole_vectors(vectors, embedding, dimensions, scale)
    centroids = first_centroids(whole, k, F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    chunks = stored(whole.mapInArrow(code, CHUNKS), "subvectors")

    def summed(centroids: np.ndarray) -> np.ndarray:
        """For each centroid: its vectors' sums, their number and their summed distance."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((len(centroids), dimensions + 2), np.int64)
            for batch in batches:
                for row in range(len(batch)):
                    coded = _stored_chunk(batch.slice(row, 1))[1]
                    far = distances(coded, centroids)
                    cluster = far.argmin(axis=1)
                    out[:, :dimensions] += totals(coded, cluster, len(centroids))
                    out[:, dimensions] += np.bincount(cluster, minlength=len(centroids))
                    np.add.at(out[:, dimensions + 1], cluster, far.min(axis=1))
            where = np.indices(out.shape, np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, where), pa.array(out.ravel())], names=["cluster", "place", "total"])

        out = np.zeros((len(centroids), dimensions + 2), np.int64)
        # One row for each centroid and component, whatever the number of vectors.
        for row in chunks.mapInArrow(add, SUMS).groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            out[row["cluster"], row["place"]] = row["total"]
        return out

    for _ in range(rounds if len(centroids) else 0):
        sums = summed(centroids)
        number = sums[:, dimensions : dimensions + 1]
        centroids = np.where(number > 0, sums[:, :dimensions] // np.maximum(number, 1), centroids)
    inertia = summed(centroids)[:, dimensions + 1] if len(centroids) else np.zeros(0, np.int64)
    digests = np.array([sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids], object)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, coded = _stored_chunk(batch.slice(row, 1))
                far = distances(coded, centroids)
                cluster = far.argmin(axis=1)
                columns = {
                    "vec_id": ids,
                    "cluster": pa.array(cluster, pa.int32()),
                    "distance": pa.array(far.min(axis=1)),
                    "cluster_inertia": pa.array(inertia[cluster]),
                    "inertia": pa.array(np.full(len(ids), inertia.sum())),
                    "centroid_sha256": pa.array(digests[cluster], pa.string()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return chunks.mapInArrow(
        assign, "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    )
