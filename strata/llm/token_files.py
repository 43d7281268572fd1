"""Token ids of a corpus, stored as Re-Pair grammars with random access.

A file set is a Parquet table of blocks.  Each block holds successive
documents: their ids and lengths, and the grammar of their token ids.  Blocks
are numbered by shard, a range of document ids, so any document's place in
the whole corpus follows from the shards' token counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.encoding import encoder
from strata.llm.repair import Grammar, compress, expand
from strata.llm.texts import slices

#: Text bytes whose tokens share a grammar; a longer document has one of its own.
BLOCK_BYTES = 8 << 20

BLOCKS = (
    "shard int, block int, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "first int, symbols binary, lefts binary, rights binary, spans binary"
)
CHECKED = "doc_id bigint, shard int, place bigint, n_tokens bigint, ids_crc32 bigint"


def _packed(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def _unpacked(values: bytes) -> np.ndarray:
    return np.frombuffer(values, "<u4").astype(np.int64)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``path``.

    Documents are stored in ascending doc_id order (null first; equal ids in
    the order of their texts' hashes), each with ``end_id`` after its tokens.
    A null or empty text has that id alone.  ``tokenizer`` names a tokenizers
    file that every machine can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, block, place = encoder(tokenizer), 0, 0
        for batch in batches:
            done = 0
            for part in slices(batch.column("text"), BLOCK_BYTES):
                ids, lengths = encode_texts(part)
                stops = np.cumsum(lengths)
                ids = np.insert(ids, stops, end_id)
                grammar = compress(ids, encode_texts.size)
                row = {
                    "shard": batch.column("shard")[0].as_py(),
                    "block": block,
                    "start": place,
                    "n_tokens": len(ids),
                    "doc_ids": batch.column("doc_id").slice(done, len(part)).to_pylist(),
                    "doc_tokens": (lengths + 1).tolist(),
                    "first": grammar.first,
                    "symbols": _packed(grammar.symbols),
                    "lefts": _packed(grammar.left),
                    "rights": _packed(grammar.right),
                    "spans": _packed(grammar.lengths),
                }
                yield pa.RecordBatch.from_pylist([row], schema=layout)
                done, block, place = done + len(part), block + 1, place + len(ids)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    layout = to_arrow_schema(StructType.fromDDL(BLOCKS))
    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
        .mapInArrow(encode, BLOCKS)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def grammar_of(row: dict) -> Grammar:
    """The grammar stored in a block."""
    return Grammar(row["first"], *(_unpacked(row[name]) for name in ("symbols", "lefts", "rights", "spans")))


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            ids = _packed(expand(grammar_of(row)))
            stops = np.cumsum(row["doc_tokens"], dtype=np.int64)
            starts = stops - row["doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["shard"]] * len(stops), pa.int32()),
                    pa.array(row["start"] + starts, pa.int64()),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, stops, strict=True)], pa.int64()),
                ],
                names=["doc_id", "shard", "place", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's place in the corpus and a checksum of its decoded ids.

    Columns: doc_id, start (ids of all documents before it), n_tokens, and
    ids_crc32 (unsigned, of the ids as little-endian 32-bit integers).
    """
    blocks = spark.read.parquet(path)
    # One row for each shard, so the running total and its broadcast stay small.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return (
        blocks.mapInArrow(_check, CHECKED)
        .join(F.broadcast(offsets), "shard")
        .select("doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
    )
