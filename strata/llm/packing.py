"""Packing documents into training windows beside texts about the same things.

Documents are dealt to shards by their rarest token.  Each shard has an
inverted index; a BM25 search with one document as the query returns its unused
neighbours, which fill the window greedily.  A document that crosses a window's
end goes on in the next one and is the next query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.encoding import encoder
from strata.llm.texts import ragged, ranges, slices, stored

#: Tokens whose documents share an index; it is the most that a task holds, but for a longer document.
SHARD_TOKENS = 1 << 20
#: Text bytes encoded at a time.
TEXT_BYTES = 8 << 20
#: BM25's saturation of repeats and its share of length normalisation.
SATURATION, NORMALISATION = 1.2, 0.75

ENCODED = "doc_id bigint, n_tokens bigint, ids binary"
PACKED = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Corpus(NamedTuple):
    """Each token's BM25 weight and the documents' mean length, over all documents."""

    weights: np.ndarray
    mean_tokens: float


def _column(values: np.ndarray, lengths: np.ndarray, kind: str) -> pa.Array:
    """Successive runs of ids as a binary column of ``kind`` of integer, without a copy of each."""
    data = np.ascontiguousarray(values, kind)
    bounds = np.concatenate(([0], np.cumsum(lengths))) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.binary())


def _ids(column: pa.Array, kind: str) -> np.ndarray:
    """The ids of such a column one after another."""
    column = column.cast(pa.large_binary())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(kind).astype(np.int64)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """doc_id, n_tokens and ids (as ``kind`` of integer) of every text, with ``end_id`` last."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer)
        for batch in batches:
            done = 0
            for part in slices(batch.column("text"), TEXT_BYTES):
                ids, lengths = encode_texts(part)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                doc_ids = batch.column("doc_id").slice(done, len(part))
                done += len(part)
                columns = [doc_ids, pa.array(lengths + 1, pa.int64()), _column(ids, lengths + 1, kind)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def postings(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (token, document) pairs in order, as two columns and how often each occurs."""
    pairs = np.sort(ids << 32 | rows)
    heads = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1]))) if len(pairs) else pairs
    return pairs[heads] >> 32, pairs[heads] & 0xFFFFFFFF, np.diff(heads, append=len(pairs))


def corpus_weights(encoded: DataFrame, size: int, kind: str) -> Corpus:
    """BM25 weights of the ``size`` tokens of the vocabulary, from all documents.

    A token that half of all documents or more have tells nothing and weighs 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            lengths = batch.column("n_tokens").to_numpy()
            for a, b in ranges(lengths, SHARD_TOKENS):
                ids, rows = _ids(batch.column("ids").slice(a, b - a), kind), np.repeat(np.arange(b - a), lengths[a:b])
                found += np.bincount(postings(ids, rows)[0], minlength=size)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["token", "docs"])

    n, tokens = encoded.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    held = np.zeros(size)
    # At most one row for each token of the vocabulary.
    counts = encoded.select("n_tokens", "ids").mapInArrow(count, "token bigint, docs bigint")
    for token, docs in counts.groupBy("token").agg(F.sum("docs")).collect():
        held[token] = docs
    weights = np.where(held > 0, np.maximum(0.0, np.log((n - held + 0.5) / (held + 0.5))), 0.0)
    # A token of a single document leads to no neighbour.
    return Corpus(np.where(held > 1, weights, 0.0), tokens / max(1, n))


class Index:
    """An inverted index of a shard's documents with each posting's BM25 score."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, corpus: Corpus):
        told = corpus.weights[ids] > 0
        token, self.docs, repeats = postings(ids[told], np.repeat(np.arange(len(lengths)), lengths)[told])
        damping = SATURATION * (1 - NORMALISATION + NORMALISATION * lengths[self.docs] / corpus.mean_tokens)
        self.scores = corpus.weights[token] * repeats * (SATURATION + 1) / (repeats + damping)
        opens = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1]))) if len(token) else token
        self.first, self.size = opens, np.diff(opens, append=len(token))
        # Each document's terms, as numbers of posting lists.
        terms = np.repeat(np.arange(len(opens)), self.size)
        order = np.argsort(self.docs, kind="stable")
        self.terms, self.term_bounds = terms[order], np.searchsorted(self.docs[order], np.arange(len(lengths) + 1))
        self.n = self.held = len(lengths)

    def search(self, doc: int) -> np.ndarray:
        """The score of every document of the shard for the terms of ``doc``."""
        terms = self.terms[self.term_bounds[doc] : self.term_bounds[doc + 1]]
        places = ragged(self.first[terms], self.size[terms])
        return np.bincount(self.docs[places], self.scores[places], self.n)

    def keep(self, docs: np.ndarray) -> None:
        """Drop the postings of all documents but these (a flag for each)."""
        kept = docs[self.docs]
        self.size = np.bincount(np.repeat(np.arange(len(self.size)), self.size)[kept], minlength=len(self.size))
        self.first = np.cumsum(self.size) - self.size
        self.docs, self.scores, self.held = self.docs[kept], self.scores[kept], int(docs.sum())


def neighbour_order(ids: np.ndarray, lengths: np.ndarray, corpus: Corpus, window: int, filled: int = 0) -> np.ndarray:
    """All documents of a shard in the order in which they fill windows.

    ``filled`` tokens are already in the first window.  The best unused
    neighbours of the query document follow it until its window is full; the
    last of them is the next query.  Equal scores go by place.
    """
    index, unused = Index(ids, lengths, corpus), np.ones(len(lengths), bool)
    order, query, following, left = [], None, 0, len(lengths)
    while True:
        if left < 0.8 * index.held:
            index.keep(unused)
        if query is None:
            following += int(np.argmax(unused[following:])) if following < len(unused) else 0
            if following >= len(unused) or not unused[following]:
                return np.concatenate(order) if order else np.zeros(0, np.int64)
            query, unused[following] = following, False
            order.append(np.array([query]))
            left -= 1
            filled += int(lengths[query])
        room = -filled % window
        scores = np.where(unused, index.search(query), 0.0)
        found = np.flatnonzero(scores > 0)
        found = found[np.argsort(-scores[found], kind="stable")]
        ends = np.cumsum(lengths[found])
        taken = int(np.searchsorted(ends, room)) + 1 if room else 0
        chosen = found[:taken]
        unused[chosen] = False
        left -= len(chosen)
        order.append(chosen)
        filled += int(lengths[chosen].sum())
        # A neighbour that goes on in the next window asks for the next neighbours.
        query = int(chosen[-1]) if len(chosen) and filled % window and taken <= len(found) else None


def sequence_starts(total: int, window: int, last: bool) -> np.ndarray:
    """Where sequences start in ``total`` tokens, and where the last one ends.

    Full windows come first.  If these are the ``last`` tokens, the rest is cut
    at powers of two, which need no padding; else it is left out.
    """
    starts = np.arange(0, total + 1, window)
    rest = total % window
    bits = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1] if last else []
    return np.concatenate((starts, starts[-1] + np.cumsum(bits, dtype=np.int64)))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``window`` tokens, a power of two.

    Returns a row for each piece: doc_id, start (the document's tokens
    before the piece), length, doc_tokens, sequence_id, offset (in the
    sequence) and ids (little-endian 32-bit).  Every token is in exactly one
    piece and ``end_id`` ends each document.  A null or empty text has that id
    alone.  The last tokens of a task fill sequences of smaller powers of two,
    so nothing is padded.  Repeated rows and null ids are packed like others.
    Write the result once and read that: a second run may pack otherwise.
    """
    if window < 1 or window & (window - 1):
        raise ValueError(f"the window must be a power of two: {window}")
    size = encoder(tokenizer).size
    kind = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    encoded = stored(encode_documents(docs, tokenizer, end_id, kind), "tokens")
    corpus = corpus_weights(encoded, size, kind)
    rarity = np.where(corpus.weights > 0, np.argsort(np.argsort(-corpus.weights, kind="stable")), len(corpus.weights))

    def topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("n_tokens").to_numpy()
            rarest = [
                np.minimum.reduceat(rarity[_ids(batch.column("ids").slice(a, b - a), kind)], np.cumsum(lengths[a:b]) - lengths[a:b])
                for a, b in ranges(lengths, SHARD_TOKENS)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(rarest) if rarest else [], pa.int64())], names=[*batch.schema.names, "topic"]
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, rest = 0, None

        def cut(stream: pa.Table, ids: np.ndarray, last: bool) -> tuple[pa.RecordBatch, pa.Table, np.ndarray]:
            """Whole sequences of a stream of pieces, and the pieces and ids that are left."""
            nonlocal sequence
            lengths = stream.column("length").to_numpy()
            ends = np.cumsum(lengths)
            total = int(ends[-1]) if len(ends) else 0
            starts = sequence_starts(total, window, last)
            cuts = np.union1d(np.concatenate(([0], ends)), starts)
            piece = np.searchsorted(ends, cuts[:-1], "right")
            inside = np.searchsorted(starts, cuts[:-1], "right") - 1
            parts = stream.take(pa.array(piece))
            start = parts.column("start").to_numpy() + cuts[:-1] - (ends - lengths)[piece]
            done = int(np.searchsorted(cuts, starts[-1]))
            size = np.diff(cuts)
            shared = {"doc_id": parts.column("doc_id"), "start": pa.array(start), "length": pa.array(size), "doc_tokens": parts.column("doc_tokens")}
            left = pa.table(shared).slice(done)
            whole = pa.table(
                shared | {"sequence_id": pa.array(sequence + inside), "offset": pa.array(cuts[:-1] - starts[inside])}
            ).slice(0, done).append_column("ids", _column(ids[: starts[-1]], size[:done], "<u4"))
            sequence += len(starts) - 1
            return whole.combine_chunks(), left, ids[starts[-1] :]

        for batch in batches:
            if rest is None:
                sequence = batch.column("shard")[0].as_py() << 32
            lengths = batch.column("n_tokens").to_numpy()
            for a, b in ranges(lengths, SHARD_TOKENS):
                part, sizes = batch.slice(a, b - a), lengths[a:b]
                ids = _ids(part.column("ids"), kind)
                order = neighbour_order(ids, sizes, corpus, window, len(rest[1]) if rest else 0)
                ids = ids[ragged((np.cumsum(sizes) - sizes)[order], sizes[order])]
                stream = pa.table(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(order)),
                        "start": pa.array(np.zeros(len(order), np.int64)),
                        "length": pa.array(sizes[order]),
                        "doc_tokens": pa.array(sizes[order]),
                    }
                )
                if rest:
                    stream, ids = pa.concat_tables([rest[0], stream]), np.concatenate((rest[1], ids))
                whole, *rest = cut(stream, ids, last=False)
                yield from whole.to_batches()
        if rest:
            yield from cut(*rest, last=True)[0].to_batches()

    order = ["topic", F.xxhash64("doc_id", "ids")]
    return (
        encoded.mapInArrow(topic, ENCODED + ", topic bigint")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "n_tokens", "ids", F.spark_partition_id().alias("shard"))
        .mapInArrow(pack, PACKED)
    )
