"""Shared ground of the corpus operators: stored intermediates and vectorised words.

Python tasks see texts as Arrow columns.  The helpers here cut a column into
slices of bounded size and find words with numpy on the UTF-8 bytes, so no
Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import run_dir

SLICE_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read again.

    Later steps read the same rows however often they run, also after an
    executor is lost.  The files stay, since the returned table is lazy.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_keys() -> list[Column]:
    """Two columns that tell the documents' rows (doc_id, text) apart, never null.

    Rows with the same id and the same text have the same keys.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return [F.coalesce(doc_id, F.lit(0)).alias("key"), F.xxhash64(doc_id, F.col("text").cast("string")).alias("tie")]


def first_row() -> Column:
    """Aggregates rows with ``doc_id``, ``key`` and ``tie`` to the one with the smallest id, null last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "tie"))


def only_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_keys` are in ``kept``, each once.

    The join is by document, so a large group of copies spreads over all tasks.
    """
    keyed = docs.select(F.struct("*").alias("row"), *row_keys())
    return keyed.join(kept.select("key", "tie"), ["key", "tie"], "left_semi").dropDuplicates(["key", "tie"]).select("row.*")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id, text and ``label`` of labelled documents, for learning.

    ``labels`` has doc_id and the column ``label``.  Up to ``rows`` ids are
    chosen by a hash, so the chosen labels can be sent to all tasks.  A null
    label isn't learned from; of several labels of an id one counts.
    """
    marked = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), label)
    chosen = marked.groupBy("doc_id").agg(F.min(label).alias(label)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column with about ``limit`` bytes each.

    Null becomes the empty text; a text longer than ``limit`` is a part of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    for start, stop in ranges(pc.binary_length(column).to_numpy(zero_copy_only=False), limit):
        yield column.slice(start, stop - start)


def ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows with a total size of about ``limit`` each."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a slice's texts and the ``n + 1`` bounds between them."""
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


class Words(NamedTuple):
    """Words of a slice in order: byte ranges, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(
    data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = BLANK, kinds: np.ndarray | None = None
) -> Words:
    """Longest runs of bytes outside ``gap`` (a table of 256 flags) within each text.

    ``kinds`` (256 numbers) also splits between bytes of two different kinds
    other than 0.
    """
    inside = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    if kinds is not None and len(data):
        kind = kinds[data]
        edge[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))[: len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True]))[: len(data)])) + 1
    return Words(starts, ends, np.searchsorted(starts, bounds))


def word_codes(data: np.ndarray, words: Words) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, equal for equal words, and the texts by number.

    The words and the gaps between them are one Arrow column over the same
    bytes, so nothing is copied; the gaps' numbers are left out.
    """
    if not len(words.starts):
        return np.zeros(0, np.int64), pa.array([], pa.large_string())
    cuts = np.empty(2 * len(words.starts), np.int64)
    cuts[0::2], cuts[1::2] = words.starts, words.ends
    pieces = pa.Array.from_buffers(
        pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
    )
    found = pc.dictionary_encode(pieces)
    return found.indices.to_numpy()[0::2].astype(np.int64), found.dictionary


def join_words(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes with one space after each, and the ``n + 1`` places where they start there."""
    lengths = words.ends - words.starts + 1
    places = np.concatenate(([0], np.cumsum(lengths)))
    joined = np.append(data, np.uint8(32))[ragged(words.starts, lengths)]
    joined[places[1:] - 1] = 32
    return joined, places


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` for each ``i``, one after another."""
    ends = np.cumsum(lengths, dtype=starts.dtype)
    places = np.arange(int(ends[-1]) if len(ends) else 0, dtype=starts.dtype)
    places += np.repeat(starts - ends + lengths.astype(starts.dtype, copy=False), lengths)
    return places


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of set ``flags`` between successive ``bounds``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))
