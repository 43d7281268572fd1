"""Fuzzy search for short licence notices.

A notice with up to ``k`` errors has at least one of ``k + 1`` pieces intact.
Plain searches for the pieces find candidate places, and only these are
verified by bounded-error matching.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from strata.llm.simhash import LOWER
from strata.llm.texts import join_words, slices, split_words, utf8


class Notice(NamedTuple):
    """A phrase of lower-case words with one space between, its label, and the edits allowed."""

    phrase: str
    label: str
    errors: int


#: Phrases whose exact places are reported apart.
BASE = (
    Notice("cc by", "cc-by", 0),
    Notice("general public license", "gpl", 2),
    Notice("all rights reserved", "reserved", 2),
)
MORE = (
    Notice("apache license", "apache", 1),
    Notice("mit license", "mit", 1),
    Notice("bsd license", "bsd", 1),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 5),
)

# Words are digits, letters and all non-ASCII characters.
GAP = np.ones(256, bool)
GAP[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

SPAN = StructType(
    [
        StructField("label", StringType()),
        StructField("phrase", StringType()),
        StructField("first_word", LongType()),
        StructField("last_word", LongType()),
        StructField("errors", IntegerType()),
    ]
)
FOUND = StructType([StructField("n_words", LongType()), StructField("spans", ArrayType(SPAN))])


class Search:
    """A notice ready to be searched for."""

    def __init__(self, notice: Notice):
        self.notice, self.phrase = notice, notice.phrase.encode()
        size, parts = len(self.phrase), notice.errors + 1
        cuts = [size * k // parts for k in range(parts + 1)]
        self.seeds = [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        body = regex.escape(self.phrase, literal_spaces=True)
        self.fuzzy = regex.compile(rb"(?b)(?<![^ \n])(?:%s){e<=%d:[^\n]}(?![^ \n])" % (body, notice.errors))

    def places(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of each match in ``words`` (words parted by spaces, texts by line ends)."""
        size, k = len(self.phrase), self.notice.errors
        starts = set()
        for offset, seed in self.seeds:
            at = words.find(seed)
            while at >= 0:
                starts.add(at - offset)
                at = words.find(seed, at + 1)
        found, rough = set(), []
        for start in sorted(starts):
            if words.startswith(self.phrase, max(start, 0)) and _whole(words, start, start + size):
                found.add((start, start + size, 0))
            elif k:
                rough.append(start)
        exact = np.array(sorted(start for start, _, _ in found), np.int64)
        for start in rough:
            # What overlaps an exact place is that place again.
            near = np.searchsorted(exact, start + size)
            if near and exact[near - 1] > start - size:
                continue
            low = max(0, start - k)
            # One byte more on each side shows whether a word ends there.
            match = self.fuzzy.search(words, pos=low, endpos=start + size + k + 1)
            if match and _whole(words, match.start(), match.end()):
                found.add((match.start(), match.end(), sum(match.fuzzy_counts)))
        end = -1
        for start, stop, errors in sorted(found, key=lambda x: (x[0], x[2])):
            if not errors or start >= end:
                yield start, stop, errors
                end = stop


def _whole(words: bytes, start: int, end: int) -> bool:
    """Whether no word goes on beyond the range."""
    return (start == 0 or words[start - 1] in b" \n") and (end >= len(words) or words[end] in b" \n")


def find_notices(column: pa.Array, searches: list[Search]) -> tuple[np.ndarray, list[list[dict]]]:
    """The number of words and the spans of each text of a slice."""
    data, bounds = utf8(column)
    data = LOWER[data]
    words = split_words(data, bounds, GAP)
    joined, places = join_words(data, words)
    # Texts end with a line end, which no notice goes across.
    ends = words.bounds[1:][np.diff(words.bounds) > 0]
    joined[places[ends] - 1] = 10
    joined, spans = joined.tobytes(), [[] for _ in range(len(column))]
    for search in searches:
        for start, stop, errors in search.places(joined):
            first, last = np.searchsorted(places, [start, stop - 1], "right") - 1
            text = int(np.searchsorted(words.bounds, first, "right")) - 1
            head = words.bounds[text]
            row = (search.notice.label, search.notice.phrase, int(first - head), int(last - head), errors)
            spans[text].append(dict(zip(SPAN.names, row, strict=True)))
    return np.diff(words.bounds), spans


def notice_spans(text: Column, notices: tuple[Notice, ...]) -> Column:
    """A struct of a text's number of words and its spans, with words numbered from 0."""
    from pyspark.sql.pandas.types import to_arrow_type

    layout = to_arrow_type(FOUND)

    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = [Search(notice) for notice in notices]
        for column in columns:
            rows = []
            for part in slices(column):
                counts, spans = find_notices(part, searches)
                rows += [{"n_words": n, "spans": s} for n, s in zip(counts.tolist(), spans, strict=True)]
            yield pa.array(rows, layout)

    search.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(search, FOUND)(text.cast("string"))


def scan_licenses(docs: DataFrame, base: tuple[Notice, ...] = BASE, more: tuple[Notice, ...] = MORE) -> DataFrame:
    """Report the licence notices in every text of ``docs`` (doc_id, text).

    Returns for each row: doc_id, n_words, n_base (exact places of ``base``
    phrases), first_word and last_word (the smallest and largest word at which
    one starts, else null), base_labels, labels (all, with those of inexact
    matches), score (1 for an exact notice, less the share of edited characters
    for an inexact one, 0 without any), and spans.  A null text has no words.
    """
    found = docs.select(F.col("doc_id").cast("bigint"), notice_spans(F.col("text"), (*base, *more)).alias("found"))
    phrases = [notice.phrase for notice in base]
    exact = F.filter("found.spans", lambda x: (x["errors"] == 0) & x["phrase"].isin(phrases))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    closeness = F.transform("found.spans", lambda x: 1 - x["errors"] / F.length(x["phrase"]))
    return found.withColumn("exact", exact).select(
        "doc_id",
        "found.n_words",
        F.size("exact").cast("bigint").alias("n_base"),
        F.array_min("exact.first_word").alias("first_word"),
        F.array_max("exact.first_word").alias("last_word"),
        joined("exact").alias("base_labels"),
        joined("found.spans").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
        "found.spans",
    )
