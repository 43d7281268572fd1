"""Statistics of whole texts, as one struct column.

Counts are per text, over all of it; null counts as the empty text, for which
every count is 0.  Words are runs without ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.texts import BLANK, per_text, slices, split_words, utf8, word_codes

#: Words in a window that counts as repeated when it occurs again in its text.
WINDOW = 8

COUNTS = {
    "n_chars": "code points",
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_upper": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_marks": "characters of .,;:!?",
    "n_lines": "lines that have a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_distinct_words": "different words",
    "n_stutters": "words equal to the word before",
    "n_repeat_words": "words in 8-word windows that occur more than once",
}


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SYMBOLS, MARKS = _flags(b"#*$%&|<>"), _flags(b".,;:!?")
UPPER, DIGITS = _flags(bytes(range(65, 91))), _flags(bytes(range(48, 58)))
LINE_END = _flags(b"\n")


def _later_equals(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that equal an earlier one."""
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


def _among(keys: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Marks the keys found in ``few``; a bit table rules out most before the search."""
    table = np.zeros(1 << 20, bool)
    table[few >> np.uint64(44)] = True
    maybe = np.flatnonzero(table[keys >> np.uint64(44)])
    maybe = maybe[np.isin(keys[maybe], few)]
    found = np.zeros(len(keys), bool)
    found[maybe] = True
    return found


def _repeated(codes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Marks the words in windows of ``width`` words that occur twice or more in their text."""
    n = len(codes) - width + 1
    covered = np.zeros(len(codes) + 1, np.int64)
    if n < 1:
        return covered[:-1] > 0
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Windows are compared as 64-bit hashes of their words and their text's number.
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    keys = text[:n].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    for k in range(width):
        keys = (keys ^ mixed[k : k + n]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    whole = text[:n] == text[width - 1 :]
    in_order = np.sort(keys[whole])
    twice = whole & _among(keys, in_order[1:][in_order[1:] == in_order[:-1]])
    covered[:n] += twice
    covered[width : width + n] -= twice
    return np.cumsum(covered)[:-1] > 0


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The :data:`COUNTS` of each text of a slice."""
    data, bounds = utf8(column)
    words = split_words(data, bounds)
    codes, _ = word_codes(data, words)
    # Continuation bytes make no code point, and only words have them.
    continued = per_text((data & 0xC0) == 0x80, bounds)
    text = np.repeat(np.arange(len(column)), np.diff(words.bounds))

    # Lines are compared whole, with their white space; a line counts if it has a word.
    lines = split_words(data, bounds, LINE_END)
    line_codes, _ = word_codes(data, lines)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_text = np.repeat(np.arange(len(column)), np.diff(lines.bounds))
    again = _later_equals(line_text * (len(lines.starts) + 1) + line_codes)

    stutter = np.zeros(len(codes), bool)
    stutter[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    width = int(codes.max(initial=0)) + 1
    in_order = np.sort(text * width + codes)
    distinct = in_order[np.concatenate(([True], in_order[1:] != in_order[:-1]))[: len(in_order)]]
    return {
        "n_chars": np.diff(bounds) - continued,
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(bounds) - per_text(BLANK[data], bounds) - continued,
        "n_symbols": per_text(SYMBOLS[data], bounds),
        "n_upper": per_text(UPPER[data], bounds),
        "n_digits": per_text(DIGITS[data], bounds),
        "n_marks": per_text(MARKS[data], bounds),
        "n_lines": per_text(filled, lines.bounds),
        "n_dup_lines": per_text(filled & again, lines.bounds),
        "n_distinct_words": np.bincount(distinct // width, minlength=len(column)),
        "n_stutters": per_text(stutter, words.bounds),
        "n_repeat_words": per_text(_repeated(codes, words.bounds, WINDOW), words.bounds),
    }


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _statistics(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    names = list(COUNTS)
    empty = pa.StructArray.from_arrays([pa.array([], pa.int64())] * len(names), names)
    for column in columns:
        parts = [measure(part) for part in slices(column)]
        yield pa.concat_arrays(
            [empty, *(pa.StructArray.from_arrays([pa.array(x[n], pa.int64()) for n in names], names) for x in parts)]
        )


def text_statistics(text: Column) -> Column:
    """A struct of the :data:`COUNTS` of a text column."""
    return _statistics(text.cast("string"))
