"""Grouping a corpus's words with their spelling variants.

Two words are one edit apart exactly if their common prefix and common suffix
together reach the longer word's length minus one.  Words that share all but
one part of their letters meet in a tile, where padded matrices of code points
are compared block against block.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.texts import stored

#: Latin letters with and without accents.
LETTERS = r"[A-Za-z\u00C0-\u00FF]"
#: Parts of a word, one of which holds the edit.
PARTS = 4
#: Words compared as one block; a fuller tile is split into pairs of blocks.
BLOCK = 2048

LINKS = "word string, near string, near_n bigint"


def word_runs(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """doc_id and word of every longest run of ``letters`` in the texts, with A-Z in lower case; null has none."""
    text = F.translate(F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"({letters}+)"), F.lit(1))).alias("word"))


def count_words(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """word and n, its number of rows, of words with so many code points and rows."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def tiles(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """Each word with the keys of the tiles where it can meet a word one edit away.

    The longer word of a pair, of length ``longest``, is cut into ``parts``.
    Around the part with the edit, both words start and end alike: these
    letters are the key.  A word meets others as the longer or equally long
    one, and as the shorter one.
    """
    longest = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest")
    cut = words.select("word", "n", longest).select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    low = F.floor(F.col("longest") * F.col("part") / parts).cast("int")
    high = F.floor(F.col("longest") * (F.col("part") + 1) / parts).cast("int")
    after = F.col("longest") - F.col("high")
    return (
        cut.withColumns({"low": low, "high": high})
        .where(F.col("high") > F.col("low"))
        .select(
            "word",
            "n",
            "longest",
            "low",
            "high",
            F.substr("word", F.lit(1), F.col("low")).alias("head"),
            F.substr("word", F.length("word") - after + 1, after).alias("tail"),
        )
    )


def split_tiles(placed: DataFrame, keys: list[str], block: int) -> DataFrame:
    """Adds ``first`` and ``second``, a pair of blocks, and the word's ``own`` block.

    A tile of over ``block`` words is dealt into blocks by hash, and each pair
    of blocks is a smaller tile, so no task holds a whole large one.
    """
    full = placed.groupBy(*keys).agg(F.count("*").alias("words")).where(F.col("words") > block)
    full = full.select(*keys, F.ceil(F.col("words") / block).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    return (
        placed.join(full, keys, "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
        .drop("blocks", "other")
    )


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words' letters as rows of numbers, padded with 0 on the right and on the left, and the lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max(initial=1))
    left = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    right = np.array([w.rjust(width, "\0") for w in words], f"<U{width}").view(np.uint32).reshape(len(words), width)
    return left, right, lengths


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns of the rows of ``a`` and ``b`` are equal."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def single_edits(
    words: list[str], tile: np.ndarray, own: np.ndarray, split: np.ndarray, low: np.ndarray, high: np.ndarray, longest: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one tile whose words are one edit apart, where the edit is in the tile's part.

    Rows are sorted by tile.  Each pass compares a block of rows with the block
    ``step`` rows on.  A pair whose first difference lies in another part is
    left to that part's tile, so each pair is found once.  In a tile of two
    blocks (``split``), only words of different blocks are compared.
    """
    left, right, lengths = code_points(words)
    rows, step, found = np.arange(len(words)), 1, []
    while len(rows := rows[: np.searchsorted(rows, len(words) - step)]):
        rows = rows[tile[rows] == tile[rows + step]]
        here = rows[(~split[rows] | (own[rows] != own[rows + step]))]
        here = here[np.maximum(lengths[here], lengths[here + step]) == longest[here]]
        for start in range(0, len(here), 1 << 16):
            a = here[start : start + (1 << 16)]
            b = a + step
            prefix = common_prefix(left[a], left[b])
            suffix = common_prefix(right[a, ::-1], right[b, ::-1])
            near = (prefix + suffix >= longest[a] - 1) & (prefix >= low[a]) & (prefix < high[a])
            found.append((a[near], b[near]))
        step += 1
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (rows, rows)


def near_words(words: DataFrame, parts: int = PARTS, block: int = BLOCK) -> DataFrame:
    """All pairs of distinct ``words`` (word, n) that are one edit apart, in both directions.

    Returns word, near and near_n.  An edit inserts, deletes or replaces one
    code point.
    """
    keys = ["longest", "low", "head", "tail"]
    names = [*keys, "first", "second"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None

        def links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            """Near words of whole tiles, with words of about one length at a time, as matrices have the longest one's width."""
            tile = np.cumsum(rows.column("opens").to_numpy())
            together = np.bincount(tile)[tile] > 1
            size = np.log2(rows.column("longest").to_numpy()).astype(int)
            for k in np.unique(size[together]):
                here = np.flatnonzero(together & (size == k))
                yield linked(rows.take(pa.array(here)), tile[here])

        def linked(rows: pa.Table, tile: np.ndarray) -> pa.RecordBatch:
            column = lambda name: rows.column(name).to_numpy()
            split = column("first") != column("second")
            words = rows.column("word").to_pylist()
            a, b = single_edits(words, tile, column("own"), split, column("low"), column("high"), column("longest"))
            word, n = rows.column("word").combine_chunks(), rows.column("n").combine_chunks()
            one, two = pa.array(np.concatenate((a, b))), pa.array(np.concatenate((b, a)))
            return pa.RecordBatch.from_arrays([word.take(one), word.take(two), n.take(two)], names=["word", "near", "near_n"])

        for batch in batches:
            rows = pa.table(batch) if rest is None else pa.concat_tables([rest, pa.table(batch)])
            # The last tile may go on in the next batch.
            opens = np.flatnonzero(rows.column("opens").to_numpy())
            cut = int(opens[-1]) if len(opens) else 0
            rest = rows.slice(cut)
            if cut:
                yield from links(rows.slice(0, cut))
        if rest is not None:
            yield from links(rest)

    placed = tiles(words, parts)
    # A new tile opens where the keys of sorted rows change.
    number = F.row_number().over(Window.partitionBy(*names).orderBy("word"))
    return (
        split_tiles(placed, keys, block)
        .select("word", "n", "own", "high", *names, (number == 1).cast("int").alias("opens"))
        .select("word", "n", "own", "low", "high", "longest", "first", "second", "opens")
        .mapInArrow(link, LINKS)
    )


def follow(forms: DataFrame) -> DataFrame:
    """word and root: where the chain from each word over ``forms`` (word, form) ends.

    Each pass doubles how far every word has come.  A chain has no way back,
    since each form is more frequent than its word.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(ahead, "root", "left")
        reached = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("moved")


def group_spellings(words: DataFrame, factor: int = 10) -> DataFrame:
    """The form of which each of ``words`` (word, n) is a spelling variant.

    A word's form is its most frequent near word (of equal ones the first in
    code-point order), if that occurs ``factor`` times as often or more.
    Returns for each word: word, form, root (where the chain of forms ends, or
    the word itself), n, n_near (how many near words it has) and form_n.  An
    empty table gives an empty one.  ``factor`` is 2 or more.
    """
    if factor < 2:
        raise ValueError(f"a form must be more frequent than its word: {factor}")
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.order") >= factor * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.order")).alias("form_n"),
    )
    found = stored(found, "spellings")
    roots = follow(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
