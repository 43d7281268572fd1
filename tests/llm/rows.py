"""Small tables of documents for the operators' tests. All texts are made up for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, `row` int, counts double"

#: Null, empty and blank texts, copies, odd characters, and a text of 60,000 words.
TEXTS = [
    (7, "The river bends north, and the old mill stands there.\nNobody's home."),
    (3, "the river  bends north,\tand the old mill stands there.\nNobody's home."),
    (12, None),
    (13, ""),
    (14, " \t\n\x0b "),
    (20, "Crème brûlée n\u0303 \u00a0 ▁ 東京 <|endoftext|> | ' 's don't 12ab\x00\x1c$%"),
    (21, "Crème brûlée n\u0303 \u00a0 ▁ 東京 <|endoftext|> | ' 's don't 12ab\x00\x1c$%"),
    (-4, "one two"),
    (30, "a b c d e f g h a b c d e f g h\n\nline\nline\n  \nline "),
    (31, " ".join(f"w{k % 977}" for k in range(60_000))),
    (9_000_000_000, "x" * 100_000),
]


def documents(spark: SparkSession, texts: list[tuple] | None = None) -> DataFrame:
    """A table with these ids and texts, and columns whose names the operators use inside."""
    texts = TEXTS if texts is None else texts
    return spark.createDataFrame([(i, t, "en", f"s{k % 3}", len(t or ""), "k", k, 0.5) for k, (i, t) in enumerate(texts)], SCHEMA)


def by_id(df: DataFrame) -> dict:
    """Collected rows as dictionaries by doc_id."""
    found = {row["doc_id"]: row.asDict(recursive=True) for row in df.collect()}
    assert len(found) == df.count()
    return found
