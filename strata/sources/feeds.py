"""Typed, positional ingest of delimited text feeds.

Feeds bind fields to columns by position with a declared schema (the header
line is skipped, never trusted), keep text padding exactly, read empty fields
as NULL and, by default, fail the whole read on a malformed row instead of
silently producing NULLs.  The CSV source splits large files across tasks, so
ingest parallelises with the number of file splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _reader(spark: SparkSession, schema: StructType, sep: str, header: bool, mode: str):
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("quote", "")
        .option("escape", "\\")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", mode)
        .option("columnPruning", False)
    )


def _whole(df: DataFrame) -> DataFrame:
    """The same rows, with every field parsed even where a query needs few columns or none.

    Every hash passes the condition, but Spark has to read all fields for it,
    so a malformed one can't slip through a count.
    """
    return df.where(F.hash(*df.columns) >= -(1 << 31))


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read a delimited feed by position with ``schema``.

    Line ends may be LF or CRLF and the last line may lack one; no carriage
    return is left in the last field.  Text in a numeric or date field, or a
    row with too few or too many fields, fails the read (``mode="FAILFAST"``).
    """
    return _whole(_reader(spark, schema, sep, header, mode).csv(path))


def read_keep_nulls(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_sep: str | None = None,
    sep: str = ",",
    header: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Like :func:`read_delimited`, with an explicit row terminator.

    Empty fields stay NULL and fields of only spaces keep their spaces.  Pass
    ``line_sep`` only when it is exactly the file's terminator: ``"\\n"`` on a
    CRLF file would leave a carriage return in the last field.
    """
    reader = _reader(spark, schema, sep, header, mode)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return _whole(reader.csv(path))
