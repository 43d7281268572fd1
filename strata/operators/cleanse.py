"""Table-level cleansing operators.

Each takes a DataFrame and returns a DataFrame with one or more columns
rewritten by built-in expressions, so a chain of them compiles into a single
projection with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.codes import decode, standardize
from strata.functions.dates import int_to_date
from strata.functions.measures import repaired_amount, repaired_price


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any business-key column is NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (not tabs) from text columns."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def decode_codes(
    df: DataFrame,
    col: str,
    mapping: Mapping[str, Sequence[str] | str],
    default: str | None,
    out: str | None = None,
) -> DataFrame:
    """Replace a code column by its label (see :func:`strata.functions.decode`)."""
    return df.withColumn(out or col, decode(col, mapping, default))


def standardize_values(
    df: DataFrame,
    col: str,
    aliases: Mapping[str, Sequence[str] | str],
    blank: str,
    out: str | None = None,
) -> DataFrame:
    """Map aliases to standard values, blanks to ``blank``, pass others trimmed."""
    return df.withColumn(out or col, standardize(col, aliases, blank))


def split_key(
    df: DataFrame,
    col: str,
    prefix_out: str,
    rest_out: str,
    prefix_len: int = 5,
    sep_from: str = "-",
    sep_to: str = "_",
) -> DataFrame:
    """Split a compound key into a prefix code and the remainder.

    The first ``prefix_len`` characters, with ``sep_from`` made ``sep_to``,
    give ``prefix_out``; characters from ``prefix_len + 2`` to the end give
    ``rest_out`` (empty when the key is shorter).
    """
    src = F.col(col)
    return df.withColumns(
        {
            prefix_out: F.translate(F.substring(src, 1, prefix_len), sep_from, sep_to),
            rest_out: F.substr(src, F.lit(prefix_len + 2)),
        }
    )


def strip_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` in any letter case; nothing is trimmed."""
    c = F.col(col)
    n = len(prefix)
    has = F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper())
    return df.withColumn(col, F.when(has, F.substr(c, F.lit(n + 1))).otherwise(c))


def remove_separator(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """Delete every occurrence of ``sep``; NULL stays NULL."""
    return df.withColumn(col, F.replace(F.col(col), F.lit(sep), F.lit("")))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs by per-column defaults, keeping each column's type."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def null_future_dates(df: DataFrame, cols: Iterable[str], as_of: dt.date | str) -> DataFrame:
    """Set dates later than ``as_of`` to NULL; old dates are kept."""
    limit = F.lit(as_of).cast("date")
    return df.withColumns({c: F.when(F.col(c) <= limit, F.col(c)) for c in cols})


def parse_int_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn ``yyyyMMdd`` integers into dates; invalid values become NULL."""
    return df.withColumns({c: int_to_date(c) for c in cols})


def repair_amount(df: DataFrame, amount: str, qty: str, price: str, out: str) -> DataFrame:
    """Write the repaired amount (from raw inputs) to ``out``."""
    return df.withColumn(out, repaired_amount(amount, qty, price))


def repair_price(
    df: DataFrame, amount: str, qty: str, price: str, out: str, rule: str = "per_unit"
) -> DataFrame:
    """Write the repaired price (from raw inputs) to ``out``."""
    return df.withColumn(out, repaired_price(amount, qty, price, rule))


def prefer_source(
    df: DataFrame, out: str, primary: str | Column, fallback: str | Column, unknown: str
) -> DataFrame:
    """Primary value unless it is ``unknown`` or NULL; then fallback; then ``unknown``."""
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    known = p.isNotNull() & (p != F.lit(unknown))
    return df.withColumn(out, F.when(known, p).otherwise(F.coalesce(f, F.lit(unknown))))
