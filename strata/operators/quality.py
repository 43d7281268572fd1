"""Data-quality operators.

Each returns the offending rows or values, so an empty result means the check
passes.  Checks over many columns share one scan and one aggregation: rows
without a value to report are dropped first, and only the values of the others
are counted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.measures import repaired_amount, repaired_price


def string_columns(df: DataFrame) -> list[str]:
    """Names of the top-level string columns, in schema order."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def column_values(
    df: DataFrame,
    cols: Sequence[str],
    keep: Callable[[Column], Column] | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Count each distinct value of each listed column.

    Returns ``table_name`` (if given), ``column_name``, ``value`` (as text) and
    ``row_count``.  ``keep`` filters values per column before counting; NULL is
    one value of its own.
    """
    if not cols:
        raise ValueError("no columns to inspect")
    if keep is not None:
        df = df.where(reduce(or_, [keep(F.col(c).cast("string")) for c in cols]))
    named = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    values = df.select(F.inline(F.array(*named)))
    if keep is not None:
        values = values.where(keep(F.col("value")))
    out = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, plus the NULL key if any row has one.

    Returns the key columns and ``row_count``; whole-row repeats count as
    separate rows.  Counting is a partial (map-side) plus final aggregation.
    """
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where((F.col("row_count") > 1) | any_null)


def distinct_values(df: DataFrame, cols: Sequence[str], table_name: str | None = None) -> DataFrame:
    """Every distinct raw value of each code column, NULL included, with counts."""
    return column_values(df, cols, None, table_name)


def rule_preview(
    df: DataFrame, raw: str, rules: dict[str, Callable[[Column], Column]], raw_name: str
) -> DataFrame:
    """Distinct raw values beside what each candidate rule maps them to, with counts.

    Rules are functions of the raw value alone, so they are applied after the
    aggregation, once per distinct value.  Values compare as exact bytes and
    NULL is a value of its own.
    """
    grouped = df.groupBy(F.col(raw).alias(raw_name)).agg(F.count(F.lit(1)).alias("row_count"))
    return grouped.select(
        raw_name, *[rule(F.col(raw_name)).alias(name) for name, rule in rules.items()], "row_count"
    )


def untrimmed_rows(
    df: DataFrame, cols: Sequence[str], trailing: bool = True, table_name: str | None = None
) -> DataFrame:
    """Distinct text values with outer spaces (only leading ones if not ``trailing``).

    Only the space character counts; tabs do not.  A value of only spaces
    counts.  Returns ``[table_name,] column_name, value, row_count``.
    """
    strip = F.trim if trailing else F.ltrim

    def keep(v: Column) -> Column:
        return v.isNotNull() & (v != strip(v))

    return column_values(df, cols, keep, table_name)


def long_values(
    df: DataFrame, cols: Sequence[str], width: int, table_name: str | None = None
) -> DataFrame:
    """Distinct text values longer than ``width`` characters, with their length."""
    out = column_values(df, cols, lambda v: F.char_length(v) > width, table_name)
    return out.withColumn("length", F.char_length("value").cast("int"))


def null_or_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column is NULL or below zero; zero passes."""
    cond = None
    for c in cols:
        x = F.col(c).isNull() | (F.col(c) < 0)
        cond = x if cond is None else cond | x
    return df.where(cond)


def date_order_violations(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose end precedes their start; NULLs and equal dates pass."""
    return df.where(F.col(end) < F.col(start))


def measure_violations(
    df: DataFrame, amount: str, qty: str, price: str, rule: str = "per_unit"
) -> DataFrame:
    """Distinct inconsistent (amount, quantity, price) triples with proposed repairs.

    A line is flagged when any measure is NULL or not positive, or amount
    differs from quantity times price.  Output: ``old_<amount>``, ``<qty>``,
    ``old_<price>``, ``<amount>``, ``<price>``.
    """
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    bad = (
        a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
        | (a != q.cast("bigint") * p)
    )
    triples = df.where(bad).select(amount, qty, price).distinct()
    return triples.select(
        F.col(amount).alias(f"old_{amount}"),
        F.col(qty),
        F.col(price).alias(f"old_{price}"),
        repaired_amount(amount, qty, price).alias(amount),
        repaired_price(amount, qty, price, rule).alias(price),
    )


def dates_out_of_range(
    df: DataFrame, col: str, low: dt.date | str, high: dt.date | str
) -> DataFrame:
    """Distinct non-NULL dates before ``low`` or after ``high`` (bounds pass)."""
    c = F.col(col)
    lo, hi = F.lit(low).cast("date"), F.lit(high).cast("date")
    return df.where((c < lo) | (c > hi)).select(col).distinct()


def rows_for_keys(df: DataFrame, col: str, values: Iterable | DataFrame) -> DataFrame:
    """All rows whose key is in ``values`` (a list, or a one-column DataFrame).

    With a DataFrame the keys stay distributed and are matched by a semi join,
    so a long key list never passes through the driver.  NULL keys never match.
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias("__key")).where(
            F.col("__key").isNotNull()
        )
        return df.join(keys, F.col(col) == F.col("__key"), "left_semi")
    return df.where(F.col(col).isin(list(values)))


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Size whole-row duplication: total, distinct, surplus rows and repeated groups.

    Rows are equal when every column is equal, NULL equal to NULL.  One
    aggregation over all columns (partial, then final) and a global sum of
    the grouped counts.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("__n") > 1, True)).alias("repeated_groups"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"),
        "repeated_groups",
    )
