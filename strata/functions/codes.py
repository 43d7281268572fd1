"""Decoding of short codes and free-text values into labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.keys import _col


def decode(
    c: str | Column,
    mapping: Mapping[str, Sequence[str] | str],
    default: str | None,
) -> Column:
    """Map codes to labels after trimming spaces and upper-casing.

    ``mapping`` goes from label to the code or codes that mean it, e.g.
    ``{"Male": ["M", "MALE"]}``.  Anything else, NULL included, becomes
    ``default``.
    """
    code = F.upper(F.trim(_col(c)))
    expr = None
    for label, codes in mapping.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        cond = code.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def standardize(
    c: str | Column,
    aliases: Mapping[str, Sequence[str] | str],
    blank: str,
) -> Column:
    """Map known aliases (ignoring case and outer spaces) to a standard value.

    A NULL or empty (after trimming) value becomes ``blank``; any other value
    passes through trimmed, with its case kept.
    """
    raw = _col(c)
    trimmed = F.trim(raw)
    upper = F.upper(trimmed)
    expr = F.when(raw.isNull() | (trimmed == F.lit("")), F.lit(blank))
    for label, names in aliases.items():
        names = [names] if isinstance(names, str) else list(names)
        expr = expr.when(upper.isin([n.upper() for n in names]), F.lit(label))
    return expr.otherwise(trimmed)
