"""Dates stored as ``yyyyMMdd`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.keys import _col


def int_to_date(c: str | Column) -> Column:
    """Read an integer as ``yyyyMMdd``.

    The result is NULL unless the value has exactly eight digits and names a
    real calendar date (``20190230`` and ``0`` give NULL).
    """
    v = _col(c)
    digits = v.cast("string")
    # A cast reads ISO dates several times as fast as a format pattern does.
    iso = F.concat_ws("-", *[F.substring(digits, start, length) for start, length in ((1, 4), (5, 2), (7, 2))])
    return F.when(v.between(10000000, 99999999), iso.try_cast("date"))
