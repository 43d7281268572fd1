"""Business-key normalisation.

Source systems disagree on letter case and trailing padding of keys, and the
warehouse treats ``'ab-1 '`` and ``'AB-1'`` as the same key.  Joins and
key comparisons therefore go through :func:`match_key`, which stays a plain
built-in expression so it is code-generated and usable as a hash-join key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: str | Column) -> Column:
    """Key form used for equality: trailing spaces removed, upper-cased.

    NULL stays NULL, so NULL keys never match anything in an equi-join.
    """
    return F.upper(F.rtrim(_col(c)))
