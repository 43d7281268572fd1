"""Repair rules for the sales measures (amount = quantity x price).

Both rules read the *raw* amount, quantity and price, so they can be applied
in one projection without one repair feeding the other.  Arithmetic is done in
64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.keys import _col

PRICE_RULES = ("per_unit", "as_written")


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Amount, replaced by ``qty * |price|`` when missing, not positive or inconsistent."""
    a = _col(amount).cast("bigint")
    q = _col(qty).cast("bigint")
    p = _col(price).cast("bigint")
    expected = q * F.abs(p)
    bad = a.isNull() | (a <= 0) | (q.isNotNull() & p.isNotNull() & (a != expected))
    return F.when(bad, expected).otherwise(a)


def repaired_price(
    amount: str | Column,
    qty: str | Column,
    price: str | Column,
    rule: str = "per_unit",
) -> Column:
    """Price, derived when missing or not positive.

    ``per_unit`` divides amount by quantity; ``as_written`` divides quantity by
    amount (the historical rule, kept for comparison).  Division truncates
    toward zero and a zero or NULL divisor gives NULL.
    """
    if rule not in PRICE_RULES:
        raise ValueError(f"unknown price rule {rule!r}; expected one of {PRICE_RULES}")
    a = _col(amount).cast("bigint")
    q = _col(qty).cast("bigint")
    p = _col(price).cast("bigint")
    if rule == "per_unit":
        derived = _int_div(a, q)
    else:
        derived = _int_div(q, a)
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def _int_div(x: Column, y: Column) -> Column:
    """``x div y`` truncating toward zero; NULL when ``y`` is NULL or 0."""
    return F.call_function("div", x, F.nullif(y, F.lit(0)).cast("bigint"))
