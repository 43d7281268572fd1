"""Column expressions shared by the operators and the sales model."""

from strata.functions.codes import decode, standardize
from strata.functions.dates import int_to_date
from strata.functions.keys import match_key
from strata.functions.measures import repaired_amount, repaired_price

__all__ = [
    "decode",
    "standardize",
    "int_to_date",
    "match_key",
    "repaired_amount",
    "repaired_price",
]
