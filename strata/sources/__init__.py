"""Feed readers and the warehouse's tables."""

from strata.sources.feeds import read_delimited, read_keep_nulls
from strata.sources.store import Warehouse, conform, publish_lasting_view, publish_view, with_load_stamp

__all__ = [
    "read_delimited",
    "read_keep_nulls",
    "Warehouse",
    "conform",
    "publish_lasting_view",
    "publish_view",
    "with_load_stamp",
]
