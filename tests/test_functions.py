"""Edge cases of the cleansing expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

from strata.functions.codes import decode, standardize
from strata.functions.dates import int_to_date
from strata.functions.keys import match_key
from strata.functions.measures import repaired_amount, repaired_price
from strata.operators.cleanse import strip_prefix


def test_int_dates(spark):
    df = spark.createDataFrame(
        [(20190101,), (20190230,), (0,), (2019011,), (None,), (99991231,), (-20190101,)], "d int"
    )
    got = [r[0] for r in df.select(int_to_date("d")).collect()]
    assert got == [dt.date(2019, 1, 1), None, None, None, None, dt.date(9999, 12, 31), None]


def test_amount_and_price_read_raw_values(spark):
    rows = [
        (100, 2, 50),  # consistent
        (None, 2, 50),  # amount missing
        (0, 2, 50),  # amount zero
        (-100, 2, 50),  # amount negative
        (90, 2, 50),  # off by a little
        (100, 2, None),  # price missing: amount / quantity
        (100, 2, 0),  # price zero: amount wiped to 0, price derived from raw amount
        (100, 2, -50),  # negative price: amount checks against |price|
        (101, 2, None),  # truncating division
        (100, 0, None),  # zero quantity: no price
        (100, None, 50),  # quantity missing: the raw amount is kept
    ]
    df = spark.createDataFrame(rows, "a bigint, q int, p bigint")
    out = df.select(
        repaired_amount("a", "q", "p").alias("a2"),
        repaired_price("a", "q", "p").alias("p2"),
        repaired_price("a", "q", "p", "as_written").alias("p3"),
    ).collect()
    assert [tuple(r) for r in out] == [
        (100, 50, 50),
        (100, 50, 50),
        (100, 50, 50),
        (100, 50, 50),
        (100, 50, 50),
        (100, 50, 0),
        (0, 50, 0),
        (100, 50, 0),
        (101, 50, 0),
        (100, None, 0),
        (100, 50, 50),
    ]


def test_codes_and_country(spark):
    df = spark.createDataFrame([(" s ",), ("m",), ("X",), ("",), (None,), ("married",)], "c string")
    got = [r[0] for r in df.select(decode("c", {"Single": "S", "Married": "M"}, "n/a")).collect()]
    assert got == ["Single", "Married", "n/a", "n/a", "n/a", "n/a"]
    countries = spark.createDataFrame([(" us",), ("USA ",), ("de",), ("  ",), (None,), (" France ",)], "c string")
    got = [r[0] for r in countries.select(standardize("c", {"United States": ["US", "USA"], "Germany": "DE"}, "N/A")).collect()]
    assert got == ["United States", "United States", "Germany", "N/A", "N/A", "France"]


def test_prefix_and_keys(spark):
    df = spark.createDataFrame([("NASCU1",), ("nasCU2",), (" NASCU3",), ("CU4",), (None,)], "cid string")
    got = [r[0] for r in strip_prefix(df, "cid", "NAS").collect()]
    assert got == ["CU1", "CU2", " NASCU3", "CU4", None]
    keys = spark.createDataFrame([("ab-1 ",), ("AB-1",), (" ab-1",), (None,)], "k string")
    got = [r[0] for r in keys.select(match_key("k")).collect()]
    assert got == ["AB-1", "AB-1", " AB-1", None]
