"""Statistical models and rule previews on small rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import checks, models
from strata.plans.raw import RawTables

FACT = "customer_key bigint, order_number string, order_date date, sales_amount bigint"


def orders() -> list[tuple]:
    """Even customers buy every third month, odd ones stopped after two purchases in 2021."""
    rows = []
    for customer in range(60):
        months = range(0, 45, 3) if customer % 2 == 0 else (customer % 7, customer % 7 + 2)
        for month in months:
            day = dt.date(2021 + month // 12, month % 12 + 1, customer % 28 + 1)
            rows.append((customer, f"{customer}-{month}", day, 10 + customer))
    return rows


def chances(df) -> dict:
    return {r["customer_key"]: (r["bought_again"], r["probability"]) for r in df.collect()}


def test_repeat_purchase_tells_regular_buyers_from_lapsed_ones(spark):
    odd = [(None, "x", dt.date(2022, 1, 1), 1), (7, "y", None, 1), (99, "z", dt.date(2024, 2, 1), 5), (0, None, dt.date(2022, 1, 1), None)]
    cutoff = dt.date(2023, 7, 1)
    found = chances(models.predict_repeat_purchase(spark.createDataFrame(orders() + odd, FACT), cutoff))
    assert set(found) == set(range(60))
    assert all(again == (customer % 2 == 0) and (p > 0.5) == again and 0 <= p <= 1 for customer, (again, p) in found.items())
    before = [row for row in orders() + odd if row[2] is None or row[2] < cutoff]
    blind = chances(models.predict_repeat_purchase(spark.createDataFrame(before, FACT), cutoff))
    assert {k: p for k, (_, p) in blind.items()} == pytest.approx({k: p for k, (_, p) in found.items()}, abs=1e-6)


def test_repeat_purchase_without_history(spark):
    one = spark.createDataFrame([(1, "a", dt.date(2023, 12, 1), 5)], FACT)
    assert chances(models.predict_repeat_purchase(one)) == {1: (False, 0.5)}
    assert models.predict_repeat_purchase(one.limit(0)).count() == 0


def test_rule_previews(spark):
    people = [("1", "f "), ("2", "f "), ("3", " "), ("4", " male"), ("5", None)]
    places = [("1", " de"), ("2", ""), ("3", " Chile")]
    raw = RawTables(
        erp_cust_az12=spark.createDataFrame(people, "cid string, gen string"),
        erp_loc_a101=spark.createDataFrame(places, "cid string, cntry string"),
    )
    genders = {r["gen_raw"]: (r["gen_preview"], r["gen_loaded"], r["row_count"]) for r in checks.gender_rule_preview(raw).collect()}
    assert genders == {"f ": ("Female", "Female", 2), " ": (None, "N/A", 1), " male": (" male", "Male", 1), None: (None, "N/A", 1)}
    countries = {r["cntry_raw"]: (r["cntry_clean"], r["row_count"]) for r in checks.country_rule_preview(raw).collect()}
    assert countries == {" de": ("Germany", 1), "": ("N/A", 1), " Chile": ("Chile", 1)}
