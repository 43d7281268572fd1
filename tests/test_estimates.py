"""Approximate reports stay within their stated error of the exact answer.

The exact answers come from DuckDB over the same layered views the reference SQL uses.
"""

from __future__ import annotations

import math

import pytest

from compare import duck
from strata.jobs import batch
from strata.plans.sql import with_layers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


def test_distinct_customers_per_month_within_five_percent(spark, dataset):
    path, con = dataset
    exact = dict(con.execute(with_layers("""
SELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_key) FROM fact_sales
WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1""")).fetchall())
    got = {r["order_month"]: r["approx_customers"] for r in batch.approx_customers_by_month(spark, path).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_order_value_percentiles_within_one_percent_of_rank(spark, dataset):
    path, con = dataset
    values = con.execute(with_layers("""
SELECT year(min(order_date)) AS y, sum(coalesce(sales_amount, 0)) AS v FROM fact_sales
WHERE order_number IS NOT NULL AND order_date IS NOT NULL GROUP BY order_number""")).fetchall()
    by_year: dict[int, list[int]] = {}
    for y, v in values:
        by_year.setdefault(y, []).append(int(v))
    got = {(r["order_year"], r["percentile"]): r["order_value"]
           for r in batch.approx_order_value_percentiles(spark, path).collect()}
    assert set(got) == {(y, p) for y in by_year for p in (0.5, 0.9, 0.99)}
    for (y, p), v in got.items():
        ordered = sorted(by_year[y])
        n = len(ordered)
        target = math.ceil(p * n)
        slack = 0.01 * n
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert ranks, (y, p, v)
        assert min(abs(r - target) for r in ranks) <= slack, (y, p, v)


def test_heavy_hitters_cover_every_product_above_one_percent(spark, dataset):
    path, con = dataset
    counts = dict(con.execute(with_layers("""
SELECT upper(rtrim(sls_prd_key)), count(*) FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1""")).fetchall())
    total = sum(counts.values())
    got = {r["product_number"]: r["est_lines"] for r in batch.approx_top_products(spark, path).collect()}
    assert {k for k, c in counts.items() if c > 0.01 * total} <= set(got)
    for k, est in got.items():
        assert counts.get(k, 0) >= 0.009 * total, (k, counts.get(k, 0), total)
        assert abs(est - counts[k]) <= 0.001 * total, (k, est, counts[k])
