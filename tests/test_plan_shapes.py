"""Plans that keep memory and shuffled data small however large the tables are."""

from __future__ import annotations

import pytest

from strata import session
from strata.jobs import batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "product_report",
        "top_customers_by_revenue",
        "customer_report",
        "lapsed_customers",
        "product_yearly_performance",
        "top_products_by_revenue",
    ],
)
def test_order_lines_are_hashed_not_sorted_to_aggregate(spark, data_dir, name):
    assert "SortAggregate" not in plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))


def test_clusters_read_the_order_lines_once(spark, data_dir):
    assert "crm_sales_details" not in plan(batch.customer_kmeans_segments(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize("name", ["repeated_raw_rows", "monthly_sales_trend", "sales_by_gender_marital", "sales_by_age_group"])
def test_larger_input_gets_more_shuffle_partitions(spark, data_dir, monkeypatch, name):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(session, "SHUFFLE_INPUT", 4096)
    try:
        getattr(batch, name)(spark, f"{data_dir}/sf0.001")
        assert int(spark.conf.get(setting)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset(setting)


@pytest.mark.parametrize("name", ["monthly_sales_trend", "sales_by_gender_marital", "sales_by_age_group"])
def test_input_of_a_task_is_limited(spark, data_dir, name):
    held = {limit: spark.conf.get(limit) for limit in session.TASK_INPUT}
    try:
        for before, after in (("128MB", None), ("1MB", 1 << 20)):
            for limit in held:
                spark.conf.set(limit, before)
            getattr(batch, name)(spark, f"{data_dir}/sf0.001")
            assert {limit: int(spark.conf.get(limit)) for limit in held} == {limit: after or most for limit, most in session.TASK_INPUT.items()}
    finally:
        for limit, value in held.items():
            spark.conf.set(limit, value)
