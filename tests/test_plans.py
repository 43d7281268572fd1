"""Physical plans: row-wise cleaning does not shuffle, nothing runs through Python UDFs."""

from __future__ import annotations

from strata.jobs import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_wise_cleaning_is_map_only(spark, data_dir):
    for name in ("silver_sales", "silver_demographics", "silver_locations", "silver_categories"):
        text = plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
        assert "Exchange" not in text, name


def test_scans_are_pruned_and_filters_pushed(spark, data_dir):
    text = plan(batch.late_shipments(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<sls_order_dt:int,sls_ship_dt:int,sls_due_dt:int>" in text
    text = plan(batch.bad_product_costs(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters" in text and "prd_cost" in text


def test_no_python_in_report_plans(spark, data_dir):
    for name in ("sales_by_country_category", "monthly_sales_trend", "rfm_scores", "quality_scorecard"):
        text = plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
        assert not any(node in text for node in PYTHON_NODES), name
