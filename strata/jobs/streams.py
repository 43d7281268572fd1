"""Runnable streaming jobs: each streams a whole feed table to the end and returns its result table.

The feed table's Parquet files are the stream source.  Output and progress are
kept in ``work_dir``, where a later run goes on; by default each run starts
anew, in a folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold
from strata.plans.merges import merged_table
from strata.plans.raw import read_raw
from strata.plans.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS
from strata.session import is_folder, run_dir, size_shuffles
from strata.sources.store import Warehouse
from strata.streaming import sales as streams


def _lines(spark: SparkSession, source_dir: str, name: str, schema) -> DataFrame:
    """Stream one feed table: its folder if it is one, else its file within ``source_dir``."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return streams.read_stream(spark, path, schema)
    return streams.read_stream(spark, source_dir, schema, file_pattern=f"{name}.parquet")


def _paths(spark: SparkSession, purpose: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or run_dir(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_sales_to_silver(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean order lines as they arrive into the clean sales table."""
    out, chk = _paths(spark, "stream-sales-silver", work_dir)
    lines = _lines(spark, source_dir, "crm_sales_details", CRM_SALES_DETAILS)
    streams.stream_sales_to_silver(lines, streams.StreamPaths(out, chk))
    return spark.read.parquet(out)


def stream_daily_sales(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily sales totals kept current while accepting lines up to 90 days late."""
    out, chk = _paths(spark, "stream-daily-sales", work_dir)
    store = Warehouse(spark, out)
    lines = _lines(spark, source_dir, "crm_sales_details", CRM_SALES_DETAILS)
    streams.stream_daily_sales(lines, store, chk)
    return store.table("streams", "daily_sales")


def stream_dedup_order_lines(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Order lines with resent copies removed."""
    out, chk = _paths(spark, "stream-dedup", work_dir)
    size_shuffles(spark, [f"{source_dir.rstrip('/')}/crm_sales_details.parquet"])
    lines = _lines(spark, source_dir, "crm_sales_details", CRM_SALES_DETAILS)
    streams.stream_dedup_order_lines(lines, streams.StreamPaths(out, chk))
    return spark.read.schema(CRM_SALES_DETAILS).parquet(f"{out}/dated", f"{out}/undated")


def stream_quarantine_bad_lines(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Quarantined order lines with the reason each was held back."""
    out, chk = _paths(spark, "stream-quarantine", work_dir)
    store = Warehouse(spark, out)
    lines = _lines(spark, source_dir, "crm_sales_details", CRM_SALES_DETAILS)
    streams.stream_quarantine_bad_lines(lines, store, chk)
    return store.table("streams", "sales_quarantine").drop("batch_id")


def stream_latest_customers(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """The clean customer table kept current from a stream of customer records."""
    out, chk = _paths(spark, "stream-customers", work_dir)
    store = Warehouse(spark, out)
    records = _lines(spark, source_dir, "crm_cust_info", CRM_CUST_INFO)
    streams.stream_latest_customers(records, store, chk)
    return merged_table(store, "streams", "customers")


def stream_country_category_totals(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming sales totals by customer country and product category."""
    out, chk = _paths(spark, "stream-country-category", work_dir)
    store = Warehouse(spark, out)
    star = gold.build_star(read_raw(spark, source_dir))
    lines = _lines(spark, source_dir, "crm_sales_details", CRM_SALES_DETAILS)
    streams.stream_country_category_totals(lines, star.dim_customers, star.dim_products, store, chk)
    return store.table("streams", "country_category_totals")
