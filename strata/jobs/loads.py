"""Runnable load jobs over a fresh warehouse store in the session's shared checkpoint folder.

The raw feeds are the typed Parquet extracts in ``source_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.plans import checks, loads, merges, reports, views
from strata.plans.schemas import CRM_CUST_LOADS, CRM_PRD_LOADS, CRM_SALES_LOADS
from strata.session import run_dir
from strata.sources.store import Warehouse, conform


def new_loader(spark: SparkSession, on_commit=None) -> loads.Loader:
    """A loader over an empty store of its own."""
    return loads.Loader(Warehouse(spark, run_dir(spark, "warehouse")), on_commit=on_commit)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw tables, then refresh the six clean tables; rows written per table."""
    loader = new_loader(spark)
    loads.load_bronze(loader, loads.parquet_feeds(source_dir))
    return loads.load_silver(loader)


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw and clean layers, then store and publish the star schema."""
    loader = new_loader(spark)
    loads.load_bronze(loader, loads.parquet_feeds(source_dir))
    loads.load_silver(loader)
    return loads.publish_gold(loader)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh raw, clean and star-schema layers; row counts of every stored table."""
    return loads.refresh_warehouse(new_loader(spark), loads.parquet_feeds(source_dir))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of one full refresh."""
    loader = new_loader(spark)
    loads.refresh_warehouse(loader, loads.parquet_feeds(source_dir))
    return loads.load_audit(loader.store, loader.run_id).select(
        "layer", "table_name", "status", "row_count", "seconds", "error"
    )


class RefreshInterrupted(RuntimeError):
    """Raised by the restart drill to stop a refresh part-way."""


def restart_after_failed_refresh(
    spark: SparkSession, source_dir: str, stop_at: tuple[str, str] = ("silver", "crm_sales_details")
) -> DataFrame:
    """Restart drill: stop a refresh after a table's files are written, then rerun it.

    The stopped table's new files are never committed, so readers keep the
    complete old contents; the rerun over the same store starts from the
    beginning and ends in the state of one clean run.  Returns the rerun's
    row counts.
    """
    store = Warehouse(spark, run_dir(spark, "warehouse"))
    feeds = loads.parquet_feeds(source_dir)
    loads.refresh_warehouse(loads.Loader(store), feeds)

    def stop(layer: str, name: str) -> None:
        if (layer, name) == stop_at:
            raise RefreshInterrupted(f"refresh stopped while writing {layer}.{name}")

    try:
        loads.refresh_warehouse(loads.Loader(store, on_commit=stop), feeds)
    except RefreshInterrupted:
        pass
    else:
        raise RuntimeError(f"the drill never reached {stop_at}")
    rerun = loads.refresh_warehouse(loads.Loader(store), feeds)
    return rerun.select("layer", "table_name", F.col("row_count").cast("bigint"))


def deliveries(spark: SparkSession, source_dir: str, name: str, schema: StructType) -> list[DataFrame]:
    """A table's rows by the load that delivered them, oldest first.

    The table is read once and stored by load, so that reading one load doesn't read the others.
    """
    rows = conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"), schema).where("load_ts IS NOT NULL")
    path = run_dir(spark, "deliveries")
    rows.withColumn("load", F.date_format("load_ts", "yyyyMMddHHmmssSSSSSS")).write.partitionBy("load").parquet(path)
    stored = spark.read.schema(StructType([*schema.fields, StructField("load", StringType())])).parquet(path)
    loads = stored.select("load").distinct().orderBy("load").collect()  # one for each load
    return [spark.read.schema(schema).parquet(f"{path}/load={row['load']}") for row in loads]


def merge_sales_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all deliveries of order lines into an empty clean sales table; its final lines."""
    store = Warehouse(spark, run_dir(spark, "sales-deliveries"))
    for delivery in deliveries(spark, source_dir, "crm_sales_loads", CRM_SALES_LOADS):
        merges.merge_sales_delivery(store, delivery)
    merges.remove_replaced_lines(store)
    columns = ["sls_ord_num", "sls_line_num", *CRM_SALES_LOADS.names[3:], "load_ts"]
    return store.table("silver", "sales_lines").select(*columns)


def slowly_changing_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all loads of the customer feed to an empty history; its versions."""
    store = Warehouse(spark, run_dir(spark, "customer-history"))
    for load in deliveries(spark, source_dir, "crm_cust_loads", CRM_CUST_LOADS):
        merges.apply_customer_load(store, load)
    return merges.customer_versions(store.table("silver", "customer_history"))


def sync_product_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all deliveries of the product feed to an empty product table; the log of changes."""
    store = Warehouse(spark, run_dir(spark, "product-deliveries"))
    for delivery in deliveries(spark, source_dir, "crm_prd_loads", CRM_PRD_LOADS):
        merges.sync_product_delivery(store, delivery)
    return store.table("silver", "products_changes").select("load_ts", "prd_id", "change", "changed_columns")


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late and corrected order lines change each month's revenue from one reporting date to the next."""
    rows = spark.read.parquet(f"{source_dir.rstrip('/')}/crm_sales_loads.parquet")
    return reports.revenue_restatements(conform(rows, CRM_SALES_LOADS))


def gold_views_for_later_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish lasting star-schema views over empty clean tables, load these, and read the views elsewhere.

    Returns each view's row and column counts as another session sees them.
    """
    loader = new_loader(spark)
    loads.load_bronze(loader, loads.parquet_feeds(source_dir))
    for name, build in loads.silver_builders(loads.bronze_tables(loader.store)).items():
        loader.load("silver", name, lambda build=build: build().limit(0))
    names = views.publish_star_views(loader.store)
    loads.load_silver(loader)
    other = spark.newSession()
    counts = [(name.split(".")[-1], other.table(name).count(), len(other.table(name).columns)) for name in names]
    return spark.createDataFrame(counts, "view_name string, row_count bigint, column_count int")


def load_silver_with_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the clean tables, and store and return how many raw and clean rows fail each check."""
    loader = new_loader(spark)
    loads.load_silver_with_checks(loader, loads.parquet_feeds(source_dir))
    found = loads.check_results(loader.store, loader.run_id).where(F.col("check_name").isin(checks.COMPARED))
    return found.select("check_name", "raw_failing_rows", "clean_failing_rows", "passed")


def silver_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the clean tables, and store and return how many of their rows fail each check."""
    loader = new_loader(spark)
    loads.load_silver_with_checks(loader, loads.parquet_feeds(source_dir))
    found = loads.check_results(loader.store, loader.run_id).where(F.col("check_name") != "untrimmed_categories")
    return found.select("check_name", F.col("clean_failing_rows").alias("failing_rows"), "passed")
