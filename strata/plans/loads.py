"""Load jobs: raw feeds to bronze, bronze to silver, silver to the gold star schema.

A table is replaced only after its new contents are complete, so readers never
see a partial table.  Each load appends an audit row (layer, table, status,
rows, seconds, error) to a stored audit table; a failed load is audited and
then raised, which stops the run at the first error.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from strata.plans import checks, gold, silver
from strata.plans.raw import RawTables
from strata.plans.schemas import (
    DEFAULT_AS_OF,
    DEFAULT_LOAD_STAMP,
    DEFAULT_PRICE_RULE,
    FEEDS,
)
from strata.sources.feeds import read_delimited
from strata.sources.store import Warehouse, conform, publish_view

AUDIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("row_count", LongType()),
        StructField("seconds", DoubleType()),
        StructField("error", StringType()),
        StructField("finished_at", TimestampNTZType()),
    ]
)
AUDIT_LAYER, AUDIT_TABLE = "audit", "load_audit"
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")

# Called with (layer, table_name) after a table's new files are written and
# before they are committed; lets callers observe or interrupt a refresh.
CommitHook = Callable[[str, str], None]


@dataclass(frozen=True)
class Feed:
    """Where one raw feed comes from: a delimited text file or a Parquet table."""

    path: str
    format: str = "csv"
    line_sep: str | None = None


def csv_feeds(folder: str, names=tuple(FEEDS)) -> dict[str, Feed]:
    """Delimited feeds named ``<folder>/<name>.csv`` for the six raw tables."""
    return {n: Feed(f"{folder.rstrip('/')}/{n}.csv") for n in names}


def parquet_feeds(folder: str, names=tuple(FEEDS)) -> dict[str, Feed]:
    """Typed Parquet extracts named ``<folder>/<name>.parquet``."""
    return {n: Feed(f"{folder.rstrip('/')}/{n}.parquet", "parquet") for n in names}


class Loader:
    """Runs table loads into one store, auditing each one under a run id."""

    def __init__(self, store: Warehouse, run_id: str | None = None, on_commit: CommitHook | None = None):
        self.store = store
        self.spark = store.spark
        self.run_id = run_id or uuid.uuid4().hex
        self.on_commit = on_commit

    def _audit(self, layer: str, name: str, status: str, rows, seconds: float, error):
        row = (self.run_id, layer, name, status, rows, float(seconds), error, dt.datetime.now())
        self.store.append(self.spark.createDataFrame([row], AUDIT_SCHEMA), AUDIT_LAYER, AUDIT_TABLE)

    def load(
        self, layer: str, name: str, build: Callable[[], DataFrame], counts: Mapping[str, Column] | None = None
    ) -> dict[str, int]:
        """Replace ``layer.name`` with ``build()``; audit the outcome; raise on failure.

        Returns the number of ``rows`` and of those that meet each of ``counts``.
        """
        start = time.monotonic()
        try:
            hook = (lambda: self.on_commit(layer, name)) if self.on_commit else None
            found = self.store.refresh(build(), layer, name, counts, hook)
        except Exception as exc:
            self._audit(layer, name, "failed", None, time.monotonic() - start, f"{type(exc).__name__}: {exc}")
            raise
        self._audit(layer, name, "ok", found["rows"], time.monotonic() - start, None)
        return found


def read_feed(spark: SparkSession, name: str, feed: Feed) -> DataFrame:
    """One raw feed with its declared schema, by column position for text files."""
    schema = FEEDS[name]
    if feed.format == "csv":
        if feed.line_sep is not None:
            from strata.sources.feeds import read_keep_nulls

            return read_keep_nulls(spark, feed.path, schema, line_sep=feed.line_sep)
        return read_delimited(spark, feed.path, schema)
    if feed.format == "parquet":
        return conform(spark.read.schema(schema).parquet(feed.path), schema)
    raise ValueError(f"unknown feed format {feed.format!r}")


def load_bronze(loader: Loader, feeds: Mapping[str, Feed]) -> DataFrame:
    """Replace the six raw tables from their feeds, CRM feeds first.

    Returns ``table_name`` and ``rows_loaded`` per table.  A malformed feed
    fails its load (the old raw table stays), is audited and stops the run.
    """
    counts = []
    for name in FEEDS:  # declared order: CRM, then ERP
        found = loader.load("bronze", name, lambda n=name: read_feed(loader.spark, n, feeds[n]))
        counts.append((name, found["rows"]))
    return loader.spark.createDataFrame(counts, "table_name string, rows_loaded bigint")


def bronze_tables(store: Warehouse) -> RawTables:
    """The committed raw tables of a store."""
    return RawTables(**{n: conform(store.table("bronze", n), s) for n, s in FEEDS.items()})


def silver_builders(
    raw: RawTables,
    as_of: dt.date = DEFAULT_AS_OF,
    load_stamp: dt.datetime = DEFAULT_LOAD_STAMP,
    price_rule: str = DEFAULT_PRICE_RULE,
) -> dict[str, Callable[[], DataFrame]]:
    """Clean-table builders keyed by the raw table each one reads."""
    return {
        "crm_cust_info": lambda: silver.silver_customers(raw.crm_cust_info, load_stamp),
        "crm_prd_info": lambda: silver.silver_products(raw.crm_prd_info, load_stamp),
        "crm_sales_details": lambda: silver.silver_sales(raw.crm_sales_details, price_rule, load_stamp),
        "erp_cust_az12": lambda: silver.silver_demographics(raw.erp_cust_az12, as_of, load_stamp),
        "erp_loc_a101": lambda: silver.silver_locations(raw.erp_loc_a101, load_stamp),
        "erp_px_cat_g1v2": lambda: silver.silver_categories(raw.erp_px_cat_g1v2, load_stamp),
    }


def load_silver(
    loader: Loader,
    as_of: dt.date = DEFAULT_AS_OF,
    load_stamp: dt.datetime = DEFAULT_LOAD_STAMP,
    price_rule: str = DEFAULT_PRICE_RULE,
) -> DataFrame:
    """Refresh the six clean tables from the stored raw tables with one load stamp.

    Returns ``table_name`` (the raw table read) and ``rows_written``.
    """
    builders = silver_builders(bronze_tables(loader.store), as_of, load_stamp, price_rule)
    counts = [(name, loader.load("silver", name, build)["rows"]) for name, build in builders.items()]
    return loader.spark.createDataFrame(counts, "table_name string, rows_written bigint")


CHECKS_TABLE = "load_checks"


def load_silver_with_checks(loader: Loader, feeds: Mapping[str, Feed], as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Refresh the raw and the clean tables, and store how many rows of each fail each check.

    Rows are checked while they are written; only repeated ids take a pass of
    their own.  The results are kept by run (see :func:`check_results`), those
    of earlier runs too.  A failing check doesn't stop the load.
    """
    tests, failing = checks.row_checks(as_of), {}
    steps = {
        "bronze": {n: lambda n=n: read_feed(loader.spark, n, feeds[n]) for n in FEEDS},
        "silver": {n: lambda n=n: silver_builders(bronze_tables(loader.store), as_of)[n]() for n in FEEDS},
    }
    for layer, builders in steps.items():
        for name, build in builders.items():
            failing[layer] = failing.get(layer, {}) | loader.load(layer, name, build, tests[name])
        failing[layer]["customer_id_repeats"] = checks.repeated_ids(loader.store.table(layer, "crm_cust_info"))
    raw, clean = failing["bronze"], failing["silver"]
    rows = [(loader.run_id, check, raw[check], clean[check], clean[check] == 0) for check in clean if check != "rows"]
    schema = "run_id string, check_name string, raw_failing_rows bigint, clean_failing_rows bigint, passed boolean"
    loader.store.replace_parts(loader.spark.createDataFrame(rows, schema), AUDIT_LAYER, CHECKS_TABLE, ["run_id"])


def check_results(store: Warehouse, run_id: str | None = None) -> DataFrame:
    """Stored results of all checked loads, or of one."""
    found = store.table(AUDIT_LAYER, CHECKS_TABLE)
    return found if run_id is None else found.where(F.col("run_id") == run_id)


def silver_tables(store: Warehouse) -> dict[str, DataFrame]:
    """The committed clean tables of a store, keyed by raw table name."""
    return {n: store.table("silver", n) for n in FEEDS}


def publish_gold(loader: Loader) -> DataFrame:
    """Store both dimensions, then the fact built from the stored dimensions, and publish all three.

    Keys of the stored fact therefore match the stored dimensions even if
    numbering would change on a rebuild.  Returns ``view_name`` and
    ``row_count``.
    """
    s = silver_tables(loader.store)
    store = loader.store
    counts = {}
    counts["dim_customers"] = loader.load(
        "gold",
        "dim_customers",
        lambda: gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
    )
    counts["dim_products"] = loader.load(
        "gold", "dim_products", lambda: gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    )
    counts["fact_sales"] = loader.load(
        "gold",
        "fact_sales",
        lambda: gold.fact_sales(
            s["crm_sales_details"], store.table("gold", "dim_products"), store.table("gold", "dim_customers")
        ),
    )
    for name in GOLD_TABLES:
        publish_view(store.table("gold", name), name)
    return loader.spark.createDataFrame([(name, found["rows"]) for name, found in counts.items()], "view_name string, row_count bigint")


def refresh_warehouse(
    loader: Loader,
    feeds: Mapping[str, Feed],
    as_of: dt.date = DEFAULT_AS_OF,
    load_stamp: dt.datetime = DEFAULT_LOAD_STAMP,
    price_rule: str = DEFAULT_PRICE_RULE,
) -> DataFrame:
    """Refresh raw, clean and star-schema layers in order; row counts per stored table."""
    bronze = load_bronze(loader, feeds).collect()
    silver_rows = load_silver(loader, as_of, load_stamp, price_rule).collect()
    gold_rows = publish_gold(loader).collect()
    rows = (
        [("bronze", r["table_name"], r["rows_loaded"]) for r in bronze]
        + [("silver", r["table_name"], r["rows_written"]) for r in silver_rows]
        + [("gold", r["view_name"], r["row_count"]) for r in gold_rows]
    )
    return loader.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def load_audit(store: Warehouse, run_id: str | None = None) -> DataFrame:
    """The stored audit rows, optionally of one run, as the queryable load log."""
    audit = store.table(AUDIT_LAYER, AUDIT_TABLE)
    if run_id is not None:
        audit = audit.where(F.col("run_id") == F.lit(run_id))
    return audit


def stored_row_counts(store: Warehouse) -> DataFrame:
    """Row counts of every stored layer table, from the files' footers."""
    rows = []
    for layer, names in (("bronze", FEEDS), ("silver", FEEDS), ("gold", GOLD_TABLES)):
        for name in names:
            if store.exists(layer, name):
                rows.append((layer, name, store.row_count(layer, name)))
    return store.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
