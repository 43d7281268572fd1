"""Structured Streaming loads of order lines and customer records.

Sources are folders of Parquet files read with ``readStream`` (new files are
new input).  Every query keeps its progress in a checkpoint folder, so a
stopped query resumes where it stopped.  Sinks are exactly-once: the file sink
commits through its own log, and ``foreachBatch`` sinks write each micro-batch
as a partition of its own, which a batch replayed after a restart replaces.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strata.functions.dates import int_to_date
from strata.plans import silver
from strata.plans.merges import merge_customer_batch
from strata.plans.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS, DEFAULT_AS_OF, DEFAULT_LOAD_STAMP, DEFAULT_PRICE_RULE
from strata.sources.store import Warehouse

SALES_COLUMNS = CRM_SALES_DETAILS.names


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output and its progress."""

    output: str
    checkpoint: str


def read_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` with a declared schema, oldest first.

    ``file_pattern`` limits the source to file names matching a glob;
    ``files_per_batch`` caps the files of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(writer) -> StreamingQuery:
    """Start a stream that processes all input available now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# -- clean order lines ------------------------------------------------------


def stream_sales_to_silver(
    lines: DataFrame,
    paths: StreamPaths,
    price_rule: str = DEFAULT_PRICE_RULE,
    load_stamp: dt.datetime = DEFAULT_LOAD_STAMP,
) -> StreamingQuery:
    """Clean arriving order lines and append them to a Parquet table.

    The cleaning is a projection, so each micro-batch is map-only.  The file
    sink records committed files in its log, so readers and restarts see each
    line exactly once.
    """
    clean = silver.silver_sales(lines, price_rule, load_stamp)
    writer = (
        clean.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    return run_to_end(writer)


# -- daily totals with late data ---------------------------------------------


def daily_sales_updates(lines: DataFrame, lateness_days: int = 90, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Running daily totals by order date, accepting lines up to ``lateness_days`` late.

    The order date is the event time; the watermark trails the latest order
    date by the allowed lateness, so state for a day is dropped once no line
    for it can still arrive.  Spark drops rows at the watermark itself, so it
    trails by one day more.  Dates after ``as_of``, by which all lines have
    arrived, are mistakes: they have no event time, so they are counted without
    making other lines late.
    """
    clean = silver.clean_sales_columns(lines).where(F.col("sls_order_dt").isNotNull())
    ts = clean.withColumn("event_time", F.when(F.col("sls_order_dt") <= F.lit(as_of), F.col("sls_order_dt").cast("timestamp")))
    return (
        ts.withWatermark("event_time", f"{int(lateness_days) + 1} days")
        .groupBy("event_time", "sls_order_dt")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("sls_sales").alias("total_sales"),
            F.sum("sls_quantity").alias("total_quantity"),
        )
        .select(
            F.col("sls_order_dt").alias("order_date"),
            "line_count",
            F.coalesce(F.col("total_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
            F.coalesce(F.col("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        )
    )


def upsert_by_key(store: Warehouse, updates: DataFrame, layer: str, name: str, keys: list[str]) -> None:
    """Replace the stored rows of the keys in ``updates`` by their new values.

    Used for small result tables (one row per day or group); replaying the
    same updates gives the same table.
    """
    if store.exists(layer, name):
        old = store.table(layer, name)
        cond = None
        for k in keys:
            c = old[k].eqNullSafe(updates[k])
            cond = c if cond is None else cond & c
        merged = old.join(updates, cond, "left_anti").unionByName(updates)
    else:
        merged = updates
    store.replace(merged, layer, name)


def stream_daily_sales(
    lines: DataFrame,
    store: Warehouse,
    checkpoint: str,
    lateness_days: int = 90,
    name: str = "daily_sales",
    as_of: dt.date = DEFAULT_AS_OF,
) -> StreamingQuery:
    """Keep a stored table of daily sales totals current from arriving lines."""
    updates = daily_sales_updates(lines, lateness_days, as_of)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(store, batch, "streams", name, ["order_date"])

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_to_end(writer)


# -- removing resent lines ----------------------------------------------------


def remembered_lines(batch: DataFrame, folder: str) -> DataFrame:
    """The lines stored in ``folder`` that one of the batch could be a copy of: those with its order dates.

    Lines and their copies arrive within months of their order date, so the
    days of a batch are few, and all other lines are left unread.
    """
    held = batch.sparkSession.read.schema(CRM_SALES_DETAILS).parquet(folder)
    if held.isEmpty():
        return held
    days = [row["sls_order_dt"] for row in batch.select("sls_order_dt").distinct().collect()]  # one for each day
    return held.where(F.col("sls_order_dt").isin(days))


def add_new_lines(batch: DataFrame, folder: str) -> None:
    """Add each distinct line of ``batch`` that isn't there yet to the Parquet table in ``folder``.

    A batch that comes again after a stop finds its own lines and adds the missing ones.
    """
    held = remembered_lines(batch, folder).select(*SALES_COLUMNS, F.lit(True).alias("held"))
    both = batch.select(*SALES_COLUMNS, F.lit(False).alias("held")).union(held)
    new = both.groupBy(*SALES_COLUMNS).agg(F.max("held").alias("held")).where(~F.col("held")).drop("held")
    new.write.mode("append").parquet(folder)


def distinct_undated_lines(
    lines: DataFrame, copy_delay_days: int = 30, as_of: dt.date = DEFAULT_AS_OF, arrival: Column | None = None
) -> DataFrame:
    """All other lines without their copies, remembered for the copy delay after their ``arrival`` (default: now)."""
    dated = F.coalesce(int_to_date("sls_order_dt") <= F.lit(as_of), F.lit(False))
    return (
        lines.where(~dated)
        .withColumn("arrival", F.current_timestamp() if arrival is None else arrival)
        .withWatermark("arrival", f"{int(copy_delay_days) + 1} days")
        .dropDuplicatesWithinWatermark(SALES_COLUMNS)
        .select(*SALES_COLUMNS)
    )


def stream_dedup_order_lines(
    lines: DataFrame, paths: StreamPaths, copy_delay_days: int = 30, as_of: dt.date = DEFAULT_AS_OF
) -> list[StreamingQuery]:
    """Write each distinct order line once to the Parquet folders ``dated`` and ``undated`` of the output.

    Lines with an order date up to ``as_of`` are compared with the stored lines
    of the same days, so none has to stay in memory and none is too late.  The
    few others have no day to look under; a query of their own remembers them
    while a copy can still arrive.
    """
    dated, undated = (f"{paths.output}/{kind}" for kind in ("dated", "undated"))
    lines.sparkSession.createDataFrame([], CRM_SALES_DETAILS).write.mode("ignore").parquet(dated)
    writers = {
        "dated": lines.where(int_to_date("sls_order_dt") <= F.lit(as_of)).writeStream.foreachBatch(
            lambda batch, batch_id: add_new_lines(batch, dated)
        ),
        "undated": distinct_undated_lines(lines, copy_delay_days, as_of)
        .writeStream.format("parquet")
        .option("path", undated)
        .outputMode("append"),
    }
    return [run_to_end(writer.option("checkpointLocation", f"{paths.checkpoint}/{kind}")) for kind, writer in writers.items()]


# -- quarantine -----------------------------------------------------------------


def quarantine_reason():
    """The first reason a raw line cannot be loaded, or NULL."""
    return (
        F.when(int_to_date("sls_order_dt").isNull(), F.lit("bad_order_date"))
        .when(F.col("sls_prd_key").isNull() | (F.trim("sls_prd_key") == F.lit("")), F.lit("missing_product"))
        .when(F.col("sls_cust_id").isNull(), F.lit("missing_customer"))
    )


def stream_quarantine_bad_lines(
    lines: DataFrame,
    store: Warehouse,
    checkpoint: str,
    quarantine: str = "sales_quarantine",
    clean: str = "sales_clean",
    price_rule: str = DEFAULT_PRICE_RULE,
    load_stamp: dt.datetime = DEFAULT_LOAD_STAMP,
) -> StreamingQuery:
    """Route lines without usable order date, product or customer to a quarantine table.

    Valid lines are cleaned and appended to the clean table.  In both tables a
    micro-batch is a partition, so a replay after a restart adds nothing twice.
    """
    tagged = lines.withColumn("reason", quarantine_reason())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store.append_batch(batch.where(F.col("reason").isNotNull()), "streams", quarantine, batch_id)
        good = batch.where(F.col("reason").isNull()).drop("reason")
        store.append_batch(silver.silver_sales(good, price_rule, load_stamp), "streams", clean, batch_id)
        batch.unpersist()

    writer = tagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_to_end(writer)


# -- latest customer rows -----------------------------------------------------


def stream_latest_customers(
    records: DataFrame,
    store: Warehouse,
    checkpoint: str,
    load_stamp: dt.datetime = DEFAULT_LOAD_STAMP,
) -> StreamingQuery:
    """Upsert arriving customer records into the clean customer table by id.

    Each micro-batch is merged with the stored winning raw rows (the state)
    by the clean-load rule; the merge is idempotent, so a replayed batch
    changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_customer_batch(store, batch.select(*CRM_CUST_INFO.names), load_stamp, layer="streams", name="customers")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_to_end(writer)


# -- country by category totals ---------------------------------------------


def stream_country_category_totals(
    lines: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    store: Warehouse,
    checkpoint: str,
    name: str = "country_category_totals",
) -> list[StreamingQuery]:
    """Keep sales totals and distinct orders by country and category from arriving lines.

    Each line is cleaned and joined to the static dimensions exactly as the
    sales fact is built.  One query keeps the sums; the other remembers in its
    keyed state which orders each group has had, and stores how many are new in
    each micro-batch.  No batch reads earlier lines or orders again.
    """
    from strata.plans.gold import fact_sales

    group = ["country", "category"]
    fact = fact_sales(silver.silver_sales(lines.select(*SALES_COLUMNS)), dim_products, dim_customers, ["category"], ["country"])
    sums = fact.groupBy(*group).agg(
        F.sum("sales_amount").cast("bigint").alias("sales_amount"), F.sum("quantity").cast("bigint").alias("quantity")
    )
    orders = fact.where(F.col("order_number").isNotNull()).select(*group, "order_number").dropDuplicates()

    def keep_sums(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, "streams", f"{name}_sums")

    def count_orders(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(batch.groupBy(*group).agg(F.count("*").alias("new_orders")), "streams", f"{name}_orders", batch_id)

    def writer(df: DataFrame, mode: str, part: str, write) -> DataStreamWriter:
        return df.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoint}/{part}").foreachBatch(write)

    queries = [
        run_to_end(writer(sums, "complete", "sums", keep_sums)),
        run_to_end(writer(orders, "append", "orders", count_orders)),
    ]
    kept, new = store.table("streams", f"{name}_sums"), store.table("streams", f"{name}_orders")
    counts = new.groupBy(*[F.col(c).alias(f"of_{c}") for c in group]).agg(F.sum("new_orders").alias("order_count"))
    same = F.col("country").eqNullSafe(F.col("of_country")) & F.col("category").eqNullSafe(F.col("of_category"))
    totals = kept.join(counts, same, "left")
    store.replace(totals.select(*kept.columns, F.coalesce("order_count", F.lit(0)).alias("order_count")), "streams", name)
    return queries
