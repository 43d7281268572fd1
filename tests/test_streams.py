"""Streaming jobs resume after a stop without loss or duplication."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from strata.jobs import batch
from strata.jobs import streams as jobs
from strata.plans.schemas import CRM_SALES_DETAILS
from strata.sources.store import Warehouse
from strata.streaming import sales as streams


def split_into_files(spark, src: str, folder: str, parts: int) -> list[str]:
    """Write the order lines as ``parts`` folders of files, split by hash."""
    raw = spark.read.schema(CRM_SALES_DETAILS).parquet(f"{src}/crm_sales_details.parquet")
    bucket = F.pmod(F.xxhash64(*raw.columns), F.lit(parts))
    out = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        raw.where(bucket == i).write.parquet(path)
        out.append(path)
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_sales_stream_resumes_exactly_once(spark, scratch, data_dir):
    src = f"{data_dir}/odd"
    landing = f"{scratch}/landing"
    pieces = split_into_files(spark, src, f"{scratch}/pieces", 3)
    paths = streams.StreamPaths(f"{scratch}/out", f"{scratch}/chk")
    for piece in pieces:
        shutil.copytree(piece, f"{landing}/{piece.rsplit('/', 1)[1]}", ignore=shutil.ignore_patterns("_*", ".*"))
        lines = streams.read_stream(spark, f"{landing}/*", CRM_SALES_DETAILS, files_per_batch=1)
        streams.stream_sales_to_silver(lines, paths)  # stops when caught up; the next run resumes
    got = rows(spark.read.parquet(paths.output))
    assert got == rows(batch.silver_sales(spark, src))


def test_late_lines_count_after_newer_ones(spark, scratch):
    """Order lines made up for this test; the second batch is exactly 90 days late."""
    store = Warehouse(spark, f"{scratch}/store")
    for k, day in enumerate([20200401, 20200102, 20200401]):
        line = ("SO1", "P", 1, day, day, day, 5, 1, 5)
        spark.createDataFrame([line], CRM_SALES_DETAILS).coalesce(1).write.parquet(f"{scratch}/in/b{k}")
        lines = streams.read_stream(spark, f"{scratch}/in/*", CRM_SALES_DETAILS)
        streams.stream_daily_sales(lines, store, f"{scratch}/chk")
    daily = store.table("streams", "daily_sales")
    assert {str(r["order_date"]): r["line_count"] for r in daily.collect()} == {"2020-01-02": 1, "2020-04-01": 2}


# Order lines made up for the tests: order date by arrival, some of them wrong on purpose.
def arrive(spark, scratch, k: int, *days: int | None) -> None:
    lines = [(f"SO{k}-{n}", "P", 1, day, day, day, 5, 1, 5) for n, day in enumerate(days)]
    spark.createDataFrame(lines, CRM_SALES_DETAILS).coalesce(1).write.parquet(f"{scratch}/in/b{k}")


def test_far_future_date_makes_no_other_line_late(spark, scratch):
    store = Warehouse(spark, f"{scratch}/store")
    for k, days in enumerate([(20200401,), (20991231,), (20200402, 20200403), (20991231, None)]):
        arrive(spark, scratch, k, *days)
        lines = streams.read_stream(spark, f"{scratch}/in/*", CRM_SALES_DETAILS)
        streams.stream_daily_sales(lines, store, f"{scratch}/chk")
    found = {str(r["order_date"]): r["line_count"] for r in store.table("streams", "daily_sales").collect()}
    assert found == {"2020-04-01": 1, "2020-04-02": 1, "2020-04-03": 1, "2099-12-31": 2}


def test_lines_are_forgotten_once_no_copy_can_arrive(spark, scratch):
    paths, kept = streams.StreamPaths(f"{scratch}/out", f"{scratch}/chk"), []
    for k, days in enumerate([(20200101, 20200102, 20200103, None), (20210101,), (20220101, 20991231), (20220102,)]):
        arrive(spark, scratch, k, *days)
        arrive(spark, scratch, 100 + k, *days)
        lines = streams.read_stream(spark, f"{scratch}/in/*", CRM_SALES_DETAILS)
        streams.stream_dedup_order_lines(lines, paths)
        batch = spark.read.parquet(f"{scratch}/in/b{k}").where("sls_order_dt < 20250101")
        kept.append(streams.remembered_lines(batch, f"{paths.output}/dated").count())
    assert spark.read.parquet(f"{paths.output}/dated", f"{paths.output}/undated").count() == 2 * 8
    assert kept[-1] < kept[0]


def test_old_lines_are_new_even_after_much_newer_ones(spark, scratch):
    paths = streams.StreamPaths(f"{scratch}/out", f"{scratch}/chk")
    for k, days in enumerate([(20240101, 20240101), (20190101, 20200101), (20240101,)]):
        arrive(spark, scratch, k, *days)
        lines = streams.read_stream(spark, f"{scratch}/in/*", CRM_SALES_DETAILS)
        dated, _ = streams.stream_dedup_order_lines(lines, paths)
        assert not dated.lastProgress["stateOperators"]  # no line is held in memory
    spark.read.parquet(f"{scratch}/in/b1").write.parquet(f"{scratch}/in/copies")
    streams.stream_dedup_order_lines(lines, paths)
    assert rows(spark.read.parquet(f"{paths.output}/dated")) == rows(spark.read.parquet(f"{scratch}/in/b[0-9]"))


def test_streams_read_files_folders_and_uris(spark, scratch, data_dir):
    table = spark.read.schema(CRM_SALES_DETAILS).parquet(f"{data_dir}/odd/crm_sales_details.parquet")
    table.repartition(3).write.parquet(f"{scratch}/crm_sales_details.parquet")
    for source in (f"{data_dir}/odd", scratch, f"file://{scratch}"):
        assert jobs.stream_sales_to_silver(spark, source).count() == table.count()
