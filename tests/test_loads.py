"""Stored loads: atomic replacement, failure handling, audit, restart and merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.jobs import batch
from strata.plans import loads
from strata.plans.schemas import CRM_PRD_INFO
from strata.plans.views import publish_star_views
from strata.sources.feeds import read_delimited
from strata.sources.store import Warehouse


def write_text(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


# Product feed rows made up for these tests, CRLF line ends, no final line end.
GOOD_PRODUCTS = (
    "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n"
    "71,QZ-LN-VX-3306-TK, Fern Lantern ,,T ,2016-02-09,\r\n"
    "94,KW-ST-JJ-0048, ,37, ,2018-05-16,2015-11-30"
)


def test_csv_keeps_padding_and_fails_on_bad_rows(spark, scratch):
    path = write_text(scratch + "/good", "p.csv", GOOD_PRODUCTS)
    got = sorted(tuple(r) for r in read_delimited(spark, path, CRM_PRD_INFO).collect())
    assert got[0] == (71, "QZ-LN-VX-3306-TK", " Fern Lantern ", None, "T ", dt.date(2016, 2, 9), None)
    assert got[1][2] == " " and got[1][4] == " " and got[1][6] == dt.date(2015, 11, 30)
    bad = write_text(scratch + "/bad", "p.csv", GOOD_PRODUCTS + "\r\nthree,X,Y,1,R,2020-01-01,")
    with pytest.raises(Exception):
        read_delimited(spark, bad, CRM_PRD_INFO).collect()
    short = write_text(scratch + "/short", "p.csv", GOOD_PRODUCTS + "\r\n5,X,Y")
    for path in (bad, short):
        with pytest.raises(Exception):
            read_delimited(spark, path, CRM_PRD_INFO).count()
        with pytest.raises(Exception):
            read_delimited(spark, path, CRM_PRD_INFO).select("prd_id").collect()


def test_failed_load_keeps_old_table_and_is_audited(spark, scratch, data_dir):
    store = Warehouse(spark, scratch + "/wh")
    loader = loads.Loader(store)
    feeds = loads.parquet_feeds(f"{data_dir}/sf0.001")
    loads.load_bronze(loader, feeds)
    before = store.row_count("bronze", "crm_prd_info")
    bad = write_text(scratch + "/bad", "crm_prd_info.csv", GOOD_PRODUCTS + "\r\nthree,X,Y,1,R,2020-01-01,")
    broken = dict(feeds, crm_prd_info=loads.Feed(bad))
    with pytest.raises(Exception):
        loads.load_bronze(loads.Loader(store), broken)
    assert store.table("bronze", "crm_prd_info").count() == before
    audit = store.table("audit", "load_audit")
    assert audit.where(F.col("status") == "failed").count() == 1
    assert audit.where((F.col("status") == "ok") & (F.col("layer") == "bronze")).count() == 6 + 1


def test_refresh_is_repeatable_and_survives_a_stop(spark, scratch, data_dir):
    store = Warehouse(spark, scratch + "/wh")
    feeds = loads.parquet_feeds(f"{data_dir}/sf0.001")
    first = sorted(tuple(r) for r in loads.refresh_warehouse(loads.Loader(store), feeds).collect())
    assert len(first) == 15
    fact_before = sorted((tuple(r) for r in store.table("gold", "fact_sales").collect()), key=str)

    def stop(layer, name):
        if (layer, name) == ("gold", "dim_products"):
            raise KeyboardInterrupt("stopped")

    with pytest.raises(KeyboardInterrupt):
        loads.refresh_warehouse(loads.Loader(store, on_commit=stop), feeds)
    # the interrupted table still holds its complete old contents
    assert store.row_count("gold", "dim_products") == dict(((l, t), n) for l, t, n in first)[("gold", "dim_products")]
    again = sorted(tuple(r) for r in loads.refresh_warehouse(loads.Loader(store), feeds).collect())
    assert again == first
    assert sorted((tuple(r) for r in store.table("gold", "fact_sales").collect()), key=str) == fact_before
    counts = {(r.layer, r.table_name): r.row_count for r in loads.stored_row_counts(store).collect()}
    assert counts == {(l, t): n for l, t, n in first}


def test_batch_append_is_idempotent(spark, scratch):
    store = Warehouse(spark, scratch + "/wh")
    df = spark.createDataFrame([(1,), (2,)], "id int")
    for batch_id in (0, 0, 1):
        store.append_batch(df, "streams", "t", batch_id)
    assert store.table("streams", "t").count() == 4


def test_refreshed_tables_are_packed_tightly(spark, scratch):
    store = Warehouse(spark, f"{scratch}/wh")
    store.replace(spark.range(5), "silver", "t")
    assert all(file.endswith(".zstd.parquet") for file in store.table("silver", "t").inputFiles())


def test_lasting_views_equal_the_built_star(spark, scratch, data_dir):
    src = f"{data_dir}/odd"
    loader = loads.Loader(Warehouse(spark, f"{scratch}/wh"))
    loads.load_silver_with_checks(loader, loads.parquet_feeds(src))
    for _ in range(2):
        names = publish_star_views(loader.store)
    for name in names:
        built = getattr(batch, name.split(".")[1])(spark, src)
        seen = spark.newSession().table(name)
        assert seen.columns == built.columns
        assert sorted(map(str, seen.collect())) == sorted(map(str, built.collect()))
    loads.load_silver_with_checks(loads.Loader(loader.store), loads.parquet_feeds(src))
    assert loads.check_results(loader.store).count() == 2 * loads.check_results(loader.store, loader.run_id).count() > 0
