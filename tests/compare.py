"""Helpers to compare Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "crm_cust_loads",
    "crm_prd_loads",
    "crm_sales_loads",
)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the raw tables as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows(values) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in values]
    return sorted(out, key=_sort_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, float) and isinstance(b, int) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def diff(spark_rows: list[tuple], sql_rows: list[tuple]) -> str | None:
    """None when equal as multisets (floats compared loosely); else a short description."""
    if len(spark_rows) != len(sql_rows):
        return f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}"
    for a, b in zip(spark_rows, sql_rows):
        if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
            return f"first difference: spark {a} vs sql {b}"
    return None
