"""Clean (silver) tables: one builder per raw feed.

Every builder reads exactly one raw table, so their order does not matter.
Only customers (one shuffle on the id, with a map-side top-1) and products
(one shuffle on the product key) need a shuffle; the other four are plain
projections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import match_key
from strata.operators.cleanse import (
    decode_codes,
    drop_null_keys,
    fill_missing,
    null_future_dates,
    parse_int_dates,
    remove_separator,
    repair_amount,
    repair_price,
    split_key,
    standardize_values,
    strip_prefix,
    trim_columns,
)
from strata.operators.model import latest_per_key, validity_end
from strata.plans.schemas import (
    COUNTRY,
    CRM_CUST_INFO,
    CRM_GENDER,
    CRM_PRD_INFO,
    CRM_SALES_DETAILS,
    CRM_UNKNOWN,
    DEFAULT_AS_OF,
    DEFAULT_LOAD_STAMP,
    DEFAULT_PRICE_RULE,
    ERP_CUST_AZ12,
    ERP_GENDER,
    ERP_ID_PREFIX,
    ERP_LOC_A101,
    ERP_UNKNOWN,
    MARITAL_STATUS,
    PRODUCT_LINE,
)
from strata.sources.store import with_load_stamp

# Tie order among customer rows with the same id and date.
CUSTOMER_TIE_BREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def clean_customer_columns(raw: DataFrame, load_stamp=DEFAULT_LOAD_STAMP, keep: Sequence[str] = ()) -> DataFrame:
    """Row-wise cleaning of customer rows (names trimmed, codes decoded); the columns ``keep`` stay as they are."""
    out = trim_columns(raw.select(*CRM_CUST_INFO.names, *keep), ["cst_firstname", "cst_lastname"])
    out = decode_codes(out, "cst_marital_status", MARITAL_STATUS, CRM_UNKNOWN)
    return with_load_stamp(decode_codes(out, "cst_gndr", CRM_GENDER, CRM_UNKNOWN), load_stamp)


def newest_customer_rows(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The winning raw row per non-NULL ``cst_id`` (and value of the columns ``within``).

    Latest ``cst_create_date`` wins and a NULL date loses; remaining ties go
    to the row smallest in :data:`CUSTOMER_TIE_BREAK` (NULL first, bytes).
    """
    return latest_per_key(
        drop_null_keys(raw, ["cst_id"]), [*within, "cst_id"], ["cst_create_date"], CUSTOMER_TIE_BREAK
    )


def silver_customers(raw: DataFrame, load_stamp=DEFAULT_LOAD_STAMP) -> DataFrame:
    """Clean customer master: one row per customer id, names trimmed, codes decoded."""
    return clean_customer_columns(newest_customer_rows(raw), load_stamp)


def silver_products(raw: DataFrame, load_stamp=DEFAULT_LOAD_STAMP, keep: Sequence[str] = ()) -> DataFrame:
    """Clean product versions with end dates rebuilt from the next version's start.

    Versions group by the *unsplit* product key, compared ignoring case and
    trailing spaces, ordered by start date (NULL first) and version id.  The
    source end date is ignored.
    """
    tie = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    versioned = validity_end(raw, [match_key("prd_key")], "prd_start_dt", "prd_end_dt", tie)
    return with_load_stamp(clean_product_columns(versioned, keep), load_stamp)


def clean_product_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Row-wise cleaning of product versions; the end date and the columns ``keep`` stay as they are."""
    out = fill_missing(split_key(raw, "prd_key", "cat_id", "prd_key"), {"prd_cost": 0})
    out = decode_codes(out, "prd_line", PRODUCT_LINE, ERP_UNKNOWN)
    return out.select("prd_id", "cat_id", *CRM_PRD_INFO.names[1:], *keep)


def clean_sales_columns(
    raw: DataFrame, price_rule: str = DEFAULT_PRICE_RULE, load_stamp=DEFAULT_LOAD_STAMP, keep: Sequence[str] = ()
) -> DataFrame:
    """Row-wise cleaning of order lines; a projection, no shuffle.  The columns ``keep`` stay as they are."""
    measures = ("sls_sales", "sls_quantity", "sls_price")
    out = parse_int_dates(raw, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    # Both repairs read the raw measures.
    out = repair_price(repair_amount(out, *measures, "__amount"), *measures, "__price", price_rule)
    repaired = {"sls_sales": F.col("__amount").alias("sls_sales"), "sls_price": F.col("__price").alias("sls_price")}
    return with_load_stamp(out.select(*[repaired.get(c, c) for c in CRM_SALES_DETAILS.names], *keep), load_stamp)


def silver_sales(
    raw: DataFrame, price_rule: str = DEFAULT_PRICE_RULE, load_stamp=DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Clean order lines: dates parsed, amount and price repaired, no row dropped."""
    return clean_sales_columns(raw, price_rule, load_stamp)


def silver_demographics(
    raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, load_stamp=DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Clean demographics: id prefix removed, future birth dates NULL, gender decoded."""
    out = null_future_dates(strip_prefix(raw.select(*ERP_CUST_AZ12.names), "cid", ERP_ID_PREFIX), ["bdate"], as_of)
    return with_load_stamp(decode_codes(out, "gen", ERP_GENDER, ERP_UNKNOWN), load_stamp)


def silver_locations(raw: DataFrame, load_stamp=DEFAULT_LOAD_STAMP) -> DataFrame:
    """Clean locations: hyphens removed from ids, country names standardised."""
    out = remove_separator(raw.select(*ERP_LOC_A101.names), "cid", "-")
    return with_load_stamp(standardize_values(out, "cntry", COUNTRY, ERP_UNKNOWN), load_stamp)


def silver_categories(raw: DataFrame, load_stamp=DEFAULT_LOAD_STAMP) -> DataFrame:
    """Category feed copied unchanged, with the load stamp."""
    return with_load_stamp(raw.select("id", "cat", "subcat", "maintenance"), load_stamp)
