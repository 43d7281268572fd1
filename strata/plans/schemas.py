"""Declared schemas, code tables and defaults of the sales warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Raw feeds, columns in file order.
CRM_CUST_INFO = _schema(
    ("cst_id", LongType()),
    ("cst_key", StringType()),
    ("cst_firstname", StringType()),
    ("cst_lastname", StringType()),
    ("cst_marital_status", StringType()),
    ("cst_gndr", StringType()),
    ("cst_create_date", DateType()),
)
CRM_PRD_INFO = _schema(
    ("prd_id", LongType()),
    ("prd_key", StringType()),
    ("prd_nm", StringType()),
    ("prd_cost", IntegerType()),
    ("prd_line", StringType()),
    ("prd_start_dt", DateType()),
    ("prd_end_dt", DateType()),
)
CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", StringType()),
    ("sls_prd_key", StringType()),
    ("sls_cust_id", LongType()),
    ("sls_order_dt", IntegerType()),
    ("sls_ship_dt", IntegerType()),
    ("sls_due_dt", IntegerType()),
    ("sls_sales", LongType()),
    ("sls_quantity", IntegerType()),
    ("sls_price", LongType()),
)
ERP_CUST_AZ12 = _schema(("cid", StringType()), ("bdate", DateType()), ("gen", StringType()))
ERP_LOC_A101 = _schema(("cid", StringType()), ("cntry", StringType()))
ERP_PX_CAT_G1V2 = _schema(
    ("id", StringType()),
    ("cat", StringType()),
    ("subcat", StringType()),
    ("maintenance", StringType()),
)

# Feeds as successive loads deliver them, each row with its load's time.
_LOAD = StructField("load_ts", TimestampNTZType())
CRM_CUST_LOADS = StructType([_LOAD, *CRM_CUST_INFO.fields])
CRM_PRD_LOADS = StructType([_LOAD, *CRM_PRD_INFO.fields])
CRM_SALES_LOADS = StructType(
    [_LOAD, CRM_SALES_DETAILS.fields[0], StructField("sls_line_num", LongType()), *CRM_SALES_DETAILS.fields[1:]]
)

# Feeds in load order: CRM first, then ERP.
FEEDS: dict[str, StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

# Declared width of every text column of the raw and clean tables.
TEXT_WIDTH = 50

# Code tables: label -> codes, compared after trimming and upper-casing.
MARITAL_STATUS = {"Single": "S", "Married": "M"}
CRM_GENDER = {"Female": "F", "Male": "M"}
PRODUCT_LINE = {"Mountain": "M", "Road": "R", "Other Sales": "S", "Touring": "T"}
ERP_GENDER = {"Male": ["M", "MALE"], "Female": ["F", "FEMALE"]}
COUNTRY = {"United States": ["US", "USA"], "Germany": "DE"}

# Unknown labels; the CRM and ERP rules spell them differently.
CRM_UNKNOWN = "n/a"
ERP_UNKNOWN = "N/A"

# Prefix some ERP demographics ids carry in front of the CRM customer number.
ERP_ID_PREFIX = "NAS"

# Parameter defaults.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_LOAD_STAMP = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_PRICE_RULE = "per_unit"
OLDEST_PLAUSIBLE_BIRTHDATE = dt.date(1924, 1, 1)
