"""Gold star schema: customer and product dimensions and the sales fact.

Dimensions are numbered after their joins with a gapless surrogate key.  The
fact swaps business keys for surrogate keys with left joins; reports that
need dimension attributes ask the fact builder to carry them along from those
same joins, which saves a second join back to each dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import match_key
from strata.operators.cleanse import prefer_source
from strata.operators.model import current_versions, enrich, lookup, project_rename, resolve_keys, surrogate_key
from strata.plans.raw import RawTables
from strata.plans.schemas import (
    CRM_UNKNOWN,
    DEFAULT_AS_OF,
    DEFAULT_LOAD_STAMP,
    DEFAULT_PRICE_RULE,
)
from strata.plans import silver

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birth_date",
    "create_date",
]
PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "sub_category",
    "maintenance",
    "product_cost",
    "product_line",
    "start_date",
]
FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Customers enriched with ERP birth date, gender and country, keyed 1..N.

    ``customers``, ``demographics`` and ``locations`` are the clean tables.
    Each customer joins every demographics and location row whose id equals
    its number ignoring case and trailing spaces; several matches multiply
    rows.  Gender is the CRM value unless unknown, then the ERP value.
    """
    sources = [(demographics, "cid", ["bdate", "gen"]), (locations, "cid", ["cntry"])]
    joined = prefer_source(enrich(customers, "cst_key", sources, "cst_id"), "gender", "cst_gndr", "gen", CRM_UNKNOWN)
    columns = {
        "customer_id": "cst_id",
        "customer_number": "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
        "country": "cntry",
        "marital_status": "cst_marital_status",
        "gender": "gender",
        "birth_date": "bdate",
        "create_date": "cst_create_date",
    }
    rows = project_rename(joined, columns)
    return surrogate_key(rows, "customer_key", CUSTOMER_COLUMNS)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, keyed 1..N.

    Keeps versions whose rebuilt end date is NULL, left-joins categories on
    the category code (ignoring case and trailing spaces) and numbers rows by
    start date, product number and then the remaining columns.
    """
    attributes = {"category": "cat", "sub_category": "subcat", "maintenance": "maintenance"}
    joined = lookup(current_versions(products, "prd_end_dt"), categories, ("cat_id", "id"), attributes, "prd_id")
    columns = {
        "product_id": "prd_id",
        "product_number": "prd_key",
        "product_name": "prd_nm",
        "category_id": "cat_id",
        **{name: name for name in attributes},
        "product_cost": "prd_cost",
        "product_line": "prd_line",
        "start_date": "prd_start_dt",
    }
    rows = project_rename(joined, columns)
    return surrogate_key(rows, "product_key", ["start_date", "product_number"] + PRODUCT_COLUMNS[:-1])


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_attributes: Sequence[str] = (),
    customer_attributes: Sequence[str] = (),
) -> DataFrame:
    """Order lines with product and customer surrogate keys.

    ``sales`` is the clean sales table; ``products`` and ``customers`` are the
    dimensions.  The product matches on product number ignoring case and
    trailing spaces, the customer on id.  A NULL or unknown key gives a NULL
    surrogate key and keeps the line; several matching dimension rows repeat
    it.  ``*_attributes`` name dimension columns to carry along.
    """
    product = (products, match_key("sls_prd_key"), match_key("product_number"), ["product_key", *product_attributes])
    customer = (customers, F.col("sls_cust_id"), F.col("customer_id"), ["customer_key", *customer_attributes])
    columns = {
        "order_number": "sls_ord_num",
        "product_key": "product_key",
        "customer_key": "customer_key",
        "order_date": "sls_order_dt",
        "shipping_date": "sls_ship_dt",
        "due_date": "sls_due_dt",
        "sales_amount": "sls_sales",
        "quantity": "sls_quantity",
        "price": "sls_price",
        **{name: name for name in (*product_attributes, *customer_attributes)},
    }
    return project_rename(resolve_keys(sales, [product, customer], "sls_ord_num"), columns)


@dataclass
class Star:
    """Clean tables and dimensions of one build, for the reports."""

    sales: DataFrame
    products: DataFrame
    customers: DataFrame
    dim_products: DataFrame
    dim_customers: DataFrame

    def fact(
        self,
        product_attributes: Sequence[str] = (),
        customer_attributes: Sequence[str] = (),
    ) -> DataFrame:
        return fact_sales(
            self.sales, self.dim_products, self.dim_customers, product_attributes, customer_attributes
        )


def build_star(
    raw: RawTables,
    as_of: dt.date = DEFAULT_AS_OF,
    load_stamp: dt.datetime = DEFAULT_LOAD_STAMP,
    price_rule: str = DEFAULT_PRICE_RULE,
    need_customers: bool = True,
    need_products: bool = True,
) -> Star:
    """Clean the feeds and build (and materialise) the requested dimensions."""
    sales = silver.silver_sales(raw.crm_sales_details, price_rule, load_stamp)
    products = silver.silver_products(raw.crm_prd_info, load_stamp)
    customers = silver.silver_customers(raw.crm_cust_info, load_stamp)
    dp = (
        dim_products(products, silver.silver_categories(raw.erp_px_cat_g1v2, load_stamp))
        if need_products
        else None
    )
    dc = (
        dim_customers(
            customers,
            silver.silver_demographics(raw.erp_cust_az12, as_of, load_stamp),
            silver.silver_locations(raw.erp_loc_a101, load_stamp),
        )
        if need_customers
        else None
    )
    return Star(sales, products, customers, dp, dc)
