"""The star schema as lasting SQL views over the stored clean tables.

The views hold no rows, so they follow every later load.  Keys are numbered
without a window over all rows: each group of neighbouring rows is numbered by
itself, after the rows of the groups before it.
"""

from __future__ import annotations

from strata.plans.gold import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from strata.plans.schemas import CRM_UNKNOWN
from strata.sources.store import Warehouse, publish_lasting_view

_NUMBERED = """
WITH rows AS ({rows}),
before AS (SELECT part, sum(count(*)) OVER (ORDER BY part) - count(*) AS earlier FROM rows GROUP BY part)
SELECT earlier + row_number() OVER (PARTITION BY rows.part ORDER BY {order}) AS {key}, {columns}
FROM rows JOIN before ON rows.part = before.part
"""

CUSTOMERS = f"""
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> '{CRM_UNKNOWN}' THEN c.cst_gndr ELSE coalesce(d.gen, '{CRM_UNKNOWN}') END AS gender,
       d.bdate AS birth_date, c.cst_create_date AS create_date, c.cst_id DIV 65536 AS part
FROM {{crm_cust_info}} c
LEFT JOIN {{erp_cust_az12}} d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
LEFT JOIN {{erp_loc_a101}} l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
"""

PRODUCTS = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
       c.cat AS category, c.subcat AS sub_category, c.maintenance, p.prd_cost AS product_cost,
       p.prd_line AS product_line, p.prd_start_dt AS start_date, coalesce(p.prd_start_dt, DATE'0001-01-01') AS part
FROM {crm_prd_info} p LEFT JOIN {erp_px_cat_g1v2} c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
WHERE p.prd_end_dt IS NULL
"""

SALES = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM {crm_sales_details} s
LEFT JOIN {dim_products} p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
LEFT JOIN {dim_customers} c ON s.sls_cust_id = c.customer_id
"""


def _numbered(rows: str, key: str, order: list[str], columns: list[str]) -> str:
    return _NUMBERED.format(rows=rows, key=key, order=", ".join(order), columns=", ".join(columns))


def publish_star_views(store: Warehouse) -> list[str]:
    """Create or replace the views ``dim_customers``, ``dim_products`` and ``fact_sales``; returns their full names.

    The clean tables must exist, but may be empty.  A session that has read
    them before a load sees the new rows after ``REFRESH TABLE``.
    """
    clean = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")
    names = {name: store.name("silver", name) for name in clean}
    views = {name: f"{store.database}.{name}" for name in ("dim_customers", "dim_products", "fact_sales")}
    by_date = ["start_date", "product_number", *PRODUCT_COLUMNS[:-1]]
    queries = {
        "dim_customers": _numbered(CUSTOMERS.format(**names), "customer_key", CUSTOMER_COLUMNS, CUSTOMER_COLUMNS),
        "dim_products": _numbered(PRODUCTS.format(**names), "product_key", by_date, PRODUCT_COLUMNS),
        "fact_sales": SALES.format(**names, **views),
    }
    for name, query in queries.items():
        publish_lasting_view(store.spark, views[name], query)
    return list(views.values())
