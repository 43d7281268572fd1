"""Reference SQL of the clean layer, the star schema, the reports and the checks.

Each statement is plain SQL over the six raw tables registered as views
under their own names, and states what the query of the same name returns.
Some read feeds as successive loads deliver them.  The statements share one chain of common table expressions
(:data:`LAYERS`) that spells out the clean tables and the star schema; the
tests run them in DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

STAMP = "TIMESTAMP '2025-01-01 00:00:00'"
AS_OF = "DATE '2025-01-01'"


def _int_date(c: str) -> str:
    return (
        f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


def _key(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


# A raw customer's clean columns but for the date, and a raw order line's.
_CLEAN_CUSTOMER = """cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
      AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr"""
_CLEAN_SALES = f"""sls_ord_num, sls_prd_key, sls_cust_id,
    {_int_date("sls_order_dt")} AS sls_order_dt,
    {_int_date("sls_ship_dt")} AS sls_ship_dt,
    {_int_date("sls_due_dt")} AS sls_due_dt,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0
           OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL
               AND sls_sales <> CAST(sls_quantity AS BIGINT) * abs(sls_price))
         THEN CAST(sls_quantity AS BIGINT) * abs(sls_price) ELSE sls_sales END AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
         THEN sls_sales // nullif(CAST(sls_quantity AS BIGINT), 0) ELSE sls_price END AS sls_price"""

# The clean tables and the star schema, as one chain of CTEs.
LAYERS = f"""
cust_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
             cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL),
silver_customers AS (
  SELECT {_CLEAN_CUSTOMER},
    cst_create_date, {STAMP} AS dwh_create_date
  FROM cust_ranked WHERE rn = 1),
silver_products AS (
  SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
    prd_start_dt,
    lead(prd_start_dt) OVER (
      PARTITION BY {_key("prd_key")}
      ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
               prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
               prd_end_dt ASC NULLS FIRST) AS prd_end_dt,
    {STAMP} AS dwh_create_date
  FROM crm_prd_info),
silver_sales AS (
  SELECT {_CLEAN_SALES},
    {STAMP} AS dwh_create_date
  FROM crm_sales_details),
silver_demographics AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > {AS_OF} THEN NULL ELSE bdate END AS bdate,
    CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
         WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'N/A' END AS gen,
    {STAMP} AS dwh_create_date
  FROM erp_cust_az12),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
         WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
         WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
         ELSE trim(cntry, ' ') END AS cntry,
    {STAMP} AS dwh_create_date
  FROM erp_loc_a101),
silver_categories AS (
  SELECT id, cat, subcat, maintenance, {STAMP} AS dwh_create_date FROM erp_px_cat_g1v2),
dc_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
    CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
    d.bdate AS birth_date, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON {_key("c.cst_key")} = {_key("d.cid")}
  LEFT JOIN silver_locations l ON {_key("c.cst_key")} = {_key("l.cid")}),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
    first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
    gender NULLS FIRST, birth_date NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM dc_rows),
dp_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
    p.cat_id AS category_id, c.cat AS category, c.subcat AS sub_category, c.maintenance,
    p.prd_cost AS product_cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p LEFT JOIN silver_categories c ON {_key("p.cat_id")} = {_key("c.id")}
  WHERE p.prd_end_dt IS NULL),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
    product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
    sub_category NULLS FIRST, maintenance NULLS FIRST, product_cost NULLS FIRST,
    product_line NULLS FIRST) AS BIGINT) AS product_key, *
  FROM dp_rows),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON {_key("s.sls_prd_key")} = {_key("p.product_number")}
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id),
fact_full AS (
  SELECT f.*, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country, c.marital_status,
    c.gender, c.birth_date, p.product_name, p.category, p.sub_category, p.product_cost
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key),
buyer_lines AS (
  SELECT * FROM fact_full WHERE customer_key IS NOT NULL AND order_date IS NOT NULL)
"""


def _age(born: str) -> str:
    return (
        f"(year({AS_OF}) - year({born}) - CASE WHEN month({AS_OF}) < month({born}) OR "
        f"(month({AS_OF}) = month({born}) AND day({AS_OF}) < day({born})) THEN 1 ELSE 0 END)"
    )


def _months(a: str, b: str) -> str:
    return f"((year({b}) - year({a})) * 12 + month({b}) - month({a}))"


SIMPLE = {
    "silver_customers": "SELECT * FROM silver_customers",
    "silver_products": "SELECT * FROM silver_products",
    "silver_sales": "SELECT * FROM silver_sales",
    "silver_demographics": "SELECT * FROM silver_demographics",
    "silver_locations": "SELECT * FROM silver_locations",
    "silver_categories": "SELECT * FROM silver_categories",
    "dim_customers": "SELECT * FROM dim_customers",
    "dim_products": "SELECT * FROM dim_products",
    "fact_sales": "SELECT * FROM fact_sales",
    "sales_by_country_category": """
SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
  CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_number) AS order_count
FROM fact_full GROUP BY country, category""",
    "monthly_sales_trend": """
SELECT date_trunc('month', order_date)::DATE AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_key) AS total_customers,
  count(DISTINCT order_number) AS total_orders
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""",
    "running_total_sales": """
SELECT order_month, total_sales,
  CAST(sum(total_sales) OVER (ORDER BY order_month) AS BIGINT) AS running_total_sales, avg_price,
  avg(avg_price) OVER (ORDER BY order_month) AS moving_avg_price
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales, avg(price) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)""",
    "product_yearly_performance": """
WITH y AS (
  SELECT year(order_date) AS order_year, product_key, any_value(product_name) AS product_name,
    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS current_sales
  FROM fact_full WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2),
z AS (SELECT y.*, avg(current_sales) OVER (PARTITION BY product_key) AS avg_sales FROM y)
SELECT z.order_year, z.product_key, z.product_name, z.current_sales, z.avg_sales,
  z.current_sales - z.avg_sales AS diff_from_avg,
  CASE WHEN z.current_sales > z.avg_sales THEN 'Above Avg' WHEN z.current_sales < z.avg_sales THEN 'Below Avg'
       ELSE 'Avg' END AS avg_change,
  p.current_sales AS py_sales, z.current_sales - p.current_sales AS diff_from_py
FROM z LEFT JOIN y p ON p.product_key = z.product_key AND p.order_year = z.order_year - 1""",
    "category_share_of_sales": """
SELECT category, total_sales,
  CASE WHEN sum(total_sales) OVER () <> 0 THEN total_sales * 100.0 / sum(total_sales) OVER () END
    AS percent_of_total
FROM (SELECT category, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
      FROM fact_full GROUP BY category)""",
    "product_cost_segments": """
SELECT CASE WHEN product_cost < 100 THEN 'Below 100' WHEN product_cost < 500 THEN '100-500'
            WHEN product_cost < 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
  count(*) AS product_count
FROM dim_products GROUP BY 1""",
    "customer_segments": f"""
SELECT CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular'
            ELSE 'New' END AS customer_segment, count(*) AS customer_count
FROM (SELECT customer_key, coalesce(sum(sales_amount), 0) AS spend,
        {_months("min(order_date)", "max(order_date)")} AS lifespan
      FROM buyer_lines GROUP BY customer_key) GROUP BY 1""",
    "customer_report": f"""
WITH per AS (
  SELECT customer_key, any_value(customer_number) AS customer_number, any_value(first_name) AS first_name,
    any_value(last_name) AS last_name, any_value(birth_date) AS birth_date,
    count(DISTINCT order_number) AS total_orders, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, count(DISTINCT product_key) AS total_products,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM buyer_lines GROUP BY customer_key),
m AS (SELECT *, CAST({_months("first_order_date", "last_order_date")} AS INTEGER) AS lifespan FROM per)
SELECT customer_key, customer_number, first_name || ' ' || last_name AS customer_name,
  CAST({_age("birth_date")} AS INTEGER) AS age,
  CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END
    AS customer_segment,
  total_orders, total_sales, total_quantity, total_products, last_order_date, lifespan,
  CAST({_months("last_order_date", AS_OF)} AS INTEGER) AS recency,
  CASE WHEN total_orders = 0 THEN 0.0 ELSE total_sales / total_orders END AS avg_order_value,
  CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales / lifespan END AS avg_monthly_spend
FROM m""",
    "product_report": f"""
WITH per AS (
  SELECT product_key, any_value(product_name) AS product_name, any_value(category) AS category,
    any_value(sub_category) AS sub_category, any_value(product_cost) AS product_cost,
    count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers,
    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
    min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
    avg(CASE WHEN quantity <> 0 THEN sales_amount / quantity END) AS avg_selling_price
  FROM fact_full WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY product_key),
m AS (SELECT *, CAST({_months("first_sale_date", "last_sale_date")} AS INTEGER) AS lifespan FROM per)
SELECT product_key, product_name, category, sub_category, product_cost,
  CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
       ELSE 'Low-Performer' END AS product_segment,
  total_orders, total_customers, total_sales, total_quantity, last_sale_date, lifespan,
  CAST({_months("last_sale_date", AS_OF)} AS INTEGER) AS recency, avg_selling_price,
  CASE WHEN total_orders > 0 THEN total_sales / total_orders END AS avg_order_revenue,
  CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales / lifespan END AS avg_monthly_revenue
FROM m""",
    "top_products_by_revenue": """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_key) AS INTEGER) AS sales_rank,
    product_key, product_name, total_sales
  FROM (SELECT product_key, any_value(product_name) AS product_name,
          CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
        FROM fact_full WHERE product_key IS NOT NULL GROUP BY product_key))
WHERE sales_rank <= 10""",
    "top_customers_by_revenue": """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_key) AS INTEGER) AS sales_rank,
    customer_key, customer_id, first_name, last_name, total_sales, total_orders
  FROM (SELECT customer_key, any_value(customer_id) AS customer_id, any_value(first_name) AS first_name,
          any_value(last_name) AS last_name, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
          count(DISTINCT order_number) AS total_orders
        FROM fact_full WHERE customer_key IS NOT NULL GROUP BY customer_key))
WHERE sales_rank <= 10""",
    "yearly_sales_by_country": """
WITH y AS (
  SELECT country, CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales, count(DISTINCT order_number) AS total_orders
  FROM fact_full WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.*, CASE WHEN p.total_sales <> 0 THEN (y.total_sales - p.total_sales) * 100.0 / p.total_sales END
  AS growth_pct
FROM y LEFT JOIN y p ON p.country IS NOT DISTINCT FROM y.country AND p.order_year = y.order_year - 1""",
    "sales_by_age_group": f"""
SELECT CASE WHEN birth_date IS NULL THEN 'Unknown' WHEN {_age("birth_date")} < 20 THEN 'Under 20'
            WHEN {_age("birth_date")} < 30 THEN '20-29' WHEN {_age("birth_date")} < 40 THEN '30-39'
            WHEN {_age("birth_date")} < 50 THEN '40-49' WHEN {_age("birth_date")} < 60 THEN '50-59'
            ELSE '60 and above' END AS age_group,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers,
  count(DISTINCT order_number) AS total_orders
FROM fact_full GROUP BY 1""",
    "sales_by_gender_marital": """
SELECT gender, marital_status, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
  count(DISTINCT customer_key) AS total_customers, count(DISTINCT order_number) AS total_orders
FROM fact_full GROUP BY 1, 2""",
    "shipping_lead_times": """
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS line_count,
  avg(sls_ship_dt - sls_order_dt) AS avg_lead_days, CAST(min(sls_ship_dt - sls_order_dt) AS INTEGER) AS min_lead_days,
  CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_lead_days,
  count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS negative_lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1""",
    "late_shipments": """
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS total_lines,
  count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL) AS dated_lines,
  count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
  CASE WHEN count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL) > 0
       THEN count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) * 1.0
            / count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL) END AS late_share
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1""",
    "new_customers_by_month": """
SELECT date_trunc('month', first_order)::DATE AS first_order_month, count(*) AS new_customers
FROM (SELECT customer_key, min(order_date) AS first_order FROM buyer_lines GROUP BY 1) GROUP BY 1""",
    "cohort_retention": f"""
WITH a AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS m FROM buyer_lines),
c AS (SELECT customer_key, min(m) AS cohort_month FROM a GROUP BY 1),
cells AS (
  SELECT c.cohort_month, CAST({_months("c.cohort_month", "a.m")} AS INTEGER) AS months_since,
    count(*) AS active_customers
  FROM a JOIN c USING (customer_key) GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cells.*, sizes.cohort_size, cells.active_customers * 1.0 / sizes.cohort_size AS retention
FROM cells JOIN sizes USING (cohort_month)""",
    "repeat_purchase_rate": """
SELECT first_year, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
  count(*) FILTER (WHERE orders >= 2) * 1.0 / count(*) AS repeat_rate
FROM (SELECT customer_key, CAST(year(min(order_date)) AS INTEGER) AS first_year,
        count(DISTINCT order_number) AS orders
      FROM buyer_lines WHERE order_number IS NOT NULL GROUP BY 1) GROUP BY 1""",
    "product_pairs_in_orders": """
WITH i AS (SELECT DISTINCT order_number, product_key FROM fact_sales
           WHERE order_number IS NOT NULL AND product_key IS NOT NULL)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS order_count
FROM i a JOIN i b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY 1, 2 HAVING count(*) >= 20""",
    "rfm_scores": f"""
WITH per AS (
  SELECT customer_key, CAST({AS_OF} - max(order_date) AS INTEGER) AS recency_days,
    count(DISTINCT order_number) AS frequency, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
  FROM buyer_lines GROUP BY 1),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_key, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (SELECT count(*) FROM per q WHERE q.recency_days > per.recency_days) / n.n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM per q WHERE q.frequency < per.frequency) / n.n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM per q WHERE q.monetary < per.monetary) / n.n) AS INTEGER) AS m_score
FROM per, n""",
    "customers_without_orders": """
SELECT customer_key, customer_id, customer_number, country FROM dim_customers d
WHERE NOT EXISTS (SELECT 1 FROM silver_sales s WHERE s.sls_cust_id = d.customer_id)""",
    "products_without_sales": f"""
SELECT product_key, product_number, product_name, category FROM dim_products d
WHERE NOT EXISTS (SELECT 1 FROM silver_sales s WHERE {_key("s.sls_prd_key")} = {_key("d.product_number")})""",
    "customers_sharing_identity": """
SELECT first_name_norm, last_name_norm, birth_date, count(*) AS customer_count,
  list(customer_id ORDER BY customer_id) AS customer_ids
FROM (SELECT DISTINCT upper(trim(first_name, ' ')) AS first_name_norm, upper(trim(last_name, ' ')) AS last_name_norm,
        birth_date, customer_id
      FROM dim_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL)
GROUP BY 1, 2, 3 HAVING count(*) >= 2""",
    "gross_margin_by_category": """
SELECT category, order_year, total_sales, total_cost, total_sales - total_cost AS gross_margin,
  CASE WHEN total_sales <> 0 THEN (total_sales - total_cost) * 100.0 / total_sales END AS margin_pct
FROM (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
        CAST(sum(CAST(quantity AS BIGINT) * product_cost) AS BIGINT) AS total_cost
      FROM fact_full WHERE order_date IS NOT NULL GROUP BY 1, 2)""",
    "purchase_intervals": """
WITH d AS (SELECT DISTINCT customer_key, order_date FROM buyer_lines),
g AS (SELECT customer_key, order_date,
        order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap FROM d)
SELECT customer_key, count(*) AS order_days, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1""",
    "lapsed_customers": f"""
SELECT * FROM (
  SELECT customer_key, any_value(customer_id) AS customer_id, any_value(country) AS country,
    max(order_date) AS last_order_date, CAST({AS_OF} - max(order_date) AS INTEGER) AS days_since,
    count(DISTINCT order_number) AS total_orders, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM buyer_lines GROUP BY 1)
WHERE days_since > 365""",
    "basket_size_by_month": """
WITH o AS (
  SELECT order_number, date_trunc('month', min(order_date))::DATE AS order_month, count(*) AS lines,
    coalesce(sum(quantity), 0) AS units, coalesce(sum(sales_amount), 0) AS value
  FROM fact_sales WHERE order_number IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT order_month, count(*) AS orders, CAST(sum(lines) AS BIGINT) AS lines,
  sum(lines) * 1.0 / count(*) AS avg_lines_per_order, sum(units) * 1.0 / count(*) AS avg_units_per_order,
  sum(value) * 1.0 / count(*) AS avg_order_value
FROM o GROUP BY 1""",
    "product_cost_history": f"""
WITH r AS (SELECT DISTINCT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
           FROM silver_products WHERE prd_key IS NOT NULL),
w AS (SELECT *, row_number() OVER v AS version_no, lag(prd_cost) OVER v AS prev_cost FROM r
      WINDOW v AS (PARTITION BY {_key("prd_key")} ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                   prd_cost ASC NULLS FIRST, cat_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                   prd_nm ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST))
SELECT prd_key, prd_id, prd_start_dt, prd_cost, CAST(version_no AS INTEGER) AS version_no,
  CAST(prev_cost AS INTEGER) AS prev_cost, CAST(prd_cost - prev_cost AS INTEGER) AS cost_change
FROM w""",
    "repeated_raw_rows": "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL_COLUMNS_{t})"""
        for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")
    ),
    "customer_id_violations": """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL""",
    "product_id_violations": """
SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL""",
    "erp_key_fanout": f"""
SELECT source, cid, count(*) AS row_count FROM (
  SELECT 'erp_cust_az12' AS source, {_key("cid")} AS cid FROM silver_demographics
  UNION ALL SELECT 'erp_loc_a101', {_key("cid")} FROM silver_locations)
GROUP BY 1, 2 HAVING count(*) > 1 OR cid IS NULL""",
    "bad_product_costs": "SELECT * FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0",
    "product_date_order_violations": "SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt",
    "sales_measure_violations": """
SELECT DISTINCT sls_sales AS old_sls_sales, sls_quantity, sls_price AS old_sls_price,
  CASE WHEN sls_sales IS NULL OR sls_sales <= 0
         OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL
             AND sls_sales <> CAST(sls_quantity AS BIGINT) * abs(sls_price))
       THEN CAST(sls_quantity AS BIGINT) * abs(sls_price) ELSE sls_sales END AS sls_sales,
  CASE WHEN sls_price IS NULL OR sls_price <= 0
       THEN sls_sales // nullif(CAST(sls_quantity AS BIGINT), 0) ELSE sls_price END AS sls_price
FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
  OR sls_price <= 0 OR sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price""",
    "birthdate_out_of_range": f"""
SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF}""",
    "unused_categories": f"""
SELECT * FROM erp_px_cat_g1v2 c
WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE {_key("p.cat_id")} = {_key("c.id")})""",
    "unused_categories_null_aware": f"""
SELECT * FROM erp_px_cat_g1v2 c
WHERE {_key("c.id")} NOT IN (SELECT {_key("cat_id")} FROM silver_products)""",
    "products_without_category": f"""
SELECT cat_id, count(*) AS version_count, count(DISTINCT prd_key) AS product_count FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 c WHERE {_key("p.cat_id")} = {_key("c.id")})
GROUP BY cat_id""",
    "customer_rows_for_keys": """
SELECT * FROM crm_cust_info WHERE cst_id IN (
  SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1)""",
    "discontinued_products_made_current": f"""
SELECT prd_id, substr(prd_key, 7) AS prd_key, prd_start_dt, prd_end_dt AS source_end_dt
FROM (SELECT *, lead(prd_start_dt) OVER (
        PARTITION BY {_key("prd_key")}
        ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                 prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                 prd_end_dt ASC NULLS FIRST) AS derived_end
      FROM crm_prd_info)
WHERE derived_end IS NULL AND prd_end_dt IS NOT NULL""",
    "dimension_key_checks": f"""
SELECT 'dim_customers' AS dimension, count(*) AS row_count, min(customer_key) AS min_key, max(customer_key) AS max_key,
  count(DISTINCT customer_key) AS distinct_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1)) AS repeated_business_keys
FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), min(product_key), max(product_key), count(DISTINCT product_key),
  (SELECT count(*) FROM (SELECT {_key("product_number")} AS k FROM dim_products WHERE product_number IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1))
FROM dim_products""",
    "invalid_sales_dates": """
WITH p AS (
  SELECT *, """
    + ", ".join(f"{_int_date(c)} AS p_{c}" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    + """ FROM crm_sales_details)
SELECT sls_ord_num, sls_prd_key, 'sls_order_dt' AS column_name, sls_order_dt AS raw_value, 'invalid' AS problem
FROM p WHERE p_sls_order_dt IS NULL
UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_ship_dt', sls_ship_dt, 'invalid' FROM p WHERE p_sls_ship_dt IS NULL
UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_due_dt', sls_due_dt, 'invalid' FROM p WHERE p_sls_due_dt IS NULL
UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_order_dt', sls_order_dt, 'after_ship' FROM p
  WHERE p_sls_ship_dt IS NOT NULL AND p_sls_due_dt IS NOT NULL AND p_sls_order_dt > p_sls_ship_dt
UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_order_dt', sls_order_dt, 'after_due' FROM p
  WHERE p_sls_ship_dt IS NOT NULL AND p_sls_due_dt IS NOT NULL AND p_sls_order_dt > p_sls_due_dt""",
    "orphan_fact_keys": f"""
SELECT key_type, business_key, count(*) AS line_count FROM (
  SELECT 'product' AS key_type, sls_prd_key AS business_key FROM silver_sales s
  WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE {_key("s.sls_prd_key")} = {_key("p.product_number")})
  UNION ALL SELECT 'customer', CAST(sls_cust_id AS VARCHAR) FROM silver_sales s
  WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE s.sls_cust_id = c.customer_id))
GROUP BY 1, 2""",
    "stream_sales_to_silver": "SELECT * FROM silver_sales",
    "stream_latest_customers": "SELECT * FROM silver_customers",
    "stream_country_category_totals": """
SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
  CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_number) AS order_count
FROM fact_full GROUP BY country, category""",
    "stream_daily_sales": """
SELECT sls_order_dt AS order_date, count(*) AS line_count, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales,
  CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS total_quantity
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1""",
    "stream_dedup_order_lines": "SELECT DISTINCT * FROM crm_sales_details",
    "code_value_inventory": """
SELECT table_name, column_name, value, count(*) AS row_count FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2)
GROUP BY 1, 2, 3""",
    "untrimmed_text": """
SELECT table_name, column_name, value, count(*) AS row_count FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_firstname', cst_firstname FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_key', prd_key FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
  UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', sls_prd_key FROM crm_sales_details
  UNION ALL SELECT 'erp_cust_az12', 'cid', cid FROM erp_cust_az12
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', 'cid', cid FROM erp_loc_a101
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2)
WHERE value IS NOT NULL AND value <> trim(value, ' ')
GROUP BY 1, 2, 3""",
    "stream_quarantine_bad_lines": f"""
SELECT * FROM (
  SELECT ALL_COLUMNS_crm_sales_details,
    CASE WHEN {_int_date("sls_order_dt")} IS NULL THEN 'bad_order_date'
         WHEN sls_prd_key IS NULL OR trim(sls_prd_key, ' ') = '' THEN 'missing_product'
         WHEN sls_cust_id IS NULL THEN 'missing_customer' END AS reason
  FROM crm_sales_details)
WHERE reason IS NOT NULL""",
    "merge_sales_deliveries": f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sls_ord_num, sls_line_num
    ORDER BY load_ts DESC, sls_prd_key NULLS FIRST, sls_cust_id NULLS FIRST, sls_order_dt NULLS FIRST,
             sls_ship_dt NULLS FIRST, sls_due_dt NULLS FIRST, sls_sales NULLS FIRST, sls_quantity NULLS FIRST,
             sls_price NULLS FIRST) AS rn
  FROM crm_sales_loads WHERE sls_ord_num IS NOT NULL AND sls_line_num IS NOT NULL),
clean AS (SELECT {_CLEAN_SALES}, sls_line_num, load_ts FROM ranked WHERE rn = 1)
SELECT sls_ord_num, sls_line_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
  sls_quantity, sls_price, load_ts
FROM clean""",
    "slowly_changing_customers": f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY load_ts, cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
             cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_loads WHERE cst_id IS NOT NULL),
states AS (SELECT {_CLEAN_CUSTOMER}, load_ts FROM ranked WHERE rn = 1),
packed AS (
  SELECT cst_id, load_ts, {{'cst_key': cst_key, 'first': cst_firstname, 'last': cst_lastname,
    'marital': cst_marital_status, 'gender': cst_gndr}} AS now FROM states),
marked AS (
  SELECT *, lag(now) OVER (PARTITION BY cst_id ORDER BY load_ts) AS before,
    row_number() OVER (PARTITION BY cst_id ORDER BY load_ts) AS n FROM packed),
opened AS (SELECT * FROM marked WHERE n = 1 OR now IS DISTINCT FROM before)
SELECT cst_id, CAST(row_number() OVER w AS INTEGER), now.cst_key, now.first, now.last, now.marital, now.gender,
  load_ts, lead(load_ts) OVER w, lead(load_ts) OVER w IS NULL
FROM opened WINDOW w AS (PARTITION BY cst_id ORDER BY load_ts)""",
    "sales_at_cost_in_force": f"""
WITH lines AS (SELECT *, row_number() OVER () AS line FROM silver_sales),
ranked AS (
  SELECT l.*, p.prd_id, p.prd_start_dt, p.prd_cost, row_number() OVER (
    PARTITION BY line ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST) AS rn
  FROM lines l LEFT JOIN silver_products p ON {_key("l.sls_prd_key")} = {_key("p.prd_key")}
    AND l.sls_order_dt IS NOT NULL AND (p.prd_start_dt IS NULL OR p.prd_start_dt <= l.sls_order_dt))
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, prd_start_dt, prd_cost,
  CAST(sls_quantity AS BIGINT) * prd_cost, sls_sales - CAST(sls_quantity AS BIGINT) * prd_cost
FROM ranked WHERE rn = 1""",
    "sync_product_deliveries": """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY load_ts, prd_id ORDER BY prd_key NULLS FIRST, prd_nm NULLS FIRST,
    prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_start_dt NULLS FIRST, prd_end_dt NULLS FIRST) AS rn
  FROM crm_prd_loads WHERE prd_id IS NOT NULL),
versions AS (
  SELECT load_ts, prd_id, min(load_ts) OVER (PARTITION BY prd_id) AS first_load,
    replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line, prd_start_dt
  FROM ranked WHERE rn = 1),
steps AS (SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS previous FROM (SELECT DISTINCT load_ts FROM crm_prd_loads)),
arrived AS (
  SELECT n.load_ts, n.prd_id, n.first_load, o.prd_id IS NULL AS absent,
    list_filter([
      CASE WHEN o.cat_id IS DISTINCT FROM n.cat_id THEN 'cat_id' END,
      CASE WHEN o.prd_key IS DISTINCT FROM n.prd_key THEN 'prd_key' END,
      CASE WHEN o.prd_nm IS DISTINCT FROM n.prd_nm THEN 'prd_nm' END,
      CASE WHEN o.prd_cost IS DISTINCT FROM n.prd_cost THEN 'prd_cost' END,
      CASE WHEN o.prd_line IS DISTINCT FROM n.prd_line THEN 'prd_line' END,
      CASE WHEN o.prd_start_dt IS DISTINCT FROM n.prd_start_dt THEN 'prd_start_dt' END], lambda c: c IS NOT NULL) AS differing
  FROM versions n JOIN steps s USING (load_ts) LEFT JOIN versions o ON o.load_ts = s.previous AND o.prd_id = n.prd_id)
SELECT load_ts, prd_id, CASE WHEN load_ts = first_load THEN 'added' WHEN absent THEN 'returned' ELSE 'changed' END,
  CASE WHEN absent THEN [] ELSE differing END
FROM arrived WHERE absent OR len(differing) > 0
UNION ALL
SELECT s.load_ts, o.prd_id, 'withdrawn', [] FROM versions o JOIN steps s ON o.load_ts = s.previous
WHERE NOT EXISTS (SELECT 1 FROM versions n WHERE n.load_ts = s.load_ts AND n.prd_id = o.prd_id)""",
    "revenue_restatements": f"""
WITH dates AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(load_ts)) + INTERVAL 1 MONTH,
    date_trunc('month', max(load_ts)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS reported_at FROM crm_sales_loads),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reported_at, sls_ord_num, sls_line_num ORDER BY load_ts DESC,
    sls_prd_key NULLS FIRST, sls_cust_id NULLS FIRST, sls_order_dt NULLS FIRST, sls_ship_dt NULLS FIRST,
    sls_due_dt NULLS FIRST, sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST) AS rn
  FROM dates JOIN crm_sales_loads ON load_ts < reported_at WHERE sls_ord_num IS NOT NULL AND sls_line_num IS NOT NULL),
lines AS (SELECT reported_at, {_CLEAN_SALES} FROM ranked WHERE rn = 1),
totals AS (
  SELECT reported_at, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS line_count,
    CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount FROM lines GROUP BY 1, 2)
SELECT n.*, n.sales_amount - coalesce(o.sales_amount, 0) FROM totals n
LEFT JOIN totals o ON o.reported_at = n.reported_at - INTERVAL 1 MONTH AND o.order_month IS NOT DISTINCT FROM n.order_month""",
    "gold_views_for_later_sessions": """
SELECT 'dim_customers', count(*), 10 FROM dim_customers UNION ALL SELECT 'dim_products', count(*), 11 FROM dim_products
UNION ALL SELECT 'fact_sales', count(*), 9 FROM fact_sales""",
    "load_silver_with_checks": f"""
WITH measures AS (
  SELECT 'raw' AS layer, sls_sales AS a, sls_quantity AS q, sls_price AS p FROM crm_sales_details
  UNION ALL SELECT 'clean', sls_sales, sls_quantity, sls_price FROM silver_sales),
customers AS (
  SELECT 'raw' AS layer, cst_id, cst_firstname, cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'clean', cst_id, cst_firstname, cst_lastname FROM silver_customers),
products AS (
  SELECT 'raw' AS layer, prd_cost, prd_start_dt, prd_end_dt FROM crm_prd_info
  UNION ALL SELECT 'clean', prd_cost, prd_start_dt, prd_end_dt FROM silver_products),
births AS (SELECT 'raw' AS layer, bdate FROM erp_cust_az12 UNION ALL SELECT 'clean', bdate FROM silver_demographics),
failing AS (
  SELECT 'customer_id_repeats' AS check_name, layer, count(*) OVER (PARTITION BY layer, cst_id) > 1 OR cst_id IS NULL AS bad
  FROM customers
  UNION ALL SELECT 'untrimmed_names', layer,
    cst_firstname <> trim(cst_firstname, ' ') OR cst_lastname <> trim(cst_lastname, ' ') FROM customers
  UNION ALL SELECT 'bad_costs', layer, prd_cost IS NULL OR prd_cost < 0 FROM products
  UNION ALL SELECT 'end_before_start', layer, prd_end_dt < prd_start_dt FROM products
  UNION ALL SELECT 'measure_mismatch', layer, NOT coalesce(a > 0 AND q > 0 AND p > 0 AND a = CAST(q AS BIGINT) * p, false)
  FROM measures
  UNION ALL SELECT 'future_birthdates', layer, bdate > {AS_OF} FROM births
  UNION ALL SELECT 'old_birthdates', layer, bdate < DATE '1924-01-01' FROM births
  UNION ALL SELECT 'untrimmed_categories', unnest(['raw', 'clean']),
    cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ') FROM erp_px_cat_g1v2)
SELECT check_name, count(*) FILTER (bad AND layer = 'raw'), count(*) FILTER (bad AND layer = 'clean'),
  count(*) FILTER (bad AND layer = 'clean') = 0
FROM failing GROUP BY 1""",
}

# Column lists used to spell out whole-row grouping per raw table.
RAW_COLUMNS = {
    "crm_cust_info": "cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date",
    "crm_prd_info": "prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt",
    "crm_sales_details": "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, "
    "sls_quantity, sls_price",
    "erp_cust_az12": "cid, bdate, gen",
    "erp_loc_a101": "cid, cntry",
    "erp_px_cat_g1v2": "id, cat, subcat, maintenance",
}


def with_layers(body: str) -> str:
    """A complete statement: the layer views of :data:`LAYERS` followed by ``body``."""
    for t, cols in RAW_COLUMNS.items():
        body = body.replace(f"ALL_COLUMNS_{t}", cols)
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {LAYERS.strip()},\n{body[5:]}"
    return f"WITH {LAYERS.strip()}\n{body}"


def statements() -> dict[str, str]:
    """Query name -> complete SQL statement over the raw tables."""
    return {name: with_layers(body) for name, body in SIMPLE.items()}
