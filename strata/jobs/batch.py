"""Runnable batch jobs: one function per report, table or check.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the six
raw feeds as ``<name>.parquet``, and returns a lazy DataFrame over the whole
feeds.  Jobs that need the star schema build it in the same plan; only the
dimension numbering materialises (into the session's checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import checks, gold, reports, silver
from strata.plans.raw import RawTables, read_raw
from strata.plans.schemas import FEEDS
from strata.session import size_shuffles


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    size_shuffles(spark, [f"{source_dir.rstrip('/')}/{name}.parquet" for name in FEEDS])
    return read_raw(spark, source_dir)


def _star(spark: SparkSession, source_dir: str, customers: bool = True, products: bool = True) -> gold.Star:
    return gold.build_star(_raw(spark, source_dir), need_customers=customers, need_products=products)


# -- clean layer ------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customer master, one row per customer id."""
    return silver.silver_customers(_raw(spark, source_dir).crm_cust_info)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean product versions with rebuilt validity end dates."""
    return silver.silver_products(_raw(spark, source_dir).crm_prd_info)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines with parsed dates and repaired measures."""
    return silver.silver_sales(_raw(spark, source_dir).crm_sales_details)


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP demographics."""
    return silver.silver_demographics(_raw(spark, source_dir).erp_cust_az12)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP customer locations."""
    return silver.silver_locations(_raw(spark, source_dir).erp_loc_a101)


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category feed copied into the clean layer."""
    return silver.silver_categories(_raw(spark, source_dir).erp_px_cat_g1v2)


# -- star schema ------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with a gapless surrogate key."""
    return _star(spark, source_dir, products=False).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension of current versions with a gapless surrogate key."""
    return _star(spark, source_dir, customers=False).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with product and customer surrogate keys."""
    return _star(spark, source_dir).fact()


# -- reports ----------------------------------------------------------------


def sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amount, units and distinct orders by customer country and product category."""
    fact = _star(spark, source_dir).fact(["category"], ["country"])
    return reports.sales_by_country_category(fact)


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount, units, customers and orders per calendar month."""
    return reports.monthly_sales_trend(_star(spark, source_dir).fact())


def running_total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with running total and running mean price."""
    return reports.running_total_sales(_star(spark, source_dir).fact())


def product_yearly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per product against its average and previous year."""
    star = _star(spark, source_dir)
    return reports.product_yearly_performance(star.fact(), star.dim_products)


def category_share_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's sales and share of all sales."""
    return reports.category_share_of_sales(_star(spark, source_dir).fact(["category"]))


def product_cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products counted per cost band."""
    return reports.product_cost_segments(_star(spark, source_dir, customers=False).dim_products)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers counted per VIP, Regular and New segment."""
    return reports.customer_segments(_star(spark, source_dir).fact())


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per buying customer with identity, age, segment and measures."""
    star = _star(spark, source_dir)
    return reports.customer_report(star.fact(), star.dim_customers)


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sold product with attributes, band and measures."""
    star = _star(spark, source_dir)
    return reports.product_report(star.fact(), star.dim_products)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest sales."""
    star = _star(spark, source_dir)
    return reports.top_products_by_revenue(star.fact(), star.dim_products)


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest sales, with order counts."""
    star = _star(spark, source_dir)
    return reports.top_customers_by_revenue(star.fact(), star.dim_customers)


def yearly_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per country and year with growth over the previous year."""
    return reports.yearly_sales_by_country(_star(spark, source_dir).fact(customer_attributes=["country"]))


def sales_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and buying customers per age band."""
    return reports.sales_by_age_group(_star(spark, source_dir).fact(customer_attributes=["birth_date"]))


def sales_by_gender_marital(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by gender and marital status."""
    fact = _star(spark, source_dir).fact(customer_attributes=["gender", "marital_status"])
    return reports.sales_by_gender_marital(fact)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-shipment days per order month."""
    return reports.shipping_lead_times(silver.silver_sales(_raw(spark, source_dir).crm_sales_details))


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lines shipped after their due date, per order year."""
    return reports.late_shipments(silver.silver_sales(_raw(spark, source_dir).crm_sales_details))


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per month of their first order."""
    return reports.new_customers_by_month(_star(spark, source_dir).fact())


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per monthly cohort and months since the first order."""
    return reports.cohort_retention(_star(spark, source_dir).fact())


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers with more than one order, by first-order year."""
    return reports.repeat_purchase_rate(_star(spark, source_dir).fact())


def product_pairs_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least twenty orders."""
    return reports.product_pairs_in_orders(_star(spark, source_dir).fact())


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return reports.rfm_scores(_star(spark, source_dir).fact())


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension customers with no sale."""
    star = _star(spark, source_dir, products=False)
    return reports.customers_without_orders(star.dim_customers, star.sales)


def products_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products that never appear on an order line."""
    star = _star(spark, source_dir, customers=False)
    return reports.products_without_sales(star.dim_products, star.sales)


def customers_sharing_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identities held by several customer ids."""
    return reports.customers_sharing_identity(_star(spark, source_dir, products=False).dim_customers)


def gross_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cost of goods and margin per category and year."""
    fact = _star(spark, source_dir).fact(["category", "product_cost"])
    return reports.gross_margin_by_category(fact)


def purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order days and gaps between them per customer."""
    return reports.purchase_intervals(_star(spark, source_dir).fact())


def lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose last order is over a year before the reference date."""
    star = _star(spark, source_dir)
    return reports.lapsed_customers(star.fact(), star.dim_customers)


def basket_size_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average lines, units and value per order by order month."""
    return reports.basket_size_by_month(_star(spark, source_dir).fact())


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product version's cost beside the previous version's."""
    return reports.product_cost_history(silver.silver_products(_raw(spark, source_dir).crm_prd_info))


def approx_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return reports.approx_customers_by_month(_star(spark, source_dir).fact())


def approx_order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per year."""
    return reports.approx_order_value_percentiles(_star(spark, source_dir).fact())


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers on more than one percent of order lines."""
    return reports.approx_top_products(silver.silver_sales(_raw(spark, source_dir).crm_sales_details))


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural customer clusters from recency, frequency and spend."""
    from strata.plans import models

    return models.customer_kmeans_segments(_star(spark, source_dir).fact())


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next months' sales per category from the monthly history."""
    from strata.plans import models

    return models.monthly_sales_forecast(_star(spark, source_dir).fact(["category"]))


def predict_repeat_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance to buy again in the year after a cutoff, and what really happened."""
    from strata.plans import models

    return models.predict_repeat_purchase(_star(spark, source_dir).fact())


# -- checks -----------------------------------------------------------------


def repeated_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row copies per raw feed table."""
    return checks.repeated_raw_rows(_raw(spark, source_dir))


def customer_id_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or missing customer ids in the raw customer feed."""
    return checks.customer_id_violations(_raw(spark, source_dir))


def product_id_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or missing product version ids in the raw product feed."""
    return checks.product_id_violations(_raw(spark, source_dir))


def erp_key_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP customer numbers occurring more than once after cleaning."""
    raw = _raw(spark, source_dir)
    return checks.erp_key_fanout(
        silver.silver_demographics(raw.erp_cust_az12), silver.silver_locations(raw.erp_loc_a101)
    )


def code_value_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw values of each code column."""
    return checks.code_value_inventory(_raw(spark, source_dir))


def gender_rule_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ERP gender values beside the trial and loaded mappings."""
    return checks.gender_rule_preview(_raw(spark, source_dir))


def country_rule_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw country values beside their standardised form."""
    return checks.country_rule_preview(_raw(spark, source_dir))


def untrimmed_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values with outer spaces in the six feeds."""
    return checks.untrimmed_text(_raw(spark, source_dir))


def conform_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values wider than their declared column."""
    return checks.conform_violations(_raw(spark, source_dir))


def bad_product_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with missing or negative cost."""
    return checks.bad_product_costs(_raw(spark, source_dir))


def product_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose end precedes their start."""
    return checks.product_date_order_violations(_raw(spark, source_dir))


def sales_measure_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inconsistent measure triples with their repairs."""
    return checks.sales_measure_violations(_raw(spark, source_dir))


def birthdate_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implausibly old or future birth dates."""
    return checks.birthdate_out_of_range(_raw(spark, source_dir))


def unused_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category rows no product uses."""
    raw = _raw(spark, source_dir)
    return checks.unused_categories(raw.erp_px_cat_g1v2, silver.silver_products(raw.crm_prd_info))


def unused_categories_null_aware(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unused-category check with SQL NOT IN semantics."""
    raw = _raw(spark, source_dir)
    return checks.unused_categories(
        raw.erp_px_cat_g1v2, silver.silver_products(raw.crm_prd_info), null_aware=True
    )


def products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean product category codes with no category row."""
    raw = _raw(spark, source_dir)
    return checks.products_without_category(silver.silver_products(raw.crm_prd_info), raw.erp_px_cat_g1v2)


def customer_rows_for_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer rows of every repeated customer id."""
    return checks.customer_rows_for_keys(_raw(spark, source_dir))


def invalid_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines with bad or out-of-order dates."""
    return checks.invalid_sales_dates(_raw(spark, source_dir))


def orphan_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines without a dimension row, by failing business key."""
    star = _star(spark, source_dir)
    return checks.orphan_fact_keys(star.sales, star.dim_products, star.dim_customers)


def dimension_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate-key and business-key checks of both dimensions."""
    star = _star(spark, source_dir)
    return checks.dimension_key_checks(star.dim_customers, star.dim_products)


def discontinued_products_made_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products closed in the source that become current after end dates are rebuilt."""
    return checks.discontinued_products_made_current(_raw(spark, source_dir).crm_prd_info)


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result row counts of every quality check, in one summary."""
    raw = _raw(spark, source_dir)
    star = gold.build_star(raw)
    products = star.products
    results = {
        "customer_id_violations": checks.customer_id_violations(raw),
        "product_id_violations": checks.product_id_violations(raw),
        "erp_key_fanout": checks.erp_key_fanout(
            silver.silver_demographics(raw.erp_cust_az12), silver.silver_locations(raw.erp_loc_a101)
        ),
        "untrimmed_text": checks.untrimmed_text(raw),
        "bad_product_costs": checks.bad_product_costs(raw),
        "product_date_order_violations": checks.product_date_order_violations(raw),
        "sales_measure_violations": checks.sales_measure_violations(raw),
        "birthdate_out_of_range": checks.birthdate_out_of_range(raw),
        "unused_categories": checks.unused_categories(raw.erp_px_cat_g1v2, products),
        "products_without_category": checks.products_without_category(products, raw.erp_px_cat_g1v2),
        "invalid_sales_dates": checks.invalid_sales_dates(raw),
        "orphan_fact_keys": checks.orphan_fact_keys(star.sales, star.dim_products, star.dim_customers),
        "conform_violations": checks.conform_violations(raw),
    }
    return checks.scorecard(results)


def sales_at_cost_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with cost and margin at the product version of their day."""
    raw = _raw(spark, source_dir)
    return reports.sales_at_cost_in_force(silver.silver_sales(raw.crm_sales_details), silver.silver_products(raw.crm_prd_info))
