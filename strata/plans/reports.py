"""Sales reports over the star schema.

Each report takes the fact (with any dimension attributes it groups by carried
along, see :meth:`strata.plans.gold.Star.fact`) and returns an aggregated
DataFrame.  Attributes that only describe a key are joined to the aggregated
rows: text in an aggregation is sorted instead of hashed, and would pass
through every shuffle once for each order line.  Aggregations are partial-then-final, so a hot product or customer
is pre-aggregated in every map task before the shuffle.  Windows run only on
already aggregated rows (per month, per year, per customer), never over raw
order lines of a whole group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import match_key
from strata.operators.model import in_force, latest_per_key, prefix_sum
from strata.plans import silver
from strata.plans.schemas import CRM_SALES_DETAILS, DEFAULT_AS_OF
from strata.session import shared_dir


def _month(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def months_between(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start``'s month to ``end``'s month."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def whole_years(born: Column, on: Column) -> Column:
    """Completed years from ``born`` to ``on`` (age), NULL if either is NULL."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _as_of(as_of: dt.date | str) -> Column:
    return F.lit(as_of).cast("date")


def sales_by_country_category(fact: DataFrame) -> DataFrame:
    """Sales amount, units and distinct orders by customer country and product category.

    ``fact`` carries ``country`` and ``category``.
    """
    return fact.groupBy("country", "category").agg(
        F.sum("sales_amount").cast("bigint").alias("sales_amount"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count_distinct("order_number").alias("order_count"),
    )


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Amount, units, distinct customers and orders per calendar month."""
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(_month("order_date").alias("order_month"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.count_distinct("order_number").alias("total_orders"),
        )
    )


def running_total_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total and a running mean of monthly average price."""
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(_month("order_date").alias("order_month"))
        .agg(_sum0("sales_amount").alias("total_sales"), F.avg("price").alias("avg_price"))
    )
    # One row per month: this window orders a few hundred rows at most.
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "order_month",
        "total_sales",
        F.sum("total_sales").over(upto).cast("bigint").alias("running_total_sales"),
        "avg_price",
        F.avg("avg_price").over(upto).alias("moving_avg_price"),
    )


def _described(per_key: DataFrame, dimension: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add a dimension's columns to rows that have its surrogate key."""
    return per_key.join(dimension.select(key, *columns), key)


def product_yearly_performance(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Yearly sales per product against its average year and its previous year."""
    yearly = (
        fact.where(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "product_key")
        .agg(_sum0("sales_amount").alias("current_sales"))
    )
    per_product = Window.partitionBy("product_key")
    by_year = per_product.orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    py = F.when(prev_year == F.col("order_year") - 1, F.lag("current_sales").over(by_year))
    out = yearly.select(
        "order_year",
        "product_key",
        "current_sales",
        F.avg("current_sales").over(per_product).alias("avg_sales"),
        py.cast("bigint").alias("py_sales"),
    )
    diff = F.col("current_sales") - F.col("avg_sales")
    return _described(out, dim_products, "product_key", ["product_name"]).select(
        "order_year",
        "product_key",
        "product_name",
        "current_sales",
        "avg_sales",
        diff.alias("diff_from_avg"),
        F.when(diff > 0, "Above Avg").when(diff < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        "py_sales",
        (F.col("current_sales") - F.col("py_sales")).alias("diff_from_py"),
    )


def category_share_of_sales(fact: DataFrame) -> DataFrame:
    """Each category's sales and its percentage of all sales (``fact`` carries ``category``)."""
    per_cat = fact.groupBy("category").agg(_sum0("sales_amount").alias("total_sales"))
    # One row per category: the grand total window covers a handful of rows.
    grand = F.sum("total_sales").over(Window.partitionBy())
    pct = F.when(grand != 0, F.col("total_sales") * 100.0 / grand)
    return per_cat.select("category", "total_sales", pct.cast("double").alias("percent_of_total"))


def product_cost_segments(dim_products: DataFrame) -> DataFrame:
    """Number of current products per cost band."""
    c = F.col("product_cost")
    band = F.when(c < 100, "Below 100").when(c < 500, "100-500").when(c < 1000, "500-1000")
    band = band.when(c >= 1000, "Above 1000")
    return dim_products.groupBy(band.alias("cost_range")).agg(F.count(F.lit(1)).alias("product_count"))


def _customer_history(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def _segment(lifespan: Column, spend: Column, min_months: int, vip_spend: int) -> Column:
    return (
        F.when((lifespan >= min_months) & (spend > vip_spend), "VIP")
        .when(lifespan >= min_months, "Regular")
        .otherwise("New")
    )


def customer_segments(fact: DataFrame, min_months: int = 12, vip_spend: int = 5000) -> DataFrame:
    """Count customers per segment (VIP, Regular, New) by history length and spend."""
    per = _customer_history(fact).groupBy("customer_key").agg(
        _sum0("sales_amount").alias("total_spend"),
        months_between(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    seg = _segment(F.col("lifespan"), F.col("total_spend"), min_months, vip_spend)
    return per.groupBy(seg.alias("customer_segment")).agg(F.count(F.lit(1)).alias("customer_count"))


def customer_report(
    fact: DataFrame,
    dim_customers: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    min_months: int = 12,
    vip_spend: int = 5000,
) -> DataFrame:
    """One row per buying customer with identity, age, segment and purchase measures."""
    on = _as_of(as_of)
    per = _customer_history(fact).groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_orders"),
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("total_quantity"),
        F.count_distinct("product_key").alias("total_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    lifespan = months_between(F.col("first_order_date"), F.col("last_order_date"))
    sales = F.col("total_sales")
    identity = ["customer_number", "first_name", "last_name", "birth_date"]
    return _described(per, dim_customers, "customer_key", identity).select(
        "customer_key",
        "customer_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        whole_years(F.col("birth_date"), on).alias("age"),
        _segment(lifespan, sales, min_months, vip_spend).alias("customer_segment"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "last_order_date",
        lifespan.alias("lifespan"),
        months_between(F.col("last_order_date"), on).alias("recency"),
        F.when(F.col("total_orders") == 0, F.lit(0.0))
        .otherwise(sales / F.col("total_orders"))
        .cast("double")
        .alias("avg_order_value"),
        F.when(lifespan == 0, sales).otherwise(sales / lifespan).cast("double").alias("avg_monthly_spend"),
    )


def product_report(
    fact: DataFrame,
    dim_products: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    high: int = 50000,
    mid: int = 10000,
) -> DataFrame:
    """One row per sold product with attributes, performance band and sales measures."""
    on = _as_of(as_of)
    lines = fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    q = F.col("quantity")
    per = lines.groupBy("product_key").agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.avg(F.when(q != 0, F.col("sales_amount") / q)).alias("avg_selling_price"),
    )
    lifespan = months_between(F.col("first_sale_date"), F.col("last_sale_date"))
    sales = F.col("total_sales")
    segment = (
        F.when(sales > high, "High-Performer").when(sales >= mid, "Mid-Range").otherwise("Low-Performer")
    )
    attributes = ["product_name", "category", "sub_category", "product_cost"]
    return _described(per, dim_products, "product_key", attributes).select(
        "product_key",
        "product_name",
        "category",
        "sub_category",
        "product_cost",
        segment.alias("product_segment"),
        "total_orders",
        "total_customers",
        "total_sales",
        "total_quantity",
        "last_sale_date",
        lifespan.alias("lifespan"),
        months_between(F.col("last_sale_date"), on).alias("recency"),
        F.col("avg_selling_price").cast("double"),
        F.when(F.col("total_orders") > 0, sales / F.col("total_orders"))
        .cast("double")
        .alias("avg_order_revenue"),
        F.when(lifespan == 0, sales).otherwise(sales / lifespan).cast("double").alias("avg_monthly_revenue"),
    )


def _top(per_key: DataFrame, dimension: DataFrame, key: str, n: int, described: list[str], measures: list[str]) -> DataFrame:
    """The ``n`` best rows by total_sales desc, key asc, numbered 1..n.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of the
    partial tops, so only ``n`` rows per task ever leave the executors.
    """
    top = per_key.orderBy(F.col("total_sales").desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc(), F.col(key).asc()))
    return _described(top, dimension, key, described).select(rank.cast("int").alias("sales_rank"), key, *described, *measures)


def top_products_by_revenue(fact: DataFrame, dim_products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest sales."""
    per = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(_sum0("sales_amount").alias("total_sales"))
    )
    return _top(per, dim_products, "product_key", n, ["product_name"], ["total_sales"])


def top_customers_by_revenue(fact: DataFrame, dim_customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest sales, with order counts."""
    per = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(_sum0("sales_amount").alias("total_sales"), F.count_distinct("order_number").alias("total_orders"))
    )
    names = ["customer_id", "first_name", "last_name"]
    return _top(per, dim_customers, "customer_key", n, names, ["total_sales", "total_orders"])


def yearly_sales_by_country(fact: DataFrame) -> DataFrame:
    """Sales per country and year with growth over the previous year (``fact`` carries ``country``)."""
    yearly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("country", F.year("order_date").alias("order_year"))
        .agg(_sum0("sales_amount").alias("total_sales"), F.count_distinct("order_number").alias("total_orders"))
    )
    w = Window.partitionBy("country").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("total_sales").over(w))
    growth = F.when(prev != 0, (F.col("total_sales") - prev) * 100.0 / prev)
    return yearly.select("country", "order_year", "total_sales", "total_orders", growth.cast("double").alias("growth_pct"))


def age_group(age: Column) -> Column:
    """Age band label; 'Unknown' when the age is unknown."""
    return (
        F.when(age.isNull(), "Unknown")
        .when(age < 20, "Under 20")
        .when(age < 30, "20-29")
        .when(age < 40, "30-39")
        .when(age < 50, "40-49")
        .when(age < 60, "50-59")
        .otherwise("60 and above")
    )


def sales_by_age_group(fact: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Sales and buying customers per age band at ``as_of`` (``fact`` carries ``birth_date``)."""
    grp = age_group(whole_years(F.col("birth_date"), _as_of(as_of)))
    return fact.groupBy(grp.alias("age_group")).agg(
        _sum0("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def sales_by_gender_marital(fact: DataFrame) -> DataFrame:
    """Sales per gender and marital status (``fact`` carries both)."""
    return fact.groupBy("gender", "marital_status").agg(
        _sum0("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Days from order to shipment per order month, over the clean sales lines."""
    lead = F.datediff("sls_ship_dt", "sls_order_dt")
    return (
        sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
        .groupBy(_month("sls_order_dt").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.avg(lead).alias("avg_lead_days"),
            F.min(lead).cast("int").alias("min_lead_days"),
            F.max(lead).cast("int").alias("max_lead_days"),
            F.count(F.when(lead < 0, True)).alias("negative_lines"),
        )
    )


def late_shipments(sales: DataFrame) -> DataFrame:
    """Share of dated lines shipped after their due date, per order year."""
    dated = F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull()
    per = (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.year("sls_order_dt").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count(F.when(dated, True)).alias("dated_lines"),
            F.count(F.when(dated & (F.col("sls_ship_dt") > F.col("sls_due_dt")), True)).alias("late_lines"),
        )
    )
    share = F.when(F.col("dated_lines") > 0, F.col("late_lines") / F.col("dated_lines"))
    return per.withColumn("late_share", share.cast("double"))


def _first_orders(fact: DataFrame) -> DataFrame:
    return _customer_history(fact).groupBy("customer_key").agg(F.min("order_date").alias("first_order"))


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    """Customers whose first order falls in each month."""
    return (
        _first_orders(fact)
        .groupBy(_month("first_order").alias("first_order_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per first-order-month cohort and months since."""
    active = _customer_history(fact).select("customer_key", _month("order_date").alias("m")).distinct()
    # At most one row per customer and month, so this window is bounded by
    # the number of months in the history.
    cohort = F.min("m").over(Window.partitionBy("customer_key"))
    tagged = active.select(
        cohort.alias("cohort_month"), months_between(cohort, F.col("m")).alias("months_since")
    )
    cells = tagged.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.select(
        "cohort_month",
        "months_since",
        "active_customers",
        size.cast("bigint").alias("cohort_size"),
        (F.col("active_customers") / size).cast("double").alias("retention"),
    )


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Share of customers with two or more orders, by year of first order."""
    per = (
        _customer_history(fact)
        .where(F.col("order_number").isNotNull())
        .groupBy("customer_key")
        .agg(F.year(F.min("order_date")).alias("first_year"), F.count_distinct("order_number").alias("orders"))
    )
    out = per.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("orders") >= 2, True)).alias("repeat_customers"),
    )
    return out.withColumn("repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))


def product_pairs_in_orders(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    Apriori pruning: a pair can reach the threshold only if both products do,
    so only frequent products are paired (matched by a semi join).  Orders are
    reduced to distinct (order, product) first, so repeated lines count once.
    """
    items = (
        fact.where(F.col("order_number").isNotNull() & F.col("product_key").isNotNull())
        .select("order_number", "product_key")
        .distinct()
    )
    frequent = (
        items.groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_orders)
        .select("product_key")
    )
    kept = items.join(frequent, "product_key", "left_semi")
    a = kept.select(F.col("order_number").alias("o"), F.col("product_key").alias("product_a"))
    b = kept.select(F.col("order_number").alias("o2"), F.col("product_key").alias("product_b"))
    pairs = a.join(b, (F.col("o") == F.col("o2")) & (F.col("product_a") < F.col("product_b")))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= min_orders)
    )


def customers_without_orders(dim_customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Dimension customers whose id appears on no clean sales line."""
    buyers = sales.select(F.col("sls_cust_id").alias("__id")).where(F.col("__id").isNotNull())
    return dim_customers.join(buyers, F.col("customer_id") == F.col("__id"), "left_anti").select(
        "customer_key", "customer_id", "customer_number", "country"
    )


def products_without_sales(dim_products: DataFrame, sales: DataFrame) -> DataFrame:
    """Current products whose number appears on no clean sales line."""
    sold = sales.select(match_key("sls_prd_key").alias("__k")).where(F.col("__k").isNotNull())
    return (
        dim_products.withColumn("__pk", match_key("product_number"))
        .join(sold, F.col("__pk") == F.col("__k"), "left_anti")
        .select("product_key", "product_number", "product_name", "category")
    )


def customers_sharing_identity(dim_customers: DataFrame) -> DataFrame:
    """Identities (normalised names and birth date) held by two or more customer ids."""
    known = dim_customers.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("birth_date").isNotNull()
    )
    ids = known.select(
        F.upper(F.trim("first_name")).alias("first_name_norm"),
        F.upper(F.trim("last_name")).alias("last_name_norm"),
        "birth_date",
        "customer_id",
    ).distinct()
    return (
        ids.groupBy("first_name_norm", "last_name_norm", "birth_date")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("customer_count") >= 2)
    )


def gross_margin_by_category(fact: DataFrame) -> DataFrame:
    """Sales, cost of goods and margin per category and order year.

    ``fact`` carries ``category`` and ``product_cost`` (the current cost).
    """
    cost = F.col("quantity").cast("bigint") * F.col("product_cost").cast("bigint")
    per = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("category", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").cast("bigint").alias("total_sales"), F.sum(cost).cast("bigint").alias("total_cost"))
    )
    margin = F.col("total_sales") - F.col("total_cost")
    pct = F.when(margin.isNotNull() & (F.col("total_sales") != 0), margin * 100.0 / F.col("total_sales"))
    return per.select(
        "category", "order_year", "total_sales", "total_cost", margin.alias("gross_margin"),
        pct.cast("double").alias("margin_pct"),
    )


def purchase_intervals(fact: DataFrame) -> DataFrame:
    """Distinct order days per customer with the mean and longest gap between them."""
    days = _customer_history(fact).select("customer_key", "order_date").distinct()
    # One row per customer and day: the window is bounded by the calendar.
    gap = F.datediff(
        F.col("order_date"),
        F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date")),
    )
    return (
        days.withColumn("gap", gap)
        .groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("order_days"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.avg("gap").alias("avg_gap_days"),
            F.max("gap").cast("int").alias("max_gap_days"),
        )
    )


def lapsed_customers(
    fact: DataFrame, dim_customers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, lapse_days: int = 365
) -> DataFrame:
    """Customers whose latest order is more than ``lapse_days`` before ``as_of``."""
    per = _customer_history(fact).groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("total_orders"),
        _sum0("sales_amount").alias("total_sales"),
    )
    since = F.datediff(_as_of(as_of), F.col("last_order_date"))
    lapsed = per.withColumn("days_since", since.cast("int")).where(F.col("days_since") > lapse_days)
    return _described(lapsed, dim_customers, "customer_key", ["customer_id", "country"]).select(
        "customer_key", "customer_id", "country", "last_order_date", "days_since", "total_orders", "total_sales"
    )


def basket_size_by_month(fact: DataFrame) -> DataFrame:
    """Average lines, units and value per order, by month of the order."""
    orders = (
        fact.where(F.col("order_number").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("order_number")
        .agg(
            _month(F.min("order_date")).alias("order_month"),
            F.count(F.lit(1)).alias("lines"),
            _sum0("quantity").alias("units"),
            _sum0("sales_amount").alias("value"),
        )
    )
    per = orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("value").alias("value"),
    )
    n = F.col("orders")
    return per.select(
        "order_month", "orders", "lines",
        (F.col("lines") / n).cast("double").alias("avg_lines_per_order"),
        (F.col("units") / n).cast("double").alias("avg_units_per_order"),
        (F.col("value") / n).cast("double").alias("avg_order_value"),
    )


def product_cost_history(products: DataFrame) -> DataFrame:
    """Each version's cost beside the previous version's cost, per product.

    ``products`` is the clean product table; its load stamp is ignored.
    """
    rows = products.drop("dwh_create_date").distinct().where(F.col("prd_key").isNotNull())
    order = [
        F.col(c).asc_nulls_first()
        for c in ["prd_start_dt", "prd_id", "prd_cost", "cat_id", "prd_key", "prd_nm", "prd_line", "prd_end_dt"]
    ]
    w = Window.partitionBy(match_key("prd_key")).orderBy(*order)
    prev = F.lag("prd_cost").over(w)
    return rows.select(
        "prd_key",
        "prd_id",
        "prd_start_dt",
        "prd_cost",
        F.row_number().over(w).cast("int").alias("version_no"),
        prev.cast("int").alias("prev_cost"),
        (F.col("prd_cost") - prev).cast("int").alias("cost_change"),
    )


def rank_scores(
    df: DataFrame, value: str, out: str, buckets: int = 5, larger_is_lower: bool = False
) -> DataFrame:
    """Add ``out`` = 1 + floor(buckets x (rows with a strictly smaller value) / N).

    With ``larger_is_lower`` rows with a strictly *larger* value are counted
    instead.  Ties share a score.  Rows are first counted per distinct value;
    the count of rows below each value is a distributed prefix sum over that
    table, which is then joined back on the value.
    """
    v = F.col(value)
    key = (-v) if larger_is_lower else v
    counts = df.groupBy(key.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    below = prefix_sum(counts, ["__v"], "__n", "__below", total_out="__total")
    scored = below.select(
        "__v",
        (F.lit(1) + F.floor(F.lit(buckets) * F.col("__below") / F.col("__total"))).cast("int").alias(out),
    )
    return df.withColumn("__v", key).join(scored, "__v").drop("__v")


def rfm_scores(fact: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 rank scores.

    The table of customers is written once, as every ranking reads it again.
    """
    shared_dir(fact.sparkSession)
    per = _customer_history(fact).groupBy("customer_key").agg(
        F.datediff(_as_of(as_of), F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        _sum0("sales_amount").alias("monetary"),
    )
    per = per.checkpoint(eager=True)
    scored = rank_scores(per, "recency_days", "r_score", larger_is_lower=True)
    scored = rank_scores(scored, "frequency", "f_score")
    scored = rank_scores(scored, "monetary", "m_score")
    return scored.select(
        "customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def approx_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per calendar month (HyperLogLog++).

    Each task keeps a fixed-size sketch per month, so memory does not grow
    with the number of customers; ``rsd`` is the relative standard error.
    """
    return (
        _customer_history(fact)
        .groupBy(_month("order_date").alias("order_month"))
        .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))
    )


ORDER_VALUE_PERCENTILES = (0.5, 0.9, 0.99)


def approx_order_value_percentiles(
    fact: DataFrame, percentiles=ORDER_VALUE_PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate order-value percentiles per year of the order's first line.

    Order values come from one aggregation per order number; the percentiles
    from a mergeable quantile summary per year whose rank error is at most
    1/``accuracy`` of the year's order count.
    """
    orders = (
        fact.where(F.col("order_number").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("order_number")
        .agg(F.min("order_date").alias("first_date"), _sum0("sales_amount").alias("order_value"))
    )
    ps = [float(p) for p in percentiles]
    per_year = orders.groupBy(F.year("first_date").alias("order_year")).agg(
        F.percentile_approx("order_value", ps, accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("percentile"), F.col("values").alias("order_value"))
    return per_year.select("order_year", F.inline(pairs)).select(
        F.col("order_year").cast("int"),
        F.col("percentile").cast("double"),
        F.col("order_value").cast("bigint"),
    )


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Product numbers carrying more than ``share`` of all order lines, with line counts.

    Line counts per normalised product number are partial-aggregated in every
    task, so a hot product is pre-counted before the shuffle; the grand total
    is a sum over the per-product rows.  Counts are exact, which satisfies any
    error bound.
    """
    per = (
        sales.select(match_key("sls_prd_key").alias("product_number"))
        .where(F.col("product_number").isNotNull())
        .groupBy("product_number")
        .agg(F.count(F.lit(1)).alias("est_lines"))
    )
    total = per.agg(F.sum("est_lines").alias("__t"))
    return (
        per.crossJoin(total)
        .where(F.col("est_lines") > F.lit(share) * F.col("__t"))
        .select("product_number", F.col("est_lines").cast("bigint"))
    )


def sales_at_cost_in_force(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each clean order line with the product version in force on its order date, and its cost and margin then.

    Lines without a product or date, or from before the first version, have none.
    """
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales")
    dated = in_force(lines, products, ("sls_prd_key", "prd_key"), "sls_order_dt", "prd_start_dt", ["prd_id", "prd_cost"])
    cost = F.col("sls_quantity").cast("bigint") * F.col("prd_cost")
    return dated.select(
        *lines.columns, "prd_id", "prd_start_dt", "prd_cost", cost.alias("line_cost"), (F.col("sls_sales") - cost).alias("margin")
    )


def revenue_restatements(loads: DataFrame) -> DataFrame:
    """Each order month's revenue as known on the first day of every month, and its change since the month before.

    ``loads`` are raw order lines as successive loads delivered them.  A line
    counts as its latest load before the reporting date gave it.  Every version
    of a line is added when it becomes known and taken off when the next one
    does, so lines are summed once and not anew for each reporting date.
    """
    known = F.add_months(F.trunc("load_ts", "month"), 1)
    line = ["sls_ord_num", "sls_line_num"]
    numbered = loads.where("sls_ord_num IS NOT NULL AND sls_line_num IS NOT NULL").withColumn("known", known)
    versions = latest_per_key(numbered, [*line, "known"], ["load_ts"], CRM_SALES_DETAILS.names[1:])
    replaced = F.lead("known").over(Window.partitionBy(*line).orderBy("known"))
    clean = silver.clean_sales_columns(versions, keep=["sls_line_num", "known"]).withColumn("replaced", replaced)
    amount = F.coalesce("sls_sales", F.lit(0))
    step = lambda day, sign: F.struct(
        F.col(day).alias("day"), F.lit(sign).cast("bigint").alias("lines"), (sign * amount).alias("amount")
    )
    steps = clean.select(_month("sls_order_dt").alias("order_month"), F.inline(F.array(step("known", 1), step("replaced", -1))))
    steps = steps.where("day IS NOT NULL").groupBy("order_month", "day").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    # From here on there is a row for each two months at most.
    dates = loads.agg(F.min(known).alias("first"), F.max(known).alias("last"))
    dates = dates.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("reported_at"))
    totals = dates.join(steps, F.col("day") <= F.col("reported_at")).groupBy("reported_at", "order_month")
    totals = totals.agg(F.sum("lines").alias("line_count"), F.sum("amount").alias("sales_amount"))
    before = F.lag("sales_amount", 1, 0).over(Window.partitionBy("order_month").orderBy("reported_at"))
    return totals.withColumn("restated_by", F.col("sales_amount") - before).where("line_count > 0")
