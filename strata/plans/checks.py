"""Data-quality checks of the sales warehouse.

Every check returns the offending rows, keys or values, so an empty result
passes.  A check over many columns scans each table once and filters it before
its single shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.codes import decode, standardize
from strata.functions.dates import int_to_date
from strata.functions.keys import match_key
from strata.operators.model import unmatched_keys, validity_end
from strata.operators.quality import (
    date_order_violations,
    dates_out_of_range,
    distinct_values,
    key_violations,
    long_values,
    measure_violations,
    null_or_negative,
    repeated_rows,
    rows_for_keys,
    rule_preview,
    string_columns,
    untrimmed_rows,
)
from strata.plans.raw import RawTables
from strata.plans.schemas import (
    COUNTRY,
    DEFAULT_AS_OF,
    ERP_GENDER,
    ERP_UNKNOWN,
    OLDEST_PLAUSIBLE_BIRTHDATE,
    TEXT_WIDTH,
)
from strata.sources.store import union_all

# Code columns reviewed for standardisation, per raw table.
CODE_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "maintenance"],
}

SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def customer_id_violations(raw: RawTables) -> DataFrame:
    """Customer ids held by several raw rows, and the NULL id if any."""
    return key_violations(raw.crm_cust_info, ["cst_id"])


def product_id_violations(raw: RawTables) -> DataFrame:
    """Product version ids held by several raw rows, and the NULL id if any."""
    return key_violations(raw.crm_prd_info, ["prd_id"])


def erp_key_fanout(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Normalised ERP customer numbers that would multiply dimension rows.

    ``demographics`` and ``locations`` are the clean ERP tables.  A number
    held by several rows of one source, or a NULL number, is listed with its
    row count.
    """
    parts = [
        df.select(F.lit(name).alias("source"), match_key("cid").alias("cid"))
        for name, df in (("erp_cust_az12", demographics), ("erp_loc_a101", locations))
    ]
    return key_violations(union_all(parts), ["source", "cid"])


def code_value_inventory(raw: RawTables) -> DataFrame:
    """Every distinct raw value of every code column, NULL included, with counts."""
    return union_all(
        [distinct_values(raw.get(t), cols, table_name=t) for t, cols in CODE_COLUMNS.items()]
    )


def trial_gender(v):
    """The trial gender mapping shown beside the loaded one.

    ``M``/``F`` (any case, trailing spaces ignored) become Male/Female, a
    value of only spaces becomes NULL, anything else passes through as is.
    """
    k = match_key(v)
    return (
        F.when(k == F.lit("M"), F.lit("Male"))
        .when(k == F.lit("F"), F.lit("Female"))
        .when(F.trim(v) == F.lit(""), F.lit(None).cast("string"))
        .otherwise(v)
    )


def gender_rule_preview(raw: RawTables) -> DataFrame:
    """Distinct raw ERP gender values with the trial and the loaded mapping."""
    return rule_preview(
        raw.erp_cust_az12,
        "gen",
        {"gen_preview": trial_gender, "gen_loaded": lambda v: decode(v, ERP_GENDER, ERP_UNKNOWN)},
        "gen_raw",
    )


def country_rule_preview(raw: RawTables) -> DataFrame:
    """Distinct raw country values with the standardised value the clean load gives."""
    return rule_preview(
        raw.erp_loc_a101,
        "cntry",
        {"cntry_clean": lambda v: standardize(v, COUNTRY, ERP_UNKNOWN)},
        "cntry_raw",
    )


def untrimmed_text(raw: RawTables, trailing: bool = True) -> DataFrame:
    """Text values with outer spaces in any string column of the six feeds."""
    return union_all(
        [untrimmed_rows(df, string_columns(df), trailing, table_name=t) for t, df in raw.items()]
    )


def conform_violations(raw: RawTables, width: int = TEXT_WIDTH) -> DataFrame:
    """Text values longer than the declared column width, in characters."""
    parts = [long_values(df, string_columns(df), width, table_name=t) for t, df in raw.items()]
    return union_all(parts).select("table_name", "column_name", "value", "length", "row_count")


def bad_product_costs(raw: RawTables) -> DataFrame:
    """Raw product versions whose cost is missing or negative."""
    return null_or_negative(raw.crm_prd_info, ["prd_cost"])


def product_date_order_violations(raw: RawTables) -> DataFrame:
    """Raw product versions whose stated end precedes their start."""
    return date_order_violations(raw.crm_prd_info, "prd_start_dt", "prd_end_dt")


def sales_measure_violations(raw: RawTables) -> DataFrame:
    """Distinct inconsistent measure triples with the repairs the clean load applies."""
    return measure_violations(raw.crm_sales_details, "sls_sales", "sls_quantity", "sls_price")


def birthdate_out_of_range(
    raw: RawTables,
    as_of: dt.date = DEFAULT_AS_OF,
    oldest: dt.date = OLDEST_PLAUSIBLE_BIRTHDATE,
) -> DataFrame:
    """Distinct raw birth dates before ``oldest`` or after ``as_of``."""
    return dates_out_of_range(raw.erp_cust_az12, "bdate", oldest, as_of)


def unused_categories(categories: DataFrame, products: DataFrame, null_aware: bool = False) -> DataFrame:
    """Category rows whose code no clean product uses.

    ``categories`` is the raw category feed, ``products`` the clean product
    table.  ``null_aware`` applies SQL ``NOT IN``: one NULL product category
    code empties the result.
    """
    return unmatched_keys(categories, products, ("id", "cat_id"), null_aware=null_aware)


def products_without_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean product category codes with no category row, with version and product counts."""
    orphans = unmatched_keys(products, categories, ("cat_id", "id"))
    return orphans.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.count_distinct("prd_key").alias("product_count"),
    )


def repeated_customer_ids(raw: RawTables) -> DataFrame:
    """The customer ids held by more than one raw row (one column, distributed)."""
    return (
        raw.crm_cust_info.where(F.col("cst_id").isNotNull())
        .groupBy("cst_id")
        .count()
        .where(F.col("count") > 1)
        .select("cst_id")
    )


def customer_rows_for_keys(raw: RawTables, ids: Iterable | DataFrame | None = None) -> DataFrame:
    """All raw customer rows for the given ids (default: every repeated id)."""
    keys = repeated_customer_ids(raw) if ids is None else ids
    return rows_for_keys(raw.crm_cust_info, "cst_id", keys)


def invalid_sales_dates(raw: RawTables) -> DataFrame:
    """Raw order lines with missing, malformed or impossible dates, or dates out of order.

    One row per (bad line, column) with problem ``invalid``; for lines whose
    three dates are valid, ``after_ship`` and ``after_due`` flag an order date
    later than the ship or due date.  Good lines are dropped in the scan, and
    nothing is shuffled.
    """
    # Valid dates are in order just when their integers are.
    order, ship, due = map(F.col, SALES_DATE_COLUMNS)
    invalid = {c: int_to_date(c).isNull() for c in SALES_DATE_COLUMNS}
    any_invalid = reduce(or_, invalid.values())
    bad_lines = raw.crm_sales_details.where((order > ship) | (order > due) | any_invalid)

    def problem(column: str, label: str, cond: Column) -> Column:
        return F.when(
            cond,
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).cast("int").alias("raw_value"),
                F.lit(label).alias("problem"),
            ),
        )

    problems = [problem(c, "invalid", invalid[c]) for c in SALES_DATE_COLUMNS]
    problems.append(problem("sls_order_dt", "after_ship", ~any_invalid & (order > ship)))
    problems.append(problem("sls_order_dt", "after_due", ~any_invalid & (order > due)))
    found = bad_lines.select(
        "sls_ord_num",
        "sls_prd_key",
        F.explode(F.filter(F.array(*problems), lambda x: x.isNotNull())).alias("p"),
    )
    return found.select("sls_ord_num", "sls_prd_key", "p.column_name", "p.raw_value", "p.problem")


def orphan_fact_keys(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Clean order lines whose product or customer has no dimension row, by failing business key.

    Lines are counted by key first, so a frequent or NULL key is one row in the
    join, and a key that repeats in a dimension counts no line twice.
    """

    def unmatched(kind: str, column: str, key, known: DataFrame) -> DataFrame:
        counted = sales.groupBy(F.col(column).alias("business_key")).agg(F.count(F.lit(1)).alias("line_count"))
        missing = counted.join(known, key == known["known_key"], "left_anti")
        return missing.select(F.lit(kind).alias("key_type"), F.col("business_key").cast("string"), "line_count")

    products = dim_products.select(match_key("product_number").alias("known_key"))
    customers = dim_customers.select(F.col("customer_id").alias("known_key"))
    return unmatched("product", "sls_prd_key", match_key("business_key"), products).unionByName(
        unmatched("customer", "sls_cust_id", F.col("business_key"), customers)
    )


def dimension_key_checks(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Surrogate-key ranges and repeated business keys of both dimensions."""

    def one(df: DataFrame, name: str, key: str, business) -> DataFrame:
        per_business = df.groupBy(business.alias("__b")).agg(F.count(F.lit(1)).alias("__n"))
        repeated = per_business.where(F.col("__b").isNotNull() & (F.col("__n") > 1)).agg(
            F.count(F.lit(1)).alias("repeated_business_keys")
        )
        stats = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        return stats.crossJoin(repeated).select(
            F.lit(name).alias("dimension"),
            "row_count",
            F.col("min_key").cast("bigint"),
            F.col("max_key").cast("bigint"),
            "distinct_keys",
            "repeated_business_keys",
        )

    return one(dim_customers, "dim_customers", "customer_key", F.col("customer_id")).unionByName(
        one(dim_products, "dim_products", "product_key", match_key("product_number"))
    )


def discontinued_products_made_current(raw_products: DataFrame) -> DataFrame:
    """Products current after end dates are rebuilt although their source row was closed.

    Computed in the same window pass as the clean product table, so each
    clean row is compared with the raw row it came from.
    """
    tie = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    versioned = validity_end(raw_products, [match_key("prd_key")], "prd_start_dt", "__end", tie)
    return versioned.where(F.col("__end").isNull() & F.col("prd_end_dt").isNotNull()).select(
        "prd_id",
        F.substr(F.col("prd_key"), F.lit(7)).alias("prd_key"),
        "prd_start_dt",
        F.col("prd_end_dt").alias("source_end_dt"),
    )


#: Checks whose results are compared before and after cleaning; codes are only standard after it.
COMPARED = [
    "customer_id_repeats",
    "untrimmed_names",
    "bad_costs",
    "end_before_start",
    "measure_mismatch",
    "future_birthdates",
    "old_birthdates",
    "untrimmed_categories",
]


def row_checks(
    as_of: dt.date = DEFAULT_AS_OF, oldest: dt.date = OLDEST_PLAUSIBLE_BIRTHDATE
) -> dict[str, dict[str, Column]]:
    """For each feed's raw and clean table, the conditions of rows that fail a check."""
    padded = lambda *columns: reduce(or_, [F.coalesce(F.col(c) != F.trim(c), F.lit(False)) for c in columns])
    amount, quantity, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    measured = (amount > 0) & (quantity > 0) & (price > 0) & (amount == quantity.cast("bigint") * price)
    return {
        "crm_cust_info": {"untrimmed_names": padded("cst_firstname", "cst_lastname")},
        "crm_prd_info": {
            "bad_costs": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "end_before_start": F.col("prd_end_dt") < F.col("prd_start_dt"),
        },
        "crm_sales_details": {"measure_mismatch": ~F.coalesce(measured, F.lit(False))},
        "erp_cust_az12": {
            "future_birthdates": F.col("bdate") > F.lit(as_of).cast("date"),
            "old_birthdates": F.col("bdate") < F.lit(oldest).cast("date"),
            "unknown_gender": F.col("gen") == F.lit(ERP_UNKNOWN),
        },
        "erp_loc_a101": {"unknown_country": F.col("cntry") == F.lit(ERP_UNKNOWN)},
        "erp_px_cat_g1v2": {"untrimmed_categories": padded("cat", "subcat", "maintenance")},
    }


def repeated_ids(customers: DataFrame) -> int:
    """How many customer rows have no id or one that another row has."""
    rows = customers.groupBy("cst_id").agg(F.count("*").alias("rows"))
    bad = rows.where(F.col("cst_id").isNull() | (F.col("rows") > 1))
    return bad.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]


def scorecard(results: dict[str, DataFrame]) -> DataFrame:
    """One row per named check with its result row count and pass flag.

    Each check contributes a one-row count; the counts are unioned, so the
    checks run as independent jobs of one plan.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("result_rows")).select(
            F.lit(name).alias("check_name"), "result_rows"
        )
        for name, df in results.items()
    ]
    return union_all(parts).withColumn("passed", F.col("result_rows") == 0)


def repeated_raw_rows(raw: RawTables) -> DataFrame:
    """Whole-row duplication per raw feed table."""
    return union_all([repeated_rows(df, t) for t, df in raw.items()])
