"""Silver: the six cleansed tables, each one lazy chain over its bronze table.

Only products need a shuffle (the window that rebuilds validity end dates); every other chain is
a narrow projection or filter that runs in the scan's stage.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gearhouse.operators import cleanse as T
from gearhouse.session import DEFAULT_AS_OF
from gearhouse.sources.extracts import Extracts

CUSTOMER_COLUMNS = (
    "cust_id", "cust_key", "cust_firstname", "cust_lastname",
    "cust_maritalstatus", "cust_gender", "cust_createdate",
)
PRODUCT_COLUMNS = (
    "prd_id", "prd_key", "cat_id", "prd_key2", "prd_nm", "prd_cost",
    "prd_line", "prd_startdate", "new_enddate",
)
SALES_COLUMNS = (
    "sls_ordnum", "sls_prdkey", "sls_custid", "sls_orderdate", "sls_shipdate",
    "sls_duedate", "sls_sales", "sls_quantity", "sls_price", "extract_time",
)


def silver_customers(customers: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender; every row kept."""
    out = T.trim_columns(customers, ["cust_firstname", "cust_lastname"])
    out = T.decode_gender(out)
    out = T.decode_marital_status(out)
    return out.select(*CUSTOMER_COLUMNS)


def silver_customers_deduped(customers: DataFrame) -> DataFrame:
    """One row per customer id: the most recently created record wins."""
    return T.latest_per_key(silver_customers(customers), "cust_id", "cust_createdate").select(
        *CUSTOMER_COLUMNS
    )


def silver_products(products: DataFrame) -> DataFrame:
    """Split the key, fill costs, decode lines and rebuild validity end dates."""
    out = T.derive_category_id(products)
    out = T.derive_product_number(out)
    out = T.fill_missing(out, "prd_cost", 0)
    out = T.decode_product_line(out)
    out = out.drop("prd_enddate")
    out = T.rebuild_end_dates(
        out, ties=["prd_id", "prd_nm", "prd_cost", "prd_line", "cat_id", "prd_key2"]
    )
    return out.select(*PRODUCT_COLUMNS)


def sales_dated(sales: DataFrame) -> DataFrame:
    """The order-date steps: zero codes to NULL, short codes removed, codes to dates."""
    out = T.zero_to_null(sales, "sls_orderdate")
    out = T.drop_short_date_codes(out, "sls_orderdate")
    return T.date_code_column_to_date(out, "sls_orderdate")


def repair_measures(sales: DataFrame, price_repair: str = "multiply") -> DataFrame:
    """Amount first, then price from the repaired amount, then the sign of the price.

    The three steps are successive projections: each reads the previous one's result.
    """
    out = T.repair_sales_amount(sales)
    out = T.repair_unit_price(out, method=price_repair)
    return T.absolute_value(out, "sls_price")


def silver_sales(sales: DataFrame, price_repair: str = "multiply") -> DataFrame:
    """Fix order dates, drop short codes and repair amounts and prices in the source's order."""
    return repair_measures(sales_dated(sales), price_repair).select(*SALES_COLUMNS)


def silver_demographics(demographics: DataFrame, as_of: _dt.date = DEFAULT_AS_OF):
    """Strip the ``NAS`` marker from customer ids and drop future birth dates."""
    out = T.strip_marker(demographics, "cid", "NAS")
    return T.drop_future_dates(out, "bdate", as_of).select("cid", "bdate", "gen")


def location_stages(locations: DataFrame) -> list[DataFrame]:
    """The location table after each country step: raw, USA codes, blanks dropped, Germany."""
    stage2 = T.standardize_usa(locations)
    stage3 = T.drop_blank(stage2, "country")
    stage4 = T.standardize_germany(stage3)
    return [locations, stage2, stage3, stage4]


def silver_locations(locations: DataFrame) -> DataFrame:
    """Remove hyphens from ids, standardise US and German codes, drop blank countries."""
    stripped = T.strip_marker(locations, "cid", "-")
    return location_stages(stripped)[-1].select("cid", "country")


def silver_categories(categories: DataFrame) -> DataFrame:
    return categories.select("id", "cat", "subcat", "maintenance")


@dataclass(frozen=True)
class Silver:
    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "silver_customers": self.customers,
            "silver_products": self.products,
            "silver_sales": self.sales,
            "silver_demographics": self.demographics,
            "silver_locations": self.locations,
            "silver_categories": self.categories,
        }


def build_silver(bronze: Extracts, as_of: _dt.date = DEFAULT_AS_OF,
                 dedupe_customers: bool = False, price_repair: str = "multiply") -> Silver:
    """All six silver chains over typed bronze tables (lazy; nothing runs here)."""
    customers = (silver_customers_deduped if dedupe_customers else silver_customers)(
        bronze.customers
    )
    return Silver(
        customers=customers,
        products=silver_products(bronze.products),
        sales=silver_sales(bronze.sales, price_repair),
        demographics=silver_demographics(bronze.demographics, as_of),
        locations=silver_locations(bronze.locations),
        categories=silver_categories(bronze.categories),
    )
