"""The star schema: customer and product dimensions and the sales fact.

Dimension rows get dense surrogate keys. The fact looks both keys up with left joins, so a sale
without a match keeps NULL keys and a sale matching several dimension rows is repeated once per
match, as the source's joins do.

Join strategy: the joins are plain equi-joins. Spark broadcasts a side only when its size, known
from the Parquet files it is read from (the category lookup, the staged dimensions), is under
the broadcast threshold, and otherwise sort-merges; adaptive execution then splits the
partitions of hot keys (the house account, the best-selling product) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.operators.keys import number_rows

CUSTOMER_DIMENSION_COLUMNS = (
    "customer_id", "customer_number", "firstname", "lastname", "gender",
    "country", "marital_status", "birthday_date",
)
PRODUCT_DIMENSION_COLUMNS = (
    "product_id", "product_number", "product_name", "category_id", "product_category",
    "product_subcategory", "maintenance", "product_cost", "product_line", "product_startdate",
)
FACT_COLUMNS = (
    "order_number", "customer_key", "product_key", "order_date", "ship_date",
    "due_date", "sales_amount", "quantity", "unit_price",
)

def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame):
    """Customers left-joined to demographics and locations on the customer number."""
    demo = demographics.select(F.col("cid").alias("__demo_cid"), F.col("bdate"))
    loc = locations.select(F.col("cid").alias("__loc_cid"), F.col("country"))
    joined = customers.join(demo, customers.cust_key == demo.__demo_cid, "left").join(
        loc, customers.cust_key == loc.__loc_cid, "left"
    )
    return joined.select(
        F.col("cust_id").alias("customer_id"),
        F.col("cust_key").alias("customer_number"),
        F.col("cust_firstname").alias("firstname"),
        F.col("cust_lastname").alias("lastname"),
        F.col("cust_gender").alias("gender"),
        F.col("country"),
        F.col("cust_maritalstatus").alias("marital_status"),
        F.col("bdate").alias("birthday_date"),
    )


def dimension_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame):
    """Customer dimension numbered by customer id, then the remaining columns."""
    rows = customer_rows(customers, demographics, locations)
    return number_rows(rows, CUSTOMER_DIMENSION_COLUMNS, "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no rebuilt end date) with their category."""
    current = products.filter(F.col("new_enddate").isNull())
    lookup = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance")
    joined = current.join(lookup, current.cat_id == lookup.__cat_id, "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key2").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("product_category"),
        F.col("subcat").alias("product_subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_startdate").alias("product_startdate"),
    )


def dimension_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered by start date, product number, then the remaining columns."""
    rows = product_rows(products, categories)
    order = ["product_startdate", "product_number"] + [
        c for c in PRODUCT_DIMENSION_COLUMNS if c not in ("product_startdate", "product_number")
    ]
    return number_rows(rows, order, "product_key").select(
        "product_key", *PRODUCT_DIMENSION_COLUMNS
    )


def _product_lookup(dim_products: DataFrame) -> DataFrame:
    return dim_products.select(
        F.trim("product_number").alias("__product_number"), "product_key"
    )


def _customer_lookup(dim_customers: DataFrame) -> DataFrame:
    return dim_customers.select(F.col("customer_id").alias("__customer_id"), "customer_key")


def fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame):
    """Sales lines with their product and customer surrogate keys."""
    lines = sales.withColumn("__product_number", F.trim("sls_prdkey"))
    with_product = lines.join(_product_lookup(dim_products), "__product_number", "left")
    customers = _customer_lookup(dim_customers)
    with_both = with_product.join(
        customers, with_product.sls_custid == customers.__customer_id, "left"
    )
    return with_both.select(
        F.col("sls_ordnum").alias("order_number"),
        "customer_key",
        "product_key",
        F.col("sls_orderdate").alias("order_date"),
        F.col("sls_shipdate").alias("ship_date"),
        F.col("sls_duedate").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("unit_price"),
    )


def fact_sales_as_of_version(sales: DataFrame, products: DataFrame, dim_customers: DataFrame,
                             version_columns: tuple[str, ...] = ()):
    """Sales lines linked to the product version valid on their order date, with that version's
    ``version_columns`` last.

    An equi-join on the product number with the validity interval as an extra condition: a
    product has few versions, so each line is compared with a handful of rows.
    """
    lines = sales.withColumn("__product_number", F.trim("sls_prdkey"))
    versions = products.select(
        F.col("prd_key2").alias("__version_number"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_startdate").alias("__valid_from"),
        F.col("new_enddate").alias("__valid_to"),
        *version_columns,
    )
    valid = (
        (lines.__product_number == versions.__version_number)
        & (versions.__valid_from <= lines.sls_orderdate)
        & (versions.__valid_to.isNull() | (lines.sls_orderdate <= versions.__valid_to))
    )
    with_version = lines.join(versions, valid, "left")
    customers = _customer_lookup(dim_customers)
    with_both = with_version.join(
        customers, with_version.sls_custid == customers.__customer_id, "left"
    )
    return with_both.select(
        F.col("sls_ordnum").alias("order_number"),
        "customer_key",
        "product_id",
        "product_cost",
        F.col("sls_orderdate").alias("order_date"),
        F.col("sls_shipdate").alias("ship_date"),
        F.col("sls_duedate").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("unit_price"),
        *version_columns,
    )


def orphan_sales_lines(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame):
    """Sales lines whose product or customer has no dimension row, listed once each.

    The dimension keys are reduced to distinct values first, so the lookups cannot multiply a
    line, and each match becomes a flag.
    """
    product_numbers = (
        dim_products.select(F.trim("product_number").alias("__product_number"))
        .filter(F.col("__product_number").isNotNull())
        .distinct()
        .withColumn("__has_product", F.lit(True))
    )
    customer_ids = (
        dim_customers.select(F.col("customer_id").alias("__customer_id"))
        .filter(F.col("__customer_id").isNotNull())
        .distinct()
        .withColumn("__has_customer", F.lit(True))
    )
    lines = sales.withColumn("__product_number", F.trim("sls_prdkey"))
    flagged = lines.join(product_numbers, "__product_number", "left").join(
        customer_ids, F.col("sls_custid") == F.col("__customer_id"), "left"
    )
    no_product = F.col("__has_product").isNull()
    no_customer = F.col("__has_customer").isNull()
    missing = (
        F.when(no_product & no_customer, "both")
        .when(no_product, "product")
        .when(no_customer, "customer")
    )
    return flagged.filter(no_product | no_customer).select(
        F.col("sls_ordnum").alias("order_number"), "sls_prdkey", "sls_custid",
        missing.alias("missing"),
    )
