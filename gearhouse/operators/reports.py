"""The customer and product reports and their dashboard summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.functions.dates import completed_months, completed_years, date_literal
from gearhouse.functions.numbers import rounded_ratio
from gearhouse.session import DEFAULT_AS_OF, written_once

# Upper bounds (inclusive) of the revenue bands of the product report.
LOW_PERFORMER_MAX = 1500
MID_PERFORMER_MAX = 3000


def age_group(age) -> F.Column:
    """Age bands of the customer report; 50 and unknown ages fall in ``Above 50``."""
    return (
        F.when(age < 20, "Under 20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .otherwise("Above 50")
    )


def customer_report(fact: DataFrame, dim_c: DataFrame, as_of: _dt.date = DEFAULT_AS_OF):
    """Per customer: age and band, orders, sales, quantity, products and average order value.

    Only dated lines count. The lines are aggregated per customer key before the customer
    details are joined, so the join sees one row per customer, however many lines a customer
    (such as the house account) has. The key is unique in the dimension, so grouping by key
    equals grouping by key, number, name and age. Unmatched lines form one NULL-key row.
    """
    per_key = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").alias("total_orders"),
            F.sum("sales_amount").cast("long").alias("total_sales"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            F.count_distinct("product_key").alias("total_products"),
        )
    )
    details = dim_c.select(
        "customer_key",
        "customer_number",
        F.concat("firstname", F.lit(" "), "lastname").alias("customer_name"),
        completed_years("birthday_date", date_literal(as_of)).alias("age"),
    )
    joined = per_key.join(details, "customer_key", "left")
    avg_value = (
        F.when(F.col("total_sales") == 0, F.lit(0.0))
        .otherwise(rounded_ratio(F.col("total_sales"), F.col("total_orders"), 4))
    )
    return joined.select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        age_group(F.col("age")).alias("age_group"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        avg_value.alias("avg_order_value"),
    )


def revenue(sales_amount, quantity) -> F.Column:
    """The report's revenue: 0 for a zero amount, else amount times quantity."""
    return F.when(sales_amount == 0, F.lit(0).cast("long")).otherwise(
        sales_amount.cast("long") * quantity
    )


def revenue_group(rev) -> F.Column:
    return (
        F.when(rev.between(0, LOW_PERFORMER_MAX), "Low Performers")
        .when(rev.between(LOW_PERFORMER_MAX + 1, MID_PERFORMER_MAX), "Mid Performers")
        .when(rev > MID_PERFORMER_MAX, "High Performers")
    )


def product_report(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    """One row per fact line with its product, revenue and performance band."""
    products = dim_p.select(
        "product_key", "product_name", "product_category", "product_subcategory"
    )
    joined = fact.join(products, "product_key", "left")
    rev = revenue(F.col("sales_amount"), F.col("quantity"))
    return joined.select(
        "product_name",
        "product_category",
        "product_subcategory",
        "sales_amount",
        "quantity",
        "unit_price",
        rev.alias("revenue"),
        revenue_group(rev).alias("revenue_groups"),
    )


def customers_by_age_group(report: DataFrame) -> DataFrame:
    """Customers, sales and orders per age band of the customer report."""
    return report.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_sales").cast("long").alias("total_sales"),
        F.sum("total_orders").cast("long").alias("total_orders"),
    )


def revenue_group_summary(fact: DataFrame) -> DataFrame:
    """Lines and revenue per band of the product report.

    Revenue and band depend only on the line itself, and the report's product join matches at
    most one row per line (the key is unique), so the summary reads the fact directly and skips
    that join.
    """
    rev = revenue(F.col("sales_amount"), F.col("quantity"))
    banded = fact.select(rev.alias("revenue"), revenue_group(rev).alias("revenue_groups"))
    return banded.groupBy("revenue_groups").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("long").alias("revenue")
    )


def product_performance(fact: DataFrame, dim_p: DataFrame, as_of: _dt.date = DEFAULT_AS_OF):
    """Per current product: its sales, orders, customers and units, first and last order date,
    months between them, months since the last order and the average revenue per order.

    Only dated lines matched to a product count. A product without any has totals of 0 and no
    dates or average. The lines are aggregated per product key before the products are joined, so
    a best-selling product costs one row per task. Its orders and customers are counted in tasks that
    each hold a part of them.
    """
    lines = written_once(fact.filter(F.col("order_date").isNotNull() & F.col("product_key").isNotNull()).select(
        "product_key", "order_number", "customer_key", "order_date", "quantity", "sales_amount"), "product-lines")
    orders = lines.repartition("product_key", "order_number").groupBy("product_key", "order_number").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales"))
    per_key = orders.groupBy("product_key").agg(
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.count("order_number").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("sales").cast("long").alias("total_sales"),
    )
    buyers = lines.select("product_key", "customer_key").repartition("product_key", "customer_key").distinct()
    per_key = per_key.join(buyers.groupBy("product_key").agg(F.count("customer_key").alias("total_customers")), "product_key")
    details = dim_p.select(
        "product_key", "product_name", "product_category", "product_subcategory", "product_cost"
    )
    totals = ["total_orders", "total_customers", "total_quantity", "total_sales"]
    joined = details.join(per_key, "product_key", "left").withColumns({
        c: F.when(F.col("total_orders").isNull(), F.lit(0).cast("long")).otherwise(F.col(c)) for c in totals})
    return joined.select(
        "product_key",
        "product_name",
        "product_category",
        "product_subcategory",
        "product_cost",
        "first_order_date",
        "last_order_date",
        completed_months("first_order_date", "last_order_date").alias("lifespan_months"),
        completed_months("last_order_date", date_literal(as_of)).alias("recency_months"),
        "total_orders",
        "total_customers",
        "total_quantity",
        "total_sales",
        rounded_ratio(F.col("total_sales"), F.col("total_orders"), 4).alias("avg_order_revenue"),
    )
