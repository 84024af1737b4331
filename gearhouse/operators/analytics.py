"""Business questions over the star schema.

``fact``, ``dim_c`` and ``dim_p`` are the sales fact and the customer and product dimensions.
Questions that group fact lines by a product attribute first sum the fact per product key, so
the join to the product dimension sees one row per key (and per year or month) instead of one
per line; the key is unique in the dimension, so the sums are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.functions.dates import completed_years
from gearhouse.functions.numbers import rounded_ratio


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def _year_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("year", F.year("order_date")).withColumn("month", F.month("order_date"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def distinct_countries(dim_c: DataFrame) -> DataFrame:
    return distinct_values(dim_c, "country")


def distinct_categories(dim_p: DataFrame) -> DataFrame:
    return distinct_values(dim_p, "product_category")


def distinct_subcategories(dim_p: DataFrame) -> DataFrame:
    return distinct_values(dim_p, "product_subcategory")


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order dates and the whole years between them."""
    span = fact.agg(
        F.min("order_date").alias("first_orderdate"), F.max("order_date").alias("last_orderdate")
    )
    return span.withColumn(
        "date_difference", completed_years("first_orderdate", "last_orderdate")
    )


def birthdate_range(dim_c: DataFrame) -> DataFrame:
    return dim_c.agg(F.min("birthday_date").alias("oldest"), F.max("birthday_date").alias("youngest"))


def total_sales(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("sales_amount").cast("long").alias("total_sales"))


def items_sold(fact: DataFrame) -> DataFrame:
    """Lines with a quantity: the source counts lines here, not units."""
    return fact.agg(F.count("quantity").alias("items_sold"))


def average_selling_price(fact: DataFrame) -> DataFrame:
    """Mean line amount (the source averages amounts, not unit prices), to four places."""
    return fact.agg(
        rounded_ratio(F.sum("sales_amount"), F.count("sales_amount"), 4).alias("avg_sell_price")
    )


def total_orders(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("order_number").alias("total_orders"))


def total_products(dim_p: DataFrame) -> DataFrame:
    return dim_p.agg(F.count_distinct("product_key").alias("total_products"))


def total_customers(dim_c: DataFrame) -> DataFrame:
    """Customer rows; duplicated customers count each time. Named as the source names it."""
    return dim_c.agg(F.count("customer_key").alias("total_customer"))


def headline_measures(fact: DataFrame, dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """The six headline numbers as (measure_name, measure_value) rows for a dashboard.

    The four fact measures come from one aggregation over the fact.
    """
    fact_measures = fact.agg(
        F.sum("sales_amount").cast("double").alias("Total Sales"),
        F.count("quantity").cast("double").alias("Total Quantity"),
        rounded_ratio(F.sum("sales_amount"), F.count("sales_amount"), 4).alias("Average Price"),
        F.count_distinct("order_number").cast("double").alias("Total Nr. Orders"),
    )
    products = total_products(dim_p).select(
        F.col("total_products").cast("double").alias("Total Nr. Products")
    )
    customers = total_customers(dim_c).select(
        F.col("total_customer").cast("double").alias("Total Nr. Customers")
    )
    long = [
        m.unpivot([], [F.col(f"`{c}`") for c in m.columns], "measure_name", "measure_value")
        for m in (fact_measures, products, customers)
    ]
    return long[0].unionByName(long[1]).unionByName(long[2])


def customers_by_country(dim_c: DataFrame) -> DataFrame:
    return (
        dim_c.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count("customer_key").alias("total_customers"))
    )


def customers_by_gender(dim_c: DataFrame) -> DataFrame:
    return (
        dim_c.filter(F.col("gender").isNotNull())
        .groupBy("gender")
        .agg(F.count("customer_key").alias("total_customers"))
    )


def products_by_category(dim_p: DataFrame) -> DataFrame:
    return dim_p.groupBy("product_category").agg(F.count(F.lit(1)).alias("total_products"))


def average_cost_by_category(dim_p: DataFrame) -> DataFrame:
    return dim_p.groupBy("product_category").agg(
        rounded_ratio(F.sum("product_cost"), F.count("product_cost"), 4).alias("avg_cost")
    )


def sales_per_product(fact: DataFrame, *by: str) -> DataFrame:
    """Fact amounts summed per product key (and ``by``), joined to the product dimension."""
    return fact.groupBy("product_key", *by).agg(F.sum("sales_amount").alias("__sales"))


def _with_product(per_key: DataFrame, dim_p: DataFrame, *attributes: str) -> DataFrame:
    return per_key.join(dim_p.select("product_key", *attributes), "product_key", "left")


def revenue_by_category(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    joined = _with_product(sales_per_product(fact), dim_p, "product_category")
    return joined.groupBy("product_category").agg(
        F.sum("__sales").cast("long").alias("total_revenue")
    )


def _sales_by_name(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    joined = _with_product(sales_per_product(fact), dim_p, "product_name")
    return joined.groupBy("product_name").agg(F.sum("__sales").cast("long").alias("total_sales"))


def top_products(fact: DataFrame, dim_p: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest total sales (names, not keys, are grouped)."""
    return _sales_by_name(fact, dim_p).orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("product_name").asc_nulls_first()
    ).limit(n)


def bottom_products(fact: DataFrame, dim_p: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest total sales; a NULL total sorts first."""
    return _sales_by_name(fact, dim_p).orderBy(
        F.col("total_sales").asc_nulls_first(), F.col("product_name").asc_nulls_first()
    ).limit(n)


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and lines with a quantity per calendar month."""
    return (
        _year_month(_dated(fact))
        .groupBy("year", "month")
        .agg(
            F.sum("sales_amount").cast("long").alias("sales"),
            F.count_distinct("customer_key").alias("customers"),
            F.count("quantity").alias("quantity"),
        )
    )


# Nominal entries of a month's theta sketch, as a power of two. Up to that many customers are
# counted exactly; beyond, the standard error is below 1 %.
SKETCH_SIZE = 14


def monthly_trend_approx(fact: DataFrame) -> DataFrame:
    """``monthly_trend`` with an estimated customer count, in one pass over the fact.

    Each task keeps one theta sketch per month, so customers are never shuffled. Sums and line
    counts are exact.
    """
    return (
        _year_month(_dated(fact))
        .groupBy("year", "month")
        .agg(
            F.sum("sales_amount").cast("long").alias("sales"),
            F.theta_sketch_estimate(F.theta_sketch_agg("customer_key", SKETCH_SIZE))
            .cast("long").alias("customers"),
            F.count("quantity").alias("quantity"),
        )
    )


def running_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total that restarts each year.

    The window runs over the monthly totals, at most twelve rows per year.
    """
    monthly = (
        _year_month(_dated(fact))
        .groupBy("year", "month")
        .agg(F.sum("sales_amount").cast("long").alias("sales"))
    )
    w = Window.partitionBy("year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("running_total", F.sum("sales").over(w).cast("long"))


def year_over_year(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Yearly sales per product name with the previous year that had sales.

    Undated lines form a NULL year, which sorts first and so precedes the first dated year.
    """
    per_key = sales_per_product(fact.withColumn("year", F.year("order_date")), "year")
    joined = _with_product(per_key, dim_p, "product_name")
    yearly = joined.groupBy("year", "product_name").agg(
        F.sum("__sales").cast("long").alias("total_sales")
    )
    w = Window.partitionBy("product_name").orderBy(F.col("year").asc_nulls_first())
    return yearly.withColumn("previous_year_sales", F.lag("total_sales").over(w))


def category_share(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Each category's share of overall sales in percent, to two places.

    The overall total is a window over the per-category rows, a handful of rows.
    """
    joined = _with_product(sales_per_product(fact), dim_p, "product_category")
    per_category = joined.groupBy(F.col("product_category").alias("products")).agg(
        F.sum("__sales").cast("long").alias("total_sales")
    )
    overall = per_category.withColumn(
        "overall_sales", F.sum("total_sales").over(Window.partitionBy()).cast("long")
    )
    return overall.withColumn(
        "percentage_of_total",
        rounded_ratio(F.col("total_sales") * F.lit(100), F.col("overall_sales"), 2),
    )


def monthly_sales_by_category(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Monthly sales, distinct orders and lines per product category.

    Lines are first combined per (month, product key, order), which keeps distinct orders exact.
    """
    per_order = (
        _year_month(_dated(fact))
        .groupBy("year", "month", "product_key", "order_number")
        .agg(F.sum("sales_amount").alias("__sales"), F.count(F.lit(1)).alias("__lines"))
    )
    joined = _with_product(per_order, dim_p, "product_category")
    return joined.groupBy("year", "month", "product_category").agg(
        F.sum("__sales").cast("long").alias("sales"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("__lines").cast("long").alias("lines"),
    )


def sales_by_country(fact: DataFrame, dim_c: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per customer country.

    Lines are first combined per (customer key, order), which keeps both distinct counts exact.
    """
    per_order = fact.groupBy("customer_key", "order_number").agg(
        F.sum("sales_amount").alias("__sales")
    )
    joined = per_order.join(dim_c.select("customer_key", "country"), "customer_key", "left")
    return joined.groupBy("country").agg(
        F.sum("__sales").cast("long").alias("total_sales"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_key").alias("customers"),
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers, orders and sales per segment: VIP and Regular customers have ordered over twelve
    completed months or more and differ in spend (above 5000 or not); all others are New.

    Lines without a customer form a segment of their own, NULL, with no customers. Orders are
    counted after one row per customer and order, so a large account doesn't pile up in one task.
    """
    dated = _dated(fact)
    orders = dated.groupBy("customer_key", "order_number").agg(
        F.sum("sales_amount").alias("sales"), F.min("order_date").alias("first"),
        F.max("order_date").alias("last"))
    spend = orders.groupBy("customer_key").agg(
        F.count("order_number").alias("orders"), F.sum("sales").alias("sales"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    months = ((F.year("last") - F.year("first")) * 12 + F.month("last") - F.month("first")
              - (F.dayofmonth("last") < F.dayofmonth("first")).cast("int"))
    segment = (F.when(F.col("customer_key").isNull(), F.lit(None))
               .when(months < 12, "New")
               .when(F.coalesce("sales", F.lit(0)) > 5000, "VIP").otherwise("Regular"))
    return spend.groupBy(segment.alias("segment")).agg(
        F.count("customer_key").alias("customers"), F.sum("orders").alias("total_orders"),
        F.sum("sales").cast("long").alias("total_sales"))


def sales_by_ship_delay(fact: DataFrame) -> DataFrame:
    """Lines, revenue and lines shipped late, per band of days from order to shipment."""
    days = F.date_diff("ship_date", "order_date")
    band = (F.when(days < 0, "Under 0").when(days <= 3, "0-3").when(days <= 7, "4-7")
            .when(days <= 14, "8-14").when(days > 14, "Above 14"))
    return fact.groupBy(band.alias("delay_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").cast("long").alias("revenue"),
        F.count_if(F.col("ship_date") > F.col("due_date")).alias("late_lines"))


def margin_by_category(fact: DataFrame) -> DataFrame:
    """Sales, cost and margin per order year and product category, from lines that carry the cost
    of the product version they sold.

    A line without an amount, a quantity or a cost above 0 (0 stands for unknown) has no margin;
    such lines are only counted. Lines without a date or category form groups of their own.
    """
    known = (F.col("product_cost") > 0) & F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    costed = F.coalesce(known, F.lit(False))
    cost = F.col("product_cost").cast("long") * F.col("quantity")
    none = F.lit(0).cast("long")
    totals = fact.groupBy(F.year("order_date").alias("year"), "product_category").agg(
        F.sum(F.when(costed, F.col("sales_amount").cast("long")).otherwise(none)).alias("sales"),
        F.sum(F.when(costed, cost).otherwise(none)).alias("cost"),
        F.count_if(~costed).alias("uncosted_lines"),
    )
    margin = F.col("sales") - F.col("cost")
    percent = F.when(F.col("sales") != 0, margin / F.col("sales") * 100)
    return totals.select("year", "product_category", "sales", "cost", margin.alias("margin"),
                         percent.alias("margin_percent"), "uncosted_lines")
