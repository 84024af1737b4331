"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.session import written_once


def order_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """(order, product) of each known product in each order, once."""
    known = products.select(F.trim("prd_key2").alias("product")).distinct()
    lines = sales.filter("sls_ordnum is not null").select(
        F.col("sls_ordnum").alias("order"), F.trim("sls_prdkey").alias("product"))
    return lines.join(known, "product", "left_semi").distinct()


def products_bought_together(sales: DataFrame, products: DataFrame, partners: int = 5) -> DataFrame:
    """For each product, the ``partners`` products that share most orders with it, with the lift:
    how many times more often they do than if orders were put together by chance.

    Products meet through their orders, so the lines of a best-seller are spread over all tasks.
    """
    held = written_once(order_products(sales, products), "order-products")
    other = held.withColumnRenamed("product", "partner")
    # Each pair is counted once, in one direction.
    pairs = held.join(other, "order").filter("product < partner").groupBy("product", "partner").agg(
        F.count(F.lit(1)).alias("shared"))
    both = pairs.unionByName(pairs.select(F.col("partner").alias("product"), F.col("product").alias("partner"), "shared"))
    by_shared = Window.partitionBy("product").orderBy(F.desc("shared"), "partner")
    best = both.withColumn("rank", F.row_number().over(by_shared)).filter(F.col("rank") <= partners)
    orders = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = held.agg(F.count_distinct("order").alias("all_orders"))
    return (
        best.join(orders, "product")
        .join(orders.select(F.col("product").alias("partner"), F.col("orders").alias("partner_orders")), "partner")
        .crossJoin(F.broadcast(all_orders))  # one row
        .select(
            F.col("product").alias("product_number"), "rank", F.col("partner").alias("partner_number"),
            F.col("shared").alias("shared_orders"), F.col("orders").alias("product_orders"),
            (F.col("shared") * F.col("all_orders") / F.col("orders") / F.col("partner_orders")).alias("lift"))
    )
