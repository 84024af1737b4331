"""Totals for every combination of attributes, with exact distinct counts."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhouse.session import written_once


def _levels(rows: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Each row once per level: ``flags`` maps a column to the flag that tells whether it is summed over."""
    choices = itertools.product((False, True), repeat=len(flags))
    level = F.explode(F.array(*[F.struct(*[F.lit(x).alias(f) for f, x in zip(flags.values(), chosen)]) for chosen in choices]))
    out = rows.withColumn("__level", level)
    return out.select(
        *[F.when(~F.col(f"__level.{flag}"), F.col(column)).alias(column) for column, flag in flags.items()],
        "__level.*", *[c for c in rows.columns if c not in flags])


def _distinct(rows: DataFrame, flags: Mapping[str, str], item: str, name: str) -> DataFrame:
    """Distinct values of ``item`` at every level.

    The finest groups that hold a value are brought together, and the value then counts once for each
    group above them. So what is sent grows with the rows and not with the groups times the values.
    """
    once = rows.filter(F.col(item).isNotNull()).select(*flags, item).repartition(item, *flags).distinct()
    held = once.groupBy(item).agg(F.collect_list(F.struct(*flags)).alias("held"))

    def at(summed: tuple[bool, ...]) -> Column:
        return F.array_distinct(F.transform("held", lambda g: F.struct(
            *[F.when(F.lit(not x), g[c]).alias(c) for c, x in zip(flags, summed)],
            *[F.lit(x).alias(f) for f, x in zip(flags.values(), summed)])))

    levels = [at(summed) for summed in itertools.product((False, True), repeat=len(flags))]
    return held.select(F.explode(F.concat(*levels)).alias("g")).select("g.*").groupBy(*flags, *flags.values()).agg(
        F.count(F.lit(1)).alias(name))


def sales_cube(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales, orders and customers by product category, customer country and year, each of them split
    by value or summed over (``all_...`` is true): eight levels in all."""
    flags = {"product_category": "all_categories", "country": "all_countries", "year": "all_years"}
    lines = fact.select("product_key", "customer_key", F.year("order_date").alias("year"), "order_number",
                        F.col("sales_amount").alias("sales"))
    lines = written_once(
        lines.join(dim_products.select("product_key", "product_category"), "product_key", "left")
        .join(dim_customers.select("customer_key", "country"), "customer_key", "left").drop("product_key"), "cube-lines")
    sales = _levels(lines.groupBy(*flags).agg(F.sum("sales").alias("sales")), flags).groupBy(*flags, *flags.values()).agg(
        F.sum("sales").cast("long").alias("sales"))
    parts = [sales, _distinct(lines, flags, "order_number", "orders"), _distinct(lines, flags, "customer_key", "customers")]
    # Each part holds one measure of a group; a union brings them together, also where a key is NULL.
    out = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    zero = F.lit(0).cast("long")
    return out.groupBy(*flags, *flags.values()).agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("orders"), zero).alias("orders"),
        F.coalesce(F.sum("customers"), zero).alias("customers"))
