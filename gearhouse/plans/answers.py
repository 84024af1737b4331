"""Business questions answered from a stored warehouse, each answer written as a table.

The gold tables are read as they were written, so the answers stay the same until the next build,
whatever happens to the extracts. The questions that only need amounts by product and month share one
summary of the fact, which is read once for all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gearhouse.operators import analytics as A
from gearhouse.plans.gold import Gold


def monthly_amounts(fact: DataFrame) -> DataFrame:
    """The fact's amounts summed by product and month; ``order_date`` is the month's first day. A
    question that only sums amounts by product, month or year has the same answer on these rows."""
    return fact.groupBy("product_key", F.trunc("order_date", "month").alias("order_date")).agg(
        F.sum("sales_amount").alias("sales_amount"))


def questions(gold: Gold, amounts: DataFrame) -> dict[str, DataFrame]:
    """Every question's answer by name, over ``gold`` and its ``monthly_amounts``."""
    fact, dim_c, dim_p = gold.fact, gold.dim_customers, gold.dim_products
    return {
        "distinct_countries": A.distinct_countries(dim_c),
        "distinct_categories": A.distinct_categories(dim_p),
        "distinct_subcategories": A.distinct_subcategories(dim_p),
        "order_date_range": A.order_date_range(fact),
        "birthdate_range": A.birthdate_range(dim_c),
        "total_sales": A.total_sales(amounts),
        "items_sold": A.items_sold(fact),
        "average_selling_price": A.average_selling_price(fact),
        "total_orders": A.total_orders(fact),
        "total_products": A.total_products(dim_p),
        "total_customers": A.total_customers(dim_c),
        "customers_by_country": A.customers_by_country(dim_c),
        "customers_by_gender": A.customers_by_gender(dim_c),
        "products_by_category": A.products_by_category(dim_p),
        "average_cost_by_category": A.average_cost_by_category(dim_p),
        "revenue_by_category": A.revenue_by_category(amounts, dim_p),
        "top_products": A.top_products(amounts, dim_p),
        "bottom_products": A.bottom_products(amounts, dim_p),
        "monthly_trend": A.monthly_trend(fact),
        "running_sales": A.running_sales(amounts),
        "year_over_year": A.year_over_year(amounts, dim_p),
        "category_share": A.category_share(amounts, dim_p),
    }


def control_total(df: DataFrame):
    """Sum of all values in the numeric columns; NULL if there are none."""
    sums = [F.sum(f.name).cast("double") for f in df.schema if isinstance(f.dataType, NumericType)]
    if not sums:
        return F.lit(None).cast("double")
    zero = F.lit(0.0)
    total = reduce(lambda a, b: a + b, (F.coalesce(s, zero) for s in sums))
    return F.when(F.coalesce(*sums).isNotNull(), total)


def write_answers(spark: SparkSession, gold: Gold, target: str) -> DataFrame:
    """Answer every question from ``gold``, stored tables, under ``target``: table_name, rows and
    control_total of each answer as written."""
    monthly_amounts(gold.fact).write.mode("errorifexists").parquet(f"{target}/monthly_amounts")
    amounts = spark.read.parquet(f"{target}/monthly_amounts")
    reports = []
    for name, answer in questions(gold, amounts).items():
        answer.write.mode("errorifexists").parquet(f"{target}/{name}")
        stored = spark.read.schema(answer.schema).parquet(f"{target}/{name}")
        reports.append(stored.agg(F.count(F.lit(1)).alias("rows"), control_total(stored).alias("control_total")).select(
            F.lit(name).alias("table_name"), "rows", "control_total"))
    return reduce(DataFrame.unionByName, reports)
