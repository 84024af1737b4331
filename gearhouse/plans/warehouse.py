"""The warehouse from raw extracts to reports, lazily in memory or written layer by layer.

``Warehouse`` derives every layer from the six raw extracts on demand, for questions asked
straight off the extracts. The ``*_build`` functions and ``refresh_warehouse`` write the layers
as Parquet folders under a target, each layer read back from storage before the next is built,
so the gold fact's keys always point into the dimensions written in the same run.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.operators import reports, star
from gearhouse.plans.gold import Gold, build_dimensions
from gearhouse.plans.silver import Silver, build_silver
from gearhouse.session import DEFAULT_AS_OF
from gearhouse.sources.bronze import load_bronze, read_bronze, typed_extracts
from gearhouse.sources.extracts import Extracts, read_parquet_extracts

SILVER_TABLES = (
    "silver_customers", "silver_products", "silver_sales",
    "silver_demographics", "silver_locations", "silver_categories",
)
GOLD_TABLES = ("gold_dimension_customers", "gold_dimension_products", "gold_fact_sales")
REPORT_TABLES = ("customer_report", "product_report")


class Warehouse:
    """Every layer of the warehouse, derived lazily from the raw extracts."""

    def __init__(self, raw: Extracts, as_of: _dt.date = DEFAULT_AS_OF):
        self.raw = raw
        self.as_of = as_of

    @classmethod
    def from_parquet(cls, spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF):
        return cls(read_parquet_extracts(spark, source_dir), as_of)

    @cached_property
    def bronze(self) -> Extracts:
        return typed_extracts(self.raw)

    @cached_property
    def silver(self) -> Silver:
        return build_silver(self.bronze, self.as_of)

    @cached_property
    def silver_deduped(self) -> Silver:
        return build_silver(self.bronze, self.as_of, dedupe_customers=True)

    # Each dimension is built on its own, so a question about one doesn't read the other's sources.
    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return star.dimension_customers(s.customers, s.demographics, s.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dimension_products(self.silver.products, self.silver.categories)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_sales(self.silver.sales, self.dim_products, self.dim_customers)

    @cached_property
    def gold(self) -> Gold:
        return Gold(self.dim_customers, self.dim_products, self.fact)

    @cached_property
    def dim_customers_deduped(self) -> DataFrame:
        s = self.silver_deduped
        return star.dimension_customers(s.customers, s.demographics, s.locations)

    @cached_property
    def fact_deduped(self) -> DataFrame:
        return star.fact_sales(self.silver.sales, self.dim_products, self.dim_customers_deduped)

    @cached_property
    def customer_report(self) -> DataFrame:
        return reports.customer_report(self.fact, self.dim_customers, self.as_of)

    @cached_property
    def product_report(self) -> DataFrame:
        return reports.product_report(self.fact, self.dim_products)


def _write_new(df: DataFrame, location: str) -> int:
    """Write a table that must not exist yet; return its row count (read from the footers)."""
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location).count()


class TableExistsError(RuntimeError):
    pass


def silver_build(spark: SparkSession, bronze: Extracts, target: str,
                 as_of: _dt.date = DEFAULT_AS_OF) -> list[tuple[str, int]]:
    """Write the six silver tables under ``target``; bronze is only read.

    A table that already exists is not overwritten: its write fails, the others still run, and
    the build raises ``TableExistsError`` naming the tables it refused.
    """
    silver = build_silver(bronze, as_of)
    counts, refused = [], []
    for name, df in silver.tables().items():
        try:
            counts.append((name, _write_new(df, f"{target}/{name}")))
        except AnalysisException as exc:
            if "PATH_ALREADY_EXISTS" not in str(exc) and "already exists" not in str(exc):
                raise
            refused.append(name)
    if refused:
        raise TableExistsError(f"silver tables already exist under {target}: {refused}")
    return counts


def read_silver(spark: SparkSession, target: str) -> Silver:
    t = {name: spark.read.parquet(f"{target}/{name}") for name in SILVER_TABLES}
    return Silver(*(t[name] for name in SILVER_TABLES))


def gold_build(spark: SparkSession, silver: Silver, target: str) -> list[tuple[str, int]]:
    """Write both dimensions, then the fact built from the dimensions as written."""
    dim_c, dim_p = build_dimensions(silver)
    counts = [
        ("gold_dimension_customers", _write_new(dim_c, f"{target}/gold_dimension_customers")),
        ("gold_dimension_products", _write_new(dim_p, f"{target}/gold_dimension_products")),
    ]
    gold = read_gold_dimensions(spark, target)
    fact = star.fact_sales(silver.sales, gold[1], gold[0])
    counts.append(("gold_fact_sales", _write_new(fact, f"{target}/gold_fact_sales")))
    return counts


def read_gold_dimensions(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    return (
        spark.read.parquet(f"{target}/gold_dimension_customers"),
        spark.read.parquet(f"{target}/gold_dimension_products"),
    )


def read_gold(spark: SparkSession, target: str) -> Gold:
    dim_c, dim_p = read_gold_dimensions(spark, target)
    return Gold(dim_c, dim_p, spark.read.parquet(f"{target}/gold_fact_sales"))


def report_build(spark: SparkSession, gold: Gold, target: str,
                 as_of: _dt.date = DEFAULT_AS_OF) -> list[tuple[str, int]]:
    return [
        ("customer_report", _write_new(
            reports.customer_report(gold.fact, gold.dim_customers, as_of),
            f"{target}/customer_report",
        )),
        ("product_report", _write_new(
            reports.product_report(gold.fact, gold.dim_products), f"{target}/product_report"
        )),
    ]


REFRESH_SCHEMA = "layer string, table_name string, rows bigint"


def refresh_warehouse(spark: SparkSession, raw: Extracts, target: str,
                      as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Raw extracts to bronze, silver, gold and both reports under ``target``.

    One ``as_of`` date serves the whole run. When any source fails to load, nothing past bronze
    is written and only the bronze rows are reported.
    """
    bronze_dir, silver_dir, gold_dir, report_dir = (
        f"{target}/{layer}" for layer in ("bronze", "silver", "gold", "report")
    )
    statuses = load_bronze(spark, raw, bronze_dir)
    written = [("bronze", s.source, s.rows) for s in statuses if s.status == "loaded"]
    if all(s.status == "loaded" for s in statuses):
        bronze = read_bronze(spark, bronze_dir)
        written += [("silver", n, r) for n, r in silver_build(spark, bronze, silver_dir, as_of)]
        silver = read_silver(spark, silver_dir)
        written += [("gold", n, r) for n, r in gold_build(spark, silver, gold_dir)]
        gold = read_gold(spark, gold_dir)
        written += [("report", n, r) for n, r in report_build(spark, gold, report_dir, as_of)]
    return spark.createDataFrame(written, REFRESH_SCHEMA)


def layer_reconciliation(wh: Warehouse) -> DataFrame:
    """Row counts of customers, products and sales in bronze, silver and gold, and the rows
    each step dropped or multiplied. All nine counts run as one job."""
    entities = [
        ("customers", wh.raw.customers, wh.silver.customers, wh.dim_customers),
        ("products", wh.raw.products, wh.silver.products, wh.dim_products),
        ("sales", wh.raw.sales, wh.silver.sales, wh.fact),
    ]
    out = None
    for entity, bronze, silver, gold in entities:
        counts = [
            df.agg(F.count(F.lit(1)).alias("rows")).withColumn("layer", F.lit(layer))
            for layer, df in (("bronze", bronze), ("silver", silver), ("gold", gold))
        ]
        frame = counts[0].unionByName(counts[1]).unionByName(counts[2])
        frame = frame.withColumn("entity", F.lit(entity))
        out = frame if out is None else out.unionByName(frame)
    pivoted = out.groupBy("entity").pivot("layer", ["bronze", "silver", "gold"]).agg(
        F.first("rows")
    )
    return pivoted.select(
        "entity",
        F.col("bronze").alias("bronze_rows"),
        F.col("silver").alias("silver_rows"),
        F.col("gold").alias("gold_rows"),
        (F.col("bronze") - F.col("silver")).alias("dropped"),
        (F.col("gold") - F.col("silver")).alias("multiplied"),
    )
