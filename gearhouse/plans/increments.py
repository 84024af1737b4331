"""A stored warehouse kept up to date with newly extracted sales lines.

The build's tables stay as they are. Each refresh takes the lines extracted after the newest stored
one, cleanses them, looks up their keys in the stored dimensions and writes both as additions. One
commit record then makes the silver and the fact rows visible together: a refresh stopped before it
has changed nothing, and one repeated after it finds no new lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.operators import star
from gearhouse.plans.commits import CommitLog
from gearhouse.plans.silver import silver_sales
from gearhouse.plans.warehouse import read_gold_dimensions
from gearhouse.sources.bronze import guarded_extract
from gearhouse.sources.extracts import SALES


class StoredSales:
    """The silver and fact sales of the warehouse that was built under ``root``, additions included."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/added")

    def _read(self, base: str, table: str, additions: dict[str, tuple[str, int]]) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.root}/{base}/{table}", *[f"{location}/{table}" for location, _ in additions.values()])

    def silver(self) -> DataFrame:
        return self._read("silver", "silver_sales", self.log.committed())

    def fact(self) -> DataFrame:
        return self._read("gold", "gold_fact_sales", self.log.committed())

    def loaded_until(self) -> int | None:
        """When the newest stored line was extracted, in microseconds since 1970 (None without any)."""
        return self.silver().agg(F.max(F.unix_micros("extract_time"))).first()[0]

    def refresh(self, sales: DataFrame) -> DataFrame:
        """Add the lines of ``sales``, the raw extract, that were extracted after the newest stored one.

        Lines of one extract share its time and so are added together. Returns, for each order month
        with added lines: year, month, lines_added, sales_before and sales_after.
        """
        before, until = self.fact(), self.loaded_until()
        new = sales if until is None else sales.filter(F.col("extract_time") > F.timestamp_micros(F.lit(until)))
        location = f"{self.root}/added/{uuid.uuid4().hex}"
        silver_sales(guarded_extract(SALES, new)).write.parquet(f"{location}/silver_sales")
        dim_c, dim_p = read_gold_dimensions(self.spark, f"{self.root}/gold")
        lines = self.spark.read.schema(self.silver().schema).parquet(f"{location}/silver_sales")
        star.fact_sales(lines, dim_p, dim_c).write.parquet(f"{location}/gold_fact_sales")
        added = self.spark.read.schema(before.schema).parquet(f"{location}/gold_fact_sales")
        rows = added.count()
        if not lines.isEmpty():
            self.log.record(uuid.uuid4().hex, location, rows)
        return monthly_change(before, added)


def _by_month(fact: DataFrame, lines: str, sales: str) -> DataFrame:
    return fact.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias(lines), F.sum("sales_amount").cast("long").alias(sales))


def monthly_change(before: DataFrame, added: DataFrame) -> DataFrame:
    """Lines added and sales before and after, per order month of ``added``; undated lines form a
    month of their own, NULL."""
    old, new = _by_month(before, "lines", "sales_before"), _by_month(added, "lines_added", "sales_added")
    same = new["year"].eqNullSafe(old["year"]) & new["month"].eqNullSafe(old["month"])
    zero = F.lit(0).cast("long")
    after = F.when(F.coalesce("sales_before", "sales_added").isNotNull(),
                   F.coalesce("sales_before", zero) + F.coalesce("sales_added", zero))
    return new.join(old, same, "left").select(
        new["year"], new["month"], "lines_added", "sales_before", after.alias("sales_after"))
