"""A stored customer dimension whose surrogate keys outlive every new extract.

Each refresh compares the stored customers with a new extract and writes the next version of the table.
Known customers keep their keys, new ones get the next free keys, and customers that the extract no
longer names stay, marked as removed, so that no key is ever used again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.operators.keys import number_rows
from gearhouse.plans.commits import CommitLog
from gearhouse.plans.silver import CUSTOMER_COLUMNS, silver_customers_deduped
from gearhouse.sources.bronze import typed_extract
from gearhouse.sources.extracts import CUSTOMERS

ATTRIBUTES = tuple(c for c in CUSTOMER_COLUMNS if c != "cust_id")


def compare_customers(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """Every customer of either side with its ``change``: added, removed, changed or unchanged.

    ``stored`` has customer_key, ``extract`` has not; both have one row per cust_id. Columns come from
    ``extract`` where it has the customer. Text is compared exactly, and NULL equals NULL.
    """
    old, new = stored.alias("old"), extract.alias("new")
    both = old.join(new, F.col("old.cust_id") == F.col("new.cust_id"), "full")
    in_old, in_new = F.col("old.cust_id").isNotNull(), F.col("new.cust_id").isNotNull()
    same = F.lit(True)
    for c in ATTRIBUTES:
        same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(~in_old, "added").when(~in_new, "removed").when(same, "unchanged").otherwise("changed")
    return both.select(
        "old.customer_key", F.coalesce("new.cust_id", "old.cust_id").alias("cust_id"),
        *[F.when(in_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in ATTRIBUTES], change.alias("change"))


class CustomerDimension:
    """The versions of the customer dimension stored under ``root``, the newest of which counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = CommitLog(spark, root)

    def current(self) -> DataFrame | None:
        """The newest version (None before the first): customer_key, the cleansed columns and
        ``change``, what the extract that made this version did to the customer."""
        versions = sorted(self.log.committed())
        return self.log.read(versions[-1]) if versions else None

    def refresh(self, customers: DataFrame) -> DataFrame:
        """Apply a raw customer extract, cleansed to one row per customer id, and return the new
        version. Rows without an id are left out. Applied again, the extract changes no customer."""
        extract = silver_customers_deduped(typed_extract(CUSTOMERS, customers)).filter("cust_id is not null")
        stored, last = self.current(), 0
        if stored is None:
            known, added = None, extract.withColumn("change", F.lit("added"))
        else:
            last = stored.agg(F.max("customer_key")).first()[0] or 0
            compared = compare_customers(stored.drop("change"), extract)
            known, added = compared.filter("change <> 'added'"), compared.filter("change = 'added'").drop("customer_key")
        numbered = number_rows(added, ["cust_id"], "customer_key").withColumn("customer_key", F.col("customer_key") + last)
        rows = numbered if known is None else known.unionByName(numbered)
        version = f"v{len(self.log.committed()) + 1:09d}"
        self.log.write(version, rows.select("customer_key", *CUSTOMER_COLUMNS, "change"))
        return self.log.read(version)
