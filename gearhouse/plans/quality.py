"""The data-quality run: every check against the stage of the tables it inspects."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.operators import quality as C
from gearhouse.plans.silver import location_stages, sales_dated
from gearhouse.plans.warehouse import Warehouse
from gearhouse.sources.bronze import all_length_violations

SCORECARD_SCHEMA = "check_name string, flagged_rows bigint"


def raw_customer_duplicate_ids(wh: Warehouse) -> DataFrame:
    return C.duplicate_keys(wh.bronze.customers, "cust_id")


def customer_rows_by_id(wh: Warehouse, customer_id: int = 11000) -> DataFrame:
    return C.lookup_key(wh.bronze.customers, "cust_id", customer_id)


def untrimmed_names(wh: Warehouse) -> DataFrame:
    return C.untrimmed_values(wh.bronze.customers, ["cust_firstname", "cust_lastname"])


def product_id_counts(wh: Warehouse) -> DataFrame:
    return C.key_counts(wh.bronze.products, "prd_id")


def null_product_costs(wh: Warehouse) -> DataFrame:
    return C.null_values(wh.bronze.products, "prd_cost")


def non_positive_product_costs(wh: Warehouse) -> DataFrame:
    return C.non_positive_values(wh.bronze.products, "prd_cost")


def inverted_product_intervals(wh: Warehouse) -> DataFrame:
    return C.inverted_intervals(wh.bronze.products, "prd_startdate", "prd_enddate")


def out_of_order_product_versions(wh: Warehouse) -> DataFrame:
    return C.out_of_order_versions(wh.bronze.products)


def inverted_rebuilt_intervals(wh: Warehouse) -> DataFrame:
    return C.inverted_intervals(wh.silver.products, "prd_startdate", "new_enddate")


def short_order_date_codes(wh: Warehouse) -> DataFrame:
    return C.short_date_codes(wh.bronze.sales)


def sales_amount_mismatches(wh: Warehouse) -> DataFrame:
    return C.amount_mismatches(sales_dated(wh.bronze.sales))


def invalid_sales_measures(wh: Warehouse) -> DataFrame:
    return C.invalid_measures(wh.silver.sales)


def future_birthdates(wh: Warehouse) -> DataFrame:
    return C.future_dates(wh.bronze.demographics, "bdate", wh.as_of)


def country_domain(wh: Warehouse) -> DataFrame:
    # each step depends on the country alone, so the short list of countries stands for all rows
    countries = wh.bronze.locations.select("country").distinct()
    return C.value_domain_by_stage(location_stages(countries), "country")


def bronze_length_violations(wh: Warehouse) -> DataFrame:
    return all_length_violations(wh.raw)


SCORECARD_CHECKS = {
    "raw_customer_duplicate_ids": raw_customer_duplicate_ids,
    "untrimmed_names": untrimmed_names,
    "null_product_costs": null_product_costs,
    "non_positive_product_costs": non_positive_product_costs,
    "inverted_product_intervals": inverted_product_intervals,
    "out_of_order_product_versions": out_of_order_product_versions,
    "inverted_rebuilt_intervals": inverted_rebuilt_intervals,
    "short_order_date_codes": short_order_date_codes,
    "sales_amount_mismatches": sales_amount_mismatches,
    "invalid_sales_measures": invalid_sales_measures,
    "future_birthdates": future_birthdates,
    "bronze_length_violations": bronze_length_violations,
}


def quality_scorecard(wh: Warehouse) -> DataFrame:
    """One row per check with the number of rows it flags; the counts run as one job."""
    out = None
    for name, check in SCORECARD_CHECKS.items():
        counted = check(wh).agg(F.count(F.lit(1)).alias("flagged_rows")).select(
            F.lit(name).alias("check_name"), "flagged_rows"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def store_scorecard(spark: SparkSession, scorecard: DataFrame, target: str,
                    run_date: _dt.date) -> DataFrame:
    """Append a scorecard, stamped with its run date and a run id, to the history under
    ``target``, and return this run's rows as stored."""
    run_id = uuid.uuid4().hex
    stamped = scorecard.withColumn("run_date", F.lit(run_date.isoformat()).cast("date"))
    stamped = stamped.withColumn("run_id", F.lit(run_id))
    stamped.write.mode("append").partitionBy("run_date", "run_id").parquet(target)
    stored = spark.read.parquet(target)
    return stored.filter(F.col("run_id") == run_id)
