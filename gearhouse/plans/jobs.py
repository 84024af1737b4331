"""One job per business question, each a function of (spark, source_dir).

``source_dir`` is a folder holding the six raw extracts as ``<name>.parquet``. Every job derives
what it needs from those extracts, so its work grows with them. Jobs that materialise tables
write into a fresh run folder under the warehouse root (see ``gearhouse.session``) and return
what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.operators import analytics as A
from gearhouse.operators import baskets, cubes, demand, history, loyalty, people, reports, star
from gearhouse.plans import quality as Q
from gearhouse.plans import silver as S
from gearhouse.plans import warehouse as W
from gearhouse.plans.answers import write_answers
from gearhouse.plans.increments import StoredSales
from gearhouse.plans.merge import CurrentSalesTable
from gearhouse.plans.profile import profile_warehouse
from gearhouse.session import DEFAULT_AS_OF, new_run_dir
from gearhouse.sources.bronze import load_bronze, status_frame
from gearhouse.sources.extracts import SALES
from gearhouse.streaming import sales as streaming


def _wh(spark: SparkSession, source_dir: str) -> W.Warehouse:
    return W.Warehouse.from_parquet(spark, source_dir, DEFAULT_AS_OF)


# Analytics over the star schema.

def distinct_countries(spark, source_dir):
    return A.distinct_countries(_wh(spark, source_dir).dim_customers)


def distinct_categories(spark, source_dir):
    return A.distinct_categories(_wh(spark, source_dir).dim_products)


def distinct_subcategories(spark, source_dir):
    return A.distinct_subcategories(_wh(spark, source_dir).dim_products)


def order_date_range(spark, source_dir):
    return A.order_date_range(_wh(spark, source_dir).fact)


def birthdate_range(spark, source_dir):
    return A.birthdate_range(_wh(spark, source_dir).dim_customers)


def total_sales(spark, source_dir):
    return A.total_sales(_wh(spark, source_dir).fact)


def items_sold(spark, source_dir):
    return A.items_sold(_wh(spark, source_dir).fact)


def average_selling_price(spark, source_dir):
    return A.average_selling_price(_wh(spark, source_dir).fact)


def total_orders(spark, source_dir):
    return A.total_orders(_wh(spark, source_dir).fact)


def total_products(spark, source_dir):
    return A.total_products(_wh(spark, source_dir).dim_products)


def total_customers(spark, source_dir):
    return A.total_customers(_wh(spark, source_dir).dim_customers)


def headline_measures(spark, source_dir):
    wh = _wh(spark, source_dir)
    return A.headline_measures(wh.fact, wh.dim_customers, wh.dim_products)


def customers_by_country(spark, source_dir):
    return A.customers_by_country(_wh(spark, source_dir).dim_customers)


def customers_by_gender(spark, source_dir):
    return A.customers_by_gender(_wh(spark, source_dir).dim_customers)


def products_by_category(spark, source_dir):
    return A.products_by_category(_wh(spark, source_dir).dim_products)


def average_cost_by_category(spark, source_dir):
    return A.average_cost_by_category(_wh(spark, source_dir).dim_products)


def revenue_by_category(spark, source_dir):
    wh = _wh(spark, source_dir)
    return A.revenue_by_category(wh.fact, wh.dim_products)


def top_products(spark, source_dir):
    wh = _wh(spark, source_dir)
    return A.top_products(wh.fact, wh.dim_products)


def bottom_products(spark, source_dir):
    wh = _wh(spark, source_dir)
    return A.bottom_products(wh.fact, wh.dim_products)


def monthly_trend(spark, source_dir):
    return A.monthly_trend(_wh(spark, source_dir).fact)


def monthly_trend_approx(spark, source_dir):
    return A.monthly_trend_approx(_wh(spark, source_dir).fact)


def running_sales(spark, source_dir):
    return A.running_sales(_wh(spark, source_dir).fact)


def year_over_year(spark, source_dir):
    wh = _wh(spark, source_dir)
    return A.year_over_year(wh.fact, wh.dim_products)


def category_share(spark, source_dir):
    wh = _wh(spark, source_dir)
    return A.category_share(wh.fact, wh.dim_products)


def monthly_sales_by_category(spark, source_dir):
    wh = _wh(spark, source_dir)
    return A.monthly_sales_by_category(wh.fact, wh.dim_products)


def sales_by_country(spark, source_dir):
    wh = _wh(spark, source_dir)
    return A.sales_by_country(wh.fact, wh.dim_customers)


def products_bought_together(spark, source_dir):
    silver = _wh(spark, source_dir).silver
    return baskets.products_bought_together(silver.sales, silver.products)


def customer_retention(spark, source_dir):
    return loyalty.customer_retention(_wh(spark, source_dir).fact)


def customer_reorder_scores(spark, source_dir, cutoff: _dt.date = _dt.date(2024, 10, 1)):
    wh = _wh(spark, source_dir)
    return loyalty.customer_reorder_scores(wh.silver.sales, wh.raw.customers, cutoff)


def product_demand_forecast(spark, source_dir, cutoff: _dt.date = _dt.date(2024, 10, 1)):
    return demand.product_demand_forecast(_wh(spark, source_dir).silver.sales, cutoff)


def customer_rfm_scores(spark, source_dir):
    return loyalty.customer_rfm_scores(_wh(spark, source_dir).fact)


def duplicate_customers(spark, source_dir):
    wh = _wh(spark, source_dir)
    return people.duplicate_customers(S.silver_customers_deduped(wh.bronze.customers), wh.silver.demographics)


def sales_cube(spark, source_dir):
    wh = _wh(spark, source_dir)
    return cubes.sales_cube(wh.fact, wh.dim_customers, wh.dim_products)


# Data-quality checks.

def raw_customer_duplicate_ids(spark, source_dir):
    return Q.raw_customer_duplicate_ids(_wh(spark, source_dir))


def customer_rows_by_id(spark, source_dir, customer_id: int = 11000):
    return Q.customer_rows_by_id(_wh(spark, source_dir), customer_id)


def untrimmed_names(spark, source_dir):
    return Q.untrimmed_names(_wh(spark, source_dir))


def product_id_counts(spark, source_dir):
    return Q.product_id_counts(_wh(spark, source_dir))


def null_product_costs(spark, source_dir):
    return Q.null_product_costs(_wh(spark, source_dir))


def non_positive_product_costs(spark, source_dir):
    return Q.non_positive_product_costs(_wh(spark, source_dir))


def inverted_product_intervals(spark, source_dir):
    return Q.inverted_product_intervals(_wh(spark, source_dir))


def out_of_order_product_versions(spark, source_dir):
    return Q.out_of_order_product_versions(_wh(spark, source_dir))


def inverted_rebuilt_intervals(spark, source_dir):
    return Q.inverted_rebuilt_intervals(_wh(spark, source_dir))


def short_order_date_codes(spark, source_dir):
    return Q.short_order_date_codes(_wh(spark, source_dir))


def sales_amount_mismatches(spark, source_dir):
    return Q.sales_amount_mismatches(_wh(spark, source_dir))


def invalid_sales_measures(spark, source_dir):
    return Q.invalid_sales_measures(_wh(spark, source_dir))


def future_birthdates(spark, source_dir):
    return Q.future_birthdates(_wh(spark, source_dir))


def country_domain(spark, source_dir):
    return Q.country_domain(_wh(spark, source_dir))


def bronze_length_violations(spark, source_dir):
    return Q.bronze_length_violations(_wh(spark, source_dir))


def quality_scorecard(spark, source_dir, run_date: _dt.date | None = None):
    """Count every check's flagged rows and store the result with its run date."""
    wh = _wh(spark, source_dir)
    run_date = run_date or _dt.date.today()
    stored = Q.store_scorecard(
        spark, Q.quality_scorecard(wh), new_run_dir(spark, "quality_scorecard"), run_date
    )
    return stored.select("check_name", "flagged_rows")


# Silver tables.

def silver_customers(spark, source_dir):
    return _wh(spark, source_dir).silver.customers


def silver_customers_deduped(spark, source_dir):
    return S.silver_customers_deduped(_wh(spark, source_dir).bronze.customers)


def silver_products(spark, source_dir):
    return _wh(spark, source_dir).silver.products


def silver_sales(spark, source_dir):
    return _wh(spark, source_dir).silver.sales


def silver_sales_divide_repair(spark, source_dir):
    return S.silver_sales(_wh(spark, source_dir).bronze.sales, price_repair="divide")


def silver_demographics(spark, source_dir):
    return _wh(spark, source_dir).silver.demographics


def silver_locations(spark, source_dir):
    return _wh(spark, source_dir).silver.locations


def silver_categories(spark, source_dir):
    return _wh(spark, source_dir).silver.categories


def customer_versions(spark, source_dir):
    return history.customer_versions(_wh(spark, source_dir).silver.customers)


# Gold tables and reports.

def gold_dimension_customers(spark, source_dir):
    return _wh(spark, source_dir).dim_customers


def gold_dimension_products(spark, source_dir):
    return _wh(spark, source_dir).dim_products


def gold_fact_sales(spark, source_dir):
    return _wh(spark, source_dir).fact


def gold_fact_sales_deduped(spark, source_dir):
    return _wh(spark, source_dir).fact_deduped


def fact_sales_as_of_version(spark, source_dir):
    wh = _wh(spark, source_dir)
    return star.fact_sales_as_of_version(wh.silver.sales, wh.silver.products, wh.dim_customers)


def margin_by_category(spark, source_dir):
    wh = _wh(spark, source_dir)
    categories = wh.silver.categories.select("id", F.col("cat").alias("product_category"))
    versions = wh.silver.products.join(categories, F.col("cat_id") == F.col("id"), "left")
    return A.margin_by_category(star.fact_sales_as_of_version(
        wh.silver.sales, versions, wh.dim_customers, ("product_category",)))


def orphan_sales_lines(spark, source_dir):
    wh = _wh(spark, source_dir)
    return star.orphan_sales_lines(wh.silver.sales, wh.dim_products, wh.dim_customers)


def customer_report(spark, source_dir):
    """Build the customer report, write it and return the stored table."""
    location = f"{new_run_dir(spark, 'customer_report')}/customer_report"
    _wh(spark, source_dir).customer_report.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def product_report(spark, source_dir):
    """Build the product report, write it and return the stored table."""
    location = f"{new_run_dir(spark, 'product_report')}/product_report"
    _wh(spark, source_dir).product_report.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def product_performance(spark, source_dir):
    wh = _wh(spark, source_dir)
    return reports.product_performance(wh.fact, wh.dim_products, wh.as_of)


def customers_by_age_group(spark, source_dir):
    return reports.customers_by_age_group(_wh(spark, source_dir).customer_report)


def revenue_group_summary(spark, source_dir):
    return reports.revenue_group_summary(_wh(spark, source_dir).fact)


def layer_reconciliation(spark, source_dir):
    return W.layer_reconciliation(_wh(spark, source_dir))


# Loads and builds that write layers.

def bronze_ingest(spark, source_dir):
    """Load the six extracts into a new bronze folder; one status row per source."""
    raw = _wh(spark, source_dir).raw
    return status_frame(spark, load_bronze(spark, raw, new_run_dir(spark, "bronze")))


def bronze_ingest_restart(spark, source_dir, target: str | None = None):
    """Resume (or start) a bronze load into ``target``; committed sources are kept as they are."""
    raw = _wh(spark, source_dir).raw
    target = target or new_run_dir(spark, "bronze")
    return status_frame(spark, load_bronze(spark, raw, target))


def _bronze_run(spark, raw: W.Extracts) -> tuple[str, W.Extracts]:
    target = new_run_dir(spark, "warehouse")
    statuses = load_bronze(spark, raw, f"{target}/bronze")
    failed = [s.source for s in statuses if s.status != "loaded"]
    if failed:
        raise RuntimeError(f"bronze load failed for {failed}")
    return target, W.read_bronze(spark, f"{target}/bronze")


def silver_build(spark, source_dir):
    """Bronze then silver in a new run folder; one row count per silver table."""
    target, bronze = _bronze_run(spark, _wh(spark, source_dir).raw)
    counts = W.silver_build(spark, bronze, f"{target}/silver", DEFAULT_AS_OF)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def _gold_run(spark, raw: W.Extracts) -> tuple[str, list[tuple[str, int]]]:
    """(run folder, rows per gold table) of a build from bronze to gold."""
    target, bronze = _bronze_run(spark, raw)
    W.silver_build(spark, bronze, f"{target}/silver", DEFAULT_AS_OF)
    return target, W.gold_build(spark, W.read_silver(spark, f"{target}/silver"), f"{target}/gold")


def gold_build(spark, source_dir):
    """Bronze, silver and gold in a new run folder; one row count per gold table."""
    _, counts = _gold_run(spark, _wh(spark, source_dir).raw)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def warehouse_analytics(spark, source_dir):
    """Store the gold tables, then answer every business question from them; one row per answer."""
    target, _ = _gold_run(spark, _wh(spark, source_dir).raw)
    return write_answers(spark, W.read_gold(spark, f"{target}/gold"), f"{target}/answers")


def warehouse_incremental_refresh(spark, source_dir, cutoff: _dt.datetime = _dt.datetime(2024, 12, 1, tzinfo=_dt.timezone.utc)):
    """Build a warehouse from the lines extracted before ``cutoff``, then add the others to it; one
    row per order month that changed."""
    raw = _wh(spark, source_dir).raw
    early = raw.sales.filter(F.col("extract_time") < F.lit(cutoff))
    target, _ = _gold_run(spark, W.Extracts.from_sources({**raw.by_source(), SALES: early}))
    return StoredSales(spark, target).refresh(raw.sales)


def warehouse_refresh(spark, source_dir):
    """The whole warehouse, extracts to reports, in a new run folder; one row per table."""
    raw = _wh(spark, source_dir).raw
    return W.refresh_warehouse(spark, raw, new_run_dir(spark, "warehouse"), DEFAULT_AS_OF)


def warehouse_profile(spark, source_dir):
    """Write the whole warehouse, then describe every column of every table written."""
    target = new_run_dir(spark, "warehouse")
    written = W.refresh_warehouse(spark, _wh(spark, source_dir).raw, target, DEFAULT_AS_OF).collect()
    return profile_warehouse(spark, target, [(r.layer, r.table_name) for r in written])


def sales_merge_latest(spark, source_dir):
    """Merge the sales extract into a new current-sales table and return its rows."""
    table = CurrentSalesTable(spark, new_run_dir(spark, "current_sales"))
    table.merge(_wh(spark, source_dir).raw.sales)
    return table.current()


def _sales_files(source_dir):
    """The sales extract, one file or a folder of part files, as a path that a stream accepts:
    a file stream takes a single file only when it comes from a pattern."""
    return f"{source_dir.rstrip('/')}/[{SALES[0]}]{SALES[1:]}.parquet"


def sales_stream_silver(spark, source_dir):
    """Stream the sales extract through the silver rules into a new silver folder."""
    run = new_run_dir(spark, "sales_stream")
    query = streaming.start_silver_sales_stream(
        spark, _sales_files(source_dir), f"{run}/silver_sales", f"{run}/_checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/silver_sales")


def streaming_monthly_sales(spark, source_dir):
    """Stream the sales extract into per-order state and return the monthly totals."""
    run = new_run_dir(spark, "monthly_sales_stream")
    query = streaming.start_monthly_sales_stream(
        spark, _sales_files(source_dir), f"{run}/order_state", f"{run}/_checkpoint"
    )
    query.awaitTermination()
    return streaming.monthly_sales_from_state(spark, f"{run}/order_state")


def customer_segments(spark, source_dir):
    return A.customer_segments(_wh(spark, source_dir).fact)


def sales_by_ship_delay(spark, source_dir):
    return A.sales_by_ship_delay(_wh(spark, source_dir).fact)


def flagship(spark, source_dir):
    """Revenue by category: crosses every layer from extracts to the star schema."""
    return revenue_by_category(spark, source_dir)


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])
           and getattr(globals()[name], "__module__", "") == __name__]
