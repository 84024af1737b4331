import os

from pyspark.sql import functions as F

from gearhouse.operators import analytics as A
from gearhouse.operators.keys import distinct_copies
from gearhouse.plans import jobs
from gearhouse.plans.warehouse import Warehouse


def test_approximate_monthly_customers_stay_close(spark, data_dir):
    wh = Warehouse.from_parquet(spark, os.path.join(data_dir, "sf0.01"))
    exact = {(r.year, r.month): r for r in A.monthly_trend(wh.fact).collect()}
    approx = {(r.year, r.month): r for r in A.monthly_trend_approx(wh.fact).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.sales, a.quantity) == (e.sales, e.quantity)
        if e.customers <= 100:
            assert a.customers == e.customers
        else:
            assert abs(a.customers - e.customers) <= 0.05 * e.customers


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse.from_parquet(spark, folder)
    plans = {name: getattr(jobs, name)(spark, folder) for name in (
        "gold_fact_sales", "category_share", "year_over_year", "sales_by_country",
        "fact_sales_as_of_version")}
    plans |= {"customer_report": wh.customer_report, "product_report": wh.product_report}
    for name, df in plans.items():
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.total_sales(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    sales_scans = [line for line in text.splitlines() if "crm_sales_details" in line]
    assert sales_scans
    for line in sales_scans:
        assert "extract_time" not in line and "sls_duedate" not in line


def test_keys_are_dense_and_copies_are_spread(spark, data_dir):
    wh = Warehouse.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    assert "SinglePartition" not in plan_text(distinct_copies(wh.silver.customers))
    assert wh.dim_customers.agg(F.min("customer_key"), F.max("customer_key"),
                                F.count_distinct("customer_key")).first() == (
        1, wh.dim_customers.count(), wh.dim_customers.count())


def test_a_question_about_one_dimension_leaves_the_other_unbuilt(spark, data_dir):
    wh = Warehouse.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    A.total_products(wh.dim_products).collect()
    assert "dim_customers" not in vars(wh)
