"""Answers worked out by hand on rows made up for the test."""

import datetime as dt
import os

from conftest import rows

from gearhouse.functions.numbers import rounded_ratio
from gearhouse.operators import analytics as A
from gearhouse.operators import quality as Q
from gearhouse.operators import reports
from gearhouse.operators.cleanse import repair_sales_amount, repair_unit_price
from gearhouse.plans import jobs
from gearhouse.sources.extracts import read_csv_source


def test_ratios_of_very_large_totals(spark):
    df = spark.createDataFrame([(5_000_000_000_000_001, 2)], "total long, n long")
    ratio = df.select(rounded_ratio(df.total, df.n, 4)).first()[0]
    assert ratio == 2_500_000_000_000_000.5


def test_an_overlarge_line_becomes_null_and_the_others_are_repaired(spark):
    lines = spark.createDataFrame([(None, 3, 7), (None, 100_000, 100_000), (12, 3, None), (2_000_000_000, 5, 0)],
                                  "sls_sales int, sls_quantity int, sls_price int")
    assert rows(repair_unit_price(repair_sales_amount(lines))) == sorted(
        [(21, 3, 7), (None, 100_000, 100_000), (12, 3, 36), (2_000_000_000, 5, None)],
        key=lambda t: tuple((v is not None, str(v)) for v in t))


def test_streams_read_extracts_of_several_files(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    folder = os.path.join(scratch, "several-files")
    sales = spark.read.parquet(f"{source}/crm_sales_details.parquet")
    sales.repartition(3).write.parquet(f"{folder}/crm_sales_details.parquet")
    expected = rows(jobs.silver_sales(spark, source))
    assert expected
    assert rows(jobs.sales_stream_silver(spark, folder)) == expected
    assert rows(jobs.sales_stream_silver(spark, source)) == expected
    monthly = rows(jobs.streaming_monthly_sales(spark, source))
    assert monthly and rows(jobs.streaming_monthly_sales(spark, folder)) == monthly


def test_quoted_csv_fields(spark, scratch):
    path = os.path.join(scratch, "quoted.csv")
    with open(path, "w") as out:
        out.write('id,name\n1,"Bib ""Pro"" Shorts, red"\n2, padded \n3,\n')
    assert rows(read_csv_source(spark, path)) == [
        ("1", 'Bib "Pro" Shorts, red'), ("2", " padded "), ("3", None)]


def _fact(spark, lines):
    return spark.createDataFrame(lines, "order_number string, customer_key long, order_date date, "
                                        "ship_date date, due_date date, sales_amount int")


def test_customer_segments(spark):
    day = dt.date
    fact = _fact(spark, [
        ("A", 1, day(2020, 2, 29), None, None, 6000), ("B", 1, day(2021, 2, 28), None, None, 1),
        ("C", 2, day(2020, 1, 1), None, None, 5000), ("D", 2, day(2021, 1, 1), None, None, 1),
        ("D", 2, day(2021, 1, 1), None, None, None), ("E", 3, day(2020, 1, 1), None, None, 5000),
        ("F", 3, day(2021, 1, 1), None, None, None), ("G", None, day(2021, 1, 1), None, None, 9),
        ("H", 4, None, None, None, 50)])
    assert rows(A.customer_segments(fact)) == [
        (None, 0, 1, 9), ("New", 1, 2, 6001), ("Regular", 1, 2, 5000), ("VIP", 1, 2, 5001)]


def test_sales_by_ship_delay(spark):
    ordered, due = dt.date(2024, 3, 1), dt.date(2024, 3, 10)
    shipped = [None, -1, 0, 3, 4, 7, 8, 14, 15]
    fact = _fact(spark, [("A", 1, ordered, None if d is None else ordered + dt.timedelta(d), due, 10) for d in shipped])
    assert rows(A.sales_by_ship_delay(fact)) == [
        (None, 1, 10, 0), ("0-3", 2, 20, 0), ("4-7", 2, 20, 0), ("8-14", 2, 20, 1),
        ("Above 14", 1, 10, 1), ("Under 0", 1, 10, 0)]


def test_duplicate_keys_are_counted(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "cust_id long")
    assert [tuple(r)[-1] for r in Q.duplicate_keys(df, "cust_id").collect()] == [2]


def test_products_without_sales_are_reported(spark):
    fact = spark.createDataFrame(
        [("SO1", 1, 7, dt.date(2024, 1, 5), 2, 30), ("SO2", 1, 7, dt.date(2024, 3, 5), 1, 15), ("SO3", 2, 7, None, 1, 9)],
        "order_number string, product_key long, customer_key long, order_date date, quantity int, sales_amount int")
    products = spark.createDataFrame(
        [(1, "Tent", "Camping", "Tents", 5), (2, "Stove", "Camping", "Stoves", 3)],
        "product_key long, product_name string, product_category string, product_subcategory string, product_cost int")
    found = {r.product_key: r for r in reports.product_performance(fact, products).collect()}
    assert (found[1].total_orders, found[1].total_customers, found[1].total_sales, found[1].avg_order_revenue) == (2, 1, 45, 22.5)
    assert (found[2].total_orders, found[2].total_quantity, found[2].total_sales) == (0, 0, 0)
    assert found[2].last_order_date is None and found[2].avg_order_revenue is None


def test_margin_by_category(spark):
    day = dt.date(2024, 3, 1)
    fact = spark.createDataFrame(
        [(day, "Bikes", 6, 2, 20), (day, "Bikes", 0, 1, 9), (day, "Bikes", 6, None, 9), (day, "Bikes", None, 1, 9),
         (None, None, 5, 1, None), (day, "Socks", 3, 1, 0)],
        "order_date date, product_category string, product_cost int, quantity int, sales_amount int")
    assert rows(A.margin_by_category(fact)) == [
        (None, None, 0, 0, 0, None, 1), (2024, "Bikes", 20, 12, 8, 40.0, 3), (2024, "Socks", 0, 3, -3, None, 0)]
