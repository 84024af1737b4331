"""Counts of distinct orders and customers, and searches of names, that stay small in every task."""

import datetime as dt

from pyspark.sql import functions as F

from gearhouse.operators import cubes, loyalty, people, reports

from conftest import ordered, rows

FACT = "order_number string, customer_key bigint, product_key bigint, order_date date, quantity int, sales_amount int"


def logical_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def sales(spark):
    """Lines made up for the test: an order over two products and years, lines without keys or dates."""
    a, b = dt.date(2023, 12, 31), dt.date(2024, 1, 1)
    return spark.createDataFrame([
        ("O1", 1, 1, a, 1, 10), ("O1", 1, 1, b, 2, 20), ("O1", 1, 2, b, 1, 5), ("O2", 2, 1, b, 1, 10), ("O3", 2, 1, b, None, None),
        (None, 3, 1, b, 1, 1), ("O4", None, None, None, 1, 7)], FACT)


def test_a_product_s_orders_and_customers_are_counted_apart(spark):
    products = spark.createDataFrame([(1, "A", "X", "x", 3), (2, "B", "Y", "y", 4), (3, "C", "Y", "y", 5)],
                                     "product_key bigint, product_name string, product_category string, product_subcategory string, product_cost int")
    found = reports.product_performance(sales(spark), products)
    assert rows(found, "product_key", "total_orders", "total_customers", "total_quantity", "total_sales") == ordered([
        (1, 3, 3, 5, 41), (2, 1, 1, 1, 5), (3, 0, 0, 0, 0)])
    # No line is copied for each of the counts.
    assert "Expand" not in logical_plan(found)


def test_the_cube_sends_groups_and_not_bitmaps(spark):
    products = spark.createDataFrame([(1, "X"), (2, "Y")], "product_key bigint, product_category string")
    customers = spark.createDataFrame([(1, "France"), (2, None), (3, "France")], "customer_key bigint, country string")
    found = cubes.sales_cube(sales(spark), customers, products)
    assert "bitmap" not in logical_plan(found)
    measures = ("sales", "orders", "customers")
    assert rows(found.filter("all_categories and all_countries and all_years"), *measures) == [(53, 4, 3)]
    assert rows(found.filter("all_categories and all_countries and not all_years"), "year", *measures) == ordered([
        (2023, 10, 1, 1), (2024, 36, 3, 3), (None, 7, 1, 0)])
    assert rows(found.filter("all_categories and all_years and not all_countries"), "country", *measures) == ordered([
        ("France", 36, 1, 2), (None, 17, 3, 1)])


def test_orders_are_dealt_out_by_customer_and_order(spark):
    day = dt.datetime(2024, 1, 1)
    lines = spark.createDataFrame([(1, f"O{k}", day.date(), day) for k in range(5)],
                                  "sls_custid bigint, sls_ordnum string, sls_orderdate date, extract_time timestamp")
    history = loyalty.order_history(lines, F.lit(dt.date(2024, 2, 1)))
    assert rows(history, "customer_id", "orders_before") == [(1, 5)]
    assert "RepartitionByExpression [sls_custid" in logical_plan(history)


def test_names_are_looked_up_in_few_places(spark):
    names = spark.createDataFrame([(1, dt.date(1990, 1, 1), "anna smith")], "id long, birth date, name string")
    plan = logical_plan(people.similar_names(names))
    # Only the pairs found are made distinct, not the places tried.
    assert plan.count("Aggregate [") == 1
