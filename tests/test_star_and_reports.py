import datetime as dt

from pyspark.sql import functions as F

from gearhouse.operators import analytics as A
from gearhouse.operators import reports as R
from gearhouse.operators import star
from gearhouse.operators.keys import number_rows

from conftest import ordered, rows

D = dt.date


def test_surrogate_keys_are_dense_under_any_partitioning(spark):
    # Many exact repeats of one row, as a hot value would produce, plus NULL sort keys.
    base = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).cast("long").alias("a"),
        F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.col("id") % 5).alias("b"),
    )
    for parts in (1, 3, 7):
        numbered = number_rows(base.repartition(parts), ["a", "b"], "k", partitions=parts)
        got = numbered.orderBy("k").collect()
        assert [r.k for r in got] == list(range(1, 3001))
        expected = ordered([(r.a, r.b) for r in base.collect()])
        seen = [(r.a, r.b) for r in got]
        assert sorted(seen, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or 0)) == seen
        assert ordered(seen) == expected


def test_fact_multiplies_duplicate_customers_and_keeps_unmatched(spark):
    sales = spark.createDataFrame(
        [("SO1", " P1 ", 1, D(2024, 1, 1), 10, 1, 10), ("SO2", "P9", 2, None, 5, 1, 5),
         ("SO3", "P1", None, D(2024, 2, 1), 7, 1, 7)],
        "sls_ordnum string, sls_prdkey string, sls_custid bigint, sls_orderdate date, "
        "sls_sales int, sls_quantity int, sls_price int",
    ).withColumn("sls_shipdate", F.lit(None).cast("date")).withColumn(
        "sls_duedate", F.lit(None).cast("date"))
    dim_p = spark.createDataFrame([(1, "P1")], "product_key bigint, product_number string")
    dim_c = spark.createDataFrame([(10, 1), (11, 1), (12, 3)], "customer_key bigint, customer_id bigint")
    fact = star.fact_sales(sales, dim_p, dim_c)
    assert rows(fact, "order_number", "customer_key", "product_key") == ordered(
        [("SO1", 10, 1), ("SO1", 11, 1), ("SO2", None, None), ("SO3", None, 1)]
    )
    orphans = star.orphan_sales_lines(sales, dim_p, dim_c)
    assert rows(orphans) == ordered([("SO2", "P9", 2, "both"), ("SO3", "P1", None, "customer")])


def fact_frame(spark, data):
    return spark.createDataFrame(
        data, "order_number string, customer_key bigint, product_key bigint, order_date date, "
              "sales_amount int, quantity int",
    )


def test_running_total_restarts_each_year(spark):
    fact = fact_frame(spark, [("1", 1, 1, D(2023, 11, 3), 10, 1), ("2", 1, 1, D(2023, 12, 5), 5, 1),
                              ("3", 1, 1, D(2024, 1, 7), 7, 1), ("4", 1, 1, None, 100, 1)])
    assert rows(A.running_sales(fact)) == ordered(
        [(2023, 11, 10, 10), (2023, 12, 5, 15), (2024, 1, 7, 7)]
    )


def test_previous_year_is_previous_year_with_sales(spark):
    fact = fact_frame(spark, [("1", 1, 1, None, 1, 1), ("2", 1, 1, D(2021, 5, 1), 2, 1),
                              ("3", 1, 1, D(2023, 5, 1), 3, 1)])
    dim_p = spark.createDataFrame([(1, "Tent")], "product_key bigint, product_name string")
    assert rows(A.year_over_year(fact, dim_p)) == ordered(
        [(None, "Tent", 1, None), (2021, "Tent", 2, 1), (2023, "Tent", 3, 2)]
    )


def test_age_bands_and_average_order_value(spark):
    as_of = D(2025, 1, 1)
    # Made-up customers and birth dates on both sides of each band edge.
    births = [D(2005, 6, 1), D(2004, 12, 31), D(1975, 1, 2), D(1975, 1, 1), None]
    dim_c = spark.createDataFrame(
        [(i + 1, f"AC{i}", "Ann", "Lee" if i else None, b) for i, b in enumerate(births)],
        "customer_key bigint, customer_number string, firstname string, lastname string, "
        "birthday_date date",
    )
    fact = fact_frame(spark, [("O1", 1, 1, D(2024, 1, 1), 10, 1), ("O2", 1, 2, D(2024, 1, 2), 0, 1),
                              ("O3", 1, 1, D(2024, 1, 3), 0, 1), ("O4", 2, 1, D(2024, 1, 1), 0, 1),
                              ("O5", 3, 1, D(2024, 1, 1), None, 1), ("O6", 4, 1, None, 9, 1),
                              ("O7", 5, 1, D(2024, 1, 1), 3, 2), ("O8", None, 1, D(2024, 1, 1), 4, 1)])
    report = R.customer_report(fact, dim_c, as_of)
    got = rows(report, "customer_key", "customer_name", "age", "age_group", "total_orders",
               "total_sales", "total_products", "avg_order_value")
    assert got == ordered([
        (1, None, 19, "Under 20", 3, 10, 2, 3.3333),
        (2, "Ann Lee", 20, "20-29", 1, 0, 1, 0.0),
        (3, "Ann Lee", 49, "40-49", 1, None, 1, None),
        (5, "Ann Lee", None, "Above 50", 1, 3, 1, 3.0),
        (None, None, None, "Above 50", 1, 4, 1, 4.0),
    ])


def test_revenue_bands(spark):
    amounts = [(-1, 1), (0, None), (1500, 1), (1501, 1), (3000, 1), (3001, 1), (None, 1), (2, 800)]
    fact = fact_frame(spark, [(str(i), 1, 1, None, s, q) for i, (s, q) in enumerate(amounts)])
    dim_p = spark.createDataFrame([(1, "Tent", "Camping", "Tents")],
                                  "product_key bigint, product_name string, "
                                  "product_category string, product_subcategory string")
    got = rows(R.product_report(fact.withColumn("unit_price", F.lit(1)), dim_p),
               "sales_amount", "revenue", "revenue_groups")
    assert got == ordered([
        (-1, -1, None), (0, 0, "Low Performers"), (1500, 1500, "Low Performers"),
        (1501, 1501, "Mid Performers"), (3000, 3000, "Mid Performers"),
        (3001, 3001, "High Performers"), (None, None, None), (2, 1600, "Mid Performers"),
    ])
    summary = rows(R.revenue_group_summary(fact))
    assert summary == ordered([
        (None, 2, -1), ("High Performers", 1, 3001), ("Low Performers", 2, 1500),
        ("Mid Performers", 3, 6101),
    ])


def test_large_copy_groups_are_numbered_in_chunks(spark):
    # One row repeated 50 times, next to distinct rows, with tiny chunks to force splitting.
    base = spark.range(0, 80).select(
        F.when(F.col("id") < 50, F.lit(1)).otherwise(F.col("id")).cast("long").alias("a")
    )
    numbered = number_rows(base, ["a"], "k", partitions=3, chunk_rows=7)
    got = [(r.k, r.a) for r in numbered.orderBy("k").collect()]
    assert [k for k, _ in got] == list(range(1, 81))
    assert [a for _, a in got] == [1] * 50 + list(range(50, 80))
