import datetime as dt

from pyspark.sql import functions as F

from gearhouse.functions.dates import completed_years, parse_day_month_year
from gearhouse.functions.numbers import rounded_integer_ratio, rounded_ratio
from gearhouse.operators import cleanse as T
from gearhouse.plans import silver as S
from gearhouse.sources.extracts import RAW_SCHEMAS, SALES

from conftest import ordered, rows

D = dt.date


def sales_frame(spark, triples, order_codes=None):
    """Raw sales rows from (sales, quantity, price) triples, all else fixed."""
    order_codes = order_codes or [20240105] * len(triples)
    data = [
        (f"SO{i}", "AB-1", 11000, code, "20240110", "2024-01-20", s, q, p,
         dt.datetime(2024, 1, 6))
        for i, ((s, q, p), code) in enumerate(zip(triples, order_codes))
    ]
    return spark.createDataFrame(data, RAW_SCHEMAS[SALES])


def test_day_month_year_parsing(spark):
    df = spark.createDataFrame(
        [("01-07-2011",), ("1-7-2011",), ("31-02-2011",), ("2011-07-01",), ("n/a",), (None,)],
        "s string",
    )
    got = [r.d for r in df.select(parse_day_month_year("s").alias("d")).collect()]
    assert got == [D(2011, 7, 1), D(2011, 7, 1), None, None, None, None]


def test_sales_repair_in_source_order(spark):
    cases = {
        (20, 2, 10): (20, 10),
        (25, 2, 10): (25, 10),
        (None, 2, 10): (20, 10),
        (0, 2, 10): (20, 10),
        (-20, 2, 10): (20, 10),
        (20, 2, None): (20, 40),
        (20, 2, -10): (20, 40),
        (None, 2, -10): (-20, 40),
        (0, 2, None): (None, None),
        (0, 2, 0): (0, 0),
    }
    df = sales_frame(spark, list(cases))
    out = S.silver_sales(df).orderBy(F.length("sls_ordnum"), "sls_ordnum").collect()
    assert [(r.sls_sales, r.sls_price) for r in out] == list(cases.values())


def test_divide_repair(spark):
    df = sales_frame(spark, [(20, 2, None), (None, 2, -10), (7, 2, 0), (5, 0, None), (-7, 2, 0)])
    out = S.silver_sales(df, price_repair="divide").orderBy("sls_ordnum").collect()
    assert [(r.sls_sales, r.sls_price) for r in out] == [(20, 10), (-20, 10), (7, 4), (5, None), (0, 0)]


def test_order_date_steps(spark):
    df = sales_frame(spark, [(1, 1, 1)] * 5, [20110131, 0, 5489, 20110230, None])
    out = S.silver_sales(df).orderBy("sls_ordnum").collect()
    assert [r.sls_ordnum for r in out] == ["SO0", "SO1", "SO3", "SO4"]
    assert [r.sls_orderdate for r in out] == [D(2011, 1, 31), None, None, None]


def test_customer_codes(spark):
    # Made-up customers, padded and coded the way the CRM sends them.
    df = spark.createDataFrame(
        [(1, " Ann ", "Lee ", "S", "F"), (2, None, "\tTab", "m", "m"), (3, "Bo", None, "X", "X"),
         (4, "Cy", "Do", None, None)],
        "cust_id bigint, cust_firstname string, cust_lastname string, "
        "cust_maritalstatus string, cust_gender string",
    )
    out = T.decode_marital_status(T.decode_gender(T.trim_columns(df, ["cust_firstname",
                                                                       "cust_lastname"])))
    assert rows(out) == ordered([
        (1, "Ann", "Lee", "Single", "Female"),
        (2, None, "\tTab", "Married", "Male"),
        (3, "Bo", None, "n/a", "X"),
        (4, "Cy", "Do", "n/a", None),
    ])


def test_product_key_split_and_line(spark):
    df = spark.createDataFrame(
        [("AA-BB-XY-1234", "R "), ("CP-TN", "Z "), (None, None), ("AB-CD-EF", "t ")],
        "prd_key string, prd_line string",
    )
    out = T.decode_product_line(T.derive_product_number(T.derive_category_id(df)))
    assert rows(out, "prd_key", "cat_id", "prd_key2", "prd_line") == ordered([
        (None, None, None, None),
        ("AA-BB-XY-1234", "AA_BB", "XY-1234", "Road"),
        ("AB-CD-EF", "AB_CD", "EF", "Touring"),
        ("CP-TN", "CP_TN", "", "Z "),
    ])


def test_rebuilt_end_dates(spark):
    df = spark.createDataFrame(
        [(1, "K", None), (2, "K", D(2011, 7, 1)), (3, "K", D(2012, 7, 1)),
         (4, None, D(2011, 7, 1)), (5, "T", D(2011, 7, 1)), (6, "T", D(2011, 7, 1))],
        "prd_id bigint, prd_key string, prd_startdate date",
    )
    out = T.rebuild_end_dates(df)
    assert rows(out, "prd_id", "new_enddate") == ordered([
        (1, None), (3, None), (4, None), (6, None), (2, D(2012, 6, 30)), (5, D(2011, 6, 30)),
    ])


def test_demographics_and_locations(spark):
    demo = spark.createDataFrame(
        [("NASC1", D(2025, 1, 1)), ("CNAS1", D(2025, 1, 2)), ("NASNASC2", None)],
        "cid string, bdate date",
    ).withColumn("gen", F.lit("M"))
    assert rows(S.silver_demographics(demo), "cid", "bdate") == ordered([("C2", None), ("C1", D(2025, 1, 1))])
    loc = spark.createDataFrame(
        [("C-0-1", "US"), ("C2", "de"), ("C3", " US"), ("C4", " "), ("C5", ""), ("C6", None),
         ("C7", "united states"), ("C8", "Usa ")],
        "cid string, country string",
    )
    assert rows(S.silver_locations(loc)) == ordered([
        ("C01", "USA"), ("C2", "Germany"), ("C3", " US"), ("C4", " "), ("C7", "USA"),
        ("C8", "Usa "),
    ])


def test_latest_per_key_null_group_and_ties(spark):
    df = spark.createDataFrame(
        [(1, D(2020, 1, 1), "b"), (1, D(2020, 1, 1), "a"), (1, None, "0"),
         (None, D(2019, 1, 1), "x"), (None, D(2021, 1, 1), "y"), (2, None, None), (2, None, "z")],
        "k bigint, d date, s string",
    )
    assert rows(T.latest_per_key(df, "k", "d")) == ordered([
        (None, D(2021, 1, 1), "y"), (1, D(2020, 1, 1), "a"), (2, None, None),
    ])


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (2, 3), (1, 0), (None, 4), (5, 2)],
                               "n long, d long")
    out = df.select(rounded_ratio(F.col("n"), F.col("d"), 2).alias("r"),
                    rounded_integer_ratio(F.col("n"), F.col("d")).alias("i")).collect()
    assert [r.r for r in out] == [1.01, -1.01, 0.67, None, None, 2.5]
    assert [r.i for r in out] == [1, -1, 1, None, None, 3]


def test_completed_years(spark):
    df = spark.createDataFrame(
        [(D(2000, 2, 29), D(2001, 2, 28)), (D(2000, 2, 29), D(2001, 3, 1)),
         (D(2005, 1, 1), D(2025, 1, 1)), (D(2005, 1, 2), D(2025, 1, 1))],
        "a date, b date",
    )
    assert [r.y for r in df.select(completed_years("a", "b").alias("y")).collect()] == [0, 1, 20, 19]
