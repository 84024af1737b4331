"""Every analytical question and data-quality check on one small warehouse with answers set by hand.

The extracts are made up for the test. Each row is there for a rule: a repeated customer id, padded names, a
future birth date, an ended product version, a repeated product row, a missing amount, a negative price.
"""

import datetime as dt

import pytest

from gearhouse.operators import analytics as A
from gearhouse.plans import quality as Q
from gearhouse.plans.warehouse import Warehouse
from gearhouse.sources.extracts import RAW_SCHEMAS, SOURCE_NAMES, Extracts

from conftest import rows

D = dt.date
SENT = dt.datetime(2024, 5, 1)
ROWS = [
    [(1, "AC1", " Ann", "Lee", "M", "F", "01-02-2020"), (2, "AC2", "Bo ", "Ray", "s", "m", "1-3-2021"),
     (2, "AC2", "Bo", "Ray", "S", None, "01-01-2019"), (3, "AC3", "Cy", "Poe", None, "U", None),
     (None, "AC4", None, "Dow", "D", "F", "31-02-2022")],
    [(10, "CP-TN-T1", "Tent", 100, "M ", "01-07-2019", "01-01-2019"), (11, "CP-TN-T1", "Tent", 120, "M ", "01-07-2021", None),
     (12, "CP-SB-B1", "Bag", None, "R ", "01-07-2020", None), (13, "WR-JK-J1", "Jacket", -5, "S ", "01-07-2020", None),
     (14, "XX-YY-Z1", "Odd", 7, "T ", "01-07-2020", None), (14, "XX-YY-Z1", "Odd", 7, "T ", "01-07-2020", None)],
    [("O1", "T1", 1, 20230105, "20230107", "20230110", 200, 2, 100, SENT), ("O1", "B1", 1, 20230105, "2023-01-20", "20230110", 50, 1, 50, SENT),
     ("O2", " T1 ", 2, 20230210, "20230211", "20230220", None, 3, 100, SENT), ("O3", "J1", 3, 20240301, None, None, 30, 1, -30, SENT),
     ("O4", "ZZ", 9, 0, "20240302", "20240303", 10, None, 10, SENT), ("O5", "T1", 1, 20240, "20240302", "20240303", 10, 1, 10, SENT),
     ("O3", "Z1", 3, 20240315, "20240316", "20240320", 7, 1, 7, SENT)],
    [("NASAC1", "1980-05-01", "F"), ("AC2", "1999-12-31", "M"), ("AC9", "1970-01-01", None), ("AC3", "2999-01-01", "M")],
    [("AC-1", "US"), ("AC-2", "DE"), ("AC-3", "France"), ("AC-4", "")],
    [("CP_TN", "Camping", "Tents", "Yes"), ("CP_SB", "Camping", "Bags", "No"), ("WR_JK", "Wear", "Jackets", "No")],
]


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(Extracts.from_sources({
        name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in zip(SOURCE_NAMES, ROWS)}))


CUSTOMERS = [
    (1, None, "AC4", None, "Dow", "Female", None, "n/a", None),
    (2, 1, "AC1", "Ann", "Lee", "Female", "USA", "Married", D(1980, 5, 1)),
    (3, 2, "AC2", "Bo", "Ray", None, "Germany", "Single", D(1999, 12, 31)),
    (4, 2, "AC2", "Bo", "Ray", "Male", "Germany", "Single", D(1999, 12, 31)),
    (5, 3, "AC3", "Cy", "Poe", "U", "France", "n/a", None),
]
PRODUCTS = [
    (1, 12, "B1", "Bag", "CP_SB", "Camping", "Bags", "No", 0, "Road", D(2020, 7, 1)),
    (2, 13, "J1", "Jacket", "WR_JK", "Wear", "Jackets", "No", -5, "Other Sales", D(2020, 7, 1)),
    (3, 14, "Z1", "Odd", "XX_YY", None, None, None, 7, "Touring", D(2020, 7, 1)),
    (4, 11, "T1", "Tent", "CP_TN", "Camping", "Tents", "Yes", 120, "Mountain", D(2021, 7, 1)),
]


def test_dimensions(wh):
    assert sorted(map(tuple, wh.dim_customers.collect())) == CUSTOMERS
    assert sorted(map(tuple, wh.dim_products.collect())) == PRODUCTS


ANSWERS = {
    "distinct_countries": ("c", {("USA",), ("Germany",), ("France",), (None,)}),
    "distinct_categories": ("p", {("Camping",), ("Wear",), (None,)}),
    "distinct_subcategories": ("p", {("Tents",), ("Bags",), ("Jackets",), (None,)}),
    "order_date_range": ("f", {(D(2023, 1, 5), D(2024, 3, 15), 1)}),
    "birthdate_range": ("c", {(D(1980, 5, 1), D(1999, 12, 31))}),
    "total_sales": ("f", {(897,)}),
    "items_sold": ("f", {(6,)}),  # lines with a quantity, not units
    "average_selling_price": ("f", {(128.1429,)}),  # 897 / 7
    "total_orders": ("f", {(4,)}),
    "total_products": ("p", {(4,)}),
    "total_customers": ("c", {(5,)}),  # a repeated customer counts twice
    "customers_by_country": ("c", {("USA", 1), ("Germany", 2), ("France", 1)}),
    "customers_by_gender": ("c", {("Female", 2), ("Male", 1), ("U", 1)}),
    "products_by_category": ("p", {("Camping", 2), ("Wear", 1), (None, 1)}),
    "average_cost_by_category": ("p", {("Camping", 60.0), ("Wear", -5.0), (None, 7.0)}),
    "revenue_by_category": ("fp", {("Camping", 850), ("Wear", 30), (None, 17)}),
    "monthly_trend": ("f", {(2023, 1, 250, 1, 2), (2023, 2, 600, 2, 2), (2024, 3, 37, 1, 2)}),
    "category_share": ("fp", {("Camping", 850, 897, 94.76), ("Wear", 30, 897, 3.34), (None, 17, 897, 1.9)}),
}


@pytest.mark.parametrize("question", ANSWERS)
def test_answers(wh, question):
    tables = {"c": wh.dim_customers, "p": wh.dim_products, "f": wh.fact}
    reads, expected = ANSWERS[question]
    found = [tuple(r) for r in getattr(A, question)(*[tables[k] for k in reads]).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_best_and_worst_products_in_order(wh):
    best = [("Tent", 800), ("Bag", 50), ("Jacket", 30), (None, 10), ("Odd", 7)]
    assert [tuple(r) for r in A.top_products(wh.fact, wh.dim_products).collect()] == best
    assert [tuple(r) for r in A.top_products(wh.fact, wh.dim_products, 2).collect()] == best[:2]
    assert [tuple(r) for r in A.bottom_products(wh.fact, wh.dim_products, 3).collect()] == best[:1:-1]


FLAGGED = {
    "raw_customer_duplicate_ids": (("cust_id", "row_count"), [(2, 2)]),
    "untrimmed_names": (("column_name", "value"), [("cust_firstname", " Ann"), ("cust_firstname", "Bo ")]),
    "product_id_counts": (("prd_id", "row_count"), [(10, 1), (11, 1), (12, 1), (13, 1), (14, 2)]),
    "null_product_costs": (("prd_id",), [(12,)]),
    "non_positive_product_costs": (("prd_id", "prd_cost"), [(13, -5)]),
    "inverted_product_intervals": (("prd_id", "prd_enddate"), [(10, D(2019, 1, 1))]),
    "out_of_order_product_versions": (("prd_id",), []),
    "inverted_rebuilt_intervals": (("prd_id", "new_enddate"), [(14, D(2020, 6, 30))]),
    "short_order_date_codes": (("sls_orderdate",), [(20240,)]),
    "sales_amount_mismatches": (("sls_ordnum", "sls_prdkey"), [("O2", " T1 "), ("O3", "J1"), ("O4", "ZZ")]),
    "invalid_sales_measures": (("sls_ordnum", "sls_quantity"), [("O4", None)]),
    "future_birthdates": (("bdate",), [(D(2999, 1, 1),)]),
    "country_domain": (("stage", "country"), [
        (1, ""), (1, "DE"), (1, "France"), (1, "US"), (2, ""), (2, "DE"), (2, "France"), (2, "USA"),
        (3, "DE"), (3, "France"), (3, "USA"), (4, "France"), (4, "Germany"), (4, "USA")]),
}


@pytest.mark.parametrize("check", FLAGGED)
def test_flagged_rows(wh, check):
    columns, expected = FLAGGED[check]
    assert rows(getattr(Q, check)(wh), *columns) == expected


def test_rows_of_one_customer(wh):
    assert rows(Q.customer_rows_by_id(wh, 2), "cust_id", "cust_firstname") == [(2, "Bo"), (2, "Bo ")]
    assert Q.customer_rows_by_id(wh, 99).count() == 0
