"""Retention, reorder scores and products bought together, on sales made up for the test."""

import collections
import datetime as dt
import itertools
import random

import pytest

from gearhouse.operators import baskets, loyalty

from conftest import ordered, rows

D = dt.date
LINES = "sls_ordnum string, sls_prdkey string, sls_custid bigint, sls_orderdate date, extract_time timestamp"


def test_products_bought_together_equals_counting_every_pair(spark):
    draw = random.Random(1)
    lines = [(f"O{draw.randrange(300)}", f" P{min(draw.randrange(12), draw.randrange(12))} ") for _ in range(900)]
    lines += [(f"O{k}", "P0") for k in range(0, 300, 2)]  # a best-seller
    lines += [(None, "P1"), (None, "P2"), ("O1", None), ("O1", "unknown"), ("O2", "p1"), ("O3", "P11"), lines[0]]
    products = spark.createDataFrame([(f"P{k}",) for k in range(12)] * 2 + [(None,), (" P1",), ("never sold",)], "prd_key2 string")
    found = baskets.products_bought_together(spark.createDataFrame(lines, "sls_ordnum string, sls_prdkey string"), products)

    held = collections.defaultdict(set)
    for order, product in lines:
        if order and product and product.strip() in {f"P{k}" for k in range(12)}:
            held[order].add(product.strip())
    sold = collections.Counter(p for basket in held.values() for p in basket)
    shared = collections.Counter(pair for basket in held.values() for pair in itertools.permutations(basket, 2))
    expected = []
    for p in sold:
        best = sorted((-n, b) for (a, b), n in shared.items() if a == p)[:5]
        expected += [(p, k, q, -n, sold[p], pytest.approx(-n * len(held) / sold[p] / sold[q])) for k, (n, q) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_retention_by_cohort(spark):
    fact = spark.createDataFrame(
        [(1, D(2023, 11, 5), 10), (1, D(2023, 11, 9), None), (1, D(2024, 1, 1), 5), (2, D(2023, 11, 30), 1),
         (3, D(2024, 1, 31), None), (3, None, 99), (None, D(2023, 1, 1), 99)],
        "customer_key bigint, order_date date, sales_amount int")
    assert rows(loyalty.customer_retention(fact)) == ordered([
        (D(2023, 11, 1), 0, 2, 2, 1.0, 11), (D(2023, 11, 1), 2, 1, 2, 0.5, 5), (D(2024, 1, 1), 0, 1, 1, 1.0, None)])


@pytest.fixture(scope="module")
def history():
    """Customers who order about every 20 days, or hardly ever; every third order arrives late."""
    draw, made = random.Random(2), []
    for customer in range(300):
        day = D(2023, 1, 1) + dt.timedelta(draw.randrange(200))
        while day < D(2025, 1, 1):
            arrived = day + dt.timedelta(draw.choice([1, 2, 60]))
            made.append((f"O{len(made)}", "P", customer, day, dt.datetime.combine(arrived, dt.time())))
            day += dt.timedelta(draw.randrange(1, 40) if customer % 3 else draw.randrange(150, 600))
    return made


def scores(spark, lines, cutoff=D(2024, 10, 1)):
    customers = spark.createDataFrame([(k,) for k in range(290)] * 2 + [(None,)], "cust_id bigint")
    found = loyalty.customer_reorder_scores(spark.createDataFrame(lines, LINES), customers, cutoff)
    return {r.customer_id: r for r in found.collect()}


def test_reorder_scores_rank_frequent_customers_first(spark, history):
    found = scores(spark, history)
    known = [x for x in history if x[3] < D(2024, 10, 1) and x[4] < dt.datetime(2024, 10, 1) and x[2] < 290]
    assert {c: r.orders_before for c, r in found.items()} == collections.Counter(x[2] for x in known)
    after = {x[2] for x in history if D(2024, 10, 1) <= x[3] < D(2025, 1, 1)}
    assert all(r.reordered == (c in after) and 0 <= r.score <= 1 for c, r in found.items())
    pairs = [(a.score, b.score) for a in found.values() if a.reordered for b in found.values() if not b.reordered]
    assert sum(a > b for a, b in pairs) > 0.9 * len(pairs)


def test_reorder_scores_do_not_look_ahead(spark, history):
    known = [x for x in history if x[3] < D(2024, 10, 1) and x[4] < dt.datetime(2024, 10, 1)]
    late = [("late", "P", 5, D(2024, 9, 1), dt.datetime(2024, 12, 1)), ("next", "P", 6, D(2024, 11, 1), dt.datetime(2024, 11, 2))]
    whole, cut = scores(spark, history), scores(spark, known + late)
    assert {c: r.score for c, r in whole.items()} == pytest.approx({c: r.score for c, r in cut.items()})
    assert [c for c, r in cut.items() if r.reordered] == [6]


def test_reorder_scores_without_a_past_or_any_line(spark):
    new = [("O1", "P", 1, D(2024, 9, 1), dt.datetime(2024, 9, 2)), (None, "P", 1, D(2024, 9, 1), dt.datetime(2024, 9, 2))]
    assert [(r.orders_before, r.reordered, r.score) for r in scores(spark, new).values()] == [(1, False, 0.0)]
    assert scores(spark, []) == {}
