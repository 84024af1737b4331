"""Duplicate customers and the stored customer dimension, on people made up for the test."""

import datetime as dt
import itertools
import os
import random
import uuid

from gearhouse.operators import people
from gearhouse.plans.customer_dimension import CustomerDimension

from conftest import ordered, rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_pair_of_similar_names_is_found(spark):
    draw = random.Random(3)
    names = ["a b", "b a", "ab c", "é b", "aa b", "a bcd", "😀 b"]
    while len(names) < 260:
        name = draw.choice(names) if len(names) % 3 else "".join(draw.choices("abcde", k=6)) + " " + "".join(draw.choices("abcde", k=draw.randrange(1, 7)))
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(name))
            name = name[:at] + draw.choice(["", "x", name[at] + "y"]) + name[at + 1:]
        names.append(name if len(name) > 2 else "abc d")
    births = [dt.date(1990, 1, 1 + k % 2) for k in range(len(names))]  # many share a birth date
    found = people.similar_names(spark.createDataFrame(list(zip(range(len(names)), births, names)), "id long, birth date, name string"))
    expected = {(i, j) for i, j in itertools.combinations(range(len(names)), 2)
                if births[i] == births[j] and names[i] != names[j] and edits(names[i], names[j]) <= 2}
    assert {tuple(sorted(r)) for r in found.collect()} == expected and len(expected) > 100


def test_groups_of_long_chains(spark):
    links = [(k + 1, k) for k in range(1, 60)] + [(100, 102), (101, 102), (100, 102)]
    found = people.linked_groups(spark.createDataFrame(links, "a long, b long"))
    assert rows(found) == ordered([(k, 1) for k in range(1, 61)] + [(k, 100) for k in (100, 101, 102)])
    assert people.linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


CUSTOMERS = ("cust_id bigint, cust_key string, cust_firstname string, cust_lastname string, cust_maritalstatus string, "
             "cust_gender string, cust_createdate string")


def test_customers_keep_their_keys_for_good(spark, scratch):
    def extract(*people):
        return spark.createDataFrame([(i, f"AC{i}", name, "Lee", None, "F", "01-02-2020") for i, name in people], CUSTOMERS)
    dimension = CustomerDimension(spark, os.path.join(scratch, f"dimension-{uuid.uuid4().hex[:8]}"))
    columns = ("customer_key", "cust_id", "cust_firstname", "change")
    assert rows(dimension.refresh(extract((7, "Ann"), (3, " Bo "), (None, "Nobody"), (9, None))), *columns) == ordered([
        (1, 3, "Bo", "added"), (2, 7, "Ann", "added"), (3, 9, None, "added")])
    new = extract((9, None), (8, "Cy"), (7, "ann"), (1, "Di"))
    assert rows(dimension.refresh(new), *columns) == ordered([
        (1, 3, "Bo", "removed"), (2, 7, "ann", "changed"), (3, 9, None, "unchanged"), (4, 1, "Di", "added"), (5, 8, "Cy", "added")])
    again = dimension.refresh(new)
    assert rows(again, "customer_key", "cust_id", "change") == ordered([
        (1, 3, "removed"), (2, 7, "unchanged"), (3, 9, "unchanged"), (4, 1, "unchanged"), (5, 8, "unchanged")])
    back = dimension.refresh(extract((3, "Bo"), (10, "Ed")))
    assert rows(back.filter("cust_id in (3, 10)"), *columns) == ordered([(1, 3, "Bo", "unchanged"), (6, 10, "Ed", "added")])
    assert rows(dimension.current()) == rows(back)
