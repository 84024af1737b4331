"""Forecasts of product demand, and the profile of stored tables."""

import datetime as dt
import decimal
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from gearhouse.operators.analytics import SKETCH_SIZE
from gearhouse.operators.demand import demand_history, product_demand_forecast
from gearhouse.plans import warehouse as W
from gearhouse.plans.profile import profile_columns, profile_warehouse, stored_table
from gearhouse.sources.extracts import read_parquet_extracts

D = dt.date
CUTOFF = D(2024, 10, 1)
LINES = "sls_prdkey string, sls_orderdate date, extract_time timestamp, sls_quantity int"


def at(day):
    return dt.datetime.combine(day, dt.time(12), dt.timezone.utc)


def line(product, day, quantity, arrived=None):
    return product, day, at(arrived or day), quantity


def forecasts(spark, lines):
    return {r.product_number: r for r in product_demand_forecast(spark.createDataFrame(lines, LINES), CUTOFF).collect()}


@pytest.fixture(scope="module")
def steady_demand():
    """Made-up products that each sell at a rate of their own, P0 far more than the rest and nearly
    the same each day, which must not decide how the others are forecast."""
    draw, made = random.Random(5), []
    for product in range(120):
        rate = 40 if product == 0 else draw.choice([0.02, 0.05, 0.1])
        day = D(2023, 1, 1)
        while day < D(2025, 1, 1):
            sold = int(rate) + (draw.random() < rate % 1)
            made += [line(f"P{product}", day, 1)] * min(sold, 1) + ([line(f"P{product}", day, sold - 1)] if sold > 1 else [])
            day += dt.timedelta(1)
    return made


def test_forecast_beats_repeating_the_last_period(spark, steady_demand):
    found = [r for p, r in forecasts(spark, steady_demand).items() if p != "P0"]
    assert len(found) == 119 and all(r.units_forecast >= 0 for r in found)
    miss = sum(abs(r.units_forecast - r.units_actual) for r in found)
    assert miss < 0.9 * sum(abs(r.units_before - r.units_actual) for r in found)


def test_forecast_ignores_lines_unknown_at_the_cutoff(spark, steady_demand):
    known = [x for x in steady_demand if x[1] < CUTOFF]
    late = [line("P1", D(2024, 9, 1), 900, D(2024, 10, 1)), line("P2", D(2024, 12, 31), 7), line("new", D(2024, 9, 1), 5, D(2024, 10, 2))]
    whole, cut = forecasts(spark, steady_demand), forecasts(spark, known + late)
    assert {p: r.units_forecast for p, r in cut.items()} == pytest.approx({p: whole[p].units_forecast for p in cut})
    assert cut["P2"].units_actual == 7 and cut["P1"].units_before < 900 and "new" not in cut


def test_units_by_hand(spark):
    lines = [
        line(" A ", D(2024, 7, 1), 2), line("A", D(2024, 9, 30), 3), line("A", D(2024, 9, 30), 3),
        line("A", D(2024, 6, 30), 10), line("A", D(2024, 10, 1), 4, D(2025, 6, 1)), line("A", D(2024, 12, 31), 1),
        line("A", D(2025, 1, 1), 50), line("A", D(2024, 8, 1), None), line("a", D(2020, 1, 1), None),
        line(None, D(2024, 8, 1), 9), ("B", None, at(D(2024, 8, 1)), 9), line("C", D(2024, 11, 1), 9)]
    assert {p: (r.units_before, r.units_actual) for p, r in forecasts(spark, lines).items()} == {"A": (8, 5), "a": (0, 0)}
    day = {r.product_number: r.days for r in demand_history(spark.createDataFrame(lines, LINES), CUTOFF).collect()}["A"]
    assert [day[0].inputs, day[1].inputs, day[1].following] == [[8, 10, 0, 0], [10, 0, 0, 0], 8]


def test_forecast_without_a_past_or_any_line(spark):
    assert [(r.units_before, r.units_forecast) for r in forecasts(spark, [line("A", D(2024, 9, 1), 3)]).values()] == [(3, 3.0)]
    assert forecasts(spark, []) == {}


def test_profile_of_odd_values(spark):
    schema = "text string, n int, d double, m decimal(10,3), day date, time timestamp, none string"
    table = spark.createDataFrame([
        ("", -5, 0.1, decimal.Decimal("100.000"), D(2024, 2, 29), dt.datetime(2024, 1, 1, 23, 59, 59, 999999, dt.timezone.utc), None),
        (" a", 10, 1.5e7, decimal.Decimal("0.500"), None, dt.datetime(1969, 12, 31, 23, 59, 59, 500000, dt.timezone.utc), None),
        ("A", 9, -0.0, None, D(1999, 1, 1), None, None),
        ("a", 9, 0.0, decimal.Decimal("0.000"), D(1999, 1, 1), None, None),
        ("é", None, None, None, None, None, None)], schema)
    expected = [
        ("text", 5, 0, 5, "", "é"), ("n", 5, 1, 3, "-5", "10"), ("d", 5, 1, 3, "0", "15000000"), ("m", 5, 2, 3, "0", "100"),
        ("day", 5, 2, 2, "1999-01-01", "2024-02-29"), ("time", 5, 3, 2, "1969-12-31 23:59:59", "2024-01-01 23:59:59"),
        ("none", 5, 5, 0, None, None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/New_York", zone):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [tuple(r) for r in profile_columns(table).collect()] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r)[1:] for r in profile_columns(table.limit(0)).collect()] == [(0, 0, 0, None, None)] * 7


def test_profile_estimates_many_values_closely(spark):
    rows = profile_columns(spark.range(300_000).select("id", F.concat(F.lit("k"), F.col("id") % 100).alias("few"))).collect()
    assert abs(rows[0].distinct_values - 300_000) < 15_000 and rows[1].distinct_values == 100


@pytest.mark.parametrize("extracts", ["sf0.001", "odd"])
def test_profile_of_a_stored_warehouse_counts_what_is_stored(spark, data_dir, scratch, extracts):
    root = os.path.join(scratch, f"profiled-{uuid.uuid4().hex[:8]}")
    written = W.refresh_warehouse(spark, read_parquet_extracts(spark, os.path.join(data_dir, extracts)), root).collect()
    tables = [(r.layer, r.table_name) for r in written]
    found = {(r.layer, r.table_name, r.column_name): r for r in profile_warehouse(spark, root, tables).collect()}
    columns = 0
    for layer, name in tables:
        stored = stored_table(spark, root, layer, name)
        rows = stored.collect()
        for k, column in enumerate(stored.columns):
            values, r = [x[k] for x in rows if x[k] is not None], found[layer, name, column]
            assert (r.rows, r.null_values) == (len(rows), len(rows) - len(values))
            different = len(set(values))
            assert r.distinct_values == (different if different <= 2**SKETCH_SIZE else pytest.approx(different, rel=0.05))
            if values and isinstance(values[0], (str, int, dt.date)) and not isinstance(values[0], dt.datetime):
                assert (r.min_value, r.max_value) == (str(min(values)), str(max(values)))
            columns += 1
    assert len(found) == columns
