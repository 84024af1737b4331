"""Questions to a stored warehouse, and sales lines added to it."""

import datetime as dt
import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from gearhouse.plans import jobs
from gearhouse.plans import warehouse as W
from gearhouse.plans.answers import control_total
from gearhouse.plans.increments import StoredSales, monthly_change
from gearhouse.sources.bronze import typed_extracts
from gearhouse.sources.extracts import SALES, read_parquet_extracts

from conftest import ordered, rows

CUTOFF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def build(spark, raw, scratch):
    """A stored warehouse, silver and gold, of the given extracts."""
    target = os.path.join(scratch, f"stored-{uuid.uuid4().hex[:8]}")
    W.silver_build(spark, typed_extracts(raw), f"{target}/silver")
    W.gold_build(spark, W.read_silver(spark, f"{target}/silver"), f"{target}/gold")
    return target


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_control_total_of_text_and_of_nulls_is_null(spark):
    df = spark.createDataFrame([("a", 1, None, 2.5), ("b", None, None, 1.0)], "t string, n int, m bigint, d double")
    assert df.select("n", "t", "m", "d").agg(control_total(df)).first()[0] == 4.5
    assert df.agg(control_total(df.select("t"))).first()[0] is None
    assert df.agg(control_total(df.select("m"))).first()[0] is None


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_added_lines_give_the_tables_of_a_full_build(spark, folder, scratch, monkeypatch):
    raw = read_parquet_extracts(spark, folder)
    early = raw.sales.filter(F.col("extract_time") < F.lit(CUTOFF))
    stored = StoredSales(spark, build(spark, W.Extracts.from_sources({**raw.by_source(), SALES: early}), scratch))
    full = build(spark, raw, scratch)
    base = stored.fact()

    def stopped(*_):
        raise KeyboardInterrupt("stopped between the writes and the commit")
    monkeypatch.setattr(stored.log, "record", stopped)
    with pytest.raises(KeyboardInterrupt):
        stored.refresh(raw.sales)
    assert stored.fact().count() == base.count()
    monkeypatch.undo()

    change = stored.refresh(raw.sales).collect()
    assert same_rows(stored.silver(), spark.read.parquet(f"{full}/silver/silver_sales"))
    assert same_rows(stored.fact(), spark.read.parquet(f"{full}/gold/gold_fact_sales"))
    assert sum(r.lines_added for r in change) == stored.fact().count() - base.count() > 0
    assert stored.refresh(raw.sales).count() == 0
    assert same_rows(stored.fact(), spark.read.parquet(f"{full}/gold/gold_fact_sales"))


def test_months_with_and_without_earlier_sales(spark):
    schema = "order_date date, sales_amount int"
    day = dt.date
    before = spark.createDataFrame([(day(2024, 1, 5), 10), (day(2024, 2, 1), None), (None, 3), (day(2023, 1, 1), 99)], schema)
    added = spark.createDataFrame([(day(2024, 1, 9), 5), (day(2024, 1, 9), 5), (day(2024, 2, 2), None), (None, None),
                                   (day(2024, 3, 1), 7)], schema)
    assert rows(monthly_change(before, added)) == ordered([
        (2024, 1, 2, 10, 20), (2024, 2, 1, None, None), (None, None, 1, 3, 3), (2024, 3, 1, None, 7)])


def test_refresh_job_reports_the_months_of_late_lines(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    found = jobs.warehouse_incremental_refresh(spark, folder, CUTOFF)
    late = con.execute(f"SELECT count(*) FROM read_parquet('{folder}/{SALES}.parquet') WHERE extract_time >= '2024-06-01 00:00:00+00'").fetchone()[0]
    assert found.columns == ["year", "month", "lines_added", "sales_before", "sales_after"]
    assert found.agg(F.sum("lines_added")).first()[0] >= 0.9 * late
