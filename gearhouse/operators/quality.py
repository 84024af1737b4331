"""Data-quality checks. Each returns the rows it flags and changes nothing.

Each check sees its table at the stage named in its docstring: most would return nothing on
finished silver tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.functions.dates import date_literal
from gearhouse.operators.cleanse import short_code, zero_to_null
from gearhouse.session import DEFAULT_AS_OF


def duplicate_keys(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Each non-NULL ``key`` seen on two or more rows, with its number of rows."""
    return key_counts(df, key, count_name).filter(F.col(count_name) > 1)


def key_counts(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Every non-NULL ``key`` with its number of rows."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def lookup_key(df: DataFrame, key: str, value) -> DataFrame:
    """All rows whose ``key`` equals ``value``; NULL keys never match."""
    return df.filter(F.col(key) == F.lit(value))


def untrimmed_values(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) for every non-NULL value with outer spaces, one pass over ``df``."""
    found = [
        F.when(
            F.col(c) != F.trim(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        )
        for c in columns
    ]
    return df.select(F.explode(F.array_compact(F.array(*found))).alias("v")).select("v.*")


def null_values(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def non_positive_values(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column) <= 0)


def inverted_intervals(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose start lies after their end, both known."""
    return df.filter(F.col(start) > F.col(end))


def out_of_order_versions(df: DataFrame, key: str = "prd_key", start: str = "prd_startdate"):
    """Rows starting after the next version of the same key, with that start as ``test``.

    The versions are ordered by start ascending, so the next start is never earlier and the
    check is empty on any input; it is kept because the source runs it. Rows without a key
    cannot have an earlier successor either and are left out of the window, so they never
    gather in one window partition.
    """
    w = Window.partitionBy(key).orderBy(F.col(start).asc_nulls_first())
    tested = df.filter(F.col(key).isNotNull()).withColumn("test", F.lead(start).over(w))
    return tested.filter(F.col(start) > F.col("test"))


def short_date_codes(sales: DataFrame, column: str = "sls_orderdate") -> DataFrame:
    """Integer date codes with fewer than seven digits, after zero codes become NULL."""
    nulled = zero_to_null(sales, column)
    return nulled.filter(short_code(F.col(column))).select(column)


def amount_mismatches(sales: DataFrame) -> DataFrame:
    """Lines whose amount differs from price times quantity, NULL counting as 0."""
    product = F.coalesce(F.col("sls_price"), F.lit(0)).cast("long") * F.coalesce(
        F.col("sls_quantity"), F.lit(0)
    )
    return sales.filter(F.coalesce(F.col("sls_sales"), F.lit(0)).cast("long") != product)


def invalid_measures(sales: DataFrame) -> DataFrame:
    """Lines whose price, quantity or amount is negative or NULL; zero passes."""
    bad = None
    for c in ("sls_price", "sls_quantity", "sls_sales"):
        cond = F.col(c).isNull() | (F.col(c) < 0)
        bad = cond if bad is None else bad | cond
    return sales.filter(bad)


def future_dates(df: DataFrame, column: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return df.filter(F.col(column) > date_literal(as_of)).select(column)


def value_domain_by_stage(stages: list[DataFrame], column: str) -> DataFrame:
    """Distinct values of ``column`` at each stage (numbered from 1), NULL included."""
    out = None
    for number, stage in enumerate(stages, start=1):
        values = stage.select(F.lit(number).alias("stage"), column).distinct()
        out = values if out is None else out.unionByName(values)
    return out
