"""What every column of a stored warehouse holds: gaps, different values, smallest and largest."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearhouse.operators.analytics import SKETCH_SIZE
from gearhouse.plans.commits import CommitLog
from gearhouse.plans.increments import StoredSales


def as_text(value: Column, kind: T.DataType) -> Column:
    """A value as readers expect it: numbers in plain decimals without trailing zeros, days as
    yyyy-MM-dd, times as yyyy-MM-dd HH:mm:ss in UTC whatever the session's time zone."""
    if isinstance(kind, T.TimestampType):
        start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return (start + F.make_dt_interval(secs=F.unix_seconds(value))).cast("string")
    if isinstance(kind, T.FractionalType):
        # Through text, so that 0.1 stays 0.1; what no decimal can hold keeps its exponent.
        plain = value.cast("string").try_cast("decimal(38,18)").cast("string")
        return F.coalesce(F.regexp_replace(plain, r"\.?0+$", ""), value.cast("string"))
    return value.cast("string")


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column of ``table``: column_name, rows, null_values, distinct_values, min_value and
    max_value.

    The table is read once, and only a sketch of each column leaves a task. Different values are counted
    exactly up to 2 ** SKETCH_SIZE; beyond, the standard error is below 1 %. Text is compared by code point.
    """
    def described(field: T.StructField) -> Column:
        column = F.col(f"`{field.name}`")
        # Hashed, because a sketch takes neither dates nor the empty string for a value.
        value = F.when(column.isNotNull(), F.xxhash64(column))
        return F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(column.isNull()).alias("null_values"),
            F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_SIZE)), F.lit(0)).cast("long").alias("distinct_values"),
            as_text(F.min(column), field.dataType).alias("min_value"), as_text(F.max(column), field.dataType).alias("max_value"))
    return table.agg(F.array(*[described(f) for f in table.schema]).alias("columns")).select(F.inline("columns"))


def stored_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """A table of the warehouse stored under ``root``, with the sales lines that were added later."""
    if layer == "bronze":
        return CommitLog(spark, f"{root}/bronze").read(name)
    if name == "silver_sales":
        return StoredSales(spark, root).silver()
    if name == "gold_fact_sales":
        return StoredSales(spark, root).fact()
    return spark.read.parquet(f"{root}/{layer}/{name}")


def profile_warehouse(spark: SparkSession, root: str, tables: Iterable[tuple[str, str]]) -> DataFrame:
    """``profile_columns`` of the given tables, (layer, table_name), stored under ``root``."""
    return reduce(DataFrame.unionByName, (
        profile_columns(stored_table(spark, root, layer, name)).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")
        for layer, name in tables))
