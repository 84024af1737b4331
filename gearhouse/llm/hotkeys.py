"""Lookups by a key that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.llm.staging import stage

#: A key with more than this part of all rows is hot, so there are at most that many hot keys.
HOT_PART = 1000


def lookup(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` left-joined with ``table``, which has one row for each value of ``keys``.

    The table's rows for hot keys, at most ``HOT_PART`` of them, are broadcast, so the rows of such a
    key stay where they are. All other rows are joined by a shuffle in which no key is large. Keys
    must not be null. ``rows`` is read three times, so it should be a stored table.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = stage(sizes.filter(F.col("_rows") * HOT_PART > rows.count()).select(*keys), "hot-keys")
    found = stage(hot.join(table, keys, "left"), "hot-rows")
    return rows.join(F.broadcast(found), keys).unionByName(
        rows.join(F.broadcast(hot), keys, "left_anti").join(table, keys, "left"))
