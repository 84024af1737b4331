"""How many units of each product will be ordered in the months ahead."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months in a forecast, and in each earlier period that it is made from.
PERIOD = 3
#: Periods before a day whose units are the inputs of its forecast: one year.
INPUTS = 4
#: Earlier days from which the forecast is learned, one period apart.
LESSONS = 4

_INPUT_COLUMNS = [f"units_{k}" for k in range(INPUTS)]


def _periods_from(day: _dt.date, periods: int) -> Column:
    return F.add_months(F.lit(day), periods * PERIOD)


def _midnight(day: Column) -> Column:
    """The day's start in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day) * 86400)


def _units(start: Column, end: Column, arrived: Column | None = None) -> Column:
    """Units ordered from ``start`` to before ``end``, of lines extracted before ``arrived`` if given."""
    counted = (F.col("sls_orderdate") >= start) & (F.col("sls_orderdate") < end)
    if arrived is not None:
        counted &= F.col("extract_time") < _midnight(arrived)
    return F.coalesce(F.sum(F.when(counted, F.col("sls_quantity"))), F.lit(0)).cast("long")


def _known_lines(day: Column) -> Column:
    return F.count_if((F.col("sls_orderdate") < day) & (F.col("extract_time") < _midnight(day)))


def demand_history(sales: DataFrame, cutoff: _dt.date) -> DataFrame:
    """One row per product with a line known at the cutoff, from one pass over the sales lines.

    ``days`` holds the cutoff (first) and the days before it that the forecast learns from. Each has
    ``known`` (lines known on that day), ``inputs`` (units of each period before it, latest first, as known
    then) and ``following`` (units of the period after it, as known at the cutoff; for the cutoff itself
    whenever extracted).
    """
    now, days = _periods_from(cutoff, 0), []
    for back in range(LESSONS + 1):
        day = _periods_from(cutoff, -back)
        inputs = [_units(_periods_from(cutoff, -back - k - 1), _periods_from(cutoff, -back - k), day) for k in range(INPUTS)]
        following = _units(day, _periods_from(cutoff, 1 - back), now if back else None)
        days.append(F.struct(_known_lines(day).alias("known"), F.array(*inputs).alias("inputs"), following.alias("following")))
    products = sales.filter("sls_prdkey is not null").groupBy(F.trim("sls_prdkey").alias("product_number"))
    return products.agg(F.array(*days).alias("days")).filter(F.col("days")[0]["known"] > 0)


def _features(rows: DataFrame, day: str) -> DataFrame:
    """``rows`` with the inputs of ``day`` as a vector."""
    spread = rows.select("*", *[F.col(day)["inputs"][k].alias(c) for k, c in enumerate(_INPUT_COLUMNS)])
    return VectorAssembler(inputCols=_INPUT_COLUMNS, outputCol="features").transform(spread)


def product_demand_forecast(sales: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Units of each product ordered in the ``PERIOD`` months before ``cutoff``, in those after it, and
    the forecast of the latter.

    A linear regression learns, from what was known on earlier days and was ordered in the period after
    them, how much each past period counts. Counts vary with their size, so products weigh inversely to
    their units: otherwise a few bestsellers would decide for all. ``sales`` are cleansed lines; lines
    without a product are ignored, and lines not known at the cutoff change no forecast. Without earlier
    days to learn from, the forecast is the period before the cutoff.
    """
    history = demand_history(sales, cutoff)
    past = history.select(F.explode(F.slice("days", 2, LESSONS)).alias("day")).filter("day.known > 0")
    level = F.aggregate("day.inputs", F.lit(0).cast("long"), lambda a, x: a + x) / INPUTS
    lessons = _features(past, "day").select(
        "features", F.col("day.following").cast("double").alias("label"), (1 / (1 + F.greatest(level, F.lit(0)))).alias("weight"))
    now = _features(history.select("product_number", F.col("days")[0].alias("now")), "now")
    before = F.col("now.inputs")[0]
    if lessons.isEmpty():
        forecasts = now.withColumn("prediction", before.cast("double"))
    else:
        forecasts = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6).fit(lessons).transform(now)
    return forecasts.select(
        "product_number", before.alias("units_before"), F.col("now.following").alias("units_actual"),
        F.greatest(F.nanvl("prediction", before.cast("double")), F.lit(0.0)).alias("units_forecast"))
