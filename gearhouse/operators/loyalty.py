"""Which customers come back: retention by cohort, scores for who will order again, and customers
ranked by recency, frequency and value."""

from __future__ import annotations

import datetime as _dt
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.operators.keys import number_rows
from gearhouse.session import written_once


def customer_retention(fact: DataFrame) -> DataFrame:
    """Customers and sales of each monthly cohort in its first and every later month.

    Lines are first summed per customer and month, so an account with very many lines is a few rows.
    """
    monthly = fact.filter("order_date is not null and customer_key is not null").groupBy(
        "customer_key", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales_amount").alias("sales"))
    won = F.min("month").over(Window.partitionBy("customer_key"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = monthly.withColumn("cohort_month", won).groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast("long").alias("sales"))
    # In its first month all of a cohort ordered.
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "sales")


#: Months ahead for which reorders are predicted.
AHEAD = 3
#: Days before the day of a score in which orders are counted, each span an input of the score.
SPANS = (30, 91, 182, 365, 730)


def _day(day: _dt.date, months: int = 0) -> Column:
    return F.add_months(F.lit(day), months)


def _known(lines: DataFrame, until: Column) -> DataFrame:
    """The lines ordered before a day that had also arrived by then."""
    return lines.filter((F.col("sls_orderdate") < until) & (F.col("extract_time") < until.cast("timestamp")))


def _ordering(lines: DataFrame, start: Column, end: Column) -> DataFrame:
    """Customers with an order from ``start`` to before ``end``."""
    return lines.filter((F.col("sls_orderdate") >= start) & (F.col("sls_orderdate") < end)).select(
        F.col("sls_custid").alias("customer_id"), F.lit(1.0).alias("reorders")).distinct()


def order_history(lines: DataFrame, until: Column) -> DataFrame:
    """One row per customer with lines known on the day ``until``: customer_id, orders_before and
    the inputs of the score, none of which looks past that day.

    Lines are dealt out by customer and order, so that an account with very many orders is spread over
    all tasks, and no task holds the orders of more lines than it was dealt."""
    orders = _known(lines, until).repartition("sls_custid", "sls_ordnum").groupBy(F.col("sls_custid").alias("customer_id"), "sls_ordnum").agg(
        F.min("sls_orderdate").alias("first"), F.max("sls_orderdate").alias("last"))
    ago = F.date_diff(until, F.col("last"))
    rows = orders.groupBy("customer_id").agg(
        F.count("sls_ordnum").alias("orders_before"), F.min(ago).alias("since_last"),
        F.max(F.date_diff(until, F.col("first"))).alias("since_first"),
        *[F.count_if(ago <= days).alias(f"within_{days}") for days in SPANS])
    inputs = [F.log1p(c).alias(f"log_{c}") for c in ("orders_before", "since_last", "since_first", *(f"within_{d}" for d in SPANS))]
    pace = F.log1p(F.col("orders_before") * 365 / F.greatest("since_first", F.lit(30))).alias("log_pace")
    return rows.select("customer_id", "orders_before", F.array(*inputs, pace).alias("inputs"))


def customer_reorder_scores(sales: DataFrame, customers: DataFrame, cutoff: _dt.date) -> DataFrame:
    """How likely each known customer is to order within ``AHEAD`` months from ``cutoff``, and whether
    they did.

    A logistic regression learns from the day ``AHEAD`` months before: from what was known then and who had
    ordered by the cutoff. It is then applied to what is known at the cutoff. ``sales`` are cleansed
    lines and ``customers`` the raw customer extract; lines of customers it doesn't name are ignored.
    """
    ids = customers.select(F.col("cust_id").alias("customer_id")).distinct()
    lines = sales.select("sls_custid", "sls_ordnum", "sls_orderdate", "extract_time")
    now, before = _day(cutoff), _day(cutoff, -AHEAD)
    zero = F.coalesce("reorders", F.lit(0.0))

    def as_vector(rows: DataFrame) -> DataFrame:
        width = len(SPANS) + 4
        spread = rows.select("*", *[F.col("inputs")[k].alias(f"input_{k}") for k in range(width)])
        return VectorAssembler(inputCols=[f"input_{k}" for k in range(width)], outputCol="features").transform(spread)

    def history(until: Column) -> DataFrame:
        return order_history(lines, until).join(ids, "customer_id", "left_semi")

    past = history(before).join(_ordering(_known(lines, now), before, now), "customer_id", "left")
    past = as_vector(written_once(past.withColumn("label", zero), "past-orders")).select("features", "label")
    known = as_vector(history(now))
    if past.isEmpty():
        scored = known.withColumn("score", F.lit(0.0))
    else:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(past)
        scored = model.transform(known).withColumn("score", vector_to_array("probability")[1])
    return scored.join(_ordering(lines, now, _day(cutoff, AHEAD)), "customer_id", "left").select(
        "customer_id", "orders_before", (zero > 0).alias("reordered"), "score")


#: Scores run from 1 to this.
SCORES = 5


def _score(customers: DataFrame, measure: str) -> Column:
    """1 for the fifth of the customers with the lowest ``measure`` up to 5 for the highest, ties by
    customer_key; sizes differ by one at most.

    Customers are ranked by a sort over all tasks. Only the last one of each fifth comes back, and every
    customer is then compared with those four.
    """
    ranked = number_rows(customers.select(measure, "customer_key"), [measure, "customer_key"], "__rank")
    total = ranked.count()
    sizes = [total // SCORES + (k < total % SCORES) for k in range(SCORES)]
    ends = [end for end in accumulate(sizes) if end < total]
    last = ranked.filter(F.col("__rank").isin(ends)).orderBy("__rank").collect()
    above = [F.struct(measure, "customer_key") > F.struct(F.lit(r[measure]).alias(measure), F.lit(r["customer_key"]).alias("customer_key"))
             for r in last]
    return sum((x.cast("int") for x in above), F.lit(1))


def customer_rfm_scores(fact: DataFrame) -> DataFrame:
    """Each customer's last order, orders and spend, scored from 1 to 5 by recency, frequency and
    value."""
    orders = fact.filter("order_date is not null and customer_key is not null").groupBy("customer_key", "order_number").agg(
        F.max("order_date").alias("last"), F.sum("sales_amount").alias("sales"))
    customers = written_once(orders.groupBy("customer_key").agg(
        F.max("last").alias("last_order"), F.count("order_number").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("spend")), "customer-values")
    return customers.select("*", *[_score(customers, measure).alias(f"{name}_score") for measure, name in (
        ("last_order", "recency"), ("orders", "frequency"), ("spend", "value"))])
