"""Cleansing steps. Each takes and returns a DataFrame and names its columns as arguments.

Deletions keep rows whose predicate is NULL, as a SQL ``DELETE ... WHERE`` does: a NULL date is
never "too short" or "in the future".
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.functions.dates import date_code_to_date, date_literal
from gearhouse.functions.numbers import rounded_integer_ratio

# Source code lists and the values they decode to.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY_ALIASES_USA = ("US", "USA", "UNITED STATES")
COUNTRY_ALIASES_GERMANY = ("DE",)


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def recode(c: Column, codes: Mapping[str, str], key: Column | None = None,
           otherwise: Column | None = None) -> Column:
    """Map code values to labels; ``key`` is what is matched (default ``c``)."""
    key = c if key is None else key
    out = None
    for code, label in codes.items():
        out = (F.when if out is None else out.when)(key == code, F.lit(label))
    return out.otherwise(c if otherwise is None else otherwise)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str,
                   ties: Iterable[str] | None = None) -> DataFrame:
    """One row per ``key`` (NULL keys form one group): the latest ``order`` wins, a NULL
    ``order`` loses, and the remaining columns break ties ascending, NULLs first.

    The ``row_number() = 1`` filter lets Spark keep only each key's best row on the map side
    before the shuffle, so even a key holding a large share of the rows moves one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ties = [c for c in (ties if ties is not None else df.columns) if c not in (*keys, order)]
    w = Window.partitionBy(*keys).orderBy(
        F.col(order).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties]
    )
    return df.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces; NULL stays NULL."""
    return df.withColumns({c: F.trim(c) for c in columns})


def decode_gender(df: DataFrame, column: str = "cust_gender") -> DataFrame:
    """``F``/``M`` (any case) to ``Female``/``Male``; other values, NULL included, kept."""
    return df.withColumn(column, recode(F.col(column), GENDER_CODES, key=F.upper(column)))


def decode_marital_status(df: DataFrame, column: str = "cust_maritalstatus") -> DataFrame:
    """``S``/``M`` (any case) to ``Single``/``Married``; anything else, NULL included, ``n/a``."""
    return df.withColumn(
        column,
        recode(F.col(column), MARITAL_STATUS_CODES, key=F.upper(column), otherwise=F.lit("n/a")),
    )


def derive_category_id(df: DataFrame, key: str = "prd_key", out: str = "cat_id") -> DataFrame:
    """The first five characters of the product key, ``-`` replaced by ``_``."""
    return df.withColumn(out, F.replace(F.substring(key, 1, 5), F.lit("-"), F.lit("_")))


def derive_product_number(df: DataFrame, key: str = "prd_key", out: str = "prd_key2"):
    """The product key from its seventh character on."""
    return df.withColumn(out, F.substring(F.col(key), 7, 2147483647))


def fill_missing(df: DataFrame, column: str, value) -> DataFrame:
    """NULL becomes ``value``; other values, negatives included, stay."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def decode_product_line(df: DataFrame, column: str = "prd_line") -> DataFrame:
    """Trimmed ``M``/``R``/``S``/``T`` (any case) to their names; anything else kept as sent."""
    return df.withColumn(
        column, recode(F.col(column), PRODUCT_LINE_CODES, key=F.upper(F.trim(column)))
    )


def rebuild_end_dates(df: DataFrame, key: str = "prd_key", start: str = "prd_startdate",
                      out: str = "new_enddate", ties: Iterable[str] | None = None) -> DataFrame:
    """Each version ends the day before the next version of its key starts.

    Versions are ordered by start, then by the remaining columns ascending, NULLs first. The
    last version, and rows with a NULL key or start, get a NULL end. Rows without a key or start
    bypass the window, so they never gather in one window partition.
    """
    ties = [c for c in (ties if ties is not None else df.columns) if c not in (key, start, out)]
    dated = F.col(key).isNotNull() & F.col(start).isNotNull()
    w = Window.partitionBy(key).orderBy(
        F.col(start).asc(), *[F.col(c).asc_nulls_first() for c in ties]
    )
    versioned = df.filter(dated).withColumn(out, F.date_sub(F.lead(start).over(w), 1))
    undated = df.filter(~dated).withColumn(out, F.lit(None).cast("date"))
    return versioned.unionByName(undated)


def zero_to_null(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.nullif(F.col(column), F.lit(0)))


def short_code(c: Column, min_length: int = 7) -> Column:
    return F.length(c.cast("string")) < min_length


def drop_short_date_codes(df: DataFrame, column: str, min_length: int = 7) -> DataFrame:
    """Remove rows whose integer date code has fewer than ``min_length`` digits; NULL stays."""
    return drop_where(df, short_code(F.col(column), min_length))


def date_code_column_to_date(df: DataFrame, column: str) -> DataFrame:
    """Integer ``yyyyMMdd`` codes to dates; impossible days become NULL."""
    return df.withColumn(column, date_code_to_date(column))


def _not_positive(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) <= 0)


def repair_sales_amount(df: DataFrame, sales="sls_sales", quantity="sls_quantity",
                        price="sls_price") -> DataFrame:
    """A NULL or non-positive amount becomes price times quantity (the unrepaired price), or
    NULL if that is too large for the column."""
    rebuilt = (F.col(price).cast("long") * F.col(quantity)).try_cast("int")
    return df.withColumn(sales, F.when(_not_positive(sales), rebuilt).otherwise(F.col(sales)))


def repair_unit_price(df: DataFrame, sales="sls_sales", quantity="sls_quantity",
                      price="sls_price", method: str = "multiply") -> DataFrame:
    """A NULL or non-positive price is rebuilt from the repaired amount.

    ``multiply`` (the source's rule) takes amount times quantity, NULL if too large; ``divide`` takes amount over
    quantity, rounded half away from zero, NULL for a zero quantity.
    """
    if method == "multiply":
        rebuilt = (F.col(sales).cast("long") * F.col(quantity)).try_cast("int")
    elif method == "divide":
        rebuilt = rounded_integer_ratio(F.col(sales), F.col(quantity))
    else:
        raise ValueError(f"unknown price repair {method!r}")
    return df.withColumn(price, F.when(_not_positive(price), rebuilt).otherwise(F.col(price)))


def absolute_value(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.abs(column))


def strip_marker(df: DataFrame, column: str, marker: str) -> DataFrame:
    """Remove every occurrence of ``marker`` (case-sensitive), not only a prefix."""
    return df.withColumn(column, F.replace(F.col(column), F.lit(marker), F.lit("")))


def drop_future_dates(df: DataFrame, column: str, as_of: _dt.date) -> DataFrame:
    """Remove rows dated after ``as_of``; NULL dates and ``as_of`` itself stay."""
    return drop_where(df, F.col(column) > date_literal(as_of))


def standardize_usa(df: DataFrame, column: str = "country") -> DataFrame:
    return df.withColumn(
        column,
        F.when(F.upper(column).isin(*COUNTRY_ALIASES_USA), F.lit("USA")).otherwise(F.col(column)),
    )


def standardize_germany(df: DataFrame, column: str = "country") -> DataFrame:
    return df.withColumn(
        column,
        F.when(F.upper(column).isin(*COUNTRY_ALIASES_GERMANY), F.lit("Germany")).otherwise(
            F.col(column)
        ),
    )


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Remove rows whose value is NULL or the empty string; a value of only spaces stays."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != ""))
