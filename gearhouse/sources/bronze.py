"""Typed bronze tables and the restartable bronze load.

Bronze keeps every raw row, repeats included, with the source column names. Integers stay
integers and text stays as sent; only dates change type. A value longer than its source limit,
or a ship, due or birth date that does not parse, fails its whole source, as the database load
it replaces would; the other sources still load.

The load is restartable. Each source is written to a fresh attempt folder and becomes visible
only when a commit record naming that folder is written after the data. A run stopped at any
point leaves at most an attempt folder that no commit names, which readers never see; the next
run skips committed sources and loads the rest again from scratch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.plans.commits import CommitLog
from gearhouse.functions.dates import parse_compact_or_iso, parse_day_month_year, parse_iso
from gearhouse.sources.extracts import (
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
    SOURCE_NAMES,
    TEXT_LIMITS,
    Extracts,
    conform_schema,
    read_csv_source,
)

# Date columns parsed without failing the source: bad text becomes NULL.
LENIENT_DATES = {
    CUSTOMERS: ("cust_createdate",),
    PRODUCTS: ("prd_startdate", "prd_enddate"),
}
# Date columns whose unparseable text fails the source.
STRICT_DATES = {
    SALES: {"sls_shipdate": parse_compact_or_iso, "sls_duedate": parse_compact_or_iso},
    DEMOGRAPHICS: {"bdate": parse_iso},
}

STATUS_SCHEMA = "source string, status string, rows bigint"


def parse_dates(df: DataFrame, columns) -> DataFrame:
    """Parse day-month-year text columns to dates; bad text becomes NULL; absent columns skip."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_day_month_year(c) for c in present})


def typed_extract(name: str, df: DataFrame) -> DataFrame:
    """The bronze form of one extract: dates parsed, everything else unchanged."""
    out = parse_dates(df, LENIENT_DATES.get(name, ()))
    strict = STRICT_DATES.get(name, {})
    if strict:
        out = out.withColumns({c: parse(c) for c, parse in strict.items() if c in out.columns})
    return out


def guarded_extract(name: str, df: DataFrame) -> DataFrame:
    """``typed_extract`` that raises on the first value bronze cannot hold."""
    checks: dict[str, Column] = {}
    for c, limit in TEXT_LIMITS.get(name, {}).items():
        checks[c] = F.when(
            F.length(c) > limit,
            F.raise_error(F.lit(f"{name}.{c}: value longer than {limit} characters")),
        ).otherwise(F.col(c))
    out = df.withColumns(checks) if checks else df
    out = parse_dates(out, LENIENT_DATES.get(name, ()))
    strict = {}
    for c, parse in STRICT_DATES.get(name, {}).items():
        parsed = parse(c)
        strict[c] = F.when(
            F.col(c).isNotNull() & parsed.isNull(),
            F.raise_error(F.lit(f"{name}.{c}: date text does not parse")),
        ).otherwise(parsed)
    return out.withColumns(strict) if strict else out


def typed_extracts(extracts: Extracts) -> Extracts:
    return extracts.map(typed_extract)


def length_violations(name: str, df: DataFrame) -> DataFrame:
    """Every value of ``df`` longer than its source limit, one row per row and column.

    One pass over the extract: the over-long values of a row are gathered into an array and
    exploded, so rows without violations produce nothing.
    """
    limits = TEXT_LIMITS.get(name, {})
    found = [
        F.when(
            F.length(c) > limit,
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("value"),
                F.length(c).alias("value_length"),
            ),
        )
        for c, limit in limits.items()
    ]
    exploded = df.select(F.explode(F.array_compact(F.array(*found))).alias("v"))
    return exploded.select(
        F.lit(name).alias("source"),
        "v.column_name",
        "v.value",
        F.col("v.value_length").cast("int").alias("value_length"),
    )


def all_length_violations(extracts: Extracts) -> DataFrame:
    frames = [length_violations(n, df) for n, df in extracts.by_source().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class LoadStatus:
    source: str
    status: str
    rows: int
    location: str | None = None
    error: str | None = None


def load_bronze(spark: SparkSession, extracts: Extracts, target: str) -> list[LoadStatus]:
    """Load each extract into ``target`` once; safe to rerun after a stop at any point.

    Committed sources are not written again, so rerunning a completed load changes nothing.
    A source that fails is reported with its error and the next one still loads.
    """
    frames = extracts.by_source()
    return load_sources(spark, {name: (lambda df=df: df) for name, df in frames.items()}, target)


def load_sources(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]],
                 target: str) -> list[LoadStatus]:
    """``load_bronze`` over sources given as functions that build each raw DataFrame, so that
    a source whose file cannot even be read or bound is reported like any other failure."""
    log = CommitLog(spark, target)
    done = log.committed()
    statuses = []
    for name, build in sources.items():
        if name in done:
            location, rows = done[name]
            statuses.append(LoadStatus(name, "loaded", rows, location))
            continue
        try:
            location, rows = log.write(name, guarded_extract(name, build()))
        except Exception as exc:  # a bad file or value fails this source only
            statuses.append(LoadStatus(name, "failed", 0, None, str(exc)))
            continue
        statuses.append(LoadStatus(name, "loaded", rows, location))
    return statuses


def ingest_csv_sources(spark: SparkSession, manifest: Mapping[str, str],
                       target: str, multi_line: bool = False) -> list[LoadStatus]:
    """Load CSV extracts, given as source name -> path (a file or a folder of files), into bronze
    under ``target``. ``multi_line`` is for extracts whose text holds line breaks; each file is then
    read by one task, so large extracts should come as several files."""
    return load_sources(
        spark,
        {name: (lambda n=name, p=path: conform_schema(read_csv_source(spark, p, multi_line), n))
         for name, path in manifest.items()},
        target,
    )


def status_frame(spark: SparkSession, statuses: list[LoadStatus]) -> DataFrame:
    return spark.createDataFrame([(s.source, s.status, s.rows) for s in statuses], STATUS_SCHEMA)


def load_report(spark: SparkSession, statuses: list[LoadStatus]) -> DataFrame:
    """``status_frame`` with the NULLs of each written table, all columns together, so that a file
    whose fields went missing or whose dates didn't parse stands out. A failed source has none."""
    out = status_frame(spark, [s for s in statuses if not s.location]).withColumn(
        "null_values", F.lit(0).cast("long"))
    for s in statuses:
        if s.location:
            stored = spark.read.parquet(s.location)
            nulls = sum((F.count_if(F.col(c).isNull()) for c in stored.columns), F.lit(0).cast("long"))
            out = out.unionByName(stored.agg(nulls.alias("null_values")).select(
                F.lit(s.source).alias("source"), F.lit(s.status).alias("status"),
                F.lit(s.rows).cast("long").alias("rows"), "null_values"))
    return out


def scan_table(spark: SparkSession, location: str, columns=None) -> DataFrame:
    """Read a stored layer table, whole or only ``columns`` (pruned at the scan)."""
    df = spark.read.parquet(location)
    return df.select(*columns) if columns else df


def read_bronze(spark: SparkSession, target: str) -> Extracts:
    """The committed bronze tables under ``target``."""
    done = CommitLog(spark, target).committed()
    missing = [n for n in SOURCE_NAMES if n not in done]
    if missing:
        raise ValueError(f"bronze sources not loaded under {target}: {missing}")
    return Extracts.from_sources({n: spark.read.parquet(done[n][0]) for n in SOURCE_NAMES})
