"""The six raw extracts and their source-side rules.

The CRM sends customers, product versions and sales lines; the ERP sends demographics,
locations and the category lookup. Column names follow the source files.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

SOURCE_NAMES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
}


def _schema(ddl: str) -> T.StructType:
    """A flat, all-nullable schema from ``"name type, name type"`` text."""
    fields = [part.split() for part in ddl.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


# Column schemas of the extracts as they reach the load. Dates arrive as text.
RAW_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: _schema(
        "cust_id bigint, cust_key string, cust_firstname string, cust_lastname string, "
        "cust_maritalstatus string, cust_gender string, cust_createdate string"
    ),
    PRODUCTS: _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_startdate string, prd_enddate string"
    ),
    SALES: _schema(
        "sls_ordnum string, sls_prdkey string, sls_custid bigint, sls_orderdate int, "
        "sls_shipdate string, sls_duedate string, sls_sales int, sls_quantity int, "
        "sls_price int, extract_time timestamp"
    ),
    DEMOGRAPHICS: _schema("cid string, bdate string, gen string"),
    LOCATIONS: _schema("cid string, country string"),
    CATEGORIES: _schema("id string, cat string, subcat string, maintenance string"),
}

# Longest text, in characters, that each source column accepts in bronze.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    CUSTOMERS: {
        "cust_key": 70,
        "cust_firstname": 50,
        "cust_lastname": 50,
        "cust_maritalstatus": 1,
        "cust_gender": 1,
    },
    PRODUCTS: {"prd_key": 255, "prd_nm": 255, "prd_line": 255},
    SALES: {"sls_ordnum": 50, "sls_prdkey": 50},
    DEMOGRAPHICS: {"cid": 50, "gen": 10},
    LOCATIONS: {"cid": 50, "country": 50},
    CATEGORIES: {"id": 50, "cat": 50, "subcat": 50, "maintenance": 50},
}


@dataclass(frozen=True)
class Extracts:
    """One DataFrame per raw extract."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame

    def by_source(self) -> dict[str, DataFrame]:
        return dict(zip(SOURCE_NAMES, (getattr(self, f.name) for f in fields(self))))

    @classmethod
    def from_sources(cls, frames: dict[str, DataFrame]) -> "Extracts":
        return cls(*(frames[name] for name in SOURCE_NAMES))

    def map(self, fn) -> "Extracts":
        return Extracts.from_sources({k: fn(k, v) for k, v in self.by_source().items()})


def read_parquet_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_parquet_extracts(spark: SparkSession, source_dir: str) -> Extracts:
    """Read all six extracts from one folder of Parquet files."""
    return Extracts.from_sources(
        {name: read_parquet_extract(spark, source_dir, name) for name in SOURCE_NAMES}
    )


def read_csv_source(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a comma-separated extract with a header, every column as text.

    No inference pass runs. Only an empty field is missing; padding inside a field is kept, so
    the cleansing steps see names and codes exactly as the source sent them. A doubled quote
    inside a quoted field is one quote. ``multi_line`` allows line breaks in quoted fields, at the
    price that a file is read by a single task.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def conform_schema(df: DataFrame, name: str) -> DataFrame:
    """Bind columns by header name (case ignored) to the extract's schema.

    A missing column becomes NULL; an unknown column fails the source; values are cast to the
    schema's types, so a non-numeric id fails under ANSI mode.
    """
    schema = RAW_SCHEMAS[name]
    by_lower = {c.lower(): c for c in df.columns}
    unknown = set(by_lower) - {f.name for f in schema.fields}
    if unknown:
        raise ValueError(f"{name}: unknown columns {sorted(unknown)}")
    cols = []
    for field in schema.fields:
        if field.name in by_lower:
            cols.append(F.col(f"`{by_lower[field.name]}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
