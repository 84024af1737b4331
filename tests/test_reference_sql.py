"""Every query against its reference SQL, run by DuckDB over the same extracts."""

import datetime as dt
import math
import os

import duckdb
import pytest

from gearhouse.plans import jobs
from gearhouse.plans.reference_sql import available, reference_sql
from gearhouse.sources.extracts import SOURCE_NAMES

from conftest import ordered


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        v = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def extracts(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, extracts, name):
    folder, con = extracts
    got = getattr(jobs, name)(spark, folder)
    ref = con.sql(reference_sql(name))
    assert got.columns == ref.columns
    spark_rows = ordered([tuple(normalise(v) for v in r) for r in got.collect()])
    ref_rows = ordered([tuple(normalise(v) for v in r) for r in ref.fetchall()])
    assert spark_rows == ref_rows
