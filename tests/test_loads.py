import datetime as dt
import os
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gearhouse.plans import warehouse as W
from gearhouse.session import new_run_dir, warehouse_root
from gearhouse.sources import bronze as B
from gearhouse.sources.extracts import (
    CATEGORIES, CUSTOMERS, SALES, SOURCE_NAMES, conform_schema, read_csv_source, read_parquet_extracts,
)


@pytest.fixture()
def raw(spark, data_dir):
    return read_parquet_extracts(spark, os.path.join(data_dir, "sf0.001"))


def target(scratch, label):
    return os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")


def test_bronze_load_types_and_counts(spark, raw, scratch):
    where = target(scratch, "bronze")
    statuses = B.load_bronze(spark, raw, where)
    assert [s.status for s in statuses] == ["loaded"] * 6
    assert {s.source: s.rows for s in statuses} == {
        n: df.count() for n, df in raw.by_source().items()
    }
    bronze = B.read_bronze(spark, where)
    assert dict(bronze.customers.dtypes)["cust_createdate"] == "date"
    assert dict(bronze.sales.dtypes)["sls_shipdate"] == "date"
    assert dict(bronze.sales.dtypes)["sls_orderdate"] == "int"


def test_one_bad_source_fails_alone(spark, raw, scratch):
    # A made-up over-long customer key, to make the customer source fail.
    bad = raw.customers.unionByName(
        raw.customers.limit(1).withColumn("cust_key", F.lit("A" * 71))
    )
    broken = W.Extracts.from_sources({**raw.by_source(), CUSTOMERS: bad})
    statuses = {s.source: s for s in B.load_bronze(spark, broken, target(scratch, "bad"))}
    assert statuses[CUSTOMERS].status == "failed" and statuses[CUSTOMERS].rows == 0
    assert all(statuses[n].status == "loaded" for n in SOURCE_NAMES if n != CUSTOMERS)
    violations = B.length_violations(CUSTOMERS, bad).collect()
    assert [(v.column_name, v.value_length) for v in violations] == [("cust_key", 71)]


def test_unparseable_ship_date_fails_the_sales_source(spark, raw, scratch):
    bad = raw.sales.limit(5).withColumn("sls_shipdate", F.lit("2024-02-31"))
    broken = W.Extracts.from_sources({**raw.by_source(), SALES: bad})
    statuses = {s.source: s.status for s in B.load_bronze(spark, broken, target(scratch, "ship"))}
    assert statuses[SALES] == "failed"


def test_restart_after_partial_write_loads_each_source_once(spark, raw, scratch):
    where = target(scratch, "restart")
    # A stopped run: an uncommitted attempt folder holding part of the sales rows.
    raw.sales.limit(100).write.parquet(f"{where}/{SALES}/attempt-stopped")
    first = B.load_bronze(spark, raw, where)
    again = B.load_bronze(spark, raw, where)
    assert [(s.source, s.rows) for s in first] == [(s.source, s.rows) for s in again]
    assert [s.location for s in first] == [s.location for s in again]
    bronze = B.read_bronze(spark, where)
    assert bronze.sales.count() == raw.sales.count()


def test_csv_extract_binds_columns_by_name(spark, scratch):
    folder = target(scratch, "csv")
    os.makedirs(folder)
    # A made-up customer extract: header in mixed case, a padded name, an empty id.
    path = os.path.join(folder, "cust_info.csv")
    with open(path, "w", newline="") as f:
        f.write("CUST_KEY,cust_id,cust_firstname\r\nAC1,5, Ann \r\nAC2,,Bo\r\n")
    df = conform_schema(read_csv_source(spark, path), CUSTOMERS)
    got = sorted((r.cust_id, r.cust_key, r.cust_firstname, r.cust_gender) for r in df.collect()
                 if r.cust_id is not None)
    assert got == [(5, "AC1", " Ann ", None)]
    assert df.filter(F.col("cust_id").isNull()).count() == 1


def test_silver_refuses_to_overwrite(spark, raw, scratch):
    where = target(scratch, "silver")
    bronze = B.typed_extracts(raw)
    counts = dict(W.silver_build(spark, bronze, where, dt.date(2025, 1, 1)))
    assert set(counts) == set(W.SILVER_TABLES)
    with pytest.raises(W.TableExistsError):
        W.silver_build(spark, bronze, where, dt.date(2025, 1, 1))
    assert W.read_silver(spark, where).sales.count() == counts["silver_sales"]


def test_refresh_writes_every_layer_or_stops_after_bronze(spark, raw, scratch):
    out = W.refresh_warehouse(spark, raw, target(scratch, "refresh")).collect()
    assert len(out) == 17
    layers = {(r.layer, r.table_name): r.rows for r in out}
    wh = W.Warehouse(raw)
    assert layers[("gold", "gold_fact_sales")] == wh.fact.count()
    assert layers[("report", "product_report")] == wh.fact.count()
    bad = raw.customers.withColumn("cust_gender", F.lit("XX"))
    broken = W.Extracts.from_sources({**raw.by_source(), CUSTOMERS: bad})
    partial = W.refresh_warehouse(spark, broken, target(scratch, "refresh-bad")).collect()
    assert {r.layer for r in partial} == {"bronze"} and len(partial) == 5


def test_csv_manifest_reports_a_bad_file_and_loads_the_rest(spark, scratch):
    folder = target(scratch, "csv-manifest")
    os.makedirs(folder)
    # Made-up extracts: a valid category lookup and a location file with a wrong header.
    good = os.path.join(folder, "PX_CAT_G1V2.csv")
    with open(good, "w", newline="") as f:
        f.write("ID,CAT,SUBCAT,MAINTENANCE\r\nCP_TN,Camping,Tents,Yes\r\nCP_SB,Camping,Bags,No\r\n")
    bad = os.path.join(folder, "LOC_A101.csv")
    with open(bad, "w", newline="") as f:
        f.write("CID,CNTRY_TYPO\r\nAC-1,US\r\n")
    where = target(scratch, "csv-bronze")
    statuses = {s.source: s for s in B.ingest_csv_sources(
        spark, {"erp_loc_a101": bad, "erp_px_cat_g1v2": good}, where)}
    assert statuses["erp_loc_a101"].status == "failed"
    assert (statuses["erp_px_cat_g1v2"].status, statuses["erp_px_cat_g1v2"].rows) == ("loaded", 2)
    stored = B.scan_table(spark, statuses["erp_px_cat_g1v2"].location, ["id"])
    assert sorted(r.id for r in stored.collect()) == ["CP_SB", "CP_TN"]


def test_csv_records_that_span_lines(spark, scratch):
    folder = target(scratch, "csv-lines")
    os.makedirs(folder)
    # A made-up category lookup with quotes, a comma and a line break inside its fields.
    path = os.path.join(folder, "PX_CAT_G1V2.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write('Id,CAT,subcat,MAINTENANCE\nCP_TN,"Camping, ""light""","Tents\nand tarps", Yes \nCP_SB,,n/a,""\n')
    statuses = B.ingest_csv_sources(spark, {CATEGORIES: path, "erp_loc_a101": f"{folder}/missing.csv"},
                                    target(scratch, "csv-lines-bronze"), multi_line=True)
    stored = spark.read.parquet(statuses[0].location)
    assert sorted(map(tuple, stored.collect())) == [
        ("CP_SB", None, "n/a", None), ("CP_TN", 'Camping, "light"', "Tents\nand tarps", " Yes ")]
    assert sorted(map(tuple, B.load_report(spark, statuses).collect())) == [
        ("erp_loc_a101", "failed", 0, 0), (CATEGORIES, "loaded", 2, 2)]


@pytest.mark.parametrize("master, folder, accepted", [
    ("yarn", "spark-warehouse", False), ("local[2]", "spark-warehouse", True), ("yarn", "shared", True),
    ("local-cluster[3,2,1024]", "spark-warehouse", True)])
def test_default_warehouse_is_refused_on_a_cluster(master, folder, accepted):
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/{folder}"}
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
                              sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))
    if accepted:
        assert warehouse_root(session).endswith(folder)
    else:
        with pytest.raises(RuntimeError):
            warehouse_root(session)


@pytest.mark.parametrize("configured", [True, False])
def test_cluster_without_a_warehouse_folder_writes_to_the_checkpoint_folder(configured):
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    if configured:
        settings["spark.checkpoint.dir"] = "file:/shared/"
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
        sparkContext=SimpleNamespace(master="spark://main:7077", getCheckpointDir=lambda: "file:/shared"))
    assert new_run_dir(session, "bronze").startswith("file:/shared/gearhouse-warehouse/gearhouse/bronze/")


@pytest.mark.parametrize("master", ["local-cluster[3,2,1024]", "spark://main:7077"])
def test_default_warehouse_is_known_after_the_program_changed_its_folder(master):
    settings = {"spark.sql.warehouse.dir": "file:/started/here/spark-warehouse", "spark.checkpoint.dir": "file:/shared"}
    start = SimpleNamespace(getCanonicalPath=lambda: "/started/here/spark-warehouse")
    jvm = SimpleNamespace(java=SimpleNamespace(io=SimpleNamespace(File=lambda name: start)))
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
                              sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None, _jvm=jvm))
    assert warehouse_root(session) == "file:/shared/gearhouse-warehouse"
