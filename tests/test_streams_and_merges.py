import os
import uuid

from pyspark.sql import functions as F
from gearhouse.plans.silver import silver_sales
from gearhouse.sources.bronze import typed_extract
from gearhouse.sources.extracts import SALES, read_parquet_extract
from gearhouse.streaming import sales as streaming

from conftest import rows


def landing_folder(spark, data_dir, scratch, files=4):
    """The sales extract split by extract time into several files, as extracts would land."""
    sales = read_parquet_extract(spark, os.path.join(data_dir, "sf0.001"), SALES)
    folder = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    bounds = sales.select(F.percentile_approx(F.col("extract_time").cast("long"),
                                              [i / files for i in range(1, files)]).alias("q"))
    cuts = bounds.first().q
    band = F.lit(0)
    for cut in cuts:
        band = band + F.when(F.col("extract_time").cast("long") > cut, 1).otherwise(0)
    tagged = sales.withColumn("__band", band)
    for b in range(files):
        tagged.filter(F.col("__band") == b).drop("__band").coalesce(1).write.parquet(
            f"{folder}/tmp-{b}")
    # Move each band's single part file into the landing folder, oldest first.
    for b in range(files):
        part = [p for p in os.listdir(f"{folder}/tmp-{b}") if p.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp-{b}/{part}", f"{folder}/extract-{b:03d}.parquet")
    return sales, folder


def test_silver_stream_survives_restart(spark, data_dir, scratch):
    sales, folder = landing_folder(spark, data_dir, scratch)
    run = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    first = streaming.start_silver_sales_stream(
        spark, folder, f"{run}/sink", f"{run}/ckpt", max_files_per_trigger=1,
        available_now=False)
    first.processAllAvailable()
    first.stop()
    # Restart on the same checkpoint: nothing is lost or repeated.
    second = streaming.start_silver_sales_stream(
        spark, folder, f"{run}/sink", f"{run}/ckpt", max_files_per_trigger=1)
    second.awaitTermination()
    expected = silver_sales(typed_extract(SALES, sales))
    assert rows(spark.read.parquet(f"{run}/sink")) == rows(expected)


def test_monthly_stream_counts_late_lines_once(spark, data_dir, scratch):
    sales, folder = landing_folder(spark, data_dir, scratch, files=3)
    run = os.path.join(scratch, f"monthly-{uuid.uuid4().hex[:8]}")
    q = streaming.start_monthly_sales_stream(
        spark, folder, f"{run}/state", f"{run}/ckpt", max_files_per_trigger=1,
        available_now=False)
    q.processAllAvailable()
    q.stop()
    q = streaming.start_monthly_sales_stream(spark, folder, f"{run}/state", f"{run}/ckpt")
    q.awaitTermination()
    got = streaming.monthly_sales_from_state(spark, f"{run}/state")
    lines = silver_sales(typed_extract(SALES, sales)).filter(F.col("sls_orderdate").isNotNull())
    expected = lines.groupBy(F.year("sls_orderdate").alias("year"),
                             F.month("sls_orderdate").alias("month")).agg(
        F.sum("sls_sales").alias("sales"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sls_ordnum").alias("distinct_orders"))
    assert rows(got) == rows(expected)
