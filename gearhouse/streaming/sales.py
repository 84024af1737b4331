"""Streaming sales: cleansed lines appended to silver, and monthly totals kept current.

Both jobs read the sales extract folder as a file stream, so new extract files are picked up as
they land, and both record their progress in a checkpoint folder: a stopped job restarted on
the same checkpoint resumes where it stopped, without losing or repeating a line. No watermark
is set, so a line that arrives months after its order still counts in its order month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearhouse.plans.commits import CommitLog
from gearhouse.plans.silver import silver_sales
from gearhouse.sources.bronze import typed_extract
from gearhouse.sources.extracts import RAW_SCHEMAS, SALES


def read_sales_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales extract files landing in ``source_dir`` whose names match ``file_pattern``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[SALES]).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def cleansed_sales_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines cleansed by the silver rules, which each need only the line itself."""
    raw = read_sales_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    return silver_sales(typed_extract(SALES, raw))


def start_silver_sales_stream(spark: SparkSession, source_dir: str, sink_path: str,
                              checkpoint_path: str, file_pattern: str = "*.parquet",
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Append cleansed lines to the silver sales folder.

    The Parquet sink commits each micro-batch in its own log, so a batch replayed after a
    restart is written once; readers of ``sink_path`` see committed batches only.
    """
    lines = cleansed_sales_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    writer = (
        lines.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


ORDER_STATE_KEY = ("year", "month", "sls_ordnum")


def start_monthly_sales_stream(spark: SparkSession, source_dir: str, state_path: str,
                               checkpoint_path: str, file_pattern: str = "*.parquet",
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Keep per-order running totals (sales, lines) for every order month.

    The streaming aggregation is keyed by (year, month, order number), so its state is spread
    over the cluster by order instead of held per month, and exact distinct orders per month
    come for free. Each micro-batch's changed orders are committed to ``state_path`` under the
    batch id; a batch replayed after a restart carries the same rows, and readers take one
    commit per batch, so nothing is counted twice.
    """
    lines = cleansed_sales_stream(
        spark, source_dir, file_pattern, max_files_per_trigger
    ).filter(
        F.col("sls_orderdate").isNotNull()
    )
    per_order = (
        lines.withColumn("year", F.year("sls_orderdate"))
        .withColumn("month", F.month("sls_orderdate"))
        .groupBy(*ORDER_STATE_KEY)
        .agg(F.sum("sls_sales").alias("sales"), F.count(F.lit(1)).alias("lines"))
    )
    log = CommitLog(spark, state_path)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if f"batch-{batch_id:012d}" in log.committed():
            return
        log.write(f"batch-{batch_id:012d}", batch.withColumn("batch_id", F.lit(batch_id)))

    writer = (
        per_order.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_sales_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Monthly totals from the committed per-order state: the latest batch's row per order."""
    log = CommitLog(spark, state_path)
    locations = [loc for loc, _ in log.committed().values()]
    schema = "year int, month int, sls_ordnum string, sales bigint, lines bigint, batch_id long"
    if not locations:
        return spark.createDataFrame([], "year int, month int, sales bigint, lines bigint, "
                                         "distinct_orders bigint")
    state = spark.read.schema(schema).parquet(*locations)
    latest = state.groupBy(*ORDER_STATE_KEY).agg(
        F.max_by(F.struct("sales", "lines"), "batch_id").alias("s")
    )
    return latest.groupBy("year", "month").agg(
        F.sum("s.sales").cast("long").alias("sales"),
        F.sum("s.lines").cast("long").alias("lines"),
        F.count("sls_ordnum").alias("distinct_orders"),
    )
