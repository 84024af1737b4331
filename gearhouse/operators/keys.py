"""Dense surrogate keys 1..N in a total order, computed in parallel.

A global ``row_number()`` would pull every row into one task. Instead:

1. Identical rows are collapsed into one row with a copy count. This is an ordinary aggregation,
   combined map-side, so a group of copies holding a large share of the rows moves one row per
   task.
2. Each copy gets a copy index, so every row becomes distinct. Large copy groups are cut into
   chunks of at most ``chunk_rows`` that are spread over the cluster before being expanded, so no
   task emits more than one chunk of a group.
3. The rows are range-partitioned on the full sort order plus the copy index and sorted within
   each partition. The sort is total, so every row's position, read from
   ``monotonically_increasing_id`` (partition index in the high bits, position in the low bits),
   is the same however often a task is retried, and a group of copies can span partitions.
4. The staged rows are written once, as Parquet in the shared checkpoint folder, so the sampled
   range bounds, the positions and the counts all describe the same materialised rows. Parquet
   rather than an RDD checkpoint lets later scans read only the columns a join needs and tells
   Spark the staged size when it picks a join strategy.
5. The row count of each partition (one number per partition, bounded by the partition count
   rather than by the data) is fetched once and turned into offsets, written into the plan as a
   literal array; a key is its partition's offset plus its position inside the partition.
   Being a plain projection of the staged scan, the numbered dimension keeps the scan's size
   estimate, so Spark can broadcast a small dimension into the fact's joins.

Identical rows are interchangeable, so which copy gets which number does not matter.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.session import ensure_checkpoint_dir

_POSITION_BITS = 33
CHUNK_ROWS = 1_000_000


def distinct_copies(df: DataFrame, partitions: int | None = None,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``df`` with a ``__copy`` index (0, 1, ...) that tells identical rows apart."""
    columns = list(df.columns)
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    singles = copies.filter(F.col("__copies") == 1).select(
        *columns, F.lit(0).cast("long").alias("__copy")
    )
    chunks = copies.filter(F.col("__copies") > 1).withColumn(
        "__chunk",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((F.col("__copies") - 1) / chunk_rows).cast("long"))),
    )
    by = [*columns, "__chunk"]
    spread = chunks.repartition(partitions, *by) if partitions else chunks.repartition(*by)
    low = F.col("__chunk") * chunk_rows
    high = F.least(low + chunk_rows, F.col("__copies")) - 1
    expanded = spread.select(*columns, F.explode(F.sequence(low, high)).alias("__copy"))
    return singles.unionByName(expanded)


def number_rows(df: DataFrame, order_by: Sequence[str], key: str,
                partitions: int | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Prepend ``key`` = 1..N following ``order_by`` (then the other columns) ascending, NULLs
    first. ``partitions`` fixes the number of range partitions; by default adaptive execution
    picks it from the data size, so a small dimension is not cut into thousands of files."""
    spark = df.sparkSession
    staging = f"{ensure_checkpoint_dir(spark).rstrip('/')}/gearhouse-keys/{uuid.uuid4().hex}"
    columns = list(df.columns)
    full_order = list(order_by) + [c for c in columns if c not in order_by]
    order = [F.col(c).asc_nulls_first() for c in full_order] + [F.col("__copy")]
    rows = distinct_copies(df, partitions, chunk_rows)
    # Without an explicit count, adaptive execution sizes the range partitions; it only merges
    # neighbouring ranges, so partition order still follows the sort order.
    ranged = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(
        *order
    )
    (
        ranged.sortWithinPartitions(*order)
        .withColumn("__pos", F.monotonically_increasing_id())
        .drop("__copy")
        .write.parquet(staging)
    )
    staged = spark.read.parquet(staging).withColumn(
        "__part", F.shiftright("__pos", _POSITION_BITS)
    )
    sizes = sorted(
        (r["__part"], r["__rows"])
        for r in staged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows")).collect()
    )
    counts = dict(sizes)
    offsets = list(accumulate((counts.get(part, 0) for part in range(max(counts, default=0))), initial=0))
    local = F.col("__pos") - F.shiftleft("__part", _POSITION_BITS)
    first = F.element_at(F.array(*map(F.lit, offsets)), F.col("__part").cast("int") + 1)
    return staged.select((first + local + 1).cast("long").alias(key), *columns)
