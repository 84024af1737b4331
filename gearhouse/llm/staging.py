"""Intermediate tables written once to the shared checkpoint folder.

A staged table cuts the lineage: a task that is lost later rereads files that every executor can
reach, instead of repeating the work that made them. Spark also knows its size when it plans joins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder under the session's checkpoint folder that no other table has."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/gearhouse-llm/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Rewritten:
    """A staged table that each step of a job replaces. The version before is removed once the next
    one is complete, so the job holds two at most."""

    def __init__(self, label: str):
        self.label, self.path = label, None

    def replace(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        path, before = new_folder(spark, self.label), self.path
        df.write.parquet(path)
        self.path = path
        if before:
            old = spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        return spark.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether crc32 of the id as text, modulo ``folds``, is ``held_out`` (False for a null id)."""
    fold = F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds
    return F.coalesce(fold == held_out, F.lit(False))


def bounded_sample(labelled: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` of the labelled rows (all, if there are fewer), picked by a hash of ``key``,
    so that the same documents are picked on every run."""
    total = labelled.count()
    if total <= rows:
        return labelled
    return labelled.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * rows / total))


#: Hash slots that ``narrowed`` sends to every task, which bounds what is broadcast.
FILTER_SLOTS = 1 << 20


def narrowed(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``df`` without most of the rows whose ``key`` (a hash) isn't in ``wanted``, so that a join
    that follows shuffles less. With very many wanted keys it keeps all rows."""
    slot = F.pmod(F.col(key), F.lit(FILTER_SLOTS)).cast("int").alias("_slot")
    slots = F.broadcast(wanted.select(slot).distinct())
    return df.select("*", slot).join(slots, "_slot", "left_semi").drop("_slot")
