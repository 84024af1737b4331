"""Exact deduplication against a persistent index of text digests.

The index is a table with one row for each text it has seen, bucketed and sorted by digest. New data
is reduced to one row per digest, what the index already has is removed by a sort-merge anti-join
that leaves the index where it lies, and the rest is appended. Loading the same data again adds
nothing, so a load that was cut off can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.llm.hotkeys import lookup
from gearhouse.llm.staging import stage
from gearhouse.session import warehouse_root

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256, in hexadecimal, of a text with each run of white space made one space."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.encode(plain, "UTF-8"), 256)


class DigestIndex:
    """The table ``name`` with text_sha256 and keep_id, the document that first had the text.

    It lies under the warehouse folder, where any later session finds it again by its name; ``buckets``
    must be the same each time.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int = BUCKETS):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` (text_sha256 STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
                  f"LOCATION '{warehouse_root(spark)}/gearhouse-digests/{name}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, digests: DataFrame) -> None:
        """Add the digests (text_sha256, doc_id) that are new, each with its smallest doc_id."""
        new = digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"))
        new = new.join(self.read().select("text_sha256").hint("merge"), "text_sha256", "left_anti")
        (new.repartition(self.buckets, "text_sha256").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.name))


def deduplicate(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """What ``index`` says of each row of ``digests`` (doc_id, text_sha256), a stored table whose texts
    were all loaded before: keep_id, group_size (rows of ``digests`` with the same text) and kept.
    The rows of a text with very many copies stay spread over all tasks."""
    sizes = digests.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"))
    groups = stage(sizes.join(index.read(), "text_sha256"), "digest-groups")
    return lookup(digests, groups, ["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def deduplicate_documents(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they differ in white space alone; null counts as empty. The smallest doc_id
    of a text is kept, unless ``index`` has the text from an earlier load. The lower half of the ids
    is loaded before the upper. Rows that repeat an id and its text are one document, so they are
    kept or dropped together. Null ids come last and stay only if no other row has their text.
    """
    spark = docs.sparkSession
    index = index or DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")
    digests = stage(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256")), "digests")
    middle = digests.agg(F.floor(F.min("doc_id") / 2 + F.max("doc_id") / 2)).first()[0] or 0
    index.append(digests.filter(F.col("doc_id") <= middle))
    index.append(digests.filter(F.col("doc_id").isNull() | (F.col("doc_id") > middle)))
    return deduplicate(digests, index)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return deduplicate_documents(spark.read.parquet(f"{folder}/documents.parquet"))
