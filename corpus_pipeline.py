"""A cleaned, mixed and sharded training corpus from raw documents.

Each stage reads what the one before it kept and is written as Parquet, so a run that loses machines
repeats one stage at most. ``run(spark, folder)`` applies all stages to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.llm.decontaminate import leaked_items
from gearhouse.llm.mixing import sampling_plan
from gearhouse.llm.ngram_join import near_duplicate_components
from gearhouse.llm.sharding import shard_documents
from gearhouse.llm.staging import stage
from gearhouse.llm.toxicity import TOXIC_FROM, score, train


def _same_document(docs: DataFrame, found: DataFrame):
    """Match rows on id and text, a null id being like any other."""
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_key"])


def _columns(docs: DataFrame, *but: str) -> list:
    return [docs[c] for c in docs.columns if c.lower() not in but]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold. Labels that teach nothing are an error, as
    every document would score above it."""
    weights = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not weights.any() and not docs.isEmpty():
        raise ValueError(f"no toxicity labels to learn from in {sf_dir}/labels.parquet")
    return score(docs, weights).filter(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id. Rows that repeat an id
    are one document; rows without an id stay."""
    groups = near_duplicate_components(docs)
    dropped = stage(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    hits = leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hits = stage(hits.select("doc_id", "text_key").distinct(), "leaks")
    return docs.join(hits, _same_document(docs, hits), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which no source, language or topic outweighs the others as much as before. Scarce
    documents repeat; ``copy`` numbers the copies of each from 0, in place of any column of that name."""
    cell = ("source", "lang")
    plan = sampling_plan(docs).filter("copies <> 1").select("doc_id", "text_key", *cell, "copies").distinct()
    plan = stage(plan, "copies")
    same = _same_document(docs, plan)
    for column in cell:
        same &= docs[column].eqNullSafe(plan[column])
    copies = F.coalesce(plan["copies"], F.lit(1)).cast("int")
    numbers = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    return docs.join(plan, same, "left").select(*_columns(docs, "copy"), F.explode(numbers).alias("copy"))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their slot in it; rows that repeat an id, its text and the
    number of the copy share the first one's. Columns named ``shard`` or ``slot`` are replaced."""
    places = shard_documents(docs, keep=("copy",)).groupBy("doc_id", "copy", "text_crc32", "size").agg(
        F.min(F.struct("shard", "slot")).alias("place"))
    places = stage(places.select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), "text_crc32", "place"), "places")
    crc = F.crc32(F.encode(F.coalesce(docs["text"], F.lit("")), "UTF-8"))
    same = (docs["doc_id"].eqNullSafe(places["_id"]) & (docs["copy"] == places["_copy"])
            & (crc == places["text_crc32"]))
    return docs.join(places, same).select(*_columns(docs, "shard", "slot"),
                                           *[places["place"][c].alias(c) for c in ("shard", "slot")])


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
