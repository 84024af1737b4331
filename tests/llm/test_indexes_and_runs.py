"""An index that outlives its session, copies spread over tasks, and very long white space; all texts
are made up for the test."""

import random
import uuid

import tiktoken
from pyspark.sql import functions as F

from gearhouse.llm import exact_dedup, token_counts
from gearhouse.llm.hotkeys import lookup
from gearhouse.llm.staging import stage


def test_a_later_session_extends_the_index(spark):
    name = f"digests_{uuid.uuid4().hex}"
    first = spark.createDataFrame([(5, "one"), (6, "two")], "doc_id long, text string")
    exact_dedup.deduplicate_documents(first, exact_dedup.DigestIndex(spark, name, 4))
    spark.sql(f"DROP TABLE {name}")  # a new session's catalog doesn't know the table; its files stay
    index = exact_dedup.DigestIndex(spark, name, 4)
    later = exact_dedup.deduplicate_documents(spark.createDataFrame([(1, "two"), (2, "three")], "doc_id long, text string"), index)
    assert {(r.doc_id, r.keep_id, r.kept) for r in later.collect()} == {(1, 6, False), (2, 2, True)}
    assert index.read().count() == 3


def test_rows_of_a_hot_key_stay_spread(spark):
    rows = stage(spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")).repartition(8), "rows")
    table = stage(spark.range(0, 40_000, 3).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value")), "table")
    found = lookup(rows, table, ["key"]).withColumn("task", F.spark_partition_id())
    assert found.count() == 40_000
    assert found.filter("not value <=> if(key % 3 = 0, key * 2, null)").isEmpty()
    assert found.groupBy("task").count().agg(F.max("count")).first()[0] < 15_000


def encodings():
    ranks = {bytes([b]): b for b in range(256)} | {b"  ": 256, b"\n\n": 257, b"    ": 258, b" a": 259, b"\n ": 260}
    return [tiktoken.Encoding("t", pat_str=split, mergeable_ranks=ranks, special_tokens={}) for split in (token_counts.SPLIT, r"\s+")], ranks


def test_long_white_space_gives_the_same_tokens(spark, monkeypatch):
    (whole, spaces), ranks = encodings()
    long = " " * 1_500_000
    found = token_counts.section_tokens(spark.createDataFrame([(1, long + "a")], "doc_id long, text string"), ranks).first()
    assert (found.n_chars, found.n_tokens) == (1_500_001, len(spaces.encode(long[1:])) + 1)
    monkeypatch.setattr(token_counts, "LONG_RUN", token_counts.re.compile(token_counts.LONG_RUN.pattern.replace("100000", "3")))
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(" \n\t\xa0 a7.é", weights=[9, 4, 1, 1, 1, 2, 1, 1, 1], k=draw.randrange(30)))
        assert token_counts.encode_whole(text, whole, spaces).tolist() == whole.encode(text)
