"""The prefix trie against plain Python on chat turns made up for the test."""

import collections
import hashlib
import random
import zlib

from pyspark.sql import functions as F

from gearhouse.llm import prefix_trie


def brute_force(rows):
    """One tuple per node, from the rebuilt conversations written out in full."""
    own = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends, rebuilt = collections.defaultdict(list), collections.defaultdict(list), {}
    for c, turns in sorted(own.items()):
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
        ends[rebuilt[c]].append(c)
    children, leaves, saved = (collections.Counter() for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, convs in members.items())


def made_turns():
    draw = random.Random(9)
    rows = []
    for conv in [*range(0, 130), 250, 299, 300, 65_536, 65_600, 131_072]:
        for turn in range(draw.choice([1, 2, 3, 4, 7, 12])):
            rows.append((conv, turn, draw.choice(["user", "assistant"]), draw.choice(["hi", "bye", "wie geht’s 😀"])))
    rows += [(7, None, None, None), (7, None, "user", "late"), (8, 1, "user", None), (8, 1, "user", ""), rows[0], rows[0]]
    return rows + [(c, t, "user", f"long {t}") for c in (400, 401) for t in range(700)]


def found(turns):
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_trie(turns).collect())


def test_trie_equals_brute_force(spark):
    rows = made_turns()
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    turns = turns.withColumns({"depth": F.lit("clash"), "ref": F.lit(1)}).repartition(3)
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    expected = brute_force(rows)
    assert found(turns) == expected
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # conversations then span tasks
    try:
        assert found(turns) == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert found(turns.filter("false")) == []


def test_nodes_that_mix_texts_are_noticed(spark):
    rows = spark.createDataFrame([(1, 5, 5, 1), (1, 5, 5, 2), (1, 6, 6, 3), (1, 6, 6, 4)], "depth long, a long, b long, ref long")
    nodes = rows.groupBy("depth", "a", "b").agg(F.min("ref").alias("first_ref"), F.max("ref").alias("last_ref"))
    for text, mixed in (("same", False), ("other", True)):
        stored = spark.createDataFrame([(k, "user", "same" if k < 4 else text) for k in range(1, 5)], "ref long, role string, text string")
        assert prefix_trie._mixes_texts(nodes, rows, stored) is mixed
