"""Prefix trie of rebuilt conversations: which ones start alike, for how long, and what sharing saves.

A rebuilt conversation is the head of a base conversation followed by the rest of its own turns. Its
text is never put together. Each turn has a hash, and a run of turns has a fingerprint that is a product
of theirs, so the fingerprint of a head and that of a suffix combine into the fingerprint of both one
after the other. Every prefix of a rebuilt conversation thus follows from the running products of the
stored turns. Prefixes with one fingerprint form a node of the trie. Each prefix refers to the stored
turn that it ends with, and the texts behind the references of a node are compared, so two different
sequences never share a node.

Sums over a node's subtree need no walk through the tree: they are sums over the conversations that
start with the node. A leaf counts for the smallest conversation that ends there, and a conversation
saves those of its turns that a smaller one has too.

Turns are sorted over all tasks and the products are carried from one to the next, so a conversation of
any length is shared by many tasks.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gearhouse.llm.hotkeys import lookup
from gearhouse.llm.staging import stage

#: Products are taken modulo this prime, in two columns with a factor each.
PRIME = (1 << 61) - 1
FACTORS = (1_000_003_217_711, 1_900_813_004_562_139)
#: A conversation's base gives up to ``HEADS`` - 1 turns and is that of ``SHARING`` ids.
HEADS, SHARING = 6, 100
NODE = ["depth", "a", "b"]


def _then(product: int, turns: int, factor: int, following: int) -> int:
    """The product of a run followed by ``turns`` turns whose own product is ``following``."""
    return (product * pow(factor, turns, PRIME) + following) % PRIME


@F.arrow_udf(StructType([StructField("a", LongType()), StructField("b", LongType())]))
def _combined(head_a: pa.Array, head_b: pa.Array, turns: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    """The products of a head and the ``turns`` turns after it, from those of the two."""
    made = [(_then(x, n, FACTORS[0], p), _then(y, n, FACTORS[1], q)) for x, y, n, p, q in
            zip(*(k.to_pylist() for k in (head_a, head_b, turns, a, b)))]
    return pa.StructArray.from_arrays([pa.array([m[k] for m in made], pa.int64()) for k in (0, 1)], ["a", "b"])


def _stored_turns(turns: DataFrame, seed: int) -> DataFrame:
    """The turns in order: conv_id, role, text, chars and a reference; the number (at) and characters
    (before) of the conversation's turns that come before in the same task; and the products of those
    (pa, pb) and with the turn itself (a, b)."""
    empty = F.lit("")
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "role", "text", F.length("text").cast("long").alias("chars"),
        F.xxhash64(F.lit(seed), "role", "text").alias("x"), F.xxhash64(F.lit(seed), "text", "role").alias("y"))
    made_columns = ["ref", "at", "before", "pa", "pb", "a", "b"]

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ref, conv, state = TaskContext.get().partitionId() << 33, None, None
        for batch in batches:
            made = []
            for c, chars, x, y in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "chars", "x", "y"))):
                at, before, a, b = state if c == conv else (0, 0, 0, 0)
                after = _then(a, 1, FACTORS[0], x), _then(b, 1, FACTORS[1], y)
                made.append((ref, at, before, a, b, *after))
                ref, conv, state = ref + 1, c, (at + 1, before + chars, *after)
            if made:
                yield pa.record_batch({k: batch.column(k) for k in ("conv_id", "role", "text", "chars")} | {
                    k: pa.array(v, pa.int64()) for k, v in zip(made_columns, zip(*made))})

    return stage(rows.mapInArrow(of_task, "conv_id long, role string, text string, chars long, "
                                 + ", ".join(f"{k} long" for k in made_columns)), "turns")


def _carried(stored: DataFrame) -> list[tuple]:
    """(part, conv_id, turns, chars, a, b) of the turns before, for each task that starts within a
    conversation. One row for each task comes to Spark's driver."""
    ends = stored.groupBy(F.shiftright("ref", 33).alias("part")).agg(
        F.min_by("conv_id", "ref").alias("first"),
        F.max_by(F.struct("conv_id", (F.col("at") + 1).alias("n"), (F.col("before") + F.col("chars")).alias("chars"), "a", "b"),
                 "ref").alias("last"))
    carried, before = [], (None,)
    for part, first, last in sorted(ends.collect()):
        conv_id, n, chars, a, b = last
        if before[0] == first:
            carried.append((part, *before))
            if conv_id == first:
                _, m, earlier, head_a, head_b = before
                a, b = _then(head_a, n, FACTORS[0], a), _then(head_b, n, FACTORS[1], b)
                n, chars = n + m, chars + earlier
        before = (conv_id, n, chars, a, b)
    return carried


def _placed(stored: DataFrame) -> DataFrame:
    """``stored`` without its texts, with places and products that count from each conversation's start."""
    rows = stored.drop("role", "text")
    carried = _carried(stored)
    if not carried:
        return rows
    names = ("_part", "_conv", "_n", "_chars", "_a", "_b")
    heads = stored.sparkSession.createDataFrame(carried, ", ".join(f"{k} long" for k in names))
    rows = rows.join(F.broadcast(heads), (F.shiftright("ref", 33) == F.col("_part")) & (F.col("conv_id") == F.col("_conv")), "left")
    rows = rows.na.fill(0, list(names)).withColumns({
        "_after": _combined("_a", "_b", F.col("at") + 1, "a", "b"), "_until": _combined("_a", "_b", "at", "pa", "pb")})
    return stage(rows.select(
        "conv_id", "chars", "ref", (F.col("at") + F.col("_n")).alias("at"), (F.col("before") + F.col("_chars")).alias("before"),
        F.col("_until.a").alias("pa"), F.col("_until.b").alias("pb"), "_after.a", "_after.b"), "placed-turns")


def _rebuilt(turns: DataFrame) -> DataFrame:
    """Each conversation as it is rebuilt: conv_id, the own turns left out (skipped), its base's turns
    put there (head, as prefixes), length, chars, and what this adds to the characters (more) and
    products (da, db) of its own prefixes."""
    prefix = F.struct((F.col("at") + 1).alias("depth"), "a", "b", "pa", "pb", "ref", "before", "chars")
    convs = turns.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("chars").alias("own_chars"),
        F.array_sort(F.collect_list(F.when(F.col("at") < HEADS - 1, prefix))).alias("own")).withColumn(
        "h", (F.crc32(F.encode(F.col("conv_id").cast("string"), "UTF-8")) % HEADS).cast("int"))
    base = convs.select(F.col("conv_id").alias("base"), F.col("own").alias("head"))
    rows = convs.withColumn("base", F.col("conv_id") - F.col("conv_id") % SHARING).join(base, "base", "left").withColumns({
        "skipped": F.slice("own", 1, F.col("h")),
        "head": F.slice(F.coalesce("head", F.array().cast(convs.schema["own"].dataType)), 1, F.col("h"))})

    def last(prefixes: str, value: str) -> Column:
        return F.coalesce(F.try_element_at(prefixes, F.lit(-1))[value], F.lit(0).cast("long"))

    more = last("head", "before") + last("head", "chars") - last("skipped", "before") - last("skipped", "chars")
    return stage(rows.select(
        "conv_id", F.size("skipped").alias("skipped"), "head", (F.col("n") - F.size("skipped") + F.size("head")).alias("length"),
        (F.col("own_chars") + more).alias("total"), more.alias("more"),
        F.pmod(last("head", "a") - last("skipped", "a"), F.lit(PRIME)).alias("da"),
        F.pmod(last("head", "b") - last("skipped", "b"), F.lit(PRIME)).alias("db")), "rebuilt")


def _prefixes(turns: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Every prefix of every rebuilt conversation, the empty one included: conv_id, depth, products, the products
    without the last turn (pa, pb), that turn's ref and chars, the characters before it, and whether
    the conversation ends there."""
    columns = ["conv_id", "depth", "a", "b", "pa", "pb", "ref", "before", "chars", "ends"]
    ends = (F.col("depth") == F.col("length")).alias("ends")
    heads = rebuilt.select("conv_id", "length", F.inline("head")).select(*columns[:-1], ends)
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = rebuilt.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("pa"), none.alias("pb"),
                           none.alias("ref"), zero.alias("before"), zero.alias("chars"), (F.col("length") == 0).alias("ends"))
    own = lookup(turns, rebuilt.select("conv_id", "skipped", F.size("head").alias("taken"), "length", "more", "da", "db"), ["conv_id"])
    own = own.withColumn("left", F.col("at") - F.col("skipped")).filter("left >= 0").withColumns({
        "_after": _combined("da", "db", F.col("left") + 1, "a", "b"), "_until": _combined("da", "db", "left", "pa", "pb"),
        "depth": F.col("left") + F.col("taken") + 1, "before": F.col("before") + F.col("more")})
    own = own.select("conv_id", "depth", "_after.a", "_after.b", F.col("_until.a").alias("pa"), F.col("_until.b").alias("pb"),
                     "ref", "before", "chars", ends)
    return stage(roots.unionByName(heads).unionByName(own), "prefixes")


def _mixes_texts(nodes: DataFrame, prefixes: DataFrame, stored: DataFrame) -> bool:
    """Whether the prefixes of some node end with different turns. If none does, all sequences of a
    node are equal: those one turn shorter share a node too."""
    cited = stage(prefixes.select(*NODE, "ref").distinct(), "cited-turns")
    several = nodes.filter("first_ref <> last_ref").select(*NODE, F.lit(True).alias("several"))
    cited = lookup(cited, several, NODE).filter("several").join(stored.select("ref", "role", "text"), "ref")
    turn = F.struct("role", "text")
    return not cited.groupBy(*NODE).agg((F.min(turn) != F.max(turn)).alias("mixed")).filter("mixed").isEmpty()


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids that end at a node, ascending, joined by commas.

    Ids are joined in blocks of 65,536 numbers by many tasks; a block after the other is then hashed, so
    a node at which very many conversations end never stands in memory."""
    blocks = prefixes.filter("ends").groupBy(*NODE, F.shiftright("conv_id", 16).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    blocks = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node, group in itertools.groupby(rows, lambda row: tuple(row[k] for k in NODE)):
            digest = hashlib.sha256(next(group)["ids"].encode())
            for row in group:
                digest.update(f",{row['ids']}".encode())
            yield *node, digest.hexdigest()

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in itertools.batched(digests(batches), 4096):
            yield pa.record_batch(dict(zip((*NODE, "ends_sha256"), map(pa.array, zip(*found)))))

    return blocks.mapInArrow(of_task, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of the rebuilt conversations of ``turns`` (conv_id, turn, role, text), a row per node:
    conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    Conversation c takes its first crc32(c) % ``HEADS`` turns from its base, the conversation with
    the next lower multiple of ``SHARING`` as id, as far as the base has them, and keeps its own turns
    after as many. ``conv_id`` is the smallest conversation that starts with the node, ``saved_tokens``
    counts characters that repeat below it, and ``ends_sha256`` identifies the conversations that end
    there. Turns follow their number, those without one first, then role and text; repeated rows are turns of
    their own. A null role or text is the same as an empty one. Rows without a conv_id are left out. Without
    any turns there is no node.
    """
    for seed in itertools.count():
        stored = _stored_turns(turns, seed)
        placed = _placed(stored)
        rebuilt = _rebuilt(placed)
        prefixes = _prefixes(placed, rebuilt)
        nodes = stage(prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
            *[F.min(c).alias(c) for c in ("pa", "pb", "before", "chars")],
            F.min("ref").alias("first_ref"), F.max("ref").alias("last_ref")), "nodes")
        if not _mixes_texts(nodes, prefixes, stored):
            break
    # A node without children is a leaf; of the conversations that end there it counts for the smallest.
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"),
                                         F.count_if(F.col("n_ends") == F.col("n_convs")).alias("leaves"))
    convs = rebuilt.select("conv_id", "total").join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    sums = lookup(prefixes, stage(convs, "shared-heads"), ["conv_id"]).groupBy(*NODE).agg(
        F.sum("leaves").alias("n_leaves"), F.sum(F.greatest(F.col("shared") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    children = nodes.filter("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"),
                           F.col("conv_id").alias("parent_conv_id"))
    rows = lookup(nodes, parents, ["depth", "pa", "pb"]).join(sums, NODE).join(children, NODE, "left").join(
        _end_digests(prefixes), NODE, "left")
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return prefix_trie(spark.read.parquet(f"{folder}/conversations.parquet"))
