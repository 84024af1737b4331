"""Chat transcripts from logs that repeat the whole history at every turn.

Such logs hold each conversation many times, once for each reply. A conversation is collapsed if its
turns are the first turns of a longer one. Each turn has a hash of its number, role and text, and a
running exclusive-or of these identifies every prefix, so an anti-join finds the conversations that
are no other's prefix. Only those are rendered.

Turns are taken in chunks of ``CHUNK`` turn numbers, so a very long conversation is shared by many
tasks and rendered in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.llm.staging import stage

CHUNK = 1024


def _chunk() -> Column:
    return F.floor(F.col("turn") / CHUNK)


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, n, a, b) for each turn number: turns so far and their 128-bit identity."""
    gaps = [F.col(c).isNull() for c in ("turn", "role", "text")]  # a hash passes over nulls
    steps = turns.groupBy("conv_id", "turn").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("turn", "role", "text", *gaps)).alias("a"),
        F.bit_xor(F.xxhash64("text", "role", "turn", *gaps, F.lit(1))).alias("b")).withColumn("chunk", _chunk())
    steps = stage(steps, "steps")
    whole = steps.groupBy("conv_id", "chunk").agg(F.sum("n").alias("n0"), F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    before = whole.select("conv_id", "chunk", *[
        F.coalesce(total.over(earlier), none).alias(name) for name, total in
        (("n0", F.sum("n0")), ("a0", F.bit_xor("a0")), ("b0", F.bit_xor("b0")))])
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("turn")
    within = steps.select("conv_id", "chunk", "turn", F.sum("n").over(so_far).alias("n"),
                          F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"))
    same = within["conv_id"].eqNullSafe(before["conv_id"]) & within["chunk"].eqNullSafe(before["chunk"])
    return within.join(before, same).select(
        within["conv_id"], "turn", (F.col("n") + F.col("n0")).alias("n"),
        F.col("a").bitwiseXOR(F.col("a0")).alias("a"), F.col("b").bitwiseXOR(F.col("b0")).alias("b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations in ``turns`` (conv_id, turn, role, text) that are no
    prefix of another; of equal ones, that with the smallest id."""
    prefixes = stage(_prefixes(turns.select("conv_id", "turn", "role", "text").distinct()), "prefixes")
    whole = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("n", "a", "b"), "n").alias("whole"))
    whole = whole.select("conv_id", "whole.*").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    lengths = prefixes.groupBy("conv_id").agg(F.max("n").alias("length")).withColumnRenamed("conv_id", "of")
    longer = prefixes.join(lengths, prefixes["conv_id"].eqNullSafe(lengths["of"])).filter("n < length")
    kept = whole.join(longer.select("n", "a", "b").distinct(), ["n", "a", "b"], "left_anti")
    return kept.select("conv_id", F.col("n").alias("n_turns"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """The maximal conversations of ``turns`` (conv_id, turn, role, text) as text: conv_id, n_turns,
    part and rendered, a row for each part of ``CHUNK`` turn numbers.

    Turns follow their number, then role and text; repeated rows count once. A null role is written
    as ``unknown`` and a null text as empty, but neither equals a real one. Rows without a conv_id
    form one conversation, rows without a turn number come first. ``<|`` inside a text is written
    ``< |``, so that no text can pose as another role.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept")
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"),
                    F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("\n"))
    parts = rows.join(kept, rows["conv_id"].eqNullSafe(kept["kept"])).groupBy(
        "conv_id", "n_turns", F.coalesce(_chunk(), F.lit(-1)).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("lines"))
    ordered = F.concat(F.filter("lines", lambda x: x["turn"].isNull()),
                       F.filter("lines", lambda x: x["turn"].isNotNull()))
    return parts.select("conv_id", "n_turns", "part",
                        F.array_join(F.transform(ordered, lambda x: x["line"]), "").alias("rendered"))
