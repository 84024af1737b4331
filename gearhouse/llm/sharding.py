"""Shards of equal row counts that keep documents with equal texts together.

Balanced label propagation: linked documents start anywhere and move, round by round, to the shard
that holds most of their neighbours and has room for the rest, or together to another one with room.
A shard only takes as many as it has room for, so movers are accepted with the probability
room / movers; the last round accepts all groups that a shard can hold, and what is then too much is
handed on group by group. A group larger than a shard gets several.
Unlinked documents fill what is left. Last, each shard hands what it has above its exact quota,
unlinked documents first, to the shards below theirs.

All steps are joins and aggregations by link or by shard; equal texts are found by a 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearhouse.llm.hotkeys import HOT_PART, lookup
from gearhouse.llm.staging import stage

SHARDS, ROUNDS = 40, 3
#: Added to the bytes of every text for the rest of its row.
ROW_BYTES = 16

_POSITION_BITS = 33


def _draw(*parts: Column | str) -> Column:
    """A number from 0 to 1 that depends on the given values alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / float(1 << 40)


def _propagate(linked: DataFrame, quota: int, shards: int, step: int, last: bool) -> DataFrame:
    """One round: ``linked`` (link, group_size, doc_id, shard and other columns) with new shards."""
    tallies = linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("rows"))
    tallies = stage(tallies, "tallies")
    loads = {r["shard"]: r["rows"] for r in tallies.groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
    rooms = [max(0, quota - loads.get(k, 0)) for k in range(shards)]
    room = F.element_at(F.array(*[F.lit(x).cast("long") for x in rooms]), F.col("shard") + 1)
    # A shard drawn in proportion to its room.
    ends = F.array(*[F.lit(float(sum(rooms[:k + 1]))) for k in range(shards - 1)]).cast("array<double>")
    drawn = _draw("link", F.lit(step)) * float(sum(rooms))
    other = F.size(F.filter(ends, lambda end: end <= drawn)).cast("int")

    tallies = tallies.withColumn("room", room).withColumn("all", F.sum("rows").over(Window.partitionBy("link")))
    tallies = tallies.withColumn("fits", F.col("room") >= F.col("all") - F.col("rows"))
    best = Window.partitionBy("link").orderBy(F.desc("fits"), F.desc("rows"), F.xxhash64("link", "shard"))
    before = best.rowsBetween(Window.unboundedPreceding, -1)
    # No link has more tallies than there are shards, so these windows are short.
    held = F.coalesce(F.sum(F.col("rows") + F.col("room")).over(before), F.lit(0))
    ranked = tallies.withColumn("held", held).withColumn("rank", F.row_number().over(best)).groupBy("link").agg(
        F.first("all").alias("all"), F.max("fits").alias("fits"), F.max(F.when(F.col("rank") == 1, F.col("shard"))).alias("own"),
        F.sort_array(F.collect_list(F.when(F.col("held") < F.col("all"), F.col("shard")))).alias("several"))
    whole = F.col("all") <= quota
    stays = F.col("fits") | (F.col("all") > max(rooms))
    targets = ranked.select("link", "all", whole.alias("whole"), F.when(~whole, F.col("several")).when(
        stays, F.array("own")).otherwise(F.array(other)).alias("targets"))
    pick = (F.floor(_draw("link", "doc_id", F.lit(step)) * F.size("targets")) + 1).cast("int")
    # The rows of a text with very many copies stay where they are; there are few such texts.
    least_hot = quota * shards // HOT_PART + 1
    few, hot = F.broadcast(targets.filter(F.col("all") >= least_hot).drop("all")), F.col("group_size") >= least_hot
    wanting = linked.filter(hot).join(few, "link").unionByName(
        linked.filter(~hot).join(targets.filter(F.col("all") < least_hot).drop("all"), "link"))
    wanting = stage(wanting.withColumn("target", F.when(
        F.array_contains("targets", F.col("shard")), F.col("shard")).otherwise(
        F.element_at("targets", pick))).drop("targets"), "movers")
    movers = wanting.filter("target <> shard").groupBy("target").agg(F.count(F.lit(1)).alias("movers"))
    accepted = F.broadcast(movers.select("target", (F.element_at(F.array(
        *[F.lit(x).cast("long") for x in rooms]), F.col("target") + 1) / F.col("movers")).alias("accepted")))
    draw = F.when(F.col("whole"), _draw("link", F.lit(-step))).otherwise(_draw("doc_id", "link", F.lit(-step)))
    moves = (F.col("whole") & F.lit(last)) | (draw < F.coalesce("accepted", F.lit(0.0)))
    return wanting.join(accepted, "target", "left").withColumn(
        "shard", F.when(moves, F.col("target")).otherwise(F.col("shard"))).drop("target", "accepted", "whole")


def _settle(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``slot`` and move rows between shards until their counts differ by one at most."""
    order = ["shard", F.col("group_size") == 1, "link", "doc_id"]
    placed = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "position", F.monotonically_increasing_id()), "placed").withColumn(
        "part", F.shiftright("position", _POSITION_BITS))
    # A row for each shard in each partition; a shard's partitions follow each other.
    pieces = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("position").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("shard", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    placed = placed.join(offsets, ["shard", "part"]).withColumn("slot", F.col("position") + F.col("offset"))

    counts = {r["shard"]: r["rows"] for r in pieces.groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
    total, over, under = sum(counts.values()), 0, 0
    quotas, spare, gaps = [], [], []
    for shard in range(shards):
        quota, count = total // shards + (shard < total % shards), counts.get(shard, 0)
        quotas.append(quota)
        spare.append(over - quota)  # a spare row's number among all spare rows is slot + this
        over += max(0, count - quota)
        if count < quota:
            gaps.append((under, shard, count - under))
            under += quota - count
    place = F.element_at(F.array(*map(F.lit, spare)), F.col("shard") + 1) + F.col("slot")
    is_spare = F.col("slot") >= F.element_at(F.array(*map(F.lit, quotas)), F.col("shard") + 1)
    gap = F.lit(None).cast("struct<shard:int,shift:bigint>")
    for low, shard, shift in gaps:
        gap = F.when(place >= low, F.struct(F.lit(shard).alias("shard"), F.lit(shift).cast("long").alias("shift"))).otherwise(gap)
    placed = placed.withColumn("gap", F.when(is_spare, gap)).withColumn("place", place)
    return placed.withColumns({
        "shard": F.coalesce("gap.shard", "shard").cast("int"),
        "slot": F.coalesce(F.col("place") + F.col("gap.shift"), F.col("slot")).cast("long"),
    }).drop("gap", "place", "part", "position", "offset")


def shard_documents(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, size, text_crc32, law, shard, slot,
    grown_shard and group_size.

    The law is ``rows``: the shards' row counts differ by one at most. ``slot`` numbers a shard's
    rows from 0 without gaps. ``grown_shard`` is null, as this law deals all rows anew for another
    number of shards. ``group_size`` counts the rows with the same text. A null text counts as
    empty and has no bytes. Repeated rows each get a slot. Columns named in ``keep`` follow the
    others; the rest are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("link"), *keep)
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "link"), F.lit(shards)).cast("int")), "documents")
    groups = rows.groupBy("link").agg(F.count(F.lit(1)).alias("group_size"))
    rows = stage(lookup(rows, stage(groups, "groups"), ["link"]), "grouped")
    linked, quota = rows.filter("group_size > 1"), rows.count() // shards
    for step in range(1, rounds + 1):
        linked = _propagate(linked, quota, shards, step, step == rounds)
    settled = _settle(linked.unionByName(rows.filter("group_size = 1")), shards)
    return settled.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "group_size", *keep)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of equal row counts."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
