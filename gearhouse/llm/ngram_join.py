"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

Two texts link when their sets of five-word shingles have a Jaccard similarity of at least 75 %.
The join solves the T-occurrence problem (which texts stand on at least T of a text's inverted
lists?) in three steps:

1. Texts with the same shingles become one node. The shingles that repeat most are counted over
   all texts; they come last in the order below.
2. A text misses at most a quarter of its shingles in a text it links with. So of the first three
   eighths, in any fixed order, that text has at least an eighth. Inverted lists of only these first
   shingles tell which nodes share enough with others to be linked at all; those with one of their
   shorter lists in common form blocks. Nearly all texts drop out here.
3. Whole blocks are searched: short inverted lists are merged by counting, long ones are only
   probed by binary search for texts that can still reach T (DivideSkip). Small blocks share a
   task; a large one is cut into chunks, and each pair of chunks is a task of its own. Pairs
   inside one component are not compared again, and only links that join components leave a task.

No list, block or candidate is cut off. Work on one block grows with the square of its chunks.
Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearhouse.llm.components import connected_components
from gearhouse.llm.hotkeys import lookup
from gearhouse.llm.staging import narrowed, stage
from gearhouse.llm.wordhash import blocks, mix, shingles

#: Shingles that are ordered by how often they repeat; the order of the others is by hash alone.
ORDERED_SHINGLES = 1 << 17
#: One in so many of a text's shingles is looked at beyond those that a linked text may miss. More
#: of them cost more to shuffle and rule out more texts.
SPARE = 8
#: Inverted-list entries, and shingles of texts, that one task holds at a time.
LIST_ENTRIES = 1_000_000
#: List entries that are sorted and packed together while texts are read.
PACKED_ENTRIES = 1 << 18
CELL_WEIGHT = 2_000_000
#: What a text weighs besides its shingles, so that tasks with very short texts stay small.
TEXT_WEIGHT = 256
#: How much dearer a merged list entry is than a probe, as a factor in choosing long lists.
PROBE_FACTOR = 0.05


def _often(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur more than twice, sorted, and how often. Empties ``found``, so that the values
    of a batch are held once."""
    values = np.concatenate(found)
    found.clear()
    values.sort()
    often, times = np.unique(values[2:][values[2:] == values[:-2]], return_counts=True)
    return often, times + 2


def _profile(size: int):
    """(doc_id, text_key, node, n_shingles) for each text; (node, repeats) for shingles that
    occur more than twice in one batch of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, counts, repeats = [], [], []
            for _, words in blocks(batch.column("text")):
                found, first = shingles(words, size)
                sums = np.concatenate(([0], np.cumsum(mix(found)))).astype(np.uint64)
                counts.append(np.diff(first))
                nodes.append(mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)))
                repeats.append(found)
            if not nodes:
                continue
            n, node = np.concatenate(counts), np.concatenate(nodes).view(np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "node": pa.array(node, mask=n == 0), "n_shingles": pa.array(n, pa.int64()),
                "repeats": pa.nulls(len(n), pa.int64())})
            found, times = _often(repeats)
            empty = pa.nulls(len(found), pa.int64())
            yield pa.record_batch({"doc_id": empty, "text_key": empty, "node": pa.array(found.view(np.int64)),
                                   "n_shingles": empty, "repeats": pa.array(times, pa.int64())})
    return run


def _first_shingles(size: int, percent: int, common: np.ndarray, parts: int):
    """Entries of the inverted lists of each text's first shingles, packed by hash partition.
    ``common`` holds frequent shingles, sorted by hash, and their places in the order."""
    keys, places = common

    def packed(hashes: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        h, node = np.concatenate(hashes), np.concatenate(nodes)
        part = (h % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((node, h, part))
        h, node, part = h[order], node[order], part[order]
        new = np.concatenate(([True], (h[1:] != h[:-1]) | (node[1:] != node[:-1])))
        h, node, part = h[new], node[new], part[new]
        at = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
        return pa.record_batch({
            "part": pa.array(part[at[:-1]]),
            "hashes": pa.array([h[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
            "nodes": pa.array([node[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, nodes, held = [], [], 0
            for _, words in blocks(batch.column("text")):
                found, first = shingles(words, size)
                if not len(found):
                    continue
                sums = np.concatenate(([0], np.cumsum(mix(found)))).astype(np.uint64)
                counts = np.diff(first)
                node = mix(sums[first[1:]] - sums[first[:-1]] + counts.astype(np.uint64))
                place = np.zeros(len(found), np.int64)
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    place = np.where(keys[at] == found, places[at], 0)
                owner = np.repeat(np.arange(len(counts)), counts)
                late = np.flatnonzero(np.bincount(owner, place, len(counts)))
                order = np.arange(len(found))
                for i in late:
                    low, high = first[i], first[i + 1]
                    order[low:high] = low + np.argsort(place[low:high], kind="stable")
                most = counts - -(-counts * percent // 100) + np.maximum(counts // SPARE, 1)
                keep = order[np.arange(len(found)) - first[:-1][owner] < most[owner]]
                hashes.append(found[keep])
                nodes.append(node[owner[keep]])
                held += len(keep)
                if held >= PACKED_ENTRIES:
                    yield packed(hashes, nodes)
                    hashes, nodes, held = [], [], 0
            if hashes:
                yield packed(hashes, nodes)
    return run


def _shared_lists(table: pa.Table) -> pa.Table:
    """(shingle, node) of all lists with more than one node."""
    h, node = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64)
               for c in ("hashes", "nodes"))
    order = np.lexsort((node, h))
    h, node = h[order], node[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (node[1:] != node[:-1])
    h, node = h[new], node[new]
    same = np.concatenate(([False], h[1:] == h[:-1], [False]))
    shared = same[1:] | same[:-1] if len(h) else np.zeros(0, bool)
    return pa.table({"shingle": h[shared].view(np.int64), "node": node[shared].view(np.int64)})


def _candidate_blocks(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, root) of the nodes that may have links; linked nodes have the same root.

    ``shared`` has (shingle, node) of the first shingles that several nodes have. Linked nodes have
    ``least`` of them in common. If each node leaves out all but one of that many, longest lists
    first, a list in common remains, so passages that many texts quote don't join their blocks.
    """
    least = F.greatest(F.floor(F.col("n_shingles") / SPARE), F.lit(1)).alias("least")
    enough = shared.groupBy("node").agg(F.count(F.lit(1)).alias("n")).join(
        nodes.select("node", least), "node").filter("n >= least")
    shared = shared.join(enough.select("node", "least"), "node")
    lists = shared.groupBy("shingle").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    shared = stage(shared.join(lists, "shingle"), "shared-lists")
    of_node = Window.partitionBy("node")
    shared = stage(shared.select(
        "shingle", "node", (F.count(F.lit(1)).over(of_node) - F.col("least") + 1).alias("kept"),
        F.row_number().over(of_node.orderBy("length", "shingle")).alias("place"),
    ).filter("place <= kept").select("shingle", "node"), "shortest-lists")
    lists = shared.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("z"))
    return connected_components(shared.join(lists.filter("a < z"), "shingle").select("a", F.col("node").alias("b")))


def t_occurrence_links(found: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the components of the given sets (``found[first[i]:first[i+1]]``, sorted).

    The sets are searched one by one against the inverted lists of all others.
    """
    n, sizes = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    order = np.argsort(found, kind="stable")
    members, values = owner[order], found[order]
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))
    del values
    lengths = np.diff(starts)
    places = np.repeat(np.arange(len(lengths)), lengths)
    list_of = np.empty(len(found), np.int64)
    list_of[order] = places
    del order
    places *= n
    places += members
    shared = np.bincount(owner, lengths[list_of] > 1, n)
    root, links = np.arange(n), []
    for i in np.flatnonzero((shared * 100 >= sizes * percent) & (sizes > 0)):
        lists = list_of[first[i]:first[i + 1]]
        lists = lists[lengths[lists] > 1]
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        least = -(-sizes[i] * percent // 100)
        n_long = int(least / (PROBE_FACTOR * np.log2(lengths[lists[-1]]) * 10 + 1))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        span = lengths[short]
        at = np.arange(span.sum()) + np.repeat(starts[short] - np.cumsum(span) + span, span)
        counts = np.bincount(members[at], minlength=n)
        near = np.flatnonzero(counts >= max(1, least - n_long))
        near = near[(root[near] != root[i]) & (sizes[near] * 100 >= sizes[i] * percent)
                    & (sizes[i] * 100 >= sizes[near] * percent)]
        if not len(near):
            continue
        overlap = counts[near]
        if n_long:
            probes = long[:, None] * n + near
            hit = np.minimum(np.searchsorted(places, probes), len(places) - 1)
            overlap = overlap + (places[hit] == probes).sum(0)
        for j in near[overlap * 100 >= (sizes[i] + sizes[near] - overlap) * percent]:
            if root[j] != root[i]:
                links.append((int(i), int(j)))
                root[root == root[j]] = root[i]
    return links


def _search(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        _, keep = np.unique(node, return_index=True)
        table, node, sets = table.take(keep), node[keep], []
        for _, words in blocks(table.column("text").combine_chunks()):
            found, first = shingles(words, size)
            sets.extend(np.split(found, first[1:-1]))
        first = np.concatenate(([0], np.cumsum([len(x) for x in sets]))).astype(np.int64)
        links = np.array(t_occurrence_links(np.concatenate(sets), first, percent), np.int64)
        links = node[links.reshape(-1, 2)]
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return run


def _cells(members: DataFrame) -> DataFrame:
    """Add ``cell``, the task that searches a node; nodes of large blocks get several."""
    of_block = members.groupBy("root").agg(F.sum("weight").alias("block_weight"))
    total = members.agg(F.sum("weight")).first()[0] or 0
    shared = max(1, -(-total // CELL_WEIGHT))
    chunks = F.ceil(F.col("block_weight") * 2 / CELL_WEIGHT).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other")
    members = members.join(of_block, "root").withColumn("chunks", chunks)
    small = members.filter("chunks <= 2").withColumn(
        "cell", F.struct(F.lit(None).cast("long").alias("block"),
                         F.pmod(F.xxhash64("root"), F.lit(shared)).alias("low"),
                         F.lit(0).cast("long").alias("high")))
    large = members.filter("chunks > 2").withColumn("own", own).select("*", other).withColumn(
        "cell", F.struct(F.col("root").alias("block"), F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high")))
    return small.unionByName(large.drop("own", "other"))


def near_duplicate_components(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's own included. A
    null or empty text, or one of white space, has no shingles and links with nothing. Repeated
    rows each get a row. A null doc_id takes part in links but is never a component's id, unless
    no document of the component has one. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    profile = stage(texts.mapInArrow(
        _profile(size), "doc_id long, text_key long, node long, n_shingles long, repeats long"),
        "shingle-profile")
    rows = profile.filter("repeats IS NULL").drop("repeats")
    common = (profile.filter("repeats IS NOT NULL").groupBy("node").agg(F.sum("repeats").alias("n"))
              .orderBy(F.desc("n"), "node").limit(ORDERED_SHINGLES).toArrow())
    keys = common.column("node").to_numpy().view(np.uint64)
    by_hash = np.argsort(keys)
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                total * (100 - percent) // 100 // LIST_ENTRIES + 1)
    lists = texts.select("text").mapInArrow(
        _first_shingles(size, percent, (keys[by_hash], (len(keys) - by_hash)), parts),
        "part int, hashes binary, nodes binary")
    shared = stage(lists.groupBy("part").applyInArrow(_shared_lists, "shingle long, node long"), "shared-lists")
    nodes = stage(rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("one"), F.min("doc_id").alias("least"),
        F.first("n_shingles").alias("n_shingles")), "nodes")
    candidates = _candidate_blocks(shared, nodes)
    members = _cells(stage(nodes.join(candidates, "node").select(
        "node", "root", "one.doc_id", "one.text_key",
        (F.col("n_shingles") + TEXT_WEIGHT).alias("weight")), "candidates"))
    texts = narrowed(texts, "text_key", members)
    same_row = texts["doc_id"].eqNullSafe(members["doc_id"]) & (
        texts["text_key"] == members["text_key"])
    links = texts.join(members, same_row).select("cell", "node", "text").groupBy(
        "cell").applyInArrow(_search(size, percent), "a long, b long")
    components = connected_components(links)

    own = nodes.select("node", "least")
    linked = own.join(components, "node")
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    of_node = own.join(linked.join(least, "root").select("node", "component_id"), "node", "left")
    of_node = of_node.select("node", F.coalesce("component_id", "least").alias("component_id"))
    # Very many documents may have the same text, or none.
    found = lookup(rows.filter("node IS NOT NULL"), stage(of_node, "components"), ["node"])
    return found.unionByName(rows.filter("node IS NULL").withColumn("component_id", F.col("doc_id"))).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))
