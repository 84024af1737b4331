"""Benchmark decontamination by latent semantic retrieval.

Benchmark items become TF-IDF vectors over their own words, weighted by how many documents have
each word. A randomised singular value decomposition of these vectors gives a latent space. Every
document is read in overlapping passages, each distinct word counting once. Passages close to an item, or a
piece of one, in that space, or with most of its weight whatever stands around it, are aligned with the
whole item word by word. An item counts as leaked if nearly all of its words follow in order, or if most of
them do and its last words, which hold the answer, are there too; so lightly reworded copies count.

The benchmark is the query set: it is taken in blocks of bounded size, several of them in one pass over
the documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.llm.arraysums import summed
from gearhouse.llm.wordhash import blocks, text_sums

#: Pieces of benchmark items in a block, and blocks searched in one pass over the documents.
BLOCK_PIECES, PASS_BLOCKS = 512, 8
RANK, OVERSAMPLING, POWER_STEPS = 192, 16, 2
#: Words of a passage and words between the starts of two.
PASSAGE, STRIDE = 64, 32
#: Most words in a piece of an item that is longer than a passage; each lies in one passage for the most part.
PIECE = 48
#: Least share of an item's squared weight that a passage must hold, and least latent cosine.
MIN_WEIGHT, MIN_COSINE = 0.4, 0.4
#: Share of an item's squared weight, over distinct words, that is enough at any cosine.
MOST = 0.6
#: Shares of an item's words found in order: enough alone, or with this share of its last words.
LEAKED, LEAKED_WITH_ANSWER, ANSWER_WORDS, ANSWER = 0.8, 0.6, 5, 0.8

_HITS = "doc_id long, text_key long, item_id long, cosine double, shared double, answer double, word long"


@dataclass
class Items:
    """A block of benchmark items as numbers of their words in a sorted vocabulary. ``pieces`` are
    what is searched, ``item_of`` the number of each one's item."""

    ids: list[int]
    vocabulary: np.ndarray
    words: list[np.ndarray]
    pieces: list[np.ndarray]
    item_of: list[int]


def _items(rows: list) -> Items:
    hashes = []
    for _, words in blocks(pa.array([r["text"] for r in rows], pa.string())):
        hashes += np.split(words.hashes, words.first[1:-1])
    full = [(r["item_id"], h) for r, h in zip(rows, hashes) if len(h)]
    vocabulary = np.unique(np.concatenate([h for _, h in full])) if full else np.zeros(0, np.uint64)
    words = [np.searchsorted(vocabulary, h) for _, h in full]
    cut = [(k, piece) for k, x in enumerate(words)
           for piece in np.array_split(x, 1 if len(x) <= PASSAGE else -(-len(x) // PIECE))]
    return Items([i for i, _ in full], vocabulary, words, [piece for _, piece in cut], [k for k, _ in cut])


def _number(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted ``vocabulary``, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def _inverse_frequency(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """log(1 + documents / documents with the word) for each word of the vocabulary."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            total[size] += len(batch)
            for _, words in blocks(batch.column("text")):
                number = _number(vocabulary, words.hashes)
                known = number >= 0
                pairs = np.unique(words.owner()[known] * size + number[known])
                total[:size] += np.bincount(pairs % size, minlength=size)
        return total

    found = summed(docs.select("text"), size + 1, "int64", count)
    return np.log1p(found[size] / np.maximum(found[:size], 1))


def latent_space(spark: SparkSession, words: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors (a column each) of the items' normalised TF-IDF matrix.

    The products with the matrix are sums over its rows, which Spark's tasks compute.
    """
    size, columns = len(weights), min(RANK + OVERSAMPLING, len(words), len(weights))
    # from Arrow, as a list of rows would start Python workers of another kind on every executor
    rows = spark.createDataFrame(pa.table({"words": pa.array([x.tolist() for x in words], pa.list_(pa.int64()))}))

    def times_gram(basis: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros((size, basis.shape[1]))
            for batch in batches:
                for x in batch.column("words").to_pylist():
                    row = np.bincount(x, weights[x], size)
                    used = np.flatnonzero(row)
                    row = row[used] / np.linalg.norm(row)
                    total[used] += np.outer(row, row @ basis[used])
            return total.ravel()
        return summed(rows, size * basis.shape[1], "float64", run).reshape(size, -1)

    basis = np.random.default_rng(3).normal(size=(size, columns))
    for _ in range(POWER_STEPS):
        basis, _ = np.linalg.qr(times_gram(basis))
    values, vectors = np.linalg.eigh(basis.T @ times_gram(basis))
    return basis @ vectors[:, np.argsort(values)[::-1][:RANK]]


def common_words_in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with the item's places as the bits of a number."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    left = full
    for word in text.tolist():
        hit = left & places.get(word, 0)
        if hit:
            left = ((left + hit) | (left - hit)) & full
    return len(item) - left.bit_count()


def _search(items: Items, weights: np.ndarray, space: np.ndarray):
    """Hits of the items in each text."""
    distinct = [np.unique(x) for x in items.pieces]
    unit = np.stack([weights[x] @ space[x] for x in distinct])
    unit = unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-12)
    square = np.append(weights ** 2, 0)
    least = MIN_WEIGHT * min(square[x].sum() for x in items.pieces)
    # For each word, the pieces that have it and its share of their weight.
    in_item = np.repeat(np.arange(len(distinct)), [len(x) for x in distinct])
    share = np.concatenate([weights[x] ** 2 / max((weights[x] ** 2).sum(), 1e-12) for x in distinct])
    by_word = np.argsort(np.concatenate(distinct), kind="stable")
    in_item, share = in_item[by_word], share[by_word]
    listed = np.searchsorted(np.concatenate(distinct)[by_word], np.arange(len(weights) + 1))
    projected, unit = (weights[:, None] * space).astype(np.float32), unit.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.zeros(len(weights) + 1, dtype=bool)
        for batch in batches:
            hits: dict[tuple[int, int], tuple] = {}
            for low, words in blocks(batch.column("text")):
                number, owner = _number(items.vocabulary, words.hashes), words.owner()
                mass = np.concatenate(([0], np.cumsum(square[number])))
                start = np.concatenate([np.arange(a, max(b - PASSAGE + STRIDE, a + 1), STRIDE)
                                        for a, b in zip(words.first, words.first[1:]) if b > a]
                                       or [np.zeros(0, np.int64)]).astype(np.int64)
                end = np.minimum(start + PASSAGE, words.first[1:][owner[start]])
                kept = mass[end] - mass[start] >= least
                start, end, known = start[kept], end[kept], np.flatnonzero(number >= 0)
                for k in range(0, len(start), 256):
                    a, b = start[k:k + 256], end[k:k + 256]
                    first = np.searchsorted(known, a), np.searchsorted(known, b)
                    count = first[1] - first[0]
                    total = np.concatenate(([0], np.cumsum(count)))
                    at = np.arange(total[-1]) + np.repeat(first[0] - total[:-1], count)
                    passage = np.repeat(np.arange(len(a)), count)
                    passage, word = np.divmod(np.unique(passage * len(weights) + number[known[at]]), len(weights))
                    latent = text_sums(projected[word], np.searchsorted(passage, np.arange(len(a) + 1)))
                    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
                    cosine = latent @ unit.T
                    length = listed[word + 1] - listed[word]
                    entry = np.arange(length.sum()) + np.repeat(listed[word] - np.cumsum(length) + length, length)
                    held = np.bincount(np.repeat(passage, length) * len(unit) + in_item[entry], share[entry],
                                       cosine.size).reshape(cosine.shape)
                    close = np.nonzero((cosine >= MIN_COSINE) | (held >= MOST))
                    text = owner[a[close[0]]]
                    bounds = a[close[0]], b[close[0]], words.first[text], words.first[text + 1]
                    for i, j, text, low_word, high_word, first_word, end_word in zip(*(x.tolist() for x in (*close, text, *bounds))):
                        number_of_item = items.item_of[j]
                        item, key = items.words[number_of_item], (low + text, number_of_item)
                        if len(item) > PASSAGE and hits.get(key, (0,))[0] >= LEAKED:
                            continue  # one piece was enough to find it
                        near = number[max(first_word, low_word - len(item)):min(end_word, high_word + len(item))]
                        present[near] = True  # in whatever order
                        enough = np.count_nonzero(present[item]) / len(item) >= LEAKED_WITH_ANSWER
                        present[near] = False
                        if not enough:
                            continue
                        shared = common_words_in_order(item, near) / len(item)
                        if shared < LEAKED_WITH_ANSWER:
                            continue
                        last = item[-ANSWER_WORDS:]
                        answer = common_words_in_order(last, near) / len(last)
                        if shared >= LEAKED or answer >= ANSWER:
                            hit = (shared, float(cosine[i, j]), answer, first_word - low_word)
                            hits[key] = max(hits.get(key, hit), hit)
            rows = pa.array([text for text, _ in hits], pa.int64())
            shared, cosine, answer, word = zip(*hits.values()) if hits else ([], [], [], [])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(rows), "text_key": batch.column("text_key").take(rows),
                "item_id": pa.array([items.ids[j] for _, j in hits], pa.int64()),
                "cosine": pa.array(cosine, pa.float64()), "shared": pa.array(shared, pa.float64()),
                "answer": pa.array(answer, pa.float64()), "word": pa.array([-x for x in word], pa.int64())})
    return run


def _in_turn(searches: list):
    """All ``searches`` over each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for search in searches:
                yield from search(iter([batch]))
    return run


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) and item of ``benchmark`` (item_id, text)
    whose text it holds: doc_id, text_key (xxhash64 of the text), item_id, cosine of the best
    passage, shared (share of the item's words found in order), answer (share of its last words)
    and word, where that passage starts.

    Null and empty texts have no hits on either side. Repeated rows each have their hits.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"),
                        F.xxhash64("text").alias("text_key"))
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).distinct()
    pieces = items.agg(F.sum(F.ceil(F.size(F.split("text", r"\s+")) / PIECE))).first()[0] or 0
    n_blocks = max(1, -(-pieces // BLOCK_PIECES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    result = texts.filter("false").mapInArrow(_in_turn([]), _HITS)
    for first in range(0, n_blocks, PASS_BLOCKS):
        rows = items.select("item_id", "text", block.alias("block")).filter(
            F.col("block").between(first, first + PASS_BLOCKS - 1)).orderBy("block", "item_id", "text").collect()
        taken = [_items(list(group)) for _, group in itertools.groupby(rows, lambda r: r["block"])]
        taken = [x for x in taken if x.ids]
        if taken:
            vocabulary = np.unique(np.concatenate([x.vocabulary for x in taken]))
            weights = _inverse_frequency(texts, vocabulary)
            searches = []
            for x in taken:
                own = weights[np.searchsorted(vocabulary, x.vocabulary)]
                searches.append(_search(x, own, latent_space(spark, [np.unique(p) for p in x.pieces], own)))
            result = result.unionByName(texts.mapInArrow(_in_turn(searches), _HITS))
    return result


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return leaked_items(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text_key")
