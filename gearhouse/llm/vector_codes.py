"""Short codes for vectors: product quantisation with exact integer arithmetic.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in its part's
codebook. The codebooks come from k-means, sped up by the adaptive bounds of Drake and Hamerly: beside
its entry, each part keeps the few next closest entries with a lower bound on the distance to each, and
one outer bound on the distance to all others. When entries move, the bounds shrink by as much. A part
whose own entry is nearer than every bound stays without looking further; else the close entries are
compared, and all entries only if the outer bound doesn't settle it. How many close entries are kept
follows from how many were needed.

Bounds are whole numbers, rounded so that they always hold, and every comparison of distances is made
on integers, so results don't depend on the number or order of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.llm.arraysums import summed
from gearhouse.llm.hotkeys import lookup
from gearhouse.llm.staging import Rewritten, stage

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Share of the parts that the close entries must settle before fewer are kept.
SETTLED = 0.99


def _root(squares: np.ndarray) -> np.ndarray:
    """Square roots rounded down."""
    roots = np.sqrt(squares.astype(float)).astype(np.int64)
    return roots - (roots * roots > squares)


def _root_up(squares: np.ndarray) -> np.ndarray:
    roots = _root(squares)
    return roots + (roots * roots < squares)


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``x`` (n, d) to its ``entries`` (n or 1, m, d)."""
    apart = x[:, None, :] - entries
    return np.einsum("nmd,nmd->nm", apart, apart)


def _nearest_first(numbers: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances by distance, ties by number."""
    order = np.lexsort((numbers, squares))
    return np.take_along_axis(numbers, order, 1), np.take_along_axis(squares, order, 1)


def assign_part(x: np.ndarray, book: np.ndarray, close: int, near: np.ndarray | None = None,
                lower: np.ndarray | None = None, moved: np.ndarray | None = None):
    """Assign the rows of ``x`` (n, d) to the entries of ``book`` (k, d).

    ``near`` (n, 1 + b) holds each row's entry and the b next closest, ``lower`` (n, b + 1) a lower
    bound on the distance to each of those and, last, to all others, both as of before the entries
    moved by ``moved`` (k). Returns the new ``near`` and ``lower`` with ``close`` next closest
    entries, the squared distance to the own entry, and how many close entries each row needed
    (one more than b if it needed all entries).
    """
    n, k = len(x), len(book)
    if near is None:
        settled = np.zeros(n, bool)
        best, needed = np.zeros(n, np.int64), np.full(n, close + 1)
        near, lower = np.zeros((n, close + 1), np.int64), np.zeros((n, close + 1), np.int64)
    else:
        b = near.shape[1] - 1
        lower = np.maximum(lower - np.column_stack([moved[near[:, 1:]], np.full(n, moved.max())]), 0)
        # Entry z and those behind it are at least this far away.
        beyond = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1] ** 2
        best = _distances(x, book[near[:, :1]])[:, 0]
        needed = np.where(best < beyond[:, 0], 0, b + 1)
        open_ = np.flatnonzero(needed)
        squares = _distances(x[open_], book[near[open_]])
        so_far = np.minimum.accumulate(squares, axis=1)[:, 1:] < beyond[open_, 1:]
        needed[open_] = np.where(so_far.any(axis=1), so_far.argmax(axis=1) + 1, b + 1)
        near[open_], squares = _nearest_first(near[open_], squares)
        best[open_] = squares[:, 0]
        lower[open_, :-1] = _root(squares[:, 1:])
        settled = needed <= b
        if close < b:  # entries no longer kept are covered by the outer bound
            lower = np.column_stack([lower[:, :close], lower[:, close:].min(axis=1)])
            near = near[:, :close + 1]
    rest = np.flatnonzero(~settled)
    if len(rest):
        numbers, squares = _nearest_first(np.tile(np.arange(k), (len(rest), 1)), _distances(x[rest], book[None]))
        near[rest], best[rest] = numbers[:, :close + 1], squares[:, 0]
        lower[rest] = _root(np.column_stack([squares, np.full(len(rest), 1 << 60)])[:, 1:close + 2])
    return near, lower, best, needed


def _array(batch: pa.RecordBatch, name: str, *shape: int) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, *shape).astype(np.int64)


def _lists(values: np.ndarray, dtype) -> pa.Array:
    flat = values.reshape(len(values), -1)
    ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(dtype).ravel()))


def _assigned(rows: DataFrame, books: np.ndarray, close: int, kept: int | None, moved: np.ndarray | None) -> DataFrame:
    """``rows`` (vec_id, label, units and, with ``kept`` close entries, near and lower) assigned anew."""
    parts, _, width = books.shape

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _array(batch, "units", parts, width)
            if np.abs(units).max(initial=0) >= 1 << 28:
                raise ValueError("vector components of 65,536 or more are too large for exact distances")
            state = [None] * parts if kept is None else list(zip(
                _array(batch, "near", parts, kept + 1).swapaxes(0, 1), _array(batch, "lower", parts, kept + 1).swapaxes(0, 1),
                moved))
            done = [assign_part(units[:, p], books[p], close, *(state[p] or ())) for p in range(parts)]
            near, lower, best, needed = (np.stack([d[i] for d in done], axis=1) for i in range(4))
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"), "units": batch.column("units"),
                "near": _lists(near, np.int16), "lower": _lists(lower, np.int64), "needed": _lists(needed, np.int16),
                "error": pa.array(best.sum(axis=1))})

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(of_task, f"vec_id {kinds['vec_id']}, label {kinds['label']}, units array<bigint>, "
                           "near array<smallint>, lower array<bigint>, needed array<smallint>, error bigint")


def _totals(state: DataFrame, books: np.ndarray, close: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sums, counts) of the parts assigned to each entry, and how many parts needed 0, 1, ... close
    entries."""
    parts, k, width = books.shape
    cut = [parts * k * width, parts * k * (width + 1)]

    def of_task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums, counts, needs = np.zeros((parts, k, width), np.int64), np.zeros((parts, k), np.int64), np.zeros(k + 2, np.int64)
        for batch in batches:
            units, own = _array(batch, "units", parts, width), _array(batch, "near", parts, close + 1)[:, :, 0]
            needs += np.bincount(_array(batch, "needed", parts).ravel(), minlength=k + 2)
            for p in range(parts):
                chosen = (own[:, p] == np.arange(k)[:, None]).astype(np.int64)
                sums[p] += chosen @ units[:, p]
                counts[p] += chosen.sum(axis=1)
        return np.concatenate([sums.ravel(), counts.ravel(), needs])

    total = np.split(summed(state.select("units", "near", "needed"), cut[1] + k + 2, "int64", of_task), cut)
    return total[0].reshape(books.shape), total[1].reshape(parts, k), total[2]


def usable_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, units) of the rows whose embedding can be coded; units are the components
    times ``scale``, rounded down."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.filter(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)
                          & (F.size("embedding") % parts == 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("embedding") == (sizes["size"] if sizes else 0))
    return rows.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("units"))


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code ``vectors`` (vec_id, embedding, label): (vec_id, label, codes, error) and the codebooks.

    Rows are left out if the embedding is null, empty, holds a null or non-finite component, or has
    another length than most, or one that can't be cut into ``parts``. Each part's codebook starts as that part of the
    vectors with the smallest ids; with fewer vectors than ``entries`` it has as many entries. An
    entry that no part uses stays as it is. ``error`` is the squared distance between a vector and
    what its codes stand for. Rows that repeat an id are coded one by one.
    """
    rows = usable_vectors(vectors, parts)
    first = [r["units"] for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "units").limit(entries).collect()]
    if not first:
        return rows.select("vec_id", "label", F.array().cast("array<smallint>").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    close, kept, moved, table = max(len(first) // 4, 1), None, None, Rewritten("vector-codes")
    for left in range(rounds, -1, -1):
        rows = table.replace(_assigned(rows, books, close, kept, moved))
        if left:
            sums, counts, needs = _totals(rows, books, close)
            means = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
            moved, books = _root_up(((means - books) ** 2).sum(axis=-1)), means
            if kept is not None:  # the first round needs all entries and tells nothing
                enough = int(np.searchsorted(needs.cumsum(), SETTLED * needs.sum()))
                kept, close = close, min(close, max(enough, len(first) // 8, 1))
            else:
                kept = close
    return rows.select("vec_id", "label", F.transform(
        F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.get("near", p * (close + 1))).alias("codes"), "error"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings as hexadecimal text, with their errors alone and by label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    coded, books = encode(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    none = F.lit(0).cast(vectors.schema["label"].dataType)
    label = {"no_label": F.col("label").isNull(), "label": F.coalesce("label", none)}
    coded = stage(coded.select("vec_id", *[c.alias(name) for name, c in label.items()], F.array_join(
        F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x.cast("long")), 2, "0"))), "").alias("code"), "error"), "codes")
    by_label = coded.groupBy("no_label", "label").agg(F.sum("error").alias("label_error"))
    return lookup(coded, by_label, ["no_label", "label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
