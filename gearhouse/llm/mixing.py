"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic. The cells' token weights are raked:
scaled to meet the target share of every source, then of every language, then of every topic, over
and over until all three hold. A cell's rate, the expected copies of each of its documents, is in
proportion to its weight over its present tokens. Cells that hold the ``WHOLE`` share of tokens with
the highest rates have rates of one or more: their documents repeat as often as the targets ask, and
a scarce topic costs no other cell its documents.

Topics come from the texts: nearest of a few centres of hashed word counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearhouse.llm.arraysums import summed
from gearhouse.llm.staging import stage
from gearhouse.llm.wordhash import blocks

#: By default, each margin's shares are the present ones to this power, scaled to a sum of one:
#: one keeps them, zero makes them equal.
SMOOTHING = 0.7
#: Rakings over all margins between two looks at the error, the largest error allowed in a share,
#: relative to it, and the most looks.
SWEEPS, TOLERANCE, LOOKS = 4, 0.01, 5

#: Share of the tokens that are in cells with rates of one or more. The sample grows with it, and so
#: do the copies of scarce documents.
WHOLE = 0.1

TOPICS, TOPIC_WORDS, TOPIC_STEPS = 8, 256, 12
#: Vectors are summed in whole numbers of 1 / UNIT.
UNIT = 1 << 20
MARGINS = ("source", "lang", "topic")


def _counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, square roots of hashed word counts scaled to length 1) of each text, in single precision."""
    tokens, vectors = [], []
    for _, words in blocks(texts):
        n, word = len(words.first) - 1, (words.hashes >> np.uint64(56)).astype(np.int64)
        found = np.sqrt(np.bincount(words.owner() * TOPIC_WORDS + word, minlength=n * TOPIC_WORDS))
        found = found.reshape(n, -1)
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)
        vectors.append(found.astype(np.float32))
        tokens.append(np.diff(words.first))
    if not tokens:
        return np.zeros(0, np.int64), np.zeros((0, TOPIC_WORDS), np.float32)
    return np.concatenate(tokens), np.concatenate(vectors)


def _vectors(column: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(v, np.float32) for v in column.to_pylist()]).reshape(-1, TOPIC_WORDS)


def _first_centres(vectors: DataFrame) -> np.ndarray:
    """The vectors of ``TOPICS`` different texts, those with the smallest hashes."""
    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, bytes] = {}
        for batch in batches:
            keys = batch.column("start").to_numpy()
            for at in np.unique(keys, return_index=True)[1][:TOPICS].tolist():
                found[int(keys[at])] = batch.column("vector")[at].as_py()
            found = dict(sorted(found.items())[:TOPICS])
        yield pa.record_batch({"start": pa.array(list(found), pa.int64()), "vector": pa.array(list(found.values()), pa.binary())})

    start = F.xxhash64("text_key", F.lit("topic")).alias("start")
    rows = vectors.filter("n_tokens > 0").select(start, "vector").mapInArrow(least, "start long, vector binary")
    found = rows.distinct().orderBy("start").limit(TOPICS).collect()
    return np.array([np.frombuffer(r["vector"], np.float32) for r in found], np.float64).reshape(-1, TOPIC_WORDS)


def topic_centres(vectors: DataFrame) -> np.ndarray:
    """Centres of ``TOPICS`` groups, fitted by k-means on all rows of ``vectors`` (text_key,
    n_tokens, vector). Tasks sum the vectors nearest to each centre, as whole numbers, so that the
    order of rows doesn't matter."""
    centres = _first_centres(vectors)
    if not len(centres):
        return np.zeros((1, TOPIC_WORDS))
    for _ in range(TOPIC_STEPS):
        def nearest_sums(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> np.ndarray:
            total = np.zeros(centres.shape)
            for batch in batches:
                x = _vectors(batch.column("vector"))
                member = np.argmax(x @ centres.T, axis=1)[:, None] == np.arange(len(centres))
                total += member.T.astype(np.float64) @ np.rint(x * UNIT).astype(np.float64)
            return total.ravel()

        sums = summed(vectors.select("vector"), centres.size, "int64", nearest_sums).reshape(centres.shape)
        moved = np.where(sums.any(axis=1, keepdims=True), sums, centres)
        moved = moved / np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-12)
        if np.allclose(moved, centres, rtol=0, atol=1e-9):
            break
        centres = moved
    return centres


def with_topics(docs: DataFrame) -> DataFrame:
    """doc_id, source, lang, text_key, topic and n_tokens of each row of ``docs``."""
    kept = ("doc_id", "source", "lang", "text_key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, found = _counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept]
                + [pa.array(tokens, pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                names=[*kept, "n_tokens", "vector"])

    columns = "doc_id long, source string, lang string, text_key long"
    vectors = stage(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
        F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        count, f"{columns}, n_tokens long, vector binary"), "word-counts")
    centres = topic_centres(vectors)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = np.argmax(_vectors(batch.column("vector")) @ centres.T, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(topic, pa.int64()), batch.column("n_tokens")],
                names=[*kept, "topic", "n_tokens"])

    return vectors.mapInArrow(nearest, f"{columns}, topic long, n_tokens long")


def smoothed_targets(cells: DataFrame, margin: str, power: float = SMOOTHING) -> DataFrame:
    """(``margin``, share) of each of its values: its present share of tokens, smoothed."""
    present = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    total = present.agg(F.sum("raised").alias("total"))
    return present.join(F.broadcast(total)).select(margin, (F.col("raised") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` (margins, tokens > 0) with ``weight``, whose shares meet every target.

    ``targets`` has (value, share) for each margin, null being a value like any other; a value
    without a target keeps a share of zero. The loop ends when all shares are within
    ``TOLERANCE``, or after ``LOOKS`` looks if the targets contradict each other.
    """
    for margin, target in targets.items():
        target = target.select(F.col(margin).alias("value"), F.col("share").alias(f"{margin}_share"))
        cells = cells.join(target, cells[margin].eqNullSafe(target["value"]), "left").drop("value")
        cells = cells.fillna(0.0, [f"{margin}_share"])
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(LOOKS):
        for _ in range(SWEEPS):
            for margin in targets:
                of_value = F.sum("weight").over(Window.partitionBy(margin))
                cells = cells.withColumn("weight", F.coalesce(F.try_divide(
                    F.col("weight") * F.col(f"{margin}_share"), of_value), F.lit(0.0)))
        cells = stage(cells, "raked-cells")
        worst = 0.0
        for margin in list(targets)[:-1]:  # the last one has just been met
            off = cells.groupBy(margin).agg(F.sum("weight").alias("now"), F.first(f"{margin}_share").alias("share"))
            error = F.max(F.try_divide(F.abs(F.col("now") - F.col("share")), F.col("share")))
            worst = max(worst, off.agg(error).first()[0] or 0.0)
        if worst <= TOLERANCE:
            break
    return cells.drop(*[f"{m}_share" for m in targets])


def sampling_plan(docs: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, lang, text): source, lang, topic, n_tokens,
    text_key (xxhash64 of the text), probability, ``sampled`` and ``copies``.

    ``copies`` is how often the document is in the sample: the whole part of its cell's rate, and one
    more with the rest as probability, so that the expected tokens meet every target. ``sampled``
    tells whether there is any copy, and ``probability`` how likely that was.

    ``targets`` gives (value, share) for source, lang or topic; margins without one get
    ``smoothed_targets``. A document's copies depend only on its id, text and
    rate, so repeated rows share their fate. Null sources and languages are values of their
    own. Texts without words have no weight to give and are never sampled.
    """
    tagged = stage(with_topics(docs), "topics")
    cells = stage(tagged.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0"), "cells")
    given = targets or {}
    raked = rake(cells, {m: given.get(m, None) or smoothed_targets(cells, m) for m in MARGINS})
    ratio = raked.withColumn("ratio", F.col("weight") / F.col("tokens"))
    most = ratio.agg(F.percentile("ratio", F.lit(1 - WHOLE), F.col("tokens")).alias("most"))
    rates = ratio.join(F.broadcast(most)).select(
        *[F.col(m).alias(f"_{m}") for m in MARGINS], F.coalesce(F.try_divide("ratio", "most"), F.lit(1.0)).alias("rate"))
    same_cell = [tagged[m].eqNullSafe(rates[f"_{m}"]) for m in MARGINS]
    rate = F.when(F.col("n_tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc_id", "text_key", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return tagged.join(rates, same_cell, "left").select(
        *tagged.columns, F.least(rate, F.lit(1.0)).alias("probability"), (copies > 0).alias("sampled"), copies.alias("copies"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and copies of all documents under smoothed targets."""
    return sampling_plan(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_key")
