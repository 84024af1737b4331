"""Toxicity scores: logistic regression trained by FTRL-proximal on hashed word features.

A text's features are its distinct words, word pairs and pairs that skip a word, hashed into a
table of fixed size. Each weight has its own learning rate, and the L1 penalty leaves most of them
at exactly zero, so the model is small enough to go to every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gearhouse.llm.staging import bounded_sample, is_held_out, stage
from gearhouse.llm.wordhash import Words, blocks, mix, text_sums

#: Labels of documents in this crc32 fold are never learnt from; they measure the model.
FOLDS, HELD_OUT_FOLD = 4, 2
#: At most about this many labelled documents are learnt from.
TRAINING_ROWS = 16_000
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3

FEATURE_BITS = 20
#: Features of fewer documents are left out: they only tell one training text from the others.
MIN_DOCUMENTS = 4
EPOCHS, ALPHA, BETA, L1, L2 = 4, 1.0, 1.0, 12.0, 1.0


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every word, word pair and skip-pair."""
    owner, h = words.owner(), words.hashes
    found, owners = [h], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(h[:-gap] + h[gap:] * np.uint64(2 * gap + 1))[same])
        owners.append(owner[gap:][same])
    shift = np.uint64(64 - FEATURE_BITS)
    return np.concatenate(owners), (np.concatenate(found) >> shift).astype(np.int64)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for _, words in blocks(batch.column("text"), split_symbols=True):
            owner, feature = _features(words)
            both = np.unique((owner << FEATURE_BITS) | feature)
            cuts = np.searchsorted(both, np.arange(1, len(words.first) - 1) << FEATURE_BITS)
            packed += [(x & ((1 << FEATURE_BITS) - 1)).astype(np.int32).tobytes()
                       for x in np.split(both, cuts)]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                               "features": pa.array(packed, pa.binary())})


def fit_ftrl(rows: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Weights of the features, and last the intercept, after ``EPOCHS`` passes over the rows."""
    n_weights = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(n_weights), np.zeros(n_weights)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0)

    documents = np.zeros(n_weights, np.int64)
    for _, x in rows:
        documents[x] += 1
    for _ in range(EPOCHS):
        for label, x in rows:
            # made anew in each pass: kept, these arrays would take twice the memory of the rows
            x = np.append(x[documents[x] >= MIN_DOCUMENTS], n_weights - 1)
            zx, nx = z[x], n[x]
            w = weights(zx, nx)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            square = gradient * gradient
            z[x] = zx + gradient - (np.sqrt(nx + square) - np.sqrt(nx)) / ALPHA * w
            n[x] = nx + square
    return weights(z, n)


def _feature_arrays(packed: pa.Array) -> list[np.ndarray]:
    """The features of each row, without a copy."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    ends = np.frombuffer(offsets, np.int64)[packed.offset:packed.offset + len(packed) + 1] // 4
    features = np.frombuffer(data, np.int32, ends[-1]) if ends[-1] else np.zeros(0, np.int32)
    return [features[a:b] for a, b in zip(ends, ends[1:])]


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [x for batch in batches for x in zip(
        batch.column("doc_id").to_pylist(), batch.column("label").to_pylist(),
        _feature_arrays(batch.column("features")))]
    times = Counter(doc_id for doc_id, _, _ in rows)
    rows.sort(key=lambda x: (hash(x[0]) * 2654435761 % (1 << 32), x[0], x[1],
                             x[2].tobytes() if times[x[0]] > 1 else b""))
    weights = fit_ftrl([(label, x) for _, label, x in rows])
    used = np.flatnonzero(weights)
    yield pa.record_batch({"feature": used, "weight": weights[used]})


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from ``labels`` (doc_id, toxic), held-out documents excluded.

    About ``rows`` labels are used, picked by a hash of their id. Null ids or labels are skipped.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label"))
    known = known.dropna().filter(~is_held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD))
    sample = F.broadcast(bounded_sample(known, "doc_id", rows))  # its size has a bound
    packed = docs.select(F.col("doc_id").cast("long"), "text").join(sample, "doc_id").mapInArrow(
        _labelled_features, "doc_id long, label int, features binary")
    model = stage(packed, "toxicity-rows").repartition(1).mapInArrow(
        _fit, "feature long, weight double").toArrow()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[model.column("feature").to_numpy()] = model.column("weight").to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``toxicity`` between 0 and 1, from the whole text alone. A column of
    that name is replaced."""
    used = np.flatnonzero(weights)
    values, intercept = weights[used], weights[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS)
        table[used[used < len(table)]] = values[used < len(table)]
        for batch in batches:
            scores = np.full(len(batch), intercept)
            for low, words in blocks(batch.column("text"), split_symbols=True):
                owner, feature = _features(words)
                hit = table[feature] != 0
                both = np.unique((owner[hit] << FEATURE_BITS) | feature[hit])
                scores[low:low + len(words.first) - 1] += np.bincount(
                    both >> FEATURE_BITS, table[both & ((1 << FEATURE_BITS) - 1)],
                    len(words.first) - 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(scores, -35, 35))))],
                names=[*batch.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("toxicity", DoubleType())]))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``TOXIC_FROM``) for each row of ``docs``.

    Null and empty texts get the score of a text without features. Repeated rows each get a row.
    Without any labels to learn from, every score is 0.5 and so every document counts as toxic.
    """
    scored = score(docs.select(F.col("doc_id").cast("long"), "text"), train(docs, labels))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones."""
    return toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/labels.parquet"))
