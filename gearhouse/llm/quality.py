"""Document quality: pooled random-indexing word vectors and a small neural network.

Each word has a fixed random vector; its context vector is the sum of the random vectors of its
neighbours everywhere in the corpus. Words are hashed into a table of fixed size, so the vectors
don't grow with the vocabulary. A document is the mean of its words' context vectors, with the
mean likeness of adjacent words (high where a text repeats itself) and its length. A two-layer
network learns the labels; a temperature fitted on rows it hasn't seen calibrates its scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.llm.arraysums import summed
from gearhouse.llm.staging import bounded_sample, is_held_out, stage
from gearhouse.llm.wordhash import Words, blocks, text_sums

#: Labels of documents in this crc32 fold are never learnt from; they measure the model.
FOLDS, HELD_OUT_FOLD = 3, 1
#: At most about this many labelled documents are learnt from.
TRAINING_ROWS = 16_000
GOOD_FROM = 0.5

WORD_BITS, DIMENSIONS, HIDDEN = 12, 24, 24
STEPS, RATE, DECAY = 600, 0.02, 1e-4

_RANDOM = np.random.default_rng(7).choice(np.array([-1, 1]), (1 << WORD_BITS, DIMENSIONS))


def _words(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _adjacent(words: Words) -> np.ndarray:
    """Places of the words that have another word of their text behind them."""
    inside = np.ones(max(len(words.hashes), 1), dtype=bool)
    inside[words.first[1:][words.first[1:] > 0] - 1] = False
    return np.flatnonzero(inside[:len(words.hashes)])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors, scaled to length 1, of all hashed words of ``docs``."""
    n = 1 << WORD_BITS

    def neighbours(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        pairs = np.zeros(n * n, np.int32)
        for batch in batches:
            for _, words in blocks(batch.column("text"), split_symbols=True):
                word, at = _words(words.hashes), _adjacent(words)
                np.add.at(pairs, word[at] * n + word[at + 1], 1)
        pairs, random = pairs.reshape(n, n), _RANDOM.astype(float)
        total = np.zeros((n, DIMENSIONS))
        for k in range(0, n, 256):
            total[k:k + 256] += pairs[k:k + 256] @ random
            total += pairs[k:k + 256].T @ random[k:k + 256]
        return total.ravel()

    sums = summed(docs.select("text"), n * DIMENSIONS, "int64", neighbours)
    sums = sums.reshape(-1, DIMENSIONS).astype(float)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(np.float32)


def _pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row of inputs for the network for each text; zeros for one without words."""
    pooled = []
    for _, words in blocks(texts, split_symbols=True):
        word, at = _words(words.hashes), _adjacent(words)
        alike = np.zeros((len(word), 1), np.float32)
        alike[at, 0] = word[at] == word[at + 1]
        count = np.diff(words.first)[:, None]
        means = text_sums(np.hstack((vectors[word], alike)), words.first) / np.maximum(count, 1)
        pooled.append(np.hstack((means, np.log1p(count))))
    return np.concatenate(pooled) if pooled else np.zeros((0, DIMENSIONS + 2))


def _logits(model: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh((x - model["mean"]) / model["scale"] @ model["w1"] + model["b1"])
    return hidden, hidden @ model["w2"] + model["b2"]


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


def fit_network(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Weights and temperature; every fifth row is kept for the temperature."""
    random, late = np.random.default_rng(11), np.arange(len(y)) % 5 == 4
    fit_x, fit_y = x[~late], y[~late]
    model = {"mean": fit_x.mean(0), "scale": fit_x.std(0) + 1e-6}
    weights = {"w1": random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
               "b1": np.zeros(HIDDEN), "w2": random.normal(0, HIDDEN ** -0.5, HIDDEN),
               "b2": np.zeros(1)}
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    scaled = (fit_x - model["mean"]) / model["scale"]
    for step in range(1, STEPS + 1):
        hidden, logit = _logits(model | weights, fit_x)
        error = (_probability(logit) - fit_y) / len(fit_y)
        back = np.outer(error, weights["w2"]) * (1 - hidden ** 2)
        gradient = {"w1": scaled.T @ back, "b1": back.sum(0), "w2": hidden.T @ error,
                    "b2": error.sum(keepdims=True)}
        for k, g in gradient.items():
            g = g + DECAY * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] = weights[k] - RATE * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    model |= weights
    _, logit = _logits(model, x[late])
    choices = np.geomspace(0.25, 8, 41)
    loss = [np.logaddexp(0, np.where(y[late] == 1, -1, 1) * logit / t).sum() for t in choices]
    return model | {"temperature": choices[[int(np.argmin(loss))]]}


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray,
          rows: int = TRAINING_ROWS) -> dict[str, np.ndarray] | None:
    """The network learnt from ``labels`` (doc_id, quality), held-out documents excluded; None
    without labels. About ``rows`` labels are used, picked by a hash of their id."""
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label"))
    known = known.dropna().filter(~is_held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD))
    sample = F.broadcast(bounded_sample(known, "doc_id", rows))  # its size has a bound

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _pool(batch.column("text"), vectors)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                                   "x": pa.array(list(x), pa.list_(pa.float64()))})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).to_pandas().sort_values("doc_id", kind="stable")
        model = fit_network(np.stack(table["x"]), table["label"].to_numpy())
        yield pa.record_batch({"name": list(model), "value": [v.astype(float).tobytes()
                                                              for v in model.values()]})

    pooled = docs.select(F.col("doc_id").cast("long"), "text").join(sample, "doc_id").mapInArrow(
        pool, "doc_id long, label int, x array<double>")
    model = {r["name"]: np.frombuffer(r["value"]) for r in stage(pooled, "quality-rows").repartition(
        1).mapInArrow(fit, "name string, value binary").collect()}
    if model:
        model["w1"] = model["w1"].reshape(-1, HIDDEN)
    return model or None


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``GOOD_FROM``) for each row of ``docs``.

    Null and empty texts get the score of a text without words. Repeated rows each get a row.
    Without any labels to learn from, every score is 0.5.
    """
    vectors = word_vectors(docs)
    model = train(docs, labels, vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            if model and len(batch):
                _, logit = _logits(model, _pool(batch.column("text"), vectors))
                scores = _probability(logit / model["temperature"])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores)})

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
                         "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
