"""What Python workers hold while they read a batch of texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from gearhouse.llm import decontaminate, ngram_join, toxicity


def _peak(run) -> int:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _texts(rows: int, words: int) -> pa.RecordBatch:
    """Made-up texts of numbers, no two alike."""
    text = [" ".join(str(k * words + i) for i in range(words)) for k in range(rows)]
    ids = pa.array(range(rows), pa.int64())
    return pa.record_batch({"doc_id": ids, "text_key": ids, "text": pa.array(text)})


def test_shingles_of_a_batch_are_held_twice_at_most():
    batch = _texts(3000, 400)
    shingles = 3000 * 396 * 8
    common = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    assert _peak(lambda: list(ngram_join._profile(5)(iter([batch])))) < 3 * shingles

    def first_shingles():
        for _ in ngram_join._first_shingles(5, 75, common, 8)(iter([batch])):
            pass
    assert _peak(first_shingles) < 3 * shingles


def test_often_repeated_shingles_are_counted():
    found = [np.array([7, 5, 7, 9], np.uint64), np.array([5, 7, 9, 5, 7], np.uint64)]
    values, times = ngram_join._often(found)
    assert (values.tolist(), times.tolist()) == ([5, 7], [3, 4])
    assert [len(x) for x in ngram_join._often([np.zeros(0, np.uint64)])] == [0, 0]


def test_training_rows_are_not_copied():
    rng = np.random.default_rng(1)
    rows = [rng.integers(0, 1 << toxicity.FEATURE_BITS, 2000).astype(np.int32) for _ in range(4000)]
    batch = pa.record_batch({
        "doc_id": pa.array(range(4000), pa.int64()), "label": pa.array([k % 2 for k in range(4000)], pa.int32()),
        "features": pa.array([x.tobytes() for x in rows], pa.binary())})
    part = batch.slice(10, 3).column("features")
    assert [x.tolist() for x in toxicity._feature_arrays(part)] == [x.tolist() for x in rows[10:13]]
    assert _peak(lambda: toxicity._feature_arrays(batch.column("features"))) < 4 * 4000 * 2000 // 10


def test_benchmark_search_starts_one_kind_of_python_worker(spark):
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string").localCheckpoint()
    nothing = spark.range(0).selectExpr("id AS item_id", "'' AS text")
    found = decontaminate.leaked_items(docs.filter("doc_id > 0"), nothing)
    assert found.count() == 0
    assert found.rdd.getNumPartitions() == 0  # rows given as a list would have some
