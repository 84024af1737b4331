"""Vector codes against plain Python k-means on vectors made up for the test."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from gearhouse.llm import vector_codes


def brute_force(rows, parts, entries, rounds):
    """({vec_id: (codes, error)}, books) by comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [(nearest(v[p], book)[1], v[p]) for v in cut.values()]
            for j in range(len(book)):
                mine = [x for k, x in own if k == j]
                if mine:
                    book[j] = tuple(sum(x) // len(mine) for x in zip(*mine))
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([j for _, j in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def made_vectors(n):
    draw = random.Random(7)
    centres = [[draw.uniform(-0.4, 0.4) for _ in range(16)] for _ in range(30)]
    made = [[float(np.float32(x + draw.gauss(0, 0.05))) for x in draw.choice(centres)] for _ in range(n)]
    made[40:60] = [made[3]] * 20  # copies, so distances tie and some entries start equal
    made[5] = made[3]
    return [*enumerate(made), (n, None), (n + 1, [0.1, None] * 8), (n + 2, [math.nan] * 16), (n + 3, [math.inf] * 16), (n + 4, [])]


def table(spark, rows):
    return spark.createDataFrame([(i, v, i % 3 or None) for i, v in rows], "vec_id long, embedding array<float>, label int")


def test_codes_equal_brute_force(spark):
    for n, entries in ((900, 16), (6, 16), (300, 40)):
        rows = made_vectors(n) if n > 60 else made_vectors(900)[:n]
        vectors = table(spark, rows).withColumn("units", F.lit("clash")).repartition(5)
        coded, books = vector_codes.encode(vectors, parts=8, entries=entries)
        expected, expected_books = brute_force(rows, 8, entries, 6)
        assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == expected
        assert [[tuple(e) for e in b] for b in books.tolist()] == expected_books


def test_query_columns(spark, tmp_path):
    rows = made_vectors(200)
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r.vec_id: r for r in vector_codes.vector_codes(spark, str(tmp_path)).collect()}
    expected, books = brute_force(rows, 8, 16, 6)
    text = ",".join(str(x) for b in books for e in b for x in e)
    for i, (codes, error) in expected.items():
        same = sum(e for j, (_, e) in expected.items() if j % 3 == i % 3)
        assert tuple(found[i])[1:] == (bytes(codes).hex(), error, same, hashlib.sha256(text.encode()).hexdigest())
    assert len(found) == len(expected)


def test_no_vectors_give_no_codes(spark, tmp_path):
    table(spark, made_vectors(100)).filter("vec_id >= 100").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes.vector_codes(spark, str(tmp_path)).count() == 0
