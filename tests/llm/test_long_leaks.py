"""Leaked benchmark items of any length, and turns that differ in a null, on texts made up for the test."""

import random

import numpy as np
import pytest

from gearhouse.llm import chats, decontaminate


@pytest.mark.parametrize("sizes", [(20, 70, 120, 200, 400, 2000), (400,), (200, 15)])
def test_items_of_any_length_equal_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(decontaminate, "BLOCK_PIECES", 16)  # several blocks, and passes
    monkeypatch.setattr(decontaminate, "PASS_BLOCKS", 2)
    draw = random.Random(len(sizes))
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
    common = words[:40]  # words that all texts share
    fill = lambda n: [draw.choice(common if draw.random() < 0.4 else words) for _ in range(n)]
    items = [fill(size) for size in sizes for _ in range(24 // len(sizes))]
    texts = [fill(draw.randrange(400)) for _ in range(30)]
    for item in items:
        for change in (0, 0.08):
            copy = [draw.choice(words) if draw.random() < change else w for w in item]
            texts.append(fill(draw.randrange(90)) + copy + fill(draw.randrange(90)))
    number = {w: k for k, w in enumerate(words)}
    expected = set()
    for i, text in enumerate(texts):
        as_numbers = np.array([number[w] for w in text])
        for j, item in enumerate(items):
            if len(set(text) & set(item)) > 0.6 * len(set(item)):
                # A long text holds the words of a short item somewhere, in order, so only near ones count.
                wanted, size = np.array([number[w] for w in item]), len(item)
                share = max(decontaminate.common_words_in_order(wanted, as_numbers[k:k + 3 * size])
                            for k in range(0, len(text), size)) / size
                if share >= decontaminate.LEAKED:
                    expected.add((i, j))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(j, " ".join(x)) for j, x in enumerate(items)] * 2, "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontaminate.leaked_items(docs, benchmark).collect()]
    assert len(found) == len(set(found))
    assert len(expected & set(found)) >= 0.98 * len(expected) and len(expected) >= 1.8 * len(items)
    assert {(30 + 2 * j, j) for j in range(len(items))} <= set(found)  # word for word: all
    assert len(set(found) - expected) <= 0.02 * len(found)


def test_turns_with_nulls_in_different_places_differ(spark):
    turns = spark.createDataFrame([(1, 0, None, "user"), (2, 0, "user", None)], "conv_id long, turn long, role string, text string")
    assert sorted(r.conv_id for r in chats.maximal_conversations(turns).collect()) == [1, 2]
