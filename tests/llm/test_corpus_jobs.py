"""Corpus jobs against brute-force answers on small texts made up for the test."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gearhouse.llm import (
    chats, decontaminate, exact_dedup, licenses, mixing, ngram_join, quality, sharding, token_counts, toxicity,
)
from gearhouse.llm.components import connected_components
from gearhouse.llm.staging import stage

DOCS = "doc_id long, text string, lang string, source string, node string, label int"


def documents(spark, texts):
    """Documents with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame(
        [(i, t, ["en", "de", None][k % 3], ["a", "a", "b", None][k % 4], "x", 1) for k, (i, t) in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, odd rows and unrelated texts."""
    draw = random.Random(1)
    vocabulary = ["".join(draw.choices("abcdefgéñ", k=5)) for _ in range(400)]
    made = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(60)]
    for base in made[:12]:
        words = base.split()
        for edits in (0, 1, 2, 6):
            copy = words[:]
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "changed"
            made.append(" ".join(copy))
    odd = [None, "", " \n\t", "A", "a", "the  mit\nlicense", "x" * 5000, "word " * 3000, None]
    made = list(enumerate(made + odd, 1))
    return [*made, made[0], (None, "no id here"), (None, made[3][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def brute_force_components(texts):
    """(doc_id, n_shingles, component_id) from comparing all pairs."""
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group)), key=str)


def test_near_duplicates_equal_brute_force(docs, texts, nothing):
    found = ngram_join.near_duplicate_components(docs).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force_components(texts)
    assert ngram_join.near_duplicate_components(nothing).count() == 0


def test_near_duplicates_among_texts_that_quote_one_passage(spark):
    draw = random.Random(3)
    passage = [f"quoted{k}" for k in range(40)]
    made = []
    for length in (0, 3, 12, 30, 60, 160, 400) * 4:
        words = [f"w{draw.randrange(10**6)}" for _ in range(length)]
        at = draw.randint(0, length)
        words[at:at] = passage
        made.append(" ".join(words))
        for start in (0.05, 0.12, 0.2):  # cut off at the front, so that sizes and shares differ
            made.append(" ".join(words[int(len(words) * start):]))
    texts = list(enumerate(made, 1))
    found = ngram_join.near_duplicate_components(documents(spark, texts)).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force_components(texts)


def test_long_lists_are_probed():
    draw = np.random.default_rng(2)
    base = np.sort(draw.choice(10_000, 200, replace=False)).astype(np.uint64)
    sets = [np.unique(np.append(draw.permutation(base)[:190], draw.choice(10_000, n))).astype(np.uint64)
            for n in (0, 5, 10, 20, 60, 90) * 12]
    first = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    links = ngram_join.t_occurrence_links(np.concatenate(sets), first, 75)
    root = list(range(len(sets)))
    for a, b in links:
        root = [root[a] if r == root[b] else r for r in root]
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b])):
            assert root[a] == root[b]


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 130)}


def test_exact_dedup_and_later_loads(spark, docs, texts, nothing):
    def digest(text):
        return hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()
    groups = {}
    for i, t in texts:
        groups.setdefault(digest(t), []).append(i)
    found = exact_dedup.deduplicate_documents(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = groups[r.text_sha256]
        keep = min((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)
    assert exact_dedup.deduplicate_documents(nothing).count() == 0
    index = exact_dedup.DigestIndex(spark, "digests_of_the_test", buckets=4)
    exact_dedup.deduplicate_documents(documents(spark, [(50, "one text"), (60, "another")]), index)
    later = exact_dedup.deduplicate_documents(documents(spark, [(1, "one  text"), (2, "a third")]), index)
    assert {(r.doc_id, r.keep_id, r.kept) for r in later.collect()} == {(1, 50, False), (2, 2, True)}
    assert index.read().count() == 3


def test_licences(spark, nothing):
    rows = [(1, "x " * 63 + "MIT\nLicense, the mit-license"), (2, "Apache  (License) and CC-BY 4.0"), (3, None),
            (4, "license mit"), (5, "GNU General Public License"), (6, "All rights are reserved"), (7, "rights reserved. ALL")]
    found = {r.doc_id: tuple(r)[1:7] for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert found[1] == (68, 2, 63, 66, "mit", "mit")
    assert found[2] == (7, 2, 0, 3, "apache,cc-by", "apache,cc-by")
    assert found[3] == (0, 0, None, None, "", "")
    assert found[4] == (2, 0, None, None, "", "")
    assert found[5] == (4, 1, 0, 0, "gpl", "gpl")
    assert found[6][4:] == found[7][4:] == ("", "all-rights-reserved")
    assert licenses.scan_licenses(nothing).count() == 0


def test_licences_that_differ_by_one_word(spark):
    texts = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "licensed under the Creative Commons Attribution License": "",
        "licensed under the Creative Commons Attribution-ShareAlike License": "cc-by-sa",
        "licensed under the Creative Commons Attribution-Share Alike License": "cc-by-sa",
        "This source code is subject to the terms of the Microsoft Public License": "",
        "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl"}
    found = licenses.scan_licenses(documents(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(texts.values()))


@pytest.mark.parametrize("copies", [0, 200])
def test_shards_are_even_and_keep_copies_together(spark, texts, copies):
    rows = texts + [(1000 + i, "one hot text") for i in range(copies)]
    found = sharding.shard_documents(documents(spark, rows), shards=7).collect()
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, by_shard.values())) == len(rows)
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    hot = {r.shard for r in found if r.doc_id and r.doc_id >= 1000}
    assert len(hot) <= 6 if copies else not hot


def test_pairs_stay_together_beside_a_large_group(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", """case when id < 6600 then 'one hot text'
        when id < 14600 then concat('pair ', id div 2) else concat('single ', id) end text""")
    found = sharding.shard_documents(docs).filter("group_size = 2").groupBy("text_crc32").agg(
        F.count_distinct("shard").alias("shards"))
    assert found.filter("shards > 1").count() <= 2 * sharding.SHARDS


def test_mixing_meets_targets(spark, docs, texts, nothing):
    cells = spark.createDataFrame([("a", "en", 0, 80), ("a", "de", 1, 10), ("b", "en", 1, 5), ("b", "de", 0, 5)],
                                  "source string, lang string, topic long, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, share double"),
               "lang": spark.createDataFrame([("en", 0.6), ("de", 0.4)], "lang string, share double")}
    raked = mixing.rake(cells, targets).collect()
    assert sum(r.weight for r in raked if r.source == "a") == pytest.approx(0.5, rel=0.01)
    assert sum(r.weight for r in raked if r.lang == "en") == pytest.approx(0.6, rel=0.01)
    plan = mixing.sampling_plan(docs).collect()
    assert len(plan) == len(texts) and all(0 <= r.probability <= 1 for r in plan)
    assert not any(r.sampled for r in plan if r.n_tokens == 0)
    assert mixing.sampling_plan(nothing).count() == 0


def test_sampled_documents_meet_targets(spark):
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "case when id % 100 = 0 then 'rare' when id % 3 = 0 then 'b' else 'a' end source", "'en' lang",
        "concat_ws(' ', transform(sequence(1, 20), k -> concat('w', pmod(hash(id, k), 50)))) text")
    shares = {"rare": 0.1, "a": 0.5, "b": 0.4}
    target = spark.createDataFrame(list(shares.items()), "source string, share double")
    tokens = {r.source: r.n for r in mixing.sampling_plan(docs, {"source": target}).groupBy("source").agg(
        F.sum(F.col("n_tokens") * F.col("copies")).alias("n")).collect()}
    for source, share in shares.items():
        assert tokens[source] / sum(tokens.values()) == pytest.approx(share, rel=0.06)


def test_copies_have_places_of_their_own(spark):
    docs = spark.range(4000).selectExpr(
        "id doc_id", "if(id % 200 = 0, 'rare', 'a') source", "'en' lang", "concat('text number ', id) text")
    found = corpus_pipeline.sharded(spark, stage(corpus_pipeline.mixed(spark, docs, ""), "mixed"), "").collect()
    assert len({(r.shard, r.slot) for r in found}) == len({(r.doc_id, r.copy) for r in found}) == len(found)
    assert max(r.copy for r in found) > 0


def test_stages_replace_columns_of_the_same_names(spark):
    docs = spark.range(300).selectExpr("id doc_id", "'a' source", "'en' lang", "concat('text number ', id) text",
                                       "'x' copy", "'x' shard", "'x' Slot", "'x' place", "'x' copies")
    found = corpus_pipeline.sharded(spark, stage(corpus_pipeline.mixed(spark, docs, ""), "mixed"), "")
    assert found.columns == ["doc_id", "source", "lang", "text", "place", "copies", "copy", "shard", "slot"]
    assert found.filter("shard < 40 and slot >= 0 and copy >= 0").count() == found.count() > 0


def test_topics_depend_on_all_texts_and_not_on_ids(spark):
    texts = spark.range(9000).selectExpr("id", "'a' source", "'en' lang", """concat_ws(' ', transform(
        sequence(1, 20), k -> concat('w', (id % 7) * 20 + pmod(hash(id, k), 40)))) text""")
    found = [{(r.text_key, r.topic) for r in mixing.with_topics(texts.selectExpr(f"{i} doc_id", "*")).collect()}
             for i in ("id", "id + 50000", "cast(null as long)")]
    assert found[0] == found[1] == found[2] and len({topic for _, topic in found[0]}) > 4


def test_classifiers_on_held_out_documents(spark, nothing):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=3)) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        text, bad = draw.choices(words, k=40), i % 3 == 0
        rows.append((i, " ".join(text[:20] + (["villain"] if bad else []) + text[20:]).replace(" ", " ## " if bad else " ")))
        labels.append((i, int(not bad), int(bad)))
    docs = documents(spark, [*rows, (None, None), (-1, "")])
    labels = spark.createDataFrame([*labels, (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    for score, column in ((toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")):
        found = score(docs, labels).collect()
        truth = {r.doc_id: r[column] for r in labels.dropna().collect()}
        held = [r for r in found if r.held_out and r.doc_id in truth]
        assert len(found) == 602 and len(held) > 100
        assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)
        assert score(nothing, labels).count() == 0
        assert {r.score for r in score(docs, labels.filter("false")).collect()} == {0.5}


def test_no_labels_are_an_error(spark, docs, nothing, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    with pytest.raises(ValueError, match="no toxicity labels"):
        corpus_pipeline.without_toxic(spark, docs, str(tmp_path))
    assert corpus_pipeline.without_toxic(spark, nothing, str(tmp_path)).count() == 0


def test_sections_share_the_tokens_of_the_whole_text(spark, nothing):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b" a": 257, b" ab": 258}
    rows = [(1, "ab ab\nñ ab"), (2, None), (3, "\n\n"), (4, "ab ab ab")]
    found = [tuple(r) for r in token_counts.section_tokens(documents(spark, rows), ranks).orderBy("doc_id", "section").collect()]
    assert found == [(1, 0, 0, 6, 3, 0), (1, 1, 6, 4, 3, 0), (2, 0, 0, 0, 0, 0), (3, 0, 0, 1, 1, 0), (3, 1, 1, 1, 1, 0), (4, 0, 0, 8, 3, 0)]
    by_word = token_counts.section_tokens(documents(spark, rows[3:]), ranks, " ").orderBy("section").collect()
    assert [(r.n_tokens, r.n_crossing) for r in by_word] == [(1, 0), (1, 1), (1, 1)]
    assert token_counts.section_tokens(nothing, ranks).count() == 0


def test_leaks_are_found_even_reworded(spark, nothing):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(2000)]
    items = [draw.choices(words, k=30) for _ in range(20)]
    noise = [draw.choices(words, k=150) for _ in range(60)]
    leaked = {k: noise[k][:70] + items[k] + noise[k][70:] for k in range(10)}
    leaked |= {k: noise[k][:50] + [w for j, w in enumerate(items[k]) if j % 8 != 3] + noise[k][50:] for k in range(10, 20)}
    docs = documents(spark, [(k, " ".join(leaked.get(k, text)).upper()) for k, text in enumerate(noise)] + [(None, None), (99, "")])
    benchmark = spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (77, None), (78, "")], "item_id long, text string")
    found = decontaminate.leaked_items(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(20)}
    assert decontaminate.leaked_items(nothing, benchmark).count() == 0
    assert decontaminate.leaked_items(docs, benchmark.filter("false")).count() == 0


def test_leaks_are_found_among_repeated_words(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(2000)]
    items = [draw.choices(words, k=16) for _ in range(20)] + [["la", "|", *draw.choices(words, k=14)]]
    around = [["la"] * 60, ["|", "la"] * 30]
    docs = documents(spark, [(k, " ".join(around[k % 2] + items[k] + around[k % 2])) for k in range(20)]
                     + [(100 + k, " ".join(draw.choices(words, k=150))) for k in range(60)])
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaked_items(docs, benchmark).collect()} == {(k, k) for k in range(20)}


def test_snapshots_collapse_to_whole_conversations(spark):
    # Chat turns made up for the test.
    whole = [(0, "user", "hi"), (1, "assistant", "hello <|user|>"), (2, "user", None), (3, None, "x")]
    rows = [(1, *t) for t in whole[:2]] + [(2, *t) for t in whole] + [(3, *t) for t in whole] + [(2, *whole[0])]
    rows += [(4, 0, "user", "hi"), (4, 1, "assistant", "other"), (5, None, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.rendered) for r in chats.render_conversations(turns).collect()}
    assert found == {
        2: (4, "<|user|>\nhi\n<|assistant|>\nhello < |user|>\n<|user|>\n\n<|unknown|>\nx\n"),
        4: (2, "<|user|>\nhi\n<|assistant|>\nother\n"), 5: (1, "<|user|>\nhi\n")}
    assert chats.render_conversations(turns.filter("false")).count() == 0
    long = spark.range(5000).selectExpr("9 conv_id", "id turn", "'user' role", "'t' text")
    cut = long.filter("turn < 3000").withColumn("conv_id", long.conv_id + 1)
    assert [r.n_turns for r in chats.render_conversations(long.unionByName(cut)).collect()] == [5000] * 5
