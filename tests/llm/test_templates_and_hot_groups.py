"""Licence templates of any length against a brute-force scan, and groups of copies that hold half of all
rows. All texts are made up for the test."""

import math
import random

from pyspark.sql import functions as F

from gearhouse.llm import licenses, ngram_join, sharding

SCHEMA = "doc_id long, text string"


def brute_force(words, templates, telling=frozenset()):
    """(labels, largest containment) of the templates that some block of ``words`` holds."""
    labels, score = set(), 0.0
    for template, label in templates.items():
        wanted = set(licenses.template_words(template))
        overlap = licenses.shared_words(template)
        for start in range(0, len(words), 2 * overlap):
            found = wanted & set(words[start:start + 3 * overlap])
            if len(found) >= math.ceil(licenses.CONTAINMENT * len(wanted)) and wanted & telling <= found:
                labels.add(label)
                score = max(score, len(found) / len(wanted))
    return ",".join(sorted(labels)), score


def test_templates_match_as_in_a_brute_force_scan(spark):
    draw = random.Random(3)
    vocabulary = [f"w{k}é" for k in range(300)]
    templates = {" ".join(draw.choices(vocabulary, k=n)): f"t{n}" for n in (1, 3, 12, 26, 40, 90, 200, 500)}
    telling, texts = {draw.choice(t.split()) for t in templates}, []
    for _ in range(150):
        text = draw.choices(vocabulary, k=draw.randrange(250))
        for template in draw.sample(list(templates), 2):
            part = [draw.choice(vocabulary) if draw.random() < draw.choice([0, 0.1, 0.3]) else w for w in template.split()]
            text[draw.randrange(len(text) + 1):0] = part
        texts.append(text)
    docs = spark.createDataFrame([(k, "; ".join(t)) for k, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.labels, round(r.score, 9)) for r in licenses.scan_licenses(docs, templates, telling).collect()}
    expected = {k: brute_force(t, templates, telling) for k, t in enumerate(texts)}
    assert found == {k: (labels, round(score, 9)) for k, (labels, score) in expected.items()}
    assert len({labels for labels, _ in found.values()}) > 10


def test_long_licence_is_found_wherever_it_stands(spark):
    draw = random.Random(4)
    licence = [f"clause{draw.randrange(700)}" for _ in range(1000)]
    reworded = [w if draw.random() < 0.88 else "other" for w in licence]
    cut = licence[:450]  # like every second word, this has less than 70 % of the different words
    texts = {k: ["before"] * (k * 397) + reworded + ["after"] * 50 for k in range(8)} | {8: cut, 9: licence[::2] * 3}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()] + [(10, None), (11, "MIT License")], SCHEMA)
    found = {r.doc_id: (r.labels, r.base_labels) for r in licenses.scan_licenses(docs, {" ".join(licence).upper(): "long"}).collect()}
    assert found == {k: ("long", "") for k in range(8)} | {8: ("", ""), 9: ("", ""), 10: ("", ""), 11: ("mit", "mit")}


def largest_task_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_half_of_all_rows_with_one_text(spark):
    docs = spark.range(0, 20_000, 1, 8).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "the same text in half of all rows").otherwise(
        F.concat(F.lit("only here "), F.col("id"))).alias("text"))
    near = ngram_join.near_duplicate_components(docs)
    assert largest_task_rows(near) < 7_000
    assert near.filter("component_id <> if(doc_id % 2 = 0, 0, doc_id)").isEmpty() and near.count() == 20_000
    placed = sharding.shard_documents(docs, 7)
    counts = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert sum(counts) == 20_000 and max(counts) - min(counts) <= 1
    assert placed.select("shard", "slot").distinct().count() == 20_000
