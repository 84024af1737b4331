"""Quality rules against plain Python on small texts made up for the test."""

import collections
import random
import re

from pyspark.sql import functions as F

from gearhouse.llm import rule_cascade

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of one text."""
    words = WORD.findall(text or "")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = collections.Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = collections.Counter(x for x in (text or "").split("\n") if WORD.search(x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(n - 1 for n in lines.values()), len(covered))


def made_texts():
    draw = random.Random(5)
    made = []
    for size in (3, 8, 300):  # few different words repeat many windows
        words = ["".join(draw.choices("abcé😀#|", k=draw.randint(1, 6))) for _ in range(size)]
        for length in (1, 2, 3, 4, 49, 50, 200):
            made.append("".join(draw.choice(words) + draw.choice([" ", " ", "\n", " \t", "\r\n", " "]) for _ in range(length)))
    line = "one line that repeats"
    return [*made, None, "", " \n\t", "\n\n", "a b c a b c", "x" * 9000, "word " * 3000, f"{line}\n\n{line}\n{line} \n{line}"]


def test_measures_equal_brute_force(spark):
    texts = list(enumerate(made_texts()))
    docs = spark.createDataFrame([*texts, texts[0], (None, "no id")], "doc_id long, text string")
    docs = docs.withColumns({"n_words": F.lit("clash"), "words": F.lit(1), "broken_rule": F.lit(2)})
    found = rule_cascade.judged(docs).collect()
    expected = []
    for doc_id, text in [*texts, texts[0], (None, "no id")]:
        m = brute_force(text)
        expected.append((doc_id, *m, m[0] < 50 or 100 * m[4] > 50 * m[0]))
    assert sorted((tuple(r)[:7] for r in found), key=str) == sorted(expected, key=str)
    assert not any(r.kept for r in found if r.base_failed)
    assert rule_cascade.judged(docs.filter("false")).count() == 0


def test_rules_reject_junk_and_keep_prose(spark):
    draw = random.Random(6)
    prose = " ".join("".join(draw.choices("abcdefghijkl", k=draw.randint(2, 9))) for _ in range(200))
    junk = {"symbols": prose.replace(" ", "$$ "), "capitals": prose.upper(), "few letters": re.sub("[a-h]", "7", prose),
            "short words": " ".join(c for c in "".join(draw.choices("abcdefgh", k=900)))}
    rows = [(0, prose), *enumerate(junk.values(), 1)]
    found = {r.doc_id: r for r in rule_cascade.judged(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].kept and found[0].broken_rule is None
    for k, name in enumerate(junk, 1):
        assert not found[k].kept
        if not found[k].base_failed:
            assert found[k].broken_rule == name


def test_rules_that_reject_more_for_their_cost_come_first(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    slow = F.length(F.regexp_replace(F.repeat("text", 2000), "[ab]+", "x")) > 0
    rules = {"rare": lambda: F.col("doc_id") < 2, "slow": lambda: slow, "often": lambda: F.col("doc_id") >= 2}
    order = rule_cascade.by_rejection_per_cost(docs, rules)
    assert order[0] == "often"
    broken = docs.select(rule_cascade.first_broken_rule(rules, ["often", "rare", "slow"]).alias("r"))
    assert {r.r: r["count"] for r in broken.groupBy("r").count().collect()} == {"often": 1998, "rare": 2}
